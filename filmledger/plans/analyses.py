"""The five outputs of the analysis stage and a digest of their top rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, col, desc_nulls_last, lit

from filmledger.operators.top import top_n
from filmledger.rollups.franchises import franchise_vs_standalone, top_franchises
from filmledger.rollups.people import top_directors
from filmledger.search.films import (
    find_best_rated_with_actor,
    find_shortest_with_director,
)
from filmledger.settings import SearchSettings

DIGEST_SCHEMA = "section string, position int, label string, value double"

# Maps each analysis to the columns used as its digest label and value.
_DIGEST_COLUMNS = {
    "search_genres_and_actor": ("title", "vote_average"),
    "search_actor_and_director": ("title", "runtime"),
    "franchise_vs_standalone": ("type", "mean_revenue_musd"),
    "top_franchises": ("belongs_to_collection", "total_revenue_musd"),
    "top_directors": ("director_name", "total_revenue_musd"),
}


def build_analyses(
    films: DataFrame, search: SearchSettings = SearchSettings()
) -> dict[str, DataFrame]:
    """Build both searches, the franchise comparison, and the franchise and director rollups."""
    genres = [search.first_genre, search.second_genre]
    return {
        "search_genres_and_actor": find_best_rated_with_actor(
            films, genres, search.actor_in_genres
        ),
        "search_actor_and_director": find_shortest_with_director(
            films, search.actor_with_director, search.director
        ),
        "franchise_vs_standalone": franchise_vs_standalone(films),
        "top_franchises": top_franchises(films),
        "top_directors": top_directors(films),
    }


def get_analysis_sort_orders() -> dict[str, list[Column | str]]:
    """Return the sort order for each output of ``build_analyses``."""
    revenue_desc = desc_nulls_last("total_revenue_musd")
    return {
        "search_genres_and_actor": [desc_nulls_last("vote_average"), "id"],
        "search_actor_and_director": [asc_nulls_first("runtime"), "id"],
        "franchise_vs_standalone": ["type"],
        "top_franchises": [revenue_desc, "belongs_to_collection"],
        "top_directors": [revenue_desc, "director_name"],
    }


def build_analysis_digest(
    results: Mapping[str, DataFrame], limit: int = 20
) -> DataFrame:
    """Return the top ``limit`` rows of each analysis as section, position, label and value."""
    sections = (
        _select_digest_columns(
            top_n(results[name], order, limit), lit(name), *_DIGEST_COLUMNS[name]
        )
        for name, order in get_analysis_sort_orders().items()
    )
    return reduce(DataFrame.union, sections)


def build_leaderboard_digest(leaderboards: DataFrame) -> DataFrame:
    """Return all leaderboard rows as section, position, label and value."""
    return _select_digest_columns(leaderboards, col("kpi"), "title", "value")


def _select_digest_columns(
    df: DataFrame, section: Column, label_column: str, value_column: str
) -> DataFrame:
    return df.select(
        section.alias("section"),
        "position",
        col(label_column).alias("label"),
        col(value_column).cast("double").alias("value"),
    )
