"""Search queries over a data directory. Search terms default to those of the analysis stage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filmledger.search import films, saved
from filmledger.settings import SearchSettings
from filmledger.sources.inputs import CATALOG, SAVED_SEARCHES

_DEFAULT_SEARCH_TERMS = SearchSettings()


def search_genres_and_actor(
    spark: SparkSession,
    data_dir: str,
    *,
    genres: Sequence[str] = (
        _DEFAULT_SEARCH_TERMS.first_genre,
        _DEFAULT_SEARCH_TERMS.second_genre,
    ),
    actor: str = _DEFAULT_SEARCH_TERMS.actor_in_genres,
) -> DataFrame:
    """Return films matching the given genres and actor, highest rated first."""
    return films.find_best_rated_with_actor(
        CATALOG.read(spark, data_dir), genres, actor
    )


def search_actor_and_director(
    spark: SparkSession,
    data_dir: str,
    *,
    actor: str = _DEFAULT_SEARCH_TERMS.actor_with_director,
    director: str = _DEFAULT_SEARCH_TERMS.director,
) -> DataFrame:
    """Return films matching the given actor and director, shortest first."""
    return films.find_shortest_with_director(
        CATALOG.read(spark, data_dir), actor, director
    )


def saved_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 results for each saved search."""
    return saved.first_results(
        SAVED_SEARCHES.read(spark, data_dir), CATALOG.read(spark, data_dir)
    )


def saved_search_whole_name_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whole-name and substring matches for each saved search."""
    return saved.count_search_hits(
        SAVED_SEARCHES.read(spark, data_dir), CATALOG.read(spark, data_dir)
    )
