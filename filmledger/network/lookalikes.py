"""Detection of duplicate films and films with near-identical casts."""

import string
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    translate,
    trim,
    when,
)

from filmledger.functions.films import in_franchise
from filmledger.functions.text import split_distinct_names, has_text
from filmledger.ingestion.records import get_latest_films
from filmledger.operators.components import connected_components
from filmledger.operators.similarity import find_similar_sets
from filmledger.sources.scratch import keeps_only_its_result, materialize


@keeps_only_its_result
def duplicate_clusters(records: DataFrame) -> DataFrame:
    """Return films recorded under multiple ids, with their duplicate cluster.

    Two records match if they have the same ``imdb_id``, or the same title and release date.
    Matches are applied transitively to form clusters.
    """
    films = materialize(get_latest_films(records, "imdb_id", "title", "release_date"))
    clusters = connected_components(
        films.select(col("id").alias("member"), explode(_match_keys()).alias("group"))
    )
    return films.join(
        clusters.filter(col("size") > 1), col("id") == col("member")
    ).select(
        "id",
        "title",
        col("component").alias("cluster_id"),
        col("size").alias("cluster_size"),
    )


def _match_keys() -> Column:
    """Build the array of keys used to match duplicates, omitting keys with blank values."""
    # Lowercase ASCII only: for other letters, lower() depends on the Unicode version.
    normalised_title = translate(
        trim("title"), string.ascii_uppercase, string.ascii_lowercase
    )
    imdb_key = when(has_text("imdb_id"), array("imdb_id"))
    title_date_key = when(
        has_text("title") & has_text("release_date"),
        array(normalised_title, "release_date"),
    )
    return array_compact(array(imdb_key, title_date_key))


@keeps_only_its_result
def similar_casts(
    films: DataFrame, threshold: Fraction = Fraction(3, 5), min_actors: int = 3
) -> DataFrame:
    """Find all pairs of films whose casts have a Jaccard similarity of at least ``threshold``."""
    casts = films.select(
        "id",
        split_distinct_names("cast_names").alias("items"),
        when(in_franchise(), col("belongs_to_collection")).alias("franchise"),
    )
    return find_similar_sets(casts, threshold, min_actors).select(
        col("a.id").alias("id_a"),
        col("b.id").alias("id_b"),
        col("shared").alias("shared_actors"),
        "similarity",
        coalesce(col("a.franchise") == col("b.franchise"), lit(False)).alias(
            "same_franchise"
        ),
    )
