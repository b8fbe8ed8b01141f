"""Network query entry points that read their inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from filmledger.network import collaboration, identities, lookalikes
from filmledger.sources.inputs import ARCHIVE, CATALOG, RAW_MOVIES


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all credited people into connected components based on shared films."""
    return collaboration.collaboration_groups(RAW_MOVIES.read(spark, data_dir))


def person_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each credited person's PageRank in the graph of films and people."""
    return collaboration.influence_scores(RAW_MOVIES.read(spark, data_dir))


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's distance, in shared films, from the most-credited actor."""
    return collaboration.degrees_of_separation(RAW_MOVIES.read(spark, data_dir))


def duplicate_film_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films recorded under multiple ids."""
    return lookalikes.duplicate_clusters(RAW_MOVIES.read(spark, data_dir))


def similar_films_by_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of films with nearly the same cast, such as sequels that lack a franchise name."""
    return lookalikes.similar_casts(CATALOG.read(spark, data_dir))


def resolve_credited_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each director and cast name in the catalogue to a person."""
    return identities.resolve_people(CATALOG.read(spark, data_dir))


def resolve_archive_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name in the archive, where namesakes are common, to a person."""
    return identities.resolve_people(ARCHIVE.read(spark, data_dir))


def resolved_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute career totals per resolved person, combining acting and directing credits."""
    films = CATALOG.read(spark, data_dir)
    return identities.compute_career_totals(films, identities.resolve_people(films))
