"""Cleaning queries over a data directory. Any tables are written to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from filmledger.cleaning.credits import credits
from filmledger.cleaning.entities import ENTITY_KEY, store_entities
from filmledger.cleaning.fates import get_film_outcomes
from filmledger.cleaning.films import clean
from filmledger.cleaning.history import build_change_history
from filmledger.cleaning.refresh import merge_records
from filmledger.cleaning.rejects import quarantine_rejects
from filmledger.ingestion.records import build_raw_records
from filmledger.operators.skew import lookup_join
from filmledger.sources.inputs import CATALOG, RAW_MOVIES, REQUESTS, RESPONSES
from filmledger.sources.plain import PlainTable
from filmledger.sources.scratch import materialize, new_work_folder, new_work_table


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw records dropped during cleaning, along with their rejection reasons."""
    quarantine = new_work_table(spark, "rejects")
    quarantine_rejects(RAW_MOVIES.read(spark, data_dir), quarantine)
    output_columns = ["record_id", "id", "title", "status", "reason", "non_null_values"]
    return quarantine.read().select(*output_columns)


def requested_film_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested film reaches the catalogue and, if not, why."""
    return get_film_outcomes(
        REQUESTS.read(spark, data_dir), RESPONSES.read(spark, data_dir)
    )


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly fetched films into a copy of the catalogue and return the action per film."""
    catalog = new_work_table(spark, "catalog")
    catalog.replace(CATALOG.read(spark, data_dir))
    merged = merge_records(catalog, build_raw_records(RESPONSES.read(spark, data_dir)))
    metric_columns = ["budget_musd", "revenue_musd", "vote_count", "vote_average"]
    return merged.select(
        "id", "action", "title", "release_date", "genres", "director", *metric_columns
    )


def publish_plain_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalogue, overwrite it with the cleaned raw records, and read back each one."""
    table = PlainTable(spark, new_work_folder(spark, "published"))
    versions = CATALOG.read(spark, data_dir), clean(RAW_MOVIES.read(spark, data_dir))
    snapshots = []
    for version, films in enumerate(versions, 1):
        table.replace(films)
        published = spark.read.parquet(table.path)
        snapshots.append(
            materialize(published.select(lit(version).alias("edition"), "*"))
        )
    return DataFrame.union(*snapshots)


def normalize_film_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write genres, companies, franchises, countries and languages to entity and link tables."""
    records = RAW_MOVIES.read(spark, data_dir)
    output_dir = new_work_folder(spark, "entities")
    entities, links = store_entities(records, output_dir)
    return lookup_join(links, entities, ENTITY_KEY).select(
        *links.columns, "name", "films"
    )


def credits_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all cast and crew credits to one table, preserving person ids."""
    return new_work_table(spark, "credits").replace(
        credits(RAW_MOVIES.read(spark, data_dir))
    )


def movie_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change history of each film's title, status, budget and revenue."""
    history = build_change_history(RAW_MOVIES.read(spark, data_dir))
    return new_work_table(spark, "history").replace(history)
