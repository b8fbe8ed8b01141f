"""Ingestion queries over a data folder. Queries that write tables use a new work folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from filmledger.ingestion import audit, checkpoints, drift, landing
from filmledger.ingestion.records import (
    latest_records,
    build_raw_records,
    with_summary_columns,
)
from filmledger.ingestion.replies import fetch_from_replies
from filmledger.sources.inputs import RAW_MOVIES, REPLIES, REQUESTS, RESPONSES
from filmledger.sources.scratch import new_work_folder, new_work_table


def fetch_movies_from_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the API calls for every requested film using the replies table."""
    return fetch_from_replies(
        REQUESTS.read(spark, data_dir), REPLIES.read(spark, data_dir)
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the outcome of every film request under the skip and retry rules."""
    return audit.classify_requests(
        REQUESTS.read(spark, data_dir), RESPONSES.read(spark, data_dir)
    )


def batch_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films downloaded per batch and flag batches with no downloads."""
    return audit.batch_yield(
        REQUESTS.read(spark, data_dir), RESPONSES.read(spark, data_dir)
    )


def resume_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of pending films that a resumed fetch still needs to request."""
    requests = REQUESTS.read(spark, data_dir)
    responses = RESPONSES.read(spark, data_dir)
    pending_films = audit.get_pending_films(requests, responses)
    return new_work_table(spark, "fetch-list").replace(pending_films)


def rate_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each batch against the rate limit of 40 calls per 10 seconds."""
    return audit.audit_rate_limit(RESPONSES.read(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown keys, missing keys and unexpected value types in the API documents."""
    return drift.detect_schema_drift(RESPONSES.read(spark, data_dir))


def json_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all fetched bodies as JSON files and load them, quarantining malformed documents."""
    folder = new_work_folder(spark, "landing")
    landing.land_bodies(RESPONSES.read(spark, data_dir), folder)
    landed = landing.load_landed(
        spark, folder, new_work_table(spark, "landing-quarantine")
    )
    output_cols = ["id", "title", "overview", "budget", "runtime", "vote_average"]
    films = with_summary_columns(landed.films).select(
        "response_id",
        lit(True).alias("readable"),
        *output_cols,
        "cast_count",
        "crew_count"
    )
    malformed = landed.unreadable.select("response_id", lit(False).alias("readable"))
    return films.unionByName(malformed, allowMissingColumns=True)


def compact_raw_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the raw records, then compact them in place to one record per film."""
    checkpoint = new_work_table(spark, "raw-checkpoint")
    checkpoint.replace(RAW_MOVIES.read(spark, data_dir))
    output_cols = ["record_id", "id", "fetched_at", "title", "status", "overview"]
    return with_summary_columns(checkpoints.compact(checkpoint)).select(
        *output_cols, "collection_name", "genre_count", "cast_count", "crew_count"
    )


def daily_raw_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the latest record per film and fetch day, partitioned by day."""
    daily = checkpoints.DailyCheckpoints(new_work_table(spark, "daily-raw"))
    daily.backfill(RESPONSES.read(spark, data_dir))
    return daily.table.read().select(
        "fetch_day", "id", "record_id", "fetches", "title", "vote_count", "popularity"
    )


def refresh_raw_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one raw record per film, then upsert the newly fetched records into that table."""
    cache = new_work_table(spark, "raw-cache")
    cache.replace(
        latest_records(RAW_MOVIES.read(spark, data_dir).filter(col("id").isNotNull()))
    )
    merged = checkpoints.upsert(
        cache, build_raw_records(RESPONSES.read(spark, data_dir))
    )
    output_cols = ["title", "status", "budget", "revenue", "vote_count", "popularity"]
    return merged.select("id", "action", "fetched_at", *output_cols)
