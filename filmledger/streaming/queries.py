"""Streaming queries over a data directory.

Each query processes all available input and returns its result table. Given the ``folder`` of a
previous run, it resumes from that checkpoint and processes only new files; otherwise it starts in a
new working directory.
"""

from pyspark.sql import DataFrame, SparkSession

from filmledger.ingestion.records import with_summary_columns
from filmledger.sources.inputs import CATALOG, RAW_MOVIES, REQUESTS, RESPONSES
from filmledger.sources.scratch import new_work_folder
from filmledger.streaming.films import LeaderboardStream, CatalogStream, IngestStream
from filmledger.streaming.service import FetchHealthStream, RequestLatencyStream
from filmledger.streaming.trends import FranchiseTotalsStream, WeeklyVotesStream


def stream_ingest_movies(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Upsert each film's latest raw record as responses arrive."""
    job = IngestStream(spark, folder or new_work_folder(spark, "ingest-stream"))
    records = job.catch_up(RESPONSES.stream(spark, data_dir))
    columns = [
        "title",
        "status",
        "revenue",
        "vote_count",
        "popularity",
        "cast_count",
        "crew_count",
    ]
    return with_summary_columns(records).select(
        "id", "record_id", "fetched_at", *columns
    )


def stream_clean_catalog(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Update the catalog as raw records arrive, removing films that are no longer valid."""
    job = CatalogStream(spark, folder or new_work_folder(spark, "catalog-stream"))
    return job.catch_up(RAW_MOVIES.stream(spark, data_dir))


def stream_kpi_rankings(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Update the ten leaderboards as cleaned films are published."""
    job = LeaderboardStream(spark, folder or new_work_folder(spark, "boards-stream"))
    return job.catch_up(CATALOG.stream(spark, data_dir))


def stream_franchise_totals(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Update franchise totals as films are corrected, withdrawn or reassigned."""
    job = FranchiseTotalsStream(
        spark, folder or new_work_folder(spark, "franchise-stream")
    )
    return job.catch_up(RAW_MOVIES.stream(spark, data_dir))


def stream_weekly_vote_gain(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Track each film's weekly vote gain and peak popularity to identify trending films."""
    job = WeeklyVotesStream(spark, folder or new_work_folder(spark, "votes-stream"))
    return job.catch_up(RAW_MOVIES.stream(spark, data_dir))


def stream_fetch_health(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Count successful, failed and rate-limited API calls per hour as responses arrive."""
    job = FetchHealthStream(spark, folder or new_work_folder(spark, "health-stream"))
    return job.catch_up(RESPONSES.stream(spark, data_dir))


def stream_request_latency(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Match streaming requests to responses and flag those not delivered within the timeout."""
    job = RequestLatencyStream(
        spark, folder or new_work_folder(spark, "latency-stream")
    )
    return job.catch_up(
        REQUESTS.stream(spark, data_dir), RESPONSES.stream(spark, data_dir)
    )
