"""Queries that run the batch job or its stages on a data directory, each in a new work folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filmledger.charts.tables import build_chart_marks
from filmledger.ingestion.records import with_summary_columns
from filmledger.ingestion.replies import fetch_from_replies
from filmledger.plans.analyses import build_analysis_digest
from filmledger.plans.job import CatalogJob
from filmledger.rankings.boards import LEADERBOARD_COLUMNS
from filmledger.settings import RunSettings, Settings, StorageSettings
from filmledger.sources.inputs import CATALOG, RAW_MOVIES, REPLIES, REQUESTS, RESPONSES
from filmledger.sources.scratch import new_work_folder


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean the fetched responses, then write rankings, analyses and chart data."""
    return CatalogJob(spark, _create_job_settings(spark)).run(
        RESPONSES.read(spark, data_dir)
    )


def run_from_film_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the requested films from the recorded API replies, then run the full job on them."""
    fetch = partial(fetch_from_replies, replies=REPLIES.read(spark, data_dir))
    job = CatalogJob(spark, _create_job_settings(spark))
    return job.fetch_and_run(REQUESTS.read(spark, data_dir), fetch)


def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fetched responses to a typed, nested checkpoint with one record per film."""
    records = CatalogJob(spark, _create_job_settings(spark)).ingest(
        RESPONSES.read(spark, data_dir)
    )
    metadata_columns = [
        "record_id",
        "id",
        "fetched_at",
        "title",
        "status",
        "release_date",
    ]
    metric_columns = [
        "budget",
        "revenue",
        "runtime",
        "popularity",
        "vote_average",
        "vote_count",
    ]
    summary_columns = ["collection_name", "genre_count", "cast_count", "crew_count"]
    return with_summary_columns(records).select(
        *metadata_columns, *metric_columns, *summary_columns
    )


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw records into the flat table of released films."""
    return CatalogJob(spark, _create_job_settings(spark)).clean(
        RAW_MOVIES.read_as_stored(spark, data_dir)
    )


def kpi_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten leaderboards for revenue, budget, profit, ROI, votes, rating and popularity."""
    leaderboards = CatalogJob(spark, _create_job_settings(spark)).rank(
        CATALOG.read(spark, data_dir)
    )
    return leaderboards.all().select(*LEADERBOARD_COLUMNS)


def advanced_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two searches and three rollups in full, and return the top 20 rows of each."""
    results = CatalogJob(spark, _create_job_settings(spark)).analyse(
        CATALOG.read(spark, data_dir)
    )
    return build_analysis_digest(results)


def chart_data_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five chart tables and return every point, line and bar."""
    return build_chart_marks(
        CatalogJob(spark, _create_job_settings(spark)).chart(
            CATALOG.read(spark, data_dir)
        )
    )


def rerun_from_raw_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart without fetching: clean the raw records, then run downstream stages from storage."""
    settings = _create_job_settings(spark, RunSettings(store_cleaned=True))
    CatalogJob(spark, settings).clean(RAW_MOVIES.read_as_stored(spark, data_dir))
    restarted_job = CatalogJob(spark, settings)
    leaderboards = restarted_job.rank()
    restarted_job.analyse()
    restarted_job.chart()
    return leaderboards.all().select(*LEADERBOARD_COLUMNS)


def _create_job_settings(
    spark: SparkSession, run_settings: RunSettings = RunSettings()
) -> Settings:
    return Settings(
        storage=StorageSettings.under(new_work_folder(spark, "job")), run=run_settings
    )
