"""CLI command handlers. Each returns the tables to display, and its docstring is its help text."""

from argparse import Namespace
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filmledger.ingestion import audit, checkpoints, fetching
from filmledger.plans.job import CatalogJob
from filmledger.rankings.boards import LEADERBOARD_COLUMNS, KPI_LEADERBOARDS
from filmledger.registry import discover_queries
from filmledger.settings import Settings, SettingsError
from filmledger.sources.inputs import REQUESTS, RESPONSES
from filmledger.sources.plain import PlainTable
from filmledger.sources.service import fetch_films, http_transport
from filmledger.sources.tables import VersionedTable

Tables = Mapping[str, DataFrame]


def fetch(spark: SparkSession, settings: Settings, arguments: Namespace) -> Tables:
    """Fetch films with pending requests and append the results to the response log."""
    if arguments.ids:
        fetching.enqueue_film_requests(spark, arguments.data, arguments.ids)
    fetching.fetch_open_requests(spark, arguments.data, _make_service_fetcher(settings))
    log_tables = (
        table.read_or_empty(spark, arguments.data) for table in (REQUESTS, RESPONSES)
    )
    return {
        "batch_yield": audit.batch_yield(*log_tables).orderBy(
            "batch_id", ascending=False
        )
    }


def run(spark: SparkSession, settings: Settings, arguments: Namespace) -> Tables:
    """Run all five stages on newly fetched films or an existing response log."""
    job = CatalogJob(spark, settings)
    film_ids = arguments.ids or settings.run.film_ids
    if arguments.data:
        return {"digest": job.run(RESPONSES.read(spark, arguments.data))}
    if arguments.requests:
        requests = REQUESTS.read(spark, arguments.requests)
    elif film_ids:
        requests = fetching.build_requests(spark, film_ids)
    else:
        raise SettingsError("give --data, --requests or --ids, or set run.film_ids")
    return {"digest": job.fetch_and_run(requests, _make_service_fetcher(settings))}


def ingest(spark: SparkSession, settings: Settings, arguments: Namespace) -> Tables:
    """Write the raw checkpoint from the response log."""
    CatalogJob(spark, _with_storage_enabled(settings)).ingest(
        RESPONSES.read(spark, arguments.data)
    )
    return {}


def clean(spark: SparkSession, settings: Settings, _: Namespace) -> Tables:
    """Write the cleaned table from the raw checkpoint."""
    CatalogJob(spark, _with_storage_enabled(settings)).clean()
    return {}


def rank(spark: SparkSession, settings: Settings, _: Namespace) -> Tables:
    """Write the ten leaderboards from the cleaned table."""
    leaderboards = CatalogJob(spark, settings).rank()
    return {
        board.name: leaderboards.board(board.name).select(*LEADERBOARD_COLUMNS)
        for board in KPI_LEADERBOARDS
    }


def analyse(spark: SparkSession, settings: Settings, _: Namespace) -> Tables:
    """Write the search results and rollups from the cleaned table."""
    return CatalogJob(spark, settings).analyse()


def chart(spark: SparkSession, settings: Settings, _: Namespace) -> Tables:
    """Write the chart data from the cleaned table."""
    return CatalogJob(spark, settings).chart()


def refresh(spark: SparkSession, settings: Settings, arguments: Namespace) -> Tables:
    """Merge new responses into the raw checkpoint and the cleaned table."""
    merge_results = CatalogJob(spark, settings).refresh(
        RESPONSES.read(spark, arguments.data)
    )
    return {
        name: df.groupBy("action").count().orderBy("action")
        for name, df in merge_results.items()
    }


def compact(spark: SparkSession, settings: Settings, _: Namespace) -> Tables:
    """Compact the raw checkpoint to the latest record per film."""
    checkpoints.compact(CatalogJob(spark, settings).raw)
    return {}


def backfill(spark: SparkSession, settings: Settings, arguments: Namespace) -> Tables:
    """Backfill raw records by fetch date for days that are missing or have late-arriving rows."""
    daily_checkpoints = checkpoints.DailyCheckpoints(
        VersionedTable(spark, f"{settings.storage.raw}/by_day")
    )
    responses = RESPONSES.read(spark, arguments.data)
    if arguments.days:
        daily_checkpoints.reload(responses, arguments.days)
    else:
        daily_checkpoints.backfill(responses)
    return {}


def stream(spark: SparkSession, settings: Settings, arguments: Namespace) -> Tables:
    """Run a streaming query on the files added since its last run and publish the result."""
    stream_dir = f"{settings.storage.output}/streams/{arguments.name}"
    result = discover_queries()[arguments.name](
        spark, arguments.data, folder=stream_dir
    )
    return {arguments.name: PlainTable(spark, stream_dir).replace(result)}


def query(spark: SparkSession, _: Settings, arguments: Namespace) -> Tables:
    """Run a query by name. Use the list command to see the available queries."""
    result = discover_queries()[arguments.name](spark, arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
        return {}
    return {arguments.name: result}


def export(spark: SparkSession, _: Settings, arguments: Namespace) -> Tables:
    """Export the current snapshot of a versioned table as plain Parquet."""
    VersionedTable(spark, arguments.table).export(arguments.to)
    return {}


def folders(spark: SparkSession, _: Settings, arguments: Namespace) -> Tables:
    """List a versioned table's current Parquet directories and unused ones that can be deleted."""
    table = VersionedTable(spark, arguments.table)
    for state, paths in (
        ("current", table.parts().values()),
        ("unused", table.unused_folders()),
    ):
        for path in paths:
            print(state, path)
    return {}


def _make_service_fetcher(settings: Settings) -> Callable[[DataFrame], DataFrame]:
    return partial(
        fetch_films,
        transport=http_transport(settings.service),
        service=settings.service,
    )


def _with_storage_enabled(settings: Settings) -> Settings:
    """Enable raw and cleaned table writes so that a standalone stage's output is not lost."""
    return replace(
        settings, run=replace(settings.run, store_raw=True, store_cleaned=True)
    )
