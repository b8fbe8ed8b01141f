"""The batch job: ingest, clean, rank, analyse and chart."""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filmledger.charts.tables import bar_sort_orders, build_chart_tables
from filmledger.cleaning.films import clean
from filmledger.cleaning.refresh import merge_records
from filmledger.functions.responses import succeeded
from filmledger.ingestion.checkpoints import upsert
from filmledger.ingestion.records import ClassifiedResponses, build_raw_records
from filmledger.plans.analyses import (
    DIGEST_SCHEMA,
    build_analyses,
    get_analysis_sort_orders,
    build_analysis_digest,
    build_leaderboard_digest,
)
from filmledger.quality.profile import log_top_value_counts
from filmledger.rankings.boards import KPI_LEADERBOARDS, Leaderboard, build_leaderboards
from filmledger.settings import Settings, SettingsError
from filmledger.sources.counting import write_counted
from filmledger.sources.plain import PlainTable
from filmledger.sources.publish import publish, run_concurrently
from filmledger.sources.scratch import Workspace, is_shared_path
from filmledger.sources.tables import MissingTableError, VersionedTable

log = logging.getLogger(__name__)

# These columns make up most of the catalogue's size and are not read after the clean stage.
_UNUSED_COLUMNS = (
    "overview",
    "tagline",
    "poster_path",
    "production_companies",
    "production_countries",
    "spoken_languages",
)
_RUN_COUNTS = ("requested", "downloaded", "raw_records", "cleaned")


@dataclass(frozen=True)
class StoredLeaderboards:
    """Output of the rank stage, stored with one partition per leaderboard."""

    rows: DataFrame

    def all(self) -> DataFrame:
        """Return the rows of all leaderboards."""
        return self.rows

    def board(self, name: str) -> DataFrame:
        """Return the named leaderboard, ordered by position."""
        return self.rows.filter(col("kpi") == name).orderBy("position")


@dataclass
class RowCounts:
    """Row counts for the stages of a single run, collected as their outputs are written."""

    unreadable: int = 0
    records: int = 0
    films: int = 0


class CatalogJob:
    """Runs the five pipeline stages against the configured storage paths.

    Each stage takes its input as an argument or falls back to the upstream stage's stored output,
    so stages can run together or in separate Spark applications. Tables are replaced atomically,
    which makes it safe to interrupt and rerun any stage.
    """

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        for name, path in asdict(settings.storage).items():
            if not is_shared_path(spark, path):
                raise SettingsError(
                    f"storage.{name} is a local path; a cluster needs a URL"
                )
        self._spark = spark
        self._settings = settings
        self._output = settings.storage.output
        self.raw = VersionedTable(spark, f"{settings.storage.raw}/movies")
        self.unreadable = VersionedTable(
            spark, f"{settings.storage.raw}/unreadable_responses"
        )
        self.cleaned = VersionedTable(spark, f"{settings.storage.cleaned}/movies")

    def run(
        self, responses: DataFrame, boards: Sequence[Leaderboard] = KPI_LEADERBOARDS
    ) -> DataFrame:
        """Run all stages in order and return a digest of the leaderboards and analyses.

        If the responses yield no records, the run stops after ingestion with an empty digest. It
        does not analyse the previous checkpoint or overwrite existing results.
        """
        return _sort_digest(self._run(responses, boards, RowCounts()))

    def fetch_and_run(
        self,
        requests: DataFrame,
        fetch: Callable[[DataFrame], DataFrame],
        boards: Sequence[Leaderboard] = KPI_LEADERBOARDS,
    ) -> DataFrame:
        """Fetch the requests once, run all stages on the responses, and export the raw checkpoint.

        Records are deduplicated per film, keeping the one from the latest request. The digest has
        an extra ``run_counts`` section with the output row count of each step.
        """
        counts = RowCounts()
        with Workspace(self._spark) as workspace:
            with _timed_stage("fetch"):
                responses = _get_successful_responses(requests, fetch(requests))
                stored_responses, success_count = write_counted(
                    workspace.store, responses
                )
            digest = self._run(stored_responses, boards, counts)
        if counts.records and self._settings.run.store_raw:
            self.raw.export()
        downloaded_count = success_count - counts.unreadable
        labelled_counts = zip(
            _RUN_COUNTS,
            (requests.count(), downloaded_count, counts.records, counts.films),
        )
        rows = [
            ("run_counts", position, label, float(count))
            for position, (label, count) in enumerate(labelled_counts, 1)
        ]
        return _sort_digest(
            digest.union(self._spark.createDataFrame(rows, DIGEST_SCHEMA))
        )

    def ingest(
        self, responses: DataFrame, counts: RowCounts | None = None
    ) -> DataFrame:
        """Parse the responses into one raw record per film and quarantine unreadable responses.

        Both row counts are recorded in ``counts``, if provided.
        """
        counts = counts or RowCounts()
        with _timed_stage("ingest"), Workspace(self._spark) as workspace:
            classified = ClassifiedResponses(responses)
            write_to_scratch = partial(write_counted, workspace.keep)
            write_records = (
                self._checkpoint if self._settings.run.store_raw else write_to_scratch
            )
            (records, counts.records), counts.unreadable = run_concurrently(
                self._spark,
                lambda: write_records(classified.records()),
                lambda: self._set_aside(classified.unreadable()),
            )
            return records

    def clean(self, records: DataFrame | None = None) -> DataFrame:
        """Log the most frequent raw values and build the catalogue, storing it if configured."""
        records = (
            _write_and_read_back(self.raw, "the ingest stage")
            if records is None
            else records
        )
        return self._clean(records, ids_are_unique=False, unless_stored=lambda df: df)

    def rank(
        self,
        films: DataFrame | None = None,
        boards: Sequence[Leaderboard] = KPI_LEADERBOARDS,
    ) -> StoredLeaderboards:
        """Write the top-N and bottom-N leaderboards."""
        with _timed_stage("rank"):
            ranked = build_leaderboards(
                self._films(films), boards, self._settings.run.board_length
            )
            table = PlainTable(self._spark, f"{self._output}/rankings")
            sorted_df = ranked.sortWithinPartitions("kpi", "position")
            return StoredLeaderboards(table.replace(sorted_df, partition_by=["kpi"]))

    def analyse(self, films: DataFrame | None = None) -> dict[str, DataFrame]:
        """Write the full results of the two searches and three rollups."""
        with _timed_stage("analyse"):
            results = build_analyses(self._films(films), self._settings.search)
            return publish(
                results, f"{self._output}/analyses", get_analysis_sort_orders()
            )

    def chart(self, films: DataFrame | None = None) -> dict[str, DataFrame]:
        """Write the five chart tables. A chart with no data gets an empty table."""
        with _timed_stage("chart"):
            tables = build_chart_tables(self._films(films))
            return publish(tables, f"{self._output}/charts", bar_sort_orders())

    def refresh(self, responses: DataFrame) -> dict[str, DataFrame]:
        """Upsert new responses into the existing ``raw`` and ``cleaned`` tables instead of
        overwriting them. Return each table's films with the ``action`` taken.
        """
        with _timed_stage("refresh"):
            _write_and_read_back(self.raw, "the ingest stage")
            _write_and_read_back(self.cleaned, "the clean stage")
            raw = upsert(self.raw, build_raw_records(responses))
            # Filter out stale responses here, because the catalogue merge cannot detect them.
            changed = raw.filter(col("action").isin("inserted", "updated"))
            return {"raw": raw, "cleaned": merge_records(self.cleaned, changed)}

    def _run(
        self, responses: DataFrame, boards: Sequence[Leaderboard], counts: RowCounts
    ) -> DataFrame:
        with Workspace(self._spark), ExitStack() as cleanup:

            def cache_and_count(df: DataFrame) -> DataFrame:
                cleanup.callback(df.persist().unpersist)
                counts.films = df.count()
                return df

            records = self.ingest(responses, counts)
            if not counts.records:
                return self._spark.createDataFrame([], DIGEST_SCHEMA)
            films = self._clean(
                records,
                ids_are_unique=True,
                unless_stored=lambda df: cache_and_count(df.drop(*_UNUSED_COLUMNS)),
            )
            if self._settings.run.store_cleaned:
                counts.films = films.count()
            leaderboards = self.rank(films, boards)
            results = self.analyse(films)
            self.chart(films)
            return build_leaderboard_digest(leaderboards.all()).union(
                build_analysis_digest(results)
            )

    def _clean(
        self,
        records: DataFrame,
        ids_are_unique: bool,
        unless_stored: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        output_fn = (
            self.cleaned.replace if self._settings.run.store_cleaned else unless_stored
        )
        with _timed_stage("clean"):
            films, _ = run_concurrently(
                self._spark,
                lambda: output_fn(clean(records, ids_are_unique=ids_are_unique)),
                lambda: log_top_value_counts(records),
            )
            return films

    def _checkpoint(self, records: DataFrame) -> tuple[DataFrame, int]:
        if count := self.raw.replace_unless_empty(records):
            self.raw.remove_own_unused_folders()
            return self.raw.read(), count
        log.warning("the responses hold no film; %s is left as it was", self.raw.path)
        return records.limit(0), 0

    def _set_aside(self, responses: DataFrame) -> int:
        _, count = write_counted(self.unreadable.replace, responses)
        if count:
            log.warning(
                "%d responses have unreadable bodies; see %s",
                count,
                self.unreadable.path,
            )
        return count

    def _films(self, films: DataFrame | None) -> DataFrame:
        if films is not None:
            return films
        return _write_and_read_back(
            self.cleaned, "the clean stage with run.store_cleaned"
        )


def _sort_digest(digest: DataFrame) -> DataFrame:
    # A single partition is safe: the digest has few rows per section at any catalogue size.
    return digest.coalesce(1).sortWithinPartitions("section", "position")


def _get_successful_responses(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Convert successful calls to responses, using each request's id and timestamp."""
    if "requested_at" not in calls.columns:
        calls = calls.join(requests.select("request_id", "requested_at"), "request_id")
    return calls.filter(succeeded()).select(
        col("request_id").alias("response_id"),
        col("requested_at").alias("fetched_at"),
        "movie_id",
        "http_status",
        "body",
    )


def _write_and_read_back(table: VersionedTable, upstream_stage: str) -> DataFrame:
    if not table.exists():
        raise MissingTableError(
            f"no complete table is stored in {table.path}; run {upstream_stage} first"
        )
    return table.read()


@contextmanager
def _timed_stage(name: str) -> Iterator[None]:
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        log.error("stage %s failed: %s", name, error)
        raise
    log.info("stage %s took %.1f s", name, time.monotonic() - start_time)
