"""Base class for streaming jobs, handling storage layout, checkpointing and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filmledger.sources.plain import PlainTable
from filmledger.sources.tables import VersionedTable

# Late rows are always accepted, so there are no watermarks and state must not be limited by heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_BEFORE_FIRST_BATCH = -1


class StreamJob(ABC):
    """A streaming job that keeps its output tables and checkpoint in one directory.

    A job started on an existing directory resumes from the checkpoint. Spark then replays the
    uncommitted micro-batch, so ``store`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._tables: list[VersionedTable] = []

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the stream of rows to store."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``changes`` to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last stored batch. Safe to read while the job is running."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute") or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._folder}/progress")
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        with _apply_state_store_defaults(self._spark):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(*streams).awaitTermination()
        if not any(table.exists() for table in self._tables):
            empty_df = self._spark.createDataFrame([], self.changes(*streams).schema)
            self.store(empty_df, _BEFORE_FIRST_BATCH)
        return self.result()

    def export(self, folder: str | None = None) -> DataFrame:
        """Export the result as plain Parquet to ``current`` in ``folder`` or the job directory."""
        return PlainTable(self._spark, folder or self._folder).replace(self.result())

    def _table(self, name: str) -> VersionedTable:
        self._tables.append(VersionedTable(self._spark, f"{self._folder}/{name}"))
        return self._tables[-1]


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default unset state store options while a starting query copies the config."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
