"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever a job must not recompute is written there, so that it outlives any executor.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from threading import Lock
from typing import Self
from urllib.parse import urlsplit

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from filmledger.sources.files import Folder
from filmledger.sources.tables import VersionedTable

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = Lock()
_current_workspace: ContextVar["Workspace | None"] = ContextVar(
    "workspace", default=None
)


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured on a cluster.

    In local mode it defaults to a path in the application's temporary directory, which Spark
    deletes on exit.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not runs_on_one_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    return f"file:{SparkFiles.getRootDirectory()}/checkpoints"


def is_shared_path(spark: SparkSession, path: str) -> bool:
    """Return whether all executors share a path. A ``file:`` URL is assumed to be a shared mount."""
    if runs_on_one_machine(spark) or urlsplit(path).scheme:
        return True
    return path.startswith(shared_folder(spark)) or not Folder(
        spark, path
    ).url.startswith("file:")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a job with no configured directory. It is not cleaned up."""
    parent = Folder(spark, shared_folder(spark))
    return parent.path_of(parent.new_name(purpose))


def new_work_table(spark: SparkSession, purpose: str) -> VersionedTable:
    """Return a versioned table in a new work directory."""
    return VersionedTable(spark, new_work_folder(spark, purpose))


class Workspace:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit.

    This includes tables that other operators ``materialize`` inside the block, so the final result
    must be persisted with ``keep``.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = Folder(spark, shared_folder(spark))
        self._names: dict[DataFrame, str] = {}
        self._outer = _current_workspace.get()

    def __enter__(self) -> Self:
        _current_workspace.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _current_workspace.set(self._outer)
        self.release(*self._names)

    def store(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize the rows as Parquet and read them back.

        Unlike ``checkpoint()``, this gives later steps column pruning and accurate size statistics.
        Filters on the ``partition_by`` columns also benefit from partition pruning.
        """
        name = self._folder.new_name("scratch")
        try:
            with _eager_shuffle_cleanup(rows.sparkSession):
                rows.write.parquet(
                    self._folder.path_of(name), partitionBy=partition_by or None
                )
        finally:
            self._folder.remove_own_at_exit(name)
        table = rows.sparkSession.read.schema(rows.schema).parquet(
            self._folder.path_of(name)
        )
        self._names[table] = name
        return table

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows in the enclosing scope, so that they outlive this workspace."""
        return (self._outer or Workspace(self._spark)).store(rows)

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for table in tables:
            self._folder.remove_own(self._names.pop(table))


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Persist the rows until the active workspace exits, or the application if there is none."""
    return (_current_workspace.get() or Workspace(rows.sparkSession)).store(
        rows, *partition_by
    )


def keeps_only_its_result[**P](
    compute: Callable[P, DataFrame],
) -> Callable[P, DataFrame]:
    """Decorate a DataFrame function to materialize its result and delete its intermediates."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        all_args = (*args, *kwargs.values())
        first_df = next(value for value in all_args if isinstance(value, DataFrame))
        with Workspace(first_df.sparkSession) as workspace:
            return workspace.keep(compute(*args, **kwargs))

    return wrapper


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows, preserving their exact partitioning and order."""
    spark = rows.sparkSession
    checkpoint_dir = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a write's shuffle files on completion instead of at a later GC.

    An explicit session setting is not overridden.
    """
    with _active_writes_lock:
        manages_conf = (
            spark in _active_writes
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        )
        if manages_conf:
            _active_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if manages_conf:
            with _active_writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
