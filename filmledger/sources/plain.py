"""Tables at a fixed path that any Parquet reader can open."""

import logging
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from filmledger.sources.files import Folder

log = logging.getLogger(__name__)

_CURRENT_DIR = "current"
_PUBLISHED_MARKER = "_published"
_THIS_RUN = uuid4().hex


class PlainTable:
    """A table whose ``current`` subdirectory contains only the latest snapshot.

    Snapshots are written to a staging directory that readers ignore, then renamed. Where directory
    renames are atomic, as on HDFS and local disks, readers never see a mix of snapshots, but the
    table is missing between the two renames of a swap. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)
        self.path = self._folder.path_of(_CURRENT_DIR)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Publish the rows and read them back. A failed write leaves the table unchanged.

        The previous snapshot is deleted if this run wrote it; one from an earlier run is kept as a
        backup and logged. A directory that was not published by this class is never modified.
        """
        folder = self._folder
        if folder.contains(_CURRENT_DIR) and not folder.contains(
            f"{_CURRENT_DIR}/{_PUBLISHED_MARKER}"
        ):
            raise FileExistsError(
                f"{self.path} holds something other than a published table"
            )
        staging_dir = folder.new_name("_draft")
        try:
            rows.write.partitionBy(*partition_by).parquet(folder.path_of(staging_dir))
            Folder(self._spark, folder.path_of(staging_dir)).create_file(
                _PUBLISHED_MARKER, _THIS_RUN.encode()
            )
            self._swap_in(staging_dir)
        finally:
            if staging_dir in folder.own_names():
                folder.remove_own(staging_dir)
        return (
            self._spark.read.schema(rows.schema)
            .parquet(self.path)
            .select(*rows.columns)
        )

    def _swap_in(self, staging_dir: str) -> None:
        folder = self._folder
        backup_dir = f"_replaced-{uuid4().hex}"
        if not folder.contains(_CURRENT_DIR):
            folder.rename(staging_dir, _CURRENT_DIR)
            return
        folder.rename(_CURRENT_DIR, backup_dir)
        try:
            folder.rename(staging_dir, _CURRENT_DIR)
        except BaseException:
            folder.rename(backup_dir, _CURRENT_DIR)
            raise
        if folder.read_text(f"{backup_dir}/{_PUBLISHED_MARKER}") == _THIS_RUN:
            folder.remove_own(backup_dir)
        else:
            log.warning(
                "%s is an earlier run's edition and can be cleared",
                folder.path_of(backup_dir),
            )
