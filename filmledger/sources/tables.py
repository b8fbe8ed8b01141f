"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files first: a crash loses the table, and a job cannot
overwrite its own input. Here every write goes to a new subdirectory and is then committed by a
numbered manifest under ``_versions``, which lists the subdirectories that make up the table.

The subdirectories are under ``_data``, which other Parquet readers ignore, so they cannot mix
versions. External readers should use the snapshot published by ``export``.
"""

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from filmledger.sources.counting import write_counted
from filmledger.sources.files import Folder
from filmledger.sources.plain import PlainTable

_VERSIONS_DIR = "_versions"
_DATA_DIR = "data"
_PART = "part"
_FULL_TABLE_PART = "all"

UNMERGED = "unmerged"
"""Metadata key marking a table whose parts contain deltas that only their writer can merge."""


class MissingTableError(FileNotFoundError):
    """Raised when a table does not exist or has no committed version."""


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: str = ""
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)


class VersionedTable:
    """A directory-backed table that supports a single writer and concurrent readers.

    Readers see the latest committed version, and in-flight reads of the previous one can finish.
    Older versions are deleted if this run wrote them. A write may include ``notes``, metadata on
    the writer's progress that is committed atomically with the rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._data = Folder(spark, self._folder.path_of(f"_{_DATA_DIR}"))
        self._known = _Version()
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().number > 0

    def notes(self) -> dict[str, str]:
        """Return the latest value of every commit metadata key."""
        return dict(self._current().notes)

    def parts(self) -> dict[str, str]:
        """Map each part name in the current version to its Parquet directory."""
        return {
            name: self._data.path_of(part_dir)
            for name, part_dir in self._current().parts.items()
        }

    def part_bytes(self, name: str) -> int:
        """Return the total size in bytes of a part's files."""
        return self._data.bytes_in(self._current().parts[name])

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the named parts."""
        version = self._current()
        if not version.number:
            raise MissingTableError(f"no complete table is stored in {self.path}")
        if parts is None and UNMERGED in version.notes:
            raise ValueError(
                f"{self.path} holds a stream's changes; read or export its job"
            )
        schema = StructType.fromJson(json.loads(version.schema))
        part_dirs = [
            part_dir
            for name, part_dir in version.parts.items()
            if parts is None or name in parts
        ]
        return self._spark.read.schema(schema).parquet(
            *map(self._data.path_of, part_dirs)
        )

    def export(self, output_dir: str | None = None) -> DataFrame:
        """Publish a plain Parquet snapshot to ``current`` under ``output_dir`` or the table path."""
        return PlainTable(self._spark, output_dir or self.path).replace(self.read())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with the rows and read them back."""
        self.put_part(_FULL_TABLE_PART, rows, instead_of=self.parts())
        return self.read()

    def replace_unless_empty(self, rows: DataFrame) -> int:
        """Overwrite the table unless ``rows`` is empty, and return the row count."""
        with self._new_data() as data_dir:
            path = self._data.path_of(data_dir)
            _, count = write_counted(lambda df: df.write.parquet(path), rows)
            if count:
                self._commit(rows.schema, {_FULL_TABLE_PART: data_dir})
        return count

    def put_part(
        self,
        name: str,
        rows: DataFrame,
        instead_of: Collection[str] = (),
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Add or overwrite the named part, dropping those in ``instead_of`` in the same commit."""
        with self._new_data() as data_dir:
            rows.write.parquet(self._data.path_of(data_dir))
            self._commit(
                rows.schema, {**self._parts_except(instead_of), name: data_dir}, notes
            )

    def replace_parts(
        self,
        rows: DataFrame,
        partition_expr: Column,
        names: Collection[str],
        notes: Mapping[str, str] | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Overwrite only the named parts, writing one directory per value of ``partition_expr``.

        A named part that receives no rows is dropped. Names may contain letters, digits, ``-`` and
        ``_``. Rows within each file are sorted by ``order``.
        """
        with self._new_data() as data_dir:
            sorted_rows = rows.withColumn(_PART, partition_expr).sortWithinPartitions(
                _PART, *order
            )
            sorted_rows.write.partitionBy(_PART).parquet(self._data.path_of(data_dir))
            parts = self._parts_except(names)
            for subdir in self._data.names(data_dir):
                if subdir.startswith(f"{_PART}="):
                    parts[subdir.removeprefix(f"{_PART}=")] = f"{data_dir}/{subdir}"
            self._commit(rows.schema, parts, notes)

    def unused_folders(self) -> list[str]:
        """List the directories left by old versions and aborted writes, for manual cleanup."""
        data_dirs = {
            name for name in self._data.names() if name.startswith(f"{_DATA_DIR}-")
        }
        return [
            self._data.path_of(name) for name in sorted(data_dirs - self._data_in_use())
        ]

    def remove_own_unused_folders(self) -> None:
        """Delete this run's old versions and aborted writes, even if they are still being read."""
        self._remove_own_except(self._data_in_use())

    @contextmanager
    def _new_data(self) -> Iterator[str]:
        """Yield a new data directory, then delete this run's data unused before and after the write."""
        previous_dirs = self._data_in_use()
        try:
            yield self._data.new_name(_DATA_DIR)
        finally:
            self._remove_own_except(previous_dirs | self._data_in_use())

    def _remove_own_except(self, retained_dirs: set[str]) -> None:
        for name in self._data.own_names() - retained_dirs:
            self._data.remove_own(name)

    def _parts_except(self, names: Collection[str]) -> dict[str, str]:
        return {
            name: part_dir
            for name, part_dir in self._current().parts.items()
            if name not in names
        }

    def _data_in_use(self) -> set[str]:
        return {
            part_dir.partition("/")[0] for part_dir in self._current().parts.values()
        }

    def _commit(
        self,
        schema: StructType,
        parts: dict[str, str],
        notes: Mapping[str, str] | None = None,
    ) -> None:
        previous = self._current()
        version = _Version(
            previous.number + 1,
            schema.json(),
            parts,
            {**previous.notes, **(notes or {})},
        )
        manifest = json.dumps(asdict(version)).encode()
        self._folder.create_file(_version_file_path(version.number), manifest)
        self._known = version

    def _current(self) -> _Version:
        """Find the latest version by exponential search, as version numbers are contiguous."""
        latest, step = self._known.number, 1
        while step:
            if self._folder.contains(_version_file_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        if latest > self._known.number:
            self._known = _Version(
                **json.loads(self._folder.read_text(_version_file_path(latest)))
            )
        return self._known


def _version_file_path(number: int) -> str:
    return f"{_VERSIONS_DIR}/{number:012d}.json"
