"""Hadoop FileSystem helpers for any storage that Spark can write to."""

from collections import defaultdict
from uuid import uuid4

from pyspark.sql import SparkSession

# Entries created by this process, keyed by directory URL. Nothing else is ever deleted.
_CREATED_IN_THIS_RUN: dict[str, set[str]] = defaultdict(set)


class Folder:
    """A directory on a local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._storage = self._entry(".").getFileSystem(hadoop_conf)
        self.url = self._storage.makeQualified(self._entry(".")).toString()
        self._own_names = _CREATED_IN_THIS_RUN[self.url]

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self.contains(".")

    def names(self, subdir: str = ".") -> list[str]:
        """List the sorted entry names in this directory or a subdirectory; empty if it is missing."""
        dir_path = self._entry(subdir)
        if not self._storage.exists(dir_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._storage.listStatus(dir_path)
        )

    def contains(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._storage.exists(self._entry(name))

    def bytes_in(self, name: str) -> int:
        """Return the total size in bytes of the files in a subdirectory."""
        return self._storage.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._storage.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically, without overwriting an existing one."""
        temp_name = self.new_name(f"{name}.draft")
        stream = self._storage.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            self.rename(temp_name, name)
        except FileExistsError:
            self.remove_own(temp_name)
            raise

    def new_name(self, prefix: str) -> str:
        """Generate a unique name owned by this run. Only owned entries can be deleted."""
        name = f"{prefix}-{uuid4().hex}"
        self._own_names.add(name)
        return name

    def own_names(self) -> set[str]:
        """Return the entries that this run has created in the directory and not deleted."""
        return set(self._own_names)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target exists. Ownership of the entry is unchanged."""
        target = self._entry(new_name)
        if self._storage.exists(target) or not self._storage.rename(
            self._entry(name), target
        ):
            raise FileExistsError(
                f"{self.path_of(new_name)} was created by another writer"
            )
        self._own_names.discard(new_name)
        if name in self._own_names:
            self._own_names.remove(name)
            self._own_names.add(new_name)

    def remove_own(self, name: str) -> None:
        """Delete an entry created by this run."""
        self._require_own(name)
        self._storage.delete(self._entry(name), True)
        self._own_names.remove(name)

    def remove_own_at_exit(self, name: str) -> None:
        """Delete an entry created by this run when the application exits, if it still exists."""
        self._require_own(name)
        self._storage.deleteOnExit(self._entry(name))

    def _require_own(self, name: str) -> None:
        if name not in self._own_names:
            raise PermissionError(f"{self.path_of(name)} was not made by this run")

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))
