"""Making this library importable in the executors' Python workers."""

from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from io import BytesIO
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from filmledger.sources.files import Folder
from filmledger.sources.scratch import shared_folder

_PACKAGE = "filmledger"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipped_contexts_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so they do not need it installed."""
    with _shipped_contexts_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        folder = Folder(spark, shared_folder(spark))
        archive_name = f"{_PACKAGE}-{uuid4().hex}.zip"
        folder.create_file(archive_name, _build_package_archive())
        folder.remove_own_at_exit(archive_name)
        spark.sparkContext.addPyFile(f"{folder.url}/{archive_name}")
        _shipped_contexts.add(spark.sparkContext)


def _build_package_archive() -> bytes:
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for path, source in _walk_files(files(_PACKAGE), _PACKAGE):
            archive.writestr(path, source.read_bytes())
    return buffer.getvalue()


def _walk_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_file():
            yield f"{prefix}/{entry.name}", entry
        elif entry.name != "__pycache__":
            yield from _walk_files(entry, f"{prefix}/{entry.name}")
