"""Input tables, each a Parquet file or directory named ``<name>.parquet`` in the data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filmledger import schemas
from filmledger.sources.files import Folder
from filmledger.sources.tables import MissingTableError


@dataclass(frozen=True)
class InputTable:
    """An input table and its declared schema."""

    name: str
    schema: StructType

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(self.schema).parquet(
            self._existing_path(spark, data_dir)
        )

    def read_or_empty(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        try:
            return self.read(spark, data_dir)
        except MissingTableError:
            return spark.createDataFrame([], self.schema)

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with the schema inferred from its files, for jobs that validate it."""
        return spark.read.parquet(self._existing_path(spark, data_dir))

    def append(self, rows: DataFrame, data_dir: str) -> None:
        """Append rows to the table, which must be a directory or not exist yet."""
        rows.to(self.schema).write.mode("append").parquet(self._path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 10_000
    ) -> DataFrame:
        """Stream the table's existing and new files; a large backlog spans many micro-batches."""
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # A literal path must be a directory, whereas a glob also matches a single file.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")

    def _path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def _existing_path(self, spark: SparkSession, data_dir: str) -> str:
        if not Folder(spark, self._path(data_dir)).exists():
            raise MissingTableError(f"there is no table {self._path(data_dir)}")
        return self._path(data_dir)


REQUESTS = InputTable("fetch_requests", schemas.REQUEST)
RESPONSES = InputTable("fetch_responses", schemas.RESPONSE)
RAW_MOVIES = InputTable("raw_movies", schemas.RAW_RECORD)
CATALOG = InputTable("movie_catalog", schemas.CATALOG)
SAVED_SEARCHES = InputTable("saved_searches", schemas.SAVED_SEARCH)
REPLIES = InputTable("service_replies", schemas.REPLY)
ARCHIVE = InputTable("archive_catalog", schemas.CATALOG)
TABLES = (REQUESTS, RESPONSES, RAW_MOVIES, CATALOG, SAVED_SEARCHES, REPLIES, ARCHIVE)
