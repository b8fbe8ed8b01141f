"""Streaming jobs that maintain the raw table, the catalog and the leaderboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filmledger.cleaning.films import validate_records, select_valid_records
from filmledger.functions.responses import succeeded
from filmledger.ingestion.records import ClassifiedResponses, latest_records
from filmledger.rankings.boards import (
    LEADERBOARD_COLUMNS,
    rank_top_entries,
    build_leaderboards,
)
from filmledger.sources.scratch import Workspace
from filmledger.streaming.job import StreamJob
from filmledger.streaming.keyed import KeyedTable


class IngestStream(StreamJob):
    """Upsert each film's latest nested record from responses and quarantine unparseable bodies."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._records = KeyedTable(self._table("records"), latest_records)
        self.unreadable = KeyedTable(
            self._table("unreadable"), lambda df: df.distinct()
        )

    def changes(self, responses: DataFrame) -> DataFrame:
        required_columns = [
            "response_id",
            "movie_id",
            "fetched_at",
            "http_status",
            "body",
        ]
        return responses.filter(succeeded()).select(*required_columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(self._spark):
            classified = ClassifiedResponses(batch_df)
            self._records.update(
                classified.records().dropna(subset="id"), batch_id, is_merged=True
            )
            self.unreadable.update(classified.unreadable(), batch_id, is_merged=True)

    def result(self) -> DataFrame:
        return self._records.read()


class CatalogStream(StreamJob):
    """Maintain the cleaned catalog from a stream of raw records.

    If a film's latest record is invalid, it is stored with its validation error and filtered out on
    read. It acts as a tombstone, preventing an older valid record from restoring the film.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._films = KeyedTable(self._table("films"), latest_records)

    def changes(self, records: DataFrame) -> DataFrame:
        return validate_records(records).filter(col("id").isNotNull())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._films.update(batch_df, batch_id)

    def result(self) -> DataFrame:
        return select_valid_records(self._films.read())


class LeaderboardStream(StreamJob):
    """Maintain the ten leaderboards, the job's only state, from cleaned films that arrive once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._boards = self._table("boards")

    def changes(self, films: DataFrame) -> DataFrame:
        metric_columns = [
            "budget_musd",
            "revenue_musd",
            "vote_count",
            "vote_average",
            "popularity",
        ]
        return films.select("id", "title", "release_date", *metric_columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        leaderboards = build_leaderboards(batch_df)
        if self._boards.exists():
            entries = leaderboards.unionByName(self._boards.read()).drop(
                "rank", "position"
            )
            leaderboards = rank_top_entries(entries.distinct())
        self._boards.replace(leaderboards)

    def result(self) -> DataFrame:
        return self._boards.read().select(*LEADERBOARD_COLUMNS)
