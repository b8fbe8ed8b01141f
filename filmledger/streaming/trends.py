"""Streaming jobs that incrementally maintain aggregates over the raw records."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    nullifzero,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from filmledger.cleaning.films import is_released_with_title
from filmledger.functions.dates import week_start
from filmledger.functions.text import has_text
from filmledger.ingestion.records import latest_records
from filmledger.operators.totals import sums_per_key
from filmledger.schemas import RECORD_ORDER
from filmledger.streaming.arrivals import deduplicate_stream
from filmledger.streaming.job import StreamJob
from filmledger.streaming.keyed import KeyedTable

_MONEY_COLUMNS = ("budget", "revenue")


class FranchiseTotalsStream(StreamJob):
    """Maintain each franchise's released film count, total budget and total revenue.

    The job stores each film's contribution. Each batch retracts the previous contributions of the
    films it updates and adds their current ones, so only the affected franchises are written.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._films = KeyedTable(self._table("films"), latest_records)
        self._totals = KeyedTable(
            self._table("totals"), partial(sums_per_key, key="franchise")
        )

    def changes(self, records: DataFrame) -> DataFrame:
        collection_name = col("belongs_to_collection.name")
        franchise = when(
            is_released_with_title() & has_text(collection_name), collection_name
        )
        nonzero_amounts = (
            nullifzero(column).alias(column) for column in _MONEY_COLUMNS
        )
        return records.filter(col("id").isNotNull()).select(
            "id", *RECORD_ORDER, franchise.alias("franchise"), *nonzero_amounts
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._films.update(batch_df, batch_id)
        incoming_df = self._films.changes_of(batch_id)
        before_df = self._films.lookup_before(incoming_df.select("id"), batch_id)
        after_df = latest_records(incoming_df.unionByName(before_df))
        deltas = _signed_contributions(after_df, sign=1).union(
            _signed_contributions(before_df, sign=-1)
        )
        self._totals.update(deltas, batch_id)

    def result(self) -> DataFrame:
        # A total that overflows a long reads as null and recovers once the input is corrected.
        total_columns = (
            when(col(f"with_{name}") > 0, col(name).try_cast("long")).alias(
                f"total_{name}"
            )
            for name in _MONEY_COLUMNS
        )
        franchises = self._totals.read().filter(col("movie_count") > 0)
        return franchises.select("franchise", "movie_count", *total_columns)


def _signed_contributions(films: DataFrame, sign: int) -> DataFrame:
    amounts: dict[str, Column] = {"movie_count": lit(1)}
    for column in _MONEY_COLUMNS:
        amounts[column] = zeroifnull(column).cast("decimal(38,0)")
        amounts[f"with_{column}"] = isnotnull(column).cast("int")
    signed_amounts = ((sign * amount).alias(name) for name, amount in amounts.items())
    return films.dropna(subset="franchise").select("franchise", *signed_amounts)


class WeeklyVotesStream(StreamJob):
    """Maintain each film's weekly vote gain and peak popularity from raw records."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._weeks = KeyedTable(self._table("weeks"), _merge_weekly_aggregates)

    def changes(self, records: DataFrame) -> DataFrame:
        valid_df = records.filter(isnotnull("id") & isnotnull("vote_count"))
        return deduplicate_stream(
            valid_df.select("id", *RECORD_ORDER, "vote_count", "popularity")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        vote_snapshot = struct(*RECORD_ORDER, "vote_count")
        partial_aggregates = batch_df.select(
            "id",
            week_start("fetched_at").alias("week_start"),
            lit(1).alias("fetches"),
            vote_snapshot.alias("first"),
            vote_snapshot.alias("last"),
            col("popularity").alias("peak_popularity"),
        )
        self._weeks.update(partial_aggregates, batch_id)

    def result(self) -> DataFrame:
        first_votes = col("first.vote_count")
        last_votes = col("last.vote_count")
        return self._weeks.read().select(
            "id",
            "week_start",
            "fetches",
            first_votes.alias("first_votes"),
            last_votes.alias("last_votes"),
            try_subtract(last_votes, first_votes).alias("vote_gain"),
            "peak_popularity",
        )


def _merge_weekly_aggregates(weeks: DataFrame) -> DataFrame:
    return weeks.groupBy("id", "week_start").agg(
        F.sum("fetches").alias("fetches"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("peak_popularity").alias("peak_popularity"),
    )
