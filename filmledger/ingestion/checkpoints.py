"""Maintenance of raw record tables: compaction, upserts and daily backfills."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    make_dt_interval,
    to_date,
    when,
)

from filmledger.functions.responses import succeeded
from filmledger.ingestion.records import (
    latest_records,
    get_valid_documents,
    with_film_fields,
)
from filmledger.operators.latest import latest_per_key
from filmledger.schemas import RAW_RECORD, RECORD_ORDER
from filmledger.sources.scratch import materialize
from filmledger.sources.tables import VersionedTable

log = logging.getLogger(__name__)


def compact(checkpoint: VersionedTable) -> DataFrame:
    """Overwrite the checkpoint with the latest record per film and return the stored result.

    Old versions and aborted writes from this run are deleted afterwards. Folders left by other runs
    are only logged, because a concurrent reader or writer may still be using them.
    """
    compacted = checkpoint.replace(latest_records(checkpoint.read()))
    checkpoint.remove_own_unused_folders()
    for folder in checkpoint.unused_folders():
        log.warning("%s is no part of the checkpoint and can be cleared", folder)
    return compacted


def upsert(cache: VersionedTable, records: DataFrame) -> DataFrame:
    """Upsert records into a table keyed by film id, never replacing a newer record with an older.

    Returns the merged table with the ``action`` taken for each film: ``inserted``, ``updated``,
    ``stale`` (the incoming record was older) or ``kept`` (no incoming record).
    """
    existing = cache.read()
    stored_at = col("stored_at")
    action = (
        when(stored_at.isNull(), "inserted")
        .when(col("fetched_at") >= stored_at, "updated")
        .otherwise("stale")
    )
    incoming = materialize(
        latest_records(records.filter(col("id").isNotNull()))
        .join(existing.select("id", col("fetched_at").alias("stored_at")), "id", "left")
        .select(*existing.columns, action.alias("action"))
    )
    upserts = incoming.filter(col("action") != "stale").drop("action")
    merged = cache.replace(
        upserts.unionByName(existing.join(upserts, "id", "left_anti"))
    )
    return merged.join(incoming.select("id", "action"), "id", "left").fillna(
        {"action": "kept"}
    )


class DailyCheckpoints:
    """Raw records partitioned by fetch day, holding the latest record per film and day.

    The table metadata stores each day's count of successful calls at load time. This detects both
    days that an interrupted run did not load and days with late-arriving data.
    """

    def __init__(self, table: VersionedTable) -> None:
        self.table = table

    def backfill(self, responses: DataFrame, days_per_step: int = 31) -> list[date]:
        """Load missing or stale daily partitions and return their dates.

        Each step is committed on completion, so an interruption loses at most one step of work.
        """
        counts = _count_calls_per_day(responses)
        loaded_counts = self.table.notes()
        pending = sorted(
            day for day, count in counts.items() if loaded_counts.get(day) != count
        )
        for start in range(0, len(pending), days_per_step):
            self._load(
                responses,
                {day: counts[day] for day in pending[start : start + days_per_step]},
            )
        if not self.table.exists():
            self._load(responses, {})
        return [date.fromisoformat(day) for day in pending]

    def reload(self, responses: DataFrame, days: Sequence[date]) -> None:
        """Force a reload of the given days, leaving all other partitions unchanged."""
        iso_days = [day.isoformat() for day in days]
        counts = _count_calls_per_day(_filter_by_fetch_days(responses, iso_days))
        self._load(responses, {day: counts.get(day, "0") for day in iso_days})

    def _load(self, responses: DataFrame, calls_per_day: dict[str, str]) -> None:
        days = list(calls_per_day)
        # Rebalance to avoid small files while still splitting a very large day across tasks.
        by_day = get_latest_daily_documents(
            _filter_by_fetch_days(responses, days)
        ).hint("rebalance", "fetch_day")
        records = with_film_fields(by_day).select(
            "fetch_day", "fetches", *RAW_RECORD.fieldNames()
        )
        self.table.replace_parts(records, col("fetch_day"), days, notes=calls_per_day)
        log.info("loaded %d fetch days into %s", len(days), self.table.path)


def _count_calls_per_day(responses: DataFrame) -> dict[str, str]:
    counts = (
        responses.filter(succeeded())
        .groupBy(to_date("fetched_at").cast("string"))
        .count()
    )
    return {day: str(count) for day, count in counts.collect()}


def _filter_by_fetch_days(responses: DataFrame, days: Sequence[str]) -> DataFrame:
    if not days:
        return responses.limit(0)
    # Unlike the isin filter, the range predicate is pushed down to Parquet to skip row groups.
    min_day, max_day = (
        lit(day).cast("timestamp_ntz") for day in (min(days), max(days))
    )
    in_range = col("fetched_at").between(
        min_day, max_day + make_dt_interval(days=lit(1))
    )
    return responses.filter(in_range & to_date("fetched_at").cast("string").isin(*days))


def get_latest_daily_documents(responses: DataFrame) -> DataFrame:
    """Return the latest document per film and fetch day, with that day's ``fetches`` count."""
    keys = ["fetch_day", "id"]
    documents = get_valid_documents(responses).dropna(subset="id")
    documents = documents.withColumn("fetch_day", to_date("fetched_at"))
    # Count separately: a distinct count in the same aggregation would shuffle every body.
    fetch_counts = documents.groupBy(*keys).agg(
        count_distinct("record_id").alias("fetches")
    )
    return latest_per_key(documents, keys, RECORD_ORDER).join(fetch_counts, keys)
