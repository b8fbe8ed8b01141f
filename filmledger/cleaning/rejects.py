"""Quarantine records dropped during cleaning, with a reason, so every record is accounted for."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from filmledger.cleaning.films import validate_records
from filmledger.ingestion.records import latest_records
from filmledger.operators.latest import latest_per_key
from filmledger.schemas import RECORD_ORDER
from filmledger.sources.tables import VersionedTable

log = logging.getLogger(__name__)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return each distinct rejected record, unchanged, with the first matching ``reason``.

    The reasons are ``null_id``, ``superseded``, ``null_title``, ``too_sparse`` and
    ``not_released``. All joins are on ``record_id`` to avoid skew from films with many records.
    """
    validation_results = (
        validate_records(records)
        .select("record_id", "id", "non_null_values", "flaw")
        .distinct()
    )
    latest = latest_records(
        records.select("id", *RECORD_ORDER, lit(True).alias("is_latest"))
    )
    reason = (
        when(col("id").isNull(), "null_id")
        .when(col("is_latest").isNull(), "superseded")
        .otherwise(col("flaw"))
    )
    rejection_reasons = (
        validation_results.join(
            latest.select("record_id", "is_latest"), "record_id", "left"
        )
        .select("record_id", reason.alias("reason"), "non_null_values")
        .filter(col("reason").isNotNull())
    )
    return latest_per_key(records, ["record_id"], []).join(
        rejection_reasons, "record_id"
    )


def quarantine_rejects(
    records: DataFrame, quarantine: VersionedTable
) -> dict[str, int]:
    """Overwrite the quarantine table with the rejects, then log and return counts by reason."""
    rejected = quarantine.replace(get_rejected_records(records))
    counts = dict(sorted(rejected.groupBy("reason").count().collect()))
    for reason, count in counts.items():
        log.info("cleaning dropped %d records as %s", count, reason)
    return counts
