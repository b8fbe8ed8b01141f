"""Incrementally update the published catalogue from newly fetched records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from filmledger.cleaning.films import validate_latest_records, select_valid_records
from filmledger.sources.scratch import materialize
from filmledger.sources.tables import VersionedTable


def merge_records(catalog: VersionedTable, records: DataFrame) -> DataFrame:
    """Upsert the films that pass validation and delete those that no longer do.

    Returns every film in the old or new table with its ``action``: ``inserted``, ``updated``,
    ``deleted`` or ``kept``. The catalogue is only joined against ids, so a small batch does not
    shuffle it. The merge is idempotent.
    """
    existing = catalog.read()
    incoming = materialize(validate_latest_records(records))
    valid_records = select_valid_records(incoming)
    catalog.replace(
        existing.join(incoming, "id", "left_anti").unionByName(valid_records)
    )

    matched_action = when(col("flaw").isNull(), "updated").otherwise("deleted")
    kept_or_deleted = (
        existing.join(
            incoming.select("id", matched_action.alias("action")), "id", "left"
        )
        .fillna({"action": "kept"})
        .filter(col("action") != "updated")
    )
    existing_ids = existing.select("id", lit("updated").alias("action"))
    upserted = valid_records.join(existing_ids, "id", "left").fillna(
        {"action": "inserted"}
    )
    return kept_or_deleted.unionByName(upserted)
