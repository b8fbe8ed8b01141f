"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key; null keys form one group.

    The remaining columns break ties, so the result is deterministic. Partial aggregation runs
    before the shuffle, so even a hot key shuffles only one row per task. Select the columns you
    need first, as all columns are shuffled.
    """
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(
        F.max(struct(*order, *other_columns)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*rows.columns)
