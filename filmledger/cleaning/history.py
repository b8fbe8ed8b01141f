"""Track changes to each film across fetches as a type 2 slowly changing dimension (SCD)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from filmledger.operators.ordered import (
    GroupSum,
    Lead,
    Lag,
    row_number,
    with_window_columns,
)
from filmledger.schemas import RECORD_ORDER

TRACKED_COLUMNS = ("title", "status", "budget", "revenue")


def build_change_history(
    records: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return one row per film version, a run of consecutive records with equal tracked values.

    A version is valid from its first fetch until the first fetch of the next version.
    """
    snapshots = (
        records.filter(col("id").isNotNull())
        .select("id", *RECORD_ORDER, struct(*tracked_columns).alias("state"))
        .distinct()
    )
    numbered_snapshots = with_window_columns(
        snapshots,
        ["id"],
        RECORD_ORDER,
        state_before=Lag(col("state")),
        place=row_number(),
        places=GroupSum(lit(1)),
    )
    changes = numbered_snapshots.filter(~col("state").eqNullSafe(col("state_before")))
    versions = with_window_columns(
        changes.drop("state_before"),
        ["id"],
        ["place"],
        version=row_number(),
        valid_to=Lead(col("fetched_at")),
        next_place=Lead(col("place")),
    )
    return versions.select(
        "id",
        col("version").cast("int"),
        "state.*",
        col("fetched_at").alias("valid_from"),
        "valid_to",
        (coalesce("next_place", col("places") + 1) - col("place")).alias("records"),
    )
