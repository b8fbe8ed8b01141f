"""Distributed exact ranks and medians.

Spark's built-in ``median`` collects all of a group's values in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from filmledger.operators.ordered import GroupSum, RunningSum, with_window_columns


def compute_value_rank_ranges(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ascending rank range of each distinct non-null value within its group.

    A value occupies ranks ``first_place`` to ``last_place`` out of the group's total, ``places``.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    count = col("count")
    ranked = with_window_columns(
        value_counts,
        keys,
        [value_col],
        last_place=RunningSum(count),
        places=GroupSum(count),
    )
    return ranked.withColumn("first_place", col("last_place") - count + 1).drop("count")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group that has non-null values.

    For an even count, the two middle values are averaged. Without keys the result always has one
    row, which is null if there are no values.
    """
    first_rank = col("first_place")
    last_rank = col("last_place")
    total_count = col("places")
    covers_median_rank = (2 * last_rank >= total_count) & (
        2 * (first_rank - 1) <= total_count
    )
    middle_values = compute_value_rank_ranges(df, keys, value_col).filter(
        covers_median_rank
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias(output_col))
