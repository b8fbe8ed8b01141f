"""Ordered window functions that scale to groups of any size.

A native window function sorts each group in a single task. This module range-partitions rows by
group and sort order instead, so a large group spans several partitions. The window is evaluated
within each partition, then adjusted with a carryover from the group's other partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from filmledger.sources.scratch import checkpoint_partitions, materialize

_GROUP = "_group"
_PARTITION_ID = "_slice"
_ROW_ID = "_place"


@dataclass(frozen=True, eq=False)
class WindowColumn:
    """A window function over ``value``, evaluated in three phases.

    Each phase reads only a single partition or the per-partition summaries.
    """

    value: Column

    def summary(self, value: Column) -> Column:
        """Return the partial aggregate of a group's rows within one partition."""
        raise NotImplementedError

    def carried(self, summary: Column, partition_window: WindowSpec) -> Column:
        """Compute a partition's carryover from its group's per-partition summaries."""
        raise NotImplementedError

    def result(
        self, value: Column, carryover: Column, row_window: WindowSpec
    ) -> Column:
        """Compute a row's result. ``carryover`` is null if the group is in a single partition."""
        raise NotImplementedError


class RunningSum(WindowColumn):
    """Cumulative sum up to and including the current row; null until the first non-null value."""

    def summary(self, value: Column) -> Column:
        return F.sum(value)

    def carried(self, summary: Column, partition_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            partition_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def result(
        self, value: Column, carryover: Column, row_window: WindowSpec
    ) -> Column:
        local_sum = F.sum(value).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return coalesce(carryover + local_sum, carryover, local_sum)


class GroupSum(WindowColumn):
    """Sum over the whole group."""

    def summary(self, value: Column) -> Column:
        return F.sum(value)

    def carried(self, summary: Column, partition_window: WindowSpec) -> Column:
        return F.sum(summary).over(_unbounded_frame(partition_window))

    def result(
        self, value: Column, carryover: Column, row_window: WindowSpec
    ) -> Column:
        return coalesce(carryover, F.sum(value).over(_unbounded_frame(row_window)))


class Lag(WindowColumn):
    """Value from the previous row; null for the group's first row."""

    def summary(self, value: Column) -> Column:
        return max_by(value, _ROW_ID)

    def carried(self, summary: Column, partition_window: WindowSpec) -> Column:
        return lag(summary).over(partition_window)

    def result(
        self, value: Column, carryover: Column, row_window: WindowSpec
    ) -> Column:
        is_first_in_partition = lag(_ROW_ID).over(row_window).isNull()
        return when(is_first_in_partition, carryover).otherwise(
            lag(value).over(row_window)
        )


class Lead(WindowColumn):
    """Value from the next row; null for the group's last row."""

    def summary(self, value: Column) -> Column:
        return min_by(value, _ROW_ID)

    def carried(self, summary: Column, partition_window: WindowSpec) -> Column:
        return lead(summary).over(partition_window)

    def result(
        self, value: Column, carryover: Column, row_window: WindowSpec
    ) -> Column:
        is_last_in_partition = lead(_ROW_ID).over(row_window).isNull()
        return when(is_last_in_partition, carryover).otherwise(
            lead(value).over(row_window)
        )


def row_number() -> WindowColumn:
    """Return the 1-based row number within each group, as a 64-bit integer."""
    return RunningSum(lit(1))


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **columns: WindowColumn,
) -> DataFrame:
    """Add window columns grouped by ``keys``. ``order`` must be unique within each group."""
    value_columns = {f"_value_{name}": column.value for name, column in columns.items()}
    # A struct join key is null-safe; the literal keeps the struct non-empty when there are no keys.
    prepared = df.withColumns({**value_columns, _GROUP: struct(lit(0), *keys)})
    # Range boundaries are sampled, so materialize to give both reads below the same partitions.
    partitioned = materialize(_range_partition_and_sort(prepared, [*keys, *order]))

    row_window = Window.partitionBy(_PARTITION_ID, *keys).orderBy(_ROW_ID)
    result_columns = [
        column.result(col(f"_value_{name}"), col(f"_carried_{name}"), row_window).alias(
            name
        )
        for name, column in columns.items()
    ]
    # Only a partition's first and last groups can cross a boundary, so the broadcast has at most
    # two rows per partition.
    carryover = broadcast(_compute_partition_carryover(partitioned, columns))
    return partitioned.join(carryover, [_PARTITION_ID, _GROUP], "left").select(
        *df.columns, *result_columns
    )


def with_global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort all rows and add a 1-based global row number, ``position``, using a single sort."""
    partitioned = checkpoint_partitions(_range_partition_and_sort(df, order))
    partition_stats = partitioned.groupBy(_PARTITION_ID).agg(
        count("*").alias("size"), F.min(_ROW_ID).alias("first")
    )
    offsets, preceding_rows = [0], 0
    for partition in sorted(partition_stats.collect()):
        offsets += [0] * (partition[_PARTITION_ID] + 1 - len(offsets))
        offsets[partition[_PARTITION_ID]] = preceding_rows + 1 - partition["first"]
        preceding_rows += partition["size"]
    position = col(_ROW_ID) + get(lit(offsets), col(_PARTITION_ID))
    return partitioned.select(position.alias("position"), *df.columns)


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumns(
        {_PARTITION_ID: spark_partition_id(), _ROW_ID: monotonically_increasing_id()}
    )


def _compute_partition_carryover(
    partitioned: DataFrame, columns: Mapping[str, WindowColumn]
) -> DataFrame:
    summaries = partitioned.groupBy(_PARTITION_ID, _GROUP).agg(
        *(
            column.summary(col(f"_value_{name}")).alias(name)
            for name, column in columns.items()
        )
    )
    partition_window = Window.partitionBy(_GROUP).orderBy(_PARTITION_ID)
    carryover_columns = [
        column.carried(col(name), partition_window).alias(f"_carried_{name}")
        for name, column in columns.items()
    ]
    spans_partitions = (count("*").over(_unbounded_frame(partition_window)) > 1).alias(
        "_is_cut"
    )
    return (
        summaries.select(_PARTITION_ID, _GROUP, spans_partitions, *carryover_columns)
        .filter("_is_cut")
        .drop("_is_cut")
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
