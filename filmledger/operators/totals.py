"""Global and per-key aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def with_global_aggregates(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add one column per aggregate, computed over the whole DataFrame.

    The aggregates are evaluated once as a scalar subquery and passed to the tasks as a constant,
    which avoids joining or shuffling the rows.
    """
    agg_struct = struct(*(value.alias(name) for name, value in aggregates.items()))
    totals = rows.agg(agg_struct).scalar()
    return rows.withColumn("_totals", totals).select(*rows.columns, "_totals.*")


def sums_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Group by ``key`` and sum every other column."""
    return rows.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name != key)
    )
