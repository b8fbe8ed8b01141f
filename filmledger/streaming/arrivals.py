"""Deduplication of redelivered rows in a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch it appears in. Requires ``update`` mode.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas an aggregation
    combines them map-side. ``current_timestamp`` is constant within a micro-batch, even on replay,
    so a row is new if all its occurrences have the same timestamp.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg(is_new.alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
