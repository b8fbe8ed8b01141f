"""Find the first occurrence of each duplicate key in a corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    posexplode,
    struct,
    when,
)

from filmledger.llm.corpus import DOC_KEY
from filmledger.operators.skew import shuffle_partitions
from filmledger.sources.scratch import Workspace

# A key is hot if its row count exceeds a quarter of the average shuffle partition's.
_HOT_KEYS_PER_PARTITION = 4
_SAMPLES_PER_HOT_KEY = 32


def place() -> Column:
    """Return an occurrence's location (document key and ``position``), sortable in corpus order."""
    return struct(*DOC_KEY, "position")


def find_duplicate_occurrences(
    occurrences_df: DataFrame, keys: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Return each duplicate's location, with the first occurrence of each key in ``firsts``.

    The key columns must share a type and be hierarchical: rows that match on one key also match on
    all preceding keys. A null key has no first occurrence, and all later keys must be null too.

    Occurrences are linked to the first one rather than to each other, so even a key found in a
    third of all documents causes no pairwise blow-up. Such hot keys are aggregated map-side and
    broadcast. Each row is then shuffled at most once, by its first non-hot key, which also
    co-locates it with all rows that share a later key. ``occurrences_df`` is scanned several times
    and should be materialized. The result is only valid for the lifetime of the workspace.
    """
    first_cols = [f"first_{key}" for key in keys]
    hot_keys_df = workspace.store(_first_occurrences_of_hot_keys(occurrences_df, keys))
    df = occurrences_df
    for level, (key, first_col) in enumerate(zip(keys, first_cols)):
        level_df = (
            hot_keys_df.filter(col("level") == level).drop("level").toDF(key, first_col)
        )
        df = df.join(broadcast(level_df), key, "left")
    non_hot_keys = (
        when(isnull(first_col), col(key)) for key, first_col in zip(keys, first_cols)
    )
    df = df.withColumn("route", coalesce(*non_hot_keys))

    # All windows reuse one sort, since each is partitioned by a prefix of the sort columns.
    shuffled_df = (
        df.dropna(subset="route")
        .repartition("route")
        .sortWithinPartitions("route", *keys)
    )
    for level, (key, first_col) in enumerate(zip(keys, first_cols)):
        min_location = F.min(place()).over(
            Window.partitionBy("route", *keys[: level + 1])
        )
        shuffled_df = shuffled_df.withColumn(
            first_col, when(isnotnull(key), coalesce(first_col, min_location))
        )
    return (
        shuffled_df.union(df.filter(isnull("route")))
        .filter(col(first_cols[0]) < place())
        .select(*DOC_KEY, "position", array(*first_cols).alias("firsts"))
    )


def _first_occurrences_of_hot_keys(
    occurrences_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Detect hot keys by sampling and return the first occurrence of each.

    The result has only a few rows per shuffle partition, since each hot key must account for a
    minimum share of the sample. Sampling only decides whether a key takes the broadcast or the
    shuffle path. Both paths see all rows, so it does not affect correctness.
    """
    max_hot_keys = _HOT_KEYS_PER_PARTITION * shuffle_partitions(occurrences_df)
    row_count = max(occurrences_df.count(), 1)
    sample_size = min(row_count, max_hot_keys * _SAMPLES_PER_HOT_KEY)
    exploded_keys = posexplode(array(*keys)).alias("level", "key")
    sample_df = (
        occurrences_df.sample(sample_size / row_count, seed=0)
        .select(exploded_keys)
        .dropna()
    )
    hot_keys_df = (
        sample_df.groupBy("level", "key")
        .count()
        .filter(col("count") > sample_size / max_hot_keys)
    )
    return (
        occurrences_df.select(*DOC_KEY, "position", exploded_keys)
        .join(broadcast(hot_keys_df), ["level", "key"], "left_semi")
        .groupBy("level", "key")
        .agg(F.min(place()).alias("first"))
    )
