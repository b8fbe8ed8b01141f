"""Skew-resistant joins for tables with hot keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
Joining rows back to their own aggregate does not qualify, so such joins are salted here.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

HOT_KEY_ROWS_CONF = "spark.filmledger.hotKeyRows"
"""Session config key for the row count above which a key is salted across several tasks."""

_DEFAULT_HOT_KEY_ROWS = 20_000
# Any key beyond this limit has under a quarter of an average partition's rows and is not salted.
_HOT_KEYS_PER_PARTITION = 4
_MAX_BROADCAST_BYTES = 32 << 20
_SALT = "_salt"


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_key_rows(df: DataFrame) -> int:
    """Return the session's row count threshold above which a key is considered hot."""
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class Salting:
    """A table's salting plan: the hashes of its hot keys and the number of shards per hot key."""

    keys: tuple[str, ...]
    hot: tuple[int, ...] = ()
    shards: int = 1

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], at_most: int | None = None
    ) -> "Salting":
        """Detect hot keys, skipping the scan if the row count bound ``at_most`` rules them out."""
        if at_most is not None and at_most <= hot_key_rows(df):
            return cls(tuple(keys))
        key_counts = df.groupBy(xxhash64(*keys).alias("key")).agg(
            count("*").alias("size")
        )
        return cls._of_hashed_sizes(key_counts, keys)

    @classmethod
    def of_sizes(
        cls, key_counts: DataFrame, keys: Sequence[str], count_col: str
    ) -> "Salting":
        """Detect hot keys from precomputed row counts per key."""
        hashed_counts = key_counts.select(
            xxhash64(*keys).alias("key"), col(count_col).alias("size")
        )
        return cls._of_hashed_sizes(hashed_counts, keys)

    @classmethod
    def _of_hashed_sizes(cls, key_counts: DataFrame, keys: Sequence[str]) -> "Salting":
        threshold = hot_key_rows(key_counts)
        num_partitions = shuffle_partitions(key_counts)
        sorted_counts = key_counts.filter(col("size") > threshold).orderBy(desc("size"))
        hot_keys = sorted_counts.take(_HOT_KEYS_PER_PARTITION * num_partitions)
        if not hot_keys:
            return cls(tuple(keys))
        num_shards = min(math.ceil(hot_keys[0]["size"] / threshold), 4 * num_partitions)
        return cls(tuple(keys), tuple(row["key"] for row in hot_keys), num_shards)

    @property
    def columns(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return [*self.keys, _SALT] if self.hot else list(self.keys)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes the rows of hot keys across shards.

        The salt is a hash of the row, so it is deterministic across task retries. Rows with the
        same key should differ in some column, as identical rows go to the same shard.
        """
        if not self.hot:
            return df
        salt = pmod(xxhash64(*df.columns), lit(self.shards)).cast("int")
        return df.withColumn(_SALT, when(self.is_hot(), salt).otherwise(0))

    def join(
        self, salted_df: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join salted rows to a lookup table, replicating its hot-key rows to every shard."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would return the copies of unmatched lookup rows"
            )
        if self.hot:
            max_salt = when(self.is_hot(), self.shards - 1).otherwise(0)
            lookup = lookup.withColumn(_SALT, explode(sequence(lit(0), max_salt)))
        return salted_df.join(lookup, self.columns, how).drop(_SALT)

    def is_hot(self) -> Column:
        """Return a predicate for whether a row has a hot key; never null."""
        if not self.hot:
            return lit(False)
        quoted_keys = ", ".join(f"`{key}`" for key in self.keys)
        # A single SQL string takes one JVM call instead of one per value in the IN list.
        return expr(
            f"xxhash64({quoted_keys}) IN ({', '.join(f'{key_hash}L' for key_hash in self.hot)})"
        )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Join a skewed ``df`` to a lookup table with few rows per key, salting the hot keys.

    Equivalent to ``df.join(lookup, keys, how)``. Detecting hot keys takes an extra scan of the key
    columns, so ``df`` should be materialized or cheap to compute.
    """
    salting = Salting.measure(df, keys, at_most)
    return salting.join(salting.scatter(df), lookup, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table with a flat schema is small enough to broadcast."""
    column_sizes = (
        (
            zeroifnull(octet_length(df[name])) + 8
            if dtype in ("string", "binary")
            else lit(8)
        )
        for name, dtype in df.dtypes
    )
    return (df.agg(F.sum(sum(column_sizes))).first()[0] or 0) <= _MAX_BROADCAST_BYTES


def lookup_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join skewed rows to a materialized lookup, broadcasting it if small and salting otherwise."""
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys))
    return salted_join(df, lookup, keys)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough."""
    return broadcast(lookup) if fits_broadcast(lookup) else lookup


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two materialized tables, salting keys that produce many output rows."""
    left_counts, right_counts = (
        side.groupBy(*keys).agg(count("*").cast("double").alias(name))
        for side, name in ((left, "ours"), (right, "theirs"))
    )
    pair_counts = left_counts.join(right_counts, list(keys)).withColumn(
        "pairs", col("ours") * col("theirs")
    )
    left_salting = Salting.of_sizes(
        pair_counts.filter(col("ours") >= col("theirs")), keys, "pairs"
    )
    right_salting = Salting.of_sizes(
        pair_counts.filter(col("ours") < col("theirs")), keys, "pairs"
    )
    if not right_salting.hot:
        return left_salting.join(left_salting.scatter(left), right)
    # Salt each hot key on the side where it has more rows.
    is_hot_on_right = right_salting.is_hot()
    right_salted_result = right_salting.join(
        right_salting.scatter(right.filter(is_hot_on_right)),
        left.filter(is_hot_on_right),
    )
    left_salted_result = left_salting.join(
        left_salting.scatter(left.filter(~is_hot_on_right)),
        right.filter(~is_hot_on_right),
    )
    return left_salted_result.unionByName(right_salted_result)
