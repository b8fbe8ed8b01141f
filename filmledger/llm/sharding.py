"""Partition documents into size-bounded shards by extendible hashing (Fagin et al., 1979).

Every row has a 62-bit hash, and a bucket holds the rows that share a hash prefix. Only oversized
buckets are split, on their next bit. Adding data therefore splits some shards in two, and never
moves rows between the others.

A prefix is encoded as an integer with a leading 1 bit, which also encodes its length: the root
bucket is 1, and bucket n splits into 2n and 2n + 1. A row's *address* is its full hash in this
encoding.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    xxhash64,
)

from filmledger.llm.corpus import unpack_rows
from filmledger.operators.ordered import row_number, with_window_columns
from filmledger.operators.skew import broadcast_if_small
from filmledger.sources.scratch import Workspace, materialize

# The high bits come from the key and the low bits from the text, so a hot key can still be split.
_KEY_BITS, _TEXT_BITS = 40, 22
_HASH_BITS = _KEY_BITS + _TEXT_BITS
_BITS_PER_PASS = 6


@dataclass(frozen=True)
class Sharder:
    """Builds a directory of buckets, assigns rows to shards, and writes one file per shard."""

    max_bytes: int = 16 << 20
    """The maximum size of a shard's text, in UTF-8 bytes."""
    key_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if self.max_bytes < 1:
            raise ValueError("max_bytes must be positive")

    def size(self) -> Column:
        """Return the size of a row's text in bytes, or 0 if it is null."""
        return coalesce(octet_length(self.text_column), lit(0)).cast("long")

    def directory(self, docs_df: DataFrame) -> DataFrame:
        """Return each non-empty ``bucket`` with ``depth``, ``rows``, ``bytes`` and ``largest``."""
        size = self.size()
        entries_df = docs_df.select(
            *(self._address().alias(name) for name in ("bucket", "lowest", "highest")),
            lit(1).alias("rows"),
            size.alias("bytes"),
            size.alias("largest"),
        )
        with Workspace(docs_df.sparkSession) as workspace:
            buckets_df = reduce(
                DataFrame.union, self._split(workspace.store(entries_df), workspace)
            )
            return workspace.keep(
                buckets_df.select("bucket", "depth", "rows", "bytes", "largest")
            )

    def assign(self, docs_df: DataFrame, directory_df: DataFrame) -> DataFrame:
        """Add a ``shard`` column, named by hash prefix, to the rows the directory was built from.

        Null keys are hashed like any other value, and null text counts as zero bytes. Every
        duplicate row counts towards the size; if duplicates alone exceed the limit, their bucket
        overflows into shards with a numeric suffix. A shard exceeds the limit only if it consists
        of a single oversized row.
        """
        depths = [
            depth for (depth,) in directory_df.select("depth").distinct().collect()
        ]
        prefixes = [
            shiftright(self._address(), _HASH_BITS - depth) for depth in depths or [0]
        ]
        bucketed_df = docs_df.select(
            struct("*").alias("row"), explode(array(*prefixes)).alias("bucket")
        ).join(broadcast_if_small(directory_df), "bucket")

        shard_name = concat(lit("b"), substr(F.bin("bucket"), lit(2)))
        is_overflow = (col("bytes") > self.max_bytes) & (col("rows") > 1)
        regular_df = unpack_rows(
            bucketed_df.filter(~is_overflow), docs_df.columns, {"shard": shard_name}
        )
        if directory_df.filter(is_overflow).isEmpty():
            return regular_df
        duplicates_df = materialize(
            bucketed_df.filter(is_overflow).withColumn(
                "copy", monotonically_increasing_id()
            )
        )
        numbered_df = with_window_columns(
            duplicates_df, ["bucket"], ["copy"], place=row_number()
        )
        suffix = expr(f"(place - 1) div greatest({self.max_bytes} div largest, 1)")
        overflow_df = unpack_rows(
            numbered_df, docs_df.columns, {"shard": concat_ws("-", shard_name, suffix)}
        )
        return regular_df.union(overflow_df)

    def write(self, docs_df: DataFrame, path: str) -> DataFrame:
        """Write one Parquet file per ``shard=<name>`` partition, plus the ``_directory`` table.

        The path must not already exist. Returns the rows read back from it, with their shard.
        """
        directory_df = self.directory(docs_df)
        sharded_df = self.assign(docs_df, directory_df)
        sharded_df.repartition("shard").write.partitionBy("shard").parquet(path)
        directory_df.write.parquet(f"{path}/_directory")
        return docs_df.sparkSession.read.schema(sharded_df.schema).parquet(path)

    def buckets_of(self, directory_df: DataFrame, key: Column) -> DataFrame:
        """Return the buckets (usually one) that may contain ``key``.

        ``key`` must have the same type as the key column.
        """
        prefix_length = least("depth", lit(_KEY_BITS))
        return directory_df.filter(
            _hash_prefix(_key_bits(key), _KEY_BITS - prefix_length)
            == _hash_prefix(col("bucket"), col("depth") - prefix_length)
        )

    def _split(
        self, entries_df: DataFrame, workspace: Workspace
    ) -> Iterator[DataFrame]:
        """Yield the leaf buckets found in each pass. A pass aggregates several depths at once."""
        total_bytes = entries_df.agg(F.sum("bytes")).first()[0] or 0
        min_depth = 0
        max_depth = math.ceil(total_bytes / self.max_bytes).bit_length()
        sibling_window = Window.partitionBy(shiftright("bucket", 1))
        needs_split = self._splits(col("bytes"), col("lowest"), col("highest"))
        parent_needs_split = self._splits(
            *(
                agg.over(sibling_window)
                for agg in (F.sum("bytes"), F.min("lowest"), F.max("highest"))
            )
        )
        while True:
            max_depth = min(max_depth + _BITS_PER_PASS, _HASH_BITS)
            deepest_prefix = shiftright("bucket", _HASH_BITS - max_depth)
            totals_df = _totals(entries_df, deepest_prefix.alias("bucket"))
            levels_df = totals_df.withColumn(
                "depth", explode(sequence(lit(min_depth), lit(max_depth)))
            )
            ancestor = _hash_prefix(col("bucket"), max_depth - col("depth")).alias(
                "bucket"
            )
            # Checking the parent is enough: if it splits, so do all of its ancestors.
            reachable_df = workspace.store(
                _totals(levels_df, ancestor, "depth")
                .withColumn("is_reached", parent_needs_split | (col("depth") == 0))
                .filter("is_reached")
            )
            yield reachable_df.filter(~needs_split)
            pending_df = reachable_df.filter(needs_split & (col("depth") == max_depth))
            if pending_df.isEmpty():
                return
            parents_df = pending_df.select(col("bucket").alias("above"))
            entries_df = workspace.store(
                entries_df.join(parents_df, deepest_prefix == col("above"), "left_semi")
            )
            min_depth = max_depth + 1

    def _splits(self, size: Column, min_address: Column, max_address: Column) -> Column:
        return (size > self.max_bytes) & (min_address < max_address)

    def _address(self) -> Column:
        text_bits = shiftrightunsigned(xxhash64(self.text_column), 64 - _TEXT_BITS)
        return shiftleft(_key_bits(col(self.key_column)), _TEXT_BITS) + text_bits


def _key_bits(key: Column) -> Column:
    return shiftrightunsigned(xxhash64(key), 64 - _KEY_BITS) + (1 << _KEY_BITS)


def _hash_prefix(bits: Column, shift: Column) -> Column:
    return call_function("shiftright", bits, shift)


def _totals(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.max("largest").alias("largest"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
