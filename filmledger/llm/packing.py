"""Packing tokenised documents into fixed-length training sequences."""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from filmledger.llm.corpus import unpack_rows
from filmledger.llm.packing_plan import Pattern, plan_sequences
from filmledger.llm.tokens import ID_TYPE, pack_ids, token_count
from filmledger.operators.ordered import with_global_row_number
from filmledger.sources.scratch import materialize

_SLOTS_SCHEMA = (
    "size int, first_place long, last_place long, first_sequence long, per_sequence int"
)


@dataclass(frozen=True)
class SequencePacker:
    """Splits documents into chunks, bin-packs the chunks, and assembles the resulting sequences."""

    window: int = 2_048
    """The maximum number of tokens per sequence."""
    end_id: int = 1
    """The end-of-sequence (EOS) token id appended to every document."""
    depth: int = 3
    """The maximum chunks per pattern in the least-squares solver; residuals have no limit."""
    size_classes: int = 256
    """Lengths are rounded up to at most this many size classes, which bounds the plan's size."""

    def __post_init__(self) -> None:
        if min(self.window, self.depth, self.size_classes) < 1:
            raise ValueError("window, depth and size_classes must be positive")

    def cut(
        self, docs: DataFrame, ids: Column | str, id_column: str = "doc_id"
    ) -> DataFrame:
        """Append EOS to each row's token ids and split them into full windows and a remainder.

        Each chunk has the row's id, its ``start`` and ``length``, its ``ids``, and ``doc_tokens``.
        Null or empty ids produce a chunk containing only EOS. Every row is processed, including
        duplicates and rows with a null id.
        """
        ids_with_eos = concat(coalesce(ids, lit(b"")), lit(pack_ids([self.end_id])))
        num_tokens = token_count("closed")
        starts = sequence(lit(0).cast("long"), num_tokens - 1, lit(self.window))
        first_byte = (col("start") * ID_TYPE.itemsize + 1).cast("int")
        return (
            docs.select(col(id_column).alias("doc"), ids_with_eos.alias("closed"))
            .select(
                "doc",
                "closed",
                num_tokens.alias("doc_tokens"),
                explode(starts).alias("start"),
            )
            .select(
                col("doc").alias(id_column),
                "start",
                least(col("doc_tokens") - col("start"), lit(self.window)).alias(
                    "length"
                ),
                substring("closed", first_byte, self.window * ID_TYPE.itemsize).alias(
                    "ids"
                ),
                "doc_tokens",
            )
        )

    def place(self, chunks: DataFrame) -> DataFrame:
        """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence.

        Chunks need a ``length`` between 1 and the window size; all their columns are preserved.
        Only a size histogram is collected for the planner. Chunks of each size are then numbered by
        a distributed sort on a hash of their columns, and the row number determines the sequence.
        """
        spark = chunks.sparkSession
        length = col("length")
        size = when(
            length.between(1, self.window), ceil(length * self._capacity / self.window)
        )
        keyed_chunks = materialize(
            chunks.select(
                monotonically_increasing_id().alias("piece"),
                size.cast("int").alias("size"),
                length.cast("long").alias("length"),
                xxhash64(struct("*").cast("string")).alias("lot"),
                struct("*").alias("row"),
            )
        )
        slots = _slots(spark, plan_sequences(self._histogram(keyed_chunks), self.depth))
        assignments = _assign_to_sequences(
            with_global_row_number(keyed_chunks.drop("row"), ["size", "lot", "piece"]),
            slots,
        )
        assigned_chunks = keyed_chunks.select("piece", "row").join(assignments, "piece")
        output_columns = {name: col(name) for name in ("sequence_id", "offset")}
        return unpack_rows(assigned_chunks, chunks.columns, output_columns)

    def assemble(self, assigned_chunks: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence with its ``ids``, unpadded token count and chunk offsets.

        A sequence is padded to the window size, unless its length is a power of two.
        """
        sorted_chunks = array_sort(collect_list(struct("offset", "ids")))
        sequences = assigned_chunks.groupBy("sequence_id").agg(
            sorted_chunks.alias("pieces"), F.sum("length").alias("tokens")
        )
        num_tokens = col("tokens")
        padded_length = when(bit_count(num_tokens) == 1, num_tokens).otherwise(
            self.window
        )
        ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
        padded_ids = rpad(
            ids, (padded_length * ID_TYPE.itemsize).cast("int"), lit(pack_ids([pad_id]))
        )
        return sequences.select(
            "sequence_id",
            padded_ids.alias("ids"),
            num_tokens,
            col("pieces.offset").alias("offsets"),
        )

    @property
    def _capacity(self) -> int:
        """The size class of a full window."""
        return self.window // math.ceil(self.window / self.size_classes)

    def _histogram(self, chunks: DataFrame) -> np.ndarray:
        histogram = np.zeros(self._capacity + 1, np.int64)
        for size, count in chunks.groupBy("size").count().collect():
            if size is None:
                raise ValueError(
                    f"{count} pieces have no length from 1 to {self.window}"
                )
            histogram[size] = count
        return histogram


def _slots(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Build a lookup table from chunk row-number ranges to sequences, per pattern and size."""
    allocations, num_sequences = [], 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        allocations += [
            (size, num_sequences, count, repeats)
            for size, count in Counter(pattern).items()
        ]
        num_sequences += repeats
    slots, num_assigned = [], 0
    for size, first_sequence, count, repeats in sorted(allocations):
        slots.append(
            (
                size,
                num_assigned + 1,
                num_assigned + count * repeats,
                first_sequence,
                count,
            )
        )
        num_assigned += count * repeats
    return spark.createDataFrame(slots, _SLOTS_SCHEMA)


def _assign_to_sequences(numbered_chunks: DataFrame, slots: DataFrame) -> DataFrame:
    sequence_id = expr("first_sequence + (position - first_place) div per_sequence")
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("position"))
    )
    # Safe to broadcast: a plan has only a few patterns per size class, whatever the chunk count.
    return (
        numbered_chunks.join(broadcast(slots), "size")
        .filter(col("position").between(col("first_place"), col("last_place")))
        .withColumn("sequence_id", sequence_id)
        .select(
            "piece", "sequence_id", (cumulative_length - col("length")).alias("offset")
        )
    )
