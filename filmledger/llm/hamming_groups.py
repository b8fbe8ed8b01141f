"""Connected components of 64-bit fingerprints within a Hamming radius, using sharded BK-trees.

If the bits are split into radius + 1 bands, two fingerprints within the radius must match on at
least one band. Each fingerprint is therefore assigned to one shard per band and only searched for
there. A shard too large for one tree is split recursively on the bits that still vary among its
members. No matching pair is missed, and tree size stays bounded regardless of corpus size or skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftleft,
    transform,
    when,
    xxhash64,
)

from filmledger.llm.arrays import flat_values, chunk_slices
from filmledger.llm.batches import prepare_workers
from filmledger.llm.bk_trees import build_trees, label_components, search_trees
from filmledger.operators.components import connected_components
from filmledger.operators.skew import Salting
from filmledger.sources.scratch import Workspace

_PROBES_PER_BLOCK = 256
_PAIRS_PER_SEARCH = 1 << 20


@dataclass(frozen=True)
class TreeLimits:
    """Memory limits. They affect how the work is distributed, but never the result."""

    tree_nodes: int = 2_048
    """Maximum number of fingerprints per tree."""
    broadcast_nodes: int = 300_000
    """Maximum total nodes (12 bytes each) to broadcast. Above this, trees use a shuffle join."""


def hamming_components(
    fingerprints_df: DataFrame, radius: int, limits: TreeLimits = TreeLimits()
) -> DataFrame:
    """Return each ``fingerprint`` with a neighbour within ``radius``, and its ``component``.

    The input fingerprints must be distinct and should already be materialised.
    """
    if not 0 <= radius <= 10:
        raise ValueError("the radius must be from 0 to 10 bits")
    prepare_workers(fingerprints_df.sparkSession)
    with Workspace(fingerprints_df.sparkSession) as workspace:
        # Over 2**radius members must vary in more than radius bits, so every split makes progress.
        level_dfs = _shard_members(
            fingerprints_df, radius, max(limits.tree_nodes, 2**radius), workspace
        )
        members_df = reduce(DataFrame.union, level_dfs)
        trees_df = workspace.store(_build_shard_trees(members_df))
        if members_df.count() <= limits.broadcast_nodes:
            trees_df = broadcast(trees_df)
        searches_df = (
            _build_probe_blocks(members_df)
            .join(trees_df, "shard")
            .select("nodes", "slots", "probes")
        )
        groups_df = searches_df.mapInArrow(
            partial(_search_probe_blocks, radius=radius), "member long, group long"
        )
        # A retried task may produce different group labels, so materialise them before any shuffle.
        components_df = connected_components(workspace.store(groups_df).distinct())
        return workspace.keep(
            components_df.select(col("member").alias("fingerprint"), "component")
        )


def _shard_members(
    fingerprints_df: DataFrame, radius: int, max_shard_size: int, workspace: Workspace
) -> Iterator[DataFrame]:
    """For each split level, yield the members and size of shards with 2 to ``max_shard_size`` rows."""
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    is_oversized = col("size") > max_shard_size
    num_bands = radius + 1
    initial_masks = [
        sum(1 << bit for bit in range(band, 63, num_bands)) for band in range(num_bands)
    ]
    pending_df = fingerprints_df.select(
        lit(0).alias("shard"), "fingerprint", lit(initial_masks).alias("masks")
    )
    while True:
        assignments_df = pending_df.select(
            "shard", "fingerprint", explode("masks").alias("mask")
        ).select(
            xxhash64("shard", "mask", expr("fingerprint & mask")).alias("shard"),
            "fingerprint",
        )
        shards_df = workspace.store(
            assignments_df.groupBy("shard")
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .filter(col("size") > 1)
            .select(
                "shard",
                "size",
                when(is_oversized, _split_bit_masks(num_bands)).alias("masks"),
            )
        )
        salting = Salting.of_sizes(shards_df, ["shard"], "size")
        members_df = workspace.store(
            salting.join(salting.scatter(assignments_df), shards_df)
        )
        yield members_df.filter(~is_oversized).drop("masks")
        if shards_df.filter(is_oversized).isEmpty():
            return
        pending_df = members_df.filter(is_oversized)


def _split_bit_masks(num_bands: int) -> Column:
    """Distribute the set bits of the ``varying`` column round-robin across ``num_bands`` masks."""
    all_bits = array(*(shiftleft(lit(1).cast("long"), bit) for bit in range(64)))
    varying_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(col("varying")) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(varying_bits, lambda _, index: index % num_bands == band)
        return aggregate(
            band_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_bands - 1)), build_mask)


def _build_shard_trees(members_df: DataFrame) -> DataFrame:
    def compute_slots(trees: pa.Array) -> pa.Array:
        nodes, offsets = flat_values(trees)
        slots = build_trees(nodes.view(np.uint64), offsets)
        return pa.ListArray.from_arrays(offsets, pa.array(slots, pa.int32()))

    nodes_df = members_df.groupBy("shard").agg(
        collect_list("fingerprint").alias("nodes")
    )
    return nodes_df.withColumn("slots", arrow_udf(compute_slots, "array<int>")("nodes"))


def _build_probe_blocks(members_df: DataFrame) -> DataFrame:
    block_id = pmod(xxhash64("fingerprint"), ceil(col("size") / _PROBES_PER_BLOCK))
    return members_df.groupBy("shard", block_id).agg(
        collect_list("fingerprint").alias("probes")
    )


def _search_probe_blocks(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search each probe block, emitting local components so dense trees do not output every pair."""
    for batch in batches:
        sizes = [batch[name].value_lengths().to_numpy() for name in ("nodes", "probes")]
        for chunk in chunk_slices(
            np.multiply(*sizes, dtype=np.int64), _PAIRS_PER_SEARCH
        ):
            (nodes, offsets), (slots, _), (probes, _) = map(
                flat_values, batch[chunk].columns
            )
            probe_tree_ids = np.repeat(np.arange(len(offsets) - 1), sizes[1][chunk])
            left, right = search_trees(
                nodes.view(np.uint64),
                slots,
                offsets,
                probes.view(np.uint64),
                probe_tree_ids,
                radius,
            )
            groups = label_components(left[left < right], right[left < right])
            yield pa.record_batch(
                [column.view(np.int64) for column in groups], ["member", "group"]
            )
