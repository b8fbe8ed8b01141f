"""An exact set-similarity join."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    md5,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from filmledger.operators.skew import salted_join, tiled_join
from filmledger.sources.scratch import materialize


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``sets`` has a unique ``id`` and distinct ``items``; sets with fewer than ``min_size`` items are
    ignored. The result has each row's columns except ``items`` as structs ``a`` and ``b``, lower id
    first, plus the ``shared`` item count and ``similarity``. Identical sets are deduplicated before
    comparison and expanded again in the result.
    """
    content_hash = unhex(md5(to_json(sort_array("items")))).alias("content")
    sets = sets.filter(F.size("items") >= min_size)
    hashed_rows = materialize(
        sets.select(content_hash, struct(*sets.drop("items").columns).alias("row"))
    )
    distinct_sets = materialize(
        sets.groupBy(content_hash.alias("id")).agg(
            first("items").alias("items"), count("*").alias("copies")
        )
    )
    duplicate_pairs = distinct_sets.filter(col("copies") > 1).select("id", "id")
    candidates = generate_candidate_pairs(distinct_sets, threshold, min_size).union(
        duplicate_pairs
    )
    pairs = materialize(_verify_candidates(candidates, distinct_sets, threshold))
    for side in ("a", "b"):
        pairs = tiled_join(pairs, hashed_rows.toDF(f"id_{side}", side), [f"id_{side}"])

    is_ordered = col("a.id") < col("b.id")
    return pairs.filter(is_ordered | (col("id_a") != col("id_b"))).select(
        when(is_ordered, col("a")).otherwise(col("b")).alias("a"),
        when(is_ordered, col("b")).otherwise(col("a")).alias("b"),
        "shared",
        "similarity",
    )


def generate_candidate_pairs(
    sets: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Generate candidate pairs (``id_a``, ``id_b``) of distinct sets, with no false negatives.

    Extends prefix filtering (Xiao, Wang, Lin and Yu, 2008). Rank each set's items by descending
    frequency: if two sets share k items, the b + 1 rarest of these have a rank of at least k - b in
    both. When hashed into b bins, two of them must collide. The join key is therefore a pair of
    rare items, so one shared item is not enough to match, yet each set has only about as many keys
    as items.
    """
    rank = col("number")
    size = col("size")
    level = col("level")
    # The overlap of two similar sets is at least this fraction of the sum of their sizes.
    min_overlap_ratio = threshold / (1 + threshold)

    def get_bin_level(smaller_size: Column) -> Column:
        """Return a pair's bin level: floor(log2) of the smaller set's minimum overlap."""
        return length(F.bin(_ceil_fraction(min_overlap_ratio, 2 * smaller_size))) - 1

    min_partner_size = greatest(_ceil_fraction(threshold, size), lit(min_size))
    num_bins = when(level == 0, 0).otherwise(ceil(F.pow(2, level - 2)))
    prefixes = (
        _rank_items_by_frequency(sets)
        .withColumn(
            "level",
            explode(sequence(get_bin_level(min_partner_size), get_bin_level(size))),
        )
        .withColumn("number", rank + num_bins)
        .filter(rank >= _ceil_fraction(min_overlap_ratio, size + min_partner_size))
        .groupBy("id", "size", "level", pmod("item", greatest(num_bins, lit(1))))
        .agg(collect_list(struct("item", "number")).alias("bin"))
    )
    # At level 0 a single shared item can be enough, so pair each item with itself.
    first_item = col("first.item")
    second_item = col("second.item")
    keyed_sets = materialize(
        prefixes.withColumn("first", explode("bin"))
        .withColumn("second", explode("bin"))
        .filter(
            when(level == 0, first_item == second_item).otherwise(
                first_item < second_item
            )
        )
        .select(
            xxhash64(level, first_item, second_item).alias("key"),
            "size",
            "id",
            least("first.number", "second.number").alias("number"),
        )
    )
    smaller_side = keyed_sets.filter(
        rank >= _ceil_fraction(min_overlap_ratio, 2 * size)
    ).select("key", struct("size", "id", "number").alias("other"))
    # The sets are distinct, so the larger one has at least one item outside the overlap.
    larger_side = keyed_sets.filter(
        size > _ceil_fraction(min_overlap_ratio, size + min_partner_size)
    )
    return (
        tiled_join(larger_side, smaller_side, ["key"])
        .filter(struct("other.size", "other.id") < struct("size", "id"))
        .filter(
            least(rank, "other.number")
            >= _ceil_fraction(min_overlap_ratio, size + col("other.size"))
        )
        .select(col("other.id").alias("id_a"), col("id").alias("id_b"))
        .distinct()
    )


def _verify_candidates(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(
            sets.select("id", "items").toDF(f"id_{side}", side), f"id_{side}"
        )
    intersection_size = col("shared")
    union_size = F.size("a") + F.size("b") - intersection_size
    return (
        pairs.withColumn("shared", F.size(array_intersect("a", "b")))
        .filter(intersection_size >= _ceil_fraction(threshold, union_size))
        .select(
            "id_a",
            "id_b",
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
    )


def _rank_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Rank each set's items by descending frequency, dropping items that occur in only one set.

    Items are hashed before the shuffle. A hash collision can only add a false positive, which
    verification removes.
    """
    exploded = sets.select(
        "id", F.size("items").alias("size"), explode("items").alias("item")
    )
    hashed_items = exploded.withColumn("item", xxhash64("item"))
    shared_item_counts = hashed_items.groupBy("item").count().filter(col("count") > 1)
    rank = row_number().over(Window.partitionBy("id").orderBy(desc("count"), "item"))
    return salted_join(hashed_items, shared_item_counts, ["item"]).select(
        *hashed_items.columns, rank.alias("number")
    )


def _ceil_fraction(fraction: Fraction, value: Column) -> Column:
    """Compute ``ceil(fraction * value)`` exactly, using integer arithmetic."""
    scaled = value.cast("long") * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", scaled, lit(fraction.denominator))
