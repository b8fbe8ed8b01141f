"""Approximate actor statistics using fixed-size sketches, which avoid shuffling every name."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode_outer,
    spark_partition_id,
    zeroifnull,
)

from filmledger.functions.dates import decade
from filmledger.functions.text import split_distinct_names

# 2^16 HyperLogLog registers give a distinct count with a standard error of 0.4%.
_HLL_LG_CONFIG_K = 16
# A frequent-items sketch tracking k names has a count error of at most factor * total credits / k.
_SKETCH_ERROR_FACTOR = 3.5
# Pre-merge per-partition sketches into this many buckets so no single task merges them all.
_MERGE_BUCKETS = 256


def estimate_distinct_actors_by_decade(films: DataFrame) -> DataFrame:
    """Estimate per-decade and cumulative distinct actors, with exact film and credit counts."""
    cast_credits = films.filter(col("release_date").isNotNull()).select(
        decade("release_date").alias("decade"),
        posexplode_outer(split_distinct_names("cast_names")).alias("billing", "actor"),
    )
    decade_sketches = cast_credits.groupBy("decade").agg(
        count_if(zeroifnull("billing") == 0).alias("films"),
        count("actor").alias("credits"),
        hll_sketch_agg("actor", _HLL_LG_CONFIG_K).alias("sketch"),
    )
    # The unpartitioned window is safe because its input has only one row per decade.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("decade"))
    return decade_sketches.select(
        "decade",
        "films",
        "credits",
        hll_sketch_estimate("sketch").alias("actors"),
        hll_sketch_estimate(cumulative_sketch).alias("actors_to_date"),
    )


def find_frequent_actors(films: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every actor with at least ``min_share`` of all credits, using a frequent-items sketch.

    False positives are possible, but never below half of ``min_share``. The error in the
    estimated ``films`` count is at most ``min_share / 4`` of the total credits.
    """
    error_margin = min_share / 4
    max_items_tracked = lit(math.ceil(_SKETCH_ERROR_FACTOR / error_margin))
    partial_sketches = (
        films.select(explode(split_distinct_names("cast_names")).alias("actor"))
        .groupBy(spark_partition_id() % _MERGE_BUCKETS)
        .agg(
            call_function(
                "approx_top_k_accumulate", col("actor"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("credits"),
        )
    )
    # Group by a constant so that input without credits yields no row, and no sketch to evaluate.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("credits").alias("total_credits"),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), max_items_tracked)
    return merged_sketch.select(
        inline(estimates).alias("actor", "films"), "total_credits"
    ).filter(col("films") >= (min_share - error_margin) * col("total_credits"))
