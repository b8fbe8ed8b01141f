"""Top-N operators, global and per group, that avoid sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from filmledger.operators.skew import shuffle_partitions

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_BUCKETS_PER_RANK = 4
# Only the largest groups get a cutoff, to bound the broadcast size. The rest are not filtered.
_MAX_CUTOFFS = 10_000


def top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position``, using a bounded heap per task."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn("position", row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``position``.

    For small ``n``, Spark limits each group within each task before the shuffle. Above the window
    group limit threshold it does not, so groups are salted and limited per salt value first.
    """

    def limit_per_group(
        candidates: DataFrame, partition_keys: Sequence[Column | str]
    ) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
        return candidates.withColumn("position", position).filter(col("position") <= n)

    if n > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        salt = pmod(xxhash64(*df.columns), lit(shuffle_partitions(df)))
        df = limit_per_group(df, [*keys, salt])
    return limit_per_group(df, keys)


def prefilter_top_n_candidates(
    df: DataFrame, keys: Sequence[str], sort_column: str, id_column: str, n: int
) -> DataFrame:
    """Keep the rows that could be among the ``n`` lowest ``sort_column`` values of their group.

    A first pass hashes each group into buckets by ``id_column`` and takes each bucket's minimum.
    The n-th smallest minimum is a cutoff that no top-N row can exceed. This pass only aggregates
    numbers, without sorting the input, and leaves few rows per group for the subsequent sort.
    """
    bucket = pmod(xxhash64(id_column), lit(_BUCKETS_PER_RANK * n))
    cutoffs = (
        df.groupBy(*keys, bucket)
        .agg(F.min(sort_column).alias("best"), count("*").alias("size"))
        .groupBy(*keys)
        .agg(
            get(sort_array(collect_list("best")), n - 1).alias("_bar"),
            F.sum("size").alias("size"),
        )
        .orderBy(desc("size"))
        .limit(_MAX_CUTOFFS)
        .select(*keys, "_bar")
    )
    within_cutoff = col("_bar").isNull() | (col(sort_column) <= col("_bar"))
    return (
        df.join(broadcast(cutoffs), list(keys), "left")
        .filter(within_cutoff)
        .drop("_bar")
    )
