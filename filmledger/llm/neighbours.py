"""Approximate nearest neighbour search by cosine similarity, with one LSH Forest per shard."""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    ifnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from filmledger.llm.arrays import flat_values
from filmledger.llm.batches import prepare_workers
from filmledger.llm.hash_forest import ForestConfig, HashForest
from filmledger.sources.scratch import materialize

_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]
)
_VALUES_PER_PARTITION = 4 << 20
_FIRST_PASS_RECALL = 0.2


@dataclass(frozen=True)
class NeighbourSearch:
    """Searches every shard with every block of queries and merges the per-shard top-k results.

    A low-recall first pass finds a lower bound on each query's k-th best cosine. The second pass
    uses that global bound to stop early in every shard, rather than the shard's own, much lower,
    k-th best score. Shards and blocks are hash-partitioned by id, so similar vectors do not cause
    skew.
    """

    forest: ForestConfig = ForestConfig()
    part_rows: int = 8_192
    """The target row count per shard or block; reduced for high-dimensional vectors."""
    id_column: str = "vec_id"
    vector_column: str = "embedding"

    def nearest(self, queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
        """Return each query's ``k`` nearest vectors: ``query_id``, ``rank``, id, exact ``score``.

        A query never matches a vector with the same id or a different dimension, and gets fewer
        rows if there are fewer candidates. Ties go to the lower id. Rows with a null id are
        ignored, as are vectors that are null, empty, zero, or contain a null or non-finite value.
        Duplicate ids are resolved by keeping the lexicographically smallest vector.
        """
        if k < 1:
            raise ValueError("k must be positive")
        prepare_workers(vectors.sparkSession)
        valid_vectors, num_shards = self._stored_in_parts(vectors)
        valid_queries, num_blocks = self._stored_in_parts(queries)

        def search_all_shards(query_df: DataFrame, config: ForestConfig) -> DataFrame:
            def search(block: pa.Table, shard: pa.Table) -> pa.Table:
                return _search_shard(block, shard, config, k)

            group_keys = ["length", "shard", "block"]
            query_blocks = query_df.withColumns(
                {
                    "block": _hash_partition_id(num_blocks),
                    "shard": _explode_partition_ids(num_shards),
                }
            )
            shards = valid_vectors.withColumns(
                {
                    "block": _explode_partition_ids(num_blocks),
                    "shard": _hash_partition_id(num_shards),
                }
            )
            cogrouped = query_blocks.groupBy(*group_keys).cogroup(
                shards.groupBy(*group_keys)
            )
            return cogrouped.applyInArrow(
                search, "query_id long, id long, score double"
            )

        first_pass_config = replace(
            self.forest, recall=min(self.forest.recall, _FIRST_PASS_RECALL)
        )
        no_bound = lit(-math.inf)
        first_pass = materialize(
            _top_k_per_query(
                search_all_shards(
                    valid_queries.withColumn("floor", no_bound), first_pass_config
                ),
                k,
            )
        )
        min_scores = first_pass.filter(col("rank") == k).select(
            col("query_id").alias("id"), "score"
        )
        bounded_queries = valid_queries.join(min_scores, "id", "left").withColumn(
            "floor", ifnull("score", no_bound)
        )
        # Reduce each pass to its top k within the tasks before merging the two.
        candidates = first_pass.union(
            _top_k_per_query(search_all_shards(bounded_queries, self.forest), k)
        )
        merged = candidates.groupBy("query_id", "id").agg(F.max("score").alias("score"))
        return _top_k_per_query(merged, k).select(
            "query_id", "rank", col("id").alias(self.id_column), "score"
        )

    def recall(
        self, queries: DataFrame, vectors: DataFrame, k: int = 5
    ) -> float | None:
        """Return recall@k over the queries, or None if they have no neighbours.

        The ground truth comes from a forest that never stops early and so scores every vector.
        """
        exhaustive = replace(self, forest=ForestConfig(trees=1, recall=1))
        retrieved = self.nearest(queries, vectors, k).withColumn("hit", lit(1))
        ground_truth = exhaustive.nearest(queries, vectors, k)
        joined = ground_truth.join(retrieved, ["query_id", self.id_column], "left")
        return joined.agg(avg(zeroifnull("hit"))).first()[0]

    def _stored_in_parts(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialise the valid, deduplicated rows and return them with their partition count."""
        projected = df.select(
            col(self.id_column).cast("long").alias("id"),
            col(self.vector_column).alias("vector"),
        )
        valid_df = materialize(
            projected.filter(
                col("id").isNotNull() & exists("vector", lambda value: value != 0)
            )
            .filter(forall("vector", lambda value: F.abs(value) < math.inf))
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
            .withColumn("length", size("vector"))
        )
        num_rows, num_values = valid_df.agg(count("*"), F.sum("length")).first()
        return valid_df, math.ceil(
            max(num_rows / self.part_rows, (num_values or 1) / _VALUES_PER_PARTITION)
        )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _search_shard(
    block: pa.Table, shard: pa.Table, config: ForestConfig, k: int
) -> pa.Table:
    if not (block.num_rows and shard.num_rows):
        return _RESULT_SCHEMA.empty_table()
    query_ids, queries = _ids_and_vectors(block)
    forest = HashForest(*_ids_and_vectors(shard), config)
    ids, scores = zip(*forest.search(query_ids, queries, block["floor"].to_numpy(), k))
    hit_query_ids = np.repeat(query_ids, list(map(len, ids)))
    return pa.table(
        [hit_query_ids, np.concatenate(ids), np.concatenate(scores)],
        schema=_RESULT_SCHEMA,
    )


def _ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values, _ = flat_values(table["vector"].combine_chunks())
    return table["id"].to_numpy(), values.reshape(table.num_rows, -1)
