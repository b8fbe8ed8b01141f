"""Tests for sharding by extendible hashing, using recursive bucket splitting as reference."""

from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import length, lit, xxhash64

from filmledger.llm.queries import document_shards
from filmledger.llm.sharding import Sharder
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_documents_df,
    load_sample_documents,
    with_clashing_columns,
)
from tests.rows import to_sorted_tuples, values

SHARDER = Sharder(max_bytes=1_000)


def get_shard_assignments(docs_df):
    return dict(
        to_sorted_tuples(
            SHARDER.assign(docs_df, SHARDER.directory(docs_df)), "doc_id", "shard"
        )
    )


def test_splits_only_oversized_buckets_and_new_data_only_refines_shards(
    spark, as_if_large
):
    rng = Random(1)
    # Two large texts never fit in one shard, so some prefixes need several splitting passes.
    docs_df = create_documents_df(
        spark, [(n, "x" * rng.choice([5, 20, 600])) for n in range(900)]
    )

    def split_bucket(rows, prefix):
        if sum(size for _, _, size in rows) <= 1_000:
            return {doc_id: f"b{prefix}" for doc_id, _, _ in rows}
        child_buckets = [
            [row for row in rows if row[1] >> (63 - len(prefix)) & 1 == bit]
            for bit in (0, 1)
        ]
        return split_bucket(child_buckets[0], prefix + "0") | split_bucket(
            child_buckets[1], prefix + "1"
        )

    shards = get_shard_assignments(docs_df)
    assert shards == split_bucket(
        docs_df.select("doc_id", xxhash64("doc_id"), length("text")).collect(), ""
    )
    assert max(map(len, shards.values())) > 15
    subset_shards = get_shard_assignments(docs_df.filter("doc_id < 300"))
    assert all(
        shards[doc_id].startswith(shard) for doc_id, shard in subset_shards.items()
    )


def test_files_respect_size_limit_with_hot_keys_duplicates_and_edge_case_rows(
    spark, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((None, f"é{n:048}") for n in range(90)),
        *[(-7, "y" * 300)] * 10,
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    path = str(tmp_path / "shards")
    written_df = SHARDER.write(docs_df.withColumn("shard", lit(1)), path)
    assert to_sorted_tuples(written_df, "doc_id", "text") == to_sorted_tuples(
        docs_df, "doc_id", "text"
    )
    assert_clashing_columns_preserved(written_df.collect())

    shard_counts_by_key = defaultdict(Counter)
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        (file,) = shard_dir.glob("*.parquet")
        shard_rows = pq.ParquetFile(file).read().to_pylist()
        size = sum(len((row["text"] or "").encode()) for row in shard_rows)
        assert size <= 1_000 or len(shard_rows) == 1
        for row in shard_rows:
            shard_counts_by_key[row["doc_id"]][
                shard_dir.name.removeprefix("shard=b")
            ] += 1
    assert sorted(shard_counts_by_key[-7].values()) == [1, 3, 3, 3]

    directory_df = spark.read.parquet(f"{path}/_directory")
    for key in (3, None):
        buckets = values(
            SHARDER.buckets_of(directory_df, lit(key).cast("long")), "bucket"
        )
        assert {f"{bucket:b}"[1:] for bucket in buckets} == set(
            shard_counts_by_key[key]
        )


def test_handles_empty_input_and_rejects_existing_path(spark, tmp_path):
    assert (
        SHARDER.write(create_documents_df(spark, []), str(tmp_path / "none")).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        SHARDER.write(create_documents_df(spark, []), str(tmp_path))


def test_assigns_each_sample_document_to_one_shard(spark, data_dir):
    expected_sizes = sorted(
        (doc_id, len(row["text"].encode()))
        for doc_id, row in load_sample_documents(data_dir).items()
    )
    assert (
        to_sorted_tuples(document_shards(spark, data_dir), "doc_id", "n_bytes")
        == expected_sizes
    )
