"""Near-duplicate document clustering using LSH banding followed by edit distance verification."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    lit,
    log1p,
    md5,
    pmod,
    sequence,
    struct,
    transform,
    unhex,
    xxhash64,
)

from filmledger.llm.batches import valid_text
from filmledger.llm.edit_embedding import EditEmbedding
from filmledger.operators.components import connected_components
from filmledger.operators.skew import Salting, broadcast_if_small, salted_join
from filmledger.sources.scratch import keeps_only_its_result, materialize

# A tile holds about a million characters, counting a fixed overhead of 2,000 per text.
_TILE_WEIGHT, _TEXT_WEIGHT = 1_000_000, 2_000
_LINK_SCHEMA = pa.schema([("member", pa.binary()), ("other", pa.binary())])


@keeps_only_its_result
def near_copy_classes(
    docs: DataFrame,
    embedding: EditEmbedding = EditEmbedding(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and, as ``class_id``, the lowest id in its near-duplicate cluster.

    Two texts are linked if they share a band and their exact edit distance is within the
    embedding's limits. Identical texts, including null and empty ones, are processed once. Each
    bucket's members are first verified against a pivot. Only those left outside the bucket's
    largest cluster are then compared with members of similar length, so no link is missed and the
    full set of candidate pairs is never materialised.

    Duplicate rows are preserved. A cluster whose ids are all null gets a null ``class_id``.
    """
    text = valid_text(text_column)
    rows = docs.select(
        col(id_column).alias("id"), unhex(md5(text)).alias("member"), text.alias("text")
    )
    fingerprint = embedding.fingerprint(docs.sparkSession, "text").alias("fingerprint")
    fingerprints = materialize(
        rows.select("id", "member", F.length("text").alias("length"), fingerprint)
    )
    buckets = _find_candidate_buckets(fingerprints.drop("id").distinct(), embedding)
    candidate_keys = broadcast_if_small(
        materialize(buckets.select("member").distinct())
    )
    texts = materialize(
        rows.drop("id").join(candidate_keys, "member", "left_semi").distinct()
    )

    links = materialize(_link_to_pivots(buckets, texts, embedding))
    members = materialize(_with_cluster(buckets, links))
    links = links.union(materialize(_link_across_clusters(members, texts, embedding)))
    clustered = materialize(_with_cluster(fingerprints.select("id", "member"), links))
    cluster_ids = clustered.groupBy("class").agg(F.min("id").alias("class_id"))
    return salted_join(clustered, cluster_ids, ["class"]).select(
        col("id").alias(id_column), "class_id"
    )


def split_by_length(length: Column, min_similarity: float, bucket: Column) -> Column:
    """Assign a text to two sub-buckets by length, so that possible near-duplicates share one.

    The shorter of two near-duplicates is at least ``min_similarity`` times as long as the other.
    The sub-buckets come from two grids over the log of the length, offset by half a cell.
    """
    half_width = 1e-9 - math.log(min_similarity)
    cells = (
        floor((log1p(length) + shift) / (2 * half_width)) for shift in (0, half_width)
    )
    return array(
        *(xxhash64(bucket, lit(grid), cell) for grid, cell in enumerate(cells))
    )


def _find_candidate_buckets(
    fingerprints: DataFrame, embedding: EditEmbedding
) -> DataFrame:
    """Return the members of all non-singleton buckets, each with its bucket's ``pivot``."""
    entries = fingerprints.withColumn("bucket", explode(embedding.bands("fingerprint")))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("member").alias("pivot"), count("*").alias("size")
    )
    candidate_buckets = materialize(bucket_stats.filter(col("size") > 1))
    salting = Salting.of_sizes(candidate_buckets, ["bucket"], "size")
    return materialize(
        salting.join(salting.scatter(entries), candidate_buckets.drop("size"))
    )


def _link_to_pivots(
    buckets: DataFrame, texts: DataFrame, embedding: EditEmbedding
) -> DataFrame:
    non_pivots = buckets.filter(col("member") != col("pivot"))
    pairs = materialize(
        non_pivots.select("member", col("pivot").alias("other")).distinct()
    )
    salting = Salting.measure(pairs, ["other"])
    with_texts = salting.join(
        salting.scatter(pairs.join(texts, "member")), texts.toDF("other", "other_text")
    )
    edit_distance = embedding.verified_edits(texts.sparkSession, "text", "other_text")
    return with_texts.filter(edit_distance.isNotNull()).select(*_LINK_SCHEMA.names)


def _with_cluster(df: DataFrame, links: DataFrame) -> DataFrame:
    endpoints = explode(array("member", "other")).alias("member")
    components = connected_components(
        links.select(endpoints, col("other").alias("group")).distinct()
    )
    joined = salted_join(df, components, ["member"], "left")
    return joined.select(*df.columns, coalesce("component", "member").alias("class"))


def _link_across_clusters(
    members: DataFrame, texts: DataFrame, embedding: EditEmbedding
) -> DataFrame:
    """Compare members outside a bucket's largest cluster with its members of similar length.

    Both sides are split into tiles of bounded size.
    """
    length_buckets = partial(split_by_length, col("length"), embedding.min_similarity)
    members = members.withColumn("bucket", explode(length_buckets(col("bucket"))))
    weight = F.sum(col("length") + _TEXT_WEIGHT).alias("weight")
    multi_cluster_buckets = (
        members.groupBy("bucket", "class")
        .agg(weight)
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "class")).alias("largest"),
            F.sum("weight").alias("weight"),
        )
        .filter(col("weight") > col("largest.weight"))
    )
    candidates = salted_join(members, multi_cluster_buckets, ["bucket"]).join(
        texts, "member"
    )
    num_candidate_tiles = ceil(col("weight") / _TILE_WEIGHT)
    num_probe_tiles = ceil((col("weight") - col("largest.weight")) / _TILE_WEIGHT)
    buckets = flatten(transform(embedding.bands("fingerprint"), length_buckets)).alias(
        "buckets"
    )
    tile_members = collect_list(struct("class", "text", buckets))
    member_hash = xxhash64("member")
    probe_tiles = (
        candidates.filter(col("class") != col("largest.class"))
        .groupBy("bucket", "weight", pmod(member_hash, num_probe_tiles).alias("party"))
        .agg(tile_members.alias("visitors"))
        .withColumn("tile", explode(sequence(lit(0), num_candidate_tiles - 1)))
    )
    candidate_tiles = (
        candidates.groupBy(
            "bucket",
            "weight",
            "largest",
            pmod(member_hash, num_candidate_tiles).alias("tile"),
        )
        .agg(tile_members.alias("hosts"))
        .withColumn("party", explode(sequence(lit(0), num_probe_tiles - 1)))
    )
    return (
        probe_tiles.join(candidate_tiles, ["bucket", "party", "tile"])
        .select("bucket", "visitors", "hosts")
        .mapInArrow(
            partial(_compare_tiles, embedding=embedding), "member binary, other binary"
        )
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], embedding: EditEmbedding
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [
            link
            for row in batch.to_pylist()
            for link in _find_new_links(embedding, **row)
        ]
        yield pa.RecordBatch.from_pylist(links, _LINK_SCHEMA)


def _find_new_links(
    embedding: EditEmbedding, bucket: int, visitors: list[dict], hosts: list[dict]
) -> Iterator[dict]:
    """Yield one link per cluster merge. Texts are compared only in the first bucket they share."""
    parents: dict[bytes, bytes] = {}

    def find_root(member: dict) -> bytes:
        label = member["class"]
        while label in parents:
            label = parents[label]
        member["class"] = label
        return label

    for probe, candidate in product(visitors, hosts):
        probe_root = find_root(probe)
        candidate_root = find_root(candidate)
        shared_buckets = (
            a for a, b in zip(probe["buckets"], candidate["buckets"]) if a == b
        )
        if probe_root != candidate_root and next(shared_buckets, bucket) == bucket:
            if embedding.edits_between(probe["text"], candidate["text"]) is not None:
                parents[probe_root] = candidate_root
                yield {"member": probe_root, "other": candidate_root}
