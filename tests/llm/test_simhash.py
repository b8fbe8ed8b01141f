"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups against brute force."""

from random import Random

import numpy as np
import xxhash
from pyspark.sql.functions import explode, lit

from filmledger.llm.bk_trees import build_trees, search_trees
from filmledger.llm.hamming_groups import TreeLimits, hamming_components
from filmledger.llm.queries import simhash_groups
from filmledger.llm.simhash import SimHash
from tests import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_prose,
    load_sample_documents,
    with_clashing_columns,
)
from tests.rows import create_df, to_sorted_tuples


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected(fingerprints, radius=4):
    """Map each key to its connected component, linking fingerprints within Hamming ``radius``."""
    edges = [
        (a, b)
        for a, fingerprint_a in fingerprints.items()
        for b, fingerprint_b in fingerprints.items()
        if (fingerprint_a ^ fingerprint_b).bit_count() <= radius
    ]
    return brute_force.find_connected_components(edges)


def generate_clustered_fingerprints(seed, n_clusters, cluster_size, n_flips, bits=64):
    """Generate distinct fingerprints by flipping ``n_flips`` bits of random cluster centres."""
    rng, fingerprints = Random(seed), set()
    for centre in (rng.getrandbits(64) for _ in range(n_clusters)):
        for _ in range(cluster_size):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64 - bits, 64), n_flips))
            )
    return sorted(fingerprints)


def test_bk_trees_match_sequential_insertion_and_search_finds_all_neighbours():
    trees = [generate_clustered_fingerprints(n, 5, 30, 3) for n in range(3)] + [[7]]
    nodes = np.array(sum(trees, []), np.uint64)
    offsets = np.cumsum([0, *map(len, trees)])
    expected_slots = []
    for tree in trees:
        children = {-1: 0}
        for index, value in enumerate(tree[1:], 1):
            parent = 0
            while (
                slot := parent * 65 + (value ^ tree[parent]).bit_count()
            ) in children:
                parent = children[slot]
            children[slot] = index
        expected_slots += children
    slots = build_trees(nodes, offsets)
    assert slots.tolist() == expected_slots

    tree_ids = np.repeat(np.arange(len(trees)), np.diff(offsets))
    probes, hits = search_trees(nodes, slots, offsets, nodes, tree_ids, radius=4)
    expected_pairs = [
        (a, b) for tree in trees for a in tree for b in tree if (a ^ b).bit_count() <= 4
    ]
    assert sorted(zip(probes.tolist(), hits.tolist())) == sorted(expected_pairs)


def test_splitting_dense_clusters_into_small_trees_preserves_components(
    spark, as_if_large
):
    chain = [(1 << 4 * step) - 1 for step in range(17)]
    unsigned = np.array(
        generate_clustered_fingerprints(1, 30, 8, 3)
        + generate_clustered_fingerprints(2, 1, 400, 5, 40)
        + chain,
        np.uint64,
    )
    fingerprints = dict(zip(unsigned.view(np.int64).tolist(), unsigned.tolist()))
    fingerprints_df = create_df(spark, "fingerprint long", zip(fingerprints))
    components_df = hamming_components(
        fingerprints_df, 4, TreeLimits(tree_nodes=100, broadcast_nodes=0)
    )
    groups = connected(fingerprints).items()
    assert to_sorted_tuples(components_df) == sorted(
        (key, min(group)) for key, group in groups if len(group) > 1
    )


def test_sample_groups_match_all_pairs_comparison(spark, data_dir):
    fingerprints = {
        doc_id: simhash(row["text"])
        for doc_id, row in load_sample_documents(data_dir).items()
    }
    groups = connected(fingerprints)
    assert to_sorted_tuples(simhash_groups(spark, data_dir)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in sorted(fingerprints)
    ]


def test_fingerprints_of_edge_case_and_very_long_texts_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A b c d a B c d",
        generate_prose(1, 200_000),
    ]
    fingerprint_col = SimHash().fingerprint(spark, "text")
    actual = to_sorted_tuples(
        create_documents_df(spark, enumerate(texts)).select(
            "doc_id", fingerprint_col.alias("bits")
        )
    )
    assert [bits % 2**64 for _, bits in actual] == list(map(simhash, texts))


def test_deduplicate_keeps_one_row_per_group_regardless_of_ids_and_columns(spark):
    text = generate_prose(1, 3_000)
    other_text = generate_prose(2, 50)
    rows = [
        (None, text),
        (5, text + " more"),
        (7, text),
        (8, None),
        (9, " "),
        (None, other_text),
    ]
    rows += [(3, "same id"), (3, "other text")]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    assert to_sorted_tuples(SimHash().groups(docs_df), "doc_id", "component_id") == [
        *[(None, None), (None, 5), (3, 3), (3, 3)],
        *[(5, 5), (7, 5), (8, 8), (9, 8)],
    ]
    deduplicated_df = SimHash().deduplicate(
        docs_df.withColumn("copy", explode(lit(["b", "a", "a"])))
    )
    expected = [
        (None, other_text),
        (3, "other text"),
        (3, "same id"),
        (5, text + " more"),
        (8, None),
    ]
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text", "copy") == [
        (*row, "a") for row in expected
    ]
    assert_clashing_columns_preserved(deduplicated_df.collect())


def test_handles_empty_input(spark):
    assert SimHash().deduplicate(create_documents_df(spark, [])).collect() == []
