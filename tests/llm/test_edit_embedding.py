"""Test the edit embedding against a scalar reference and its clusters against all-pairs search."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from filmledger.llm.edit_embedding import EditEmbedding
from filmledger.llm.near_copies import near_copy_classes, split_by_length
from tests import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    vectorised_levenshtein,
    generate_prose,
    with_clashing_columns,
)
from tests.rows import create_df, to_sorted_tuples, values

EMBEDDING = EditEmbedding()


def add_random_typos(text, num_edits, seed):
    """Return the text with random synthetic deletions, substitutions and insertions."""
    rng = Random(seed)
    for _ in range(num_edits):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "#", "#" + text[index]]) + text[index + 1 :]
        )
    return text


def fingerprints(spark, texts):
    column = EMBEDDING.fingerprint(spark, "text").alias("print")
    return values(
        create_documents_df(spark, enumerate(texts)).coalesce(2).select(column), "print"
    )


def walked(text):
    """Compute the reference fingerprint by materializing the full output of each random walk."""
    symbols = [ord(character) % 251 for character in text or ""]
    samples_per_walk = 16
    schedule = sorted(EMBEDDING.sampling_steps().items())
    expected = bytearray(EMBEDDING.samples)
    multipliers, offsets = (
        array.tolist() for array in EMBEDDING.coins(0, 3 * len(symbols) + 99)
    )
    for walk in range(EMBEDDING.walks):
        output, position = [], 0
        while position < len(symbols):
            step = len(output)
            output.append(symbols[position])
            position += (
                output[-1] * multipliers[step][walk][0] + offsets[step][walk][0]
            ) % 256 > 127
        for step, samples in schedule:
            for sample, tag in samples:
                if sample // samples_per_walk == walk and step < len(output):
                    expected[sample] = output[step] ^ tag
    return bytes(expected)


def test_batched_fingerprints_match_scalar_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n, 7**n) for n in range(4)),
        *EDGE_CASE_TEXTS[::-1],
    ]
    assert fingerprints(spark, texts) == list(map(walked, texts))


def test_fingerprint_is_independent_of_other_text_lengths_in_batch(spark):
    text = generate_prose("long", 1_500)
    expected = walked(generate_prose("long", 1_500))
    for other_texts in ([], [generate_prose("short", 300)] * 40, [text] * 40):
        assert fingerprints(spark, [text, *other_texts])[0] == expected


def test_similarity_decreases_with_edit_count(spark):
    pairs = [
        (n, generate_prose(s, 150), add_random_typos(generate_prose(s, 150), n, s))
        for n in (0, 1, 8, 60)
        for s in range(9)
    ]
    pairs += [
        (999, generate_prose(s, 150), generate_prose(-s - 1, 150)) for s in range(9)
    ]
    fingerprint_columns = EMBEDDING.fingerprints(spark, "a", "b")
    pairs_df = create_df(spark, "edits int, a string, b string", pairs).coalesce(1)
    fingerprints_df = pairs_df.withColumns(
        {"a": fingerprint_columns[0], "b": fingerprint_columns[1]}
    )
    means_df = (
        fingerprints_df.withColumn("near", EMBEDDING.likeness("a", "b"))
        .groupBy("edits")
        .avg("near")
    )
    identical, one_edit, few_edits, many_edits, unrelated = (
        mean for _, mean in sorted(means_df.collect())
    )
    assert (
        1 == identical > one_edit > few_edits > many_edits > unrelated
        and one_edit > 0.9
        and unrelated < 0.15
    )


def test_suffix_of_long_text_affects_fingerprint(spark):
    prefix = generate_prose(1, 9_000)
    first, second = fingerprints(
        spark, [prefix + generate_prose(2, 3_000), prefix + generate_prose(3, 3_000)]
    )
    assert np.mean([a == b for a, b in zip(first, second)]) == pytest.approx(
        0.77, abs=0.12
    )


def test_clusters_include_all_verified_pairs_and_most_injected_duplicates(
    spark, as_if_large
):
    originals = [generate_prose(n, 80) for n in range(30)]
    texts = originals + [
        add_random_typos(text, 3, n) for n, text in enumerate(originals)
    ]
    texts += [add_random_typos(originals[0], 1 + n % 3, n) for n in range(40)]
    # These differ in at most 5% of their characters, so all are near-duplicates.
    texts += [
        f"{generate_prose('template', 300)} {generate_prose(-n // 2, 12)}{'!' * (n % 2)}"
        for n in range(1, 9)
    ]
    # These share LSH bands, but only those with the same suffix are near-duplicates.
    texts += [
        f"{generate_prose('form', 99)[:450]}{str(n // 2) * 120}{'!' * (n % 2)}"
        for n in range(8)
    ]
    docs = with_clashing_columns(create_documents_df(spark, enumerate(texts)))
    cluster_ids = dict(to_sorted_tuples(near_copy_classes(docs)))

    bands = [
        {(n, fingerprint[n : n + 8]) for n in range(0, 128, 8)}
        for fingerprint in fingerprints(spark, texts)
    ]
    edges = [(n, n) for n in range(len(texts))]
    for a, b in combinations(range(len(texts)), 2):
        max_edits = max(len(texts[a]), len(texts[b])) // 5
        if (
            bands[a] & bands[b]
            and vectorised_levenshtein(texts[a], texts[b]) <= max_edits
        ):
            edges.append((a, b))
    assert cluster_ids == {
        n: min(component)
        for n, component in brute_force.find_connected_components(edges).items()
    }
    assert np.mean([cluster_ids[30 + n] == n for n in range(30)]) >= 0.9
    assert [cluster_ids[n] for n in range(100, 108)] == [100] * 8
    assert any(bands[a] & bands[b] for a, b in combinations(range(108, 116, 2), 2))
    assert [cluster_ids[n] for n in range(108, 116)] == [
        108,
        108,
        110,
        110,
        112,
        112,
        114,
        114,
    ]


def test_edit_threshold_is_one_fifth_of_longer_text(spark):
    text = generate_prose("long", 3_000)[:20_000]
    pairs = [
        (text, text[:9_000] + "#" * num_inserted + text[9_000:])
        for num_inserted in (33, 5_000, 5_001)
    ]
    pairs += [
        (text, "#" * 2_000 + text[2_000:-suffix_len] + "#" * suffix_len)
        for suffix_len in (2_000, 2_001)
    ]
    expected = [33, 5_000, None, 4_000, None]
    edits = EMBEDDING.verified_edits(spark, "a", "b").alias("edits")
    assert (
        values(create_df(spark, "a string, b string", pairs).select(edits), "edits")
        == expected
    )
    assert [EMBEDDING.edits_between(*pair) for pair in pairs] == expected


def test_finds_duplicate_with_appended_text_among_texts_with_shared_prefix(spark):
    originals = [
        generate_prose("form", 500)[:3_000] + chr(0x4E00 + n) * 800 for n in range(20)
    ]
    texts = originals + [text + text[-1] * 200 for text in originals]
    cluster_ids = dict(
        to_sorted_tuples(
            near_copy_classes(create_documents_df(spark, enumerate(texts)))
        )
    )
    assert cluster_ids == {n: n % 20 for n in range(40)}


@pytest.mark.parametrize("percent", [100, 95, 80, 50])
def test_split_by_length_separates_only_texts_below_length_ratio(spark, percent):
    buckets_column = split_by_length(col("id"), percent / 100, lit(7))
    buckets = {
        length: set(keys)
        for length, keys in spark.range(300).select("id", buckets_column).collect()
    }
    for a, b in combinations(buckets, 2):
        if buckets[a] & buckets[b]:
            assert (a + 1) / (b + 1) >= (percent / 100) ** 2
        else:
            assert 100 * a < percent * b


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "cat"),
        (3, "cat"),
        (4, "car"),
        (None, "cat"),
        (None, "other"),
    ]
    expected = [(None, None), (None, 3), (1, 1), (2, 1), (3, 3), (3, 3), (4, 4)]
    assert (
        to_sorted_tuples(near_copy_classes(create_documents_df(spark, rows)))
        == expected
    )
    assert near_copy_classes(create_documents_df(spark, [])).collect() == []
