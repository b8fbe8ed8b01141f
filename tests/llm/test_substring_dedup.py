"""Tests for substring deduplication: seeding, chaining, alignment and passage removal.

Results are checked against brute force and against corpora with injected duplicates.
"""

from random import Random

import pyarrow as pa
import pytest

from filmledger.llm.chaining import (
    Match,
    align_chain,
    find_chains,
    merge_matches,
    score_chains,
)
from filmledger.llm.queries import deduplicated_passages
from filmledger.llm.seeds import choose_seeds
from filmledger.llm.substring_dedup import PassageDedupConfig, remove_repeated_passages
from filmledger.sources.scratch import Workspace
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_documents_df,
    levenshtein,
    generate_prose,
    load_sample_documents,
    with_clashing_columns,
    words,
)


def get_seeds(*texts):
    seed_lengths = {"seed_words": 5, "middle_words": 10, "long_words": 40}
    return choose_seeds(pa.array(texts), window=11, **seed_lengths).to_pylist()


@pytest.mark.parametrize("case", range(30))
def test_fifty_word_overlap_shares_a_long_seed_regardless_of_context(case):
    passage = generate_prose(case, 50)
    standalone, embedded = get_seeds(
        passage,
        f"{generate_prose('a', case)} {passage.title()} {generate_prose('b', 9)}",
    )
    long_seeds = [
        {seed["long_seed"] for seed in seeds} - {None}
        for seeds in (standalone, embedded)
    ]
    assert set.intersection(*long_seeds)
    assert get_seeds("", generate_prose("c", case), passage, "too short")[2:] == [
        standalone,
        [],
    ]


@pytest.mark.parametrize("case", range(20))
def test_tree_based_chain_scores_match_brute_force(case):
    rng = Random(case)
    seeds = [
        (rng.randrange(150), rng.randrange(150), rng.randint(1, 9)) for _ in range(80)
    ]
    matches, expected = merge_matches(seeds), []
    for match in matches:
        predecessor_scores = [
            score
            - 0.1 * (match.target - prev.target_end + match.source - prev.source_end)
            for prev, score in zip(matches, expected)
            if prev.target_end <= match.target and prev.source_end <= match.source
        ]
        expected.append(match.length + max([0, *predecessor_scores]))
    assert score_chains(matches, 0.1)[0] == pytest.approx(expected)
    assert (
        sorted(match for chain in find_chains(matches, 0.1, 20) for match in chain)
        == matches
    )


def test_chain_is_split_when_below_min_identity():
    source = [*range(10), *range(100, 112), *range(10, 20)]
    target = [*range(10), *range(200, 212), *range(10, 20)]
    chain = [Match(0, 0, 10), Match(22, 22, 10), Match(40, 40, 5)]
    alignments = align_chain(
        chain, target, source, min_identity=0.8, max_gap_edits=16, margin=64
    )
    assert {alignment.target for alignment in alignments} == {range(10), range(22, 32)}
    (full_alignment,) = align_chain(
        chain, target, source, min_identity=0.6, max_gap_edits=16, margin=64
    )
    assert full_alignment == (range(32), range(32), 12)


@pytest.fixture(scope="module")
def planted(spark, properties_of_large_tables):
    """Deduplicate a corpus with injected duplicates in a single run.

    Return the ``(name, input text, expected text)`` cases and the collected result rows.
    """
    exact_text = generate_prose("exact", 50)
    fuzzy_words = words("fuzzy", 120)
    hot_text = generate_prose("hot", 60)
    edited_words = [
        *fuzzy_words[:25],
        "new",
        *fuzzy_words[25:50],
        *fuzzy_words[52:80],
        "other",
        *fuzzy_words[81:],
    ]
    overlap_words = words("stolen", 50)
    repeated_text = generate_prose("own", 55)
    long_text = generate_prose("long", 60_000)
    before = generate_prose("before", 60)
    after = generate_prose("after", 60)
    inserted = generate_prose("aside", 30)
    cases_by_name = {
        "first": [
            (f"{exact_text}\n{' '.join(fuzzy_words)}\n{hot_text}\n{before} {after}",)
            * 2,
            (long_text, long_text),
        ],
        "exact": [
            (f"Head {exact_text.title()}\nfoot", "Head\nfoot"),
            (f"{exact_text} tail", "tail"),
        ],
        "fuzzy": [(f"up\n{' '.join(edited_words)}\ndown", "up\ndown")],
        "short": [(f"a {' '.join(fuzzy_words[:39])} b",) * 2],
        "hot": [(f"top{n} {hot_text} end{n}", f"top{n} end{n}") for n in range(40)],
        "new between copies": [(f"{before} {inserted} {after}", inserted)],
        "seeds stolen by others": [
            *(
                (" ".join(overlap_words[start : start + 30]),) * 2
                for start in (0, 10, 20)
            ),
            (" ".join(overlap_words),) * 2,
            (" ".join(overlap_words), ""),
        ],
        "within one text": [
            (f"{repeated_text} between {repeated_text}", f"{repeated_text} between")
        ],
        "very long": [
            (f"{long_text} more", "more"),
            (" ".join(long_text.split()[-50:]), ""),
        ],
        "odd": [(text, text) for text in EDGE_CASE_TEXTS * 2],
    }
    cases = [(name, *case) for name, group in cases_by_name.items() for case in group]
    rows = [(doc_id, text) for doc_id, (_, text, _) in enumerate(cases)]
    extra_rows = [rows[0], (None, exact_text), (-1, "la " * 3_000)]
    session = spark.newSession()
    for key, value in properties_of_large_tables.items():
        session.conf.set(key, value)
    result_df = remove_repeated_passages(
        with_clashing_columns(create_documents_df(session, rows + extra_rows))
    )
    return cases, result_df.collect()


def test_removes_injected_duplicates_and_preserves_other_text(planted):
    cases, rows = planted
    texts = {row.doc_id: row.text for row in rows}
    for doc_id, (name, _, expected) in enumerate(cases):
        assert texts[doc_id] == expected, name


def test_reports_source_and_edit_count_of_fuzzy_match(planted):
    cases, rows = planted
    (row,) = (
        row for row in rows if row.doc_id == [case[0] for case in cases].index("fuzzy")
    )
    assert (row.removed_words, list(map(tuple, row.passages))) == (
        119,
        [(1, 119, 0, 50, 120, 4)],
    )


def test_handles_null_ids_duplicate_rows_periodic_text_and_clashing_columns(planted):
    cases, rows = planted
    assert [row.text for row in rows if row.doc_id is None] == [""]
    assert [row.text for row in rows if row.doc_id == 0] == [cases[0][1]] * 2
    assert [0 < len(row.text.split()) < 50 for row in rows if row.doc_id == -1] == [
        True
    ]
    assert_clashing_columns_preserved(rows)


def test_high_recall_with_ten_percent_of_words_changed(spark):
    rng = Random(3)
    originals = [words(f"original {n}", 120) for n in range(100)]
    copies = [
        [w if rng.random() > 0.1 else "changed" for w in text] for text in originals
    ]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, originals + copies)))
    detected_ids = {
        row.doc_id
        for row in remove_repeated_passages(docs_df).collect()
        if row.removed_words > 60
    }
    assert len(detected_ids) >= 95 and min(detected_ids) >= 100


def test_detects_passage_from_single_short_seed(spark):
    originals = [words(f"lone {n}", 60) for n in range(10)]
    copies = []
    for original in originals:
        (seeds,) = get_seeds(" ".join(original))
        seed_position = next(
            seed["position"] for seed in seeds if seed["position"] >= 20
        )
        # Synthetic copy: change every sixth word, offset so this seed stays intact between two edits.
        copy = [
            "changed" if (i - seed_position) % 6 == 5 else word
            for i, word in enumerate(original)
        ]
        (copy_seeds,) = get_seeds(" ".join(copy))
        if (
            len(
                {seed["seed"] for seed in seeds} & {seed["seed"] for seed in copy_seeds}
            )
            == 1
        ):
            copies.append(copy)
    docs_df = create_documents_df(spark, enumerate(map(" ".join, originals + copies)))
    detected_ids = {
        row.doc_id
        for row in remove_repeated_passages(docs_df).collect()
        if row.removed_words > 50
    }
    assert copies and detected_ids == set(range(10, 10 + len(copies)))


def test_detects_edited_passages_when_short_seeds_are_saturated(spark):
    # A tiny vocabulary exhausts all 5-grams, as a very large natural-language corpus does.
    rng = Random(4)
    vocabulary = words("vocabulary", 5)
    texts = [rng.choices(vocabulary, k=120) for _ in range(400)]
    copies = [
        [w if rng.random() > 0.1 else "changed" for w in text] for text in texts[300:]
    ]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts + copies)))
    removed_counts = {
        row.doc_id: row.removed_words
        for row in remove_repeated_passages(docs_df).collect()
    }
    assert sum(removed_counts[doc_id] > 60 for doc_id in range(400, 500)) >= 90
    assert not any(removed_counts[doc_id] for doc_id in range(400))


def test_removes_exact_duplicates_from_sample_without_false_positives(spark, data_dir):
    texts = {
        doc_id: row["text"]
        for doc_id, row in sorted(load_sample_documents(data_dir).items())
    }
    words_by_doc = {
        doc_id: text.encode().lower().split() for doc_id, text in texts.items()
    }
    rows = {row.doc_id: row for row in deduplicated_passages(spark, data_dir).collect()}
    first_occurrences, removed_per_duplicate = {}, []
    for doc_id, doc_words in words_by_doc.items():
        passages = rows[doc_id].passages
        removed_positions = {
            p.first_word + offset for p in passages for offset in range(p.words)
        }
        expected_words = [
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        ]
        assert rows[doc_id].text.encode().lower().split() == expected_words
        assert rows[doc_id].removed_words == len(removed_positions) and (
            removed_positions or rows[doc_id].text == texts[doc_id]
        )
        for start in range(len(doc_words) - 49):
            first_occurrence = first_occurrences.setdefault(
                tuple(doc_words[start : start + 50]), (doc_id, start)
            )
            if first_occurrence <= (doc_id, start - 50):
                removed_per_duplicate.append(
                    len(removed_positions.intersection(range(start, start + 50)))
                )
        for p in (p for p in passages if p.words < 200):
            source = words_by_doc[p.source_id][p.source_first_word :][: p.source_words]
            distance = levenshtein(doc_words[p.first_word :][: p.words], source)
            assert (
                distance <= p.edits <= 0.2 * max(p.words, p.source_words)
                and p.words >= 40
            )
    assert len(removed_per_duplicate) > 1_000 and min(removed_per_duplicate) >= 40
    assert removed_per_duplicate.count(50) > 0.999 * len(removed_per_duplicate)


def get_grouping_columns(plan):
    """Yield the input column names of every ``Aggregate`` node in a logical plan."""
    for child in map(plan.children().apply, range(plan.children().size())):
        if plan.nodeName() == "Aggregate":
            yield from child.schema().fieldNames()
        yield from get_grouping_columns(child)


def test_aggregations_exclude_full_hashes_of_frequently_quoted_source(
    spark, monkeypatch
):
    aggregate_input_cols = set()
    original_store = Workspace.store

    def inspect_and_store(workspace, df):
        aggregate_input_cols.update(
            get_grouping_columns(df._jdf.queryExecution().optimizedPlan())
        )
        return original_store(workspace, df)

    monkeypatch.setattr(Workspace, "store", inspect_and_store)
    book = words("book", 6_000)
    quotations = [book[start : start + 50] for start in range(0, 6_000, 200)]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, [book, *quotations])))
    removed_counts = {
        row.doc_id: row.removed_words
        for row in remove_repeated_passages(docs_df).collect()
    }
    assert removed_counts == {0: 0} | dict.fromkeys(range(1, 31), 50)
    assert "hashes" not in aggregate_input_cols and "chain" in aggregate_input_cols


def test_sources_with_duplicate_rows_shared_ids_or_null_ids_are_reported_once(spark):
    text_a, text_b, null_id_text = (
        generate_prose(name, 60) for name in ("one", "other", "unnamed")
    )
    sources = [
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (1, None),
        (None, f"{null_id_text} and {null_id_text}"),
    ]
    docs_df = create_documents_df(spark, [*sources, (2, text_a), (3, text_b), (4, "")])
    rows = remove_repeated_passages(docs_df).orderBy("doc_id").collect()
    assert [(row.doc_id, list(map(tuple, row.passages))) for row in rows] == [
        (None, [(61, 60, None, 0, 60, 0)]),
        *[(1, [])] * 4,
        (2, [(0, 60, 1, 0, 60, 0)]),
        (3, [(0, 60, 1, 0, 60, 0)]),
        (4, []),
    ]


def test_handles_empty_input_and_rejects_inconsistent_config(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="in order"):
        PassageDedupConfig(sure_words=30)
