"""Tests for license detection, using synthetic notices and a naive phrase search as reference."""

import re

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from filmledger.llm.licenses import (
    Detection,
    Rule,
    resolve_overlaps,
    scan_licenses,
    load_default_rules,
)
from filmledger.llm.queries import license_labels
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_prose,
    load_sample_documents,
    with_clashing_columns,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": "cc-by,cc-by-nc-sa",
    "cc\n\tBY, then CC_by; but not acc by, cc byé or cc by": "cc-by",
    "Creative Commons Attribution-NonCommercial-NoDerivatives": "cc-by-nc-nd",
    "see https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    "under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
    "GNU Affero General Public License version 3": "agpl-3.0,gpl",
    "// SPDX-License-Identifier: MIT-0": "mit-0",
    "Apache License, Version 2.0, or the MIT License": "apache-2.0,mit",
    "This is not licensed under the MIT License. All rights reserved": "reserved",
    "Microsoft Reciprocal License": "ms-rl",
    "Copyright (c) 2020. Tous droits réservés.": "copyright,reserved",
    "mit der Lizenz zum Apachen-Tanz; a licence to drive; all rights; reserve": "",
    generate_prose(1, 200_000) + " BSD 3-Clause License": "bsd-3-clause",
}


def assert_base_columns_valid(row, text):
    lowercased = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = {label for _, label in matches}
    assert (row.n_words, row.n_base) == (len(words), len(matches))
    assert (row.first_word, row.last_word) == (
        min(starts, default=None),
        max(starts, default=None),
    )
    assert row.base_labels == ",".join(sorted(labels)) and labels <= set(
        row.labels.split(",")
    )
    assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_sample_base_labels_match_naive_phrase_search(spark, data_dir):
    docs = load_sample_documents(data_dir)
    rows = license_labels(spark, data_dir).collect()
    assert len(rows) == len(docs) and any(row.labels != row.base_labels for row in rows)
    for row in rows:
        assert_base_columns_valid(row, docs[row.doc_id]["text"])


def test_notices_get_most_specific_label_and_edge_case_texts_get_none(spark, tmp_path):
    cases = [*NOTICES.items(), *((text, "") for text in EDGE_CASE_TEXTS)]
    docs_df = create_documents_df(spark, enumerate(text for text, _ in cases))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(license_labels(spark, str(tmp_path)).collect())
    assert [row.labels for row in rows] == [labels for _, labels in cases]
    for row, (text, _) in zip(rows, cases):
        assert_base_columns_valid(row, text)


def test_keyword_prefilter_has_no_false_negatives():
    assert len(load_default_rules()) > 200
    for rule in load_default_rules():

        @settings(
            max_examples=8, phases=[Phase.generate], deadline=None, derandomize=True
        )
        @given(st.from_regex(re.compile(rule.pattern, re.ASCII), fullmatch=True))
        def assert_contains_keyword(example):
            assert set(example.split()) & set(rule.keywords), rule

        assert_contains_keyword()


def test_overlaps_are_resolved_by_priority_then_containment():
    def make_detection(first_word, n_words, label, priority):
        return Detection(first_word, n_words, label, "name", priority)

    expected = [
        make_detection(0, 4, "wide", 0.7),
        make_detection(3, 3, "overlapping", 0.7),
        make_detection(12, 1, "strong", 0.9),
    ]
    suppressed = [
        make_detection(1, 2, "inside", 0.7),
        make_detection(0, 4, "later twin", 0.7),
        make_detection(10, 5, "weak", 0.7),
    ]
    assert resolve_overlaps(expected + suppressed) == expected


def test_handles_custom_rules_duplicate_rows_clashing_columns_and_empty_input(spark):
    rules = [Rule("house", "name", ("house",), r"house rules? \d")]
    docs_df = with_clashing_columns(
        create_documents_df(spark, [(None, "See House-Rule 7!")] * 2)
    )
    rows = scan_licenses(docs_df, rules).collect()
    assert [row.detections for row in rows] == [[(1, 3, "house", "name", 0.7)]] * 2
    assert_clashing_columns_preserved(rows)
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="unknown kinds of rule: hunch"):
        scan_licenses(docs_df, [rules[0]._replace(kind="hunch")])
