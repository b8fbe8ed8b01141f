"""Test the diagonal edit distance algorithm against full-matrix Levenshtein distance."""

from hypothesis import given, settings
from hypothesis import strategies as st

from filmledger.llm.edit_distance import edit_distance, extend_alignment
from tests.llm.texts import levenshtein

SHORT_TEXTS = st.text("abc", max_size=14)


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(SHORT_TEXTS, SHORT_TEXTS, st.integers(0, 15))
def test_edit_distance_is_exact_up_to_limit(first, second, limit):
    distance = levenshtein(first, second)
    assert edit_distance(first, second, limit) == (
        distance if distance <= limit else None
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(SHORT_TEXTS, SHORT_TEXTS)
def test_extend_alignment_reports_exact_edits_within_edit_rate(first, second):
    alignment = extend_alignment(first, second, edit_rate=0.4)
    assert alignment.edits == levenshtein(
        first[: alignment.first], second[: alignment.second]
    )
    assert alignment.edits <= 0.4 * min(alignment.first, alignment.second)


def test_extend_alignment_continues_past_edit_only_if_enough_matches_follow():
    assert extend_alignment("abcXdefghijk", "abcdefghijk", edit_rate=0.2) == (12, 11, 1)
    assert extend_alignment("abcXde123456", "abcYdeuvwxyz", edit_rate=0.2) == (3, 3, 0)
