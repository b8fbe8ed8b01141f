"""Tests for single and batched bit-parallel edit distance against full-matrix Levenshtein."""

from random import Random

import pytest

from filmledger.llm.text_distance import text_distance, text_distances
from tests.llm.texts import vectorised_levenshtein


def generate_text_pair(seed, size):
    """Generate a synthetic text and a copy with random substrings replaced."""
    rng = Random(seed)
    alphabet = rng.choice(["ab", "abcdefghij ", "aé中😀\x00"])
    original = edited = "".join(rng.choices(alphabet, k=size))
    for _ in range(rng.choice([1, 5, 40])):
        start = rng.randint(0, len(edited))
        max_length = rng.choice([1, 3, size // 4])
        replacement = "".join(rng.choices(alphabet + "#", k=rng.randint(0, max_length)))
        edited = (
            edited[:start] + replacement + edited[start + rng.randint(0, max_length) :]
        )
    return original, edited


@pytest.fixture(scope="module")
def cases():
    """Map ``(original, edited, limit)`` to the expected result, for limits around the distance."""
    expected = {}
    for seed, size in enumerate(
        [0, 1, 9, 63, 64, 65, 128, 129, 400, 900] * 30 + [5_000] * 9
    ):
        pair = generate_text_pair(seed, size)
        distance = vectorised_levenshtein(*pair)
        for limit in (
            0,
            distance // 2,
            max(distance - 1, 0),
            distance,
            distance + 1,
            2 * size,
        ):
            expected[*pair, limit] = distance if distance <= limit else None
    return expected


def test_single_distance_is_exact_within_limit(cases):
    assert [text_distance(*case) for case in cases] == list(cases.values())


def test_batched_distances_are_exact_within_limits(cases):
    assert text_distances(cases) == list(cases.values())
    assert text_distances([]) == []
