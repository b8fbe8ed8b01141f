"""Edit distance between similar sequences using the diagonal transition method (Ukkonen, 1985).

Running time is quadratic in the number of edits and nearly independent of sequence length.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

_UNREACHED = -2


class Extension(NamedTuple):
    """The number of items an alignment covers in each sequence, and its edit count."""

    first: int
    second: int
    edits: int


def edit_distance(first: Sequence, second: Sequence, max_edits: int) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if it exceeds ``max_edits``."""
    length_diff = len(second) - len(first)
    if abs(length_diff) > max_edits:
        return None
    for edits, wavefront in zip(range(max_edits + 1), _wavefronts(first, second)):
        if abs(length_diff) <= edits and wavefront[length_diff + edits] == len(first):
            return edits
    return None


def strip_common_affixes(
    first: Sequence, second: Sequence
) -> tuple[Sequence, Sequence]:
    """Strip the common prefix and suffix from both sequences, which preserves their edit distance."""
    prefix_len = _common_prefix_length(first, 0, second, 0)
    suffix_len = _common_prefix_length(
        first[prefix_len:][::-1], 0, second[prefix_len:][::-1], 0
    )
    return (
        first[prefix_len : len(first) - suffix_len],
        second[prefix_len : len(second) - suffix_len],
    )


def extend_alignment(
    first: Sequence, second: Sequence, edit_rate: float, patience: int = 4
) -> Extension:
    """Find the best prefix alignment, scoring ``edit_rate`` per aligned item and -1 per edit.

    The search stops early after ``patience`` consecutive edits that do not improve the score.
    """
    prefix_len = _common_prefix_length(first, 0, second, 0)
    # At a rate below 0.5, edits can only improve the score if the lookahead windows share a bigram.
    lookahead = slice(prefix_len, prefix_len + 2 * patience + 1)
    if edit_rate < 0.5 and set(pairwise(first[lookahead])).isdisjoint(
        pairwise(second[lookahead])
    ):
        return Extension(prefix_len, prefix_len, 0)

    best, best_score = Extension(0, 0, 0), -1.0
    for edits, wavefront in enumerate(_wavefronts(first, second)):
        for diagonal, length in enumerate(wavefront, -edits):
            score = min(length, length + diagonal) * edit_rate - edits
            if length >= 0 and score > best_score:
                best = Extension(length, length + diagonal, edits)
                best_score = score
        if edits >= best.edits + patience:
            break
    return best


def _wavefronts(first: Sequence, second: Sequence) -> Iterator[list[int]]:
    """Yield the furthest offset into ``first`` on each diagonal, for 0, 1, 2, ... edits.

    A diagonal is the ``second`` offset minus the ``first`` offset; n edits span diagonals -n to n.
    """
    first_size, second_size = len(first), len(second)
    wavefront = [_common_prefix_length(first, 0, second, 0)]
    while True:
        yield wavefront
        padded = [_UNREACHED, _UNREACHED, *wavefront, _UNREACHED, _UNREACHED]
        neighbours = zip(padded, padded[1:], padded[2:])
        min_diagonal = -(len(wavefront) + 1) // 2
        wavefront = []
        for diagonal, (below, same, above) in enumerate(neighbours, min_diagonal):
            offset = (same if same > above else above) + 1
            offset = below if below > offset else offset
            if offset < 0 or offset + diagonal < 0:
                offset = _UNREACHED
            elif offset >= first_size or offset + diagonal >= second_size:
                in_bounds = -first_size <= diagonal <= second_size
                offset = (
                    min(first_size, second_size - diagonal) if in_bounds else _UNREACHED
                )
            elif first[offset] == second[offset + diagonal]:
                offset += _common_prefix_length(
                    first, offset, second, offset + diagonal
                )
            wavefront.append(offset)


def _common_prefix_length(first: Sequence, i: int, second: Sequence, j: int) -> int:
    """Return the common prefix length of ``first[i:]`` and ``second[j:]`` using galloping search."""
    max_length = min(len(first) - i, len(second) - j)
    length = 0
    step = 1
    while step:
        end = length + step
        if (
            end <= max_length
            and first[i + length : i + end] == second[j + length : j + end]
        ):
            length, step = end, step * 2
        else:
            step //= 2
    return length
