"""Collinear chaining of exact matches between two texts, and alignment of the resulting chains.

The source text contains the first occurrence of a passage, and the target text repeats it.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from filmledger.llm.edit_distance import edit_distance, extend_alignment


class Match(NamedTuple):
    """A run of words that is identical in both texts."""

    target: int
    source: int
    length: int

    @property
    def target_end(self) -> int:
        return self.target + self.length

    @property
    def source_end(self) -> int:
        return self.source + self.length


class Alignment(NamedTuple):
    """A word range in each text, and the number of word edits that turn one into the other."""

    target: range
    source: range
    edits: int


class PrefixMaxTree:
    """A 1-indexed Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int, lowest: tuple) -> None:
        self._tree = [lowest] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        """Update the entry at ``index`` if ``value`` is greater."""
        while index < len(self._tree) and self._tree[index] < value:
            self._tree[index] = value
            index += index & -index

    def best(self, index: int) -> tuple:
        """Return the maximum of the entries up to and including ``index``."""
        max_value = self._tree[0]
        while index:
            max_value = max(max_value, self._tree[index])
            index &= index - 1
        return max_value


def merge_matches(seeds: Iterable[tuple[int, int, int]]) -> list[Match]:
    """Merge overlapping or adjacent seeds on the same diagonal, and sort by target position."""
    runs: list[list[int]] = []
    for diagonal, start, end in sorted(
        (s - t, t, t + length) for t, s, length in seeds
    ):
        if runs and runs[-1][0] == diagonal and start <= runs[-1][2]:
            runs[-1][2] = max(runs[-1][2], end)
        else:
            runs.append([diagonal, start, end])
    return sorted(
        Match(start, start + diagonal, end - start) for diagonal, start, end in runs
    )


def score_chains(
    matches: Sequence[Match], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and its predecessor index (or -1).

    A chain's matches appear in the same order in both texts. Its score is the number of matched
    words minus ``gap_cost`` per word skipped in either text. The gap penalty separates into one
    term per match, so a single sweep over the target with a Fenwick tree over the source finds all
    best predecessors in O(n log n).
    """
    source_ends = sorted({match.source_end for match in matches})
    tree = PrefixMaxTree(len(source_ends), (float("-inf"), -1))
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].target_end)
    scores, predecessors = [], []
    for match in matches:
        while (candidate := matches[pending[-1]]).target_end <= match.target:
            index = pending.pop()
            adjusted_score = scores[index] + gap_cost * (
                candidate.target_end + candidate.source_end
            )
            tree.offer(
                bisect_right(source_ends, candidate.source_end), (adjusted_score, index)
            )
        adjusted_score, index = tree.best(bisect_right(source_ends, match.source))
        prefix_score = adjusted_score - gap_cost * (match.target + match.source)
        scores.append(match.length + max(prefix_score, 0))
        predecessors.append(index if prefix_score > 0 else -1)
    return scores, predecessors


def find_chains(
    matches: Sequence[Match], gap_cost: float, max_gap: int
) -> Iterator[list[Match]]:
    """Partition the matches into chains, best score first, breaking at gaps over ``max_gap``."""
    scores, predecessors = score_chains(matches, gap_cost)
    visited = {-1}
    for index in sorted(range(len(matches)), key=lambda index: -scores[index]):
        chain: list[Match] = []
        while index not in visited and not (
            chain and _gap_between(matches[index], chain[-1]) > max_gap
        ):
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    chain: Sequence[Match],
    target: Sequence[int],
    source: Sequence[int],
    min_identity: float,
    max_gap_edits: int,
    margin: int,
) -> Iterator[Alignment]:
    """Align the gaps in a chain and extend each end by up to ``margin`` words.

    The chain is split at gaps needing more than ``max_gap_edits`` edits, then at its costliest gaps
    until every segment meets ``min_identity``. Matches whose words actually differ are ignored.
    """
    matches = [
        match
        for match in chain
        if match.target_end <= len(target)
        and target[match.target : match.target_end]
        == source[match.source : match.source_end]
    ]
    gap_edits = [
        edit_distance(
            target[a.target_end : b.target],
            source[a.source_end : b.source],
            max_gap_edits,
        )
        for a, b in pairwise(matches)
    ]
    boundaries = [
        0,
        *(index + 1 for index, edits in enumerate(gap_edits) if edits is None),
        len(matches),
    ]
    segments = list(pairwise(boundaries)) if matches else []
    while segments:
        start, end = segments.pop()
        alignment = _extend_alignment(
            matches[start], matches[end - 1], target, source, min_identity, margin
        )
        edits = alignment.edits + sum(gap_edits[start : end - 1])
        num_words = max(len(alignment.target), len(alignment.source))
        if end - start == 1 or (num_words - edits) / num_words >= min_identity:
            yield alignment._replace(edits=edits)
        else:
            split_index = max(
                range(start + 1, end),
                key=lambda i: (gap_edits[i - 1], -abs(2 * i - start - end)),
            )
            segments += [(start, split_index), (split_index, end)]


def _gap_between(earlier: Match, later: Match) -> int:
    return max(later.target - earlier.target_end, later.source - earlier.source_end)


def _extend_alignment(
    first: Match,
    last: Match,
    target: Sequence[int],
    source: Sequence[int],
    min_identity: float,
    margin: int,
) -> Alignment:
    """Extend the span from ``first`` to ``last`` at both ends, counting only the extensions' edits."""
    left = extend_alignment(
        target[max(first.target - margin, 0) : first.target][::-1],
        source[max(first.source - margin, 0) : first.source][::-1],
        1 - min_identity,
    )
    right = extend_alignment(
        target[last.target_end : last.target_end + margin],
        source[last.source_end : last.source_end + margin],
        1 - min_identity,
    )
    return Alignment(
        range(first.target - left.first, last.target_end + right.first),
        range(first.source - left.second, last.source_end + right.second),
        left.edits + right.edits,
    )
