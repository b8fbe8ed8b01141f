"""An LSH Forest index over one shard of vectors (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to a bit string, one bit per random hyperplane, and is stored as a sorted
array of those hashes, so the vectors that share a prefix with a query form a contiguous range.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from filmledger.llm.arrays import chunk_slices, concat_ranges

_HASH_BITS = 48
# These limits bound a search's working memory, regardless of the number of queries and candidates.
_GROUP_MARKS = 1 << 20
_VALUES_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class ForestConfig:
    """Index settings. More trees use more memory but need fewer candidates for the same recall."""

    trees: int = 128
    recall: float = 0.97
    """The minimum probability of finding each true neighbour."""
    seed: int = 0

    def __post_init__(self) -> None:
        if not (1 <= self.trees < 1 << (63 - _HASH_BITS) and 0 < self.recall <= 1):
            raise ValueError(
                "a forest has 1 to 32,767 trees, and a recall above 0 and up to 1"
            )


class _QueryRanges(NamedTuple):
    """Ranges of the sorted hash array, each with the index of its query in ``askers``."""

    askers: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


class _Hits(NamedTuple):
    """Search results, each with the index of its query in ``askers``."""

    askers: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class HashForest:
    """A cosine similarity index over finite, non-zero vectors of the same dimension."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, config: ForestConfig
    ) -> None:
        self._ids = ids
        self._vectors = _rescale_vectors(vectors)
        self._shape = config
        self._norms = np.linalg.norm(self._vectors, axis=1)
        # Hashes are prefixed with the tree index, so all trees fit in a single sorted array.
        hashes = self._hash_strings(self._vectors)
        order = np.argsort(hashes, axis=1)
        self._sorted = np.take_along_axis(hashes, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()

    def search(
        self, ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and cosines of each query's ``k`` nearest neighbours, excluding its own id.

        Candidates below a query's minimum score are ignored, which lets its search stop earlier.
        """
        queries = _rescale_vectors(queries)
        hashes = self._hash_strings(queries)
        # Each query needs one mask entry per row and two range bounds per tree.
        batch_size = max(
            min(_GROUP_MARKS // len(self._ids), _VALUES_PER_CHUNK // (2 * len(hashes))),
            1,
        )
        for start in range(0, len(ids), batch_size):
            batch = slice(start, start + batch_size)
            top_k = self._nearest(
                k, ids[batch], queries[batch], hashes[:, batch], min_scores[batch]
            )
            for low, high in pairwise(
                top_k.askers.searchsorted(range(len(ids[batch]) + 1))
            ):
                yield top_k.ids[low:high], top_k.scores[low:high]

    def _nearest(
        self,
        k: int,
        ids: np.ndarray,
        queries: np.ndarray,
        hashes: np.ndarray,
        min_scores: np.ndarray,
    ) -> _Hits:
        """Search a batch of queries, stopping each as soon as its own minimum score allows."""
        norms = np.array(list(map(np.linalg.norm, queries)))
        min_scores = np.array(min_scores, float)
        top_k = _Hits(np.empty(0, int), self._ids[:0], np.empty(0))
        unseen = np.not_equal.outer(ids, self._ids)
        has_started, is_done = np.zeros((2, len(ids)), bool)
        for depth, ranges in self._ascend(hashes, is_done):
            for query_idx, rows in self._newcomers(ranges, unseen):
                products = self._products(rows, queries, query_idx)
                cosines = products / (self._norms[rows] * norms[query_idx])
                eligible = np.flatnonzero(cosines >= min_scores[query_idx])
                new_hits = _Hits(
                    query_idx[eligible], self._ids[rows[eligible]], cosines[eligible]
                )
                top_k, ranks = _merge_top_k(top_k, new_hits, k)
                min_scores[top_k.askers[ranks == k]] = top_k.scores[ranks == k]
            has_started[ranges.askers] = True
            is_done |= has_started & (
                self._miss_chance(min_scores, depth) < 1 - self._shape.recall
            )
            if is_done.all():
                break
        return top_k

    def _ascend(
        self, hashes: np.ndarray, is_done: np.ndarray
    ) -> Iterator[tuple[int, _QueryRanges]]:
        """Traverse all trees bottom-up, from the longest prefix matched in any tree to the roots.
        Yield each depth and the ranges it adds for the queries that are still active.

        A query's range in a tree has a lower bound (side 0) and an upper bound (side 1). A bound is
        recomputed only at depths where the hash just outside it shares the prefix.
        """
        trees, sides, query_idx = np.indices((len(hashes), 2, len(is_done)), np.int32)
        query_hashes = hashes[trees, query_idx]
        bounds = self._sorted.searchsorted(hashes)[trees, query_idx]
        diff_bits = query_hashes ^ self._sorted.take(bounds + sides - 1, mode="clip")
        for suffix_bits in range(int(diff_bits.min()).bit_length(), _HASH_BITS + 1):
            to_expand = np.flatnonzero((diff_bits < 1 << suffix_bits) & ~is_done)
            query_hash = query_hashes.take(to_expand)
            side = sides.take(to_expand)
            old = bounds.take(to_expand)
            new = self._sorted.searchsorted(
                ((query_hash >> suffix_bits) + side) << suffix_bits
            )
            bounds.put(to_expand, new)
            diff_bits.put(
                to_expand, query_hash ^ self._sorted.take(new + side - 1, mode="clip")
            )
            new_ranges = _QueryRanges(
                query_idx.take(to_expand), np.minimum(old, new), np.abs(new - old)
            )
            yield _HASH_BITS - suffix_bits, new_ranges

    def _newcomers(
        self, ranges: _QueryRanges, unseen: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield unseen (query, row) candidate pairs in chunks and mark them as seen."""
        for chunk in chunk_slices(ranges.sizes, _VALUES_PER_CHUNK):
            query_idx, starts, sizes = (values[chunk] for values in ranges)
            pairs = np.repeat(query_idx * len(self._ids), sizes)
            pairs += self._rows.take(concat_ranges(starts, sizes))
            new_pairs = np.sort(pairs[unseen.take(pairs)])
            if len(new_pairs):
                unseen.put(new_pairs, False)
                yield np.divmod(
                    new_pairs[np.diff(new_pairs, prepend=-1) > 0], len(self._ids)
                )

    def _products(
        self, rows: np.ndarray, queries: np.ndarray, query_idx: np.ndarray
    ) -> np.ndarray:
        """Compute the dot product of each row and its query, in chunks that fit in CPU cache."""
        products = np.empty(len(rows))
        chunk_size = max(_VALUES_PER_CHUNK // queries.shape[1], 1)
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            operands = self._vectors.take(rows[chunk], axis=0), queries.take(
                query_idx[chunk], axis=0
            )
            products[chunk] = np.einsum("ij,ij->i", *operands)
        return products

    def _miss_chance(self, cosines: np.ndarray, depth: int) -> np.ndarray:
        """Return the probability that no tree matches ``depth`` prefix bits at these cosines.

        This stopping criterion (Aumueller et al., 2019) makes recall independent of the data's
        distribution and size.
        """
        collision_prob = 1 - np.arccos(np.clip(cosines, -1, 1)) / np.pi
        return (1 - collision_prob**depth) ** self._shape.trees

    def _hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(self._shape.seed)
        packed = np.zeros((self._shape.trees, len(vectors), 8), np.uint8)
        for tree in packed:
            sign_bits = (
                vectors @ rng.standard_normal((vectors.shape[1], _HASH_BITS)) > 0
            )
            tree[:, : _HASH_BITS // 8] = np.packbits(sign_bits, axis=1)
        return (
            packed.view("<i8")[:, :, 0]
            | np.arange(self._shape.trees)[:, None] << _HASH_BITS
        )


def _merge_top_k(hits: _Hits, new_hits: _Hits, k: int) -> tuple[_Hits, np.ndarray]:
    """Return each query's sorted top ``k`` across both inputs, with ranks. Lower ids win ties."""
    query_idx, ids, scores = map(np.concatenate, zip(hits, new_hits))
    order = np.lexsort((ids, -scores, query_idx))
    counts = np.bincount(query_idx)
    ranks = concat_ranges(np.ones_like(counts), counts)
    top_idx = order[ranks <= k]
    return _Hits(query_idx[top_idx], ids[top_idx], scores[top_idx]), ranks[ranks <= k]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale by powers of two so that squaring cannot overflow or underflow; preserves cosines."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(float), -exponents)
