"""Select word k-mers as seeds for matching texts, using winnowing (Schleimer et al., 2003)."""

from functools import reduce

import numpy as np
import pyarrow as pa

from filmledger.llm.arrays import mix64
from filmledger.llm.words import Words

SEED_COLUMNS = ("seed", "middle_seed", "long_seed")
SEEDS_TYPE = pa.list_(
    pa.struct({"position": pa.int32(), **dict.fromkeys(SEED_COLUMNS, pa.int64())})
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def choose_seeds(
    texts: pa.Array, seed_words: int, window: int, middle_words: int, long_words: int
) -> pa.Array:
    """Return each text's seeds: the minimum-hash k-mer of every ``window`` consecutive k-mers.

    Texts that share ``window + seed_words - 1`` consecutive words therefore share a seed.
    ``middle_seed`` and ``long_seed`` hash longer k-mers from the same position, and are null if
    they would run past the end of the text. The first and last long seeds of a text are always
    selected, so that long seeds cover a duplicate text from end to end.
    """
    words = Words.of(texts)
    word_indices = np.arange(words.offsets[-1])
    remaining = np.repeat(words.offsets[1:], words.counts) - word_indices
    hashes = np.pad(words.hashes(), (0, long_words + window + seed_words))

    kmers = _combine_hashes(_sliding_window_slices(hashes, seed_words))
    window_minima = reduce(np.minimum, _sliding_window_slices(kmers, window))[
        : len(word_indices)
    ]
    window_minima = np.where(remaining >= window + seed_words - 1, window_minima, 0)
    # A k-mer is the minimum of some window iff it equals the largest of its windows' minima.
    max_of_minima = reduce(
        np.maximum,
        _sliding_window_slices(np.pad(window_minima, (window - 1, 0)), window),
    )
    text_starts = np.repeat(words.offsets[:-1], words.counts)
    is_boundary_seed = (remaining == long_words) | (
        (remaining > long_words) & (word_indices == text_starts)
    )
    candidates = np.flatnonzero(
        (kmers[: len(word_indices)] == max_of_minima) | is_boundary_seed
    )

    def hash_kmers(starts: np.ndarray, length: int) -> np.ndarray:
        offsets = [*range(0, length - seed_words, seed_words), length - seed_words]
        return _combine_hashes([kmers[starts + offset] for offset in offsets])

    positions = candidates - text_starts[candidates]
    block_ids = text_starts[candidates] + positions // max(long_words // 2, 1)
    keep_mask = _first_seed_mask(hash_kmers(candidates, long_words), block_ids) | (
        remaining[candidates] <= long_words
    )
    starts = candidates[keep_mask]

    columns = [pa.array(positions[keep_mask], pa.int32())] + [
        pa.array(
            hash_kmers(starts, length).view(np.int64), mask=remaining[starts] < length
        )
        for length in (seed_words, middle_words, long_words)
    ]
    seeds = pa.StructArray.from_arrays(columns, fields=list(SEEDS_TYPE.value_type))
    return pa.ListArray.from_arrays(np.searchsorted(starts, words.offsets), seeds)


def _sliding_window_slices(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return ``width`` shifted slices, where slice i holds element i of every sliding window."""
    return [values[shift : len(values) - width + 1 + shift] for shift in range(width)]


def _combine_hashes(hashes: list[np.ndarray]) -> np.ndarray:
    return mix64(reduce(lambda acc, x: acc * _HASH_MULTIPLIER + x, hashes))


def _first_seed_mask(long_seeds: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
    """Mark the first occurrence of each long seed within its block.

    Without this deduplication, periodic text would produce a seed at every word.
    """
    is_first = np.zeros(len(long_seeds), bool)
    is_first[
        np.unique(long_seeds + block_ids.astype(np.uint64), return_index=True)[1]
    ] = True
    return is_first
