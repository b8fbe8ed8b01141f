"""CGK embedding: fingerprints whose Hamming distance tracks the edit distance of their texts.

A random walk scans a text from the start. At each step it emits the current character, and a random
bit that depends only on the step and that character decides whether it advances (Chakraborty,
Goldenberg and Koucky, 2016). All texts share the random bits, so two walks misaligned by an edit
soon resynchronise. A fingerprint samples the output of several walks, on a schedule that is also
shared by all texts.
"""

import random
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    lit,
    sequence,
    size,
    substring,
    xxhash64,
)

from filmledger.llm.arrays import to_binary_array, mix64, sizes_to_offsets, to_list
from filmledger.llm.batches import prepare_workers, valid_text
from filmledger.llm.text_distance import text_distance, text_distances

_ALPHABET_SIZE = 251
_MAX_WALK_STEPS = 2**36
_STEPS_PER_CHUNK = 256
# Each step is vectorised across the batch, so larger batches amortise the per-step overhead.
_CHARACTERS_PER_BATCH = 32 << 20
_TEXTS_PER_BATCH = 20_000
# Below this many walks, a step is faster in plain Python than in NumPy.
_MIN_VECTORISED_WALKS = 32
_STEPS_PER_SCALAR_CHUNK = 1 << 14


@dataclass(frozen=True)
class EditEmbedding:
    """Column functions to fingerprint texts, compare fingerprints and verify candidate pairs.

    Rows are processed independently and null text is treated as empty. Identical texts have
    identical fingerprints.
    """

    walks: int = 8
    bands_per_walk: int = 2
    band_samples: int = 8
    """Samples per LSH band. Two texts are a candidate pair if all samples in any band match."""
    min_similarity: float = 0.8
    """Near-duplicate threshold on 1 - (character edit distance / length of the longer text)."""
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.walks, self.bands_per_walk, self.band_samples) < 1:
            raise ValueError("walks, bands and samples must be positive")
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must lie above 0 and not above 1")

    @property
    def samples(self) -> int:
        """The number of samples in a fingerprint, which is also its size in bytes."""
        return self.walks * self.bands_per_walk * self.band_samples

    def fingerprint(self, spark: SparkSession, text: Column | str) -> Column:
        """Return one byte per sample, drawn uniformly over the text; all zeros for empty text."""
        return self.fingerprints(spark, text)[0]

    def fingerprints(self, spark: SparkSession, *texts: Column | str) -> Column:
        """Return an array with one fingerprint per column, which is faster than separate calls."""
        num_columns = len(texts)

        def fingerprint_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for fingerprints in map(
                self._walk, _rebatch_texts(batches, num_columns, _to_symbols)
            ):
                yield pa.ListArray.from_arrays(
                    np.arange(0, len(fingerprints) + 1, num_columns), fingerprints
                )

        prepare_workers(spark)
        return arrow_udf(fingerprint_rows, "array<binary>")(
            array(*map(valid_text, texts))
        )

    def likeness(self, first: Column | str, second: Column | str) -> Column:
        """Return the fraction of samples that match between two fingerprints."""
        return self._agreeing(first, second, 1) / self.samples

    def shared_bands(self, first: Column | str, second: Column | str) -> Column:
        """Return the number of bands that match between two fingerprints."""
        return self._agreeing(first, second, self.band_samples)

    def bands(self, fingerprint: Column | str) -> Column:
        """Return the fingerprint's LSH bucket for each band."""
        starts = range(1, self.samples + 1, self.band_samples)
        return array(
            *(
                xxhash64(lit(start), substring(fingerprint, start, self.band_samples))
                for start in starts
            )
        )

    def verified_edits(
        self, spark: SparkSession, first: Column | str, second: Column | str
    ) -> Column:
        """Return the exact edit distance of two texts if they are near-duplicates, otherwise null."""

        def verify_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(self._distances, _rebatch_texts(batches, 2, str))

        prepare_workers(spark)
        return arrow_udf(verify_rows, "int")(
            array(valid_text(first), valid_text(second))
        )

    def edits_between(self, first: str, second: str) -> int | None:
        """Compute ``verified_edits`` for two Python strings."""
        return text_distance(first, second, self._allowed_edits(first, second))

    def _allowed_edits(self, first: str, second: str) -> int:
        max_length = max(len(first), len(second))
        return int(max_length - self.min_similarity * max_length + 1e-9)

    def _agreeing(
        self, first: Column | str, second: Column | str, width: int
    ) -> Column:
        def is_match(start: Column) -> Column:
            return substring(first, start, width) == substring(second, start, width)

        return size(F.filter(sequence(lit(1), lit(self.samples), lit(width)), is_match))

    def _distances(self, texts: list[str]) -> pa.Array:
        pairs = ((*pair, self._allowed_edits(*pair)) for pair in batched(texts, 2))
        return pa.array(text_distances(pairs), pa.int32())

    def _walk(self, texts: list[np.ndarray]) -> pa.Array:
        symbols = np.concatenate(texts)
        offsets = sizes_to_offsets(np.fromiter(map(len, texts), np.int64))
        fingerprints = np.zeros((len(texts), self.samples), np.uint8)
        schedule = self.sampling_steps()
        samples_per_walk = self.samples // self.walks

        rows, ends = np.arange(len(texts)), offsets[1:]
        positions = np.tile(offsets[:-1], (self.walks, 1))
        for first_step in count(0, _STEPS_PER_CHUNK):
            unfinished = (positions < ends).any(axis=0)
            rows, ends = rows[unfinished], ends[unfinished]
            positions = positions.compress(unfinished, axis=1)
            if positions.size < _MIN_VECTORISED_WALKS:
                break
            coefficients = zip(*self.coins(first_step, _STEPS_PER_CHUNK))
            for step, (multipliers, addends) in enumerate(coefficients, first_step):
                # A finished walk overruns into the next text, but is masked out of sampling.
                emitted = symbols.take(positions, mode="clip")
                for sample, tag in schedule.get(step, ()):
                    is_active = positions[sample // samples_per_walk] < ends
                    fingerprints[rows[is_active], sample] = (
                        emitted[sample // samples_per_walk, is_active] ^ tag
                    )
                emitted *= multipliers
                emitted += addends
                positions += emitted > 127
        for row, row_positions in zip(rows, (positions - offsets[rows]).T.tolist()):
            self._walk_alone(
                texts[row], row_positions, first_step, schedule, fingerprints[row]
            )
        return to_binary_array(
            fingerprints.ravel(), np.arange(len(texts) + 1) * self.samples
        ).cast(pa.binary())

    def _walk_alone(
        self,
        text: np.ndarray,
        positions: list[int],
        step: int,
        schedule: dict,
        fingerprint: np.ndarray,
    ) -> None:
        """Finish one text's remaining walks in plain Python, updating ``fingerprint`` in place."""
        symbols = text.tobytes() + bytes(_STEPS_PER_SCALAR_CHUNK)
        sample_steps = sorted(schedule)
        while active_walks := [
            walk for walk, pos in enumerate(positions) if pos < len(text)
        ]:
            for sample, tag in schedule.get(step, ()):
                if (walk := sample * self.walks // self.samples) in active_walks:
                    fingerprint[sample] = symbols[positions[walk]] ^ tag
            next_idx = bisect_right(sample_steps, step)
            end = min(
                [step + _STEPS_PER_SCALAR_CHUNK, *sample_steps[next_idx : next_idx + 1]]
            )
            multipliers, addends = self.coins(step, end - step)
            for walk in active_walks:
                pos = positions[walk]
                for multiplier, addend in zip(
                    multipliers[:, walk].tobytes(), addends[:, walk].tobytes()
                ):
                    if (symbols[pos] * multiplier + addend) & 128:
                        pos += 1
                positions[walk] = pos
            step = end

    def coins(self, first_step: int, num_steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a multiplier and addend per step and walk; the top bit of their hash advances it."""
        counters = (
            np.arange(num_steps * self.walks, dtype=np.uint64) + first_step * self.walks
        )
        random_bits = mix64(mix64(counters + 1) + np.uint64(self.seed)).reshape(
            -1, self.walks, 1
        )
        return random_bits.astype(np.uint8), (random_bits >> 8).astype(np.uint8)

    def sampling_steps(self) -> dict[int, list[tuple[int, int]]]:
        """Map each step to the samples it overwrites, each with a random tag that marks the step.

        Step n replaces a sample with probability 1 / (n + 1), as in reservoir sampling. A sample is
        thus uniform over a walk of any length, and walks of similar length sample the same steps.
        """
        rng = random.Random(self.seed)
        schedule: dict[int, list[tuple[int, int]]] = {}
        for sample in range(self.samples):
            step = 0
            while step < _MAX_WALK_STEPS:
                schedule.setdefault(step, []).append((sample, int(rng.random() * 256)))
                step = int((step + 1) / (1 - rng.random()))
        return schedule


def _to_symbols(text: str) -> np.ndarray:
    """Map each character to one byte: its code point modulo the alphabet size."""
    return (np.frombuffer(text.encode("utf-32-le"), "<u4") % _ALPHABET_SIZE).astype(
        np.uint8
    )


def _rebatch_texts(
    batches: Iterator[pa.Array], num_columns: int, convert: Callable
) -> Iterator[list]:
    """Convert texts and regroup them into batches sized for vectorisation, keeping rows intact."""
    buffer, num_chars = [], 0
    for row in (
        row
        for batch in batches
        for row in batched(to_list(batch.flatten()), num_columns)
    ):
        for text in row:
            buffer.append(convert(text))
            num_chars += len(text)
        if num_chars >= _CHARACTERS_PER_BATCH or len(buffer) >= _TEXTS_PER_BATCH:
            yield buffer
            buffer, num_chars = [], 0
    if buffer:
        yield buffer
