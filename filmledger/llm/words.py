"""Vectorised word splitting for batches of texts, without creating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from filmledger.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    sizes_to_offsets,
    to_list,
)

WHITE_SPACE = b" \t\n\v\f\r"
_SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in one contiguous buffer."""

    spaced: np.ndarray
    """The bytes of all words, each followed by one space."""
    starts: np.ndarray
    """The byte offset of each word in ``spaced``, followed by the buffer length."""
    offsets: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
    ) -> "Words":
        """Split on ``separators``, which must include the space. ``lower`` lowercases A-Z only."""
        uppercase = string.ascii_uppercase.encode() if lower else b""
        table = bytes.maketrans(
            separators + uppercase, b" " * len(separators) + uppercase.lower()
        )
        raw, text_offsets = to_byte_buffer(texts)
        terminated = np.insert(raw, text_offsets[1:], _SPACE)
        data = np.frombuffer(terminated.tobytes().translate(table), np.uint8)

        keep_mask = data != _SPACE
        boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
        word_starts = boundaries[0::2]
        word_ends = boundaries[1::2]
        keep_mask[word_ends] = True
        offsets = np.searchsorted(
            word_starts, text_offsets + np.arange(len(text_offsets))
        )
        return cls(
            data[keep_mask], sizes_to_offsets(word_ends - word_starts + 1), offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def array(self) -> pa.Array:
        """Return the words as a binary array, each with its trailing space."""
        return to_binary_array(self.spaced, self.starts)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        encoded = self.array().dictionary_encode()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_list(encoded.dictionary)), np.uint64
        )
        return hashes[encoded.indices.to_numpy()]
