"""Byte-level BPE tokenization that pre-splits text at guaranteed token boundaries.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so the text can be
split between them without changing its token ids. One table lookup per byte finds these boundaries
for a whole batch. The resulting short fragments repeat heavily, and each is merged only once.
"""

import heapq
import json
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from filmledger.llm.arrays import (
    to_binary_array,
    decode_code_points,
    to_byte_buffer,
    to_list,
)
from filmledger.llm.batches import map_texts, prepare_workers
from filmledger.llm.pretokens import find_pretoken_starts
from filmledger.llm.tokens import (
    ID_TYPE,
    FragmentEncoder,
    broadcast_tokenizer,
    pack_ids,
)

# Vocabulary files map these bytes to the same code point, and all others to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100))


class BytePairCodec:
    """Column functions for the byte-level BPE tokenizer defined in a ``tokenizer.json``.

    Rows are processed independently, so duplicate rows and nulls in other columns have no effect.
    Token ids use the binary layout described in ``filmledger.llm.tokens``.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str | Path) -> None:
        self._spark = spark
        self._definition = broadcast_tokenizer(spark, tokenizer_path)
        _require_plain_byte_level(json.loads(self._definition.value))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty sequence.

        Special tokens are not added, but any that appear in the text are encoded to their ids.
        """
        definition = self._definition

        def encode_texts(texts: pa.Array) -> pa.Array:
            return _load_vocabulary(definition.value).encode(texts)

        return map_texts(self._spark, encode_texts, pa.binary(), text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. Null yields an empty string.

        Unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        definition = self._definition

        def decode_ids(sequences: pa.Array) -> pa.Array:
            return _load_vocabulary(definition.value).decode(sequences)

        prepare_workers(self._spark)
        return arrow_udf(decode_ids, "string")(coalesce(ids, lit(b"")))


class Vocabulary:
    """Worker-side lookup tables for one tokenizer."""

    def __init__(self, definition: dict) -> None:
        vocab = definition["model"]["vocab"]
        tokens = {token_id: _token_to_bytes(token) for token, token_id in vocab.items()}
        self._special = {
            t["content"].encode(): t["id"] for t in definition["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )

        self._id_of_byte = {
            token[0]: token_id for token_id, token in tokens.items() if len(token) == 1
        }
        merges = (
            m.split(" ") if isinstance(m, str) else m
            for m in definition["model"]["merges"]
        )
        self._merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(merges)
        }
        self._is_forced_cut = np.ones(1 << 16, bool)
        byte_pairs = [
            left << 8 | right
            for token in tokens.values()
            for left, right in pairwise(token)
        ]
        self._is_forced_cut[byte_pairs] = False

        tokens |= {token_id: token for token, token_id in self._special.items()}
        # All unknown ids map to an empty sentinel entry after the last id.
        token_bytes = [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)]
        self._tokens = pa.array(token_bytes, pa.large_binary())
        self._encode_fragments = FragmentEncoder(
            lambda fragments: map(self._merge, fragments)
        )

    def fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at guaranteed token boundaries; return the fragments and per-text offsets."""
        data, offsets = to_byte_buffer(texts)
        special_spans = [
            (offset + match.start(), offset + match.end())
            for offset, end in pairwise(offsets.tolist())
            for match in self._special_pattern.finditer(data[offset:end].data)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[np.array(special_spans, np.int64)] = True

        is_char_start = np.append((data & 0xC0) != 0x80, True)
        is_boundary[is_char_start] = find_pretoken_starts(
            decode_code_points(data), is_boundary[is_char_start]
        )
        is_boundary[1:-1] |= self._is_forced_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False

        starts = np.flatnonzero(is_boundary)
        return to_binary_array(data, starts), np.searchsorted(starts, offsets)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text by concatenating the token ids of its fragments."""
        return self._encode_fragments(*self.fragments(texts))

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each sequence of token ids to text."""
        data, offsets = to_byte_buffer(sequences)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError(f"token ids take {ID_TYPE.itemsize} bytes each")
        clipped_ids = np.minimum(data.view(ID_TYPE), len(self._tokens) - 1)
        token_bytes, token_offsets = to_byte_buffer(pc.take(self._tokens, clipped_ids))
        texts = to_binary_array(token_bytes, token_offsets[offsets // ID_TYPE.itemsize])
        return pa.array(
            [text.decode(errors="replace") for text in to_list(texts)], pa.string()
        )

    def _merge(self, fragment: bytes) -> bytes:
        """Apply the merges by rank, leftmost first. A heap keeps this fast on long fragments."""
        if fragment in self._special:
            return pack_ids([self._special[fragment]])
        # The trailing None sentinel is also index -1, which avoids bounds checks at both ends.
        ids = [*map(self._id_of_byte.__getitem__, fragment), None]
        prev_idx = list(range(-1, len(ids)))
        next_idx = list(range(1, len(ids) + 1))
        get_merge = self._merges.get
        heap = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, pairwise(ids)))
            if merge
        ]
        heapq.heapify(heap)
        while heap:
            merge, left = heapq.heappop(heap)
            right = next_idx[left]
            if get_merge((ids[left], ids[right])) is not merge:
                continue
            ids[left], ids[right] = merge[1], None
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            for pos in (prev_idx[left], left):
                if new_merge := get_merge((ids[pos], ids[next_idx[pos] % len(ids)])):
                    heapq.heappush(heap, (new_merge, pos))
        return pack_ids([token_id for token_id in ids if token_id is not None])


@lru_cache(maxsize=1)
def _load_vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(json.loads(definition))


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1", errors="replace")


def _require_plain_byte_level(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(
            t[flag]
            for t in definition["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
