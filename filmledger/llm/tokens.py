"""Token id columns and tokenization with Hugging Face tokenizers.

A text's token ids are packed into one binary value of little-endian unsigned 32-bit integers.
Trainers can memory-map this layout, and Spark can slice, concatenate and hash it without iterating
over the ids.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import batched, pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import octet_length, shiftright
from tokenizers import Tokenizer

from filmledger.llm.arrays import to_binary_array, to_byte_buffer, to_list
from filmledger.llm.batches import map_texts
from filmledger.llm.words import Words

ID_TYPE = np.dtype("<u4")
TOKENIZER_DIR = "TOKENIZER_DIR"
"""The environment variable that sets the default directory for tokenizer files."""

_MAX_DEFINITION_BYTES = 64 << 20
_MAX_CACHED_FRAGMENTS = 600_000
_MAX_CACHED_FRAGMENT_LENGTH = 32
_WORDS_PER_CALL = 64
_WORD_DELIMITER = b"~ "
# Larger chunks contain more duplicate words, so they need fewer cache lookups.
_CHUNK_BYTES = 4 << 20


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return pack(f"<{len(ids)}I", *ids)


def token_count(ids: Column | str) -> Column:
    """Return the number of tokens in each value of a packed token id column."""
    return shiftright(octet_length(ids), 2).cast("long")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR)
    if not directory:
        raise ValueError(f"set {TOKENIZER_DIR} to the folder that holds {name}")
    return Path(directory, name)


def broadcast_tokenizer(spark: SparkSession, path: str | Path) -> Broadcast:
    """Broadcast the contents of a ``tokenizer.json``, so executors need no access to the file."""
    if Path(path).stat().st_size > _MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class FragmentEncoder:
    """Encodes texts split into independent fragments, deduplicating and caching the fragments."""

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]]) -> None:
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def __call__(self, fragments: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Return each text's token ids. ``offsets`` holds the index of its first fragment."""
        dict_array = fragments.dictionary_encode()
        distinct_ids = pa.array(
            self._look_up(to_list(dict_array.dictionary)), pa.large_binary()
        )
        ids, id_offsets = to_byte_buffer(distinct_ids.take(dict_array.indices))
        return to_binary_array(ids, id_offsets[offsets])

    def _look_up(self, fragments: list[bytes]) -> list[bytes]:
        results = list(map(self._known.get, fragments))
        misses = [index for index, ids in enumerate(results) if ids is None]
        for index, ids in zip(
            misses, self._encode([fragments[index] for index in misses])
        ):
            results[index] = ids
            if len(fragments[index]) <= _MAX_CACHED_FRAGMENT_LENGTH:
                self._known[fragments[index]] = ids
        # Frequent fragments tend to be cached early, so evict the newest entries first.
        if len(self._known) > _MAX_CACHED_FRAGMENTS:
            while len(self._known) > _MAX_CACHED_FRAGMENTS * 7 // 8:
                self._known.popitem()
        return results


def token_ids(
    spark: SparkSession,
    text: Column | str,
    tokenizer_path: str | Path,
    by_word: bool = False,
) -> Column:
    """Tokenize the full text without adding special tokens, truncating or padding.

    Set ``by_word`` for a tokenizer that splits on whitespace and discards it. Each distinct word is
    then encoded once, which gives the same ids several times faster.
    """
    definition = broadcast_tokenizer(spark, tokenizer_path)

    def encode(texts: pa.Array) -> pa.Array:
        if by_word:
            words = Words.of(texts, lower=False)
            return _get_word_encoder(definition.value)(words.array(), words.offsets)
        tokenizer = _load_tokenizer(definition.value)
        ids = [
            _encode(tokenizer, text).tobytes()
            for text in to_list(texts.cast(pa.binary()))
        ]
        return pa.array(ids, pa.binary())

    return map_texts(spark, encode, pa.binary(), text, portion_bytes=_CHUNK_BYTES)


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    # Disable tokenizer parallelism by default because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _get_word_encoder(definition: str) -> FragmentEncoder:
    return FragmentEncoder(partial(_encode_words, _load_tokenizer(definition)))


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> Iterator[bytes]:
    """Encode words in delimiter-joined batches, then split the ids on the delimiter token."""
    delimiter_ids = _encode(tokenizer, _WORD_DELIMITER)
    for batch in batched(words, _WORDS_PER_CALL):
        ids = _encode(tokenizer, _WORD_DELIMITER.join(batch))
        splits = (
            np.flatnonzero(ids == delimiter_ids).tolist()
            if len(delimiter_ids) == 1
            else []
        )
        if len(splits) == len(batch) - 1:
            yield from (
                ids[a + 1 : b].tobytes() for a, b in pairwise([-1, *splits, len(ids)])
            )
        else:
            yield from (_encode(tokenizer, word).tobytes() for word in batch)


def _encode(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
    return np.array(encoding.ids, ID_TYPE)
