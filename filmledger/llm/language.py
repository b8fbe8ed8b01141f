"""Compression-based language identification.

Each language has a Zstandard dictionary built from raw sample text. A text is assigned the language
whose dictionary compresses it best, unless the runner-up is too close. Case, digits and punctuation
carry little signal, so both training and input texts are normalised to lower-case words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from filmledger.llm.arrays import to_binary_array, sizes_to_offsets, to_list
from filmledger.llm.batches import map_texts
from filmledger.llm.words import Words

UNDETERMINED = "und"

_MODEL_BYTES = 32 << 20
_EXCERPT_BYTES = 512
_NON_LETTER_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalpha())
# Shorter matches occur in every language, and a frame header would only dilute the margin.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 6,
    "search_log": 3,
    "hash_log": 17,
    "chain_log": 17,
    "window_log": 20,
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": False,
}
# Compress in blocks: in a single long frame a text mostly matches itself, which shrinks the margin.
_BLOCK_BYTES = 2_048
# Zstandard skips matching in a block's last bytes and stores the block raw if it saves too little.
# All dictionaries would then tie on short texts, so compressible padding is appended to each block.
_END_PADDING = bytes(48)
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one raw-content dictionary per language, up to 32 MB in total."""

    dictionaries: dict[str, bytes]

    def __post_init__(self) -> None:
        if sum(map(len, self.dictionaries.values())) > _MODEL_BYTES:
            raise ValueError("the dictionaries are too large to broadcast")

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        sample_texts: int = 512,
        text_column: str = "text",
        label_column: str = "lang",
    ) -> "LanguageModel":
        """Build a dictionary for each label from at most ``sample_texts`` of its texts.

        Texts are sampled by hash, so duplicates count once and row order does not matter. Each
        contributes an excerpt of up to 512 bytes. Rows with a null label or no text are ignored.
        """
        text = col(text_column)
        examples = labelled.filter(col(label_column).isNotNull() & (text != "")).select(
            col(label_column).cast("string").alias("label"),
            shiftrightunsigned(xxhash64(text), 1).alias("lot"),
            text.cast("binary").alias("content"),
        )
        # Leave headroom, as lower-casing can increase the byte length by up to 50%.
        max_labels = _MODEL_BYTES // (2 * _EXCERPT_BYTES)
        label_counts = (
            examples.groupBy("label")
            .agg(approx_count_distinct("lot"))
            .take(max_labels + 1)
        )
        if len(label_counts) > max_labels:
            raise ValueError(f"{label_column} has too many values to name languages")

        sample_size = min(sample_texts, max_labels // max(len(label_counts), 1))
        excerpts: dict[str, list[str]] = {}
        for label, _, excerpt in sorted(
            _sample_per_label(examples, dict(label_counts), sample_size).collect()
        ):
            excerpts.setdefault(label, []).append(excerpt.decode(errors="ignore"))
        contents = pa.array(
            [" ".join(parts) for parts in excerpts.values()], pa.string()
        )
        return cls(dict(zip(excerpts, _normalise_texts(contents))))

    def identify(
        self, docs: DataFrame, min_margin: float = 0.02, text_column: str = "text"
    ) -> DataFrame:
        """Add the predicted language as ``lang_pred``, its ``score``, and a ``rejected`` flag.

        The score is the margin: the relative reduction in compressed size over the runner-up. Rows
        scoring below ``min_margin`` are rejected; ties go to the first label in sort order. With a
        single language, the runner-up is compression without a dictionary. Texts that are null or
        have no letters, and all texts if the model is empty, get ``und``, score 0 and are rejected.
        The prediction depends only on the text, so duplicate rows get the same result.
        """
        dictionaries = docs.sparkSession.sparkContext.broadcast(self.dictionaries)

        def classify(texts: pa.Array) -> pa.Array:
            return _classify(texts, dictionaries.value)

        prediction = map_texts(
            docs.sparkSession, classify, _PREDICTION_TYPE, text_column
        )
        is_rejected = (prediction["score"] < min_margin) | (prediction["score"] == 0)
        return docs.withColumns(
            {
                "lang_pred": prediction["lang_pred"],
                "score": prediction["score"],
                "rejected": is_rejected,
            }
        )


def _sample_per_label(
    examples: DataFrame, label_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample each label's lowest-hash texts, pre-filtering by a threshold to rank fewer rows."""
    thresholds = [
        (label, (2 * sample_size + 64) / count * 2.0**63)
        for label, count in label_counts.items()
    ]
    thresholds_df = examples.sparkSession.createDataFrame(
        thresholds, "label string, bar double"
    )
    max_offset = greatest(octet_length("content") - _EXCERPT_BYTES, lit(0))
    start = (xxhash64("lot").bitwiseAND(2**31 - 1) % (max_offset + 1) + 1).cast("int")
    rank = row_number().over(Window.partitionBy("label").orderBy("lot", "excerpt"))
    return (
        examples.join(broadcast(thresholds_df), "label")
        .filter(col("lot") <= col("bar"))
        .select(
            "label", "lot", substring("content", start, _EXCERPT_BYTES).alias("excerpt")
        )
        .distinct()
        .withColumn("place", rank)
        .filter(col("place") <= sample_size)
        .drop("place")
    )


def _classify(texts: pa.Array, dictionaries: dict[str, bytes]) -> pa.Array:
    labels = sorted(dictionaries)
    predicted = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if labels and has_letter.any():
        candidates = [dictionaries[label] for label in labels] + [b""] * (
            len(labels) == 1
        )
        sizes = _compressed_sizes(
            _normalise_texts(texts.filter(has_letter)), candidates
        )
        min_sizes = sizes[: len(labels)].min(axis=0)
        predicted[has_letter] = np.array(labels, object)[
            sizes[: len(labels)].argmin(axis=0)
        ]
        scores[has_letter] = 1 - min_sizes / np.sort(sizes, axis=0)[1]
    columns = [pa.array(predicted, pa.string()), pa.array(scores)]
    return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    words = Words.of(pc.utf8_lower(texts), _NON_LETTER_BYTES)
    return to_list(to_binary_array(words.spaced, words.starts[words.offsets]))


def _compressed_sizes(texts: list[bytes], dictionaries: list[bytes]) -> np.ndarray:
    """Return the compressed size of each text under each dictionary. Texts must be non-empty."""
    block_starts = [range(0, len(text), _BLOCK_BYTES) for text in texts]
    blocks = [
        text[start : start + _BLOCK_BYTES] + _END_PADDING
        for text, starts in zip(texts, block_starts)
        for start in starts
    ]
    first_block_idx = sizes_to_offsets(np.fromiter(map(len, block_starts), np.int64))[
        :-1
    ]
    sizes = [
        list(map(len, map(_build_compressor(content).compress, blocks)))
        for content in dictionaries
    ]
    return np.add.reduceat(np.array(sizes), first_block_idx, axis=1)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
