"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from filmledger.llm.arrays import concat_ranges
from filmledger.llm.batches import map_texts
from filmledger.llm.corpus import DOC_KEY, Corpus, id_from_key
from filmledger.llm.hamming_groups import TreeLimits, hamming_components
from filmledger.llm.words import Words
from filmledger.operators.skew import Salting
from filmledger.sources.scratch import Workspace

_HASH_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class SimHash:
    """Links documents whose fingerprints differ in at most ``max_distance`` bits."""

    shingle_words: int = 4
    max_distance: int = 4
    limits: TreeLimits = TreeLimits()

    def __post_init__(self) -> None:
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def fingerprint(self, spark: SparkSession, text: Column | str) -> Column:
        """Compute the bitwise strict majority of the XXH64 hashes of the text's shingles.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than
        ``shingle_words`` forms a single shingle. Null text or text with no words has fingerprint 0.
        """
        return map_texts(spark, self._fingerprints, pa.int64(), text)

    def groups(
        self, docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``fingerprint`` and ``component_id``.

        ``component_id`` is the lowest id in the row's connected component, and is null only if all
        of its ids are null. Duplicate rows are preserved, and texts with no words are linked like
        any others.
        """
        labelled_df = self._with_first_of_group(Corpus(docs_df, id_column, text_column))
        return labelled_df.select(
            id_from_key(col("doc"), col("version")).alias(id_column),
            "fingerprint",
            id_from_key(col("first.doc"), col("first.version")).alias("component_id"),
        )

    def deduplicate(
        self, docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Keep exactly one unmodified row per group: the one with the lowest id, nulls last."""
        corpus = Corpus(docs_df, id_column, text_column)
        representatives_df = (
            self._with_first_of_group(corpus).select("first.*").distinct()
        )
        return corpus.unpack(
            corpus.distinct().join(representatives_df, DOC_KEY, "left_semi")
        )

    def _with_first_of_group(self, corpus: Corpus) -> DataFrame:
        spark = corpus.rows.sparkSession
        fingerprint = self.fingerprint(spark, "text").alias("fingerprint")
        with Workspace(spark) as workspace:
            docs_df = workspace.store(corpus.texts().select(*DOC_KEY, fingerprint))
            # Collapse duplicates so that later steps process each fingerprint only once.
            fingerprints_df = workspace.store(
                docs_df.groupBy("fingerprint").agg(
                    F.min(struct(*DOC_KEY)).alias("first"), count("*").alias("size")
                )
            )
            components_df = hamming_components(
                fingerprints_df, self.max_distance, self.limits
            )
            grouped_df = workspace.store(
                fingerprints_df.join(components_df, "fingerprint", "left").withColumn(
                    "component", coalesce("component", "fingerprint")
                )
            )
            representatives_df = workspace.store(
                grouped_df.groupBy("component").agg(
                    F.min("first").alias("first"), count("*").alias("size")
                )
            )
            lookup_df = _look_up(
                grouped_df.drop("first"), representatives_df, "component"
            )
            return workspace.keep(
                _look_up(docs_df, workspace.store(lookup_df), "fingerprint")
            )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        lengths = np.minimum(words.counts, self.shingle_words)
        shingle_counts = np.where(lengths, words.counts - lengths + 1, 0)
        first_words = concat_ranges(words.offsets[:-1], shingle_counts)
        starts = words.starts[first_words]
        ends = words.starts[first_words + np.repeat(lengths, shingle_counts)] - 1
        shingles = map(
            words.spaced.tobytes().__getitem__, map(slice, starts.data, ends.data)
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )

        # Counting byte values per text takes 8 passes, whereas counting bits would take 64.
        bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority = np.hstack(bit_counts) * 2 > shingle_counts[:, None]
        return pa.array(
            np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
        )


def _look_up(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Join ``first`` from a materialized lookup table, using its ``size`` to salt hot keys."""
    salting = Salting.of_sizes(lookup_df, [key], "size")
    return salting.join(salting.scatter(df), lookup_df.select(key, "first"))
