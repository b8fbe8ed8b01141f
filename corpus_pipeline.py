"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's full output, and the data directory. All
stages except the last return the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from filmledger.llm.batches import evaluate_once
from filmledger.llm.corpus import unpack_rows
from filmledger.llm.language import LanguageModel
from filmledger.llm.line_dedup import remove_repeated_lines
from filmledger.llm.packing import SequencePacker
from filmledger.llm.queries import WORD_TOKENIZER, read_documents
from filmledger.llm.simhash import SimHash
from filmledger.llm.substring_dedup import remove_repeated_passages
from filmledger.llm.tokens import token_ids, resolve_tokenizer_path
from filmledger.sources.scratch import Workspace


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the document labels and drop low-confidence documents."""
    predictions = LanguageModel.fit(docs).identify(_set_aside(docs))
    return unpack_rows(
        predictions.filter(~col("rejected")), docs.columns, {"text": col("text")}
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, keeping the first occurrence."""
    return _recount_and_drop_blank(
        remove_repeated_lines(_set_aside(docs)), "removed_lines", docs.columns
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster, linking hashes at Hamming distance <= 4."""
    return SimHash(shingle_words=4, max_distance=4).deduplicate(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate passages, keeping the first occurrence."""
    return _recount_and_drop_blank(
        remove_repeated_passages(_set_aside(docs)), "removed_words", docs.columns
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack documents, returning each chunk's checksum and sequence offset."""
    packer = SequencePacker()
    ids = token_ids(spark, "text", resolve_tokenizer_path(WORD_TOKENIZER), by_word=True)
    packed_chunks = packer.place(packer.cut(docs, ids))
    checksum = crc32("ids").alias("ids_crc32")
    return packed_chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", deduplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, persisting each output until the next stage completes."""
    docs = read_documents(spark, sf_dir)
    output_workspace = Workspace(spark)
    for stage_index, (_, stage) in enumerate(STAGES):
        with Workspace(spark):
            previous_docs, docs = docs, output_workspace.store(
                stage(spark, docs, sf_dir)
            )
        if stage_index:
            output_workspace.release(previous_docs)
    return docs


def _set_aside(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting non-text columns in a ``row`` struct to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))


def _recount_and_drop_blank(
    cleaned: DataFrame, removed_col: str, columns: list[str]
) -> DataFrame:
    """Recompute ``n_chars`` for shortened documents and drop those reduced to whitespace."""
    is_unchanged = col(removed_col) == 0
    texts = cleaned.select("row", removed_col, evaluate_once(col("text")).alias("text"))
    remaining = texts.filter(is_unchanged | col("text").rlike(r"\S"))
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    return unpack_rows(remaining, columns, {"text": col("text"), "n_chars": n_chars})
