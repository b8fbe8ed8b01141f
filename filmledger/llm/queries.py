"""Queries that run each operator on all ``documents`` or ``embeddings`` with default parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from filmledger.llm.batches import evaluate_once
from filmledger.llm.bpe import BytePairCodec
from filmledger.llm.language import LanguageModel
from filmledger.llm.licenses import PHRASE, scan_licenses
from filmledger.llm.line_dedup import remove_repeated_lines
from filmledger.llm.near_copies import near_copy_classes
from filmledger.llm.neighbours import NeighbourSearch
from filmledger.llm.packing import SequencePacker
from filmledger.llm.sharding import Sharder
from filmledger.llm.simhash import SimHash
from filmledger.llm.substring_dedup import remove_repeated_passages
from filmledger.llm.tokens import token_count, token_ids, resolve_tokenizer_path
from filmledger.sources.scratch import new_work_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from each document and report their positions."""
    deduped_df = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "text",
        size("passages").alias("n_passages"),
        "removed_words",
        "passages",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    packer = SequencePacker()
    ids = token_ids(spark, "text", resolve_tokenizer_path(WORD_TOKENIZER), by_word=True)
    chunks_df = packer.cut(read_documents(spark, data_dir), ids)
    checksum = crc32("ids").alias("ids_crc32")
    return packer.place(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs_df = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    predictions_df = LanguageModel.fit(docs_df.filter(~col("held_out"))).identify(
        docs_df
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking at Hamming distance <= 4."""
    groups_df = SimHash().groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def edit_distance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of near-duplicates linked by edit distance."""
    return near_copy_classes(read_documents(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of the three base phrases."""
    phrases = F.filter("detections", lambda detection: detection["kind"] == PHRASE)
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases["first_word"]).alias("first_word"),
        array_max(phrases["first_word"]).alias("last_word"),
        _join_labels(phrases["label"]).alias("base_labels"),
        _join_labels(col("detections.label")).alias("labels"),
        coalesce(array_max("detections.priority"), lit(0.0)).alias("score"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows from the documents, keeping the first occurrence."""
    return remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of at most 16 MiB of text and return each document's shard."""
    sharder = Sharder()
    sharded_df = sharder.write(
        read_documents(spark, data_dir), new_work_folder(spark, "shards")
    )
    return sharded_df.select("doc_id", "shard", sharder.size().alias("n_bytes"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    vectors_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return NeighbourSearch().nearest(
        vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    return (
        read_documents(spark, data_dir)
        .select("doc_id", evaluate_once(codec.encode("text")).alias("ids"))
        .select(
            "doc_id",
            token_count("ids").alias("n_tokens"),
            sha2("ids", 256).alias("ids_sha256"),
            sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
        )
    )


def _join_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
