"""Test byte-level BPE with forced token boundaries against the ``tokenizers`` library."""

import json
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filmledger.llm.bpe import BytePairCodec, Vocabulary
from filmledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from filmledger.llm.tokens import pack_ids, resolve_tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_prose,
    load_sample_documents,
    with_clashing_columns,
)
from tests.rows import create_df, to_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    *"'stdm1a!é中😀 \n\t\x1c\x85 　",
    "re",
    "ll",
    "ve",
    "  ",
    "<|endoftext|>",
    "<|end",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map(
    "".join
) | st.text(max_size=20)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER)))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(
        json.loads(resolve_tokenizer_path(BYTE_TOKENIZER).read_text(encoding="utf-8"))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXTS, max_size=12))
def test_encode_matches_reference_tokenizer(library, vocabulary, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert encoded.to_pylist() == [pack_ids(encoding.ids) for encoding in expected]
    assert vocabulary.decode(encoded).to_pylist() == texts


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(90, 260) | st.integers(50_000, 50_300), max_size=8))
def test_decode_matches_reference_tokenizer(library, vocabulary, ids):
    decoded = vocabulary.decode(pa.array([pack_ids(ids)])).to_pylist()
    assert decoded == [library.decode(ids, skip_special_tokens=False)]


def test_splits_words_at_byte_pairs_absent_from_all_tokens(vocabulary):
    fragments, _ = vocabulary.fragments(pa.array(["the tableqzchair"]))
    assert fragments.to_pylist() == [b"the", b" tableq", b"z", b"chair"]


def test_sample_digests_match_reference_tokenizer(spark, data_dir, library):
    expected = []
    for doc_id, row in sorted(load_sample_documents(data_dir).items()):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            pack_ids(ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert to_sorted_tuples(bpe_round_trip(spark, data_dir)) == expected


def test_round_trips_edge_case_duplicate_and_long_texts(spark, library):
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    texts = [*EDGE_CASE_TEXTS * 2, "a" * 60_001, generate_prose(1, 100) * 1_600]
    docs = with_clashing_columns(
        create_documents_df(spark, [(None, text) for text in texts])
    ).coalesce(1)
    encoded_df = docs.withColumn("ids", codec.encode("text"))
    rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    assert_clashing_columns_preserved(rows)
    for row, text in zip(rows, texts, strict=True):
        assert row.ids == pack_ids(
            library.encode(text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (text or "")


def test_handles_invalid_utf8_null_ids_empty_input_and_unsupported_tokenizer(spark):
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    # The bytes are deliberately invalid UTF-8.
    df = create_df(spark, "raw binary, ids binary", [(b"a\xffb", None)])
    decoded_columns = codec.decode(codec.encode(df.raw.cast("string"))), codec.decode(
        "ids"
    )
    assert tuple(df.select(*decoded_columns).first()) == ("a�b", "")
    assert create_documents_df(spark, []).select(codec.encode("text")).collect() == []
    with pytest.raises(ValueError, match="plain byte-level"):
        BytePairCodec(spark, resolve_tokenizer_path(WORD_TOKENIZER))
