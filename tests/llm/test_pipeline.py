"""End-to-end tests for the pipeline on a small corpus that exercises all five stages."""

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from filmledger.llm.queries import WORD_TOKENIZER
from filmledger.llm.tokens import pack_ids, resolve_tokenizer_path
from tests.llm.texts import (
    assert_clashing_columns_preserved,
    generate_prose,
    with_clashing_columns,
)
from tests.rows import create_df, to_sorted_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "home\nabout\ncontact"
PASSAGE = generate_prose("passage", 60)
ESSAY = generate_prose("essay", 3_000)
TEXTS = {
    1: f"{PASSAGE}\n{FOOTER}",
    2: f"{generate_prose(2, 40)}\n{FOOTER}",
    3: f"{PASSAGE}\n{FOOTER}",
    4: ESSAY,
    5: f"{ESSAY} postscript",
    6: f"{generate_prose(6, 200)} {PASSAGE}",
    7: "12345",
    8: None,
    **{n: generate_prose(n, 80) for n in range(10, 70)},
}


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input DataFrame and each stage's output, chaining the stages through Parquet."""
    output_dir = tmp_path_factory.mktemp("pipeline")
    rows = [
        (doc_id, text, "aa" if doc_id > 1 else None, None, text and len(text))
        for doc_id, text in TEXTS.items()
    ]
    passthrough_cols = {
        name: lit("mine") for name in ("score", "n_lines", "passages", "fingerprint")
    }
    dfs = [
        with_clashing_columns(
            create_df(spark, DOCUMENT_SCHEMA, rows + rows[-1:])
        ).withColumns(passthrough_cols)
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, dfs[-1], str(output_dir)).write.parquet(f"{output_dir}/{name}")
        dfs.append(spark.read.parquet(f"{output_dir}/{name}"))
    return dfs


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(outputs):
    expected = {doc_id: text for doc_id, text in TEXTS.items() if doc_id not in (7, 8)}
    changes_by_stage = [
        {},
        {2: generate_prose(2, 40), 3: None},
        {5: None},
        {6: generate_prose(6, 200)},
    ]
    for stage_df, changes in zip(outputs[1:5], changes_by_stage, strict=True):
        expected = {
            doc_id: text for doc_id, text in (expected | changes).items() if text
        }
        rows = stage_df.collect()
        assert {row.doc_id: row.text for row in rows} == expected
        assert stage_df.dtypes == outputs[0].dtypes
        assert all(row.n_chars == len(row.text) and row.score == "mine" for row in rows)
        assert_clashing_columns_preserved(rows)


def test_final_stage_packs_exactly_the_remaining_documents(outputs):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))
    pieces = to_sorted_tuples(outputs[5], "doc_id", "start", "ids")
    assert b"".join(ids for _, _, ids in pieces) == b"".join(
        pack_ids([*tokenizer.encode(text, add_special_tokens=False).ids, 1])
        for _, text in to_sorted_tuples(outputs[4], "doc_id", "text")
    )


def test_handles_empty_corpus(spark, tmp_path):
    create_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
