"""Tests for language identification on held-out documents and two synthetic languages."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, lit, split

from filmledger.llm.language import LanguageModel
from filmledger.llm.queries import predicted_languages
from tests.llm.texts import (
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_prose,
    load_sample_documents,
    with_clashing_columns,
)
from tests.rows import create_df, to_sorted_tuples

SYLLABLES = {
    "aa": "ka lo mi ren tu sha".split(),
    "bb": "zür ich öst gen wald heim".split(),
}
LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    (generate_prose(n, 150, SYLLABLES[lang]), lang)
    for lang in SYLLABLES
    for n in range(40)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "cc"), ("", "cc"), ("unlabelled", None)]
    return LanguageModel.fit(create_df(spark, LABELLED_SCHEMA, EXAMPLES + invalid_rows))


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(spark, data_dir):
    docs = load_sample_documents(data_dir)
    rows = predicted_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        np.mean([row.lang_pred == docs[row.doc_id]["lang"] for row in held_out_rows])
        > 0.98
    )
    assert np.mean([row.rejected for row in held_out_rows]) < 0.02


def test_identifies_most_three_word_held_out_excerpts(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    excerpt = array_join(F.slice(split("text", " "), 30, 3), " ")
    held_out_df = docs_df.filter("doc_id % 3 = 1 AND n_chars > 600").withColumn(
        "text", excerpt
    )
    rows = (
        LanguageModel.fit(docs_df.filter("doc_id % 3 != 1"))
        .identify(held_out_df)
        .collect()
    )
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in rows]) > 0.9
    )


def test_accepts_known_languages_of_any_length_or_case_and_rejects_uncertain_texts(
    spark, model
):
    texts = [
        generate_prose("new", 30, SYLLABLES["aa"]),
        generate_prose("new", 30, SYLLABLES["bb"]).upper().replace(" ", "!! "),
        generate_prose("opening", 2_000, SYLLABLES["aa"])
        + " "
        + generate_prose("body", 80_000, SYLLABLES["bb"]),
        generate_prose("foreign", 60, "да нет мир дом".split()),
        None,
        "",
        "12 + 34 ... 😀",
    ]
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    docs_df = with_clashing_columns(create_documents_df(spark, rows)).withColumn(
        "score", lit("mine")
    )
    predictions_df = model.identify(docs_df)
    actual = to_sorted_tuples(
        predictions_df, "doc_id", "lang_pred", "rejected", "score"
    )
    assert [row[1:3] for row in actual[:5]] == [("aa", False)] * 3 + [("bb", False)] * 2
    assert actual[5][1] in SYLLABLES and actual[5][2]
    assert [row[1:] for row in actual[6:]] == [("und", True, 0.0)] * 3
    assert_clashing_columns_preserved(predictions_df.collect())


def test_training_sample_is_bounded_and_invariant_to_duplicates_and_row_order(
    spark, model
):
    assert list(model.dictionaries) == ["aa", "bb"]
    small_model = LanguageModel.fit(
        create_df(spark, LABELLED_SCHEMA, EXAMPLES), sample_texts=3
    )
    assert all(
        1_000 < len(dictionary) <= 3 * 513
        for dictionary in small_model.dictionaries.values()
    )
    duplicated_df = create_df(
        spark, LABELLED_SCHEMA, EXAMPLES[::-1] + EXAMPLES[:1] * 500
    ).repartition(5)
    assert LanguageModel.fit(duplicated_df, sample_texts=3) == small_model


def test_handles_ties_single_language_empty_model_and_empty_input(spark, model):
    def predict(dictionaries):
        docs_df = create_documents_df(
            spark, [(1, generate_prose("new", 30, SYLLABLES["aa"]))]
        )
        return to_sorted_tuples(
            LanguageModel(dictionaries).identify(docs_df), "lang_pred", "rejected"
        )[0]

    aa_dictionary = model.dictionaries["aa"]
    assert predict({"y": aa_dictionary, "x": aa_dictionary}) == ("x", True)
    assert predict({"aa": aa_dictionary}) == ("aa", False)
    assert predict(
        LanguageModel.fit(create_df(spark, LABELLED_SCHEMA, [])).dictionaries
    ) == ("und", True)
    assert model.identify(create_documents_df(spark, [])).collect() == []
