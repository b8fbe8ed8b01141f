"""Tests for deduplicating windows of lines, using worked examples and a reference SQL query."""

import re
from random import Random

import pytest

from filmledger.llm.line_dedup import remove_repeated_lines
from filmledger.llm.queries import deduplicated_lines
from filmledger.sqltext import load_sql
from tests.compare import assert_matches_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_documents_df,
    with_clashing_columns,
)
from tests.rows import to_sorted_tuples


def build_sql_for_files(path_glob):
    query = load_sql("llm/deduplicated_lines")
    return f"WITH documents AS (FROM read_parquet('{path_glob}')) FROM ({query})"


def test_sample_matches_reference_sql(spark, data_dir):
    result_df = deduplicated_lines(spark, data_dir)
    assert_matches_sql(
        result_df, build_sql_for_files(f"{data_dir}/documents.parquet"), data_dir
    )


def test_skewed_windows_and_edge_case_texts_match_reference_sql(
    spark, tmp_path, as_if_large
):
    rng = Random(1)
    lines = ["a", "a", "a", "b", "B", "", " \r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(200)]
    create_documents_df(spark, enumerate(texts + EDGE_CASE_TEXTS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    reference_sql = build_sql_for_files(f"{tmp_path}/documents.parquet/*.parquet")
    assert_matches_sql(
        deduplicated_lines(spark, str(tmp_path)), reference_sql, str(tmp_path)
    )


def test_handles_null_ids_duplicate_rows_and_clashing_columns(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\nc\nd\ny"),
        (3, "a\nb\nz\nc\nd"),
        (4, "p\nq\nr\np\nq\nr"),
        (5, "\n\n\nu"),
        (6, "\n\n\nv"),
        (7, None),
        (None, "b\nc\nd"),
    ]
    result_df = remove_repeated_lines(
        with_clashing_columns(create_documents_df(spark, rows))
    )
    assert to_sorted_tuples(
        result_df, "doc_id", "text", "n_lines", "removed_lines"
    ) == [
        (None, "", 3, 3),
        (1, "a\nb\nc\nd", 4, 0),
        (1, "a\nb\nc\nd", 4, 0),
        (2, "x\ny", 6, 4),
        (3, "a\nb\nz\nc\nd", 5, 0),
        (4, "p\nq\nr", 6, 3),
        (5, "\n\n\nu", 4, 0),
        (6, "\n\n\nv", 4, 0),
        (7, None, 0, 0),
    ]
    assert_clashing_columns_preserved(result_df.collect())


def test_very_long_text_is_fully_deduplicated(spark):
    block = "\n".join(map(str, range(50_000)))
    (row,) = remove_repeated_lines(
        create_documents_df(spark, [(1, f"{block}\n{block}\nend")])
    ).collect()
    assert row.text == f"{block}\nend"


def test_handles_empty_input_avoids_python_udfs_and_validates_window_size(
    spark, data_dir, capsys
):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
    deduplicated_lines(spark, data_dir).explain()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)
    with pytest.raises(ValueError, match="at least one line"):
        remove_repeated_lines(create_documents_df(spark, []), window_lines=0)
