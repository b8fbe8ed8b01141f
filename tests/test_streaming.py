"""Streaming results must match the reference SQL regardless of batching, order or duplicates."""

import pytest
from pyspark.errors import StreamingQueryException

from filmledger.sources.inputs import RAW_MOVIES
from filmledger.sources.tables import VersionedTable
from filmledger.streaming.films import CatalogStream
from filmledger.streaming.job import StreamJob
from filmledger.streaming.queries import stream_franchise_totals
from tests.compare import QUERIES, SQL_STATEMENTS, assert_matches_sql
from tests.odd_tables import generate_edge_case_tables
from tests.rows import append_rows, record, to_sorted_tuples, values

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]


def stop_after(func):
    def run_and_raise(*args, **kwargs):
        func(*args, **kwargs)
        raise InterruptedError("stopped between a write and the end of its batch")

    return run_and_raise


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_sql_despite_out_of_order_data_and_mid_batch_failures(
    spark, tmp_path, name
):
    input_dir = str(tmp_path / "data")
    tables = generate_edge_case_tables(seed=1)

    def append_chunk(chunk_index):
        for table, rows in tables.items():
            append_rows(input_dir, table, rows[chunk_index::3])

    def run_stream():
        return QUERIES[name](spark, input_dir, folder=str(tmp_path / "job"))

    append_chunk(0)
    run_stream()
    append_chunk(1)
    first_write_targets = [(VersionedTable, "put_part")]
    all_writes_targets = [(job_cls, "store") for job_cls in StreamJob.__subclasses__()]
    for patch_targets in (first_write_targets, all_writes_targets):
        with pytest.MonkeyPatch.context() as patch:
            for cls, method_name in patch_targets:
                patch.setattr(cls, method_name, stop_after(getattr(cls, method_name)))
            with pytest.raises(StreamingQueryException, match="stopped between"):
                run_stream()
    append_chunk(2)
    assert_matches_sql(run_stream(), SQL_STATEMENTS[name], input_dir)


def test_running_stream_keeps_film_deleted_until_newer_record_arrives(spark, tmp_path):
    job = CatalogStream(spark, str(tmp_path / "job"))
    append_rows(tmp_path, RAW_MOVIES, [record(2, 1)])
    query = job.start(RAW_MOVIES.stream(spark, str(tmp_path)), every="100 milliseconds")
    try:
        published_ids = []
        for incoming_record in (
            record(3, 1, status="Canceled"),
            record(1, 1),
            record(4, 1),
        ):
            append_rows(tmp_path, RAW_MOVIES, [incoming_record])
            query.processAllAvailable()
            published_ids.append(values(job.result(), "id"))
    finally:
        query.stop()
    assert published_ids == [[], [], [1]]


def test_franchise_totals_update_when_film_changes_franchise(spark, tmp_path):
    def ingest_and_get_totals(*records):
        append_rows(tmp_path, RAW_MOVIES, records)
        return to_sorted_tuples(
            stream_franchise_totals(spark, str(tmp_path), folder=str(tmp_path / "job"))
        )

    def make_record(record_id, film_id, franchise, budget):
        financials = {"budget": budget, "revenue": 0}
        return record(
            record_id, film_id, belongs_to_collection={"name": franchise}, **financials
        )

    initial_totals = ingest_and_get_totals(
        make_record(1, 1, "A", 5), make_record(2, 2, "A", 0), make_record(3, 3, "B", 7)
    )
    assert initial_totals == [("A", 2, 5, None), ("B", 1, 7, None)]
    reassigned_totals = ingest_and_get_totals(
        make_record(4, 1, "C", 6), make_record(5, 3, "C", -6)
    )
    assert reassigned_totals == [("A", 1, None, None), ("C", 2, 0, None)]
    overflow_totals = ingest_and_get_totals(
        make_record(6, 1, "C", 2**63 - 1), make_record(7, 3, "C", 2**63 - 1)
    )
    assert overflow_totals[1] == ("C", 2, None, None)
    assert ingest_and_get_totals(make_record(8, 1, "C", 1), make_record(9, 3, "C", 2))[
        1
    ] == ("C", 2, 3, None)
