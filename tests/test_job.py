"""Test the batch job's stage outputs, failure handling and reruns."""

import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from filmledger.plans.job import CatalogJob
from filmledger.rankings.boards import Leaderboard
from filmledger.settings import RunSettings, Settings, StorageSettings
from filmledger.sources.inputs import CATALOG, REQUESTS, RESPONSES
from filmledger.sources.tables import MissingTableError
from tests.rows import (
    body,
    film,
    create_input_df,
    make_request,
    response,
    to_sorted_tuples,
    values,
)


def create_job(spark, folder, **run):
    storage = StorageSettings.under(str(folder))
    return CatalogJob(spark, Settings(storage=storage, run=RunSettings(**run)))


def test_run_without_records_does_not_read_or_overwrite_existing_checkpoint(
    spark, tmp_path, caplog
):
    job = create_job(spark, tmp_path)
    job.ingest(create_input_df(spark, RESPONSES, [response(1, body(1))]))
    invalid_responses = [response(2, "<html>"), response(3, body(3), http_status=500)]
    assert job.run(create_input_df(spark, RESPONSES, invalid_responses)).collect() == []
    assert values(job.raw.read(), "id") == [1]
    assert to_sorted_tuples(job.unreadable.read(), "response_id", "body") == [
        (2, "<html>")
    ]
    assert "1 responses have unreadable bodies" in caplog.text
    assert not (tmp_path / "output").exists()


def run_counts(spark, job, responses):
    """Run the job with one request per response and return its four run counts."""
    request_rows = [
        make_request(row["request_id"], row["movie_id"]) for row in responses
    ]
    responses_df = create_input_df(spark, RESPONSES, responses)
    summary_df = job.fetch_and_run(
        create_input_df(spark, REQUESTS, request_rows), lambda requests: responses_df
    )
    return values(summary_df.filter("section = 'run_counts'"), "value")


@pytest.mark.parametrize("run", [{}, {"store_raw": False, "store_cleaned": True}])
def test_run_counts_handle_duplicates_null_ids_and_malformed_bodies(
    spark, tmp_path, run
):
    # The malformed bodies are synthetic test data.
    bodies = [
        None,
        "",
        "<html>",
        body(1),
        body(1),
        body(None),
        body(None),
        body(2, title=None),
    ]
    responses = [
        *map(response, range(8), bodies),
        response(8, body(3), http_status=500),
    ]
    job = create_job(spark, tmp_path, **run)
    assert run_counts(spark, job, responses) == [9, 5, 3, 1]
    assert run_counts(spark, job, responses[:3]) == [3, 0, 0, 0]
    assert run_counts(spark, job, []) == [0, 0, 0, 0]


def test_run_does_not_rescan_stored_tables_for_counts(spark, tmp_path, monkeypatch):
    dataframe_cls = type(spark.range(0))
    counted_first_columns = []

    def spy_on(action):
        return lambda df: counted_first_columns.append(df.columns[0]) or action(df)

    monkeypatch.setattr(dataframe_cls, "count", spy_on(dataframe_cls.count))
    monkeypatch.setattr(dataframe_cls, "isEmpty", spy_on(dataframe_cls.isEmpty))
    assert run_counts(spark, create_job(spark, tmp_path), [response(1, body(1))]) == [
        1,
        1,
        1,
        1,
    ]
    assert counted_first_columns == [
        "id",
        "request_id",
    ], "only filling the cache, and the requests"


def test_failed_stage_aborts_run_and_unpersists_cached_data(
    spark, tmp_path, monkeypatch, caplog
):
    job = create_job(spark, tmp_path, store_raw=False)
    rank_calls = []

    def failing_rank(films, boards):
        rank_calls.append((films, films.storageLevel.useMemory))
        raise OSError("disk full")

    monkeypatch.setattr(job, "rank", failing_rank)
    with caplog.at_level(logging.INFO, "filmledger"), pytest.raises(
        OSError, match="disk full"
    ):
        job.run(create_input_df(spark, RESPONSES, [response(1, body(1))]))
    ((films_df, was_cached),) = rank_calls
    assert was_cached and not films_df.storageLevel.useMemory
    assert "commonest genres: 'Drama' (1)" in caplog.text
    assert not (
        job.raw.exists() or job.cleaned.exists() or (tmp_path / "output").exists()
    )


@pytest.mark.parametrize(
    "stage, needs",
    [("clean", "ingest"), ("rank", "clean"), ("analyse", "clean"), ("chart", "clean")],
)
def test_missing_input_error_names_upstream_stage(spark, tmp_path, stage, needs):
    for table in ("raw", "cleaned"):
        Path(tmp_path, table, "movies", "data-unfinished").mkdir(parents=True)
    with pytest.raises(MissingTableError, match=f"run the {needs} stage"):
        getattr(create_job(spark, tmp_path), stage)()


def test_leaderboards_are_configurable_and_overwritten_on_rerun(spark, tmp_path):
    runtimes = [80, 95, 90, 90, 95, None, 95]
    films_df = create_input_df(
        spark, CATALOG, [film(n, runtime=minutes) for n, minutes in enumerate(runtimes)]
    )
    job = create_job(spark, tmp_path, board_length=3)
    job.rank(films_df, [Leaderboard("longest", "runtime")])
    leaderboards = job.rank(
        films_df,
        [Leaderboard("shortest", "runtime", ascending=True, condition="id > 0")],
    )
    rankings = [
        (row.rank, row.id, row.value)
        for row in leaderboards.board("shortest").collect()
    ]
    assert rankings == [(1, 2, 90.0), (1, 3, 90.0), (3, 1, 95.0)]
    assert leaderboards.board("longest").collect() == []


def test_run_handles_extreme_values_and_column_as_leaderboard_condition(
    spark, tmp_path
):
    extreme_values = {"popularity": 1e20, "vote_average": 1e20, "revenue": 2**63 - 1}
    bodies = [
        body(n, belongs_to_collection={"name": "Saga"}, **extreme_values)
        for n in (1, 2, 3)
    ]
    responses_df = create_input_df(spark, RESPONSES, map(response, (1, 2, 3), bodies))
    odd_id_leaderboard = Leaderboard("odd", "popularity", condition=col("id") % 2 == 1)
    summary_df = create_job(spark, tmp_path).run(responses_df, [odd_id_leaderboard])
    assert to_sorted_tuples(
        summary_df.filter("section IN ('odd', 'top_franchises')"), "label", "value"
    ) == [
        ("Film 1", 1e20),
        ("Film 3", 1e20),
        ("Saga", 27_670_116_110_564.34),
    ]


def test_results_stay_sorted_across_multiple_output_files(spark, tmp_path, as_if_large):
    def make_film(film_id):
        name = "N" * (1 + film_id * 7 % 40)
        release_date = date(1950 + film_id, 1, 1)
        financials = {"budget_musd": 1.0, "revenue_musd": float(film_id)}
        return film(
            film_id, director=name, genres=name, release_date=release_date, **financials
        )

    films_df = create_input_df(spark, CATALOG, map(make_film, range(40)))
    job = create_job(spark, tmp_path)
    directors_df = job.analyse(films_df)["top_directors"]
    charts = job.chart(films_df)
    assert len(directors_df.inputFiles()) > 1
    assert values(directors_df, "total_revenue_musd") == list(range(39, -1, -1))
    assert values(charts["roi_by_genre"], "mean_roi") == list(range(39, -1, -1))
    assert values(charts["yearly_trends"], "release_year") == list(range(1950, 1990))
