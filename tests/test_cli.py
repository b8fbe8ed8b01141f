"""CLI tests in which each stage runs separately and reads the previous stage's stored output."""

import json
import logging
import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from filmledger import commands
from filmledger.cli import main
from filmledger.registry import discover_queries
from filmledger.sources.client import CallResult
from filmledger.sources.inputs import RESPONSES
from filmledger.sources.service import fetch_films
from filmledger.sources.tables import VersionedTable
from tests.rows import at, body, append_rows, named, response, to_sorted_tuples

SETTINGS_TOML = """
run.log_format = "json"
spark.log_level = "OFF"
search = { actor_with_director = "Ada", director = "Oak" }
"""


@pytest.fixture
def command(spark, tmp_path, capsys, monkeypatch):
    """Yield a function that runs a CLI command and returns its exit code, stdout and log output."""
    settings_path = tmp_path / "settings.toml"
    storage_settings = [
        f'{name} = "{tmp_path / name}"' for name in ("raw", "cleaned", "output")
    ]
    settings_path.write_text("\n".join([SETTINGS_TOML, "[storage]", *storage_settings]))
    logger = logging.getLogger("filmledger")
    monkeypatch.setattr(logger, "handlers", [])

    def run_cli(*args):
        exit_code = main([*map(str, args), "--settings", str(settings_path)])
        return exit_code, *capsys.readouterr()

    yield run_cli
    logger.setLevel(logging.NOTSET)


def test_stages_run_separately_and_write_plain_parquet(command, tmp_path):
    credits = {"cast": named("Ada"), "crew": [{"name": "Ren Oak", "job": "Director"}]}
    append_rows(
        tmp_path,
        RESPONSES,
        [response(1, body(1, credits=credits)), response(2, body(2))],
    )
    for stage in (
        ["ingest", "--data", tmp_path],
        ["clean"],
        ["rank"],
        ["analyse"],
        ["chart"],
    ):
        exit_code, _, log = command(*stage)
        assert exit_code == 0
        assert json.loads(log.splitlines()[-1])["message"].startswith(
            f"stage {stage[0]} took"
        )

    def read_column(table, column):
        return pq.read_table(tmp_path / table / "current")[column].to_pylist()

    assert read_column("output/analyses/search_actor_and_director", "id") == [1]
    assert read_column("output/charts/roi_by_genre", "mean_roi") == [2.5]
    assert len(set(read_column("output/rankings", "kpi"))) == 10
    assert command("export", tmp_path / "cleaned" / "movies")[0] == 0
    assert sorted(read_column("cleaned/movies", "id")) == [1, 2]


def test_run_command_processes_film_ids_end_to_end(command, tmp_path, monkeypatch):
    response_body = body(1)

    # Fake service: film 1 is rate-limited once, and film 2 does not exist.
    def fake_transport(request, attempt):
        statuses = {1: [429, 200], 2: [404]}[request["movie_id"]]
        return CallResult(statuses[attempt - 1], response_body)

    monkeypatch.setattr(commands, "http_transport", lambda _: fake_transport)
    monkeypatch.setattr(
        commands, "fetch_films", partial(fetch_films, sleep=lambda seconds: None)
    )
    assert command("run")[0] == 2
    exit_code, output, _ = command("run", "--ids", 1, 2, 1)
    counts = re.findall(r"run_counts.*\|\s*(\d+)\.0\|", output)
    assert (exit_code, counts) == (0, ["3", "2", "1", "1"])

    monkeypatch.setenv("FILMLEDGER_RUN_FILM_IDS", "[2]")
    exit_code, output, _ = command("run")
    assert exit_code == 0 and "highest_revenue" not in output
    assert pq.read_table(tmp_path / "raw" / "movies" / "current")["id"].to_pylist() == [
        1
    ]


def test_refresh_inserts_and_deletes_films_but_ignores_stale_responses(
    spark, command, tmp_path
):
    append_rows(
        tmp_path / "first", RESPONSES, [response(5, body(1)), response(6, body(2))]
    )
    refresh_bodies = [body(1, title="Stale"), body(2, status="Canceled"), body(3)]
    append_rows(tmp_path / "later", RESPONSES, map(response, (4, 7, 8), refresh_bodies))
    command("ingest", "--data", tmp_path / "first")
    assert command("refresh", "--data", tmp_path / "later")[0] == 2
    for stage in (["clean"], ["refresh", "--data", tmp_path / "later"], ["compact"]):
        assert command(*stage)[0] == 0
    raw_table, cleaned_table = (
        VersionedTable(spark, tmp_path / name / "movies") for name in ("raw", "cleaned")
    )
    assert to_sorted_tuples(raw_table.read(), "record_id") == [(5,), (7,), (8,)]
    assert to_sorted_tuples(cleaned_table.read(), "title") == [("Film 1",), ("Film 3",)]


def test_backfill_and_stream_persist_progress_in_configured_directories(
    command, tmp_path
):
    for day in (0, 1):
        append_rows(
            tmp_path, RESPONSES, [response(day, body(1), fetched_at=at(days=day))]
        )
        assert "loaded 1 fetch days" in command("backfill", "--data", tmp_path)[2]
        assert command("stream", "stream_fetch_health", "--data", tmp_path)[0] == 0
    for table in ("raw/by_day", "output/streams/stream_fetch_health/hours"):
        assert command("folders", tmp_path / table)[1].count("current") == 2


def test_query_writes_result_to_output_directory(command, odd_dir, tmp_path):
    output_dir = tmp_path / "result"
    assert (
        command(
            "query", "chart_franchise_means", "--data", odd_dir, "--output", output_dir
        )[0]
        == 0
    )
    assert pq.read_table(output_dir)["type"].to_pylist() == ["Franchise", "Standalone"]


def test_user_errors_exit_with_message_instead_of_traceback(command, tmp_path):
    exit_code, _, log = command("rank")
    assert exit_code == 2 and "error: no complete table" in log
    exit_code, _, log = command("fetch", "--data", tmp_path, "--ids", 1)
    assert exit_code == 2 and "error: service.base_url" in log
    assert not (tmp_path / "fetch_requests.parquet").exists()


def test_every_query_is_listed_with_description_and_documented_in_readme(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in descriptions if f"`{name}`" not in readme] == []
