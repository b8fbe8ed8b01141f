"""Test parsing responses into raw records and maintaining the stored tables."""

from datetime import date

import pytest

from filmledger.ingestion import audit, checkpoints, landing
from filmledger.ingestion.drift import detect_schema_drift
from filmledger.ingestion.records import build_raw_records, with_summary_columns
from filmledger.schemas import FILM, RAW_RECORD
from filmledger.settings import ServiceSettings
from filmledger.sources.inputs import RAW_MOVIES, REQUESTS, RESPONSES
from filmledger.sources.tables import VersionedTable
from tests.rows import (
    at,
    body,
    create_input_df,
    named,
    record,
    make_request,
    response,
    to_sorted_tuples,
)

# Synthetic test data: a response body truncated in transit.
TRUNCATED_BODY = '{"id": 1, "title": "Fil'


def test_raw_records_match_declared_schema_regardless_of_payload(spark):
    responses = [
        response(
            1, body(1, budget="plenty", popularity=4, unknown=[1], title='"Tab"\té')
        ),
        response(2, body(2, credits={"cast": [None, *named("Ada")], "crew": None})),
        response(3, body(3, credits=None, genres=None)),
    ]
    records_df = build_raw_records(create_input_df(spark, RESPONSES, responses))
    assert records_df.schema.simpleString() == RAW_RECORD.simpleString()
    columns = [
        "id",
        "title",
        "budget",
        "popularity",
        "genre_count",
        "cast_count",
        "crew_count",
    ]
    assert to_sorted_tuples(with_summary_columns(records_df), *columns) == [
        (1, '"Tab"\té', None, 4.0, 1, 0, 0),
        (2, "Film 2", 20_000_000, 3.5, 1, 2, 0),
        (3, "Film 3", 20_000_000, 3.5, None, 0, 0),
    ]


def test_string_in_nested_numeric_field_nulls_only_that_field(spark):
    cast = [
        {"id": "x", "name": "Ada"},
        {"gender": 2**40, "name": "Ben", "popularity": "1.5"},
    ]
    payload = body(
        1, genres=[{"id": "", "name": "Drama"}], credits={"cast": cast}, tagline="Last"
    )
    (row,) = build_raw_records(
        create_input_df(spark, RESPONSES, [response(1, payload)])
    ).collect()
    assert (row.genres, row.tagline) == ([(None, "Drama")], "Last")
    assert [(credit.name, credit.id, credit.popularity) for credit in row.cast_raw] == [
        ("Ada", None, None),
        ("Ben", None, None),
    ]


def test_deduplicates_to_latest_valid_document_per_body_id(spark):
    responses = [
        response(1, body(7), fetched_at=at(50)),
        response(2, body(7), fetched_at=at(50)),
        response(3, body(7), fetched_at=at(49)),
        response(4, body(7), fetched_at=at(60), http_status=500),
        response(5, body(7) + "junk", fetched_at=at(60)),
        response(6, "{}"),
        response(7, body("7")),
    ]
    records_df = build_raw_records(create_input_df(spark, RESPONSES, responses * 2))
    assert to_sorted_tuples(records_df, "id", "record_id") == [(None, 7), (7, 2)]


def test_requests_are_classified_by_last_response(spark):
    last_response_by_outcome = {
        "fetched": (200, 1, "{}"),
        "bad_body": (200, 1, TRUNCATED_BODY),
        "not_found": (404, 2, "{}"),
        "skipped": (301, 1, None),
        "retry_due": (429, 2, None),
        "exhausted": (None, 3, None),
    }
    responses = [
        response(i, payload, http_status=status, attempt=attempt)
        for i, (status, attempt, payload) in enumerate(
            last_response_by_outcome.values()
        )
    ]
    requests_df = create_input_df(
        spark,
        REQUESTS,
        [make_request(i, 1) for i in range(len(last_response_by_outcome) + 1)],
    )
    outcomes_df = audit.classify_requests(
        requests_df, create_input_df(spark, RESPONSES, responses)
    )
    assert to_sorted_tuples(outcomes_df, "request_id", "outcome") == list(
        enumerate([*last_response_by_outcome, "unanswered"])
    )


def test_rate_limit_window_spans_minute_boundary_and_excludes_its_start(spark):
    seconds = [52, 59, 59, 61.5, 62]
    responses = [
        response(n, None, fetched_at=at(second)) for n, second in enumerate(seconds)
    ]
    audit_df = audit.audit_rate_limit(
        create_input_df(spark, RESPONSES, responses), ServiceSettings(rate_limit=3)
    )
    assert to_sorted_tuples(audit_df, "calls", "peak_load", "over_limit") == [(5, 4, 2)]


def test_schema_drift_uses_last_duplicate_key_in_wide_document(spark):
    filler_fields = "".join(f'"key{i}": 0,' for i in range(20_000))
    payload = '{"id": 1, "ID": [],' + filler_fields + '"id": "1"}'
    drift_df = detect_schema_drift(
        create_input_df(spark, RESPONSES, [response(1, payload)])
    )
    drifted_fields = to_sorted_tuples(
        drift_df.filter("kind != 'missing'"), "field", "kind", "expected"
    )
    assert drifted_fields[:2] == [("ID", "array", False), ("id", "string", True)]
    assert len(drifted_fields) == 20_002


def test_landing_quarantines_malformed_documents_with_raw_body(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    quarantine = VersionedTable(spark, tmp_path / "quarantine")
    landing_dir.mkdir()
    empty_df = landing.load_landed(spark, str(landing_dir), quarantine).films
    assert (empty_df.columns, empty_df.count()) == (
        ["response_id", *FILM.fieldNames()],
        0,
    )

    responses = [
        response(1, TRUNCATED_BODY),
        response(2, '{\r\n"id": 5\n}'),
        response(3, None),
    ]
    for _ in range(2):
        landing.land_bodies(
            create_input_df(spark, RESPONSES, responses), str(landing_dir)
        )
    landed = landing.load_landed(spark, str(landing_dir), quarantine)
    assert to_sorted_tuples(landed.films, "response_id", "id") == [(2, 5)]
    assert to_sorted_tuples(quarantine.read()) == [(1, TRUNCATED_BODY), (3, None)]


def test_compaction_is_idempotent_and_keeps_one_complete_record_per_film(
    spark, tmp_path
):
    expected = [
        record(2, 1, cast_raw=[None, *named(" Ada")], overview=""),
        record(4, None),
    ]
    checkpoint = VersionedTable(spark, tmp_path)
    checkpoint.replace(
        create_input_df(
            spark, RAW_MOVIES, [record(1, 1), record(3, None), *expected, *expected]
        )
    )
    for _ in range(2):
        assert to_sorted_tuples(checkpoints.compact(checkpoint)) == to_sorted_tuples(
            create_input_df(spark, RAW_MOVIES, expected)
        )
    assert spark.read.parquet(*checkpoint.parts().values()).schema == RAW_RECORD
    assert checkpoint.unused_folders() == []


def test_upsert_ignores_stale_records_and_is_idempotent(spark, tmp_path):
    cache = VersionedTable(spark, tmp_path)
    cache.replace(
        create_input_df(
            spark, RAW_MOVIES, [record(n, n, fetched_at=at(10)) for n in (1, 2, 3)]
        )
    )
    incoming_df = create_input_df(
        spark,
        RAW_MOVIES,
        [record(9, 2), record(10, 3, title=None), record(11, 4), record(12, None)],
    )
    assert to_sorted_tuples(
        checkpoints.upsert(cache, incoming_df), "id", "action", "title"
    ) == [
        (1, "kept", "Film 1"),
        (2, "stale", "Film 2"),
        (3, "updated", None),
        (4, "inserted", "Film 4"),
    ]
    checkpoints.upsert(cache, incoming_df)
    assert to_sorted_tuples(cache.read(), "id", "record_id") == [
        (1, 1),
        (2, 2),
        (3, 10),
        (4, 11),
    ]


def test_backfill_resumes_after_interruption_and_reloads_only_days_with_late_data(
    spark, tmp_path
):
    class FailAfterFirstWriteTable(VersionedTable):
        def replace_parts(self, *args, **kwargs):
            super().replace_parts(*args, **kwargs)
            raise InterruptedError

    responses = [response(day, body(1), fetched_at=at(days=day)) for day in (0, 1)]
    with pytest.raises(InterruptedError):
        failing_checkpoints = checkpoints.DailyCheckpoints(
            FailAfterFirstWriteTable(spark, tmp_path)
        )
        failing_checkpoints.backfill(
            create_input_df(spark, RESPONSES, responses), days_per_step=1
        )
    daily_checkpoints = checkpoints.DailyCheckpoints(VersionedTable(spark, tmp_path))
    assert daily_checkpoints.backfill(create_input_df(spark, RESPONSES, responses)) == [
        date(2025, 3, 4)
    ]

    unchanged_partition = daily_checkpoints.table.parts()["2025-03-04"]
    with_late_row_df = create_input_df(
        spark, RESPONSES, [*responses, response(9, body(1))]
    )
    assert daily_checkpoints.backfill(with_late_row_df) == [date(2025, 3, 3)]
    assert daily_checkpoints.backfill(with_late_row_df) == []
    daily_checkpoints.reload(with_late_row_df, [date(2025, 3, 3)])
    assert daily_checkpoints.table.parts()["2025-03-04"] == unchanged_partition
    assert to_sorted_tuples(
        daily_checkpoints.table.read(), "fetch_day", "record_id", "fetches"
    ) == [
        (date(2025, 3, 3), 9, 2),
        (date(2025, 3, 4), 1, 1),
    ]
