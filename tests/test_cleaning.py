"""Tests for the individual cleaning rules and the jobs built on them."""

from datetime import date

import pytest

from filmledger.cleaning.fates import get_film_outcomes
from filmledger.cleaning.films import clean
from filmledger.cleaning.history import build_change_history
from filmledger.cleaning.refresh import merge_records
from filmledger.cleaning.rejects import quarantine_rejects
from filmledger.quality.profile import get_top_value_counts
from filmledger.quality.validation import InvalidCatalogError, validate_structure
from filmledger.sources.inputs import CATALOG, RAW_MOVIES, REQUESTS, RESPONSES
from filmledger.sources.tables import VersionedTable
from tests.rows import (
    at,
    body,
    film,
    create_input_df,
    named,
    record,
    make_request,
    response,
    to_sorted_tuples,
    values,
)


def crew(*jobs):
    return [{"name": f"P{i}", "job": job} for i, job in enumerate(jobs)]


# Pairs of (raw fields, expected column values after cleaning).
CONVERSION_CASES = [
    ({"genres": [None, *named("A", None, " B")]}, {"genres": "A| B"}),
    ({"genres": []}, {"genres": ""}),
    (
        {"genres": None},
        {"genres": None, "cast_names": None, "cast_size": None, "director": None},
    ),
    ({"belongs_to_collection": {"name": " Saga"}}, {"belongs_to_collection": " Saga"}),
    (
        {"spoken_languages": [{"english_name": "Welsh", "name": "x"}]},
        {"spoken_languages": "Welsh"},
    ),
    ({"cast_raw": [None, *named("A", "A")]}, {"cast_names": "A|A", "cast_size": 3}),
    ({"crew_raw": crew("director", "Art Director")}, {"director": "", "crew_size": 2}),
    ({"crew_raw": crew("Director", None, "Director")}, {"director": "P0|P2"}),
    ({"release_date": "1997-12"}, {"release_date": date(1997, 12, 1)}),
    ({"release_date": "1997-13-45"}, {"release_date": None}),
    ({"budget": 0, "revenue": 4_000}, {"budget_musd": None, "revenue_musd": 0.0}),
    ({"budget": -2_675_000, "runtime": 0}, {"budget_musd": -2.68, "runtime": None}),
    ({"vote_count": 0}, {"vote_count": 0, "vote_average": None}),
    ({"vote_count": None}, {"vote_average": 7.0}),
    ({"overview": " N/A ", "tagline": "n/A"}, {"overview": None, "tagline": "n/A"}),
    ({"overview": "\t", "tagline": "  "}, {"overview": "\t", "tagline": None}),
]
TEN_NON_NULL_OVERRIDES = {"budget": 0, "genres": [], "release_date": "never"}
NINE_NON_NULL_OVERRIDES = {**TEN_NON_NULL_OVERRIDES, "runtime": 0}


def test_clean_flattens_fields_and_converts_placeholders_to_null(spark):
    records = [
        record(i, i, **raw_fields) for i, (raw_fields, _) in enumerate(CONVERSION_CASES)
    ]
    films_df = clean(create_input_df(spark, RAW_MOVIES, records))
    validate_structure(films_df)
    for row, (raw_fields, expected) in zip(
        sorted(films_df.collect()), CONVERSION_CASES, strict=True
    ):
        assert {column: row[column] for column in expected} == expected, raw_fields


def test_records_are_published_or_quarantined_with_first_reject_reason(spark, tmp_path):
    rejects_by_reason = {
        "null_id": record(1, None, title=None),
        "superseded": record(2, 10),
        "not_released": record(3, 10, status="released"),
        "null_title": record(4, 11, title=None, **NINE_NON_NULL_OVERRIDES),
        "too_sparse": record(5, 12, status="Canceled", **NINE_NON_NULL_OVERRIDES),
    }
    raw_df = create_input_df(
        spark,
        RAW_MOVIES,
        [*rejects_by_reason.values(), record(6, 13, **TEN_NON_NULL_OVERRIDES)] * 2,
    )
    quarantine = VersionedTable(spark, tmp_path)
    assert quarantine_rejects(raw_df, quarantine) == dict.fromkeys(rejects_by_reason, 1)
    assert to_sorted_tuples(quarantine.read(), "record_id", "reason") == list(
        enumerate(rejects_by_reason, start=1)
    )
    assert set(quarantine.read().columns) > set(raw_df.columns)
    assert values(clean(raw_df), "id") == [13]


def test_film_outcome_reflects_furthest_stage_reached(spark):
    responses_by_outcome = {
        "published": (200, body(0)),
        "not_released": (200, body(1, status="Canceled")),
        "other_film": (200, body(99)),
        "bad_body": (200, "[]"),
        "not_found": (404, None),
        "failed": (401, None),
    }
    responses = [
        response(
            film_id + offset,
            text,
            movie_id=film_id,
            http_status=503 if offset else status,
        )
        for film_id, (status, text) in enumerate(responses_by_outcome.values())
        for offset in (-10, 0)
    ]
    requests = [
        make_request(film_id, film_id)
        for film_id in range(len(responses_by_outcome) + 1)
    ]
    outcomes_df = get_film_outcomes(
        create_input_df(spark, REQUESTS, requests),
        create_input_df(spark, RESPONSES, responses),
    )
    assert to_sorted_tuples(outcomes_df, "movie_id", "fate") == list(
        enumerate([*responses_by_outcome, "unanswered"])
    )


def test_missing_columns_log_warnings_and_count_as_null(spark, caplog):
    raw_df = create_input_df(
        spark,
        RAW_MOVIES,
        [record(1, 1), record(2, 1), record(3, 2, **TEN_NON_NULL_OVERRIDES)],
    )
    raw_df = raw_df.drop("genres", "crew_raw", "homepage", "record_id", "fetched_at")
    films_df = clean(raw_df)
    missing_columns = [
        name for name in CATALOG.schema.fieldNames() if name not in films_df.columns
    ]
    assert missing_columns == ["genres", "director", "crew_size"]
    assert [log_record.args[0] for log_record in caplog.records] == missing_columns
    assert values(films_df, "id") == [1]
    assert "genres" not in values(get_top_value_counts(raw_df), "field")
    assert "genres is not profiled" in caplog.text
    with pytest.raises(ValueError, match="status"):
        clean(raw_df.drop("status"))


def test_merge_replaces_whole_rows_and_is_idempotent(spark, tmp_path):
    catalog = VersionedTable(spark, tmp_path)
    catalog.replace(
        create_input_df(
            spark, CATALOG, [film(film_id, tagline="old") for film_id in (1, 2, 3)]
        )
    )
    canceled_records = [
        record(3, 3, status="Canceled"),
        record(5, 5, status="Canceled"),
    ]
    updates_df = create_input_df(
        spark, RAW_MOVIES, [record(2, 2), record(4, 4), *canceled_records]
    )
    actions = to_sorted_tuples(merge_records(catalog, updates_df), "id", "action")
    assert actions == [(1, "kept"), (2, "updated"), (3, "deleted"), (4, "inserted")]
    merge_records(catalog, updates_df)
    assert catalog.read().columns == CATALOG.schema.fieldNames()
    assert to_sorted_tuples(catalog.read(), "id", "tagline") == [
        (1, "old"),
        (2, None),
        (4, None),
    ]


def test_change_history_starts_new_version_when_values_revert(spark):
    budgets = [5, 5, None, None, 5]
    records = [
        record(record_id, 1, budget=budget) for record_id, budget in enumerate(budgets)
    ]
    history_df = build_change_history(
        create_input_df(spark, RAW_MOVIES, records[::-1] + records)
    )
    assert to_sorted_tuples(
        history_df, "version", "budget", "valid_from", "valid_to", "records"
    ) == [
        (1, 5, at(0), at(2), 2),
        (2, None, at(2), at(4), 2),
        (3, 5, at(4), None, 1),
    ]


def test_validation_rejects_null_or_duplicate_ids_and_schema_mismatches(spark):
    films_df = create_input_df(spark, CATALOG, [film(1), film(1), film(None)])
    with pytest.raises(InvalidCatalogError, match="1 rows lack an id and 1 repeat one"):
        validate_structure(films_df)
    with pytest.raises(
        InvalidCatalogError, match="title is missing.*runtime is string"
    ):
        validate_structure(
            films_df.withColumn("runtime", films_df.runtime.cast("string")).drop(
                "title"
            )
        )
