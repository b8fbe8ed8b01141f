"""Check queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from filmledger.sources.inputs import CATALOG, RAW_MOVIES, REQUESTS, RESPONSES
from tests.compare import QUERIES
from tests.odd_tables import write_tables
from tests.rows import at, body, film, record, make_request, response, to_sorted_tuples

# Films 1 and 2 tie on revenue. Film 1 is exactly at the minimum budget and vote thresholds, and
# film 3 is just below them. Film 5 has only an ID and a title.
_FILM_COLUMN_VALUES = {
    "release_date": [
        date(1999, 12, 31),
        date(2001, 1, 1),
        date(2001, 1, 1),
        date(2001, 6, 1),
        None,
    ],
    "budget_musd": [10.0, 40.0, 9.99, 100.0, None],
    "revenue_musd": [50.0, 50.0, 19.98, 12.35, None],
    "vote_count": [10, 100, 9, 100, None],
    "vote_average": [8.0, 6.0, 10.0, 6.0, None],
    "popularity": [1.0, 2.0, 3.0, 6.0, None],
    "runtime": [90, 120, None, 150, None],
    "genres": ["Drama| Drama|War", "Drama", "War|", "Drama", None],
    "belongs_to_collection": ["Saga", "Saga", "Tales", " ", None],
    "director": ["Ann|Bo", "Ann", "Bo|Ann", " | ", None],
    "cast_names": ["|Cy|Di", "Di| Cy", "Cy|Cy", "", None],
    "production_companies": ["North", "North|South", "South", "", None],
}
FILMS = [
    film(n + 1, **{name: column[n] for name, column in _FILM_COLUMN_VALUES.items()})
    for n in range(5)
]


def make_credit(person_id, name, **fields):
    return {"id": person_id, "name": name, **fields}


JANUARY = datetime(2025, 1, 31, 23, 59, 59)
FEBRUARY = datetime(2025, 2, 1)
SUNDAY = datetime(2025, 2, 2, 23, 59, 59)
MONDAY = datetime(2025, 2, 3)
RECORDS = [
    record(1, 1, fetched_at=JANUARY, popularity=9.0, cast_raw=[make_credit(7, "Cy ")]),
    record(
        2,
        2,
        fetched_at=JANUARY,
        popularity=5.0,
        original_language=None,
        budget=0,
        overview=" ",
    ),
    record(
        3,
        1,
        fetched_at=FEBRUARY,
        popularity=5.0,
        vote_count=45,
        vote_average=10.0,
        overview=" N/A",
        genres=[
            None,
            make_credit(18, "drama "),
            make_credit(18, "Drama"),
            make_credit(None, "Keyless"),
        ],
        cast_raw=[None, make_credit(7, "Cy", character="Hero"), make_credit(9, " ")],
        crew_raw=[make_credit(8, "Cy", job="Director", department="Directing")],
    ),
    record(
        4, 3, fetched_at=SUNDAY, budget=-1, vote_average=10.1, release_date="2023-02-29"
    ),
    record(
        5,
        3,
        fetched_at=MONDAY,
        status="Canceled",
        popularity=None,
        genres=[make_credit(18, "drama")],
    ),
    record(6, None, fetched_at=MONDAY, popularity=99.0, budget=None),
]

LISTED = [
    make_request(1, 7),
    make_request(2, 7),
    make_request(3, 8),
    make_request(4, 9, batch_id=2, requested_at=at(5)),
]
CALLS = [
    response(
        1, None, fetched_at=at(1), http_status=429, elapsed_ms=10, landed_at=at(601)
    ),
    response(
        2, body(7), request_id=1, fetched_at=at(10), elapsed_ms=30, landed_at=at(611)
    ),
    response(3, body(7, title="Newer", revenue="n/a"), request_id=2, fetched_at=at(10)),
    response(4, "<html>", request_id=3, fetched_at=at(11)),
    response(5, None, request_id=3, fetched_at=at(3_600), http_status=404),
]

EXPECTED_RANKINGS = {
    "highest_budget": [(1, 4, 100.0), (2, 2, 40.0), (3, 1, 10.0), (4, 3, 9.99)],
    "highest_profit": [(1, 1, 40.0), (2, 2, 10.0), (3, 3, 9.99), (4, 4, -87.65)],
    "highest_rated": [(1, 1, 8.0), (2, 2, 6.0), (2, 4, 6.0)],
    "highest_revenue": [(1, 1, 50.0), (1, 2, 50.0), (3, 3, 19.98), (4, 4, 12.35)],
    "highest_roi": [(1, 1, 5.0), (2, 2, 1.25), (3, 4, 0.1235)],
    "lowest_profit": [(1, 4, -87.65), (2, 3, 9.99), (3, 2, 10.0), (4, 1, 40.0)],
    "lowest_rated": [(1, 2, 6.0), (1, 4, 6.0), (3, 1, 8.0)],
    "lowest_roi": [(1, 4, 0.1235), (2, 2, 1.25), (3, 1, 5.0)],
    "most_popular": [(1, 4, 6.0), (2, 3, 3.0), (3, 2, 2.0), (4, 1, 1.0)],
    "most_voted": [(1, 2, 100.0), (1, 4, 100.0), (3, 1, 10.0), (4, 3, 9.0)],
}
EXPECTED_RANKING_ROWS = [
    (name, *row) for name, rows in EXPECTED_RANKINGS.items() for row in rows
]

# Query name -> (columns to compare or "*", expected rows in sorted order, optional filter).
EXAMPLES = {
    "kpi_rankings": ("kpi rank id value", EXPECTED_RANKING_ROWS),
    "stream_kpi_rankings": ("kpi rank id value", EXPECTED_RANKING_ROWS),
    "kpi_rankings_by_genre": (
        "genre rank id value",
        [
            ("Drama", 1, 2, 6.0),
            ("Drama", 1, 4, 6.0),
            ("Drama", 3, 1, 8.0),
            ("War", 1, 1, 8.0),
        ],
        "kpi = 'lowest_rated'",
    ),
    "top_rated_min_100_votes": (
        "*",
        [(1, 2, "Film 2", 6.0, 100), (1, 4, "Film 4", 6.0, 100)],
    ),
    "top_franchises": (
        "*",
        [
            ("Saga", 2, 50.0, 25.0, 100.0, 50.0, 7.0),
            ("Tales", 1, 9.99, 9.99, 19.98, 19.98, 10.0),
        ],
    ),
    "franchise_sequel_trend": (
        "*",
        [
            (1, "Saga", 1, None, None, None, 50.0),
            (2, "Saga", 2, 367, 0.0, -2.0, 100.0),
            (3, "Tales", 1, None, None, None, 19.98),
        ],
    ),
    "director_teams": (
        "*",
        [
            (1, "Ann", 1, 50.0, 50.0),
            (2, "Ann|Bo", 1, 50.0, 50.0),
            (3, "Bo|Ann", 1, 19.98, 19.98),
        ],
    ),
    "top_actors": (
        "*",
        [
            ("Cy", 3, 2, 119.98, 8.0, 1999, 2001, 1),
            ("Di", 2, 1, 100.0, 7.0, 1999, 2001, 1),
        ],
    ),
    "actor_director_pairs": (
        "*",
        [
            ("Cy", "Ann", 3, 119.98, 8.0, 1.0),
            ("Cy", "Bo", 2, 69.98, 9.0, 1.0),
            ("Di", "Ann", 2, 100.0, 7.0, 2 / 3),
        ],
    ),
    "track_records_at_release": (
        "*",
        [
            (1, date(1999, 12, 31), 0, 2, None, 0, 2, None),
            (2, date(2001, 1, 1), 1, 0, 50.0, 2, 0, 50.0),
            (3, date(2001, 1, 1), 2, 0, 50.0, 1, 0, 50.0),
            (4, date(2001, 6, 1), 0, 0, None, 0, 0, None),
        ],
    ),
    "company_yearly_share": (
        "*",
        [
            (1999, 1, "North", 1, 50.0, 1.0),
            (2001, 1, "South", 2, 69.98, 69.98 / 82.33),
            (2001, 2, "North", 1, 50.0, 50 / 82.33),
        ],
    ),
    "genre_frequency": ("*", [("Drama", 3, 0.6, 1), ("War", 2, 0.4, 2)]),
    "genre_cooccurrence": (
        "*",
        [("Drama", "War", 1, 3, 2, 1 / 3, 0.25), ("War", "Drama", 1, 2, 3, 0.5, 0.25)],
    ),
    "genre_decade_type_totals": (
        "genre type films total_budget_musd total_revenue_musd mean_rating",
        [
            (None, None, 4, 159.99, 132.33, 7.5),
            (None, "Franchise", 3, 59.99, 119.98, 8.0),
            (None, "Standalone", 1, 100.0, 12.35, 6.0),
            ("Drama", None, 3, 150.0, 112.35, 20 / 3),
            ("Drama", "Franchise", 2, 50.0, 100.0, 7.0),
            ("Drama", "Standalone", 1, 100.0, 12.35, 6.0),
            ("War", None, 1, 10.0, 50.0, 8.0),
            ("War", "Franchise", 1, 10.0, 50.0, 8.0),
        ],
        "decade <=> if(genre = 'War', 1990, null)",
    ),
    "chart_revenue_vs_budget": (
        "id release_year year_shade labelled",
        [
            (1, 1999, 0.0, True),
            (2, 2001, 1.0, True),
            (3, 2001, 1.0, True),
            (4, 2001, 1.0, True),
        ],
    ),
    "chart_density_grid": (
        "*",
        [
            (5, 10, 1, 0, 2001.0, 3),
            (10, 50, 1, 0, 1999.0, 1),
            (40, 50, 1, 0, 2001.0, 2),
            (100, 10, 1, 1, 2001.0, 4),
        ],
    ),
    "chart_yearly_trends": (
        "*",
        [(1999, 1, 10.0, 50.0, 40.0), (2001, 3, 149.99 / 3, 82.33 / 3, -67.66 / 3)],
    ),
    "report_headline_figures": (
        "*",
        [
            (5, 1999, 2001, 132.33, 159.99, 33.0825, 39.9975, -6.915, 8.3735 / 4)
            + (7.5, 7.0, 120.0, 3.0, 0.6, 1.0, 2, -4 / math.sqrt(14 * 11))
        ],
    ),
    "yearly_releases": (
        "*",
        [(1999, 1, 1, 40.0, 1), (2000, 0, 1, None, None), (2001, 3, 4, -67.66 / 3, 2)],
    ),
    "genre_roi_consistency": (
        "*",
        [
            (
                "Drama",
                3,
                2.1245,
                1.25,
                math.hypot(2.8755, 0.8745, 2.001) / 2**0.5,
                5.0,
                0.68675,
            ),
            ("War", 2, 3.5, 3.5, math.sqrt(4.5), 5.0, 2.0),
        ],
    ),
    "budget_band_returns": (
        "*",
        [
            (0, 1, 0, 2.0, 19.98, 19.98),
            (10, 2, 0, 2.0, 50.0, 50.0),
            (100, 1, 1, 0.1235, 12.35, 12.35),
        ],
    ),
    "popularity_rating_correlation": (
        "*",
        [
            (None, 4, 3.0, -4 / math.sqrt(14 * 11), -1 / math.sqrt(5 * 4.5)),
            (1990, 1, 1.0, None, None),
            (2000, 3, 11 / 3, -1 / math.sqrt(13), 0.0),
        ],
    ),
    "franchise_significance": (
        "*",
        [
            ("revenue_musd", 3, 1, 119.98 / 3, 12.35, None, 1.0),
            ("vote_average", 3, 1, 8.0, 6.0, None, 0.75),
        ],
    ),
    "catalog_validation": ("id rule", [(1, "repeated_genre"), (5, "no_release_date")]),
    "monthly_popularity_board": (
        "month_start rank id popularity previous_rank",
        [
            (date(2025, 1, 1), 1, 1, 9.0, None),
            (date(2025, 1, 1), 2, 2, 5.0, None),
            (date(2025, 2, 1), 1, 1, 5.0, 1),
            (date(2025, 2, 1), 1, 2, 5.0, 2),
        ],
    ),
    "field_anomaly_counts": (
        "*",
        [
            ("budget", 6, 1, 1, 1),
            ("cast_raw", 6, 4, 0, 1),
            ("overview", 6, 4, 1, 1),
            ("release_date", 6, 0, 0, 1),
            ("vote_average", 6, 0, 0, 1),
        ],
        "field IN ('budget', 'cast_raw', 'overview', 'release_date', 'vote_average')",
    ),
    "credit_coverage": ("*", [(None, 1, 1, 1, 0, 0, None), ("en", 2, 1, 1, 4, 2, 0.5)]),
    "person_name_conflicts": (
        "*",
        [(7, "Cy", 2, 2, 1), (7, "Cy ", 1, 2, 1), (8, "Cy", 2, 1, 1)],
    ),
    "credits_table": (
        "*",
        [
            (1, "cast", 2, 7, "Cy", "Hero", None),
            (1, "cast", 3, 9, " ", None, None),
            (1, "crew", 1, 8, "Cy", "Director", "Directing"),
        ],
    ),
    "normalize_film_entities": (
        "*",
        [(1, "genre", "18", 2, "drama", 2), (3, "genre", "18", 1, "drama", 2)],
    ),
    "stream_weekly_vote_gain": (
        "*",
        [
            (1, date(2025, 1, 27), 2, 50, 45, -5, 9.0),
            (2, date(2025, 1, 27), 1, 50, 50, 0, 5.0),
            (3, date(2025, 1, 27), 1, 50, 50, 0, 3.5),
            (3, date(2025, 2, 3), 1, 50, 50, 0, None),
        ],
    ),
    "batch_yield": (
        "*",
        [(1, at(), 3, 2, 1, 5, 2 / 3, False), (2, at(5), 1, 0, 0, 0, 0.0, True)],
    ),
    "stream_ingest_movies": (
        "*",
        [(7, 3, at(10), "Newer", "Released", None, 50, 3.5, 0, 0)],
    ),
    "stream_fetch_health": (
        "*",
        [(at(), 4, 3, 1, 0, 1, 1, 20.0), (at(3_600), 1, 0, 0, 1, 0, 0, None)],
    ),
    "stream_request_latency": (
        "*",
        [
            (1, 1, 7, True, at(10), 10.0),
            (2, 1, 7, True, at(10), 10.0),
            (3, 1, 8, False, None, None),
            (4, 2, 9, False, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        CATALOG: FILMS,
        RAW_MOVIES: RECORDS,
        REQUESTS: LISTED,
        RESPONSES: CALLS + CALLS[:2],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables, files=1)


def assert_rows(result_df, columns, expected, condition="true"):
    actual = to_sorted_tuples(result_df.filter(condition), *columns.split())
    expected_approx = [
        [pytest.approx(x) if isinstance(x, float) else x for x in row]
        for row in expected
    ]
    assert list(map(list, actual)) == expected_approx


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, folder, name):
    assert_rows(QUERIES[name](spark, folder), *EXAMPLES[name])


def test_ties_at_top_n_cutoff_are_broken_by_lowest_id(spark, tmp_path):
    tied_metrics = {
        "budget_musd": 1.0,
        "revenue_musd": 2.0,
        "vote_count": 100,
        "vote_average": 7.0,
    }
    films = [film(n, **tied_metrics) for n in (6, 5, 4, 3, 2, 1)]
    input_dir = write_tables(tmp_path, {CATALOG: films})
    expected_ids = [(n,) for n in range(1, 6)]
    assert_rows(
        QUERIES["top_rated_min_100_votes"](spark, input_dir),
        "id",
        expected_ids,
        "rank = 1",
    )
    assert_rows(
        QUERIES["kpi_rankings"](spark, input_dir),
        "id",
        expected_ids,
        "kpi = 'lowest_profit'",
    )
    assert_rows(
        QUERIES["chart_revenue_vs_budget"](spark, input_dir),
        "id",
        expected_ids,
        "labelled",
    )


def test_welch_t_statistic_with_two_films_per_group(spark, tmp_path):
    samples = [("Saga", 8.0), ("Saga", 14.0), (None, -3.0), ("", 5.0)]
    films = [
        film(n, belongs_to_collection=franchise, revenue_musd=revenue)
        for n, (franchise, revenue) in enumerate(samples)
    ]
    result_df = QUERIES["franchise_significance"](
        spark, write_tables(tmp_path, {CATALOG: films})
    )
    assert_rows(
        result_df, "metric welch_t", [("revenue_musd", 10 / 5), ("vote_average", None)]
    )


def test_validation_rules_at_boundary_values(spark, tmp_path):
    valid_fields = {
        "runtime": 1,
        "vote_average": 10.0,
        "vote_count": 1,
        "cast_names": "",
        "cast_size": 0,
    }
    overrides_by_rule = {
        "bad_runtime": {"runtime": 0},
        "blank_title": {"title": " "},
        "cast_size_mismatch": {"cast_names": "A|", "cast_size": 1},
        "negative_money": {"revenue_musd": -0.01},
        "rating_out_of_range": {"vote_average": 10.01},
        "rating_without_votes": {"vote_count": None},
        "zero_budget": {"budget_musd": 0.0},
        "none": {"revenue_musd": 0.0, "genres": "War|war||"},
    }
    films = [
        film(n, **(valid_fields | overrides))
        for n, overrides in enumerate(overrides_by_rule.values())
    ]
    result_df = QUERIES["catalog_validation"](
        spark, write_tables(tmp_path, {CATALOG: films})
    )
    assert_rows(result_df, "id rule", list(enumerate(overrides_by_rule))[:-1])
