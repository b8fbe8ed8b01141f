"""Tests for searches, rollups and charts, using catalogs small enough to verify by hand."""

import pytest

from filmledger.charts import bars, scatter
from filmledger.report.returns import find_trend_outliers
from filmledger.rollups.partnerships import aggregate_costar_pairs
from filmledger.rollups.people import top_directors
from filmledger.search import saved
from filmledger.search.films import find_films
from filmledger.sources.inputs import CATALOG, SAVED_SEARCHES
from tests.compare import SQL_STATEMENTS, assert_matches_sql
from tests.rows import film, create_input_df, to_sorted_tuples, values


def create_financials_df(spark, *amounts, **columns):
    rows = [
        film(film_id, budget_musd=budget, revenue_musd=revenue, **columns)
        for film_id, (budget, revenue) in enumerate(amounts)
    ]
    return create_input_df(spark, CATALOG, rows)


def test_search_matches_substrings_unless_whole_names_is_set(spark):
    genre_values = ["Drama|Action", "Live Action", "action", None]
    films_df = create_input_df(
        spark,
        CATALOG,
        [film(i, genres=genres) for i, genres in enumerate(genre_values)],
    )
    assert values(find_films(films_df, ["Action"]), "id") == [0, 1]
    assert values(find_films(films_df, ["Action"], whole_names=True), "id") == [0]
    assert values(find_films(films_df), "id") == [0, 1, 2, 3]


def test_saved_searches_match_sql_when_too_large_to_broadcast(
    spark, odd_dir, as_if_large
):
    searches_df = SAVED_SEARCHES.read(spark, odd_dir)
    films_df = CATALOG.read(spark, odd_dir)
    results_df = saved.first_results(searches_df, films_df, broadcast_bytes=0)
    assert_matches_sql(results_df, SQL_STATEMENTS["saved_search_results"], odd_dir)


def test_search_scans_entire_long_cast_without_duplicate_hits(spark):
    cast = "|".join(f"Étoile Extra {i}" for i in range(60_000))
    terms = ["Étoile Extra 59999", "Étoile Extra 60000", "Étoile", "9|É"]
    searches = [
        {"search_id": search_id, "actor": term} for search_id, term in enumerate(terms)
    ]
    hits_df = saved.count_search_hits(
        create_input_df(spark, SAVED_SEARCHES, searches),
        create_input_df(spark, CATALOG, [film(1, cast_names=cast)]),
    )
    assert to_sorted_tuples(hits_df) == [(0, 1, 1), (1, 0, 0), (2, 1, 0), (3, 1, 0)]


def test_top_directors_attributes_full_revenue_to_each_untrimmed_name(spark):
    revenue_by_director = {"A|B": 0.1, "A| ": 0.2, "A ": None, "": 5.0, None: 5.0}
    rows = [
        film(1, director=director, revenue_musd=revenue)
        for director, revenue in revenue_by_director.items()
    ]
    assert top_directors(create_input_df(spark, CATALOG, rows)).drop(
        "mean_rating"
    ).collect() == [
        ("A", 2, 0.3),
        ("B", 1, 0.1),
        ("A ", 1, None),
    ]


def test_costar_pairs_aggregate_thousands_of_films_sharing_a_large_cast(spark):
    cast = "|".join(f"Actor {i}" for i in range(200))
    rows = [
        film(film_id, cast_names=cast, revenue_musd=0.01) for film_id in range(5_000)
    ]
    pairs_df = aggregate_costar_pairs(
        create_input_df(spark, CATALOG, [*rows, film(-1, cast_names="Actor 1|Actor 0")])
    )
    counts_df = pairs_df.groupBy("films", "total_revenue_musd").count()
    assert to_sorted_tuples(counts_df) == [
        (5_000, 50.0, 200 * 199 // 2 - 1),
        (5_001, 50.0, 1),
    ]


def test_perfect_linear_fit_spans_budget_range_and_has_no_outliers(spark):
    films_df = create_financials_df(
        spark, *((n / 10, round(3 * n / 10 + 0.7, 2)) for n in range(1, 100))
    )
    line_df = scatter.regression_line(films_df, steps=3)
    assert values(line_df, "budget_musd") == pytest.approx([0.1, 5.0, 9.9])
    assert values(line_df, "fitted_revenue_musd") == pytest.approx([1.0, 15.7, 30.4])
    assert values(line_df, "axis_limit") == pytest.approx([1.05 * 30.4] * 3)
    assert find_trend_outliers(films_df, min_score=0.1).collect() == []


def test_constant_budget_yields_no_regression_line_or_shading(spark):
    audience_metrics = {"vote_average": 5.0, "popularity": 1.0, "vote_count": 0}
    films_df = create_financials_df(
        spark, (0.1, 1.0), (0.1, 9.0), (None, 2.0), **audience_metrics
    )
    assert scatter.regression_line(films_df).collect() == []
    bubbles_df = scatter.popularity_vs_rating(films_df, labels=1)
    assert to_sorted_tuples(
        bubbles_df, "id", "budget_shade", "bubble_size", "legend_10k", "labelled"
    ) == [
        (0, 0.0, None, None, True),
        (1, 0.0, None, None, False),
        (2, None, None, None, False),
    ]


def test_franchise_means_fill_nulls_and_missing_type_with_zero(spark):
    films_df = create_financials_df(
        spark, (4.0, 10.0), (None, 20.0), belongs_to_collection="\t"
    )
    assert to_sorted_tuples(bars.franchise_means(films_df)) == [
        ("Franchise", 0, 0.0, 0.0, 0.0, 0.0),
        ("Standalone", 2, 15.0, 2.0, 0.0, 0.0),
    ]
