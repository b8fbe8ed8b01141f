"""Check that sketches and samples stay within their stated error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from filmledger.charts.scatter import sample_by_decade
from filmledger.sources.inputs import CATALOG
from filmledger.sqltext import load_sql
from tests.compare import QUERIES, SQL_STATEMENTS, assert_matches_sql, fetch_sql_rows
from tests.rows import read_table_rows, to_sorted_tuples


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.1"


def names(delimited_names):
    return {name.strip(" ") for name in (delimited_names or "").split("|")} - {""}


def group_by_decade(films):
    films_by_decade = defaultdict(list)
    for film in films:
        if film["release_date"]:
            films_by_decade[film["release_date"].year // 10 * 10].append(film)
    return dict(sorted(films_by_decade.items()))


def points(data_dir):
    required_columns = ("budget_musd", "revenue_musd", "release_date")
    return [
        film
        for film in read_table_rows(data_dir, CATALOG)
        if None not in map(film.get, required_columns)
    ]


def get_values_near_quantile(values, quantile, relative_error):
    min_rank, max_rank = (
        math.ceil((quantile + sign * relative_error) * len(values)) for sign in (-1, 1)
    )
    return sorted(values)[min_rank - 1 : max_rank]


def test_franchise_means_are_exact_and_median_is_within_tolerance(spark, folder):
    result_df = QUERIES["franchise_vs_standalone"](spark, folder)
    assert_matches_sql(
        result_df.drop("median_roi"), load_sql("rollups/franchise_type_means"), folder
    )
    roi_by_id = {
        row[0]: row[-1]
        for row in fetch_sql_rows(SQL_STATEMENTS["profit_and_roi"], folder)
    }
    rois_by_type = defaultdict(list)
    for film in read_table_rows(folder, CATALOG):
        if roi_by_id[film["id"]] is not None:
            film_type = (
                "Franchise"
                if (film["belongs_to_collection"] or "").strip(" ")
                else "Standalone"
            )
            rois_by_type[film_type].append(roi_by_id[film["id"]])
    for row in result_df.collect():
        assert row.median_roi in get_values_near_quantile(
            rois_by_type[row.type], 0.5, 0.001
        )


def test_approx_roi_quantiles_are_within_one_percent_rank_error(spark, folder):
    rois_by_genre = defaultdict(list)
    for film in read_table_rows(folder, CATALOG):
        if (film["budget_musd"] or 0) > 0 and film["revenue_musd"] is not None:
            for genre in names(film["genres"]):
                rois_by_genre[genre].append(film["revenue_musd"] / film["budget_musd"])
    rows = to_sorted_tuples(QUERIES["approx_roi_quantiles"](spark, folder))
    assert [row[:2] for row in rows] == [
        (genre, len(rois_by_genre[genre])) for genre in sorted(rois_by_genre)
    ]
    for genre, _, *estimates in rows:
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            assert estimate in get_values_near_quantile(
                rois_by_genre[genre], quantile, 0.01
            )


def test_approx_distinct_actor_counts_are_within_five_percent(spark, folder):
    expected, cumulative_actors = [], set()
    for decade, films in group_by_decade(read_table_rows(folder, CATALOG)).items():
        credits = [actor for film in films for actor in names(film["cast_names"])]
        cumulative_actors.update(credits)
        approx_counts = (
            pytest.approx(len(set(actors)), rel=0.05, abs=2)
            for actors in (credits, cumulative_actors)
        )
        expected.append((decade, len(films), len(credits), *approx_counts))
    assert to_sorted_tuples(QUERIES["approx_distinct_cast"](spark, folder)) == expected


def test_approx_frequent_cast_includes_frequent_actors_and_excludes_rare_ones(
    spark, folder
):
    casts = (names(film["cast_names"]) for film in read_table_rows(folder, CATALOG))
    exact_counts = Counter(actor for cast in casts for actor in cast)
    total = exact_counts.total()
    rows = QUERIES["approx_frequent_cast"](spark, folder).collect()
    assert {row.actor for row in rows} >= {
        name for name in exact_counts if exact_counts[name] >= 0.001 * total
    }
    for actor, estimated_count, total_credits in rows:
        assert (
            exact_counts[actor]
            >= 0.0005 * total
            >= abs(estimated_count - exact_counts[actor])
        )
        assert total_credits == total


def test_stratified_sample_is_deterministic_and_representative_of_each_decade(
    spark, folder
):
    sample_df = QUERIES["scatter_sample_by_decade"](spark, folder)
    assert to_sorted_tuples(sample_df) == to_sorted_tuples(
        sample_by_decade(CATALOG.read(spark, folder).repartition(5))
    )
    rows = sample_df.collect()
    for decade, films in group_by_decade(points(folder)).items():
        sampled_rows = [row for row in rows if row.decade == decade]
        assert (
            len({row.id for row in sampled_rows})
            == len(sampled_rows)
            == min(200, len(films))
        )
        assert {row.weight for row in sampled_rows} == {len(films) / len(sampled_rows)}
        for column in ("id", "budget_musd", "revenue_musd"):
            sample, population = (
                np.sort([film[column] for film in group])
                for group in (sampled_rows, films)
            )
            cdfs = [
                np.searchsorted(values, population, "right") / len(values)
                for values in (sample, population)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.2


def test_robust_trend_minimizes_huber_loss(spark, folder):
    x, y = np.array(
        [(film["budget_musd"], film["revenue_musd"]) for film in points(folder)]
    ).T
    (fit,) = QUERIES["robust_budget_trend"](spark, folder).collect()
    residuals = y - fit.intercept - fit.slope * x
    clipped_residuals = np.clip(residuals, -10, 10)
    assert fit.films == len(x)
    assert fit.mean_loss == pytest.approx(
        np.mean(clipped_residuals * (residuals - clipped_residuals / 2)), rel=1e-9
    )
    assert [
        clipped_residuals.mean(),
        (clipped_residuals * x).mean() / x.std(),
    ] == pytest.approx([0, 0], abs=1e-5)
