"""Evaluate the models on held-out films using independently computed metrics."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import when

from filmledger.models import genres as genre_model
from filmledger.models.genres import predict_genres
from filmledger.models.money import impute_budgets, predict_break_even, predict_revenue
from filmledger.models.segments import segment_films
from filmledger.sources.inputs import CATALOG
from tests.rows import film, create_input_df, read_table_rows, to_sorted_tuples, values

# (model, prediction column, filter selecting the films that get a prediction)
FINANCIAL_MODELS = [
    (predict_revenue, "predicted_revenue_musd", "budget_musd > 0"),
    (predict_break_even, "probability", "budget_musd > 0"),
    (impute_budgets, "estimate_musd", "true"),
]


@pytest.fixture(scope="module")
def films(spark, data_root):
    return CATALOG.read(spark, f"{data_root}/sf0.1")


@pytest.fixture(scope="module")
def by_id(data_root):
    return {row["id"]: row for row in read_table_rows(f"{data_root}/sf0.1", CATALOG)}


def split(labelled_pdf):
    assert (labelled_pdf.held_out == (labelled_pdf.id % 5 == 0)).all()
    return labelled_pdf[~labelled_pdf.held_out], labelled_pdf[labelled_pdf.held_out]


def root_mean_square(errors):
    return math.sqrt(np.mean(errors**2))


def test_revenue_model_beats_budget_only_regression(films):
    result = predict_revenue(films)
    train_pdf, test_pdf = split(result.predictions.where("revenue_musd > 0").toPandas())
    coefficients = np.polyfit(
        np.log(train_pdf.budget_musd), np.log(train_pdf.revenue_musd), 1
    )
    log_revenue = np.log(test_pdf.revenue_musd)
    baseline_rmse = root_mean_square(
        np.polyval(coefficients, np.log(test_pdf.budget_musd)) - log_revenue
    )
    model_rmse = root_mean_square(np.log(test_pdf.predicted_revenue_musd) - log_revenue)
    assert model_rmse < baseline_rmse
    assert (result.model_score, result.baseline_score) == pytest.approx(
        (model_rmse, baseline_rmse)
    )


def test_break_even_model_beats_constant_baseline(films):
    result = predict_break_even(films)
    train_pdf, test_pdf = split(
        result.predictions.dropna(subset="broke_even").toPandas()
    )
    baseline_brier = np.mean((train_pdf.broke_even.mean() - test_pdf.broke_even) ** 2)
    model_brier = np.mean((test_pdf.probability - test_pdf.broke_even) ** 2)
    assert model_brier <= 0.97 * baseline_brier
    assert (result.model_score, result.baseline_score) == pytest.approx(
        (model_brier, baseline_brier)
    )


def test_budget_imputation_beats_geometric_mean_and_fills_only_missing_values(films):
    result = impute_budgets(films)
    pdf = result.predictions.join(films.select("id", "budget_musd"), "id").toPandas()
    has_budget = pdf.budget_musd > 0
    assert (pdf.imputed == ~has_budget).all()
    assert (
        pdf.filled_budget_musd == pdf.budget_musd.where(has_budget, pdf.estimate_musd)
    ).all()
    train_pdf, test_pdf = split(pdf[has_budget])
    baseline_rmse = root_mean_square(
        np.log(train_pdf.budget_musd).mean() - np.log(test_pdf.budget_musd)
    )
    model_rmse = root_mean_square(np.log(test_pdf.estimate_musd / test_pdf.budget_musd))
    assert model_rmse <= 0.9 * baseline_rmse
    assert (result.model_score, result.baseline_score) == pytest.approx(
        (model_rmse, baseline_rmse)
    )


def test_genre_model_beats_most_frequent_genre_baseline(films, by_id):
    def get_genres(row):
        return {
            genre.strip(" ") for genre in (by_id[row.id]["genres"] or "").split("|")
        } - {""}

    result = predict_genres(films)
    rows = result.predictions.collect()
    for row in rows:
        assert row.hit == (
            row.predicted_genre in get_genres(row) if get_genres(row) else None
        )
    train_counts = Counter(
        genre for row in rows if not row.held_out for genre in get_genres(row)
    )
    test_rows = [row for row in rows if row.held_out and get_genres(row)]
    baseline_hit_rate = np.mean(
        [
            max(train_counts, key=train_counts.get) in get_genres(row)
            for row in test_rows
        ]
    )
    model_hit_rate = np.mean([row.hit for row in test_rows])
    assert model_hit_rate >= baseline_hit_rate + 0.1
    assert (result.model_score, result.baseline_score) == pytest.approx(
        (model_hit_rate, baseline_hit_rate)
    )


def test_models_stay_competitive_with_baselines_on_small_dataset(spark, data_dir):
    small_df = CATALOG.read(spark, data_dir)
    for model, max_error_ratio in (
        (predict_revenue, 1.1),
        (predict_break_even, 1.1),
        (impute_budgets, 0.9),
    ):
        result = model(small_df)
        assert result.model_score <= max_error_ratio * result.baseline_score
    result = predict_genres(small_df)
    assert result.model_score >= result.baseline_score


def test_genre_model_handles_high_cardinality_and_rare_genres(spark):
    rows = [
        film(n, overview=f"tale of w{n // 5} and v{n // 5}", genres=f"G{n // 5}")
        for n in range(500)
    ]
    assert predict_genres(create_input_df(spark, CATALOG, rows)).model_score == 1
    rows = [
        film(n, overview="a rocket leaves its orbit", genres="Space")
        for n in range(500)
    ]
    rows += [
        film(n, overview="a sheriff guards the saloon", genres="Western")
        for n in range(500, 504)
    ]
    assert predict_genres(create_input_df(spark, CATALOG, rows)).model_score == 1


def test_film_genre_scores_are_partitioned_and_not_shuffled(spark, effort, monkeypatch):
    partition_counts = []
    original_likeliest = genre_model._likeliest

    def spy_likeliest(*dfs):
        top_genre_df = original_likeliest(*dfs)
        partition_counts.append(top_genre_df.rdd.getNumPartitions())
        return top_genre_df

    monkeypatch.setattr(genre_model, "_likeliest", spy_likeliest)
    monkeypatch.setattr(genre_model, "_SCORES_PER_TASK", 2_000, raising=False)
    rows = [
        film(n, overview=f"tale of w{n // 5}", genres=f"G{n // 5}") for n in range(500)
    ]
    assert predict_genres(create_input_df(spark, CATALOG, rows)).model_score == 1
    score_count = 500 * 100
    assert score_count / partition_counts[0] <= 2_000
    assert 0 < effort.longest_shuffle < score_count / 10


def test_financial_models_handle_high_cardinality_and_rare_companies(spark):
    def make_film(film_id):
        company_id = film_id // 10
        revenue = 50.0 if company_id % 2 else 2.0
        return film(
            film_id,
            production_companies=f"C{company_id}",
            budget_musd=10.0,
            revenue_musd=revenue,
        )

    films_df = create_input_df(spark, CATALOG, map(make_film, range(6_000)))
    assert predict_revenue(films_df).model_score < math.log(5) / 4
    assert predict_break_even(films_df).model_score < 0.02


def test_genre_model_does_not_truncate_long_overviews(spark):
    rows = [film(n, overview="a rocket", genres="Space") for n in (1, 2, 3)]
    rows += [film(n, overview="a saloon", genres="Western") for n in (6, 7)]
    rows.append(film(10, overview="a " * 20_000 + "saloon"))
    predictions_df = predict_genres(create_input_df(spark, CATALOG, rows)).predictions
    assert to_sorted_tuples(predictions_df.where("held_out")) == [
        (10, True, "Western", None)
    ]


def test_segments_have_lower_inertia_than_revenue_quintiles(films, by_id):
    result = segment_films(films)
    rows = sorted(
        result.films.collect(), key=lambda row: (by_id[row.id]["revenue_musd"], row.id)
    )
    features = ("budget_musd", "revenue_musd", "popularity", "vote_average")
    points = np.array(
        [[by_id[row.id][feature] for feature in features] for row in rows]
    )
    points[:, :3] = np.log(points[:, :3])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.segment for row in rows])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]

    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    baseline_inertia = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(points, 5)
    )
    assert (assigned_distances**2).sum() <= 0.9 * baseline_inertia
    assert [segment.films for segment in result.segments] == list(np.bincount(labels))


@pytest.mark.parametrize("model, column, predicted_for", FINANCIAL_MODELS)
def test_edge_case_films_get_predictions_without_target_leakage(
    spark, odd_dir, model, column, predicted_for
):
    films_df = CATALOG.read(spark, odd_dir)
    outcome_columns = ["revenue_musd", "vote_count", "vote_average", "popularity"]
    masked_columns = ["budget_musd"] if model is impute_budgets else outcome_columns
    masked_df = films_df.withColumns(
        {name: when(films_df.id % 5 != 0, films_df[name]) for name in masked_columns}
    )
    predictions = dict(to_sorted_tuples(model(films_df).predictions, "id", column))
    assert predictions.keys() == set(values(films_df.where(predicted_for), "id"))
    assert all(0 < prediction < math.inf for prediction in predictions.values())
    assert dict(
        to_sorted_tuples(model(masked_df).predictions, "id", column)
    ) == pytest.approx(predictions)


@pytest.mark.parametrize("count", [1, 3])
def test_all_models_handle_tiny_datasets(spark, count):
    shared_fields = {"popularity": 1.0, "vote_average": 5.0, "overview": "..."}
    rows = [
        film(
            n,
            budget_musd=1.0 + n,
            revenue_musd=4.0 - n,
            genres=f"G{n}",
            **shared_fields,
        )
        for n in range(count)
    ]
    tiny_df = create_input_df(spark, CATALOG, rows)
    for model, column, _ in FINANCIAL_MODELS:
        assert (
            sum(map(math.isfinite, values(model(tiny_df).predictions, column))) == count
        )
    assert len(predict_genres(tiny_df).predictions.collect()) == count
    assert values(segment_films(tiny_df).films, "distance") == [0.0] * count
