"""Return on investment (ROI) by genre and budget band, and regressions of revenue on budget."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    explode,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from filmledger.functions import exact
from filmledger.functions.films import (
    has_money_and_date,
    has_roi,
    is_loss_making,
    unrounded_roi,
)
from filmledger.functions.statistics import sample_variance
from filmledger.functions.text import split_distinct_names
from filmledger.operators.quantiles import exact_median
from filmledger.operators.regression import (
    fit_huber_regression,
    least_squares_aggregates,
)
from filmledger.operators.totals import with_global_aggregates

BUDGET_BANDS = (0, 10, 100, 150, 200)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Residuals this small relative to revenue are treated as floating-point error in a perfect fit.
_NOISE_TOLERANCE = 1e-11


def compute_genre_consistency(films: DataFrame) -> DataFrame:
    """Compute each genre's mean ROI alongside statistics that are robust to a single outlier."""
    genre_roi = _explode_roi_by_genre(films)
    film_count, max_roi = count("*"), F.max("roi")
    genre_stats = genre_roi.groupBy("genre").agg(
        film_count.alias("films"),
        avg("roi").alias("mean_roi"),
        sqrt(sample_variance("roi")).alias("stddev_roi"),
        max_roi.alias("top_roi"),
        try_divide(F.sum("roi") - max_roi, film_count - 1).alias(
            "mean_roi_without_top"
        ),
    )
    return genre_stats.join(
        exact_median(genre_roi, ["genre"], "roi", "median_roi"), "genre"
    ).select(
        "genre",
        "films",
        "mean_roi",
        "median_roi",
        "stddev_roi",
        "top_roi",
        "mean_roi_without_top",
    )


def estimate_genre_quantiles(
    films: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Estimate ROI percentiles for each genre in a single pass, using a mergeable sketch."""
    estimates = percentile_approx(
        "roi", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    percentile_cols = [
        estimates[index].alias(f"roi_p{p}") for index, p in enumerate(percentiles)
    ]
    return (
        _explode_roi_by_genre(films)
        .groupBy("genre")
        .agg(count("*").alias("films"), *percentile_cols)
    )


def _explode_roi_by_genre(films: DataFrame) -> DataFrame:
    genre = explode(split_distinct_names("genres"))
    return films.filter(has_roi()).select(
        genre.alias("genre"), unrounded_roi().alias("roi")
    )


def compute_roi_by_budget_band(
    films: DataFrame, bands: Sequence[int] = BUDGET_BANDS
) -> DataFrame:
    """Compute pooled ROI and loss-making film counts per budget band, keyed by its lower bound."""
    matching_bounds = array(*(when(col("budget_musd") >= band, band) for band in bands))
    banded_films = films.filter(has_roi()).withColumn(
        "band_from", array_max(matching_bounds)
    )
    total_revenue = exact.total(exact.millions_to_hundredths("revenue_musd"))
    total_budget = exact.total(exact.millions_to_hundredths("budget_musd"))
    band_stats = banded_films.groupBy("band_from").agg(
        count("*").alias("films"),
        count_if(is_loss_making()).alias("loss_making"),
        (total_revenue / total_budget).alias("pooled_roi"),
        F.max("revenue_musd").alias("top_revenue_musd"),
    )
    medians = exact_median(
        banded_films, ["band_from"], "revenue_musd", "median_revenue_musd"
    )
    return band_stats.join(medians, "band_from").select(
        "band_from",
        "films",
        "loss_making",
        "pooled_roi",
        "median_revenue_musd",
        "top_revenue_musd",
    )


def find_trend_outliers(films: DataFrame, min_score: float = 3.0) -> DataFrame:
    """Return films whose absolute revenue residual exceeds ``min_score`` standard deviations."""
    output_cols = ["id", "title", "budget_musd", "revenue_musd"]
    observations = films.filter(has_money_and_date()).select(*output_cols)
    fitted_revenue = col("intercept") + col("slope") * col("budget_musd")
    residuals = with_global_aggregates(
        observations, **least_squares_aggregates("budget_musd", "revenue_musd")
    ).select(
        *output_cols,
        fitted_revenue.alias("fitted_revenue_musd"),
        (col("revenue_musd") - fitted_revenue).alias("residual_musd"),
    )
    residual = col("residual_musd")
    rmse = sqrt(avg(residual * residual))
    rmse_above_tolerance = when(
        rmse > _NOISE_TOLERANCE * F.max(F.abs("revenue_musd")), rmse
    )
    return (
        with_global_aggregates(residuals, spread=rmse_above_tolerance)
        .select(*residuals.columns, (residual / col("spread")).alias("score"))
        .filter(F.abs("score") > min_score)
    )


def fit_robust_trend(films: DataFrame, threshold_musd: float = 10.0) -> DataFrame:
    """Fit a Huber regression of revenue on budget; empty with fewer than two distinct budgets."""
    observations = films.filter(has_money_and_date())
    model = fit_huber_regression(
        observations, "budget_musd", "revenue_musd", threshold_musd
    )
    return films.sparkSession.createDataFrame(
        [astuple(model)] if model else [],
        "films bigint, slope double, intercept double, mean_loss double",
    )
