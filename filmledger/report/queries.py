"""Report queries that read the catalogue from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from filmledger.report import cast_sketches, inference, overview, returns
from filmledger.sources.inputs import CATALOG


def report_headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline financial, audience, genre and franchise metrics."""
    return overview.compute_headline_metrics(CATALOG.read(spark, data_dir))


def yearly_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's release count, mean profit and most profitable film."""
    return overview.yearly_releases(CATALOG.read(spark, data_dir))


def genre_roi_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's ROI variability and how much its mean depends on its top film."""
    return returns.compute_genre_consistency(CATALOG.read(spark, data_dir))


def approx_roi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th ROI percentiles for each genre."""
    return returns.estimate_genre_quantiles(CATALOG.read(spark, data_dir))


def budget_band_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ROI and the number of loss-making films across budget bands."""
    return returns.compute_roi_by_budget_band(CATALOG.read(spark, data_dir))


def budget_trend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films whose revenue is far above or below the value predicted from their budget."""
    return returns.find_trend_outliers(CATALOG.read(spark, data_dir))


def robust_budget_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust regression of revenue on budget."""
    return returns.fit_robust_trend(CATALOG.read(spark, data_dir))


def popularity_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between popularity and rating, overall and by decade."""
    return inference.popularity_rating_correlation(CATALOG.read(spark, data_dir))


def franchise_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for differences between franchise and standalone films, and among franchises."""
    return inference.franchise_significance(CATALOG.read(spark, data_dir))


def approx_distinct_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct actors, per decade and cumulatively."""
    return cast_sketches.estimate_distinct_actors_by_decade(
        CATALOG.read(spark, data_dir)
    )


def approx_frequent_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actors with at least 0.1% of all credits, with approximate film counts."""
    return cast_sketches.find_frequent_actors(CATALOG.read(spark, data_dir))
