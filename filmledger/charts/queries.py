"""Chart queries over the catalogue in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from filmledger.charts import bars, scatter
from filmledger.sources.inputs import CATALOG


def chart_revenue_vs_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue vs. budget points, shaded by year, with the top five by revenue labelled."""
    return scatter.revenue_vs_budget(CATALOG.read(spark, data_dir))


def chart_regression_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression line of revenue on budget and the break-even line's axis limit."""
    return scatter.regression_line(CATALOG.read(spark, data_dir))


def chart_popularity_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return popularity vs. rating bubbles, sized by vote count and shaded by budget."""
    return scatter.popularity_vs_rating(CATALOG.read(spark, data_dir))


def chart_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram of revenue vs. budget that scales to any number of films."""
    return scatter.density_grid(CATALOG.read(spark, data_dir))


def scatter_sample_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to 200 films per decade for plotting."""
    return scatter.sample_by_decade(CATALOG.read(spark, data_dir))


def chart_roi_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean ROI and film count per genre."""
    return bars.roi_by_genre(CATALOG.read(spark, data_dir))


def chart_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean budget, revenue and profit per release year."""
    return bars.yearly_trends(CATALOG.read(spark, data_dir))


def chart_franchise_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean metrics for franchise vs. standalone films, treating nulls as zero."""
    return bars.franchise_means(CATALOG.read(spark, data_dir))
