"""Model queries over the catalogue in a data directory. Each trains a model and logs metrics."""

from pyspark.sql import DataFrame, SparkSession

from filmledger.models import genres, money, segments
from filmledger.sources.inputs import CATALOG


def revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict box-office revenue from pre-release features."""
    return money.predict_revenue(CATALOG.read(spark, data_dir)).predictions


def break_even_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a film breaks even from pre-release features."""
    return money.predict_break_even(CATALOG.read(spark, data_dir)).predictions


def budget_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing budgets so that more films can be included in ROI metrics."""
    return money.impute_budgets(CATALOG.read(spark, data_dir)).predictions


def genre_from_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from each overview so that genre metrics can include untagged films."""
    return genres.predict_genres(CATALOG.read(spark, data_dir)).predictions


def film_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster films into five segments by budget, revenue, rating and popularity."""
    return segments.segment_films(CATALOG.read(spark, data_dir)).films
