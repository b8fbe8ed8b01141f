"""Franchise aggregations: comparison with standalone films, rankings and sequel trends."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc_nulls_last,
    percentile_approx,
    struct,
)

from filmledger.functions import exact
from filmledger.functions.films import franchise_type, in_franchise, roi
from filmledger.operators.ordered import (
    Lag,
    RunningSum,
    row_number,
    with_window_columns,
)

# The relative rank error of the approximate median is at most 1 / accuracy.
_MEDIAN_ACCURACY = 10_000


def franchise_vs_standalone(films: DataFrame) -> DataFrame:
    """Compute mean revenue, budget, popularity and rating, and median ROI, per film type present."""
    return (
        films.groupBy(franchise_type().alias("type"))
        .agg(
            count("*").alias("movie_count"),
            exact.rounded_mean(exact.millions_to_hundredths("revenue_musd")).alias(
                "mean_revenue_musd"
            ),
            percentile_approx(roi(), 0.5, _MEDIAN_ACCURACY).alias("median_roi"),
            exact.rounded_mean(exact.millions_to_hundredths("budget_musd")).alias(
                "mean_budget_musd"
            ),
            exact.mean_score("popularity", 4).alias("mean_popularity"),
            exact.mean_score("vote_average", 3).alias("mean_rating"),
        )
        .orderBy("type")
    )


def top_franchises(films: DataFrame) -> DataFrame:
    """Aggregate films by exact franchise name, sorted by total revenue descending."""
    budget = exact.millions_to_hundredths("budget_musd")
    revenue = exact.millions_to_hundredths("revenue_musd")
    return (
        films.filter(in_franchise())
        .groupBy("belongs_to_collection")
        .agg(
            count("*").alias("movie_count"),
            exact.total(budget).alias("total_budget_musd"),
            exact.rounded_mean(budget).alias("mean_budget_musd"),
            exact.total(revenue).alias("total_revenue_musd"),
            exact.rounded_mean(revenue).alias("mean_revenue_musd"),
            exact.mean_score("vote_average", 3).alias("mean_rating"),
        )
        .orderBy(desc_nulls_last("total_revenue_musd"), "belongs_to_collection")
    )


def compute_sequel_trend(films: DataFrame) -> DataFrame:
    """Compare each dated franchise film with its predecessor and add cumulative revenue."""
    release_date, revenue, rating = map(
        col, ("release_date", "revenue", "vote_average")
    )
    franchise_films = (
        films.filter(in_franchise() & release_date.isNotNull())
        .withColumn("revenue", exact.millions_to_hundredths("revenue_musd"))
        .select("id", "belongs_to_collection", release_date, revenue, rating)
    )
    windowed = with_window_columns(
        franchise_films,
        ["belongs_to_collection"],
        ["release_date", "id"],
        entry_number=row_number(),
        before=Lag(struct(release_date, revenue, rating)),
        revenue_to_date=RunningSum(revenue),
    )
    return windowed.select(
        "id",
        "belongs_to_collection",
        "entry_number",
        datediff(release_date, "before.release_date").alias("days_since_previous"),
        exact.hundredths_to_millions(revenue - col("before.revenue")).alias(
            "revenue_change_musd"
        ),
        (rating - col("before.vote_average")).alias("rating_change"),
        exact.hundredths_to_millions(col("revenue_to_date")).alias(
            "revenue_to_date_musd"
        ),
    )
