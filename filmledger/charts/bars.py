"""Aggregations for the three bar charts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
    year,
    zeroifnull,
)

from filmledger.functions import exact
from filmledger.functions.films import (
    FRANCHISE,
    STANDALONE,
    has_money_and_date,
    has_roi,
    roi,
)
from filmledger.functions.text import has_visible_text, pieces, strip_whitespace

# Maps each franchise chart metric to the source column it averages.
FRANCHISE_BAR_COLUMNS = {
    "mean_revenue_musd": "revenue_musd",
    "mean_budget_musd": "budget_musd",
    "mean_popularity": "popularity",
    "mean_rating": "vote_average",
}


def roi_by_genre(films: DataFrame) -> DataFrame:
    """Return mean ROI per genre, highest first. A genre listed twice for a film counts twice."""
    return (
        films.filter(has_roi())
        .withColumn("roi", roi())
        .withColumn("piece", explode(pieces("genres")))
        .groupBy(strip_whitespace("piece").alias("genre"))
        .agg(count("*").alias("films"), avg("roi").alias("mean_roi"))
        .filter(col("genre") != "")
        .orderBy(desc("mean_roi"), "genre")
    )


def yearly_trends(films: DataFrame) -> DataFrame:
    """Return mean budget, revenue and profit per year for films with both budget and revenue."""
    budget = exact.millions_to_hundredths("budget_musd")
    revenue = exact.millions_to_hundredths("revenue_musd")
    return (
        films.filter(has_money_and_date())
        .groupBy(year("release_date").alias("release_year"))
        .agg(
            count("*").alias("films"),
            exact.mean(budget).alias("mean_budget_musd"),
            exact.mean(revenue).alias("mean_revenue_musd"),
            exact.mean(revenue - budget).alias("mean_profit_musd"),
        )
        .orderBy("release_year")
    )


def franchise_means(films: DataFrame) -> DataFrame:
    """Return the four mean metrics for franchise and standalone films, treating nulls as 0.

    The chart always shows both groups, so a type with no films gets a row of zeros.
    """
    group_aggs = [
        struct(
            lit(film_type).alias("type"),
            count_if(in_group).alias("films"),
            *(
                zeroifnull(avg(when(in_group, zeroifnull(column)))).alias(metric)
                for metric, column in FRANCHISE_BAR_COLUMNS.items()
            ),
        )
        for film_type, in_group in (
            (FRANCHISE, col("named")),
            (STANDALONE, ~col("named")),
        )
    ]
    flagged_films = films.withColumn("named", has_visible_text("belongs_to_collection"))
    return flagged_films.agg(array(*group_aggs).alias("groups")).select(
        inline("groups")
    )
