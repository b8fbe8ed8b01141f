"""Catalogue overview: headline metrics and yearly release statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    sequence,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from filmledger.functions import exact
from filmledger.functions.films import (
    id_with_highest,
    in_franchise,
    profit_in_hundredths,
    unrounded_roi,
)
from filmledger.functions.statistics import correlation
from filmledger.operators.quantiles import exact_median
from filmledger.rollups.genres import count_films_per_genre


def compute_headline_metrics(films: DataFrame) -> DataFrame:
    """Return one row of financial, audience, franchise and genre metrics. Means ignore nulls."""
    median_rating = exact_median(films, [], "vote_average", "median").scalar()
    genre_tag_counts = count_films_per_genre(films).agg(
        struct(zeroifnull(F.sum("films")).alias("given"), count("*").alias("distinct"))
    )
    film_count = count("*")
    rating = col("vote_average")
    popularity = col("popularity")
    has_both = rating.isNotNull() & popularity.isNotNull()
    correlation_inputs = when(has_both, popularity), when(has_both, rating)
    metrics = {
        "film_count": film_count,
        "first_year": year(F.min("release_date")),
        "last_year": year(F.max("release_date")),
        "total_revenue_musd": exact.total(exact.millions_to_hundredths("revenue_musd")),
        "total_budget_musd": exact.total(exact.millions_to_hundredths("budget_musd")),
        "mean_revenue_musd": exact.mean(exact.millions_to_hundredths("revenue_musd")),
        "mean_budget_musd": exact.mean(exact.millions_to_hundredths("budget_musd")),
        "mean_profit_musd": exact.mean(profit_in_hundredths()),
        "mean_roi": avg(unrounded_roi()),
        "mean_rating": avg(rating),
        "median_rating": median_rating,
        "mean_runtime": avg("runtime"),
        "mean_popularity": avg(popularity),
        "franchise_share": try_divide(count_if(in_franchise()), film_count),
        "mean_genre_tags": try_divide(genre_tag_counts.scalar()["given"], film_count),
        "distinct_genres": genre_tag_counts.scalar()["distinct"],
        "popularity_rating_corr": correlation(*correlation_inputs),
    }
    return films.agg(*(metric.alias(name) for name, metric in metrics.items()))


def yearly_releases(films: DataFrame) -> DataFrame:
    """Aggregate releases and profit by year, filling gaps between the first and last year."""
    yearly_stats = (
        films.filter(col("release_date").isNotNull())
        .groupBy(year("release_date").alias("release_year"))
        .agg(
            count("*").alias("films"),
            exact.mean(profit_in_hundredths()).alias("mean_profit_musd"),
            id_with_highest(profit_in_hundredths()).alias("top_profit_id"),
        )
    )
    year_range = sequence(year(F.min("release_date")), year(F.max("release_date")))
    all_years = films.agg(year_range.alias("years")).select(
        explode("years").alias("release_year")
    )
    # The unpartitioned window is safe because its input has only one row per year.
    five_year_window = Window.orderBy("release_year").rangeBetween(-4, 0)
    return (
        all_years.join(yearly_stats, "release_year", "left")
        .fillna({"films": 0})
        .withColumn("films_last_5_years", F.sum("films").over(five_year_window))
        .select(
            "release_year",
            "films",
            "films_last_5_years",
            "mean_profit_musd",
            "top_profit_id",
        )
    )
