"""Point-in-time revenue features for directors and cast, for forecasts without look-ahead bias."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    try_divide,
    when,
    zeroifnull,
)

from filmledger.functions import exact
from filmledger.functions.films import explode_cast_and_directors
from filmledger.operators.skew import salted_join

_PERSON_DAY_KEYS = ["directs", "person", "release_date"]


def compute_track_records(films: DataFrame) -> DataFrame:
    """Compute prior films, debuts and mean track record for each dated film's directors and cast.

    A person's track record is the mean non-null revenue of their films in the same role that were
    released strictly before that date.
    """
    dated_films = films.dropna(subset="release_date")
    credits = (
        dated_films.withColumn("revenue", exact.millions_to_hundredths("revenue_musd"))
        .select("id", "release_date", "revenue", explode_cast_and_directors())
        .select(
            "id", "release_date", "revenue", "directs", explode("names").alias("person")
        )
    )
    credits_with_history = salted_join(
        credits.drop("revenue"), _compute_daily_track_records(credits), _PERSON_DAY_KEYS
    )
    film_features = credits_with_history.groupBy("id").agg(
        *_role_aggregates(col("directs"), "director", "directors"),
        *_role_aggregates(~col("directs"), "cast", "actors"),
    )
    count_cols = [name for name, dtype in film_features.dtypes if dtype == "bigint"]
    return (
        dated_films.select("id", "release_date")
        .join(film_features, "id", "left")
        .fillna(0, count_cols)
    )


def _compute_daily_track_records(credits: DataFrame) -> DataFrame:
    daily_totals = credits.groupBy(*_PERSON_DAY_KEYS).agg(
        count("*").alias("films"),
        count("revenue").alias("known"),
        F.sum("revenue").alias("sum"),
    )
    # Pre-aggregation limits skew: each window partition has at most one row per calendar day.
    prior_window = (
        Window.partitionBy("directs", "person")
        .orderBy("release_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_mean_revenue = try_divide(
        exact.hundredths_to_millions(F.sum("sum").over(prior_window)),
        F.sum("known").over(prior_window),
    )
    prior_film_count = zeroifnull(F.sum("films").over(prior_window))
    return daily_totals.select(
        *_PERSON_DAY_KEYS,
        prior_film_count.alias("earlier"),
        prior_mean_revenue.alias("record"),
    )


def _role_aggregates(
    has_role: Column, role_prefix: str, debut_suffix: str
) -> list[Column]:
    return [
        F.sum(when(has_role, col("earlier"))).alias(f"{role_prefix}_prior_films"),
        count_if(has_role & (col("earlier") == 0)).alias(f"debut_{debut_suffix}"),
        avg(when(has_role, col("record"))).alias(f"{role_prefix}_record_musd"),
    ]
