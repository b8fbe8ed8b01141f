"""Statistical tests of two hypotheses: weak popularity-rating correlation, franchise advantage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    nullif,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from filmledger.functions.dates import decade
from filmledger.functions.films import in_franchise
from filmledger.functions.statistics import correlation, sample_variance
from filmledger.operators.quantiles import compute_value_rank_ranges
from filmledger.operators.skew import Salting
from filmledger.sources.scratch import materialize

# Sentinel for the all-decades group, used because the join key must not be null.
_ALL_DECADES = -1


def popularity_rating_correlation(films: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations per decade and overall (null ``decade``)."""
    value_cols = ["popularity", "vote_average"]
    decade_keys = array_compact(array(lit(_ALL_DECADES), decade("release_date")))
    observations = films.filter(
        isnotnull("popularity") & isnotnull("vote_average")
    ).select("id", explode(decade_keys).alias("decade"), *value_cols)
    # Aggregates ignore this row's null values, but it ensures an overall row for empty input.
    placeholder_row = films.sparkSession.range(1).select(
        lit(_ALL_DECADES).alias("decade")
    )
    return (
        _with_mean_ranks(observations, "decade", value_cols)
        .unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy(nullif("decade", lit(_ALL_DECADES)).alias("decade"))
        .agg(
            count("popularity").alias("films"),
            avg("popularity").alias("mean_popularity"),
            correlation(*value_cols).alias("pearson"),
            correlation("popularity_rank", "vote_average_rank").alias("spearman"),
        )
    )


def _with_mean_ranks(df: DataFrame, group_col: str, value_cols: list[str]) -> DataFrame:
    """Add ``<column>_rank`` within each group for each value column; ties get the average rank."""
    unpivoted = df.unpivot(group_col, value_cols, "measure", "value")
    rank_ranges = materialize(
        compute_value_rank_ranges(unpivoted, [group_col, "measure"], "value")
    )
    ranked = df
    for value_col in value_cols:
        ranks = rank_ranges.filter(col("measure") == value_col).select(
            group_col,
            col("value").alias(value_col),
            ((col("first_place") + col("last_place")) / 2).alias(f"{value_col}_rank"),
        )
        salting = Salting.measure(df, [group_col, value_col])
        ranked = salting.join(salting.scatter(ranked), ranks)
    return ranked


def franchise_significance(
    films: DataFrame, metrics: Sequence[str] = ("revenue_musd", "vote_average")
) -> DataFrame:
    """For each metric, compute Welch's t-statistic for franchise versus standalone films, and the
    share of variance among franchise films that is between franchises (eta squared).
    """
    within_sum_squares = (
        films.filter(in_franchise())
        .groupBy("belongs_to_collection")
        .agg(
            *(_sum_squared_deviations(col(metric)).alias(metric) for metric in metrics)
        )
        .agg(struct(*(zeroifnull(F.sum(metric)).alias(metric) for metric in metrics)))
        .scalar()
    )
    metric_stats = array(
        *(_significance_stats(metric, within_sum_squares[metric]) for metric in metrics)
    )
    return films.agg(metric_stats.alias("rows")).select(inline("rows"))


def _significance_stats(metric: str, within_sum_squares: Column) -> Column:
    """Aggregate a metric's statistics into a struct, given its within-franchise sum of squares."""
    franchise = when(in_franchise(), col(metric))
    standalone = when(~in_franchise(), col(metric))
    standard_error = sqrt(_variance_of_mean(franchise) + _variance_of_mean(standalone))
    return struct(
        lit(metric).alias("metric"),
        count(franchise).alias("franchise_films"),
        count(standalone).alias("standalone_films"),
        avg(franchise).alias("franchise_mean"),
        avg(standalone).alias("standalone_mean"),
        try_divide(avg(franchise) - avg(standalone), standard_error).alias("welch_t"),
        (1 - try_divide(within_sum_squares, _sum_squared_deviations(franchise))).alias(
            "between_franchise_share"
        ),
    )


def _sum_squared_deviations(value: Column) -> Column:
    return sample_variance(value) * (count(value) - 1)


def _variance_of_mean(value: Column) -> Column:
    return try_divide(sample_variance(value), count(value))
