"""Data for the two scatter charts, plus binning and sampling for datasets too large to plot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
    year,
)

from filmledger.functions import exact
from filmledger.functions.dates import decade
from filmledger.functions.films import (
    has_money_and_date,
    id_with_highest,
    is_loss_making,
)
from filmledger.operators.regression import least_squares_aggregates
from filmledger.operators.top import top_n_per_group
from filmledger.operators.totals import with_global_aggregates

_AXIS_MARGIN = 1.05
_MIN_BUBBLE_SIZE = 40
_BUBBLE_SIZE_RANGE = 400
_LEGEND_VOTES = {"legend_10k": 10_000, "legend_30k": 30_000}


def revenue_vs_budget(films: DataFrame, labels: int = 5) -> DataFrame:
    """Return one point per film with a budget, revenue and release date.

    Points are shaded by year, and the top ``labels`` films by revenue are labelled.
    """
    points = films.filter(has_money_and_date()).select(
        "id",
        "title",
        year("release_date").alias("release_year"),
        "budget_musd",
        "revenue_musd",
    )
    return with_global_aggregates(points, **_min_max_aggs("release_year")).select(
        *points.columns,
        _min_max_scale("release_year").alias("year_shade"),
        _is_in_top_n(points, "revenue_musd", labels).alias("labelled"),
    )


def regression_line(films: DataFrame, steps: int = 200) -> DataFrame:
    """Return points on the least-squares fit of revenue on budget, spanning the budget range.

    ``axis_limit`` is the endpoint of the break-even line. With fewer than two distinct budgets
    the fit is undefined and the result is empty.
    """
    aggs = {
        **least_squares_aggregates("budget_musd", "revenue_musd"),
        **_min_max_aggs("budget_musd"),
        "axis_limit": F.max(greatest("budget_musd", "revenue_musd")) * _AXIS_MARGIN,
    }
    fit = films.filter(has_money_and_date()).agg(
        *(aggs[name].alias(name) for name in aggs)
    )
    fraction = col("step") / (steps - 1)
    budget = col("lowest") * (1 - fraction) + col("highest") * fraction
    return (
        fit.dropna(subset="slope")
        .withColumn("step", explode(sequence(lit(0), lit(steps - 1))))
        .select(
            "step",
            budget.alias("budget_musd"),
            (col("intercept") + col("slope") * budget).alias("fitted_revenue_musd"),
            "slope",
            "intercept",
            "axis_limit",
        )
    )


def popularity_vs_rating(films: DataFrame, labels: int = 6) -> DataFrame:
    """Return one bubble per rated film, sized by vote count and shaded by budget.

    The top ``labels`` films by popularity are labelled.
    """
    bubbles = films.filter(isnotnull("vote_average") & isnotnull("popularity"))
    max_votes = col("most_votes")

    def bubble_size(votes: Column) -> Column:
        return when(
            max_votes > 0, votes / max_votes * _BUBBLE_SIZE_RANGE + _MIN_BUBBLE_SIZE
        )

    return with_global_aggregates(
        bubbles, most_votes=F.max("vote_count"), **_min_max_aggs("budget_musd")
    ).select(
        "id",
        "title",
        "vote_average",
        "popularity",
        bubble_size(col("vote_count")).alias("bubble_size"),
        _min_max_scale("budget_musd").alias("budget_shade"),
        _is_in_top_n(bubbles, "popularity", labels).alias("labelled"),
        *(bubble_size(lit(votes)).alias(name) for name, votes in _LEGEND_VOTES.items()),
    )


def density_grid(
    films: DataFrame, budget_bin_width: int = 5, revenue_bin_width: int = 10
) -> DataFrame:
    """Aggregate all revenue vs. budget points into a 2D histogram, without sampling."""
    return (
        films.filter(has_money_and_date())
        .groupBy(
            _bin_start("budget_musd", budget_bin_width).alias("budget_from"),
            _bin_start("revenue_musd", revenue_bin_width).alias("revenue_from"),
        )
        .agg(
            count("*").alias("films"),
            count_if(is_loss_making()).alias("loss_making"),
            avg(year("release_date")).alias("mean_year"),
            id_with_highest(exact.millions_to_hundredths("revenue_musd")).alias(
                "top_film_id"
            ),
        )
    )


def sample_by_decade(
    films: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample uniformly within each decade; ``weight`` is the number of films a point represents.

    The films with the lowest hashed ids are selected, so the sample does not depend on row order
    and changes little when films are added.
    """
    points = films.filter(has_money_and_date()).select(
        "id", decade("release_date").alias("decade"), "budget_musd", "revenue_musd"
    )
    weight = greatest(count("*") / sample_size, lit(1.0))
    weights = points.groupBy("decade").agg(weight.alias("weight"))
    sampled = top_n_per_group(
        points, ["decade"], [xxhash64("id", lit(seed)), "id"], sample_size
    )
    return sampled.join(weights, "decade").select(*points.columns, "weight")


def _min_max_aggs(column: str) -> dict[str, Column]:
    return {"lowest": F.min(column), "highest": F.max(column)}


def _min_max_scale(column: str) -> Column:
    """Scale a column to [0, 1] using the ``_min_max_aggs`` bounds, or to 0 if they are equal."""
    value = col(column)
    value_range = col("highest") - col("lowest")
    return when(value_range > 0, (value - col("lowest")) / value_range).when(
        value.isNotNull(), 0.0
    )


def _is_in_top_n(points: DataFrame, metric: str, n: int) -> Column:
    top_points = points.orderBy(desc(metric), "id").limit(n)
    return array_contains(top_points.agg(collect_list("id")).scalar(), col("id"))


def _bin_start(column: str, bin_width: int) -> Column:
    """Round down to a multiple of ``bin_width``, clamping to the outermost bins that fit int64."""
    max_bin_index = (2**63 - 1) // bin_width
    bin_index = floor(col(column) / bin_width)
    return (
        greatest(least(bin_index, lit(max_bin_index)), lit(-max_bin_index)) * bin_width
    )
