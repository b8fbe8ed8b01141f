"""Simple linear regression: ordinary least squares and robust Huber regression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    lit,
    regr_intercept,
    regr_slope,
    signum,
    struct,
    when,
)

from filmledger.functions.statistics import has_multiple_values
from filmledger.sources.scratch import materialize

# Weights given to outliers in the Hessian. A weight of 1 gives an iteratively reweighted least
# squares step, which always descends; near 0 it gives a Newton step, which reaches the optimum.
_OUTLIER_WEIGHTS = (1.0, 1 / 4, 1 / 16, 1 / 128, 1 / 2048, 1e-9)
_CONVERGENCE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class HuberFit:
    """The line that minimises mean Huber loss, and the number of points it was fitted to."""

    points: int
    slope: float
    intercept: float
    mean_loss: float


def least_squares_aggregates(x: str, y: str) -> dict[str, Column]:
    """Build ``slope`` and ``intercept`` aggregates; null if ``x`` has under two distinct values."""
    return {
        "slope": when(has_multiple_values(x), regr_slope(y, x)),
        "intercept": when(has_multiple_values(x), regr_intercept(y, x)),
    }


def fit_huber_regression(
    df: DataFrame, x: str, y: str, threshold: float
) -> HuberFit | None:
    """Fit a line using Huber loss, which is quadratic up to ``threshold`` and linear beyond it.

    Each pass over the distinct points evaluates several candidate steps and collects one row of
    aggregates per candidate. The loss is convex, so the search converges to the global minimum.
    Returns ``None`` if ``x`` has fewer than two distinct values.
    """
    initial_aggregates = {
        "points": F.count("*"),
        "centre": avg(x),
        **least_squares_aggregates(x, y),
    }
    count, x_mean, slope, intercept = df.agg(*initial_aggregates.values()).first()
    if slope is None:
        return None
    points = materialize(
        df.groupBy((col(x) - x_mean).alias("x"), col(y).alias("y")).count()
    )
    best = _select_best_line(points, [(intercept + slope * x_mean, slope)], threshold)
    while True:
        candidate = _select_best_line(points, _propose_candidate_lines(best), threshold)
        if candidate["loss"] >= best["loss"] * (1 - _CONVERGENCE_TOLERANCE):
            intercept = best["level"] - best["slope"] * x_mean
            return HuberFit(count, best["slope"], intercept, best["loss"] / count)
        best = candidate


def _select_best_line(
    points: DataFrame, lines: list[tuple[float, float]], threshold: float
) -> Row:
    """Return the line with the lowest ``loss``, with the sums for its gradient and Hessian."""
    candidates = array(
        *(
            struct(lit(intercept).alias("level"), lit(slope).alias("slope"))
            for intercept, slope in set(lines)
        )
    )
    x, residual = col("x"), col("residual")
    abs_residual = F.abs(residual)
    is_inlier = abs_residual <= threshold
    loss = when(is_inlier, residual * residual / 2).otherwise(
        threshold * (abs_residual - threshold / 2)
    )
    weights = {
        "pull": when(is_inlier, residual).otherwise(signum(residual) * threshold),
        "near": is_inlier.cast("double"),
        "far": when(is_inlier, 0.0).otherwise(threshold / abs_residual),
    }
    moments = [
        array(*(F.sum(col("count") * weight * power) for power in (1, x, x * x))).alias(
            name
        )
        for name, weight in weights.items()
    ]
    line_stats = (
        points.select("*", inline(candidates))
        .withColumn("residual", col("y") - col("level") - col("slope") * x)
        .groupBy("level", "slope")
        .agg(F.sum(col("count") * loss).alias("loss"), *moments)
    )
    return min(line_stats.collect(), key=lambda line: line["loss"])


def _propose_candidate_lines(line: Row) -> list[tuple[float, float]]:
    candidates = []
    for weight in _OUTLIER_WEIGHTS:
        sum_w, sum_wx, sum_wxx = np.add(line["near"], np.multiply(weight, line["far"]))
        step = np.linalg.lstsq(
            [[sum_w, sum_wx], [sum_wx, sum_wxx]], line["pull"][:2], rcond=None
        )[0]
        candidates.append(
            (line["level"] + float(step[0]), line["slope"] + float(step[1]))
        )
    return candidates
