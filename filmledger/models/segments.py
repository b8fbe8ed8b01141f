"""K-means segmentation of films by budget, revenue, popularity and rating."""

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    count,
    lit,
    sqrt,
    stddev_pop,
    when,
    zeroifnull,
    zip_with,
)

from filmledger.functions.statistics import has_multiple_values
from filmledger.operators.totals import with_global_aggregates
from filmledger.schemas import MAX_RATING
from filmledger.sources.scratch import materialize

log = logging.getLogger(__name__)

_LOG_SCALED_COLUMNS = ("budget_musd", "revenue_musd", "popularity")


@dataclass(frozen=True)
class Segment:
    """A segment's size and centroid (z-scores of log budget, log revenue, log popularity, rating)."""

    number: int
    films: int
    centre: list[float]


@dataclass(frozen=True)
class Segmentation:
    """Each film's ``segment`` and ``distance`` to its centroid, plus a summary of each segment."""

    films: DataFrame
    segments: list[Segment]


def segment_films(
    films: DataFrame, num_segments: int = 5, seed: int = 0
) -> Segmentation:
    """Run k-means on the films that have a valid budget, revenue, popularity and rating."""
    assigned = _with_segment(
        materialize(_standardise_features(films)), num_segments, seed
    )

    # Recompute the centroids, as the model's come from the iteration before the final assignment.
    centroid = array(
        *(avg(F.col("point")[i]) for i in range(len(_LOG_SCALED_COLUMNS) + 1))
    )
    summary = assigned.groupBy("segment").agg(count("*"), centroid)
    segments = [Segment(*row) for row in sorted(summary.collect())]
    for segment in segments:
        log.info(
            "segment %d has %d films around %s",
            segment.number,
            segment.films,
            segment.centre,
        )
    distance = _distance_to_centroid(segments).alias("distance")
    return Segmentation(assigned.select("id", "segment", distance), segments)


def _with_segment(points: DataFrame, num_segments: int, seed: int) -> DataFrame:
    # Spark's k-means fails if initialisation finds fewer than k distinct points.
    k = points.select("point").distinct().limit(num_segments).count()
    if k < 2:
        return points.withColumn("segment", lit(0))
    vectors = points.withColumn("features", array_to_vector("point"))
    kmeans = KMeans(
        k=k, initSteps=k, seed=seed, tol=0.01, maxIter=100, predictionCol="segment"
    )
    return kmeans.fit(vectors).transform(vectors)


def _standardise_features(films: DataFrame) -> DataFrame:
    columns = [*_LOG_SCALED_COLUMNS, "vote_average"]
    valid_films = (
        films.filter(F.col("vote_average").between(0, MAX_RATING))
        .select(
            "id",
            *(F.log(name).alias(name) for name in _LOG_SCALED_COLUMNS),
            "vote_average",
        )
        .dropna()
    )
    means = {f"{col}_mean": avg(col) for col in columns}
    stddevs = {
        f"{col}_spread": when(has_multiple_values(col), stddev_pop(col))
        for col in columns
    }
    z_scores = (
        (F.col(col) - F.col(f"{col}_mean")) / F.col(f"{col}_spread") for col in columns
    )
    point = array(*map(zeroifnull, z_scores))
    return with_global_aggregates(valid_films, **means, **stddevs).select(
        "id", point.alias("point")
    )


def _distance_to_centroid(segments: list[Segment]) -> Column:
    centroid = lit(None).cast("array<double>")
    for segment in segments:
        centroid = when(
            F.col("segment") == segment.number, lit(segment.centre)
        ).otherwise(centroid)
    squared_diffs = zip_with("point", centroid, lambda x, mean: (x - mean) ** 2)
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
