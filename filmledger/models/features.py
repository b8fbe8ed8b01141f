"""Non-null numeric features for the revenue, break-even and budget models.

Tags (genres, companies, language and decade) are target encoded: a tag's effect is the smoothed
mean residual of its training films. The effects are stored in a DataFrame, so rare tags need no
frequency cutoff and cardinality is not limited.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from filmledger.functions.dates import decade
from filmledger.functions.films import in_franchise
from filmledger.functions.text import split_distinct_names
from filmledger.operators.skew import lookup_join
from filmledger.sources.scratch import materialize

_NUM_TAG_KINDS = 5
_NUM_FOLDS = 5
# Shrink each tag's effect towards zero, as if it had this many extra films with a zero residual.
_SMOOTHING_WEIGHT = 20


def log_features(column: str) -> list[Column]:
    """Return the column's log (0 if null or non-positive) and an indicator that it is positive."""
    is_positive = coalesce(col(column) > 0, lit(False))
    return [when(is_positive, log(column)).otherwise(0.0), is_positive.cast("double")]


def pre_release_features() -> list[Column]:
    """Return the features known before release, which do not leak a film's reception."""
    return [
        *log_features("budget_musd"),
        *log_features("runtime"),
        in_franchise().cast("double"),
    ]


def budget_features() -> list[Column]:
    """Return the features for budget imputation.

    An interaction term lets the vote count carry more weight when revenue is missing.
    """
    columns = (
        "revenue_musd",
        "vote_count",
        "popularity",
        "runtime",
        "cast_size",
        "crew_size",
    )
    (log_votes, _), (_, has_revenue) = log_features("vote_count"), log_features(
        "revenue_musd"
    )
    features = [feature for column in columns for feature in log_features(column)]
    return [*features, log_votes * has_revenue, in_franchise().cast("double")]


def tags() -> Column:
    """Return a nested array with one array of names per tag kind."""
    return array(
        split_distinct_names("genres"),
        F.slice(split_distinct_names("genres"), 1, 1),
        split_distinct_names("production_companies"),
        array("original_language"),
        array(decade("release_date").cast("string")),
    )


def with_tag_effects(examples: DataFrame, residual: Column) -> DataFrame:
    """Append the summed effect of each kind of ``tags`` to each film's ``numbers`` array.

    ``residual`` is the label minus the prediction for training films, and null for all others.
    Training films get out-of-fold effects to prevent target leakage.
    """
    fold = when(residual.isNotNull(), pmod(F.hash("id"), lit(_NUM_FOLDS))).otherwise(
        _NUM_FOLDS
    )
    film_tags = (
        examples.withColumns({"surprise": residual, "fold": fold})
        .select("id", "fold", "surprise", posexplode("tags").alias("kind", "names"))
        .withColumn("name", explode("names"))
        .select("id", "fold", "surprise", "kind", xxhash64("kind", "name").alias("tag"))
    )
    effects = materialize(_out_of_fold_effects(film_tags.dropna(subset="surprise")))
    sums_by_kind = (
        F.sum(when(col("kind") == kind, col("effect")).otherwise(0.0))
        for kind in range(_NUM_TAG_KINDS)
    )
    per_film = (
        lookup_join(film_tags.drop("surprise"), effects, ["tag", "fold"])
        .groupBy("id")
        .agg(array(*sums_by_kind).alias("effects"))
    )
    features = concat("numbers", coalesce("effects", lit([0.0] * _NUM_TAG_KINDS)))
    return (
        examples.join(per_film, "id", "left")
        .withColumn("numbers", features)
        .drop("effects")
    )


def _out_of_fold_effects(film_tags: DataFrame) -> DataFrame:
    """Compute each tag's effect per ``fold`` from the films in all other folds.

    Films outside the training set use an extra last fold, computed from all training films.
    """
    per_fold = film_tags.groupBy("tag", col("fold").alias("seen_in")).agg(
        F.sum("surprise").alias("sum"), count("*").alias("films")
    )
    return (
        per_fold.withColumn("fold", explode(sequence(lit(0), lit(_NUM_FOLDS))))
        .filter(col("fold") != col("seen_in"))
        .groupBy("tag", "fold")
        .agg((F.sum("sum") / (F.sum("films") + _SMOOTHING_WEIGHT)).alias("effect"))
    )
