"""Naive Bayes genre classification from film overviews.

The model consists of two DataFrames, one keyed by genre and one by word and genre, and films are
scored by joining against them. This places no limit on the number of genres or the vocabulary size,
and needs no minimum frequency.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from filmledger.functions.text import split_distinct_names
from filmledger.models.holdout import EvaluationResult, evaluate, with_holdout_flag
from filmledger.operators.skew import lookup_join, shuffle_partitions
from filmledger.sources.scratch import Workspace

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SCORES_PER_TASK = 500_000


def predict_genres(films: DataFrame) -> EvaluationResult:
    """Predict one genre for each film that has an overview, based on the overview's words.

    Candidates are the genres that co-occur with any of those words in training. If there are none,
    the prediction falls back to the most frequent genre. The metric is the fraction of films whose
    genres include the prediction; the baseline always predicts the most frequent genre.
    """
    words = array_distinct(regexp_extract_all(lower("overview"), lit(_WORD_PATTERN), 0))
    examples = with_holdout_flag(films.filter(col("overview").isNotNull())).select(
        "id",
        "held_out",
        transform(words, lambda word: xxhash64(word)).alias("words"),
        split_distinct_names("genres").alias("tags"),
    )
    with Workspace(films.sparkSession) as workspace:
        examples = workspace.store(examples)
        genres, weights = _train_naive_bayes(
            examples.filter(~col("held_out")), workspace
        )
        most_frequent = genres.orderBy(desc("films"), "genre").first()
        fallback = lit(most_frequent and most_frequent.genre).cast("string")
        scored = workspace.keep(
            examples.join(_likeliest(examples, genres, weights), "id", "left").select(
                "id",
                "held_out",
                "tags",
                coalesce("genre", fallback).alias("predicted_genre"),
            )
        )

    hit, baseline_hit = (
        when(size("tags") > 0, coalesce(array_contains("tags", prediction), lit(False)))
        for prediction in (col("predicted_genre"), fallback)
    )
    return evaluate(
        scored,
        ["id", "held_out", "predicted_genre", hit.alias("hit")],
        "share of right genres",
        model=avg(hit.cast("int")),
        baseline=avg(baseline_hit.cast("int")),
    )


def _train_naive_bayes(
    training: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Fit naive Bayes with Laplace smoothing and return the genre and word weight tables.

    ``unseen`` is a genre's log probability of an unseen word. ``weight`` is the amount by which an
    observed word's log probability exceeds it.
    """
    exploded = training.withColumn("genre", explode("tags"))
    labelled = exploded.withColumn("label", xxhash64("genre"))
    # Decimal sums are order-independent, so identical overviews get identical scores.
    weight = log1p(count("*")).cast("decimal(8,6)").alias("weight")
    label_words = labelled.select("label", explode("words").alias("word"))
    weights = workspace.store(label_words.groupBy("word", "label").agg(weight))
    vocabulary_size = weights.select("word").distinct().count()
    unseen_log_prob = -log(F.sum(size("words")) + vocabulary_size)
    genres = labelled.groupBy("label", "genre").agg(
        count("*").alias("films"), unseen_log_prob.alias("unseen")
    )
    return workspace.store(genres), weights


def _likeliest(
    described: DataFrame, genres: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return the highest-scoring genre for each film.

    A task holds one score per film and genre, far more data than it reads, so the partition count
    scales with the number of scores. Partitioning by id keeps each film's scores in one task.
    """
    num_scores = described.count() * genres.count()
    num_partitions = max(
        shuffle_partitions(described), num_scores // _SCORES_PER_TASK + 1
    )
    film_words = described.repartition(num_partitions, "id").select(
        "id", size("words").alias("length"), explode("words").alias("word")
    )
    weight_sums = (
        lookup_join(film_words, weights, ["word"])
        # This only shuffles if the weights were too large to broadcast.
        .repartition(num_partitions, "id")
        .groupBy("id", "length", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    score = log("films") + col("length") * col("unseen") + col("weight")
    best_genre = F.min(struct(-score, "genre"))["genre"].alias("genre")
    return lookup_join(weight_sums, genres, ["label"]).groupBy("id").agg(best_genre)
