"""Report why each requested film is or is not in the catalogue built from the responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, isnull, lit, when

from filmledger.cleaning.films import validate_records
from filmledger.functions import responses as call
from filmledger.ingestion.records import ClassifiedResponses


def get_film_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per requested film with its ``requests`` count and pipeline outcome.

    If the film has a record, ``fate`` is the validation result of the latest one, identified by
    ``record_id``: ``published``, ``null_title``, ``too_sparse`` or ``not_released``.
    Otherwise it is the best outcome among the film's API calls: ``other_film`` (a document with a
    different or missing id), ``bad_body``, ``not_found``, ``failed`` or ``unanswered``.
    """
    classified = ClassifiedResponses(responses)
    unreadable = classified.unreadable().select(
        "response_id", lit(True).alias("is_unreadable")
    )
    calls = responses.join(unreadable, "response_id", "left")
    validation_results = validate_records(classified.records()).select(
        col("id").alias("movie_id"),
        "record_id",
        coalesce("flaw", lit("published")).alias("verdict"),
    )
    best_call_outcome = (
        when(bool_or(call.succeeded() & isnull("is_unreadable")), "other_film")
        .when(bool_or(call.succeeded()), "bad_body")
        .when(bool_or(call.not_found()), "not_found")
        .otherwise("failed")
    )
    outcome = coalesce("verdict", "answer", lit("unanswered"))
    return (
        requests.groupBy("movie_id")
        .agg(count("*").alias("requests"))
        .join(
            calls.groupBy("movie_id").agg(best_call_outcome.alias("answer")),
            "movie_id",
            "left",
        )
        .join(validation_results, "movie_id", "left")
        .select("movie_id", "requests", outcome.alias("fate"), "record_id")
    )
