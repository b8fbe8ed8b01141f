"""Audits of the response log: request outcomes, batch yield, pending films and rate limits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from filmledger.functions import responses as call
from filmledger.functions.dates import MICROS_PER_SECOND, epoch_micros
from filmledger.operators.skew import salted_join
from filmledger.settings import ServiceSettings

# Time bucket width for the rate limit audit, in periods. One period per bucket is processed twice.
_PERIODS_PER_BUCKET = 6


def classify_requests(
    requests: DataFrame,
    responses: DataFrame,
    service: ServiceSettings = ServiceSettings(),
) -> DataFrame:
    """Classify the outcome of each request based on its last response.

    ``outcome`` is ``fetched``, ``bad_body`` (success without a valid JSON object), ``not_found``,
    ``retry_due``, ``exhausted`` (no attempts left), ``skipped`` (non-retryable error) or
    ``unanswered``.
    """
    outcome = (
        when(call.downloaded(), "fetched")
        .when(call.succeeded(), "bad_body")
        .when(call.retryable() & (col("attempt") >= service.max_attempts), "exhausted")
        .when(call.retryable(), "retry_due")
        .when(call.not_found(), "not_found")
        .otherwise("skipped")
    )
    calls = responses.select(
        "request_id", "attempt", "response_id", "http_status", outcome.alias("outcome")
    ).distinct()
    request_stats = calls.groupBy("request_id").agg(
        F.max(struct("attempt", "response_id", "http_status", "outcome")).alias("last"),
        count("*").alias("attempts"),
        count_if(call.rate_limited()).alias("rate_limited"),
    )
    return requests.join(request_stats, "request_id", "left").select(
        "request_id",
        "batch_id",
        "movie_id",
        coalesce("last.outcome", lit("unanswered")).alias("outcome"),
        zeroifnull("attempts").alias("attempts"),
        zeroifnull("rate_limited").alias("rate_limited"),
        col("last.http_status").alias("last_status"),
    )


def batch_yield(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the requested films, successful downloads and API calls for each batch."""
    request_stats = responses.groupBy("request_id").agg(
        bool_or(call.downloaded()).alias("is_downloaded"),
        count_distinct("response_id").alias("attempts"),
    )
    batch_stats = (
        requests.join(request_stats, "request_id", "left")
        .groupBy("batch_id")
        .agg(
            F.min("requested_at").alias("started_at"),
            count("*").alias("requested"),
            count_if("is_downloaded").alias("downloaded"),
            count_distinct(when(col("is_downloaded"), col("movie_id"))).alias(
                "distinct_movies"
            ),
            F.sum(zeroifnull("attempts")).alias("attempts"),
        )
    )
    return batch_stats.withColumns(
        {
            "yield_share": col("downloaded") / col("requested"),
            "is_empty": col("downloaded") == 0,
        }
    )


def get_pending_films(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the films that have at least one unresolved request.

    A valid document or a 404 from any batch resolves all requests for the film up to that time.
    """
    resolved_films = (
        responses.filter(call.not_found() | call.downloaded())
        .groupBy("movie_id")
        .agg(F.max("fetched_at").alias("last_settled_at"))
    )
    film_requests = requests.select("request_id", "movie_id", "requested_at")
    is_pending = col("last_settled_at").isNull() | (
        col("last_settled_at") < col("requested_at")
    )
    return (
        salted_join(film_requests, resolved_films, ["movie_id"], "left")
        .filter(is_pending)
        .groupBy("movie_id")
        .agg(
            count("*").alias("open_requests"),
            F.min("requested_at").alias("first_open_at"),
            F.max("last_settled_at").alias("last_settled_at"),
        )
    )


def audit_rate_limit(
    responses: DataFrame, service: ServiceSettings = ServiceSettings()
) -> DataFrame:
    """Report each batch's rate limit compliance and how many 429s occurred while over the limit.

    A call's ``load`` is the number of calls from its batch in the sliding window ending at it.
    """
    call_counts = (
        responses.select("response_id", "batch_id", "fetched_at", "http_status")
        .distinct()
        .groupBy("batch_id", epoch_micros("fetched_at").alias("micros"))
        .agg(count("*").alias("calls"), count_if(call.rate_limited()).alias("refused"))
    )
    over_limit_flag = (col("load") > service.rate_limit).cast("int")
    return (
        _with_sliding_call_count(
            call_counts, service.rate_period_seconds * MICROS_PER_SECOND
        )
        .groupBy("batch_id")
        .agg(
            F.sum("calls").alias("calls"),
            F.max("load").alias("peak_load"),
            F.sum(over_limit_flag * col("calls")).alias("over_limit"),
            F.sum("refused").alias("rate_limited"),
            F.sum(over_limit_flag * col("refused")).alias("rate_limited_over_limit"),
        )
    )


def _with_sliding_call_count(call_counts: DataFrame, period: int) -> DataFrame:
    """Add a sliding-window call count, bucketed by time to avoid sorting a batch in one task.

    Each bucket's last period is replicated into the next bucket to complete its lookback windows.
    """
    micros = col("micros")
    bucket_width = lit(period * _PERIODS_PER_BUCKET)
    bucket, overlap_bucket = (
        ts - pmod(ts, bucket_width) for ts in (micros, micros + period)
    )
    window = (
        Window.partitionBy("batch_id", "slot")
        .orderBy("micros")
        .rangeBetween(1 - period, 0)
    )
    return (
        call_counts.withColumn(
            "slot", explode(array_distinct(array(bucket, overlap_bucket)))
        )
        .withColumn("load", F.sum("calls").over(window))
        .filter(col("slot") == bucket)
    )
