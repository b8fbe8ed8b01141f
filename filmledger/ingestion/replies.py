"""Simulated fetching from a table of API replies, for use when the API is unreachable.

Implemented as a join, so no rate limit applies. It follows the same rules as ``sources.client``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    isnull,
    lit,
    nullifzero,
    pmod,
    posexplode,
    struct,
    transform,
    when,
)

from filmledger.functions.responses import NOT_FOUND, invites_retry
from filmledger.operators.skew import salted_join
from filmledger.settings import ServiceSettings
from filmledger.sources.client import least_wait

_CALL_SCHEMA = "struct<elapsed_ms int, http_status int, error_kind string, body string>"


def fetch_from_replies(
    requests: DataFrame,
    replies: DataFrame,
    service: ServiceSettings = ServiceSettings(),
) -> DataFrame:
    """Return one row per call, retrying each request until a non-retryable status or max attempts.

    Replies are deduplicated per film and attempt by lowest ``reply_id``. A reply that exceeds the
    timeout counts as no response, and a missing reply counts as a 404.
    ``waited_seconds`` is the backoff before a call, and ``connection`` identifies which of the
    ``max_concurrent`` connections the request uses.
    """
    attempts = range(1, service.max_attempts + 1)
    keyed_call = struct(
        "reply_id", _reply_to_call(service.timeout_seconds * 1_000).alias("call")
    )
    per_attempt = (
        F.min(when(col("attempt") == n, keyed_call))["call"] for n in attempts
    )
    replies_by_film = replies.groupBy("movie_id").agg(
        array(*per_attempt).alias("answers")
    )

    not_found = struct(lit(0), lit(NOT_FOUND), lit(None), lit(None)).cast(_CALL_SCHEMA)
    candidate_calls = array(
        *(coalesce(get("answers", n - 1), not_found) for n in attempts)
    )
    terminal_attempt = array_position(
        transform("offered.http_status", invites_retry), False
    )
    executed_calls = F.slice(
        "offered",
        1,
        coalesce(nullifzero(terminal_attempt), lit(len(attempts))).cast("int"),
    )
    backoff_seconds = lit([0.0, *map(least_wait, attempts)])
    return (
        salted_join(requests, replies_by_film, ["movie_id"], "left")
        .withColumn("offered", candidate_calls)
        .select(*requests.columns, posexplode(executed_calls).alias("earlier", "call"))
        .select(
            *requests.columns,
            (col("earlier") + 1).alias("attempt"),
            pmod(F.hash("request_id"), lit(service.max_concurrent)).alias("connection"),
            get(backoff_seconds, "earlier").alias("waited_seconds"),
            "call.*",
        )
    )


def _reply_to_call(timeout_ms: int) -> Column:
    """Convert a reply to the call struct that the client would log."""
    timed_out = coalesce(col("delay_ms") > timeout_ms, lit(False))
    error_kind = when(timed_out, "timeout").when(
        isnull("http_status"), "connection_reset"
    )
    status, body = (
        when(error_kind.isNull(), col(name)) for name in ("http_status", "body")
    )
    elapsed = when(timed_out, timeout_ms).otherwise(col("delay_ms"))
    return struct(elapsed, status, error_kind, body).cast(_CALL_SCHEMA)
