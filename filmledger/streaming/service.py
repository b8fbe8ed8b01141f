"""Streaming jobs that monitor the health and latency of the film API."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    make_dt_interval,
    pmod,
    try_divide,
)

from filmledger.functions import responses as call
from filmledger.functions.dates import MICROS_PER_SECOND, epoch_micros, hour_start
from filmledger.operators.latest import latest_per_key
from filmledger.operators.totals import sums_per_key
from filmledger.settings import ServiceSettings
from filmledger.streaming.arrivals import deduplicate_stream
from filmledger.streaming.job import StreamJob
from filmledger.streaming.keyed import KeyedTable

LATE_AFTER_SECONDS = 600


class FetchHealthStream(StreamJob):
    """Count API calls per hour and status class, updating the counts as late responses arrive."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._hours = KeyedTable(
            self._table("hours"), partial(sums_per_key, key="hour_start")
        )

    def changes(self, responses: DataFrame) -> DataFrame:
        required_columns = [
            "response_id",
            "fetched_at",
            "landed_at",
            "http_status",
            "elapsed_ms",
        ]
        return deduplicate_stream(responses.select(*required_columns))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        delay_micros = epoch_micros("landed_at") - epoch_micros("fetched_at")
        hourly_deltas = batch_df.groupBy(
            hour_start("fetched_at").alias("hour_start")
        ).agg(
            count("*").alias("calls"),
            count_if(call.succeeded()).alias("succeeded"),
            count_if(call.retryable()).alias("retryable"),
            count_if(~call.succeeded() & ~call.retryable()).alias("skipped"),
            count_if(call.rate_limited()).alias("rate_limited"),
            count_if(delay_micros > LATE_AFTER_SECONDS * MICROS_PER_SECOND).alias(
                "late"
            ),
            F.sum("elapsed_ms").alias("elapsed_ms"),
            count("elapsed_ms").alias("timed"),
        )
        self._hours.update(hourly_deltas, batch_id)

    def result(self) -> DataFrame:
        mean = try_divide("elapsed_ms", "timed")
        return (
            self._hours.read()
            .withColumn("mean_elapsed_ms", mean)
            .drop("elapsed_ms", "timed")
        )


class RequestLatencyStream(StreamJob):
    """Track whether each request got a successful response within the timeout, and its latency.

    A stream-stream outer join would require a watermark and drop late rows. Instead, the streams are
    unioned and aggregated by request and time slot. The slot width equals the timeout, so each
    request is assigned to two slots, and a slot's state holds only the distinct timestamps of that
    request's successful responses within it.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        service: ServiceSettings = ServiceSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self._timeout = service.timeout_seconds
        select_fastest = partial(
            latest_per_key, keys=["request_id"], order=["seconds_to_spare"]
        )
        self._requests = KeyedTable(self._table("requests"), select_fastest)

    def changes(self, requests: DataFrame, responses: DataFrame) -> DataFrame:
        requested_at = col("requested_at")
        deadline = requested_at + make_dt_interval(secs=lit(self._timeout))
        delivered_at = array_min(
            F.filter("successes", lambda ts: ts.between(requested_at, deadline))
        )
        latency = (
            epoch_micros("delivered_at") - epoch_micros("requested_at")
        ) / MICROS_PER_SECOND
        return (
            self._slots(requests, responses)
            .filter(requested_at.isNotNull())
            .withColumn("delivered_at", delivered_at)
            .select(
                "request_id",
                "batch_id",
                "movie_id",
                isnotnull("delivered_at").alias("delivered"),
                "delivered_at",
                latency.alias("wait_seconds"),
                (self._timeout - latency).alias("seconds_to_spare"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._requests.update(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._requests.read().drop("seconds_to_spare")

    def _slots(self, requests: DataFrame, responses: DataFrame) -> DataFrame:
        width = lit(self._timeout * MICROS_PER_SECOND)
        request_ts = epoch_micros("requested_at")
        response_ts = epoch_micros("fetched_at")
        request_slot, response_slot = (
            ts - pmod(ts, width) for ts in (request_ts, response_ts)
        )
        slotted_requests = requests.withColumn(
            "slot", explode(array(request_slot, request_slot + width))
        )
        successes = responses.filter(call.succeeded()).select(
            "request_id", response_slot.alias("slot"), "fetched_at"
        )
        return (
            slotted_requests.unionByName(successes, allowMissingColumns=True)
            .groupBy("request_id", "slot")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("batch_id", "movie_id", "requested_at")
                ),
                collect_set("fetched_at").alias("successes"),
            )
        )
