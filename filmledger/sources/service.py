"""Distributed fetching of films from the service, run on the executors."""

import math
import time
from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmledger.schemas import RESPONSE
from filmledger.settings import ServiceSettings
from filmledger.sources import client
from filmledger.sources.scratch import materialize

_CALL_SCHEMA = StructType(
    [field for field in RESPONSE if field.name not in ("response_id", "landed_at")]
)
_CALLS_PER_BATCH = 200


def http_transport(service: ServiceSettings) -> client.Transport:
    """Create an HTTP transport for the configured service."""
    service.require_access()
    return client.HttpTransport(
        service.base_url, service.api_key, service.timeout_seconds
    )


def fetch_films(
    requests: DataFrame,
    transport: client.Transport,
    service: ServiceSettings = ServiceSettings(),
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Fetch every requested film and return the call log in the schema that ingestion expects.

    Requests are split into at most ``max_concurrent`` partitions. Each task makes one call at a
    time and an integer number of calls per period, so the concurrency and rate limits hold on any
    cluster size without coordination between tasks, provided speculative execution is disabled.
    The log is materialized before it is returned, so reading it does not repeat the calls.
    """
    calls_per_period = math.ceil(service.rate_limit / service.max_concurrent)
    num_partitions = service.rate_limit // calls_per_period
    interval_seconds = service.rate_period_seconds / calls_per_period
    api_client = client.RateLimitedClient(
        transport, service.max_attempts, interval_seconds, sleep
    )
    arrow_schema = to_arrow_schema(_CALL_SCHEMA)
    batch_size = _CALLS_PER_BATCH

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        request_rows = (request for batch in batches for request in batch.to_pylist())
        calls = (
            call for request in request_rows for call in api_client.attempts(request)
        )
        for call_batch in batched(calls, batch_size):
            yield pa.RecordBatch.from_pylist(call_batch, arrow_schema)

    cloudpickle.register_pickle_by_value(client)
    call_log = requests.repartition(num_partitions, "request_id").mapInArrow(
        fetch_partition, _CALL_SCHEMA
    )
    response_id = shiftrightunsigned(xxhash64("request_id", "attempt", "fetched_at"), 1)
    responses = call_log.withColumns(
        {"response_id": response_id, "landed_at": col("fetched_at")}
    )
    return materialize(responses.select(*RESPONSE.fieldNames()))
