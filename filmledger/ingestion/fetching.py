"""Incremental ingestion into a data folder: enqueue film requests and fetch the pending ones."""

import logging
import math
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64, zeroifnull

from filmledger.ingestion.audit import get_pending_films
from filmledger.operators.latest import latest_per_key
from filmledger.sources.inputs import REQUESTS, RESPONSES
from filmledger.sources.scratch import materialize

log = logging.getLogger(__name__)


def build_requests(
    spark: SparkSession,
    movie_ids: Sequence[int],
    batch_id: int = 1,
    first_request_id: int = 1,
) -> DataFrame:
    """Build one batch of requests for the given films, stamped with the current UTC time."""
    now = datetime.now(UTC).replace(tzinfo=None)
    id_pairs = enumerate(movie_ids, start=first_request_id)
    rows = [(request_id, batch_id, movie_id, now) for request_id, movie_id in id_pairs]
    return spark.createDataFrame(rows, REQUESTS.schema)


def enqueue_film_requests(
    spark: SparkSession, data_dir: str, movie_ids: Sequence[int]
) -> None:
    """Append the films to the requests table as a new batch, stamped with the current UTC time."""
    max_id_exprs = (zeroifnull(F.max(name)) for name in ("request_id", "batch_id"))
    max_request_id, max_batch_id = (
        REQUESTS.read_or_empty(spark, data_dir).agg(*max_id_exprs).first()
    )
    REQUESTS.append(
        build_requests(spark, movie_ids, max_batch_id + 1, max_request_id + 1), data_dir
    )


def fetch_open_requests(
    spark: SparkSession,
    data_dir: str,
    fetch: Callable[[DataFrame], DataFrame],
    films_per_step: int = 5_000,
) -> int:
    """Fetch each film with a pending request once and return the number of such films.

    ``fetch`` maps requests to responses, like ``fetch_films``. Responses are appended to the log
    after each step, so an executor failure or interruption repeats at most one step of rate-limited
    calls: the next run only fetches films that are still pending in the log.
    """
    requests = REQUESTS.read(spark, data_dir)
    pending_films = get_pending_films(
        requests, RESPONSES.read_or_empty(spark, data_dir)
    )
    latest_requests = latest_per_key(
        requests, ["movie_id"], ["requested_at", "request_id"]
    )
    pending_requests = materialize(
        latest_requests.join(pending_films, "movie_id", "left_semi")
    )
    num_films = pending_requests.count()
    num_steps = math.ceil(num_films / films_per_step)
    for step in range(num_steps):
        in_step = pmod(xxhash64("movie_id"), lit(num_steps)) == step
        RESPONSES.append(fetch(pending_requests.filter(in_step)), data_dir)
        log.info("fetched step %d of %d for %d films", step + 1, num_steps, num_films)
    return num_films
