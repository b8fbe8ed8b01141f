"""Tests for fetching from the film service. The service, its URL and its API key are fake."""

import io
import json
from collections import Counter
from functools import partial
from operator import itemgetter
from types import SimpleNamespace
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest
from pyspark import TaskContext

from filmledger.ingestion.fetching import fetch_open_requests, enqueue_film_requests
from filmledger.ingestion.queries import fetch_movies_from_service
from filmledger.ingestion.records import build_raw_records
from filmledger.sources import client
from filmledger.sources.client import CallResult, RateLimitedClient, HttpTransport
from filmledger.sources.inputs import REPLIES, REQUESTS, RESPONSES
from filmledger.sources.service import fetch_films
from tests.rows import (
    create_input_df,
    make_request,
    read_table_rows,
    to_sorted_tuples,
    values,
)


def call(statuses, seconds_between_calls=0.0, max_attempts=3):
    """Simulate a request whose attempts get ``statuses``; return the logged statuses and delays."""
    delays = []
    api_client = RateLimitedClient(
        lambda _, attempt: CallResult(statuses[attempt - 1]),
        max_attempts,
        seconds_between_calls,
        delays.append,
    )
    return [
        entry["http_status"] for entry in api_client.attempts(make_request(1, 1))
    ], delays


@pytest.mark.parametrize("status", [200, 301, 400, 401, 404, 422])
def test_terminal_status_is_not_retried(status):
    assert call([status, 200])[0] == [status]


@pytest.mark.parametrize("status", [None, 429, 500, 503])
def test_transient_failure_gets_at_most_three_attempts(status):
    assert call([status, 200, 200])[0] == [status, 200]
    assert call([status] * 4)[0] == [status] * 3


def test_exponential_backoff_is_capped():
    _, delays = call([500] * 6, max_attempts=6)
    assert [int(delay) for delay in delays] == [1, 2, 4, 8, 10, 0]


def test_successful_calls_are_rate_limited():
    assert call([200], seconds_between_calls=5.0)[1] == [pytest.approx(5.0, abs=0.5)]


@pytest.mark.parametrize(
    "outcome, expected",
    [
        (
            addinfourl(io.BytesIO(b'{"id": 5}'), {}, "", 200),
            CallResult(200, '{"id": 5}'),
        ),
        (
            HTTPError("", 429, "", {}, io.BytesIO(b"slow down")),
            CallResult(429, "slow down"),
        ),
        (URLError(TimeoutError()), CallResult(None, error_kind="timeout")),
        (ConnectionResetError(), CallResult(None, error_kind="connection_reset")),
    ],
)
def test_transport_maps_responses_and_errors_to_call_results(
    monkeypatch, outcome, expected
):
    def fake_open(url, timeout):
        assert url.startswith("https://films.invalid/3/movie/5?api_key=made-up&")
        assert "append_to_response=credits" in url and timeout == 7
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(
        client, "build_opener", lambda *_: SimpleNamespace(open=fake_open)
    )
    transport = HttpTransport("https://films.invalid/3/", "made-up", timeout_seconds=7)
    assert transport(make_request(1, 5), 1) == expected
    assert "made-up" not in repr(transport)


def test_fetch_nearly_saturates_connection_and_rate_limits_and_does_not_refetch_on_read(
    spark,
):
    delays = [0.0]

    def echo_partition_id_and_last_delay(request, attempt):
        return CallResult(
            200, json.dumps([TaskContext.get().partitionId(), delays[-1]])
        )

    requests_df = create_input_df(
        spark, REQUESTS, [make_request(request_id, 7) for request_id in range(300)]
    )
    responses_df = fetch_films(
        requests_df, echo_partition_id_and_last_delay, sleep=delays.append
    )
    partition_ids, observed_delays = zip(*map(json.loads, values(responses_df, "body")))
    assert len(set(partition_ids)) <= 15 and max(Counter(partition_ids).values()) < 40
    assert 38 <= len(set(partition_ids)) * round(10 / max(observed_delays), 1) <= 40
    assert len(set(values(responses_df, "response_id"))) == 300
    assert to_sorted_tuples(responses_df) == to_sorted_tuples(responses_df)


def test_rerun_fetches_only_open_requests(spark, tmp_path):
    def fake_transport(request, attempt, statuses):
        film_id = request["movie_id"]
        return CallResult(statuses.get(film_id, 200), f'{{"id": {film_id}}}')

    def run_fetch(statuses):
        transport = partial(fake_transport, statuses=statuses)
        fetch = partial(fetch_films, transport=transport, sleep=lambda seconds: None)
        return fetch_open_requests(spark, str(tmp_path), fetch, films_per_step=2)

    enqueue_film_requests(spark, str(tmp_path), [1, 2, 3, 1])
    assert [run_fetch({2: 404, 3: 503}), run_fetch({}), run_fetch({})] == [3, 1, 0]
    responses_df = RESPONSES.read(spark, str(tmp_path))
    assert Counter(values(responses_df, "movie_id")) == {1: 1, 2: 1, 3: 4}
    assert to_sorted_tuples(build_raw_records(responses_df), "id") == [(1,), (3,)]


def test_fetch_from_replies_table_matches_client_attempts(spark, odd_dir):
    replies_by_id_desc = sorted(
        read_table_rows(odd_dir, REPLIES), key=lambda reply: -reply["reply_id"]
    )
    reply_lookup = {
        (reply["movie_id"], reply["attempt"]): reply for reply in replies_by_id_desc
    }

    def fake_transport(request, attempt):
        reply = reply_lookup.get((request["movie_id"], attempt), {"http_status": 404})
        is_network_error = (reply.get("delay_ms") or 0) > 10_000 or reply[
            "http_status"
        ] is None
        return (
            CallResult(None)
            if is_network_error
            else CallResult(reply["http_status"], reply.get("body"))
        )

    api_client = RateLimitedClient(fake_transport, 3, 0, lambda _: None)
    columns = ["request_id", "attempt", "http_status"]
    expected_calls = [
        entry
        for request in read_table_rows(odd_dir, REQUESTS)
        for entry in api_client.attempts(request)
    ]
    calls_df = fetch_movies_from_service(spark, odd_dir)
    assert to_sorted_tuples(calls_df, *columns, "body") == sorted(
        map(itemgetter(*columns, "body"), expected_calls)
    )
    assert set(to_sorted_tuples(calls_df, "attempt", "waited_seconds")) == {
        (1, 0.0),
        (2, 1.0),
        (3, 2.0),
    }
    assert set(values(calls_df, "connection")) == set(range(15))
