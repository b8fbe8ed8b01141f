"""Sequential HTTP client for the film service, with retries and rate limiting.

This module runs inside tasks and uses only the standard library, so it can be pickled with them.
"""

import random
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from socket import gaierror
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import HTTPRedirectHandler, build_opener

_INITIAL_BACKOFF_SECONDS = 1.0
_MAX_BACKOFF_SECONDS = 10.0
_ERROR_KINDS = {
    TimeoutError: "timeout",
    gaierror: "name_lookup",
    ConnectionError: "connection_reset",
}


class CallResult(NamedTuple):
    """The result of one call: an HTTP status and body, or the error kind if no response arrived."""

    http_status: int | None
    body: str | None = None
    error_kind: str | None = None

    @property
    def is_retryable(self) -> bool:
        """Whether the call can be retried: no response, rate limiting (429) or a server error."""
        return (
            self.http_status is None
            or self.http_status == 429
            or self.http_status >= 500
        )


Transport = Callable[[Mapping[str, Any], int], CallResult]
"""A callable that makes one call, given the request row and the attempt number."""


class _NoRedirectHandler(HTTPRedirectHandler):
    """Returns redirects without following them, since the target is not the requested film."""

    def redirect_request(self, *_: Any) -> None:
        return None


@dataclass(frozen=True)
class HttpTransport:
    """Fetches a film's details and credits from the service."""

    base_url: str
    api_key: str = field(repr=False)
    timeout_seconds: float

    def __call__(self, request: Mapping[str, Any], attempt: int) -> CallResult:
        query = {
            "api_key": self.api_key,
            "append_to_response": "credits",
            "language": "en-US",
        }
        url = f"{self.base_url.rstrip('/')}/movie/{request['movie_id']}?{urlencode(query)}"
        try:
            with self._open(url) as response:
                return CallResult(
                    response.status, response.read().decode("utf-8", "replace")
                )
        except (OSError, HTTPException) as error:
            cause = getattr(error, "reason", error)
            error_kinds = (
                kind
                for exc_type, kind in _ERROR_KINDS.items()
                if isinstance(cause, exc_type)
            )
            return CallResult(None, error_kind=next(error_kinds, "network"))

    def _open(self, url: str) -> Any:
        try:
            return build_opener(_NoRedirectHandler).open(
                url, timeout=self.timeout_seconds
            )
        except HTTPError as error_response:
            return error_response


@dataclass(frozen=True)
class RateLimitedClient:
    """Makes one call at a time, starting them at least ``seconds_between_calls`` apart."""

    transport: Transport
    max_attempts: int
    seconds_between_calls: float
    sleep: Callable[[float], None]

    def attempts(self, request: Mapping[str, Any]) -> Iterator[dict[str, Any]]:
        """Send the request up to ``max_attempts`` times while retryable; yield a record per call."""
        for attempt in range(1, self.max_attempts + 1):
            start_time = time.monotonic()
            result = self.transport(request, attempt)
            elapsed = time.monotonic() - start_time
            yield {
                **request,
                **result._asdict(),
                "attempt": attempt,
                "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                "elapsed_ms": round(elapsed * 1000),
            }
            should_retry = result.is_retryable and attempt < self.max_attempts
            self.sleep(
                max(
                    self.seconds_between_calls - elapsed,
                    _backoff_with_jitter(attempt) if should_retry else 0,
                )
            )
            if not should_retry:
                return


def least_wait(attempt: int) -> float:
    """Return the capped exponential backoff after a failed attempt, in seconds, without jitter."""
    return min(_INITIAL_BACKOFF_SECONDS * 2 ** (attempt - 1), _MAX_BACKOFF_SECONDS)


def _backoff_with_jitter(attempt: int) -> float:
    """Return the backoff with random jitter, so that clients do not all retry at once."""
    return min(least_wait(attempt) + random.random(), _MAX_BACKOFF_SECONDS)
