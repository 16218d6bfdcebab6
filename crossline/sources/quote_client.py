"""Quote provider client that runs inside a Spark task.

This module depends only on the standard library and Arrow, so Spark can serialize it with the task
and the package does not need to be installed on executors.
"""

from __future__ import annotations

import os
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timezone
from email.utils import parsedate_to_datetime
from functools import cache
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple
from urllib import request
from urllib.error import HTTPError
from urllib.parse import quote, quote_plus, urlencode

import pyarrow as pa

TOKEN_VARIABLE = "QUOTE_PROVIDER_TOKEN"
UNKNOWN_SYMBOL = f"HTTP {HTTPStatus.NOT_FOUND.value}"
RATE_LIMITED = f"HTTP {HTTPStatus.TOO_MANY_REQUESTS.value}"
BATCH_BYTES = 1 << 20

_MICROS = 1_000_000
_OUTCOME = pa.schema(
    {
        "attempts": pa.int32(),
        "refusals": pa.int32(),
        "answered_at": pa.timestamp("us"),
        "body": pa.string(),
        "error": pa.string(),
    }
)


class QuoteResponse(NamedTuple):
    """A response body or error, with the provider's optional ``Retry-After`` delay in seconds."""

    body: str | None
    error: str | None
    retry_after: float | None = None


@dataclass(frozen=True)
class ProviderConfig:
    """Endpoint, query, rate limit and retry settings for the quote provider.

    ``location`` is either an HTTP(S) base URL to which ``/<ticker>`` is appended, or the path of a Parquet
    table of recorded payloads to replay. During replay, ``throttled_seconds`` simulates rate limiting by
    rejecting all requests for that long after the start of each run.

    Rate-limited requests are retried after ``Retry-After``, falling back to ``refusal_wait_seconds``. Other
    failures are retried only if ``retry_failures`` is set, with exponential backoff from ``retry_wait_seconds``.
    """

    location: str
    interval: str = "30m"
    range: str = "5d"
    timeout_seconds: float = 30.0
    attempts: int = 2
    retry_failures: bool = True
    retry_wait_seconds: float = 2.0
    refusal_wait_seconds: float = 180.0
    requests_per_second: float = 10.0
    connections: int = 8
    throttled_seconds: float = 0.0

    @property
    def is_remote(self) -> bool:
        """Whether requests go over the network."""
        return self.location.startswith(("http://", "https://"))


class Connection(ABC):
    """A single provider connection, throttled to its share of the rate limit.

    Backoff applies to the whole connection, so requests for the remaining tickers do not hit the same
    rate limit. Timestamps are in microseconds since the Unix epoch.
    """

    def __init__(self, provider: ProviderConfig) -> None:
        self._provider = provider
        self._next_turn = 0

    @abstractmethod
    def now(self) -> int:
        """Return the current time on the connection's clock."""

    @abstractmethod
    def wait_until(self, timestamp_us: int) -> None:
        """Wait until the clock reaches ``timestamp_us``."""

    @abstractmethod
    def send(self, wanted: dict, attempt: int) -> QuoteResponse:
        """Send a single request."""

    def ask(self, wanted: dict) -> dict:
        """Send a request, retrying up to the attempt limit, and return a result row even on failure."""
        provider, rate_limited_count = self._provider, 0
        for attempt in range(1, provider.attempts + 1):
            self.wait_until(self._next_turn)
            self._hold_back(provider.connections / provider.requests_per_second)
            body, error, retry_after = self.send(wanted, attempt)
            if error == RATE_LIMITED:
                rate_limited_count += 1
                self._hold_back(
                    provider.refusal_wait_seconds
                    if retry_after is None
                    else retry_after
                )
            elif (
                error is not None
                and provider.retry_failures
                and attempt < provider.attempts
            ):
                self._hold_back(
                    max(
                        retry_after or 0,
                        provider.retry_wait_seconds * 2 ** (attempt - 1),
                    )
                )
            else:
                break
        result = (
            attempt,
            rate_limited_count,
            self.now(),
            body if error is None else None,
            error,
        )
        return dict(zip(_OUTCOME.names, result))

    def _hold_back(self, seconds: float) -> None:
        self._next_turn = max(self._next_turn, self.now() + round(seconds * _MICROS))


class HttpConnection(Connection):
    """A connection that sends requests over HTTP(S).

    The access token is read from the executor's environment. Errors report only the status code or failure
    type, because exception messages can include the URL and leak the token.
    """

    def __init__(self, provider: ProviderConfig) -> None:
        super().__init__(provider)
        self._token = os.environ.get(TOKEN_VARIABLE)
        if not self._token:
            raise RuntimeError(f"the environment variable {TOKEN_VARIABLE} is not set")

    def now(self) -> int:
        return round(time.time() * _MICROS)

    def wait_until(self, timestamp_us: int) -> None:
        time.sleep(max(timestamp_us - self.now(), 0) / _MICROS)

    def send(self, wanted: dict, attempt: int) -> QuoteResponse:
        try:
            body = self._get(wanted["ticker"])
        except HTTPError as exc:
            exc.close()
            return QuoteResponse(
                None,
                f"HTTP {exc.code}",
                _parse_retry_after((exc.headers or {}).get("Retry-After")),
            )
        except (OSError, HTTPException) as exc:
            timed_out = isinstance(getattr(exc, "reason", exc), TimeoutError)
            return QuoteResponse(None, "timeout" if timed_out else "connection failed")
        return QuoteResponse(
            body.replace(self._token, "***").replace(quote_plus(self._token), "***"),
            None,
        )

    def _get(self, ticker: str) -> str:
        provider = self._provider
        query = {
            "token": self._token,
            "interval": provider.interval,
            "range": provider.range,
            "historical": True,
        }
        url = f"{provider.location.rstrip('/')}/{quote(ticker, safe='')}?{urlencode(query)}"
        deadline = time.monotonic() + provider.timeout_seconds
        body = bytearray()
        with request.urlopen(url, timeout=provider.timeout_seconds) as response:
            while chunk := response.read1(65536):
                if time.monotonic() > deadline:
                    raise TimeoutError
                body += chunk
        return body.decode(errors="replace")


class RecordedConnection(Connection):
    """A connection for one run that replays each request's ``recorded`` responses, repeating the last.

    It uses a simulated clock that starts at ``run_at`` and advances without sleeping.
    """

    def __init__(self, provider: ProviderConfig, run_at: int) -> None:
        super().__init__(provider)
        self._now = run_at
        self._throttled_until = run_at + round(provider.throttled_seconds * _MICROS)

    def now(self) -> int:
        return self._now

    def wait_until(self, timestamp_us: int) -> None:
        self._now = max(self._now, timestamp_us)

    def send(self, wanted: dict, attempt: int) -> QuoteResponse:
        if self._now < self._throttled_until:
            return QuoteResponse(
                None, RATE_LIMITED, (self._throttled_until - self._now) / _MICROS
            )
        if not (recorded := wanted["recorded"]):
            return QuoteResponse(None, UNKNOWN_SYMBOL)
        response = recorded[min(attempt, len(recorded)) - 1]
        has_retry_after = (
            response["error"] == RATE_LIMITED and self._provider.throttled_seconds > 0
        )
        return QuoteResponse(
            response["body"],
            response["error"],
            self._provider.throttled_seconds if has_retry_after else None,
        )


def answer_batches(
    provider: ProviderConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch quotes for batches of ``run_at, ticker``, adding ``attempts, refusals, answered_at, body, error``.

    An input batch contains thousands of requests, so results are flushed whenever the buffered response
    bodies reach about :data:`BATCH_BYTES`.
    """
    http_connection = HttpConnection(provider) if provider.is_remote else None
    get_connection = cache(
        lambda run_at: http_connection or RecordedConnection(provider, run_at)
    )
    for batch in batches:
        requests = zip(
            batch["run_at"].cast(pa.int64()).to_pylist(),
            batch.drop_columns("run_at").to_struct_array(),
        )
        results, buffered_size = [], 0
        for end, (run_at, request_row) in enumerate(requests, 1):
            results.append(get_connection(run_at).ask(request_row.as_py()))
            buffered_size += len(results[-1]["body"] or "")
            if buffered_size >= BATCH_BYTES or end == batch.num_rows:
                yield _build_response_batch(batch[end - len(results) : end], results)
                results, buffered_size = [], 0


def _build_response_batch(
    requests: pa.RecordBatch, results: list[dict]
) -> pa.RecordBatch:
    responses = pa.RecordBatch.from_pylist(results, _OUTCOME)
    return responses.add_column(0, "run_at", requests["run_at"]).add_column(
        1, "ticker", requests["ticker"]
    )


def _parse_retry_after(retry_after: str | None) -> float | None:
    """Parse a ``Retry-After`` header (seconds or an HTTP date) into a delay in seconds."""
    text = (retry_after or "").strip()
    if text.isdecimal():
        return float(text)
    try:
        retry_at = parsedate_to_datetime(text)
    except ValueError:
        return None
    return max(
        retry_at.replace(tzinfo=retry_at.tzinfo or timezone.utc).timestamp()
        - time.time(),
        0.0,
    )
