"""Tests for fetching quotes. The token, URL and responses are fake."""

from __future__ import annotations

import io
from dataclasses import replace
from datetime import datetime, timedelta
from types import SimpleNamespace
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit

import pyarrow as pa
import pytest

from crossline.jobs.analysis import read_ticker_report
from crossline.jobs.collect import collect_quotes, build_refusal_report
from crossline.plans.ingest import rate_limit_recovery
from crossline.settings import SettingsError
from crossline.sources import quote_client, quotes
from crossline.sources.quote_client import (
    TOKEN_VARIABLE,
    HttpConnection,
    ProviderConfig,
)
from crossline.sources.quotes import fetch_quotes, build_requests
from crossline.sources.tables import table_path
from crossline.streaming import polling
from crossline.streaming.runs import SnapshotRefresh
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_response_body,
    collect_column,
    slot_time,
    write_tables,
)

TOKEN = "made-up/token"
REMOTE_PROVIDER = ProviderConfig(
    "https://quotes.example/api/", requests_per_second=4, connections=2
)


class FakeNetwork:
    """Test double for both the HTTP transport and the clock."""

    def __init__(self):
        self.now = 100.0
        self.answers = []
        self.requests = []

    def monotonic(self):
        return self.now

    time = monotonic

    def sleep(self, seconds):
        self.now += seconds

    def urlopen(self, url, timeout):
        self.requests.append((self.now, url, timeout))
        response = self.answers.pop(0)
        if isinstance(response, Exception):
            raise response
        return io.BytesIO(response() if callable(response) else response)


@pytest.fixture
def network(monkeypatch):
    fake = FakeNetwork()
    monkeypatch.setenv(TOKEN_VARIABLE, TOKEN)
    monkeypatch.setattr(quote_client, "request", fake)
    monkeypatch.setattr(quote_client, "time", fake)
    return fake


def make_http_error(status, retry_after=None):
    headers = retry_after and {"Retry-After": retry_after}
    return HTTPError(
        f"https://quotes.example/?token={TOKEN}", status, TOKEN, headers, io.BytesIO()
    )


def fetch_responses(tickers, provider=REMOTE_PROVIDER):
    connection = HttpConnection(provider)
    responses = [connection.ask({"ticker": ticker}) for ticker in tickers]
    return [
        (response["attempts"], response["body"], response["error"])
        for response in responses
    ]


def get_request_times(network):
    return [time - 100 for time, _, _ in network.requests]


def test_request_includes_query_params_and_timeout(network):
    network.answers = [b"{}"]
    assert fetch_responses(["A/B 3"]) == [(1, "{}", None)]
    [(_, url, timeout)] = network.requests
    assert urlsplit(url).path == "/api/A%2FB%203"
    expected = {
        "token": [TOKEN],
        "interval": ["30m"],
        "range": ["5d"],
        "historical": ["True"],
    }
    assert parse_qs(urlsplit(url).query) == expected
    assert timeout == REMOTE_PROVIDER.timeout_seconds


def test_failed_request_is_retried_with_backoff(network):
    network.answers = [make_http_error(500), make_http_error(500), b"{}"]
    assert fetch_responses("A", replace(REMOTE_PROVIDER, attempts=3)) == [
        (3, "{}", None)
    ]
    assert get_request_times(network) == [0, 2, 6]


@pytest.mark.parametrize(
    ("retry_after", "wait"),
    [("75", 75), ("Thu, 01 Jan 1970 00:05:00 GMT", 200), (None, 180), ("soon", 180)],
)
def test_throttled_request_waits_for_retry_after_or_default_delay(
    network, retry_after, wait
):
    network.answers = [make_http_error(429, retry_after), b"{}"]
    assert fetch_responses("A") == [(2, "{}", None)]
    assert get_request_times(network) == [0, wait]


def test_retry_after_on_final_attempt_delays_next_ticker(network):
    network.answers = [
        make_http_error(429, "60"),
        make_http_error(429, "30"),
        make_http_error(500),
    ]
    assert fetch_responses("AB", replace(REMOTE_PROVIDER, retry_failures=False)) == [
        (2, None, "HTTP 429"),
        (1, None, "HTTP 500"),
    ]
    assert get_request_times(network) == [0, 60, 90]


def test_connection_respects_its_share_of_rate_limit(network):
    network.answers = [b"{}"] * 3
    fetch_responses("ABC")
    assert get_request_times(network) == [0, 0.5, 1]


def test_large_responses_are_yielded_incrementally(network):
    bodies = {f"T{i}": f"{i:04}" * 50_000 for i in range(50)}
    network.answers = [body.encode() for body in bodies.values()]
    requests = arrow_table(
        [(slot_time(0), ticker) for ticker in bodies],
        "run_at TIMESTAMP_NTZ, ticker STRING",
    )
    batches = quote_client.answer_batches(REMOTE_PROVIDER, requests.to_batches())
    first_batch = next(batches)
    assert len(network.requests) == first_batch.num_rows <= 10

    responses = pa.Table.from_batches([first_batch, *batches]).to_pylist()
    assert [(response["ticker"], response["body"]) for response in responses] == list(
        bodies.items()
    )
    assert get_request_times(network) == [i / 2 for i in range(50)]


def test_token_is_redacted_from_errors_and_bodies(network):
    def simulate_slow_response():
        network.sleep(REMOTE_PROVIDER.timeout_seconds + 1)
        return b"{}"

    network.answers = [
        make_http_error(401),
        URLError(TOKEN),
        URLError(TimeoutError()),
        simulate_slow_response,
    ]
    network.answers.append(f"{TOKEN} made-up%2Ftoken".encode())
    connection = HttpConnection(REMOTE_PROVIDER)
    assert [connection.send({"ticker": "A"}, 1)[:2] for _ in range(5)] == [
        (None, "HTTP 401"),
        (None, "connection failed"),
        (None, "timeout"),
        (None, "timeout"),
        ("*** ***", None),
    ]


def test_missing_settings_raise(spark, monkeypatch):
    monkeypatch.delenv(TOKEN_VARIABLE, raising=False)
    with pytest.raises(RuntimeError, match=TOKEN_VARIABLE):
        HttpConnection(REMOTE_PROVIDER)
    with pytest.raises(SettingsError, match="tickers"):
        build_requests(spark, [], slot_time(0))
    with pytest.raises(SettingsError, match="location"):
        fetch_quotes(build_requests(spark, ["A"], slot_time(0)), ProviderConfig(""))


@pytest.fixture
def recorded(tmp_path):
    return write_tables(
        tmp_path,
        quote_payloads=[
            (1, slot_time(0), "A", "busy", "HTTP 429"),
            (2, slot_time(0), "A", make_response_body([1.0, 2.0]), None),
            (3, slot_time(0), "B", "down", "HTTP 500"),
            (4, slot_time(2), "A", make_response_body([3.0]), None),
        ],
        watchlists=[(1, ["A", "B", "A", None], 20, 5), (2, ["A", "C"], None, None)],
    )


def test_collect_quotes_rerun_overwrites_only_that_run(spark, recorded):
    provider = ProviderConfig(table_path(recorded, "quote_payloads"))
    landing_dir = f"{recorded}/landing"
    collect_quotes(
        build_requests(spark, ["A", "C"], slot_time(0)), provider, landing_dir
    )
    collect_quotes(build_requests(spark, ["A"], slot_time(2)), provider, landing_dir)
    landed_df = collect_quotes(
        build_requests(spark, ["A", "B", "A"], slot_time(0)), provider, landing_dir
    )
    assert_same_rows(
        landed_df.drop("request_id", "refusals", "answered_at").collect(),
        [
            (slot_time(0), "A", 2, make_response_body([1.0, 2.0]), None),
            (slot_time(0), "B", 2, None, "HTTP 500"),
            (slot_time(2), "A", 1, make_response_body([3.0]), None),
        ],
    )


def test_throttled_requests_and_exhausted_retries_are_reported(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path,
        quote_payloads=[
            (1, slot_time(0), "A", "{}", None),
            (2, slot_time(2), "B", "x", "HTTP 429"),
        ],
    )
    provider = ProviderConfig(
        table_path(data_dir, "quote_payloads"), attempts=3, throttled_seconds=60
    )
    requests_df = build_requests(spark, ["A"], slot_time(0)).union(
        build_requests(spark, ["B"], slot_time(2))
    )
    landed_df = collect_quotes(requests_df, provider, f"{data_dir}/landing")

    assert collect_column(landed_df, "answered_at", ["run_at"]) == [
        slot_time(0) + timedelta(minutes=1),
        slot_time(2) + timedelta(minutes=2),
    ]
    assert_same_rows(
        build_refusal_report(landed_df).collect(),
        [(slot_time(0), 1, 0, []), (slot_time(2), 3, 1, ["B"])],
    )
    assert "refused 3 times and gave up 1 tickers, among them ['B']" in caplog.text


def test_initial_throttling_drops_no_tickers(spark, medium_dir):
    landed_df = rate_limit_recovery(spark, medium_dir).selectExpr(
        "run_at",
        "ticker",
        "body",
        "error",
        "attempts = 3 AS given_up",
        "answered_at >= run_at + INTERVAL 3 MINUTES * if(attempts = 3, 2, 1) AS waited",
    )
    sql = """
        SELECT run_at, ticker, if(error IS NULL, body, NULL) AS body, error,
               error IS NOT DISTINCT FROM 'HTTP 429' AS given_up, true AS waited
        FROM quote_payloads QUALIFY request_id = max(request_id) OVER (PARTITION BY run_at, ticker)"""
    assert_matches_sql(landed_df, medium_dir, sql)


def test_recorded_bodies_are_sent_to_python_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    def spy_on_batches(provider, batches):
        for batch in batches:
            row_count.add(batch.num_rows)
            oversized_count.add(int(batch.nbytes > 2_000_000))
            yield from quote_client.answer_batches(provider, [batch])

    row_count = spark.sparkContext.accumulator(0)
    oversized_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(quotes, "quote_client", SimpleNamespace(**vars(quote_client)))
    monkeypatch.setattr(quotes.quote_client, "answer_batches", spy_on_batches)
    payloads = [
        (i, slot_time(0), f"T{i}", f"{i:04}" * 50_000, None) for i in range(120)
    ]
    landed_df = rate_limit_recovery(
        spark, write_tables(tmp_path, quote_payloads=payloads)
    )

    assert_same_rows(
        landed_df.select("run_at", "ticker", "body", "error").collect(),
        [row[1:] for row in payloads],
    )
    assert (row_count.value, oversized_count.value) == (120, 0)


def test_polling_stream_feeds_snapshot_refresh(spark, recorded, monkeypatch):
    monkeypatch.setattr(polling, "utc_now", lambda: slot_time(0))
    refresh = SnapshotRefresh(spark, f"{recorded}/inbox", f"{recorded}/snapshots")
    provider = ProviderConfig(table_path(recorded, "quote_payloads"))
    poller = polling.QuotePoller(
        spark, table_path(recorded, "watchlists"), provider, refresh.inbox
    )
    query, started_at = poller.start(), datetime.now()
    while not query.lastProgress and (datetime.now() - started_at).seconds < 120:
        query.awaitTermination(1)
    query.stop()
    poller.poll(slot_time(0))
    refresh.catch_up()

    assert (
        spark.read.option("recursiveFileLookup", True).parquet(refresh.inbox).count()
        == 3
    )
    assert collect_column(refresh.result(), "status") == ["HOLD", "BUY"]
    report_df = read_ticker_report(spark, refresh.settings)
    assert collect_column(report_df, "skip_reason", ["ticker"]) == [
        None,
        "request_failed",
        "request_failed",
    ]
