"""Tests for fetching with a fake transport: rate limiting, retries, task failures and secrets.

The API key and URLs are dummy values. No network requests are made.
"""

import io
import json
from itertools import pairwise
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext

from barmill.operators.ranges import plan_period_ranges
from barmill.plans.fetch import get_final_outcomes
from barmill.plans.ingest import Ingest, create_service_feed
from barmill.sources.price_service import (
    HttpResponse,
    HttpTransport,
    LivePriceService,
    RateLimiter,
)
from barmill.sources.universe import build_ticker_universe
from tests.builders import day, list_relative_files, collect_sorted_rows, make_api_bar

DATE_RANGE = day("2025-09-08"), day("2025-09-12")
VALID_RESPONSE_BODY = json.dumps(
    {"status": "OK", "results": [make_api_bar("2025-09-08")]}
)
URL_TEMPLATE = "https://bars.example.invalid/{ticker}/{start}/{end}"


def make_fake_transport(call_log_path: Path):
    """Build a transport that returns a canned response per ticker and logs each call to a file."""

    def transport(ticker, start, end):
        previous_calls = (
            call_log_path.read_text().split() if call_log_path.exists() else []
        )
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        if ticker.startswith("CRASH") and len(previous_calls) == 3 and is_first_attempt:
            raise MemoryError("The task dies halfway.")
        with call_log_path.open("a") as call_log:
            call_log.write(f"{ticker}\n")
        if ticker == "FLAKY" and ticker not in previous_calls:
            return HttpResponse(429)
        canned_responses = {
            "DOWN": HttpResponse(None, error_text="no answer at /x?apikey=MADE_UP"),
            "DENIED": HttpResponse(403),
            "EMPTY": HttpResponse(200, '{"status":"OK","next":"/x?apikey=MADE_UP"}'),
        }
        return canned_responses.get(ticker, HttpResponse(200, VALID_RESPONSE_BODY))

    return transport


def make_feed(base_dir: Path, rate_limiter: RateLimiter):
    service = LivePriceService(
        make_fake_transport(base_dir / "journal"), f"{base_dir}/receipts", rate_limiter
    )
    return create_service_feed(service, f"{base_dir}/landing", run_id=7)


def test_fetch_is_rate_limited_retried_and_idempotent(spark, tmp_path):
    feed = make_feed(tmp_path, RateLimiter(interval_seconds=0.1))
    tickers_df = build_ticker_universe(
        spark, ["GOOD", "FLAKY", "DOWN", "DENIED", "EMPTY"]
    )
    for _ in range(2):
        calls_df = feed(plan_period_ranges(tickers_df, *DATE_RANGE))
        assert collect_sorted_rows(
            get_final_outcomes(calls_df), "ticker", "attempts", "outcome"
        ) == [
            ("DENIED", 1, "error"),
            ("DOWN", 3, "error"),
            ("EMPTY", 1, "empty"),
            ("FLAKY", 2, "ok"),
            ("GOOD", 1, "ok"),
        ]
        assert len((tmp_path / "journal").read_text().split()) == calls_df.count() == 8
    request_times = [
        timestamp for (timestamp,) in collect_sorted_rows(calls_df, "requested_at")
    ]
    assert (
        min(
            (later - earlier).total_seconds()
            for earlier, later in pairwise(request_times)
        )
        >= 0.1
    )
    receipts = [path.read_text() for path in (tmp_path / "receipts").rglob("*.json")]
    assert "MADE_UP" not in str([calls_df.collect(), receipts])


def test_task_retry_does_not_repeat_api_calls(spark, tmp_path):
    tickers = [f"CRASH{i}" for i in range(6)]
    feed = make_feed(tmp_path, RateLimiter(interval_seconds=0.001, lanes=1))
    calls_df = feed(
        plan_period_ranges(build_ticker_universe(spark, tickers), *DATE_RANGE)
    )
    assert collect_sorted_rows(calls_df, "ticker", "outcome") == [
        (ticker, "ok") for ticker in tickers
    ]
    assert sorted((tmp_path / "journal").read_text().split()) == tickers


def test_ingest_fetches_from_service_feed(spark, tmp_path):
    feed = make_feed(tmp_path, RateLimiter(interval_seconds=0.001))
    ingest = Ingest(feed, f"{tmp_path}/stage", f"{tmp_path}/reports")
    run = ingest.backfill_years(
        build_ticker_universe(spark, ["FLAKY", "DENIED"]), day("2025-09-13")
    )
    assert list_relative_files(tmp_path / "stage") == ["FLAKY_2025.parquet"]
    assert collect_sorted_rows(run.failed_tickers) == [("DENIED", "no_data")]


def test_transport_requests_adjusted_bars_with_timeout():
    captured_requests = []

    class FakeResponse(io.BytesIO):
        status = 200

    def open_url(url, timeout):
        captured_requests.append((url, timeout))
        return FakeResponse(b'{"echo":"MADE-UP"}')

    transport = HttpTransport(URL_TEMPLATE, "MADE-UP", open_url=open_url)
    assert transport("BRK/B", *DATE_RANGE) == HttpResponse(200, '{"echo":"***"}')
    expected_url = "https://bars.example.invalid/BRK%2FB/2025-09-08/2025-09-12"
    assert captured_requests == [
        (f"{expected_url}?adjusted=true&sort=asc&limit=50000&apikey=MADE-UP", 30.0)
    ]
    assert "MADE-UP" not in repr(transport)


@pytest.mark.parametrize(
    ("error", "status"),
    [
        (TimeoutError("MADE-UP timed out"), None),
        (HTTPError("", 429, "MADE-UP", {}, None), 429),
    ],
)
def test_transport_converts_exceptions_to_error_responses(error, status):
    def open_url(url, timeout):
        raise error

    response = HttpTransport(URL_TEMPLATE, "MADE-UP", open_url=open_url)(
        "A", *DATE_RANGE
    )
    assert response.http_status == status
    assert "MADE-UP" not in response.error_text
