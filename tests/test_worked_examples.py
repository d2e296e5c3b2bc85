"""Test query boundary conditions and tie-breaking on inputs small enough to verify by hand."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from barmill.queries import get_query_catalog
from tests.builders import (
    make_arrow_table,
    write_test_file,
    make_response,
    collect_sorted_rows,
    make_staged_bar,
    make_stored_bar,
    make_api_bar,
)

NOON = datetime(2025, 9, 13, 12)
WEEK_RANGE = "2025-09-08 2025-09-12"


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(query_name, **tables):
        for name, rows in tables.items():
            write_test_file(tmp_path, f"{name}.parquet", make_arrow_table(name, rows))
        return collect_sorted_rows(
            get_query_catalog()[query_name](spark, str(tmp_path))
        )

    return run_query


def nth_day(offset):
    return date(2024, 1, 1) + timedelta(days=offset)


def make_price_history(ticker, closes):
    """Build one bar per consecutive day, skipping days whose close is None."""
    daily_closes = (
        (str(nth_day(offset)), close) for offset, close in enumerate(closes)
    )
    return [
        make_stored_bar(ticker, bar_date, close)
        for bar_date, close in daily_closes
        if close is not None
    ]


def make_company(ticker, sector, market_cap):
    return {
        "ticker_symbol": ticker,
        "sector": sector,
        "market_cap_billions": Decimal(market_cap),
    }


def make_log_rows(*entries, run_id=1):
    lines = (
        f"2025-09-13 12:00:{seconds} - INFO - {message}" for seconds, message in entries
    )
    return [
        {"run_id": run_id, "line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    ]


def test_max_drawdown_breaks_ties_by_latest_peak_and_earliest_trough(result_of):
    bars = make_price_history("TIED", [10, 10, 5, 8, 5, 10, 5]) + make_price_history(
        "DOWN", [8, 6]
    )
    assert result_of(
        "max_drawdown", daily_bars=bars + make_price_history("UP", [1, 2])
    ) == [
        ("DOWN", 0.25, nth_day(0), nth_day(1), None),
        ("TIED", 0.5, nth_day(1), nth_day(2), nth_day(5)),
        ("UP", 0, None, None, None),
    ]


def test_value_at_risk_rounds_tail_size_up_and_deduplicates_tickers(result_of):
    bars = make_price_history("FLAT", [5] * 61)
    for num_days in (59, 60, 61):
        bars += make_price_history(
            f"T{num_days}", [80, 40, 20, 15, 12] + [12] * (num_days - 4)
        )
    portfolios = {
        "59": ["T59"],
        "60": ["T60", " T61"],
        "61": ["T61"],
        "mix": ["T60", "T60", "FLAT"],
    }
    ticker_lists = [
        {"list_name": name, "ticker": ticker}
        for name in portfolios
        for ticker in portfolios[name]
    ]
    assert result_of("value_at_risk", daily_bars=bars, ticker_lists=ticker_lists) == [
        ("60", 60, 0.25, approx(1.25 / 3)),
        ("61", 61, approx(0.2), approx(1.45 / 4)),
        ("mix", 60, 0.125, approx(1.25 / 6)),
    ]


def test_sector_index_weights_only_constituents_with_returns(result_of):
    bars = (
        make_price_history("A", [10, 20, 10, 10])
        + make_price_history("B", [10, 5, None, 10])
        + make_price_history("C", [1, 9])
    )
    companies = [
        make_company("A", "Fuel", 3),
        make_company("B", "Fuel", 1),
        make_company("C", "Fuel", 0),
    ]
    assert result_of("sector_index", daily_bars=bars, companies=companies) == [
        ("Fuel", nth_day(1), 2, 1, 1, 0.625, approx(162.5)),
        ("Fuel", nth_day(2), 1, 0, 1, -0.5, approx(81.25)),
        ("Fuel", nth_day(3), 2, 1, 0, 0.25, approx(101.5625)),
    ]


def test_beta_requires_60_returns_and_flat_ticker_has_null_correlation(result_of):
    volatile_closes = [10, 20] * 30 + [20]
    bars = (
        make_price_history("A", volatile_closes)
        + make_price_history("FLAT", [5] * 61)
        + make_price_history("SHORT", [5] * 60)
    )
    assert result_of("market_beta", daily_bars=bars) == [
        ("A", 60, approx(3), approx(1)),
        ("FLAT", 60, 0, None),
    ]


def test_crossovers_treat_equal_averages_as_down_and_exclude_day_200(result_of):
    bars = make_price_history("A", [10] * 200 + [12, 8]) + make_price_history(
        "EARLY", [10] * 199 + [12, 10]
    )
    assert result_of("moving_average_crossovers", daily_bars=bars) == [
        ("A", nth_day(200), "up", approx(10.04), approx(10.01)),
        ("A", nth_day(201), "down", 10, 10),
    ]


def test_rate_limit_window_excludes_start_and_includes_ties(result_of):
    offsets_by_run = {
        1: [0, 12.5, 25, 37.5, 50, 60],
        2: [0, 12.499, 25, 37.5, 59.999, 59.999],
    }
    request_times = [
        (run_id, NOON + timedelta(seconds=offset))
        for run_id in offsets_by_run
        for offset in offsets_by_run[run_id]
    ]
    responses = [
        make_response(n, "A", WEEK_RANGE, [], run_id=run_id, requested_at=requested_at)
        for n, (run_id, requested_at) in enumerate(request_times)
    ]
    responses[-1]["http_status"] = 429
    actual = result_of("rate_limit_audit", api_responses=responses)
    assert actual == [(1, 6, 0, 1, 5, 0), (2, 6, 1, 2, 6, 2)]


def test_late_bars_counts_only_earlier_accepted_responses_covering_bar_date(result_of):
    def build_response(response_id, date_range, *days):
        return make_response(
            response_id,
            "A",
            date_range,
            [make_api_bar(f"2025-09-{day:02d}") for day in days],
        )

    responses = [
        build_response(0, "2025-09-08 2025-09-10", 8),
        build_response(1, "2025-09-08 2025-09-09", 8),
        build_response(2, WEEK_RANGE),
        build_response(3, "2025-09-11 2025-09-12", 9, 10, 10, 11),
        build_response(4, WEEK_RANGE, 8),
    ]
    assert result_of("late_bars", api_responses=responses) == [
        ("A", date(2025, 9, 9), 3, 2, 4),
        ("A", date(2025, 9, 10), 3, 1, 3),
    ]


def test_running_eta_ignores_duplicate_and_invalid_log_lines(result_of):
    log_rows = make_log_rows(
        ("00,000", "Processing ticker 1/4: A"),
        ("05,000", "Processing ticker 1/4: AGAIN"),
        ("06,000", "Processing ticker 5/4: BEYOND"),
        ("10,500", "Processing ticker 2/4: B"),
        ("30,000", "Staged B: B_2025.parquet"),
        ("61,000", "Processing ticker 3/4: NEVER"),
    )
    assert result_of("running_eta", run_logs=log_rows) == [
        (1, 1, 4, "A", 10.5, 10.5, 25, 31.5),
        (1, 2, 4, "B", 19.5, 30, 50, 30),
    ]


def test_lineage_attributes_load_to_upload_with_same_timestamp(result_of):
    log_rows = make_log_rows(
        ("00,000", "Staged A: a"), ("10,000", "Staged A: a"), ("10,000", "Staged A: b")
    )
    log_rows += make_log_rows(
        ("10,000", "Staged A: b"), ("11,000", "Staged A: c"), run_id=2
    )
    loaded_at = NOON + timedelta(seconds=10)
    actual = result_of(
        "upload_lineage",
        run_logs=log_rows,
        load_runs=[
            {"load_id": n, "loaded_at": loaded_at, "success": n > 6} for n in (6, 7, 8)
        ],
        load_results=[
            {"load_id": n, "file_key": "a", "load_status": "LOADED"} for n in (6, 7, 8)
        ],
        stage_objects=[{"file_key": "b"}],
    )
    assert [row[2:] for row in actual] == [
        ("a", None, None, "overwritten"),
        ("a", 7, 0, "loaded"),
        ("b", None, None, "waiting"),
        ("b", None, None, "waiting"),
        ("c", None, None, "vanished"),
    ]


def test_trailing_content_after_json_body_is_malformed(result_of):
    valid_body = json.dumps({"status": "OK", "results": [make_api_bar("2025-09-08")]})
    suffixes = [
        " \n",
        ',"x":1',
        ',"complete":true}<html>',
        ",{}",
        '],"x":[{}',
        "]}",
        f",{valid_body}",
        valid_body,
    ]
    responses = [
        make_response(n, "A", WEEK_RANGE, [], body=valid_body + suffix)
        for n, suffix in enumerate(suffixes)
    ]
    outcomes = [row[2] for row in result_of("response_gate", api_responses=responses)]
    assert outcomes == ["ok"] + ["malformed"] * 7


def test_large_volume_is_cast_using_shortest_decimal_representation(result_of):
    volumes = [
        2.82879384806159e17,
        -(2.0**53) - 2,
        2.0**60,
        2.0**63 - 1024,
        1.2345678901234567e18,
    ]
    rows = [
        make_staged_bar(
            "A", "2025-09-08", trading_volume=volume, file_key="a", row_no=n
        )
        for n, volume in enumerate([*volumes, 2.0**63])
    ]
    actual = [row[8] for row in result_of("table_cast", staged_bars=rows)]
    assert actual == [*(int(Decimal(repr(volume))) for volume in volumes), None]
    assert actual[0] == 282_879_384_806_159_000
