"""Unit tests for operators, including the code paths used only for large or skewed groups."""

import math
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barmill import hot_keys
from barmill.operators import conversion, coverage, profiling, ranges, stage_checks
from barmill.operators.load_reports import fit_load_time_model
from barmill.operators.manifest import parse_file_names
from barmill.operators.responses import classify_responses
from barmill.queries.sql import get_query_sql
from barmill.sources.datasets import read_table
from barmill.sources.universe import build_ticker_universe
from tests.builders import (
    day,
    make_df,
    make_response,
    collect_sorted_rows,
    make_staged_bar,
    make_stored_bar,
)
from tests.comparison import assert_same_rows, run_sql

DATE_STRATEGY = st.dates(date(2023, 11, 1), date(2025, 3, 31))


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(DATE_STRATEGY, DATE_STRATEGY), min_size=10, max_size=30))
def test_month_ranges_cover_period_without_gaps_or_overlaps(spark, periods):
    indexed_periods = [(period_id, *period) for period_id, period in enumerate(periods)]
    month_ranges = ranges.split_ranges_by_month(
        spark.createDataFrame(
            indexed_periods, "number int, start_date date, end_date date"
        )
    ).collect()

    def list_dates(start, end):
        return [start + timedelta(days=n) for n in range((end - start).days + 1)]

    for period_id, start, end in indexed_periods:
        period_months = sorted(
            month for month in month_ranges if month.number == period_id
        )
        covered_dates = [
            (d, month.month_key)
            for month in period_months
            for d in list_dates(*month[1:3])
        ]
        assert covered_dates == [(d, f"{d:%Y-%m}") for d in list_dates(start, end)]
        assert len({month.month_key for month in period_months}) == len(period_months)


def test_incremental_ranges_start_after_watermark_or_at_lookback_start(spark):
    watermarks = [("ONE", "2025-09-11"), ("DONE", "2025-09-12"), ("GONE", "2025-01-02")]
    bars_df = make_df(
        spark, "daily_bars", [make_stored_bar(*watermark) for watermark in watermarks]
    )
    tickers_df = build_ticker_universe(spark, ["ONE", "DONE", "NEW", "NEW"])
    due_ranges_df = ranges.plan_incremental_ranges(
        tickers_df, bars_df, day("2025-09-13")
    ).filter(ranges.is_due())
    assert collect_sorted_rows(due_ranges_df, "ticker", "start_date", "end_date") == [
        ("NEW", day("2023-09-14"), day("2025-09-12")),
        ("ONE", day("2025-09-12"), day("2025-09-12")),
    ]


def test_responses_are_classified_by_first_failed_check(spark):
    valid_body = '{"results":[{"t":1,"v":8.2e7,"x":[]}],\n"status":"OK"}'
    # The malformed bodies are synthetic test data.
    cases = [
        (None, valid_body, "no_answer"),
        (403, valid_body, "http_error"),
        (200, valid_body[:-1], "malformed"),
        (200, valid_body + valid_body, "malformed"),
        (200, valid_body + "}", "malformed"),
        (200, f"[{valid_body}]", "malformed"),
        (200, valid_body.replace("OK", "ok"), "bad_status"),
        (200, '{"results":"none","status":"OK"}', "empty"),
        (200, valid_body, "ok"),
    ]
    responses = [
        make_response(
            response_id, "A", "2025-01-01 2025-01-02", [], http_status=status, body=body
        )
        for response_id, (status, body, _) in enumerate(cases)
    ]
    outcomes = collect_sorted_rows(
        classify_responses(make_df(spark, "api_responses", responses)),
        "response_id",
        "outcome",
    )
    assert [outcome for _, outcome in outcomes] == [outcome for *_, outcome in cases]


def test_conversion_rounds_half_away_from_zero_and_reports_first_reject_reason(spark):
    cases = [
        ("A", 1.00005, 10.5, (Decimal("1.0001"), 11, None)),
        ("A", -1.00005, -2.5, (Decimal("-1.0001"), -3, None)),
        ("A", 99_999_999.99994, 9.1e18, (Decimal("99999999.9999"), 91 * 10**17, None)),
        ("A", 99_999_999.99995, 1.0, (None, 1, "overflow")),
        ("A", 1.0, 2.0**63, (Decimal(1), None, "overflow")),
        ("A", 1e8, math.nan, (None, None, "not_finite")),
        ("ELEVENCHARS", math.inf, 0.0, (None, 0, "ticker_too_long")),
        ("ELEVENCHARS", None, 0.0, (None, 0, "null_value")),
    ]
    rows = [
        make_staged_bar(
            ticker, "2025-01-02", close, trading_volume=volume, row_no=row_no
        )
        for row_no, (ticker, close, volume, _) in enumerate(cases)
    ]
    converted_df = conversion.cast_to_table_types(
        conversion.add_reject_reason(make_df(spark, "staged_bars", rows))
    )
    actual = collect_sorted_rows(
        converted_df, "row_no", "close_price", "trading_volume", "reject_reason"
    )
    assert [row[1:] for row in actual] == [expected for *_, expected in cases]


def test_date_continuity_infers_missing_calendar_from_other_tickers(spark):
    days_by_ticker = {"FULL": ["02", "03", "06", "07"], "HOLED": ["02", "07"]}
    bars = [
        make_stored_bar(ticker, f"2025-01-{n}")
        for ticker in days_by_ticker
        for n in days_by_ticker[ticker]
    ]
    gaps_df = coverage.check_date_continuity(make_df(spark, "daily_bars", bars))
    assert collect_sorted_rows(gaps_df) == [
        ("HOLED", day("2025-01-03"), day("2025-01-06"), 2)
    ]


def test_overall_status_is_most_severe_and_partial_counts_as_failed(spark):
    def aggregate_statuses(*statuses):
        checks_df = spark.createDataFrame(
            [(status,) for status in statuses], "status string"
        )
        return tuple(stage_checks.aggregate_check_status(checks_df).first())

    assert aggregate_statuses("PASSED", "PASSED") == (2, 0, 0, "PASSED", 0)
    assert aggregate_statuses("PASSED", "WARNING") == (1, 1, 0, "WARNING", 1)
    assert aggregate_statuses("PARTIAL", "WARNING") == (0, 1, 1, "FAILED", 2)


def test_file_names_with_invalid_periods_are_classified_as_other(spark):
    expected_layouts = {
        "A_0000.parquet": "other",
        "A_2023-02-29_2023-03-01.parquet": "other",
        "A_2024-02-29_2024-03-01.parquet": "date_ranged",
        "A_2024_00.parquet": "other",
        "A_2024_2024.parquet": "per_ticker",
        "A_B_2024.parquet": "other",
    }
    listing_df = make_df(
        spark, "stage_objects", [{"file_key": key} for key in expected_layouts]
    )
    assert (
        dict(collect_sorted_rows(parse_file_names(listing_df), "file_key", "layout"))
        == expected_layouts
    )


@pytest.mark.parametrize(
    ("copy_times", "break_even"),
    [
        ([(1, 5.0), (3, 6.0)], 7),
        ([(1, 5.0), (3, 7.0)], None),
        ([(2, 5.0), (2, 6.0)], None),
    ],
)
def test_break_even_is_null_unless_regression_lines_intersect(
    spark, copy_times, break_even
):
    timings = [("FULL_INGEST", 1, 2.0), ("FULL_INGEST", 4, 5.0)]
    timings += [("ADD_FILES_COPY", *point) for point in copy_times]
    loads, ledger = [], []
    for load_id, (mode, file_count, seconds) in enumerate(timings):
        run = {"load_id": load_id, "load_mode": mode, "execution_time_seconds": seconds}
        loads.append({**run, "success": True, "vectorized": True})
        ledger += [{"load_id": load_id}] * file_count
    model_df = fit_load_time_model(
        make_df(spark, "load_runs", loads), make_df(spark, "load_results", ledger)
    )
    assert (
        collect_sorted_rows(model_df, "break_even_files")
        == [(pytest.approx(break_even),)] * 2
    )


def test_large_file_profiling_matches_reference_sql(spark, awkward_dir):
    staged_bars_df = read_table(spark, awkward_dir, "staged_bars")
    expected = run_sql(awkward_dir, get_query_sql("examine_staged_files"))
    assert_same_rows(
        profiling.describe_files(staged_bars_df, in_memory_rows=1), expected
    )


def test_row_numbers_are_consecutive_across_partitions_of_skewed_group(spark):
    values = Random(0).sample(range(10**6), 900)
    rows = [("hot" if n % 3 else f"g{n % 7}", value) for n, value in enumerate(values)]
    numbered_df = hot_keys.number_rows(
        spark.createDataFrame(rows, "g string, v int"), ["v"], ["g"]
    )
    groups = {name: sorted(v for g, v in rows if g == name) for name, _ in rows}
    assert collect_sorted_rows(numbered_df) == sorted(
        (g, v, groups[g].index(v), len(groups[g])) for g, v in rows
    )


def test_forward_fill_propagates_across_all_null_blocks(spark):
    rows = [
        (g, n, n if n in (3, 4, 31) and g == 1 else None)
        for g in (1, 2)
        for n in range(40)
    ]
    filled_df = hot_keys.forward_fill(
        spark.createDataFrame(rows, "g int, n int, v int"),
        group="g",
        block=F.floor(F.col("n") / 5),
        order=["n"],
        value=F.col("v"),
        name="latest",
    )
    filled_values = [
        value for *_, value in collect_sorted_rows(filled_df, "g", "n", "latest")
    ]
    assert filled_values == [None] * 3 + [3] + [4] * 27 + [31] * 9 + [None] * 40
