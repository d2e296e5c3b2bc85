"""Tests for the date/time, file name and log line column expressions."""

from datetime import date, datetime

from pyspark.sql import functions as F

from barmill.functions import file_names, log_lines, times
from tests.builders import day, parse_timestamp, settings


def evaluate_expression(spark, data_type, inputs, expression):
    input_df = spark.createDataFrame(
        [(value,) for value in inputs], f"value {data_type}"
    )
    return [row[0] for row in input_df.select(expression(F.col("value"))).collect()]


def assert_expression_results(spark, data_type, expression, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, data_type, cases, expression)))
        == cases
    )


def test_timestamp_and_trading_date_ignore_session_time_zone(spark):
    cases = {
        1704171600000: ("2024-01-02 05:00", "2024-01-02"),
        1709874000000: ("2024-03-08 05:00", "2024-03-08"),
        1710037800000: ("2024-03-10 02:30", "2024-03-09"),
        1710129600000: ("2024-03-11 04:00", "2024-03-11"),
        1730696400000: ("2024-11-04 05:00", "2024-11-04"),
        1704085199999: ("2024-01-01 04:59:59.999", "2023-12-31"),
        -1: ("1969-12-31 23:59:59.999", "1969-12-31"),
    }
    for time_zone in ("UTC", "America/Los_Angeles", "Pacific/Kiritimati"):
        with settings(spark, {"spark.sql.session.timeZone": time_zone}):
            expected_timestamps = {
                millis: parse_timestamp(ts_str) for millis, (ts_str, _) in cases.items()
            }
            assert_expression_results(
                spark, "bigint", times.epoch_to_timestamp, expected_timestamps
            )
            expected_dates = {
                millis: day(date_str) for millis, (_, date_str) in cases.items()
            }
            assert_expression_results(
                spark, "bigint", times.trading_date, expected_dates
            )


def test_null_or_out_of_range_epochs_return_null(spark):
    for convert in (times.epoch_to_timestamp, times.trading_date):
        assert (
            evaluate_expression(spark, "bigint", [None, 2**63 - 1, -(2**63)], convert)
            == [None] * 3
        )


def test_fetch_end_date_is_friday_on_weekends_and_previous_day_otherwise(spark):
    cases = {
        date(2025, 9, n): date(2025, 9, end)
        for n, end in {13: 12, 14: 12, 15: 14}.items()
    }
    assert_expression_results(spark, "date", times.fetch_end_date, cases)


def test_backfill_lookback_uses_days_not_calendar_years(spark):
    assert_expression_results(
        spark, "date", times.backfill_start, {date(2025, 9, 13): date(2023, 9, 14)}
    )


def test_duration_formatting(spark):
    assert_expression_results(
        spark, "bigint", times.rough_duration, {0: "0m", 3599: "59m", 3600: "1h 0m"}
    )
    start = datetime(2025, 3, 9, 1, 30)
    cases = {
        parse_timestamp("2025-03-09 02:30:59.999"): "01:00:59",
        parse_timestamp("2025-03-14 01:31"): "120:01:00",
        parse_timestamp("2025-03-09 01:29:59.5"): None,
        None: None,
    }
    assert_expression_results(
        spark,
        "timestamp_ntz",
        lambda end: times.format_duration(times.wall_time_literal(start), end),
        cases,
    )


def test_ticker_is_parsed_from_file_basename(spark):
    cases = {
        "BRK.B_2024.parquet": "BRK.B",
        "AA/AA_2024_01.parquet": "AA",
        "old_runs/all.parquet": None,
        "AA_2024.PARQUET": None,
        "_.parquet": "",
    }
    assert_expression_results(spark, "string", file_names.ticker_from_key, cases)


def test_loose_month_filter_matches_more_keys_than_strict_filter(spark):
    keys = ["X_2025_07.parquet", "X_2025_02.parquet"]
    february = date(2025, 2, 10)
    loose = evaluate_expression(
        spark,
        "string",
        keys,
        lambda key: file_names.contains_year_and_month(key, february),
    )
    strict = evaluate_expression(
        spark,
        "string",
        keys,
        lambda key: file_names.period_matches_month(key, february),
    )
    assert (loose, strict) == ([True, True], [False, True])


def test_api_keys_are_masked(spark):
    # The API keys are dummy values.
    cases = {
        "a?apikey=Ab_9&b apikey=x": "a?apikey=***&b apikey=***",
        "apikey=apikey=secret": "apikey=***=***",
        "apikey=&b": "apikey=&b",
        None: None,
    }
    assert_expression_results(spark, "string", log_lines.mask_api_keys, cases)
