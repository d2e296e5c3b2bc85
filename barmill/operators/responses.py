"""Parsing of the price service's JSON responses into bars with the staging schema's types."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.times import (
    EXCHANGE_ZONE,
    epoch_to_timestamp,
    month_key,
    trading_date,
)
from barmill.hot_keys import max_row_per_key, skew_join, prefilter_by_key
from barmill.schemas import (
    BAR_KEY,
    RESPONSE_BODY_SCHEMA,
    VALUE_COLUMNS,
    API_FIELD_MAPPING,
)
from barmill.workspace import estimate_task_count

OK = "ok"
HTTP_OK = 200
HTTP_THROTTLED = 429

_ENVELOPE_SCHEMA = f"bodies array<{RESPONSE_BODY_SCHEMA}>, mistyped string"
_END_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mistyped",
}


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and, if it is ``ok``, the parsed ``results``.

    The other outcomes, in order of precedence, are ``no_answer``, ``http_error``, ``malformed``,
    ``bad_status`` and ``empty``.
    """
    # Spark ignores trailing content after a JSON value, so wrap the body in an array that ends with
    # a random sentinel. The body is complete only if the sentinel parses as the next element.
    wrapped = F.concat(
        F.lit('{"bodies":['), "body", F.lit(f',{{"status":"{_END_SENTINEL}"}}]}}')
    )
    body, next_element = (F.get("parsed.bodies", i) for i in (0, 1))
    parsed = F.from_json(
        F.when(F.col("http_status") == HTTP_OK, wrapped),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    # Type mismatches and syntax errors are both flagged as corrupt; only those bodies are reparsed.
    is_well_formed = (
        next_element["status"].eqNullSafe(_END_SENTINEL)
        & body.isNotNull()
        & (F.col("parsed.mistyped").isNull() | F.json_object_keys("body").isNotNull())
    )
    results = body["results"]
    outcome = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") != HTTP_OK, "http_error")
        .when(~is_well_formed, "malformed")
        .when(~body["status"].eqNullSafe("OK"), "bad_status")
        .when(F.array_size(results) > 0, OK)
        .otherwise("empty")
    )
    # explode() ensures the body is parsed once; in a plain projection, each filter would reparse it.
    return (
        responses.withColumn("parsed", F.explode(F.array(parsed)))
        .withColumn("outcome", outcome)
        .withColumn("results", F.when(F.col("outcome") == OK, results))
        .drop("parsed")
    )


def get_accepted_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that contain bars, replacing ``body`` with the parsed ``results``."""
    return (
        classify_responses(responses)
        .filter(F.col("outcome") == OK)
        .drop("body", "outcome")
    )


def get_latest_responses(accepted_responses: DataFrame) -> DataFrame:
    """Return the latest accepted response for each ticker and requested range."""
    return accepted_responses.groupBy("ticker", "start_date", "end_date").agg(
        F.max("response_id").alias("response_id"),
        F.max_by("results", "response_id").alias("results"),
    )


def normalize_bars(
    accepted_responses: DataFrame, *extra_cols: str, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Explode ``results`` into one row per bar, with ``response_id`` and array index ``bar_no``.

    ``ohlc_date`` is midnight on the exchange's local date and ``ohlc_timestamp`` is in UTC. Missing
    fields become null. Columns in ``extra_cols`` are passed through.
    """
    exploded = accepted_responses.select(
        "response_id",
        "ticker",
        *extra_cols,
        F.posexplode("results").alias("bar_no", "bar"),
    )
    return exploded.select(
        "response_id",
        "bar_no",
        "ticker",
        trading_date(F.col("bar.t"), zone).cast("timestamp_ntz").alias("ohlc_date"),
        *(
            F.col(f"bar.{field}").alias(name)
            for name, field in API_FIELD_MAPPING.items()
        ),
        epoch_to_timestamp(F.col("bar.t")).alias("ohlc_timestamp"),
        *extra_cols,
    )


def extract_dated_bars(accepted_responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract bars from accepted responses, dropping those with a null date."""
    return normalize_bars(accepted_responses, *extra_cols).filter(
        F.col("ohlc_date").isNotNull()
    )


def newest_bars(bars: DataFrame, *extra: Column) -> DataFrame:
    """Deduplicate bars by ticker and date, keeping the last bar from the latest response."""
    order_cols = ["response_id", "bar_no", *VALUE_COLUMNS, "ohlc_timestamp"]
    return max_row_per_key(bars, BAR_KEY, order_cols, *extra)


def _is_in_date_range(start_date: Column, end_date: Column) -> Column:
    return F.to_date("ohlc_date").between(start_date, end_date)


def _find_heavily_duplicated_tickers(
    responses: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Find tickers whose total requested days exceed twice the span of their requests.

    For these, shuffling all bars once could cost more than shuffling the deduplicated bars twice.
    """
    clipped_start = F.greatest("start_date", start_date)
    clipped_end = F.least("end_date", end_date)
    requested_days = F.sum(
        F.greatest(F.datediff(clipped_end, clipped_start), F.lit(0)) + 1
    )
    span_days = F.datediff(F.max(clipped_end), F.min(clipped_start)) + 1
    ok_responses = responses.filter(F.col("http_status") == HTTP_OK)
    return (
        ok_responses.groupBy("ticker")
        .agg((requested_days > 2 * span_days).alias("often"))
        .filter("often")
    )


def get_latest_bars_in_ranges(
    responses: DataFrame, ranges: DataFrame, by_ticker: bool = False
) -> DataFrame:
    """Return the latest bar for each ticker and date within that ticker's ranges.

    Only responses for tickers in ``ranges`` are parsed, and out-of-range bars are dropped before
    deduplication. Responses are not filtered by requested dates, as their bars can fall outside them.

    ``by_ticker`` returns the same bars partitioned by ticker and works best when the ranges are
    similar. Most bars are then shuffled only once. Heavily duplicated tickers are deduplicated
    first to avoid partition skew.
    """
    target_ranges = ranges.select("ticker", "start_date", "end_date").toDF(
        "ticker", "first", "last"
    )
    in_range = _is_in_date_range(F.col("first"), F.col("last"))

    def extract_latest_bars(df: DataFrame) -> DataFrame:
        bars = extract_dated_bars(
            get_accepted_responses(skew_join(df, target_ranges, "ticker")),
            "first",
            "last",
        )
        return newest_bars(bars.filter(in_range))

    if not by_ticker:
        return extract_latest_bars(responses)
    date_bounds = [
        F.lit(day).cast("date")
        for day in target_ranges.agg(F.min("first"), F.max("last")).first()
    ]
    hot_tickers = _find_heavily_duplicated_tickers(responses, *date_bounds)
    deduped_hot_bars = extract_latest_bars(
        prefilter_by_key(responses, hot_tickers, "ticker")
    )
    other_responses = prefilter_by_key(
        prefilter_by_key(responses, hot_tickers, "ticker", "anti"),
        target_ranges,
        "ticker",
    )
    bars = (
        extract_dated_bars(get_accepted_responses(other_responses))
        .filter(_is_in_date_range(*date_bounds))
        .unionByName(deduped_hot_bars)
    )
    # Double the partition count because these tasks also sort for the next step.
    latest_bars = newest_bars(bars.repartition(2 * estimate_task_count(bars), "ticker"))
    join_condition = (F.col("ticker") == F.col("owner")) & in_range
    return latest_bars.join(
        target_ranges.withColumnRenamed("ticker", "owner"), join_condition, "left_semi"
    )


def is_in_requested_month() -> Column:
    """Return whether a bar is in the month of its ``start_date``.

    Responses can include bars from outside the requested month.
    """
    return F.trunc(F.to_date("ohlc_date"), "month") == F.trunc("start_date", "month")


def count_bars_in_requested_month(responses: DataFrame) -> DataFrame:
    """Count total and in-month bars for each accepted response to a single-month request."""
    single_month_responses = responses.filter(
        F.last_day("start_date") == F.last_day("end_date")
    )
    return (
        extract_dated_bars(get_accepted_responses(single_month_responses), "start_date")
        .groupBy(
            "response_id", "ticker", month_key(F.col("start_date")).alias("month_key")
        )
        .agg(
            F.count("*").alias("rows_fetched"),
            F.count_if(is_in_requested_month()).alias("rows_kept"),
        )
    )
