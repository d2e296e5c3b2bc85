"""Reconciliation of stored bars against API responses, and of responses against each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions.times import bar_day, month_key, trading_date
from barmill.hot_keys import scale_size_estimate, max_row_per_key
from barmill.operators.history import get_current_closes
from barmill.operators.ranges import split_ranges_by_month
from barmill.operators.responses import get_accepted_responses, extract_dated_bars
from barmill.workspace import materialize

# Half a unit in the last decimal place of a stored price.
PRICE_TOLERANCE = "0.00005"

_LOOKBACK_MONTHS = 25
_DAY_KEY = ["ticker", "trade_date"]
_RESTATEMENT_FACTOR = 1.25
_MIN_RESTATED_DAYS = 5


def _get_latest_source_closes(responses: DataFrame) -> DataFrame:
    source_bars = extract_dated_bars(get_accepted_responses(responses)).withColumns(
        {"trade_date": bar_day(), "source_close": F.col("close_price")}
    )
    return max_row_per_key(
        source_bars, _DAY_KEY, ["response_id", "bar_no", "source_close"]
    )


def source_reconciliation(responses: DataFrame, bars: DataFrame) -> DataFrame:
    """Count each ticker's days with matching, differing, source-only and table-only closes."""
    source_close = F.col("source_close")
    stored_close = F.col("close_price")
    # Compare as decimals so a close rounded on load by exactly the tolerance still matches.
    abs_diff = F.abs(source_close.try_cast("decimal(36,20)") - stored_close)
    is_match = (source_close == stored_close.cast("double")) | (
        abs_diff <= F.lit(PRICE_TOLERANCE).cast("decimal(6,5)")
    )
    match_status = (
        F.when(stored_close.isNull(), "source_only")
        .when(F.isnull("response_id"), "table_only")
        .when(is_match, "matching")
        .otherwise("differing")
    )
    statuses = "matching", "differing", "source_only", "table_only"
    return (
        _get_latest_source_closes(responses)
        .join(get_current_closes(bars), _DAY_KEY, "full")
        .withColumn("kind", match_status)
        .groupBy("ticker")
        .agg(
            *(F.count_if(F.col("kind") == status).alias(status) for status in statuses)
        )
    )


def find_restated_history(responses: DataFrame, bars: DataFrame) -> DataFrame:
    """Find tickers whose stored closes diverge from the latest API data, e.g. after a stock split."""
    return detect_restatements(_get_latest_source_closes(responses), bars)


def detect_restatements(
    source_closes: DataFrame,
    bars: DataFrame,
    factor: float = _RESTATEMENT_FACTOR,
    min_days: int = _MIN_RESTATED_DAYS,
) -> DataFrame:
    """Find tickers whose stored closes differ from ``source_close`` by more than ``factor``.

    A ticker is reported only if at least ``min_days`` days are affected.
    """
    source_close = F.col("source_close")
    stored_close = F.col("close_price")
    ratio = F.col("ratio")
    is_restated = (ratio > factor) | (ratio < 1 / factor)
    restated_date = F.when(is_restated, F.col("trade_date"))
    return (
        source_closes.join(get_current_closes(bars), _DAY_KEY)
        .filter((source_close > 0) & (stored_close > 0))
        .withColumn("ratio", stored_close.cast("double") / source_close)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("days_compared"),
            F.count_if(is_restated).alias("days_restated"),
            F.min(restated_date).alias("first_date"),
            F.max(restated_date).alias("last_date"),
            F.median(F.when(is_restated, ratio)).alias("median_ratio"),
        )
        .filter(F.col("days_restated") >= min_days)
    )


def find_restatement_candidates(source_bars: DataFrame, bars: DataFrame) -> DataFrame:
    """Find tickers :func:`detect_restatements` could flag, however source bars are deduplicated.

    If any source close for a day exceeds the deviation threshold, so does that day's min or max.
    Only those two values are shuffled, whereas deduplication would shuffle entire rows.
    """
    close = F.col("close_price")
    closes = source_bars.filter(close > 0).select(
        "ticker", bar_day().alias("trade_date"), close.alias("highest")
    )
    close_bounds = max_row_per_key(
        closes, _DAY_KEY, ["highest"], F.min("highest").alias("lowest")
    )
    ratio_to_min, ratio_to_max = (
        close.cast("double") / F.col(n) for n in ("lowest", "highest")
    )
    exceeds_threshold = (ratio_to_min > _RESTATEMENT_FACTOR) | (
        ratio_to_max < 1 / _RESTATEMENT_FACTOR
    )
    candidate_days = close_bounds.join(get_current_closes(bars), _DAY_KEY).filter(
        (close > 0) & exceeds_threshold
    )
    return (
        candidate_days.groupBy("ticker")
        .count()
        .filter(F.col("count") >= _MIN_RESTATED_DAYS)
        .select("ticker")
    )


def late_bars(responses: DataFrame) -> DataFrame:
    """Find late-arriving bars that were missing from earlier responses covering their date.

    Ranges are split by month so each response joins to at most 31 days per month. This keeps the
    cost proportional to the number of bars returned, however often a ticker is requested.
    """
    columns = [
        "response_id",
        "ticker",
        "start_date",
        "end_date",
        "requested_at",
        "results.t",
    ]
    accepted_responses = materialize(
        get_accepted_responses(responses).select(*columns), "answers"
    )
    first_seen = (
        accepted_responses.withColumn("t", F.explode("t"))
        .groupBy("ticker", trading_date(F.col("t")).alias("trade_date"))
        .agg(
            F.min("response_id").alias("first_response_id"),
            F.min_by("requested_at", "response_id").cast("date").alias("served_on"),
        )
        .withColumn("month_key", month_key(F.col("trade_date")))
    )
    requested_ranges = split_ranges_by_month(
        accepted_responses.select("response_id", "ticker", "start_date", "end_date")
    )
    return (
        first_seen.join(
            scale_size_estimate(requested_ranges, _LOOKBACK_MONTHS),
            ["ticker", "month_key"],
        )
        .filter(F.col("response_id") < F.col("first_response_id"))
        .filter(F.col("trade_date").between(F.col("start_date"), F.col("end_date")))
        .groupBy("ticker", "trade_date", "first_response_id", "served_on")
        .agg(F.count("*").alias("times_missed"))
        .withColumn("days_late", F.datediff("served_on", "trade_date"))
        .drop("served_on")
    )
