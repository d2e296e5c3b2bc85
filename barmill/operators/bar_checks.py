"""Data quality checks on bar values, before and after loading."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.numbers import nan_to_null
from barmill.hot_keys import aggregate_for_skew_join
from barmill.operators.history import get_current_bars
from barmill.schemas import BAR_COLUMNS, BAR_KEY, PRICE_COLUMNS, VALUE_COLUMNS
from barmill.workspace import materialize_if_large


def is_close_valid() -> Column:
    """Check that a bar's low is positive and its close is between its low and high."""
    low = F.col("low_price")
    high = F.col("high_price")
    return (low > 0) & F.col("close_price").between(low, high)


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition. Comparisons ignore nulls and NaN."""
    columns = {name: F.col(name) for name in BAR_COLUMNS}
    columns.update({name: nan_to_null(F.col(name)) for name in VALUE_COLUMNS})
    open_close = columns["open_price"], columns["close_price"]
    return {
        "missing_value": reduce(or_, (column.isNull() for column in columns.values())),
        "price_not_positive": F.least(*(columns[name] for name in PRICE_COLUMNS)) <= 0,
        "low_too_high": columns["low_price"] > F.least(*open_close),
        "high_too_low": columns["high_price"] < F.greatest(*open_close),
        "negative_volume": columns["trading_volume"] < 0,
    }


def violates_any_rule() -> Column:
    """Check whether a staged bar violates any validation rule. The result is never null."""
    return reduce(or_, _violation_conditions().values())


def find_rule_violations(staged_bars: DataFrame) -> DataFrame:
    """Return the staged bars that violate a rule, with all violated rules in ``broken_rules``."""
    rule_names = F.array(
        *(
            F.when(condition, name)
            for name, condition in _violation_conditions().items()
        )
    )
    return staged_bars.filter(violates_any_rule()).select(
        "file_key",
        "row_no",
        "ticker",
        F.array_compact(rule_names).alias("broken_rules"),
    )


def rule_count_aggregates() -> list[Column]:
    """Return aggregate expressions for ``rows_checked`` and each rule's violation count."""
    rule_counts = (
        F.count_if(condition).alias(name)
        for name, condition in _violation_conditions().items()
    )
    return [F.count("*").alias("rows_checked"), *rule_counts]


def find_price_volume_outliers(
    bars: DataFrame, lookback_days: int = 20, volume_factor: int = 10
) -> DataFrame:
    """Find price and volume outliers relative to each ticker's trailing medians.

    A close is an outlier if it deviates from the median by more than 50%, and a volume if it exceeds
    ``volume_factor`` times the median. Comparing doubled decimals keeps both checks exact.
    """
    trailing_window = (
        Window.partitionBy("ticker")
        .orderBy("trade_date")
        .rowsBetween(-lookback_days, -1)
    )

    def doubled_median(name: str) -> Column:
        lower, upper = (
            F.get(name, index)
            for index in ((lookback_days - 1) // 2, lookback_days // 2)
        )
        return lower.cast("decimal(24,4)") + upper

    with_history = get_current_bars(bars.filter(is_close_valid())).select(
        "ticker",
        "trade_date",
        "close_price",
        "trading_volume",
        F.collect_list("close_price").over(trailing_window).alias("closes"),
        F.collect_list("trading_volume").over(trailing_window).alias("volumes"),
    )
    # Sort inside a generator (inline) so each array is sorted once, not again in every filter using it.
    sorted_arrays = F.struct(
        *(F.sort_array(name).alias(name) for name in ("closes", "volumes"))
    )
    base_columns = ["ticker", "trade_date", "close_price", "trading_volume"]
    median_close_x2 = doubled_median("closes")
    median_volume_x2 = doubled_median("volumes")
    volume_x2 = F.col("trading_volume").cast("decimal(24,4)") * 2
    return (
        with_history.filter(F.size("closes") == lookback_days)
        .select(*base_columns, F.inline(F.array(sorted_arrays)))
        .select(
            *base_columns,
            (median_close_x2.cast("double") / 2).alias("median_close"),
            (median_volume_x2.cast("double") / 2).alias("median_volume"),
            (
                F.abs(F.col("close_price") * 2 - median_close_x2) * 2 > median_close_x2
            ).alias("price_outlier"),
            (volume_x2 > median_volume_x2 * volume_factor).alias("volume_outlier"),
        )
        .filter(F.col("price_outlier") | F.col("volume_outlier"))
    )


def find_overlapping_files(staged_bars: DataFrame) -> DataFrame:
    """Find staged files that share bar keys with other files, and count keys with conflicting closes.

    Files are joined to a per-key aggregate to avoid comparing them pairwise.
    """
    close = nan_to_null(F.col("close_price"))
    keys_per_file = (
        staged_bars.filter(F.isnotnull("ticker") & F.isnotnull("ohlc_date"))
        .groupBy("file_key", *BAR_KEY)
        .agg(F.min(close).alias("lowest"), F.max(close).alias("highest"))
    )
    keys_per_file = materialize_if_large(keys_per_file, "file-days")
    shared_keys = aggregate_for_skew_join(
        keys_per_file,
        BAR_KEY,
        F.count("*").alias("holders"),
        (F.min("lowest") < F.max("highest")).alias("conflicting"),
    ).filter(F.col("holders") > 1)
    return (
        keys_per_file.join(shared_keys, list(BAR_KEY), "left")
        .groupBy("file_key")
        .agg(
            F.count("*").alias("n_keys"),
            F.count("holders").alias("shared_keys"),
            F.count_if("conflicting").alias("conflicting_keys"),
        )
        .filter(F.col("shared_keys") > 0)
        .withColumn("fully_covered", F.col("shared_keys") == F.col("n_keys"))
    )
