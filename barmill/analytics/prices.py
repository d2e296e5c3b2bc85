"""Clean daily price series, returns and resampling.

All analyses build on these series. Bars are deduplicated per ticker and day before any grouping by
ticker, so a series has at most one row per day regardless of how many duplicates the table holds.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barmill.operators.bar_checks import is_close_valid
from barmill.operators.history import get_current_bars, get_current_closes

PERIOD_KINDS = ("week", "month", "year")
# Minimum days of history required to report statistics for a ticker or a list.
MIN_DAYS = 60


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def cumulative_window() -> WindowSpec:
    """Return a per-ticker window over all rows up to and including the current day."""
    return ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def clean_closes(bars: DataFrame) -> DataFrame:
    """Return the most recently loaded valid ``close_price`` per ``ticker`` and ``trade_date``."""
    return get_current_closes(bars.filter(is_close_valid()))


def clean_bars(bars: DataFrame) -> DataFrame:
    """Return the most recently loaded bar with a valid close per ``ticker`` and ``trade_date``."""
    return get_current_bars(bars.filter(is_close_valid()))


def with_returns(closes: DataFrame) -> DataFrame:
    """Add simple and log returns since the previous close, and cumulative growth since the first."""
    close = F.col("close_price").cast("double")
    ratio = close / F.lag(close).over(ticker_window())
    return closes.withColumns(
        {
            "previous_date": F.lag("trade_date").over(ticker_window()),
            "daily_return": ratio - 1,
            "log_return": F.log(ratio),
            "growth": close / F.first(close).over(cumulative_window()),
        }
    )


def returns_of(bars: DataFrame) -> DataFrame:
    """Compute ``daily_return`` per ``ticker`` and ``trade_date``, dropping null returns."""
    returns = with_returns(clean_closes(bars))
    return returns.select("ticker", "trade_date", "daily_return").dropna(
        subset="daily_return"
    )


def resample(daily_bars: DataFrame, kinds: tuple[str, ...] = PERIOD_KINDS) -> DataFrame:
    """Aggregate clean daily bars into OHLCV bars for longer periods. Weeks start on Monday."""
    periods = (
        F.struct(
            F.lit(kind).alias("period_kind"),
            F.trunc("trade_date", kind).alias("period_start"),
        )
        for kind in kinds
    )
    # Repartition before exploding by period kind so that each row is shuffled only once.
    return (
        daily_bars.repartition("ticker")
        .select("*", F.inline(F.array(*periods)))
        .groupBy("ticker", "period_kind", "period_start")
        .agg(
            F.min_by("open_price", "trade_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "trade_date").alias("close_price"),
            F.try_sum("trading_volume").alias("trading_volume"),
            F.count("*").alias("n_days"),
        )
    )
