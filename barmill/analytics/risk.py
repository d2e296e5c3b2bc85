"""Historical risk: volatility, drawdowns and value at risk."""

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.analytics.prices import MIN_DAYS, ticker_window, cumulative_window
from barmill.functions.numbers import price_ticks
from barmill.hot_keys import scale_size_estimate

TRADING_DAYS_PER_YEAR = 252

# The tail is the worst 1 in 20 days, which corresponds to 95% value at risk.
_TAIL_DIVISOR = 20
# Number of date-based salt buckets, to reduce join skew from tickers that appear in many lists.
_DAY_BUCKETS = 64


def _with_volatility(returns: DataFrame, width: int) -> DataFrame:
    """Add a ``volatility_{width}`` column to returns that have a 0-based ``position``.

    A sliding frame would sum ``width`` values per row. Instead, each window sum is built from
    blocks of about ``sqrt(width)`` rows plus the remaining individual days. All steps use the same
    ordering, so each task sorts only once. Unlike a difference of cumulative sums, this never uses
    values from outside the window, so an extreme outlier cannot degrade the precision of later
    windows.
    """
    powers = {"sum": F.col("daily_return"), "squares": F.pow("daily_return", 2)}
    block_size = isqrt(width)
    covered_rows = width - width % block_size
    block_window = ticker_window().rowsBetween(1 - block_size, Window.currentRow)

    def rolling_sum(name: str) -> Column:
        block_sums = [
            F.lag(f"stretch_{name}", offset)
            for offset in range(block_size, covered_rows, block_size)
        ]
        remainder = [
            F.lag(f"day_{name}", offset) for offset in range(covered_rows, width)
        ]
        return sum(
            (term.over(ticker_window()) for term in block_sums + remainder),
            F.col(f"stretch_{name}"),
        )

    variance = (rolling_sum("squares") - F.pow(rolling_sum("sum"), 2) / width) / (
        width - 1
    )
    volatility = F.sqrt(F.greatest(variance, F.lit(0.0)) * TRADING_DAYS_PER_YEAR)
    return (
        returns.withColumns(
            {f"day_{name}": F.zeroifnull(x) for name, x in powers.items()}
        )
        .withColumns(
            {
                f"stretch_{name}": F.sum(f"day_{name}").over(block_window)
                for name in powers
            }
        )
        .select(
            *returns.columns,
            F.when(F.col("position") >= width - 1, volatility).alias(
                f"volatility_{width}"
            ),
        )
    )


def rolling_volatility(
    returns: DataFrame, widths: tuple[int, ...] = (21, 252)
) -> DataFrame:
    """Compute each ticker's annualised rolling volatility, which is null until the window is full."""
    series = returns.withColumn("position", F.row_number().over(ticker_window()) - 1)
    for width in widths:
        series = _with_volatility(series, width)
    return series.drop("daily_return", "position")


def max_drawdown(closes: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates.

    Each close that reaches the running maximum starts a new drawdown episode. The peak date is the
    start of the worst episode, and the recovery date is the start of the next one.
    """
    close, peak = F.col("close_price"), F.col("peak")
    # Divide integer ticks so that equal ratios produce identical doubles and ties are exact.
    ticks = price_ticks(close)
    peak_ticks = price_ticks(peak)
    episodes = (
        closes.withColumn("peak", F.max(close).over(cumulative_window()))
        .withColumn(
            "peak_date",
            F.max(F.when(close == peak, F.col("trade_date"))).over(cumulative_window()),
        )
        .groupBy("ticker", "peak_date")
        .agg(
            F.min(
                F.struct((ticks / peak_ticks).alias("remaining"), "trade_date")
            ).alias("trough")
        )
    )
    recovery_date = F.lead("peak_date").over(
        Window.partitionBy("ticker").orderBy("peak_date")
    )
    episode = F.struct("remaining", "trade_date", "peak_date", "recovery_date")
    worst_episodes = (
        episodes.select(
            "ticker", "trough.*", "peak_date", recovery_date.alias("recovery_date")
        )
        .groupBy("ticker")
        .agg(F.min(episode).alias("worst"))
        .select("ticker", "worst.*")
        .withColumnRenamed("trade_date", "trough_date")
    )
    has_drawdown = F.col("remaining") < 1
    date_cols = "peak_date", "trough_date", "recovery_date"
    return worst_episodes.select(
        "ticker",
        (1 - F.col("remaining")).alias("max_drawdown"),
        *(F.when(has_drawdown, F.col(name)).alias(name) for name in date_cols),
    )


def value_at_risk(
    lists: DataFrame, returns: DataFrame, min_days: int = MIN_DAYS
) -> DataFrame:
    """Compute one-day 95% value at risk and expected shortfall for each equal-weighted list."""
    holdings = (
        lists.select("list_name", "ticker")
        .distinct()
        .withColumn(
            "day_slice", F.explode(F.sequence(F.lit(0), F.lit(_DAY_BUCKETS - 1)))
        )
    )
    daily_losses = (
        returns.withColumn(
            "day_slice", F.pmod(F.unix_date("trade_date"), F.lit(_DAY_BUCKETS))
        )
        .join(scale_size_estimate(holdings, _DAY_BUCKETS), ["ticker", "day_slice"])
        .groupBy("list_name", "trade_date")
        .agg((0 - F.avg("daily_return")).alias("loss"))
    )
    list_window = Window.partitionBy("list_name")
    return (
        daily_losses.withColumn(
            "place", F.row_number().over(list_window.orderBy(F.desc("loss")))
        )
        .withColumn("n_days", F.count("*").over(list_window))
        .filter(F.col("n_days") >= min_days)
        .filter(F.col("place") <= F.ceil(F.col("n_days") / _TAIL_DIVISOR))
        .groupBy("list_name", "n_days")
        .agg(
            F.min("loss").alias("var_95"),
            F.greatest(F.avg("loss"), F.min("loss")).alias("shortfall_95"),
        )
    )
