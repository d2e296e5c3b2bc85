"""Cross-sectional momentum backtest with monthly rebalanced quintile portfolios."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.times import month_key
from barmill.hot_keys import number_rows
from barmill.workspace import materialize

# Momentum ratios that are equal to this many decimal places rank as ties.
_MOMENTUM_DECIMALS = 10


def _monthly_holdings(closes: DataFrame, last_month: date) -> DataFrame:
    """Compute each ticker's start-of-month ``momentum`` and its forward return, ``earned``."""
    month_window = Window.partitionBy("ticker").orderBy(
        F.year("bought") * 12 + F.month("bought")
    )

    def close_at(month_offset: int) -> Column:
        return F.max("close").over(
            month_window.rangeBetween(month_offset, month_offset)
        )

    return (
        closes.groupBy("ticker", F.trunc("trade_date", "month").alias("bought"))
        .agg(F.max_by("close_price", "trade_date").cast("double").alias("close"))
        .select(
            "ticker",
            F.add_months("bought", 1).alias("month"),
            F.round(close_at(-1) / close_at(-12), _MOMENTUM_DECIMALS).alias("momentum"),
            F.coalesce(close_at(1) / F.col("close") - 1, F.lit(0.0)).alias("earned"),
        )
        .filter(F.isnotnull("momentum") & (F.col("month") <= last_month))
    )


def momentum_backtest(closes: DataFrame, last_month: date) -> DataFrame:
    """Compute monthly return and cumulative growth per quintile, from past losers to past winners.

    Momentum is the return over the preceding year, excluding the most recent month. The ranking is
    distributed, so no single task has to process all of a month's tickers.
    """
    holdings = materialize(_monthly_holdings(closes, last_month), "holdings")
    ranked = number_rows(holdings, ["momentum", "ticker"], within=["month"])
    quintile = (F.floor(5 * F.col("position") / F.col("group_size")) + 1).cast("int")
    quintile_window = Window.partitionBy("quintile").orderBy("month_key")
    return (
        ranked.groupBy(
            month_key(F.col("month")).alias("month_key"), quintile.alias("quintile")
        )
        .agg(F.count("*").alias("n_tickers"), F.avg("earned").alias("mean_return"))
        .withColumn("growth", F.product(1 + F.col("mean_return")).over(quintile_window))
    )
