"""Simple and exponential moving averages of each ticker's close prices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.analytics.prices import ticker_window, cumulative_window

# Standard EWMA decay factor for daily variance: the weight of the previous day's estimate.
VARIANCE_DECAY = 0.94

# Limits the size of the day-by-ticker matrix that a task holds in memory for long histories.
_TICKERS_PER_BATCH = 48


def moving_average_crossovers(
    closes: DataFrame, short: int = 50, long: int = 200
) -> DataFrame:
    """Return the days when the short moving average rises above the long one or stops exceeding it.

    Rolling sums are differences of a cumulative decimal sum, so they are exact and O(1) per day.
    """

    def rolling_sum(days: int) -> Column:
        return F.col("total") - F.lag("total", days, 0).over(ticker_window())

    def moving_average(sum_col: str, days: int) -> Column:
        return (F.col(sum_col).cast("double") / days).alias(f"average_{days}")

    is_above = F.col("short_sum") * long > F.col("long_sum") * short
    return (
        closes.withColumns(
            {
                "total": F.sum("close_price").over(cumulative_window()),
                "day_no": F.row_number().over(ticker_window()),
            }
        )
        .withColumns({"short_sum": rolling_sum(short), "long_sum": rolling_sum(long)})
        .filter(F.col("day_no") >= long)
        .withColumn("direction", F.when(is_above, "up").otherwise("down"))
        .withColumn("previous", F.lag("direction").over(ticker_window()))
        .filter(F.col("direction") != F.col("previous"))
        .select(
            "ticker",
            "trade_date",
            "direction",
            moving_average("short_sum", short),
            moving_average("long_sum", long),
        )
    )


def exponential_smoothing(
    closes: DataFrame,
    spans: tuple[int, ...] = (12, 26),
    variance_decay: float = VARIANCE_DECAY,
) -> DataFrame:
    """Compute the EMAs of the close price (``ema_SPAN``) and the ``ewma_volatility`` of returns.

    Each value depends on the previous one, which a window function cannot express. Spark collects
    each ticker's series into one row, and pandas evaluates the recurrence in batches of tickers.
    """

    def smooth_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        trade_date, close = batch["series"].flatten().flatten()
        ticker_idx = batch["series"].value_parent_indices().to_numpy()
        day_idx = np.arange(len(ticker_idx)) - np.searchsorted(ticker_idx, ticker_idx)
        price_matrix = np.full((day_idx.max() + 1, batch.num_rows), np.nan, order="F")
        price_matrix[day_idx, ticker_idx] = close.to_numpy()
        prices = pd.DataFrame(price_matrix)
        sq_returns = prices.pct_change(fill_method=None).pow(2)
        smoothed = {
            **{
                f"ema_{span}": prices.ewm(span=span, adjust=False).mean()
                for span in spans
            },
            "ewma_volatility": sq_returns.ewm(
                alpha=1 - variance_decay, adjust=False
            ).mean()
            ** 0.5,
        }
        columns = {"ticker": batch["ticker"].take(ticker_idx), "trade_date": trade_date}
        for name, values in smoothed.items():
            columns[name] = pa.array(
                values.to_numpy()[day_idx, ticker_idx], from_pandas=True
            )
        return pa.RecordBatch.from_pydict(columns)

    def smooth_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TICKERS_PER_BATCH):
                yield smooth_batch(batch.slice(start, _TICKERS_PER_BATCH))

    daily_close = F.struct(
        "trade_date", F.col("close_price").cast("double").alias("close")
    )
    sorted_closes = F.sort_array(F.collect_list(daily_close)).alias("series")
    series = closes.repartition("ticker").groupBy("ticker").agg(sorted_closes)
    ema_fields = "".join(f"ema_{span} double, " for span in spans)
    return series.mapInArrow(
        smooth_partition,
        f"ticker string, trade_date date, {ema_fields}ewma_volatility double",
    )
