"""The ticker universe that a job processes, as a DataFrame with a single ``ticker`` column."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def universe(
    companies_df: DataFrame, ticker_column: str = "ticker_symbol"
) -> DataFrame:
    """Return the non-null tickers from a dimension table with one row per ticker.

    The table can come from any source: files, the catalog or JDBC. Only the ticker column is read.
    """
    return companies_df.select(F.col(ticker_column).alias("ticker")).dropna()


def build_ticker_universe(spark: SparkSession, tickers: Iterable[str]) -> DataFrame:
    """Build a universe from an explicit list of tickers, removing duplicates."""
    return spark.createDataFrame(
        [(ticker,) for ticker in dict.fromkeys(tickers)], "ticker string"
    )
