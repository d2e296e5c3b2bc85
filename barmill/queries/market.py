"""Price, risk and market analysis over the stored bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmill.analytics import (
    comovement,
    factor,
    forecast,
    market,
    momentum,
    peers,
    prices,
    profiles,
    risk,
    trend,
)
from barmill.analytics.vectors import build_return_vectors
from barmill.operators.coverage import build_price_panel
from barmill.queries.defaults import FIRST_TEST_MONTH, LAST_FULL_MONTH, LAST_TRADING_DAY
from barmill.sources.datasets import read_table, read_tables
from barmill.sources.universe import universe
from barmill.workspace import new_scratch_path


def _read_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.clean_bars(read_table(spark, data_dir, "daily_bars"))


def _read_clean_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.clean_closes(read_table(spark, data_dir, "daily_bars"))


def _read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.returns_of(read_table(spark, data_dir, "daily_bars"))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple, log and cumulative returns per ticker and day."""
    return prices.with_returns(_read_clean_closes(spark, data_dir))


def calendar_price_panel(
    spark: SparkSession, data_dir: str, last_day: date = LAST_TRADING_DAY
) -> DataFrame:
    """Build a panel of forward-filled closes and their staleness per ticker and trading day."""
    companies, calendar = read_tables(spark, data_dir, "companies", "trading_days")
    closes = _read_clean_closes(spark, data_dir).join(universe(companies), "ticker")
    return build_price_panel(closes, calendar, last_day)


def momentum_backtest(
    spark: SparkSession, data_dir: str, last_month: date = LAST_FULL_MONTH
) -> DataFrame:
    """Backtest quintile portfolios rebalanced monthly by trailing one-year return."""
    return momentum.momentum_backtest(_read_clean_closes(spark, data_dir), last_month)


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly, monthly and yearly bars."""
    return prices.resample(_read_clean_bars(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates when a ticker's 50-day moving average close crosses its 200-day average."""
    return trend.moving_average_crossovers(_read_clean_closes(spark, data_dir))


def exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially smoothed prices and volatility over each ticker's full history."""
    return trend.exponential_smoothing(_read_clean_closes(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling one-month and one-year volatility per ticker and day."""
    return risk.rolling_volatility(_read_returns(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery date."""
    return risk.max_drawdown(_read_clean_closes(spark, data_dir))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day value at risk and expected shortfall for each desk's ticker list."""
    ticker_lists = read_table(spark, data_dir, "ticker_lists")
    return risk.value_at_risk(ticker_lists, _read_returns(spark, data_dir))


def largest_companies_performance(
    spark: SparkSession, data_dir: str, as_of: date = LAST_TRADING_DAY
) -> DataFrame:
    """Return the one-year share performance of the ten largest companies in each sector."""
    companies, bars = read_tables(spark, data_dir, "companies", "daily_bars")
    return market.largest_companies_performance(companies, bars, as_of)


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily market-cap-weighted index for each sector."""
    return market.sector_index(
        read_table(spark, data_dir, "companies"), _read_returns(spark, data_dir)
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta against the overall market."""
    return market.market_beta(_read_returns(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each trading day."""
    return market.top_movers(_read_returns(spark, data_dir))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's loading on the factor that explains the most variance in returns."""
    return factor.market_factor_loadings(
        build_return_vectors(_read_returns(spark, data_dir))
    )


def similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five nearest neighbours by daily returns."""
    return peers.find_similar_tickers(
        build_return_vectors(_read_returns(spark, data_dir))
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of companies in the same sector with highly similar returns."""
    companies = read_table(spark, data_dir, "companies")
    return comovement.find_comovement_groups(
        companies, build_return_vectors(_read_returns(spark, data_dir))
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, first_test_month: date = FIRST_TEST_MONTH
) -> DataFrame:
    """Forecast volatility for held-out months, alongside the prior-month baseline and actuals."""
    reports_dir = new_scratch_path(spark, "reports")
    return forecast.backtest(
        _read_returns(spark, data_dir), first_test_month, reports_dir
    ).forecasts


def risk_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into five risk profiles by daily range, trading volume and price level."""
    return profiles.risk_profiles(_read_clean_bars(spark, data_dir))
