"""Ticker performance relative to the sector and the overall market."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.analytics.prices import MIN_DAYS, clean_closes
from barmill.hot_keys import skew_filter_join, top_n_per_group

# Returns that are equal to this many decimal places rank as ties.
_RETURN_DECIMALS = 10


def _companies_with_market_cap(companies: DataFrame) -> DataFrame:
    """Select ``ticker``, ``sector`` and ``cap``, dropping rows where any of them is null."""
    return companies.select(
        F.col("ticker_symbol").alias("ticker"),
        "sector",
        F.col("market_cap_billions").alias("cap"),
    ).dropna()


def largest_companies_performance(
    companies: DataFrame, bars: DataFrame, as_of: date, per_sector: int = 10
) -> DataFrame:
    """Return each sector's largest companies with last close, one-year return and 52-week range."""
    top_companies = top_n_per_group(
        _companies_with_market_cap(companies),
        ["sector"],
        [F.desc("cap"), "ticker"],
        per_sector,
        "cap_rank",
    )
    trade_date = F.col("trade_date")
    close = F.col("close_price")
    in_trailing_year = trade_date > F.add_months(F.lit(as_of), -12)
    performance = (
        clean_closes(skew_filter_join(bars, top_companies, "ticker"))
        .filter(trade_date <= as_of)
        .groupBy("ticker")
        .agg(
            F.max_by(close, trade_date).alias("last_close"),
            F.max_by(close, F.when(~in_trailing_year, trade_date))
            .cast("double")
            .alias("year_ago"),
            F.max(F.when(in_trailing_year, close)).alias("year_high"),
            F.min(F.when(in_trailing_year, close)).alias("year_low"),
        )
    )
    year_return = (F.col("last_close").cast("double") / F.col("year_ago") - 1).alias(
        "year_return"
    )
    return top_companies.join(performance, "ticker", "left").select(
        "ticker",
        "sector",
        "cap_rank",
        "last_close",
        year_return,
        "year_high",
        "year_low",
    )


def sector_index(
    companies: DataFrame, returns: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute each sector's daily cap-weighted index with advancer and decliner counts."""
    constituents = _companies_with_market_cap(companies).filter(F.col("cap") > 0)
    daily_return = F.col("daily_return")
    weight = F.col("cap").cast("double")
    sector_window = Window.partitionBy("sector").orderBy("trade_date")
    return (
        returns.join(constituents, "ticker")
        .groupBy("sector", "trade_date")
        .agg(
            F.count("*").alias("n_members"),
            F.count_if(daily_return > 0).alias("advancers"),
            F.count_if(daily_return < 0).alias("decliners"),
            (F.sum(daily_return * weight) / F.sum(weight)).alias("sector_return"),
        )
        .withColumn(
            "index_level",
            F.product(F.col("sector_return") + 1).over(sector_window) * base_level,
        )
    )


def market_beta(returns: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Compute each ticker's beta and correlation against the equal-weighted market return."""
    # One row per trading day, so this is small enough to broadcast.
    market_returns = returns.groupBy("trade_date").agg(
        F.avg("daily_return").alias("market_return")
    )
    covariance = F.covar_samp("daily_return", "market_return")
    stddev_product = F.stddev_samp("daily_return") * F.stddev_samp("market_return")
    return (
        returns.join(F.broadcast(market_returns), "trade_date", "left")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_returns"),
            F.try_divide(covariance, F.var_samp("market_return")).alias("beta"),
            F.try_divide(covariance, stddev_product).alias("correlation"),
        )
        .filter(F.col("n_returns") >= min_days)
    )


def top_movers(returns: DataFrame, per_side: int = 10) -> DataFrame:
    """Return the top gainers and losers for each day, breaking ties by ticker."""
    daily_return = F.col("daily_return")
    magnitude = F.abs(F.rint(daily_return * 10.0**_RETURN_DECIMALS))
    movers = returns.filter(daily_return != 0).withColumns(
        {
            "side": F.when(daily_return > 0, "gainer").otherwise("loser"),
            "size": magnitude,
        }
    )
    return top_n_per_group(
        movers,
        ["trade_date", "side"],
        [F.desc("size"), "ticker"],
        per_side,
        "mover_rank",
    ).select("trade_date", "side", "mover_rank", "ticker", "daily_return")
