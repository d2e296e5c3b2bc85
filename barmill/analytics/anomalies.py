"""Anomaly scoring of staged bars against per-ticker baselines.

The validation rules catch invalid bars. This module flags valid but unlikely ones, such as a price
with a shifted decimal point or a volume in the wrong unit. Four features are compared with the
ticker's stored history using robust z-scores, which are insensitive to outliers in that history:

- ``price_jump``: the close relative to the last stored close before that day
- ``daily_range``: the high relative to the low
- ``day_move``: the close relative to the open
- ``volume``: the trading volume
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.times import bar_day
from barmill.hot_keys import scale_size_estimate
from barmill.operators.bar_checks import violates_any_rule
from barmill.operators.conversion import reject_reason
from barmill.workspace import materialize

REVIEW_THRESHOLD = 6.0
MIN_HISTORY_DAYS = 20

# Lower bound on each feature's scale, so that a flat price history does not cause false positives.
_MIN_SCALE = {"price_jump": 0.004, "daily_range": 0.2, "day_move": 0.004, "volume": 0.2}
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_QUARTILES = [0.25, 0.5, 0.75]
# Added to the relative range to avoid log(0) when the high equals the low.
_RANGE_FLOOR = 0.002
_TRADING_DAYS_PER_DAY = 5 / 7
# Estimated size increase when a ticker's baseline row is exploded to one row per staged day.
_CONTEXT_SIZE_FACTOR = 20


def _feature_columns() -> dict[str, Column]:
    """Return feature expressions for bars with ``trade_date`` and the ``previous`` stored close."""

    def log_ratio(numerator: str, denominator: str) -> Column:
        return F.log(
            F.try_divide(
                F.col(numerator).cast("double"), F.col(denominator).cast("double")
            )
        )

    # Volatility scales with the square root of time, so normalise a jump across a gap to one day.
    gap_days = F.datediff("trade_date", "previous.trade_date") * _TRADING_DAYS_PER_DAY
    gap_scale = F.sqrt(F.greatest(gap_days, F.lit(1.0)))
    return {
        "price_jump": log_ratio("close_price", "previous.close_price") / gap_scale,
        "daily_range": F.log(log_ratio("high_price", "low_price") + _RANGE_FLOOR),
        "day_move": log_ratio("close_price", "open_price"),
        "volume": F.log1p("trading_volume"),
    }


def _union_with_previous_close(
    daily_bars: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Union the stored bars with the ``staged`` days and add the ``previous`` stored close."""
    staged_days = candidates.select(
        "ticker", "trade_date", F.lit(True).alias("staged")
    ).distinct()
    stored_close = F.when(F.isnull("staged"), F.struct("trade_date", "close_price"))
    # Sort staged rows first so that they are not compared with the stored bar of the same day.
    preceding_window = (
        Window.partitionBy("ticker")
        .orderBy("trade_date", F.asc_nulls_last("staged"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_bars.unionByName(staged_days, allowMissingColumns=True).withColumn(
        "previous", F.last(stored_close, ignorenulls=True).over(preceding_window)
    )


def _ticker_baseline(name: str, value: Column) -> Column:
    """Aggregate a ticker's feature values into a median ``centre`` and an IQR-based ``spread``."""
    quartiles = F.percentile_approx(value, _QUARTILES)
    spread = F.greatest(
        (quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(_MIN_SCALE[name])
    )
    return F.struct(quartiles[1].alias("centre"), spread.alias("spread")).alias(name)


def _market_baseline(name: str) -> Column:
    """Aggregate ticker baselines into a market baseline that includes between-ticker variation."""
    centre_quartiles = F.percentile_approx(f"norms.{name}.centre", _QUARTILES)
    within_ticker_spread = F.percentile_approx(f"norms.{name}.spread", 0.5)
    spread = F.hypot(
        within_ticker_spread, (centre_quartiles[2] - centre_quartiles[0]) / _NORMAL_IQR
    )
    return F.struct(centre_quartiles[1].alias("centre"), spread.alias("spread")).alias(
        name
    )


def score_staged_bars(
    daily_bars: DataFrame, staged_bars: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Score each staged bar that passes validation against the clean stored daily bars.

    ``anomaly_score`` is the maximum absolute z-score and ``main_feature`` the corresponding feature.
    ``compared_with`` is ``ticker``, or ``market`` if the ticker has insufficient history.
    """
    candidates = staged_bars.filter(
        ~violates_any_rule() & reject_reason().isNull()
    ).withColumn("trade_date", bar_day())
    join_keys = ["ticker", "trade_date"]
    baselines = F.struct(
        *(_ticker_baseline(*feature) for feature in _feature_columns().items())
    )
    staged_day = F.when(F.col("staged"), F.struct("trade_date", "previous"))
    ticker_stats = materialize(
        _union_with_previous_close(daily_bars, candidates)
        .groupBy("ticker")
        .agg(
            F.when(F.count("close_price") >= MIN_HISTORY_DAYS, baselines).alias(
                "norms"
            ),
            F.collect_list(staged_day).alias("staged_days"),
        ),
        "norms",
    )
    market_baselines = ticker_stats.agg(
        F.struct(*map(_market_baseline, _MIN_SCALE))
    ).scalar()
    context = ticker_stats.select(
        "ticker",
        F.when(F.isnull("norms"), "market").otherwise("ticker").alias("compared_with"),
        F.coalesce("norms", market_baselines).alias("norms"),
        F.inline("staged_days"),
    )

    def score_feature(name: str, value: Column) -> Column:
        score = F.abs(value - F.col(f"norms.{name}.centre")) / F.col(
            f"norms.{name}.spread"
        )
        return F.when(
            score.isNotNull(), F.struct(score.alias("score"), F.lit(name).alias("name"))
        )

    score = F.coalesce("worst.score", F.lit(0.0))
    return (
        candidates.join(scale_size_estimate(context, _CONTEXT_SIZE_FACTOR), join_keys)
        .withColumn(
            "worst",
            F.greatest(*(score_feature(*item) for item in _feature_columns().items())),
        )
        .select(
            "file_key",
            "row_no",
            *join_keys,
            score.alias("anomaly_score"),
            F.col("worst.name").alias("main_feature"),
            "compared_with",
            (score > threshold).alias("needs_review"),
        )
    )
