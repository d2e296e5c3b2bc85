"""One-month-ahead volatility forecasts per ticker."""

from dataclasses import astuple, dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.times import month_key
from barmill.sources.filesystem import write_json
from barmill.workspace import new_run_folder, save

MIN_RETURNS_PER_MONTH = 10

_LONG_RUN_MONTHS = 12
# Avoids log(0), since a constant price has zero volatility.
_LOG_EPSILON = 1e-4
# L2 regularisation strength towards the default weights, relative to the sum of squared errors.
_PRIOR_STRENGTH = 1.0
# Floating-point sums depend on aggregation order, so round the weights to keep runs reproducible.
_WEIGHT_DECIMALS = 6


def _log_volatility(name: str) -> Column:
    return F.log(F.col(name) + _LOG_EPSILON).alias(name)


@dataclass(frozen=True)
class VolatilityModel:
    """Linear model of log volatility based on last month's value and the ticker's typical level.

    Volatility is persistent but mean-reverting, so using last month alone overshoots. The typical
    level is a median, which is robust to a month with an unadjusted split. The default weights are
    the prior used in training.
    """

    intercept: float = 0.0
    baseline_weight: float = 0.5
    typical_weight: float = 0.5

    def predict(self) -> Column:
        """Return the forecast expression for rows from :func:`build_monthly_examples`."""
        weighted_sum = (
            _log_volatility("baseline") * self.baseline_weight
            + _log_volatility("typical") * self.typical_weight
        )
        return F.greatest(
            F.exp(weighted_sum + self.intercept) - _LOG_EPSILON, F.lit(0.0)
        )


@dataclass(frozen=True)
class BacktestResult:
    """Forecasts for the held-out months, the fitted model and the mean absolute errors."""

    forecasts: DataFrame
    model: VolatilityModel
    forecast_error: float | None
    baseline_error: float | None


def build_monthly_examples(returns: DataFrame) -> DataFrame:
    """Compute monthly ``actual`` volatility with lagged ``baseline`` and ``typical`` features."""
    month_window = Window.partitionBy("ticker").orderBy("month")
    lookback_window = month_window.rowsBetween(-_LONG_RUN_MONTHS, -1)
    return (
        returns.groupBy("ticker", F.trunc("trade_date", "month").alias("month"))
        .agg(
            F.stddev_samp("daily_return").alias("actual"),
            F.count("*").alias("n_returns"),
        )
        .filter(F.col("n_returns") >= MIN_RETURNS_PER_MONTH)
        .withColumns(
            {
                "previous_month": F.lag("month").over(month_window),
                "baseline": F.lag("actual").over(month_window),
                "typical": F.percentile("actual", 0.5).over(lookback_window),
            }
        )
        .filter(F.col("previous_month") == F.add_months("month", -1))
        .select("ticker", "month", "actual", "baseline", "typical")
    )


def train(examples: DataFrame) -> VolatilityModel:
    """Fit one model across all tickers by ridge regression, shrinking towards the default weights.

    The normal equations are aggregated in Spark, so only twelve sums are collected to the driver.
    """
    features = [F.lit(1.0), _log_volatility("baseline"), _log_volatility("typical")]
    products = (
        F.sum(left * right)
        for left in features
        for right in [*features, _log_volatility("actual")]
    )
    sums = np.array(
        [total or 0.0 for total in examples.agg(*products).first()]
    ).reshape(3, 4)
    penalty = _PRIOR_STRENGTH * np.eye(3)
    weights = np.linalg.solve(
        sums[:, :3] + penalty, sums[:, 3] + penalty @ astuple(VolatilityModel())
    )
    return VolatilityModel(
        *(round(float(weight), _WEIGHT_DECIMALS) for weight in weights)
    )


def backtest(
    returns: DataFrame, first_test_month: date, reports_dir: str
) -> BacktestResult:
    """Train on months before ``first_test_month``, forecast the rest and write an error report."""
    run_dir = new_run_folder(returns.sparkSession, reports_dir, "volatility-forecast")
    examples = save(build_monthly_examples(returns), f"{run_dir}/examples")
    is_held_out = F.col("month") >= first_test_month.replace(day=1)
    model = train(examples.filter(~is_held_out))
    forecasts = examples.filter(is_held_out).select(
        "ticker",
        month_key(F.col("month")).alias("month_key"),
        "actual",
        "baseline",
        model.predict().alias("predicted"),
    )
    errors = forecasts.agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
    ).first()
    write_json(f"{run_dir}/report.json", {"model": vars(model), **errors.asDict()})
    return BacktestResult(forecasts, model, *errors)
