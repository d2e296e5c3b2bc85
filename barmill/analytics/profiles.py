"""Clustering of tickers into risk profiles by daily range, trading volume and price level."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from barmill.analytics.prices import MIN_DAYS
from barmill.workspace import materialize

FEATURES = ("range_ratio", "log_volume", "log_price")

# A standard deviation this small is floating-point noise, so the feature is treated as constant.
_ZERO_VARIANCE_TOLERANCE = 1e-12
_MAX_KMEANS_RUNS = 5


def profile_features(daily_bars: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Compute clustering features for each ticker with at least ``min_days`` clean daily bars."""
    close = F.col("close_price").cast("double")
    daily_range = (F.col("high_price") - F.col("low_price")).cast("double")
    return (
        daily_bars.groupBy("ticker")
        .agg(
            F.count("*").alias("n_days"),
            F.avg(daily_range / close).alias("range_ratio"),
            F.log1p(F.avg(F.greatest("trading_volume", F.lit(0)))).alias("log_volume"),
            F.log(F.avg(close)).alias("log_price"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("n_days")
    )


def risk_profiles(
    daily_bars: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each ticker's features and its ``cluster_id`` from k-means on standardised features."""
    feature_stats = Observation()
    stat_exprs = (
        F.array(F.avg(name), F.stddev_pop(name)).alias(name) for name in FEATURES
    )
    observed = profile_features(daily_bars).observe(
        feature_stats, F.count("*").alias("tickers"), *stat_exprs
    )
    features = materialize(observed, "profile-features")
    if feature_stats.get["tickers"] < 2:
        return features.withColumn("cluster_id", F.lit(0))

    def standardise(name: str) -> Column:
        mean, stddev = feature_stats.get[name]
        return (
            (F.col(name) - mean) / stddev
            if stddev > _ZERO_VARIANCE_TOLERANCE
            else F.lit(0.0)
        )

    scaled_features = features.withColumn(
        "features", array_to_vector(F.array(*map(standardise, FEATURES)))
    )
    kmeans = KMeans(k=num_clusters, maxIter=100, tol=0.01, predictionCol="cluster_id")
    # Poor initialisation can leave a cluster empty, so retry with a different seed.
    for attempt in range(_MAX_KMEANS_RUNS):
        model = kmeans.setSeed(seed + attempt).fit(scaled_features)
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            break
    return model.transform(scaled_features).drop("features")
