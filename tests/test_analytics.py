"""Test approximate statistics, similarity search and models against brute force or held-out data."""

import bisect
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barmill.analytics import (
    anomalies,
    comovement,
    factor,
    forecast,
    peers,
    prices,
    profiles,
    risk,
)
from barmill.analytics.components import connected_components
from barmill.analytics.vectors import ReturnVectors, build_return_vectors
from barmill.operators.profiling import approx_table_stats
from barmill.queries import market, quality, table
from barmill.queries.sql import prepend_shared_views
from barmill.schemas import BAR_COLUMNS, PRICE_COLUMNS, VALUE_COLUMNS
from barmill.sources.datasets import read_table
from tests.builders import (
    get_physical_plan,
    make_df,
    collect_sorted_rows,
    settings,
    make_stored_bar,
)
from tests.comparison import run_sql


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_query(data_dir, sql):
    return run_sql(data_dir, prepend_shared_views(sql)).to_pandas()


def compute_expected_unit_vectors(data_dir):
    """Return the L2-normalized return vector and the number of returns for each ticker."""
    pivoted = run_query(data_dir, "FROM day_returns").pivot(
        index="ticker", columns="trade_date", values="daily_return"
    )
    pivoted = pivoted[(pivoted.count(axis=1) >= 60) & (pivoted.abs().max(axis=1) > 0)]
    filled = pivoted.fillna(0)
    return filled.div(np.linalg.norm(filled, axis=1), axis=0), pivoted.count(axis=1)


def load_return_vectors(spark, data_dir):
    return build_return_vectors(
        prices.returns_of(read_table(spark, data_dir, "daily_bars"))
    )


def make_returns_df(spark, series):
    rows = [
        (ticker, date(2024, 1, 1) + timedelta(days=n), float(value))
        for ticker, values in series.items()
        for n, value in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, "ticker string, trade_date date, daily_return double"
    )


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def compute_expected_groups(vectors, sectors):
    vectors = vectors[vectors.index.isin(list(sectors))]
    tickers = vectors.index
    similar_indices = np.argwhere((vectors @ vectors.T).to_numpy() >= 0.8)
    pairs = [(tickers[a], tickers[b]) for a, b in similar_indices]
    edges = [
        (a, b) for a, b in pairs if sectors[a] is not None and sectors[a] == sectors[b]
    ]
    labels = find_connected_components(tickers, edges)
    return sorted(
        (ticker, label, list(labels.values()).count(label))
        for ticker, label in labels.items()
    )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, data_dir
):
    expected = (
        run_query(data_dir, "FROM exact_period_counts")
        .set_index("period_key")
        .sort_index()
    )
    result_df = table.approx_table_stats(spark, data_dir)
    actual = result_df.toPandas().set_index("period_key").sort_index()
    assert actual.n_rows.to_dict() == expected.n_rows.to_dict()
    assert ((actual - expected).abs() <= (0.05 * expected).clip(lower=2)).all(axis=None)
    bars = read_table(spark, data_dir, "daily_bars")
    doubled_df = approx_table_stats(bars.union(bars).repartition(5))
    assert collect_sorted_rows(doubled_df) == collect_sorted_rows(
        result_df.withColumn("n_rows", F.col("n_rows") * 2)
    )


def test_approx_volume_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = run_query(data_dir, "FROM sector_month_volumes")
    volumes = {(sector, month): list(values) for sector, month, values in groups.values}
    actual = table.approx_sector_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_rows for row in actual} == {
        key: len(v) for key, v in volumes.items()
    }
    for sector, month, n_rows, *estimates in actual:
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.99), estimates):
            min_rank = bisect.bisect_left(volumes[sector, month], estimate) + 1
            max_rank = bisect.bisect_right(volumes[sector, month], estimate)
            tolerance = 0.005 * n_rows + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n_rows <= max_rank + tolerance
            )


def test_market_factor_matches_first_singular_vector(spark, data_dir):
    vectors, counts = compute_expected_unit_vectors(data_dir)
    loadings = vectors @ np.linalg.svd(vectors, full_matrices=False).Vh[0]
    loadings *= np.sign(loadings.sum())
    actual = factor.market_factor_loadings(load_return_vectors(spark, data_dir))
    actual = actual.toPandas().set_index("ticker")
    assert actual.n_returns.to_dict() == counts.to_dict()
    assert actual.loading.to_dict() == pytest.approx(loadings.to_dict(), abs=1e-8)
    assert np.allclose(actual.explained_share, (loadings**2).mean())


def test_market_factor_converges_on_long_history_without_dominant_factor(spark):
    returns = np.random.default_rng(0).normal(size=(40, 2600))
    unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    vectors = build_return_vectors(
        make_returns_df(spark, {f"T{n}": row for n, row in enumerate(returns)})
    )
    explained_share = factor.market_factor_loadings(vectors).first().explained_share
    assert explained_share == pytest.approx(
        np.linalg.svd(unit_vectors, compute_uv=False)[0] ** 2 / 40
    )


@pytest.mark.parametrize(
    ("block_size", "shortfall"), [(1024, 1e-12), (128, 0.01), (16, 0.03)]
)
def test_peer_similarity_is_close_to_exact_nearest_neighbors(
    spark, data_dir, block_size, shortfall
):
    vectors, _ = compute_expected_unit_vectors(data_dir)
    cosines = vectors @ vectors.T
    top_cosines = -np.sort(-(cosines.to_numpy() - 3 * np.eye(len(cosines))), axis=1)[
        :, :5
    ]
    actual = peers.find_similar_tickers(
        load_return_vectors(spark, data_dir), block_size=block_size
    ).toPandas()
    assert set(actual.ticker) == set(vectors.index)
    for ticker, group in actual.sort_values("peer_rank").groupby("ticker"):
        assert (
            list(group.peer_rank) == [1, 2, 3, 4, 5] and len({ticker, *group.peer}) == 6
        )
        assert np.allclose(
            group.similarity, cosines.loc[ticker, group.peer], rtol=0, atol=1e-12
        )
        assert group.similarity.is_monotonic_decreasing
    assert top_cosines.mean() - actual.similarity.mean() <= shortfall


@pytest.mark.parametrize("block_size", [1024, 8])
def test_similarity_ties_are_broken_by_ticker_name(spark, block_size):
    rng = np.random.default_rng(0)
    shared_returns = rng.normal(size=60)
    series = {f"TWIN{n:02d}": shared_returns for n in range(30)} | {
        n: rng.normal(size=60) for n in "XYZ"
    }
    vectors = build_return_vectors(make_returns_df(spark, series))
    result_df = peers.find_similar_tickers(vectors, block_size=block_size)
    ranked = result_df.filter("ticker LIKE 'TWIN%'").orderBy("peer_rank").toPandas()
    assert (ranked.similarity == 1).all() and len(ranked) == 150
    peers_by_ticker = ranked.groupby("ticker").peer.agg(list)
    assert all(peer_names == sorted(peer_names) for peer_names in peers_by_ticker)
    if block_size > len(series):
        assert [
            peer[-1] for peer in peers_by_ticker.TWIN02 + peers_by_ticker.TWIN29
        ] == list("01345" + "01234")


def test_small_universe_returns_all_eligible_peers(spark):
    series = {"A": [1, 2] * 30, "B": [-1, -2] * 30, "FLAT": [0] * 60, "SHORT": [1] * 59}
    result_df = peers.find_similar_tickers(
        build_return_vectors(make_returns_df(spark, series))
    )
    assert collect_sorted_rows(result_df) == [("A", 1, "B", -1.0), ("B", 1, "A", -1.0)]


def make_vectors_and_cosines(spark, returns):
    """Return vectors named by row index and their cosine matrix, with the diagonal masked out."""
    days = list(range(returns.shape[1]))
    rows = [(f"{n:05d}", days, row) for n, row in enumerate(returns.tolist())]
    vectors_df = spark.createDataFrame(
        rows, "ticker string, days array<int>, moves array<double>"
    )
    unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    return ReturnVectors(
        vectors_df, len(rows)
    ), unit_vectors @ unit_vectors.T - 3 * np.eye(len(rows))


def assert_peer_quality(actual, cosines):
    ticker_idx = actual.ticker.astype(int).to_numpy()
    peer_idx = actual.peer.astype(int).to_numpy()
    top_cosines = np.sort(cosines, axis=1)[:, -5:]
    assert len(actual) == len(set(zip(ticker_idx, peer_idx))) == top_cosines.size
    assert np.allclose(
        actual.similarity, cosines[ticker_idx, peer_idx], rtol=0, atol=1e-12
    )
    assert (cosines[ticker_idx, peer_idx] >= top_cosines[ticker_idx, 0]).mean() >= 0.9
    assert top_cosines.mean() - actual.similarity.mean() <= 0.01


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def test_peer_search_shuffle_size_is_bounded(spark):
    rng = np.random.default_rng(0)
    returns = rng.normal(size=(12, 200))[np.arange(2000) % 12] + rng.normal(
        size=(2000, 200)
    )
    vectors, cosines = make_vectors_and_cosines(spark, returns)
    bytes_before = get_shuffle_write_bytes(spark)
    actual = peers.find_similar_tickers(vectors).toPandas()
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 6 * returns.nbytes
    assert_peer_quality(actual, cosines)


def test_peer_search_has_high_recall_on_unclustered_data(spark):
    vectors, cosines = make_vectors_and_cosines(
        spark, np.random.default_rng(0).normal(size=(1500, 60))
    )
    assert_peer_quality(
        peers.find_similar_tickers(vectors, block_size=16).toPandas(), cosines
    )


def test_oversized_cell_is_split_into_tiles_without_losing_peers(spark, monkeypatch):
    vectors, cosines = make_vectors_and_cosines(
        spark, np.random.default_rng(0).normal(size=(90, 60))
    )
    monkeypatch.setattr(peers, "_TILE_VALUES", 20 * 60)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = collect_sorted_rows(peers.find_similar_tickers(vectors))
    assert [int(peer) for _, _, peer, _ in actual] == list(
        np.argsort(-cosines)[:, :5].ravel()
    )


def test_peer_search_excludes_null_tickers(spark):
    series = {"A": [1, 2] * 30, "B": [-1, -2] * 30, None: [1, 2] * 30}
    result_df = peers.find_similar_tickers(
        build_return_vectors(make_returns_df(spark, series))
    )
    assert collect_sorted_rows(result_df) == [("A", 1, "B", -1.0), ("B", 1, "A", -1.0)]


@pytest.mark.parametrize("block_size", [comovement.BLOCK_SIZE, 5])
def test_comovement_groups_match_brute_force(spark, data_dir, block_size):
    sectors = dict(
        run_query(data_dir, "SELECT ticker_symbol, sector FROM companies").values
    )
    companies = read_table(spark, data_dir, "companies")
    result_df = comovement.find_comovement_groups(
        companies, load_return_vectors(spark, data_dir), 0.8, block_size
    )
    assert collect_sorted_rows(result_df) == compute_expected_groups(
        compute_expected_unit_vectors(data_dir)[0], sectors
    )


def test_comovement_groups_are_transitive_across_tiles(spark):
    # Adjacent tickers overlap on 9 of 11 days (cosine 0.82); tickers two apart reach only 0.64.
    tickers = [f"T{n:02d}" for n in Random(0).sample(range(60), 60)]
    series = {
        ticker: np.roll([1] * 11 + [0] * 130, 2 * i) for i, ticker in enumerate(tickers)
    }
    series |= {f"TWIN{n}": series[tickers[9]] for n in range(30)}
    sectors = {
        ticker: "Media" if ticker == tickers[40] else "Fuel" for ticker in series
    }
    company_rows = [
        {"ticker_symbol": ticker, "sector": sector}
        for ticker, sector in sectors.items()
    ]
    vectors = build_return_vectors(make_returns_df(spark, series))
    result_df = comovement.find_comovement_groups(
        make_df(spark, "companies", company_rows), vectors, 0.8, 8
    )
    expected = compute_expected_groups(pd.DataFrame(series).T / np.sqrt(11), sectors)
    assert collect_sorted_rows(result_df) == expected
    assert {size for *_, size in expected} == {70, 1, 19}


def test_comovement_is_exact_for_near_threshold_pairs_and_dense_clusters(spark):
    rng = np.random.default_rng(0)
    base, first_axis, second_axis, centroid = np.linalg.qr(rng.normal(size=(60, 4))).Q.T
    series = {f"CROWD{n}": centroid + rng.normal(size=60) / 100 for n in range(40)} | {
        "BASE": base
    }
    for ticker, cosine, orthogonal in [
        ("IN", 0.8 + 1e-9, first_axis),
        ("OUT", 0.8 - 1e-9, second_axis),
    ]:
        series[ticker] = cosine * base + np.sqrt(1 - cosine**2) * orthogonal
    companies = make_df(
        spark, "companies", [{"ticker_symbol": n, "sector": "Fuel"} for n in series]
    )
    vectors = build_return_vectors(make_returns_df(spark, series))
    result_df = comovement.find_comovement_groups(companies, vectors, block_size=8)
    assert collect_sorted_rows(result_df.drop("ticker").distinct()) == [
        ("BASE", 2),
        ("CROWD0", 40),
        ("OUT", 1),
    ]


def test_connected_components_match_brute_force_on_random_graph(spark):
    rng = Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(5, 5)]
    labels = find_connected_components(range(300), edges)
    result_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert collect_sorted_rows(result_df) == [
        (node, label) for node, label in labels.items() if node != label
    ]


def test_extreme_outlier_does_not_affect_later_volatility_windows(spark):
    returns = [0.01, 1e12, 0.01, -0.02, 0.03, 0.0, 0.0, 0.0]
    result_df = risk.rolling_volatility(
        make_returns_df(spark, {"A": returns}), widths=(3,)
    )
    expected = [np.std(returns[n - 2 : n + 1], ddof=1) * 252**0.5 for n in range(2, 8)]
    assert [row[-1] for row in collect_sorted_rows(result_df)] == [
        None,
        None,
        *map(pytest.approx, expected),
    ]


def test_rolling_volatility_uses_single_sort_for_all_window_sizes(spark):
    window_sizes = 2, 9, 21, 252
    series = dict(zip("AB", np.random.default_rng(0).normal(size=(2, 300))))
    result_df = risk.rolling_volatility(make_returns_df(spark, series), window_sizes)
    actual = pd.DataFrame(collect_sorted_rows(result_df), columns=result_df.columns)
    assert get_physical_plan(result_df).count("Sort [") == 1
    for window_size in window_sizes:
        expected = (
            pd.DataFrame(series).rolling(window_size).std().T.to_numpy().ravel()
            * 252**0.5
        )
        assert np.allclose(
            actual[f"volatility_{window_size}"], expected, rtol=1e-9, equal_nan=True
        )


def test_forecasts_beat_previous_month_baseline_on_held_out_months(spark, large_dir):
    expected = run_query(large_dir, "FROM held_out_volatility ORDER BY ALL")
    result = (
        market.volatility_forecast(spark, large_dir)
        .orderBy("ticker", "month_key")
        .toPandas()
    )
    pd.testing.assert_frame_equal(result.drop(columns="predicted"), expected)
    assert np.isfinite(result.predicted).all() and (result.predicted >= 0).all()
    mae = result[["predicted", "baseline"]].sub(result.actual, axis=0).abs().mean()
    assert mae.predicted < mae.baseline


def test_forecasts_have_no_lookahead_bias(spark, sample_dir, tmp_path):
    cutoff_date = date(2025, 3, 1)
    returns = prices.returns_of(read_table(spark, sample_dir, "daily_bars"))
    shock_factor = F.when(F.col("trade_date") >= cutoff_date, 5.0).otherwise(1.0)
    shocked_returns = returns.withColumn(
        "daily_return", F.col("daily_return") * shock_factor
    )
    base_run, shocked_run = (
        forecast.backtest(df, cutoff_date, tmp_path)
        for df in (returns, shocked_returns)
    )
    in_march = F.col("month_key") == "2025-03"
    predictions = [
        collect_sorted_rows(run.forecasts.filter(in_march), "predicted")
        for run in (base_run, shocked_run)
    ]
    assert base_run.model == shocked_run.model != forecast.VolatilityModel()
    assert np.allclose(*predictions, rtol=1e-12)
    assert len(list(tmp_path.glob("*/report.json"))) == 2


def test_small_training_set_moves_model_away_from_prior(spark):
    training_df = spark.createDataFrame(
        [(0.04, 0.02, 0.02)] * 3, ["actual", "baseline", "typical"]
    )
    assert forecast.train(training_df.limit(0)) == forecast.VolatilityModel()
    predicted = training_df.select(forecast.train(training_df).predict()).first()[0]
    assert 0.039 < predicted < 0.04


def test_forecasts_are_zero_for_constant_prices(spark, tmp_path):
    returns = make_returns_df(spark, {ticker: [0] * 480 for ticker in "ABCD"})
    forecasts = forecast.backtest(
        returns, date(2025, 3, 1), tmp_path
    ).forecasts.collect()
    assert [row.predicted for row in forecasts] == pytest.approx([0] * 8, abs=1e-9)


@pytest.mark.parametrize("dataset", ["sample_dir", "large_dir"])
def test_risk_profiles_are_compact_clusters(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = run_query(data_dir, "FROM risk_features ORDER BY ticker")
    actual = market.risk_profile_clusters(spark, data_dir).orderBy("ticker").toPandas()
    pd.testing.assert_frame_equal(actual.drop(columns="cluster_id"), expected)
    points = expected.drop(columns="ticker").apply(lambda x: (x - x.mean()) / x.std())
    centroids = points.groupby(actual.cluster_id).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == actual.cluster_id).mean() >= 0.95
    assert (
        distances[actual.index, actual.cluster_id].sum()
        <= 0.6 * (points**2).to_numpy().sum()
    )


def test_identical_tickers_share_one_risk_profile(spark):
    days = [str(date(2024, 1, 1) + timedelta(days=n)) for n in range(60)]
    bars = make_df(
        spark,
        "daily_bars",
        [
            make_stored_bar(ticker, trade_date)
            for ticker in "ABC"
            for trade_date in days
        ],
    )
    assert (
        collect_sorted_rows(
            profiles.risk_profiles(prices.clean_bars(bars)), "cluster_id"
        )
        == [(0,)] * 3
    )


def test_injected_anomalies_in_held_out_bars_are_flagged(spark, sample_dir):
    bars = prices.clean_bars(read_table(spark, sample_dir, "daily_bars"))
    is_held_out = (F.weekday("trade_date") == 2) & (F.year("trade_date") == 2025)
    timestamp = F.col("trade_date").cast("timestamp_ntz")

    def make_staged_df(label, **multipliers):
        values = (
            F.col(n).cast("double") * multipliers.get(n, 1) for n in VALUE_COLUMNS
        )
        df = bars.filter(is_held_out).select(
            F.lit(label), F.lit(0), "ticker", timestamp, *values, timestamp
        )
        return df.toDF("file_key", "row_no", *BAR_COLUMNS)

    # The anomalies are synthetic, and none of them violates a static validation rule.
    staged_df = (
        make_staged_df("normal")
        .union(make_staged_df("price_jump", **dict.fromkeys(PRICE_COLUMNS, 10)))
        .union(make_staged_df("volume", trading_volume=1000))
    )
    scores = anomalies.score_staged_bars(
        bars.filter(~is_held_out), staged_df
    ).toPandas()
    flag_rates = scores.groupby("file_key").needs_review.mean()
    assert flag_rates["normal"] < 0.03 and flag_rates.drop("normal").min() > 0.95
    injected = scores[scores.file_key != "normal"]
    assert (injected.main_feature == injected.file_key).mean() > 0.95


def test_every_valid_bar_gets_one_finite_anomaly_score(spark, awkward_dir):
    key_columns = ["file_key", "row_no"]
    loadable_keys = run_query(
        awkward_dir, "FROM converted_rows WHERE reject_reason IS NULL"
    )[key_columns]
    invalid_keys = set(
        collect_sorted_rows(quality.check_bar_rules(spark, awkward_dir), *key_columns)
    )
    scores_df = quality.bar_anomaly_scores(spark, awkward_dir)
    assert collect_sorted_rows(scores_df, *key_columns) == sorted(
        set(map(tuple, loadable_keys.values)) - invalid_keys
    )
    actual = scores_df.toPandas()
    assert np.isfinite(actual.anomaly_score).all()
    assert set(actual.compared_with) == {"ticker", "market"}


@pytest.mark.parametrize(
    "analysis",
    [
        table.approx_table_stats,
        table.approx_sector_quantiles,
        market.market_factor_loadings,
        market.similar_tickers,
        market.comovement_groups,
        market.volatility_forecast,
        market.risk_profile_clusters,
        quality.bar_anomaly_scores,
    ],
)
def test_empty_tables_return_empty_results(spark, empty_dir, analysis):
    assert analysis(spark, empty_dir).collect() == []
