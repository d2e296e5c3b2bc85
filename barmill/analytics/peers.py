"""Approximate nearest-neighbour search for tickers with similar returns.

Uses an inverted file (IVF) index: each ticker is assigned to the cell with the nearest centroid and
probes its nearest cells, where it is compared with every member. The number of probes is tuned by
running an exact search for a sample of tickers. Shuffling a vector costs as much as thousands of
comparisons, so the index uses a few large cells and shuffles the vectors only once. Only samples of
bounded size are collected to the driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.analytics.vectors import ReturnVectors, to_normalised_matrix
from barmill.hot_keys import top_n_per_group

BLOCK_SIZE = 128

_CANDIDATE_SCHEMA = "ticker string, peer string, similarity double"
# Target sizes (tickers x days) of the k-means sample, the evaluation sample and one task's members.
_FIT_SAMPLE_VALUES = 2**22
_EVAL_SAMPLE_VALUES = 2**19
_TILE_VALUES = 2**24
_MIN_SAMPLE_SIZE = 512
# More cells are used only if the average cell would exceed a quarter of a task's capacity.
_DEFAULT_NUM_CELLS = 32
_KMEANS_ITERATIONS = 10
_QUERY_BATCH_SIZE = 256
# Floating-point error can give identical vectors slightly different cosines. Round so they tie.
_COSINE_DECIMALS = 13


@dataclass(frozen=True)
class _Points:
    """A batch of tickers and their unit-length return vectors."""

    names: pa.Array
    rows: np.ndarray

    @classmethod
    def of(cls, vectors: pa.RecordBatch, axis: np.ndarray) -> "_Points":
        sorted_batch = vectors.sort_by("ticker")
        return cls(sorted_batch["ticker"], to_normalised_matrix(sorted_batch, axis))


def _sample_vectors(
    vectors: ReturnVectors, axis: np.ndarray, values: int, salt: str
) -> _Points:
    """Collect a hash-based sample of about ``values`` matrix elements, or all tickers if fewer."""
    hash_bucket = F.pmod(F.xxhash64("ticker", F.lit(salt)), F.lit(vectors.count))
    sampled = vectors.rows.filter(
        hash_bucket < max(_MIN_SAMPLE_SIZE, values // len(axis))
    )
    return _Points.of(pa.concat_batches(sampled.toArrow().to_batches()), axis)


def _fit_centroids(rows: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit centroids with spherical k-means, dropping empty clusters."""
    centroids = rows[np.random.default_rng(0).permutation(len(rows))[:num_cells]]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = (rows @ centroids.T).argmax(axis=1)
        sums = np.array(
            [rows[assignments == cell].sum(axis=0) for cell in np.unique(assignments)]
        )
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(min=1e-12)
    return centroids


def _rank_cells(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(
        -(rows @ centroids.T).round(_COSINE_DECIMALS), axis=1, kind="stable"
    )


def _with_ranked_cells(
    vectors: ReturnVectors, axis: np.ndarray, centroids: np.ndarray
) -> DataFrame:
    """Add a ``cells`` column listing all cell IDs, nearest centroid first."""

    def add_ranked_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _rank_cells(to_normalised_matrix(batch, axis), centroids)
            yield batch.append_column(
                "cells", pa.array(list(cells), pa.list_(pa.int64()))
            )

    schema = "ticker string, days array<int>, moves array<double>, cells array<bigint>"
    returns = F.col("moves").cast("array<double>")
    return vectors.rows.select("ticker", "days", returns).mapInArrow(
        add_ranked_cells, schema
    )


def _nearest_neighbours(
    queries: _Points, members: _Points, num_peers: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's nearest members, excluding self-matches. Ties follow member order."""
    self_indices = pc.index_in(queries.names, members.names).fill_null(-1).to_numpy()
    for start in range(0, len(self_indices), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        cosines = queries.rows[batch_slice] @ members.rows.T
        cosines.round(_COSINE_DECIMALS, out=cosines)
        query_idx = np.arange(len(cosines))
        self_idx = self_indices[batch_slice]
        cosines[query_idx[self_idx >= 0], self_idx[self_idx >= 0]] = -np.inf
        for _ in range(min(num_peers, len(members.names))):
            peer_idx = cosines.argmax(axis=1)
            similarity = cosines[query_idx, peer_idx]
            cosines[query_idx, peer_idx] = -np.inf
            columns = [
                queries.names[batch_slice],
                members.names.take(peer_idx),
                similarity,
            ]
            yield pa.record_batch(columns, ["ticker", "peer", "similarity"]).filter(
                similarity > -np.inf
            )


def _select_top_peers(candidates: DataFrame, num_peers: int) -> DataFrame:
    top_peers = top_n_per_group(
        candidates, ["ticker"], [F.desc("similarity"), "peer"], num_peers, "peer_rank"
    )
    return top_peers.select("ticker", "peer_rank", "peer", "similarity")


def _ground_truth_peers(
    vectors: ReturnVectors,
    axis: np.ndarray,
    centroids: np.ndarray,
    eval_sample: _Points,
    num_peers: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the similarity and 0-based probe rank of the sample's exact nearest neighbours."""
    probe_rank_by_cell = _rank_cells(eval_sample.rows, centroids).argsort(axis=1)

    def search_exact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = _Points.of(batch, axis)
            assignments = _rank_cells(members.rows, centroids)[:, 0]
            for matches in _nearest_neighbours(eval_sample, members, num_peers):
                query_idx = pc.index_in(matches["ticker"], eval_sample.names).to_numpy()
                peer_idx = pc.index_in(matches["peer"], members.names).to_numpy()
                yield matches.append_column(
                    "visit",
                    pa.array(probe_rank_by_cell[query_idx, assignments[peer_idx]]),
                )

    candidates = vectors.rows.mapInArrow(
        search_exact, f"{_CANDIDATE_SCHEMA}, visit bigint"
    )
    top_peers = top_n_per_group(
        candidates, ["ticker"], [F.desc("similarity"), "visit"], num_peers, "place"
    )
    ground_truth = top_peers.select("similarity", "visit").toArrow()
    return ground_truth["similarity"].to_numpy(), ground_truth["visit"].to_numpy()


def _choose_num_probes(
    similarity: np.ndarray,
    probe_rank: np.ndarray,
    min_recall: float,
    max_shortfall: float,
) -> int:
    """Return the smallest probe count that satisfies ``min_recall`` and ``max_shortfall``.

    A missed peer's entire similarity counts towards the shortfall.
    """
    max_probes = int(probe_rank.max(initial=0)) + 1
    for num_probes in range(1, max_probes):
        retrieved = probe_rank < num_probes
        if (
            retrieved.mean() >= min_recall
            and np.abs(similarity * ~retrieved).mean() <= max_shortfall
        ):
            return num_probes
    return max_probes


def _assign_tiles(
    ranked: DataFrame,
    num_probes: int,
    member_shards: np.ndarray,
    query_shards: np.ndarray,
) -> DataFrame:
    """Repartition into one tile per (member shard, query shard) pair of each cell.

    Within a partition, members come first, sorted by ticker. However skewed a cell is, each of its
    queries is compared with each of its members exactly once.
    """
    tile_counts = member_shards * query_shards
    num_member_shards, num_query_shards, tile_offset = (
        F.lit(per_cell.tolist())[F.col("cell")]
        for per_cell in (
            member_shards,
            query_shards,
            tile_counts.cumsum() - tile_counts,
        )
    )
    target_cells = F.concat(F.slice("cells", 1, 1), F.slice("cells", 1, num_probes))
    is_query = F.col("place") > 0
    replica_idx = F.col("other")
    ticker_hash = F.xxhash64("ticker")
    num_replicas = F.when(is_query, num_member_shards).otherwise(num_query_shards)
    member_shard = F.when(is_query, replica_idx).otherwise(
        F.pmod(ticker_hash, num_member_shards)
    )
    query_shard = F.when(is_query, F.pmod(ticker_hash, num_query_shards)).otherwise(
        replica_idx
    )
    tile = (tile_offset + member_shard * num_query_shards + query_shard).cast("int")
    return (
        ranked.select(
            "ticker", "days", "moves", F.posexplode(target_cells).alias("place", "cell")
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .select(
            "ticker", "days", "moves", is_query.alias("visitor"), tile.alias("tile")
        )
        .repartitionById(int(tile_counts.sum()), "tile")
        .sortWithinPartitions("visitor", "ticker")
    )


def _search_tiles(tiles: DataFrame, axis: np.ndarray, num_peers: int) -> DataFrame:
    """Find candidate peers in each tile by buffering its members and streaming its queries."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        member_batches = []
        for batch in batches:
            num_members = batch["visitor"].false_count
            members, queries = (
                _Points(side["ticker"], to_normalised_matrix(side, axis))
                for side in (batch[:num_members], batch[num_members:])
            )
            if num_members:
                member_batches.append(members)
            for members in member_batches:
                yield from _nearest_neighbours(queries, members, num_peers)

    return tiles.mapInArrow(search, _CANDIDATE_SCHEMA)


def find_similar_tickers(
    vectors: ReturnVectors,
    num_peers: int = 5,
    *,
    min_recall: float = 0.93,
    max_shortfall: float = 0.025,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each ticker's nearest peers by cosine similarity of returns.

    The search is approximate, but the reported similarities are exact. The number of probes is
    tuned on a sample to find at least ``min_recall`` of the true nearest peers and lose at most
    ``max_shortfall`` of their mean similarity. The average cell has at least ``block_size`` members.
    """
    if vectors.count < 2:
        return _select_top_peers(
            vectors.rows.sparkSession.createDataFrame([], _CANDIDATE_SCHEMA), num_peers
        )
    vectors = ReturnVectors(vectors.rows.dropna(subset="ticker"), vectors.count)
    axis = vectors.day_axis()
    tile_rows = max(1, _TILE_VALUES // len(axis))
    num_cells = min(
        vectors.count // block_size,
        max(_DEFAULT_NUM_CELLS, 4 * vectors.count // tile_rows),
    )
    centroids = _fit_centroids(
        _sample_vectors(vectors, axis, _FIT_SAMPLE_VALUES, "fit").rows,
        max(1, num_cells),
    )
    ranked = _with_ranked_cells(vectors, axis, centroids)
    counts_by_cell = dict(ranked.groupBy(F.col("cells")[0]).count().collect())
    member_counts = np.array(
        [counts_by_cell.get(cell, 0) for cell in range(len(centroids))]
    )

    eval_sample = _sample_vectors(vectors, axis, _EVAL_SAMPLE_VALUES, "trial")
    ground_truth = _ground_truth_peers(vectors, axis, centroids, eval_sample, num_peers)
    # Ensure enough candidates even for a ticker that probes only the smallest cells.
    min_probes = int((np.sort(member_counts).cumsum() <= num_peers).sum()) + 1
    num_probes = max(
        min_probes, _choose_num_probes(*ground_truth, min_recall, max_shortfall)
    )
    probed_cells = _rank_cells(eval_sample.rows, centroids)[:, :num_probes].ravel()
    query_counts = (
        np.bincount(probed_cells, minlength=len(centroids))
        * vectors.count
        // len(eval_sample.rows)
    )

    tiles = _assign_tiles(
        ranked,
        num_probes,
        1 + member_counts // tile_rows,
        1 + query_counts // (2 * tile_rows),
    )
    return _select_top_peers(_search_tiles(tiles, axis, num_peers), num_peers)
