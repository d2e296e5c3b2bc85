"""Co-movement groups: connected components of same-sector companies with similar returns.

The search is exact. Each sector is split into blocks, and each pair of blocks forms a tile that is
evaluated with one matrix multiplication. Returns within a sector are so similar that
locality-sensitive hashing would need more comparisons, not fewer, to find every edge.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.analytics.components import connected_components, local_component_labels
from barmill.analytics.vectors import ReturnVectors, to_normalised_matrix
from barmill.hot_keys import aggregate_for_skew_join
from barmill.workspace import estimate_task_count

BLOCK_SIZE = 2048


def _assign_tiles(sector_vectors: DataFrame, block_size: int) -> DataFrame:
    """Replicate each ticker to one ``tile`` per block in its sector, including its own block."""
    num_blocks = (1 + F.ceil(F.count("*") / block_size)).alias("blocks")
    own_block = F.pmod(F.xxhash64("ticker"), F.col("blocks"))
    other_block = F.col("other")
    tile = F.struct(
        "sector", F.least(own_block, other_block), F.greatest(own_block, other_block)
    )
    return (
        sector_vectors.join(
            aggregate_for_skew_join(sector_vectors, ["sector"], num_blocks), "sector"
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "ticker",
            "days",
            "moves",
            tile.alias("tile"),
            (own_block - other_block).alias("side"),
        )
    )


def _spanning_edges(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return a spanning forest of each tile's similarity graph, with at most one edge per ticker."""

    def compute_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("ticker")
        matrix = to_normalised_matrix(tile)
        side = tile["side"].to_numpy()
        lower_idx = np.flatnonzero(side <= 0)
        upper_idx = np.flatnonzero(side >= 0)
        left, right = np.nonzero(matrix[lower_idx] @ matrix[upper_idx].T >= threshold)
        labels = local_component_labels(len(tile), lower_idx[left], upper_idx[right])
        non_root_idx = np.flatnonzero(labels != np.arange(len(tile)))
        tickers = tile["ticker"]
        return pa.table(
            {
                "ticker": tickers.take(non_root_idx),
                "partner": tickers.take(labels[non_root_idx]),
            }
        )

    partitioned = tiles.repartition(estimate_task_count(tiles), "tile")
    return partitioned.groupBy("tile").applyInArrow(
        compute_tile_edges, "ticker string, partner string"
    )


def find_comovement_groups(
    companies: DataFrame,
    vectors: ReturnVectors,
    threshold: float = 0.8,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each company's group, identified by its alphabetically first ticker, and group size.

    Two companies in a sector share an edge if the cosine similarity of their returns is at least
    ``threshold``. Groups are the connected components of that graph. No edges are missed.
    """
    sectors = companies.select(F.col("ticker_symbol").alias("ticker"), "sector")
    sector_vectors = vectors.rows.join(sectors, "ticker")
    edges = _spanning_edges(_assign_tiles(sector_vectors, block_size), threshold)
    components = connected_components(edges).toDF("ticker", "least")
    grouped = sector_vectors.join(components, "ticker", "left").select(
        "ticker", F.coalesce("least", "ticker").alias("group_ticker")
    )
    sizes = aggregate_for_skew_join(
        grouped, ["group_ticker"], F.count("*").alias("group_size")
    )
    return grouped.join(sizes, "group_ticker").select(
        "ticker", "group_ticker", "group_size"
    )
