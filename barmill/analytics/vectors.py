"""Per-ticker vectors of daily returns, with missing days treated as 0."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from barmill.analytics.prices import MIN_DAYS
from barmill.workspace import materialize


@dataclass(frozen=True)
class ReturnVectors:
    """Materialized sparse return vectors and their row count.

    Each row has ``ticker``, ``days`` (days since the Unix epoch) and ``moves`` (daily returns).
    """

    rows: DataFrame
    count: int

    def day_axis(self) -> np.ndarray:
        """Collect the distinct days in ascending order. The calendar bounds the result size."""
        days = self.rows.select(F.explode("days").alias("day")).distinct()
        return np.sort(days.toArrow()["day"].to_numpy())

    def moments(
        self, axis: np.ndarray, directions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``X.T @ X @ directions`` and the column sums of ``X``, the unit-vector matrix.

        Each task computes partial sums, whose size is independent of the number of tickers.
        """

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matrices = (to_normalised_matrix(batch, axis) for batch in batches)
            total = sum(np.vstack([(x @ directions).T @ x, x.sum(0)]) for x in matrices)
            if isinstance(total, np.ndarray):
                yield pa.record_batch(
                    {"cell": np.arange(total.size), "value": total.ravel()}
                )

        cells = self.rows.mapInArrow(sum_partition, "cell bigint, value double")
        totals = (
            cells.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")
        )
        sums = totals["value"].to_numpy().reshape(-1, len(axis))
        return sums[:-1].T, sums[-1]


def build_return_vectors(returns: DataFrame, min_days: int = MIN_DAYS) -> ReturnVectors:
    """Build vectors for tickers with at least ``min_days`` returns, not all of them zero."""
    entry = F.struct(F.unix_date("trade_date").alias("day"), "daily_return")
    observation = Observation()
    vectors = (
        returns.groupBy("ticker")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.bool_or(F.col("daily_return") != 0).alias("moved"),
        )
        .filter(F.col("moved") & (F.size("entries") >= min_days))
        .select(
            "ticker",
            F.col("entries.day").alias("days"),
            F.col("entries.daily_return").alias("moves"),
        )
        .observe(observation, F.count("*").alias("count"))
    )
    return ReturnVectors(
        materialize(vectors, "return-vectors"), observation.get["count"]
    )


def to_normalised_matrix(
    vectors: pa.Table | pa.RecordBatch, axis: np.ndarray | None = None
) -> np.ndarray:
    """Convert sparse vectors to a dense matrix whose rows have unit L2 norm.

    The columns follow ``axis``, which defaults to the sorted distinct days in ``vectors``.
    """
    days = pc.list_flatten(vectors["days"]).to_numpy()
    if axis is None:
        axis = np.sort(pc.unique(days).to_numpy())
    lengths = pc.list_value_length(vectors["days"]).to_numpy()
    matrix = np.zeros((len(lengths), len(axis)))
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    matrix[row_idx, np.searchsorted(axis, days)] = pc.list_flatten(
        vectors["moves"]
    ).to_numpy()
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix
