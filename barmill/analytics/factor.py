"""Market factor estimation from the first principal component of ticker returns."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barmill.analytics.vectors import ReturnVectors, to_normalised_matrix

_DIRECTIONS_PER_PASS = 128
_TOLERANCE = 1e-10


def _leading_eigenpair(
    vectors: ReturnVectors, axis: np.ndarray
) -> tuple[np.ndarray, float]:
    """Compute the factor and its eigenvalue (the sum of squared loadings) using block Lanczos.

    Each pass over the tickers expands the Krylov subspace. A dominant factor converges in a few
    passes; in the worst case, the result is exact once the basis spans all days.
    """
    basis = basis_images = np.empty((len(axis), 0))
    next_block = np.random.default_rng(0).normal(size=(len(axis), _DIRECTIONS_PER_PASS))
    while True:
        directions = np.linalg.qr(np.hstack([basis, next_block])).Q[:, basis.shape[1] :]
        next_block, vector_sum = vectors.moments(axis, directions)
        basis = np.hstack([basis, directions])
        basis_images = np.hstack([basis_images, next_block])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ basis_images)
        factor = basis @ eigenvectors[:, -1]
        eigenvalue = eigenvalues[-1]
        residual = np.linalg.norm(
            basis_images @ eigenvectors[:, -1] - eigenvalue * factor
        )
        if residual <= _TOLERANCE * eigenvalue or basis.shape[1] == len(axis):
            return (factor if factor @ vector_sum >= 0 else -factor), eigenvalue


def market_factor_loadings(vectors: ReturnVectors) -> DataFrame:
    """Compute each ticker's ``loading`` on the first uncentred principal component.

    Return vectors are normalised to unit length. ``explained_share`` is the mean squared loading.
    """
    schema = "ticker string, n_returns bigint, loading double, explained_share double"
    if not vectors.count:
        return vectors.rows.sparkSession.createDataFrame([], schema)
    axis = vectors.day_axis()
    factor, eigenvalue = _leading_eigenpair(vectors, axis)
    explained_share = eigenvalue / vectors.count

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(
                {
                    "ticker": batch["ticker"],
                    "n_returns": pc.list_value_length(batch["days"]).cast(pa.int64()),
                    "loading": to_normalised_matrix(batch, axis) @ factor,
                    "explained_share": np.full(batch.num_rows, explained_share),
                }
            )

    return vectors.rows.mapInArrow(project, schema)
