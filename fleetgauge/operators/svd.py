"""Leading right singular vectors of a tall matrix with a fixed column count, e.g. from feature hashing.

The rows stay on the executors. Each iteration broadcasts a few trial vectors and aggregates their
products with the Gram matrix, so the data broadcast or collected does not grow with the row count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.settings import SEED
from fleetgauge.sources.scratch import cached

MAX_PASSES = 500

# Restart with the leading half of the Ritz vectors when the basis would exceed this size.
MAX_BASIS = 60

# Values below this fraction of the largest eigenvalue are treated as rounding error.
NOISE = 1e-13

# Maximum number of values collected across all tasks in one iteration without first aggregating in a shuffle.
MAX_UNSUMMED_VALUES = 2**23

# Approximate maximum number of values aggregated per task in that shuffle.
TASK_VALUES = 2**21


def sparse_singular_vectors(
    rows: DataFrame, k: int, tolerance: float, seed: int = SEED
) -> DataFrame:
    """Compute the top ``k`` right singular vectors of a sparse matrix with a block Krylov method.

    ``rows`` must contain the arrays ``columns`` and ``weights``. Returns one row per ``column`` with the
    arrays ``loadings`` and ``singular_values``; components beyond the matrix's rank are zero. ``tolerance``
    bounds each vector's residual, relative to its eigenvalue.
    """
    with cached(rows.select("columns", "weights")) as matrix:
        columns, column_sums = _column_sums(matrix)
        num_partitions = matrix.rdd.getNumPartitions()
        search = _KrylovSubspace(column_sums, k, tolerance, seed)
        for _ in range(MAX_PASSES):
            if not search.trials.size:
                return matrix.sparkSession.createDataFrame(
                    _build_result_table(columns, search, k)
                )
            search.absorb(_gram_times(matrix, num_partitions, columns, search.trials))
    raise ArithmeticError(
        f"the singular vectors did not converge in {MAX_PASSES} passes"
    )


def dense_leading_vector(vectors: DataFrame, column: str, dim: int) -> np.ndarray:
    """Compute the leading right singular vector of low-dimensional dense rows.

    The sign is chosen so that the mean projection is non-negative. A single pass aggregates the
    ``dim`` by ``dim`` Gram matrix and the column sums.
    """

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim))
        for batch in batches:
            block = batch[0].flatten().to_numpy().astype(float).reshape(-1, dim)
            moments += np.vstack([block.T @ block, block.sum(axis=0)])
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "amount": moments.ravel()}
        )

    partial_moments = vectors.select(column).mapInArrow(
        accumulate_moments, "cell long, amount double"
    )
    entries = sorted(partial_moments.groupBy("cell").sum("amount").collect())
    *gram, column_sums = np.array(
        [value for _, value in entries] or [0.0] * (dim + 1) * dim
    ).reshape(-1, dim)
    leading_vector = np.linalg.eigh(np.array(gram)).eigenvectors[:, -1]
    return -leading_vector if leading_vector @ column_sums < 0 else leading_vector


class _KrylovSubspace:
    """A Krylov subspace, expanded with the residuals of the current leading Ritz vectors.

    ``trials`` holds the next vectors to multiply by the Gram matrix, and is empty after convergence.
    """

    def __init__(self, column_sums: np.ndarray, k: int, tolerance: float, seed: int):
        self._count, self._tolerance = k, tolerance
        self._block = k + k // 2
        self._basis = self._images = np.empty((len(column_sums), 0))
        initial_vectors = np.random.default_rng(seed).normal(
            size=(len(column_sums), self._block)
        )
        initial_vectors[:, 0] = 1
        self.trials = self._new_directions(initial_vectors * column_sums[:, None])
        self.vectors = self._basis
        self.eigenvalues = np.empty(0)

    def absorb(self, gram_products: np.ndarray) -> None:
        self._basis = np.hstack([self._basis, self.trials])
        self._images = np.hstack([self._images, gram_products])
        decomposition = np.linalg.eigh(self._basis.T @ self._images)
        ritz_values = decomposition.eigenvalues[::-1][: self._block]
        eigenvectors = decomposition.eigenvectors[:, ::-1]

        ritz_vectors = self._basis @ eigenvectors[:, : self._block]
        residuals = (
            self._images @ eigenvectors[:, : self._block] - ritz_vectors * ritz_values
        )
        unconverged = np.linalg.norm(residuals, axis=0) > np.maximum(
            self._tolerance * ritz_values, NOISE * ritz_values[0]
        )
        nonzero_indices = np.flatnonzero(
            ritz_values[: self._count] > 100 * NOISE * ritz_values[0]
        )
        self.vectors, self.eigenvalues = (
            ritz_vectors[:, nonzero_indices],
            ritz_values[nonzero_indices],
        )

        if self._basis.shape[1] + self._block > MAX_BASIS:
            top_eigenvectors = eigenvectors[:, : MAX_BASIS // 2]
            self._basis, self._images = (
                self._basis @ top_eigenvectors,
                self._images @ top_eigenvectors,
            )
        self.trials = self._new_directions(
            residuals[:, unconverged & unconverged[: self._count].any()]
        )

    def _new_directions(self, candidates: np.ndarray) -> np.ndarray:
        """Orthonormalise the candidates against the current basis, dropping linearly dependent directions."""
        candidates = candidates / np.linalg.norm(candidates, axis=0)
        for _ in range(2):
            orthogonal_components = candidates - self._basis @ (
                self._basis.T @ candidates
            )
            directions, singular_values, _ = np.linalg.svd(
                orthogonal_components, full_matrices=False
            )
            candidates = directions[:, singular_values > 1e-8]
        return candidates


def _column_sums(matrix: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the non-empty columns in ascending order, and their sums."""
    entries = matrix.select(F.inline(F.arrays_zip("columns", "weights")))
    sums_table = (
        entries.groupBy("columns")
        .agg(F.sum("weights").alias("total"))
        .toArrow()
        .sort_by("columns")
    )
    return sums_table["columns"].to_numpy(), sums_table["total"].to_numpy()


def _gram_times(
    matrix: DataFrame,
    num_partitions: int,
    columns: np.ndarray,
    trial_vectors: np.ndarray,
) -> np.ndarray:
    """Compute the Gram product ``A.T @ A @ trial_vectors`` in one pass over the rows."""
    broadcast_vectors = matrix.sparkSession.sparkContext.broadcast(
        (columns, np.ascontiguousarray(trial_vectors.T))
    )
    product_cols = [f"image_{i}" for i in range(trial_vectors.shape[1])]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_ids, vectors = broadcast_vectors.value
        products = np.zeros_like(vectors)
        for batch in batches:
            row_indices = batch["columns"].value_parent_indices().to_numpy()
            column_indices = np.searchsorted(
                column_ids, batch["columns"].flatten().to_numpy()
            )
            weights = batch["weights"].flatten().to_numpy()
            for vector, product in zip(vectors, products):
                projections = np.bincount(row_indices, weights * vector[column_indices])
                product += np.bincount(
                    column_indices, weights * projections[row_indices], len(product)
                )
        nonzero_indices = np.flatnonzero(products.any(axis=0))
        yield pa.record_batch(
            [nonzero_indices, *products[:, nonzero_indices]], ["place", *product_cols]
        )

    schema = ", ".join(["place long", *(f"{name} double" for name in product_cols)])
    partial_products = matrix.select("columns", "weights").mapInArrow(
        multiply_partition, schema
    )
    if num_partitions * trial_vectors.size > MAX_UNSUMMED_VALUES:
        partial_products = (
            partial_products.repartition(
                num_partitions * trial_vectors.size // TASK_VALUES + 1, "place"
            )
            .groupBy("place")
            .sum(*product_cols)
        )
    try:
        column_indices, *products = (
            column.to_numpy() for column in partial_products.toArrow().columns
        )
    finally:
        broadcast_vectors.destroy()
    return np.column_stack(
        [np.bincount(column_indices, product, len(columns)) for product in products]
    )


def _build_result_table(
    columns: np.ndarray, search: _KrylovSubspace, k: int
) -> pa.Table:
    loadings, singular_values = np.zeros((2, len(columns), k))
    num_components = len(search.eigenvalues)
    loadings[:, :num_components] = search.vectors * np.where(
        search.vectors.sum(axis=0) < 0, -1, 1
    )
    singular_values[:, :num_components] = np.sqrt(search.eigenvalues)
    offsets = np.arange(len(columns) + 1, dtype=np.int32) * k
    return pa.table(
        {
            "column": columns,
            "loadings": pa.ListArray.from_arrays(offsets, loadings.ravel()),
            "singular_values": pa.ListArray.from_arrays(
                offsets, singular_values.ravel()
            ),
        }
    )
