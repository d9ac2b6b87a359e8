"""Compute the leading right singular vector of matrices with any number of rows, columns and groups.

Implements the Lanczos method with every vector stored as a DataFrame. The matrix is partitioned into
row blocks. In each iteration, every entry of the Lanczos vector (``trial``) is sent to the blocks that use
its column, each block computes a partial product, and the results are summed by column. Even a heavily
skewed column therefore sends and receives only one value per block. All groups share the same iterations
and are dropped as they converge.

Each iteration stores only its own vector and the previous one, so scratch space grows linearly with the
iteration count. Each group tracks the ``alphas`` and ``betas`` of the three-term recurrence. They form a small
tridiagonal matrix whose top eigenvector gives the coefficients for combining the stored vectors at the end.
"""

from collections.abc import Sequence
from contextlib import ExitStack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.literals import double_array
from fleetgauge.operators.joins import lookup_join, union_by_name
from fleetgauge.session import get_shuffle_partitions
from fleetgauge.sources.scratch import cached, checkpoint, stored_copy

MAX_PASSES = 300

# Approximate number of matrix entries per block, and maximum number of blocks per task.
BLOCK_CELLS = 2**19
TASK_BLOCKS = 4

# Sparse block layout: distinct column ids, row lengths, and each entry's local column index and weight.
_BLOCK_ARRAYS = {
    "columns": np.int64,
    "lengths": np.int32,
    "places": np.int32,
    "weights": np.float64,
}


def leading_singular_vector(
    rows: DataFrame, by: Sequence[str], tolerance: float
) -> DataFrame:
    """Return one row per ``column`` with the single-element arrays ``loadings`` and ``singular_values``.

    ``rows`` must be checkpointed and contain the group keys, a ``row`` id and the arrays ``columns`` and
    non-negative ``weights``. Each column must belong to one group. ``tolerance`` bounds the residual,
    relative to the eigenvalue.
    """
    spark = rows.sparkSession
    (num_entries,) = rows.selectExpr("coalesce(sum(size(columns)), 0)").first()
    num_blocks = num_entries // BLOCK_CELLS + 1
    tasks = max(
        num_blocks // TASK_BLOCKS + 1, min(num_blocks, get_shuffle_partitions(spark))
    )
    rows = rows.withColumn("block", F.pmod(F.hash("row"), F.lit(num_blocks)))
    entries = rows.selectExpr(
        *by, "block", "inline(arrays_zip(columns, weights)) as (column, weight)"
    )
    state = entries.groupBy(*by, "column").agg(
        F.collect_set("block").alias("blocks"), F.sum("weight").alias("trial")
    )
    state = state.withColumns(
        {"corpus": F.to_json(F.struct(*by)), "previous": F.lit(0.0)}
    ).drop(*by)
    recurrences = state.select(
        "corpus", double_array([]).alias("alphas"), double_array([]).alias("betas")
    ).limit(0)
    basis_dfs, converged_dfs = [], []

    with ExitStack() as stack:
        blocks = stack.enter_context(cached(_pack_blocks(rows, tasks)))
        for step in range(MAX_PASSES):
            product_df = stack.enter_context(
                stored_copy(spark, _with_image(state, blocks, tasks))
            )
            basis_dfs.append(
                product_df.select(
                    "corpus", "column", "trial", F.lit(step).alias("step")
                )
            )
            recurrences = checkpoint(
                _extend_recurrences(recurrences, product_df).withColumn(
                    "eigenpair", _top_eigenpair(tolerance)
                )
            )

            num_groups, num_converged = recurrences.selectExpr(
                "count(*)", "count(eigenpair)"
            ).first()
            if num_converged:
                converged_dfs.append(recurrences.where("eigenpair is not null"))
            if num_converged == num_groups:
                return checkpoint(
                    _build_ritz_vectors(
                        union_by_name(basis_dfs),
                        union_by_name(converged_dfs or [recurrences]),
                        step,
                    )
                )
            recurrences = recurrences.where("eigenpair is null").drop("eigenpair")
            state = _next_lanczos_vector(
                product_df, recurrences, num_groups - num_converged
            )
    raise ArithmeticError(f"the leading vector did not converge in {MAX_PASSES} passes")


def _pack_blocks(rows: DataFrame, tasks: int) -> DataFrame:
    """Serialise each block into one row of ``_BLOCK_ARRAYS``, distributed over ``tasks`` partitions.

    Blocks are assigned round-robin, because hash partitioning so few keys would cause heavy skew.
    """

    def pack_block(block: pa.Table) -> pa.Table:
        columns, weights = (
            block[name].combine_chunks() for name in ("columns", "weights")
        )
        unique_columns, column_indices = np.unique(
            columns.flatten().to_numpy(), return_inverse=True
        )
        arrays = zip(
            _BLOCK_ARRAYS.items(),
            (
                unique_columns,
                columns.value_lengths(),
                column_indices,
                weights.flatten(),
            ),
        )
        packed = {
            name: [np.asarray(values, dtype).tobytes()]
            for (name, dtype), values in arrays
        }
        return pa.table({"block": block["block"][:1], **packed})

    schema = ", ".join(["block int", *(f"{name} binary" for name in _BLOCK_ARRAYS)])
    partitioned_df = rows.select("block", "columns", "weights").repartitionById(
        tasks, "block"
    )
    return (
        partitioned_df.groupBy("block")
        .applyInArrow(pack_block, schema)
        .repartitionById(tasks, "block")
    )


def _with_image(state: DataFrame, blocks: DataFrame, tasks: int) -> DataFrame:
    """Add ``image``, the Gram matrix-vector product ``A.T @ A @ trial``.

    The vector entries are co-partitioned with the blocks to avoid shuffling the blocks.
    """

    def multiply_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        columns, row_lengths, column_indices, weights = (
            np.frombuffer(block[name][0].as_py(), dtype)
            for name, dtype in _BLOCK_ARRAYS.items()
        )
        # Columns of converged groups have no input entry and produce no output.
        active_indices = np.searchsorted(columns, entries["column"].to_numpy())
        vector = np.bincount(active_indices, entries["trial"].to_numpy(), len(columns))
        projections = np.add.reduceat(
            weights * vector[column_indices], np.cumsum(row_lengths) - row_lengths
        )
        product = np.bincount(
            column_indices, weights * np.repeat(projections, row_lengths)
        )
        return pa.table({"column": entries["column"], "image": product[active_indices]})

    entries = state.select(
        F.explode("blocks").alias("block"), "column", "trial"
    ).repartitionById(tasks, "block")
    cogrouped = blocks.groupBy("block").cogroup(entries.groupBy("block"))
    partial_products = cogrouped.applyInArrow(
        multiply_block, "column long, image double"
    )
    return state.join(
        partial_products.groupBy("column")
        .agg(F.sum("image").alias("image"))
        .hint("shuffle_hash"),
        "column",
    )


def _extend_recurrences(recurrences: DataFrame, product_df: DataFrame) -> DataFrame:
    """Append each group's latest coefficients: the Rayleigh quotient and norm of its Lanczos vector."""
    coefficients = product_df.groupBy("corpus").agg(
        F.expr("try_divide(sum(trial * image), sum(trial * trial)) as alpha"),
        F.expr("sqrt(sum(trial * trial)) as beta"),
    )
    return coefficients.join(
        recurrences.hint("shuffle_hash"), "corpus", "left"
    ).selectExpr(
        "corpus",
        *(
            f"array_append(coalesce({name}s, array()), {name}) as {name}s"
            for name in ("alpha", "beta")
        ),
    )


def _top_eigenpair(tolerance: float) -> Column:
    """Return the top Ritz value followed by each basis vector's coefficient, or null before convergence.

    The latest Lanczos vector is not yet part of the basis. Its norm is used to compute the residual.
    """

    def solve_tridiagonal(alphas: np.ndarray, betas: np.ndarray) -> np.ndarray | None:
        if len(alphas) < 2:
            return None
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.diag(alphas[:-1]) + np.diag(betas[1:-1], -1)
        )
        top_vector = eigenvectors[:, -1] * np.sign(eigenvectors[0, -1])
        return (
            np.append(eigenvalues[-1], top_vector / betas[:-1])
            if abs(betas[-1] * top_vector[-1]) <= tolerance * eigenvalues[-1]
            else None
        )

    @F.pandas_udf("array<double>")
    def eigenpair_udf(alphas: pd.Series, betas: pd.Series) -> pd.Series:
        return pd.Series(
            [solve_tridiagonal(*recurrence) for recurrence in zip(alphas, betas)],
            dtype=object,
        )

    return eigenpair_udf("alphas", "betas")


def _next_lanczos_vector(
    product_df: DataFrame, recurrences: DataFrame, num_groups: int
) -> DataFrame:
    """Compute the next Lanczos vector by orthogonalising ``image`` against the last two vectors."""
    coefficients = recurrences.selectExpr(
        "corpus", "element_at(alphas, -1) as alpha", "element_at(betas, -1) as beta"
    )
    return lookup_join(
        product_df, coefficients, ["corpus"], "inner", table_rows=num_groups
    ).selectExpr(
        "column",
        "blocks",
        "(image - alpha * trial) / beta - beta * previous as trial",
        "corpus",
        "trial / beta as previous",
    )


def _build_ritz_vectors(
    basis_df: DataFrame, converged_df: DataFrame, num_steps: int
) -> DataFrame:
    joined_df = lookup_join(
        basis_df,
        converged_df.select("corpus", "eigenpair"),
        ["corpus"],
        "inner",
        row_weight=1 + num_steps // 8,
    )
    return joined_df.groupBy("column").agg(
        F.expr("array(sum(trial * get(eigenpair, step + 1))) as loadings"),
        F.expr("array(sqrt(max(eigenpair[0]))) as singular_values"),
    )
