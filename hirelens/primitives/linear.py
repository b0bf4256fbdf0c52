"""Distributed solver for a sparse, symmetric positive definite system stored in two DataFrames.

``equations_df`` has one row per unknown: its ``key``, ``diagonal`` entry and right-hand side
``target``. ``entries_df`` has the non-zero off-diagonal entries as three columns, two keys and a
value, with each pair listed once.

Uses Jacobi-preconditioned conjugate gradients, in the variant that needs one matrix-vector product
and one aggregation per iteration (Chronopoulos and Gear, 1989). The matrix is partitioned once and
cached; only the vector is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hirelens.storage.scratch import materialise, release

# Maps a vector (``key``, ``x``) to partial products (``key``, ``product``). Summing them by key
# gives the product of the off-diagonal part of the matrix and the vector.
MatrixVectorProduct = Callable[[DataFrame], DataFrame]

_TERMS_PER_TASK = 1_000_000
_VECTOR_COLUMNS = ("diagonal", "solution", "residual", "direction", "pushed")


def solve(
    equations_df: DataFrame,
    entries_df: DataFrame,
    tolerance: float,
    most_passes: int = 5000,
) -> DataFrame:
    """Add a ``solution`` column, iterating until the relative scaled residual meets ``tolerance``.

    ``entries_df`` should be materialised, as cached partitions are recomputed from it if an
    executor is lost.
    """
    num_partitions = entries_df.count() * 2 // _TERMS_PER_TASK + 1
    # Salt the join key so that an unknown coupled to every other one does not cause skew.
    num_salts = math.isqrt(num_partitions)
    matrix_df = symmetrise(entries_df).withColumn(
        "tile", F.pmod(F.hash("key"), F.lit(num_salts))
    )
    matrix_df = matrix_df.repartition(num_partitions, "other", "tile").persist()
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))).alias("tile")

    def multiply(vector_df: DataFrame) -> DataFrame:
        vector_df = vector_df.select(F.col("key").alias("other"), "x", all_salts)
        vector_df = vector_df.repartition(num_partitions, "other", "tile").hint(
            "shuffle_hash"
        )
        joined_df = matrix_df.join(vector_df, ["other", "tile"])
        return joined_df.select("key", (F.col("value") * F.col("x")).alias("product"))

    try:
        return solve_matrix_free(
            materialise(equations_df), multiply, tolerance, most_passes
        )
    finally:
        matrix_df.unpersist()


def solve_matrix_free(
    equations_df: DataFrame,
    product: MatrixVectorProduct,
    tolerance: float,
    most_passes: int = 5000,
) -> DataFrame:
    """Solve as in :func:`solve`, with the off-diagonal entries given implicitly by ``product``.

    ``equations_df`` should be materialised.
    """
    residual, zero = F.col("residual"), F.lit(0.0)
    scaled_residual = residual / F.col("diagonal")
    initial_cols = [F.col("diagonal").cast("double"), zero, "target", zero, zero]
    checkpoint_df = state_df = equations_df.select("key", *initial_cols).toDF(
        "key", *_VECTOR_COLUMNS
    )
    sum_exprs = [F.sum(name).alias(name) for name in (*_VECTOR_COLUMNS, "product")]
    metrics = {
        "size": residual * scaled_residual,
        "curvature": F.col("product") * scaled_residual,
    }
    metric_exprs = [F.sum(metric).alias(name) for name, metric in metrics.items()]
    initial_norm_sq = prev_norm_sq = alpha = None
    for _ in range(most_passes):
        partial_products_df = product(
            state_df.select("key", scaled_residual.alias("x"))
        )
        summed_df = (
            state_df.withColumn("product", residual)
            .unionByName(partial_products_df, allowMissingColumns=True)
            .groupBy("key")
            .agg(*sum_exprs)
        )
        observation = Observation()
        prev_df = checkpoint_df
        checkpoint_df = materialise(summed_df.observe(observation, *metric_exprs))
        release(prev_df)

        norm_sq, curvature = (observation.get[name] or 0.0 for name in metrics)
        initial_norm_sq = initial_norm_sq or norm_sq
        if norm_sq <= initial_norm_sq * tolerance**2:
            return equations_df.join(checkpoint_df.select("key", "solution"), "key")
        beta = norm_sq / prev_norm_sq if prev_norm_sq else 0.0
        alpha = norm_sq / (
            curvature - beta * norm_sq / alpha if prev_norm_sq else curvature
        )
        prev_norm_sq = norm_sq

        direction = scaled_residual + F.col("direction") * beta
        direction_product = F.col("product") + F.col("pushed") * beta
        updated_cols = [
            F.col("solution") + direction * alpha,
            residual - direction_product * alpha,
        ]
        state_df = checkpoint_df.select(
            "key", "diagonal", *updated_cols, direction, direction_product
        ).toDF(*state_df.columns)
    raise ArithmeticError(f"The system did not converge in {most_passes} passes")


def symmetrise(entries_df: DataFrame) -> DataFrame:
    """Return each matrix entry and its transpose as ``key``, ``other`` and ``value`` rows."""
    row_key, col_key, value = map(F.col, entries_df.columns)
    key_pairs = [
        F.struct(a.alias("key"), b.alias("other"))
        for a, b in ((row_key, col_key), (col_key, row_key))
    ]
    return entries_df.select(F.inline(F.array(*key_pairs)), value.alias("value"))
