"""Ridge regression of a ``label`` on binary ``features``, given as an array of distinct names.

The fit minimises the sum of squared errors plus ``penalty`` times the sum of squared coefficients.
The intercept is not penalised, and no scaling is applied. With few features, the normal equations
are built explicitly. With many, the feature pairs could outgrow the training data, so a matrix-free
solver computes its products directly from the examples.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.baskets import count_skill_pairs, build_skill_baskets
from hirelens.primitives import linear
from hirelens.primitives.incidence import cooccurrence_product
from hirelens.storage.scratch import materialise, release, materialise_as_parquet

_INTERCEPT = ""
# Number of most frequent features whose coefficients are broadcast for prediction.
_COMMON_FEATURES = 50_000
_FIXED_POINT_SCALE = 10**12


def fit_coefficients(
    examples: DataFrame, feature_filter: Column, penalty: float, tolerance: float
) -> DataFrame:
    """Return ``feature``, ``postings`` and ``coefficient`` for each feature and the intercept.

    The number of features is unbounded. ``feature_filter`` is a predicate on ``feature`` and
    ``postings`` that selects which ones to fit. For ``tolerance`` see ``linear.solve``.
    """
    # Mean-centre the labels so the solver only has to fit the variation around the mean.
    label_mean = examples.agg(F.avg("label")).first()[0] or 0.0
    examples = examples.withColumn("features", F.array_append("features", _INTERCEPT))
    is_intercept = F.col("feature") == _INTERCEPT
    equations = materialise(
        examples.select(F.explode("features").alias("feature"), "label")
        .groupBy("feature")
        .agg(
            F.count("*").alias("postings"),
            F.sum(F.col("label") - label_mean).alias("target"),
        )
        .filter(feature_filter | is_intercept)
        .withColumn("key", F.monotonically_increasing_id())
        .withColumn(
            "diagonal", F.col("postings") + F.when(is_intercept, 0.0).otherwise(penalty)
        )
    )
    num_features, num_nonzeros = equations.agg(F.count("*"), F.sum("postings")).first()
    solver = (
        _solve_by_pairs
        if num_features**2 <= (num_nonzeros or 0)
        else _solve_by_examples
    )
    solution = solver(examples.select("features"), equations, tolerance)

    coefficient = F.col("solution") + F.when(is_intercept, label_mean).otherwise(0.0)
    coefficients = materialise_as_parquet(
        solution.select("feature", "postings", coefficient.alias("coefficient"))
    )
    release(equations)
    return coefficients


def predict(rows: DataFrame, coefficients: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys`` and the ``prediction`` for each row, which is null if the model is empty.

    ``keys`` must uniquely identify a row. Unknown features are ignored. Common features are summed
    map-side from a broadcast lookup; only the rest are shuffled to join their coefficients.
    """
    # Fixed-point sums are order-independent, so identical features give identical predictions.
    fixed_point = (
        F.col("coefficient").cast("decimal(18, 12)") * _FIXED_POINT_SCALE
    ).cast("long")
    weights = coefficients.select("feature", fixed_point.alias("units"), "postings")
    common_weights = weights.orderBy(F.desc("postings"), "feature").limit(
        _COMMON_FEATURES
    )
    common_sum = _sum_known_features(
        F.array_append("features", _INTERCEPT), common_weights
    ).alias("summed")
    partial_sums = materialise_as_parquet(
        rows.select(*keys, common_sum).select(*keys, "summed.*")
    )

    is_complete = F.size("others") == 0
    rare_feature = F.explode("others").alias("feature")
    terms = (
        partial_sums.filter(~is_complete)
        .select(*keys, "total", rare_feature)
        .join(weights, "feature", "left")
    )
    common_total = F.max("total")
    rare_total = F.sum("units")
    combined_sums = terms.groupBy(*keys).agg(
        F.coalesce(common_total + rare_total, common_total, rare_total)
    )
    totals = (
        partial_sums.filter(is_complete).select(*keys, "total").union(combined_sums)
    )
    return totals.select(
        *keys, (F.col("total") / _FIXED_POINT_SCALE).alias("prediction")
    )


def _solve_by_pairs(
    examples: DataFrame, equations: DataFrame, tolerance: float
) -> DataFrame:
    baskets = build_skill_baskets(examples, "features")
    pair_counts = materialise(
        count_skill_pairs(baskets, equations.select(F.col("feature").alias("skill")))
    )
    solution = linear.solve(
        equations.withColumn("key", F.col("feature")), pair_counts, tolerance
    )
    release(baskets, pair_counts)
    return solution


def _solve_by_examples(
    examples: DataFrame, equations: DataFrame, tolerance: float
) -> DataFrame:
    with cooccurrence_product(examples, equations.select("feature", "key")) as matvec:
        return linear.solve_matrix_free(equations, matvec, tolerance)


def _sum_known_features(features: Column, known: DataFrame) -> Column:
    """Return a struct of the ``total`` weight of ``known`` features and the unmatched ``others``.

    ``total`` is null if no feature matches. ``known`` must be small enough to broadcast.
    """
    lookup = known.sparkSession.sparkContext.broadcast(
        known.select("feature", "units").toArrow()
    )

    @F.arrow_udf("struct<total: bigint, others: array<string>>")
    def sum_known(feature_lists: pa.Array) -> pa.Array:
        names = feature_lists.flatten()
        row_indices = pc.list_parent_indices(feature_lists).to_numpy()
        lookup_indices = pc.index_in(names, lookup.value["feature"].combine_chunks())
        is_known = lookup_indices.is_valid().to_numpy(zero_copy_only=False)
        totals = np.zeros(len(feature_lists), np.int64)
        np.add.at(
            totals,
            row_indices[is_known],
            lookup.value["units"].take(lookup_indices.drop_null()).to_numpy(),
        )
        unmatched_counts = np.bincount(
            row_indices[~is_known], minlength=len(feature_lists)
        )
        nullable_totals = pa.array(
            totals, mask=unmatched_counts == feature_lists.value_lengths().to_numpy()
        )
        unmatched = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(unmatched_counts)), names.filter(~is_known)
        )
        return pa.StructArray.from_arrays(
            [nullable_totals, unmatched], ["total", "others"]
        )

    return sum_known(features)
