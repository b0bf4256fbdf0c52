"""Co-occurrence counts for the most frequently mentioned skills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.skills import encode_skill_indices
from hirelens.operators.mentions import leading_skills
from hirelens.primitives.ranking import top_n
from hirelens.primitives.small_tables import create_literal_table

_MATRIX_SCHEMA = (
    "rank_a int, skill_a string, rank_b int, skill_b string, co_occurrences bigint"
)


def cooccurrence_matrix(segment: DataFrame, top: int = 15) -> DataFrame:
    """Build the symmetric co-occurrence matrix of the ``top`` skills, one row per cell, with ranks.

    Each posting adds the product of two skills' mention counts to their cell, and the diagonal
    holds each skill's total mentions. Identical lists are grouped into count vectors of length
    ``top`` and summed into matrix rows, so the work per posting is linear in its list length.
    """
    skill_names = leading_skills(segment, top)
    if not skill_names:
        return create_literal_table(segment.sparkSession, _MATRIX_SCHEMA)

    profiles = segment.groupBy(
        encode_skill_indices("job_skills", skill_names).alias("profile")
    ).count()
    skill_indices = range(len(skill_names))
    counts = [
        F.size("profile") - F.size(F.array_remove("profile", idx))
        for idx in skill_indices
    ]
    weight = F.col("own") * F.col("count")
    products = [F.sum(weight * F.col("counts")[idx]) for idx in skill_indices]
    matrix_rows = (
        profiles.withColumn("counts", F.array(*counts))
        .select("*", F.posexplode_outer("counts").alias("row", "own"))
        .groupBy("row")
        .agg(F.sum(weight).alias("mentions"), F.array(*products).alias("cells"))
    )
    cells = matrix_rows.select(
        "row", "mentions", F.posexplode("cells").alias("column", "product")
    )
    row_idx = F.col("row")
    col_idx = F.col("column")
    skills = F.lit(skill_names)
    value = F.when(row_idx == col_idx, F.col("mentions")).otherwise(F.col("product"))
    return cells.select(
        (row_idx + 1).alias("rank_a"),
        skills[row_idx].alias("skill_a"),
        (col_idx + 1).alias("rank_b"),
        skills[col_idx].alias("skill_b"),
        value.alias("co_occurrences"),
    )


def skill_cooccurrence(matrix: DataFrame) -> DataFrame:
    """Return all cells of a :func:`cooccurrence_matrix` without ranks, for use in a heat map."""
    return matrix.select("skill_a", "skill_b", "co_occurrences")


def skill_pairs(matrix: DataFrame) -> DataFrame:
    """Return each co-occurring pair once, with the higher-ranked skill first."""
    return skill_cooccurrence(
        _labelled_pairs(matrix).filter(F.col("co_occurrences") > 0)
    )


def skill_pair_grid(matrix: DataFrame) -> DataFrame:
    """Return each pair once, labelled ``a + b``, including pairs with a count of zero."""
    return _labelled_pairs(matrix).select("skill_pair", "co_occurrences")


def top_skill_pairs(matrix: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent pairs, breaking ties by skill rank."""
    top_pairs = top_n(
        _labelled_pairs(matrix), [F.desc("co_occurrences"), "rank_a", "rank_b"], n
    )
    return top_pairs.select("rank", "skill_pair", "co_occurrences")


def _labelled_pairs(matrix: DataFrame) -> DataFrame:
    upper_triangle = matrix.filter(F.col("rank_a") < F.col("rank_b"))
    return upper_triangle.withColumn(
        "skill_pair", F.concat_ws(" + ", "skill_a", "skill_b")
    )
