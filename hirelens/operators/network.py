"""Centrality and community detection on the skill co-occurrence graph."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.primitives.components import connected_components
from hirelens.primitives.joins import attach, row_count
from hirelens.primitives.linear import symmetrise, solve
from hirelens.storage.scratch import materialise


def skill_centrality(
    pairs: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each skill's weighted PageRank ``score`` from a ``skill_pair_lift`` edge list.

    Edges are undirected, so the scores divided by node strength satisfy a symmetric linear system.
    Solving it takes far fewer passes over the edges than power iteration.
    """
    edges = materialise(pairs.select("skill_a", "skill_b", "together"))
    nodes = (
        symmetrise(edges)
        .groupBy("key")
        .agg(F.count("*").alias("neighbours"), F.sum("value").alias("diagonal"))
    )
    restart_prob = F.try_divide(F.lit(1 - damping), row_count(nodes))
    off_diagonal = edges.withColumn("together", F.col("together") * -damping)
    return solve(
        nodes.withColumn("target", restart_prob), off_diagonal, tolerance
    ).select(
        F.col("key").alias("skill"),
        "neighbours",
        F.col("diagonal").alias("strength"),
        (F.col("solution") * F.col("diagonal")).alias("score"),
    )


def skill_communities(
    pairs: DataFrame, min_overlap: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Group skills into connected components of strong edges, each named after its first skill.

    An edge is strong if the Jaccard similarity of its skills' postings is at least ``min_overlap``.
    """
    union_size = F.col("postings_a") + F.col("postings_b") - F.col("together")
    is_strong = (
        F.col("together") * min_overlap.denominator
        >= union_size * min_overlap.numerator
    )
    members = connected_components(pairs.filter(is_strong).select("skill_a", "skill_b"))
    sizes = members.groupBy("component").count()
    return attach(members, sizes, ["component"]).toDF(
        "skill", "community", "community_size"
    )
