"""Connected components of a graph stored as an edge list DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.primitives.joins import attach
from hirelens.storage.scratch import materialise, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the minimum node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). The iteration count
    grows logarithmically with component size, and adjacency lists are never collected.
    """
    src, dst = edges.columns
    edges = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialise(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        large_star_edges = materialise(_large_star(edges))
        edges = materialise(_small_star(large_star_edges))
        release(previous_edges, large_star_edges)
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_df = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    rewired = attach(edges, min_df, ["low"]).select(
        "high", F.coalesce("least", "low").alias("low")
    )
    return rewired.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    min_df = edges.groupBy("high").agg(F.min("low").alias("least"))
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return (
        attach(edges, min_df, ["high"])
        .select(high, "least")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()
