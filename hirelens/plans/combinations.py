"""Named queries for skill co-occurrence, frequent itemsets and skill graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import baskets, cooccurrence, network
from hirelens.operators.segments import DEFAULT_SEGMENT, Segment
from hirelens.plans import inputs
from hirelens.storage.scratch import materialise


def skill_cooccurrence(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return the symmetric co-occurrence matrix of a segment's top 15 skills."""
    return cooccurrence.skill_cooccurrence(
        _cooccurrence_matrix(spark, data_dir, segment)
    )


def skill_pairs(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return the co-occurring pairs among a segment's top 15 skills, with their counts."""
    return cooccurrence.skill_pairs(_cooccurrence_matrix(spark, data_dir, segment))


def skill_pair_grid(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return all labelled pairs of a segment's top 15 skills, including zero counts."""
    return cooccurrence.skill_pair_grid(_cooccurrence_matrix(spark, data_dir, segment))


def top_skill_pairs(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return the 10 most frequently co-occurring skill pairs in a segment."""
    return cooccurrence.top_skill_pairs(_cooccurrence_matrix(spark, data_dir, segment))


def skill_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift (observed over expected co-occurrence) of skill pairs worldwide."""
    return baskets.skill_pair_lift(inputs.read_external_repartitioned(spark, data_dir))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to five skills with a minimum support of 0.5%."""
    return baskets.frequent_skill_sets(
        inputs.read_external_repartitioned(spark, data_dir)
    )


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's centrality in the co-occurrence graph."""
    return network.skill_centrality(skill_pair_lift(spark, data_dir))


def skill_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find technology stacks as connected components of strongly co-occurring skills."""
    return network.skill_communities(skill_pair_lift(spark, data_dir))


def skill_learning_path(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return 10 skills, ordered to fully qualify a candidate for the most postings in a segment."""
    return baskets.skill_learning_path(
        inputs.read_segment_postings(spark, data_dir, segment)
    )


def _cooccurrence_matrix(
    spark: SparkSession, data_dir: str, segment: Segment
) -> DataFrame:
    skill_lists_df = materialise(
        inputs.read_segment_postings(spark, data_dir, segment).select("job_skills")
    )
    return cooccurrence.cooccurrence_matrix(skill_lists_df)
