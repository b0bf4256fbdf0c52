"""Cluster postings into skill profiles with k-means over the most frequent skills.

Identical profiles are aggregated into weighted rows before clustering, and only the ``k`` centroids
are collected to the driver. Initialisation is deterministic and all sums are integers, so the
result does not depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.skills import encode_skill_indices
from hirelens.functions.text import nested_literal
from hirelens.operators.mentions import deduplicate_skills, leading_skills
from hirelens.storage.scratch import materialise, release

_CONVERGENCE_TOLERANCE = 1e-6
_NUM_TOP_SKILLS = 5


class Cluster(NamedTuple):
    """A cluster's posting count and most frequent skills."""

    cluster_no: int
    postings: int
    leading_skills: list[str]


@dataclass(frozen=True)
class SkillProfiles:
    """Clustering result: the ``cluster_no`` of each posting and a summary of each cluster."""

    assignments: DataFrame
    clusters: list[Cluster]


def skill_profile_clusters(
    external_postings: DataFrame,
    k: int = 8,
    num_skills: int = 50,
    most_passes: int = 1000,
) -> SkillProfiles:
    """Cluster postings on the top ``num_skills`` skills, excluding those that list none of them."""
    skill_lists = materialise(
        deduplicate_skills(external_postings).select("posting_id", "job_skills")
    )
    skill_names = leading_skills(skill_lists, num_skills)
    encoded = skill_lists.withColumn(
        "profile", encode_skill_indices("job_skills", skill_names)
    )
    postings = encoded.filter(
        F.arrays_overlap("job_skills", nested_literal(skill_names, "array<string>"))
    )

    profiles = materialise(
        postings.groupBy("profile").agg(F.count("*").alias("postings"))
    )
    centroids, sizes, skill_counts = _fit_kmeans(
        profiles, k, len(skill_names), most_passes
    )
    release(profiles)

    clusters = [
        Cluster(
            cluster + 1,
            int(sizes[cluster]),
            _top_skill_names(skill_counts[cluster], skill_names),
        )
        for cluster in range(k)
        if sizes[cluster]
    ]
    assignments = postings.select(
        "posting_id",
        F.size("profile").alias("known_skills"),
        (_nearest_centroid(centroids)["cluster"] + 1).alias("cluster_no"),
    )
    return SkillProfiles(assignments, clusters)


def _fit_kmeans(
    profiles: DataFrame, k: int, num_skills: int, most_passes: int
) -> tuple[np.ndarray, ...]:
    """Run k-means to convergence and return the centroids, cluster sizes and skill counts."""
    # Initialise each cluster with the postings that list one of the top k skills.
    initial_clusters = F.explode(F.filter("profile", lambda skill: skill < k))
    sizes, skill_counts = _aggregate_clusters(profiles, initial_clusters, k, num_skills)
    objective = -np.inf
    for _ in range(most_passes):
        # An empty cluster's centroid is placed outside the unit cube, unless it can be reseeded.
        centroids = np.where(
            sizes[:, None] > 0, skill_counts / np.maximum(sizes, 1)[:, None], 2.0
        )
        num_non_empty = np.count_nonzero(sizes)
        seed_profile = (
            None if num_non_empty == k else _furthest_profile(profiles, centroids)
        )
        if seed_profile:
            centroids[sizes.argmin()] = np.isin(np.arange(num_skills), seed_profile)
        sizes, skill_counts = _aggregate_clusters(
            profiles, _nearest_centroid(centroids)["cluster"], k, num_skills
        )
        prev_objective = objective
        objective = ((skill_counts**2).sum(axis=1) / np.maximum(sizes, 1)).sum()
        same_clusters = not seed_profile and np.count_nonzero(sizes) == num_non_empty
        if (
            same_clusters
            and objective - prev_objective <= _CONVERGENCE_TOLERANCE * objective
        ):
            return centroids, sizes, skill_counts
    raise ArithmeticError(f"The clusters did not settle in {most_passes} passes")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` from ``profile`` and the nearest ``cluster``."""
    # Starting from the zero vector, each skill changes the squared distance by 1 - 2 * centroid.
    terms = [
        {"empty": centroid @ centroid, "step": (1 - 2 * centroid).tolist()}
        for centroid in centroids
    ]

    def distance_to_centroid(centroid: Column, cluster: Column) -> Column:
        distance = F.aggregate(
            "profile",
            centroid["empty"],
            lambda acc, skill: acc + centroid["step"][skill],
        )
        return F.struct(distance.alias("distance"), cluster.alias("cluster"))

    terms_array = nested_literal(
        terms, "array<struct<empty: double, step: array<double>>>"
    )
    return F.array_min(F.transform(terms_array, distance_to_centroid))


def _aggregate_clusters(
    profiles: DataFrame, cluster: Column, k: int, num_skills: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posting counts per cluster and per (cluster, skill) pair."""
    counts = (
        profiles.withColumn("cluster", cluster)
        .withColumn("skill", F.explode(F.array_append("profile", num_skills)))
        .groupBy("cluster", "skill")
        .sum("postings")
    )
    totals = np.zeros((k, num_skills + 1))
    for cluster_idx, skill_idx, posting_count in counts.collect():
        totals[cluster_idx, skill_idx] = posting_count
    return totals[:, num_skills], totals[:, :num_skills]


def _furthest_profile(profiles: DataFrame, centroids: np.ndarray) -> list[int] | None:
    candidates = profiles.withColumn(
        "distance", _nearest_centroid(centroids)["distance"]
    ).filter("distance > 0")
    furthest = candidates.orderBy(F.desc("distance"), "profile").first()
    return furthest and furthest["profile"]


def _top_skill_names(skill_counts: np.ndarray, skill_names: list[str]) -> list[str]:
    top_indices = np.argsort(-skill_counts, kind="stable")[:_NUM_TOP_SKILLS]
    return [skill_names[idx] for idx in top_indices if skill_counts[idx]]
