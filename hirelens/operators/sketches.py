"""Approximate aggregations using mergeable sketches, whose state is bounded per group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.dates import year_month
from hirelens.operators.mentions import deduplicate_skills, skill_mentions
from hirelens.operators.segments import filter_dated, filter_salaried, with_role

PERCENTILES = (10, 25, 50, 75, 90, 99)
ALL_MONTHS = "all"


def approx_salary_quantiles(
    external: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 1000
) -> DataFrame:
    """Estimate salary percentiles per country and role, with rank error up to ``1 / accuracy``."""
    salaried = with_role(filter_salaried(external)).filter(
        F.col("job_country").isNotNull()
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    segment_stats = salaried.groupBy(F.col("job_country").alias("country"), "role").agg(
        F.count("*").alias("salary_count"),
        F.percentile_approx("salary_year_avg", probabilities, accuracy).alias("salary"),
    )
    percentile_pairs = F.arrays_zip(F.lit(list(percentiles)), "salary")
    return segment_stats.select(
        "country",
        "role",
        "salary_count",
        F.inline(percentile_pairs).alias("percentile", "salary"),
    ).select("country", "role", "percentile", "salary_count", "salary")


def approx_employers_per_skill(
    external: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Count postings exactly and estimate distinct employers per skill, monthly and overall.

    The ``all`` period is the union of the monthly HyperLogLog sketches, so the postings are scanned
    once. The default precision gives a standard error below 1%.
    """
    valid_postings = filter_dated(external).filter(F.col("company_name").isNotNull())
    # Hash the company name because the sketch ignores empty strings.
    postings = deduplicate_skills(valid_postings).withColumns(
        {
            "month": year_month(F.col("job_posted_date")),
            "employer": F.xxhash64("company_name"),
        }
    )
    monthly_sketches = (
        skill_mentions(postings)
        .groupBy("skill", "month")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("employer", precision_bits).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.array("month", F.lit(ALL_MONTHS)))
        )
        .groupBy("skill", "period")
        .agg(
            F.sum("n").alias("postings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("employers"),
        )
    )


def approx_top_employers(external: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find employers with at least ``min_share`` of postings, using a frequent-items sketch.

    The count error is less than ``min_share / 4`` of all postings, so every employer at or above
    the threshold is returned and none below half of it.
    """
    # The sketch's error is at most 2.7 / max_tracked of the row count, regardless of row order.
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(11 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("company_name"), F.lit(k), F.lit(max_tracked)
    )
    summary = external.filter(F.col("company_name").isNotNull()).agg(
        top_k.alias("leaders"), F.count("*").alias("total")
    )
    counts = summary.select(
        F.inline("leaders").alias("company_name", "postings"), "total"
    )
    return counts.filter(F.col("postings") >= F.col("total") * (0.75 * min_share))
