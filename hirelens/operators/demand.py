"""Skill demand and salary aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.numbers import percent, round_half_even
from hirelens.functions.skills import get_skill_category, normalise_skill_name
from hirelens.operators.mentions import (
    categorise_skills,
    count_mentions,
    explode_skills,
    explode_mentions_with_posting_rows,
    skill_mentions,
    normalise_skill_column,
    with_posting_totals,
)
from hirelens.operators.segments import filter_salaried, with_role
from hirelens.primitives import quantiles
from hirelens.primitives.joins import broadcast_if_small, row_count
from hirelens.primitives.ranking import (
    most_frequent,
    rank_by_count,
    top_n,
    top_n_per_group,
)
from hirelens.storage.scratch import materialise
from hirelens.vocabulary import CHART_CATEGORIES


def skill_demand(cleaned: DataFrame) -> DataFrame:
    """Return mention count, mean salary, share of postings and category per normalised skill."""
    # Whole cents sum exactly, so rounding a mean at a half cent doesn't depend on row order.
    mean_cents = F.avg(F.rint(F.col("salary_usd") * 100))
    skill_stats = (
        explode_mentions_with_posting_rows(cleaned, normalise_skill_column(cleaned))
        .groupBy("skill")
        .agg(
            F.count("*").alias("job_count"),
            (F.rint(mean_cents) / 100).alias("avg_salary_usd"),
        )
    )
    demand = with_posting_totals(skill_stats, [], "job_count").select(
        "skill",
        "job_count",
        "avg_salary_usd",
        round_half_even(percent("job_count", "postings"), 2).alias("pct_of_jobs"),
    )
    return categorise_skills(demand).orderBy(F.desc("job_count"), "skill")


def top_skills(cleaned: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most mentioned normalised skills."""
    return most_frequent(explode_skills(cleaned), "skill", n, count="job_count")


def skill_share_by_role(country_postings: DataFrame) -> DataFrame:
    """Return each skill's mention count as a percentage of each role's postings."""
    counts = count_mentions(with_role(country_postings), ["role"])
    return with_posting_totals(counts, ["role"], "mentions", total="jobs_total").select(
        "role",
        "skill",
        F.col("mentions").alias("skill_count"),
        "jobs_total",
        round_half_even(percent("mentions", "jobs_total"), 1).alias("skill_pct"),
    )


def top_skills_per_role(
    country_postings: DataFrame, n_roles: int = 3, n_skills: int = 5
) -> DataFrame:
    """Return the top skills, ranked by rounded share, for the roles with the most postings."""
    roles = most_frequent(with_role(country_postings), "role", n_roles).select(
        F.col("rank").alias("role_rank"), "role"
    )
    shares = skill_share_by_role(country_postings).join(
        broadcast_if_small(roles, n_roles), "role"
    )
    ranked = top_n_per_group(shares, ["role"], [F.desc("skill_pct"), "skill"], n_skills)
    return ranked.select("role_rank", "role", "rank", "skill", "skill_pct")


def skill_demand_with_salary(segment: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return mention count, share of postings, exact median salary and salary count per skill."""
    keys = [*by, "skill"]
    skill_stats = quantiles.summarise(
        quantiles.value_counts(
            explode_mentions_with_posting_rows(segment), keys, "salary_year_avg"
        ),
        keys,
        job_count=quantiles.count_rows(),
        median_salary=F.rint(quantiles.median()),
        salary_count=quantiles.count_values(),
    )
    return with_posting_totals(skill_stats, by, "job_count").select(
        *keys,
        "job_count",
        round_half_even(percent("job_count", "postings"), 1).alias("pct_of_postings"),
        "median_salary",
        "salary_count",
    )


def skill_summary(segment: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank :func:`skill_demand_with_salary` by mention count within each ``by`` group."""
    demand = skill_demand_with_salary(segment, by)
    ranked = rank_by_count(demand, "job_count", "skill", by)
    return ranked.select(*by, "rank", *demand.columns[len(by) :])


def all_segment_skill_summary(external: DataFrame) -> DataFrame:
    """Compute :func:`skill_summary` for every country and role in a single pass."""
    postings = with_role(external).withColumnRenamed("job_country", "country")
    return skill_summary(
        postings.filter(F.col("country").isNotNull()), ["country", "role"]
    )


def skill_salary_stats(segment: DataFrame) -> DataFrame:
    """Return mention count and exact median salary per skill, over postings with a salary."""
    mentions = skill_mentions(filter_salaried(segment))
    return quantiles.summarise(
        quantiles.value_counts(mentions, ["skill"], "salary_year_avg"),
        ["skill"],
        salary_count=quantiles.count_values(),
        median_salary=quantiles.median(),
    )


def top_paid_skills(salary_stats: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` highest-paid skills in :func:`skill_salary_stats`, with no minimum count."""
    return top_n(salary_stats, [F.desc("median_salary"), "skill"], n)


def top_demanded_skills(salary_stats: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most mentioned skills in :func:`skill_salary_stats`.

    ``pay_order`` ranks them by ascending median salary.
    """
    top_by_demand = top_n(salary_stats, [F.desc("salary_count"), "skill"], n)
    ranked_by_salary = top_n(
        top_by_demand, ["median_salary", "skill"], n, rank="pay_order"
    )
    return ranked_by_salary.select(*top_by_demand.columns, "pay_order")


def optimal_skills(segment: DataFrame, min_pct: float = 5.0) -> DataFrame:
    """Return demand and median salary for skills in over ``min_pct``% of salaried postings."""
    salaried_count = row_count(filter_salaried(segment))
    stats = skill_salary_stats(segment).withColumnRenamed("salary_count", "skill_count")
    return (
        stats.withColumn("skill_pct", percent("skill_count", salaried_count))
        .filter(F.col("skill_pct") > min_pct)
        .withColumn("category", get_skill_category(F.lower("skill"), CHART_CATEGORIES))
    )


def skill_quadrants(skill_stats: DataFrame) -> DataFrame:
    """Assign :func:`optimal_skills` rows to quadrants split at the median salary and demand."""
    skills = materialise(skill_stats.select("skill", "median_salary", "skill_pct"))
    thresholds = {
        "pay_cut": skills.agg(F.median("median_salary")).scalar(),
        "demand_cut": skills.agg(F.median("skill_pct")).scalar(),
    }
    pay_level = F.when(F.col("median_salary") >= F.col("pay_cut"), "high").otherwise(
        "low"
    )
    demand_level = F.when(F.col("skill_pct") >= F.col("demand_cut"), "high").otherwise(
        "low"
    )
    quadrant = F.format_string("%s_pay_%s_demand", pay_level, demand_level)
    return skills.withColumns(thresholds).withColumn("quadrant", quadrant)


def skill_category_demand(external: DataFrame) -> DataFrame:
    """Return mentions, postings, share and median salary per role and skill category."""
    categories = F.transform(
        "job_skills", lambda skill: get_skill_category(normalise_skill_name(skill))
    )
    postings = with_role(external).withColumn("categories", categories)
    # The skill column holds the category here, with one row per posting and distinct category.
    exploded = explode_mentions_with_posting_rows(
        postings, F.array_distinct("categories")
    )
    mention_count = F.size("categories") - F.array_size(
        F.array_remove("categories", F.col("skill"))
    )
    keys = ["role", "skill"]
    salary_counts = exploded.groupBy(
        *keys, F.col("salary_year_avg").alias("value")
    ).agg(F.count("*").alias("n"), F.sum(mention_count).alias("mentions"))
    category_stats = quantiles.summarise(
        materialise(salary_counts),
        keys,
        mentions=F.sum("mentions"),
        postings=quantiles.count_rows(),
        median_salary=quantiles.median(),
    )
    return with_posting_totals(
        category_stats, ["role"], "postings", total="of_role"
    ).select(
        "role",
        F.col("skill").alias("skill_category"),
        "mentions",
        "postings",
        percent("postings", "of_role").alias("pct_of_postings"),
        "median_salary",
    )


def source_skill_comparison(cleaned: DataFrame, external: DataFrame) -> DataFrame:
    """Compare each normalised skill's posting count and share across the two sources."""
    sources = {
        "scraped": (cleaned, "required_skills"),
        "external": (external, "job_skills"),
    }
    scraped_skills, external_skills = (
        postings.select(
            F.lit(source).alias("side"),
            F.array_distinct(normalise_skill_column(postings, column)).alias("skills"),
        )
        for source, (postings, column) in sources.items()
    )
    counts = materialise(
        explode_mentions_with_posting_rows(
            scraped_skills.union(external_skills), "skills"
        )
        .groupBy("skill")
        .agg(*(F.count_if(F.col("side") == source).alias(source) for source in sources))
    )
    totals = counts.filter(F.col("skill").isNull())
    metric_cols = []
    for source in sources:
        share = percent(source, totals.select(source).scalar())
        metric_cols += [
            F.col(source).alias(f"{source}_postings"),
            share.alias(f"{source}_pct"),
        ]
    return counts.filter(F.col("skill").isNotNull()).select("skill", *metric_cols)
