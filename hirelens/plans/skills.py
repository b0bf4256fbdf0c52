"""Queries for skill demand and salaries by skill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.jobs import exports
from hirelens.operators import demand, mentions, sketches
from hirelens.operators.segments import (
    DEFAULT_COUNTRY,
    DEFAULT_SEGMENT,
    Segment,
    add_month_columns,
)
from hirelens.plans import inputs


def skill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode external postings into one row per raw skill mention, with month columns."""
    postings = add_month_columns(inputs.read_external_repartitioned(spark, data_dir))
    return mentions.skill_mentions(postings).select(
        "posting_id",
        "mention_no",
        "skill",
        "job_title_short",
        "job_country",
        "salary_year_avg",
        "month",
        "month_no",
        "month_str",
    )


def explode_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode cleaned postings into one row per standardised skill."""
    return mentions.explode_skills(inputs.cleaned(spark, data_dir))


def standardise_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw skill name in the external postings to its standard name."""
    return mentions.standardise_skills(
        inputs.read_external_repartitioned(spark, data_dir)
    )


def categorise_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a technology category to each standardised skill in the external postings."""
    by_skill = standardise_skills(spark, data_dir).groupBy("skill")
    return mentions.categorise_skills(by_skill.agg(F.sum("mentions").alias("mentions")))


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand, mean salary and category per standardised skill in the cleaned postings."""
    return demand.skill_demand(inputs.cleaned(spark, data_dir))


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most mentioned standardised skills in the cleaned postings."""
    return demand.top_skills(inputs.cleaned(spark, data_dir))


def skill_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and median salary by role and technology category, across all countries."""
    return demand.skill_category_demand(
        inputs.read_external_repartitioned(spark, data_dir)
    )


def source_skill_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand for each standardised skill between the scraped and external postings."""
    sources = inputs.cleaned(spark, data_dir), inputs.read_external_repartitioned(
        spark, data_dir
    )
    return demand.source_skill_comparison(*sources)


def approx_employers_per_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct employer count for each skill, per month and overall."""
    return sketches.approx_employers_per_skill(
        inputs.read_external_repartitioned(spark, data_dir)
    )


def skill_share_by_role(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return the share of each role's postings that list each skill, in one country."""
    return demand.skill_share_by_role(
        inputs.read_country_postings(spark, data_dir, country)
    )


def top_skills_per_role(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return the top five skills for each of a country's three most posted roles."""
    return demand.top_skills_per_role(
        inputs.read_country_postings(spark, data_dir, country)
    )


def skill_salary_stats(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return mention count and median salary per skill for a segment's postings with a salary."""
    return demand.skill_salary_stats(
        inputs.read_segment_postings(spark, data_dir, segment)
    )


def top_paid_skills(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return the ten skills with the highest median salary in a segment."""
    return demand.top_paid_skills(skill_salary_stats(spark, data_dir, segment))


def top_demanded_skills(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return median salaries of the ten skills most mentioned in segment postings with a salary."""
    return demand.top_demanded_skills(skill_salary_stats(spark, data_dir, segment))


def optimal_skills(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return demand, median salary and technology category for a segment's common skills."""
    return demand.optimal_skills(inputs.read_segment_postings(spark, data_dir, segment))


def skill_quadrants(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Classify a segment's common skills into quadrants by salary and demand."""
    return demand.skill_quadrants(optimal_skills(spark, data_dir, segment))


def skill_demand_with_salary(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return each skill's share of a segment's postings and its median salary, where available."""
    return demand.skill_demand_with_salary(
        inputs.read_segment_postings(spark, data_dir, segment)
    )


def skill_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segment: Segment = DEFAULT_SEGMENT,
) -> DataFrame:
    """Export a segment's skills to CSV, ranked by demand, with posting share and median salary."""
    path = inputs.output(spark, output_dir, "skill_summary.csv")
    return exports.export_skill_summary(
        inputs.read_segment_postings(spark, data_dir, segment), path
    )


def all_segment_skill_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ranked skill summary for every country and role to CSV."""
    path = inputs.output(spark, output_dir, "all_segment_skill_summary.csv")
    return exports.export_all_skill_summaries(
        inputs.read_external_repartitioned(spark, data_dir), path
    )
