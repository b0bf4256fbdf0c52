"""Salary analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import pay, sketches
from hirelens.operators.segments import DEFAULT_COUNTRY, DEFAULT_SEGMENT, Segment
from hirelens.plans import inputs


def salary_describe(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and quartiles of segment salaries."""
    return pay.salary_describe(inputs.read_segment_postings(spark, data_dir, segment))


def salary_histogram(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return a histogram of a segment's salaries with 40 equal-width bins."""
    return pay.salary_histogram(inputs.read_segment_postings(spark, data_dir, segment))


def salary_density(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return a kernel density estimate of a segment's salaries, evaluated at 200 points."""
    return pay.salary_density(inputs.read_segment_postings(spark, data_dir, segment))


def role_median_salary(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return the median salary of a country's six roles with the most salary data."""
    return pay.role_median_salary(
        inputs.read_country_postings(spark, data_dir, country)
    )


def salary_box_stats(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return box plot statistics for a country's six roles with the most salary data."""
    return pay.salary_box_stats(inputs.read_country_postings(spark, data_dir, country))


def skill_salary_premium(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Compare each role's median salary with and without each skill, in one country."""
    return pay.skill_salary_premium(
        inputs.read_country_postings(spark, data_dir, country)
    )


def experience_vs_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise salaries and their disclosure in scraped postings by country and experience."""
    return pay.experience_vs_salary(inputs.cleaned(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate salary percentiles by country and role."""
    return sketches.approx_salary_quantiles(inputs.external(spark, data_dir))


def monthly_pay_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly index of advertised salaries per country, adjusted for role mix."""
    return pay.monthly_pay_index(inputs.external(spark, data_dir))
