"""Queries for skill demand trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.jobs.reports import run_skill_trends_report
from hirelens.operators import segments, trends
from hirelens.operators.segments import DEFAULT_SEGMENT, Segment
from hirelens.plans import inputs
from hirelens.sources.tables import EXTERNAL_POSTINGS


def skill_trends_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segment: Segment = DEFAULT_SEGMENT,
) -> DataFrame:
    """Write the full skill trends report for a segment and return its key metrics."""
    report_dir = inputs.output(spark, output_dir, "skill_trends_report")
    return run_skill_trends_report(
        spark, EXTERNAL_POSTINGS.path_in(data_dir), report_dir, segment
    )


def add_month_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-month, month number and month name of each external posting."""
    posting_dates = inputs.external(spark, data_dir).select(
        "posting_id", "job_posted_date"
    )
    return segments.add_month_columns(posting_dates)


def monthly_skill_counts(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Count mentions per skill in a segment, pivoted to one column per calendar month."""
    return trends.monthly_skill_counts(
        inputs.read_segment_postings(spark, data_dir, segment)
    )


def monthly_skill_share(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return each skill's share of a segment's postings per calendar month."""
    return trends.monthly_skill_share(
        inputs.read_segment_postings(spark, data_dir, segment)
    )


def top_skill_trends(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return the monthly shares of a segment's top five skills by demand."""
    return trends.top_skill_trends(_top_skill_shares(spark, data_dir, segment))


def skill_mom_change(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return the month-over-month change in demand for a segment's top ten skills."""
    return trends.skill_mom_change(_top_skill_shares(spark, data_dir, segment))


def skill_net_growth(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return the change in demand from the first to last month for a segment's top ten skills."""
    return trends.skill_net_growth(_top_skill_shares(spark, data_dir, segment))


def skill_movers(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return the three fastest rising and three fastest falling of a segment's top ten skills."""
    return trends.skill_movers(skill_net_growth(spark, data_dir, segment))


def forecast_skill_share(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Forecast demand for a segment's top ten skills over the next three months."""
    return trends.forecast_skill_share(
        inputs.read_segment_postings(spark, data_dir, segment)
    )


def skill_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year change in demand by skill and role, across all countries."""
    return trends.skill_yearly_growth(
        inputs.read_external_repartitioned(spark, data_dir)
    )


def _top_skill_shares(
    spark: SparkSession, data_dir: str, segment: Segment
) -> DataFrame:
    return trends.monthly_skill_share(
        inputs.read_segment_postings(spark, data_dir, segment), top=10
    )
