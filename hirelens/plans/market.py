"""Named queries for hiring activity by employer, location and role."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.jobs.publishing import export_employer_profiles
from hirelens.jobs.reports import run_exploratory_report
from hirelens.operators import employers, market, sketches
from hirelens.operators.segments import DEFAULT_SEGMENT, Segment
from hirelens.plans import inputs
from hirelens.primitives import ranking
from hirelens.sources.tables import EXTERNAL_POSTINGS


def exploratory_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segment: Segment = DEFAULT_SEGMENT,
) -> DataFrame:
    """Write the report on roles, locations, employers, salaries and skills; return its metrics."""
    report_dir = inputs.output(spark, output_dir, "exploratory_report")
    return run_exploratory_report(
        spark, EXTERNAL_POSTINGS.path_in(data_dir), report_dir, segment
    )


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size, date range, countries and roles of the external postings in one row."""
    return market.dataset_overview(inputs.external(spark, data_dir))


def segment_coverage(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Report how many postings in a segment list skills and how many disclose a salary."""
    return market.segment_coverage(
        inputs.read_segment_postings(spark, data_dir, segment)
    )


def postings_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all roles by worldwide posting count."""
    return market.postings_by_role(inputs.external(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by posting count."""
    return market.top_countries(inputs.external(spark, data_dir))


def benefit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many postings offer remote work, require no degree or include health insurance."""
    return market.benefit_shares(inputs.external(spark, data_dir))


def top_cities(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return a segment's top 15 locations by posting count."""
    return market.top_cities(inputs.read_segment_postings(spark, data_dir, segment))


def top_companies(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return a segment's top 15 employers, skipping the most frequent company name."""
    return market.top_companies(inputs.read_segment_postings(spark, data_dir, segment))


def restrict_to_top(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Filter a segment to its top 8 employers, skipping the most frequent company name."""
    postings_df = inputs.read_segment_postings(spark, data_dir, segment)
    return ranking.restrict_to_top(postings_df, "company_name", n=8, skip=1)


def monthly_company_hiring(
    spark: SparkSession, data_dir: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Count monthly postings for a segment's top 8 employers."""
    return market.monthly_company_hiring(
        inputs.read_segment_postings(spark, data_dir, segment)
    )


def approx_top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employers with at least 0.1% of all postings, with approximate counts."""
    return sketches.approx_top_employers(inputs.external(spark, data_dir))


def resolve_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every company name variant in both sources to its canonical employer."""
    source_dfs = inputs.external(spark, data_dir), inputs.cleaned(spark, data_dir)
    return employers.resolve_employers(*source_dfs)


def top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 employers by posting count across both sources, merging name variants."""
    return employers.top_employers(resolve_employers(spark, data_dir))


def employer_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each employer's hiring locations, required skills and salaries, using both sources."""
    source_dfs = inputs.read_external_repartitioned(spark, data_dir), inputs.cleaned(
        spark, data_dir
    )
    path = inputs.output(spark, output_dir, "employer_profiles.parquet")
    return export_employer_profiles(*source_dfs, path)
