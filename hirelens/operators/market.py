"""Job market aggregations by role, country, city, employer and benefit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.dates import year_month
from hirelens.functions.numbers import percent, round_half_even
from hirelens.operators.segments import filter_dated, with_role
from hirelens.primitives.ranking import (
    count_by_key,
    most_frequent,
    rank_by_count,
    restrict_to_top,
    top_n,
    top_n_per_group,
)

BENEFITS = ("job_work_from_home", "job_no_degree_mention", "job_health_insurance")


def build_posting_counts(
    external: DataFrame, benefits: Sequence[str] = BENEFITS
) -> DataFrame:
    """Aggregate posting counts and date ranges by country, role and benefit flags.

    All worldwide tables can be derived from this small aggregate by passing ``weight="postings"``.
    """
    return external.groupBy("job_country", "job_title_short", *benefits).agg(
        F.count("*").alias("postings"),
        F.min("job_posted_date").alias("first"),
        F.max("job_posted_date").alias("last"),
    )


def dataset_overview(external: DataFrame) -> DataFrame:
    """Return one row with the dataset's size, date range and distinct country and role counts."""
    # Pre-aggregate so the two distinct counts don't each duplicate every input row.
    return overview_from_counts(
        build_posting_counts(external, benefits=()), len(external.columns)
    )


def overview_from_counts(posting_counts: DataFrame, column_count: int) -> DataFrame:
    """Compute :func:`dataset_overview` from the output of :func:`build_posting_counts`."""
    return posting_counts.agg(
        F.coalesce(F.sum("postings"), F.lit(0)).alias("row_count"),
        F.lit(column_count).alias("column_count"),
        F.min("first").cast("date").alias("first_date"),
        F.max("last").cast("date").alias("last_date"),
        F.count_distinct("job_country").alias("countries"),
        F.count_distinct("job_title_short").alias("roles"),
    )


def segment_coverage(segment: DataFrame) -> DataFrame:
    """Return one row counting all postings, those with skills and those with a salary."""
    return segment.agg(
        F.count("*").alias("postings"),
        F.count_if(F.size("job_skills") > 0).alias("with_skills"),
        F.count("salary_year_avg").alias("with_salary"),
    )


def postings_by_role(external: DataFrame, weight: str | None = None) -> DataFrame:
    """Rank all roles by posting count."""
    roles = count_by_key(with_role(external), "role", weight=weight)
    return rank_by_count(roles, "postings", "role")


def top_countries(
    external: DataFrame, n: int = 15, weight: str | None = None
) -> DataFrame:
    """Return the top ``n`` countries by posting count."""
    countries = count_by_key(external, "job_country", weight=weight).toDF(
        "country", "postings"
    )
    return top_n(countries, [F.desc("postings"), "country"], n)


def top_cities(segment: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` raw ``job_location`` values by posting count."""
    return most_frequent(segment.withColumnRenamed("job_location", "city"), "city", n)


def top_companies(segment: DataFrame, n: int = 15, skip: int = 1) -> DataFrame:
    """Return the top ``n`` companies by posting count, after skipping the first ``skip``.

    The most frequent name is skipped by default because it is usually an agency.
    """
    return most_frequent(segment, "company_name", n, skip)


def monthly_company_hiring(segment: DataFrame, n: int = 8, skip: int = 1) -> DataFrame:
    """Count monthly postings for the ``n`` companies that :func:`top_companies` would return."""
    top_company_postings = filter_dated(
        restrict_to_top(segment, "company_name", n, skip)
    )
    month = year_month(F.col("job_posted_date")).alias("month")
    return top_company_postings.groupBy(month, "company_name").agg(
        F.count("*").alias("postings")
    )


def benefit_shares(
    external: DataFrame, benefits: Sequence[str] = BENEFITS, weight: str | None = None
) -> DataFrame:
    """Return the count and share of true and false values for each benefit flag, ignoring nulls."""
    row_weight = F.col(weight) if weight else F.lit(1)
    outcomes = [
        F.struct(
            F.lit(benefit).alias("benefit"),
            F.lit(value).alias("value"),
            F.sum(F.when(F.col(benefit) == value, row_weight)).alias("postings"),
            F.sum(F.when(F.col(benefit).isNotNull(), row_weight)).alias("answered"),
        )
        for benefit in benefits
        for value in (False, True)
    ]
    counts = external.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )
    return counts.filter(F.col("postings") > 0).select(
        "benefit",
        "value",
        "postings",
        round_half_even(percent("postings", "answered"), 1).alias("pct"),
    )


def hiring_by_window(external: DataFrame, weeks: int = 4) -> DataFrame:
    """Count postings per employer in sliding windows of ``weeks`` weeks starting every Monday."""
    posted_date = F.col("job_posted_date").cast("date")
    weekly_counts = (
        filter_dated(external)
        .filter(F.col("company_name").isNotNull())
        .groupBy(
            F.date_sub(posted_date, F.weekday(posted_date)).alias("monday"),
            "company_name",
        )
        .count()
    )
    window_starts = F.array(
        *(F.date_sub("monday", 7 * offset) for offset in range(weeks))
    )
    return (
        weekly_counts.withColumn("window_start", F.explode(window_starts))
        .withColumn("window_end", F.date_add("window_start", 7 * weeks))
        .groupBy("window_start", "window_end", "company_name")
        .agg(F.sum("count").alias("postings"))
    )


def top_employers_by_window(window_counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` employers by posting count in each :func:`hiring_by_window` window."""
    order = [F.desc("postings"), "company_name"]
    return top_n_per_group(window_counts, ["window_start"], order, n).select(
        "window_start", "window_end", "rank", "company_name", "postings"
    )
