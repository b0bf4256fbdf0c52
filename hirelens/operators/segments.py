"""Filters that select the external postings for a report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.dates import month_label, year_month

DEFAULT_COUNTRY = "United States"
DEFAULT_ROLE = "Data Analyst"


@dataclass(frozen=True)
class Segment:
    """A country and a standardised role to filter on, both matched exactly."""

    country: str = DEFAULT_COUNTRY
    role: str = DEFAULT_ROLE


DEFAULT_SEGMENT = Segment()


def filter_country(external: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Filter postings by country. The predicate is pushed down to the Parquet scan."""
    return external.filter(F.col("job_country") == country)


def filter_segment(
    external: DataFrame, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Filter postings by country and role. Both predicates are pushed down to the Parquet scan."""
    country_postings = filter_country(external, segment.country)
    return country_postings.filter(F.col("job_title_short") == segment.role)


def filter_salaried(external: DataFrame) -> DataFrame:
    """Keep postings with a non-null salary."""
    return external.filter(F.col("salary_year_avg").isNotNull())


def filter_dated(external: DataFrame) -> DataFrame:
    """Keep postings with a non-null posting date."""
    return external.filter(F.col("job_posted_date").isNotNull())


def with_role(external: DataFrame) -> DataFrame:
    """Rename ``job_title_short`` to ``role`` and drop postings where it is null."""
    return external.withColumnRenamed("job_title_short", "role").filter(
        F.col("role").isNotNull()
    )


def add_month_columns(external: DataFrame) -> DataFrame:
    """Add the posting month as ``month`` (yyyy-MM), ``month_no`` and ``month_str`` (e.g. Jan)."""
    posted_date = F.col("job_posted_date")
    return external.withColumns(
        {
            "month": year_month(posted_date),
            "month_no": F.month(posted_date),
            "month_str": month_label(F.month(posted_date)),
        }
    )
