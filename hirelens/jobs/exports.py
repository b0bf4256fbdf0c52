"""Flat CSV exports for BI tools: the dashboard, the country export and the skill summaries."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import dashboard, demand
from hirelens.primitives.overlap import run_concurrently
from hirelens.sources.csv_io import export_csv
from hirelens.sources.postings import load_postings
from hirelens.storage.files import validate_no_path_overlap
from hirelens.storage.scratch import materialise

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DashboardRun:
    """Result of a dashboard run: the table, preview rows, and row, skill and role counts."""

    dashboard: DataFrame
    preview: list[Row]
    totals: dict[str, int]


def run_dashboard(
    spark: SparkSession,
    output_path: str,
    input_path: str | None = None,
    external_path: str | None = None,
    distinct_skills: bool = False,
    single_file: bool = False,
) -> DashboardRun:
    """Export the dashboard from the cleaned CSV, or from the external postings if it is missing."""
    validate_no_path_overlap(spark, input_path, external_path, output_path)
    postings = load_postings(spark, input_path, external_path)
    dashboard_df = materialise(dashboard.build_dashboard(postings, distinct_skills))
    _, preview, totals = run_concurrently(
        spark,
        lambda: export_csv(
            dashboard_df.orderBy(dashboard.dashboard_order()), output_path, single_file
        ),
        lambda: dashboard.dashboard_preview(dashboard_df).collect(),
        lambda: dashboard.dashboard_totals(dashboard_df).first().asDict(),
    )
    log.info("Saved the dashboard to %s: %s", output_path, totals)
    log.info("Its first rows:\n%s", "\n".join(map(str, preview)))
    return DashboardRun(dashboard_df, preview, totals)


def export_country(country_postings: DataFrame, path: str) -> DataFrame:
    """Export and return one country's demand and mean salary by skill, role and city."""
    export_df = materialise(dashboard.country_export(country_postings))
    export_csv(export_df, path)
    log.info("Saved the country export to %s", path)
    log_preview(
        "country export",
        export_df.orderBy(F.desc("job_count"), "skill", "role", "city"),
    )
    return export_df


def export_skill_summary(segment_postings: DataFrame, path: str) -> DataFrame:
    """Export one segment's skill summary in rank order, and return it."""
    return _export_ranked(demand.skill_summary(segment_postings), ["rank"], path)


def export_all_skill_summaries(external_postings: DataFrame, path: str) -> DataFrame:
    """Export and return the skill summary for every country and role."""
    summaries = demand.all_segment_skill_summary(external_postings)
    return _export_ranked(summaries, ["country", "role", "rank"], path)


def log_preview(title: str, df: DataFrame, n: int = 10) -> None:
    """Log the first ``n`` rows of ``df`` if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        log.info(
            "The first rows of the %s:\n%s", title, "\n".join(map(str, df.head(n)))
        )


def _export_ranked(summary: DataFrame, sort_columns: list[str], path: str) -> DataFrame:
    export_df = materialise(summary)
    export_csv(export_df.orderBy(sort_columns), path)
    log.info("Saved the skill summary to %s", path)
    log_preview("skill summary", export_df.orderBy(sort_columns))
    return export_df
