"""Exploratory and skill trend reports. Each writes its tables and returns their key figures."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.jobs.exports import export_country, export_skill_summary, log_preview
from hirelens.operators import cooccurrence, demand, market, pay, trends
from hirelens.operators.segments import (
    DEFAULT_SEGMENT,
    Segment,
    filter_country,
    filter_segment,
)
from hirelens.primitives.overlap import run_concurrently
from hirelens.sources.external import read_external
from hirelens.storage.files import join, validate_overwritable
from hirelens.storage.scratch import materialise, release, materialise_as_parquet

log = logging.getLogger(__name__)

# Maps each report table to the (item, detail, value) source columns for its key figures.
_EXPLORATORY_FIGURES = {
    "postings_by_role": ("role", None, "postings"),
    "top_countries": ("country", None, "postings"),
    "benefit_shares": ("benefit", "value", "pct"),
    "top_cities": ("city", None, "postings"),
    "top_companies": ("company_name", None, "postings"),
    "monthly_company_hiring": ("company_name", "month", "postings"),
    "salary_box_stats": ("role", None, "median"),
    "salary_histogram": ("bin", None, "postings"),
    "top_skills_per_role": ("role", "skill", "skill_pct"),
    "top_paid_skills": ("skill", None, "median_salary"),
    "top_demanded_skills": ("skill", None, "salary_count"),
}
_TREND_FIGURES = {
    "top_skill_trends": ("skill", "month_label", "pct"),
    "skill_cooccurrence": ("skill_a", "skill_b", "co_occurrences"),
    "top_skill_pairs": ("skill_pair", "rank", "co_occurrences"),
    "optimal_skills": ("skill", "category", "skill_pct"),
    "skill_quadrants": ("skill", "quadrant", "median_salary"),
    "skill_mom_change": ("skill", "month_label", "mom_change"),
    "skill_net_growth": ("skill", None, "net_growth"),
    "skill_movers": ("skill", "direction", "net_growth"),
    "skill_summary": ("skill", None, "job_count"),
}


def run_exploratory_report(
    spark: SparkSession,
    external_path: str,
    output_dir: str,
    segment: Segment = DEFAULT_SEGMENT,
) -> DataFrame:
    """Analyse roles, countries, cities, employers, salaries and skills; write the country export.

    The input is scanned twice: once to count postings across all countries, and once to
    materialise the parsed postings for the selected country.
    """
    external_postings = read_external(spark, external_path)
    unused_columns = ("posting_id", *market.BENEFITS)
    posting_counts, country_postings = run_concurrently(
        spark,
        lambda: materialise(market.build_posting_counts(external_postings)),
        lambda: materialise_as_parquet(
            filter_country(external_postings, segment.country).drop(*unused_columns)
        ),
    )
    log_preview(f"postings of {segment.country}", country_postings)
    postings = filter_segment(country_postings, segment)
    salary_stats, _ = run_concurrently(
        spark,
        lambda: materialise(demand.skill_salary_stats(postings)),
        lambda: export_country(
            country_postings, join(output_dir, "country_export.csv")
        ),
    )
    tables = _write_tables(
        spark,
        output_dir,
        salary_box_stats=lambda: pay.salary_box_stats(country_postings),
        top_skills_per_role=lambda: demand.top_skills_per_role(country_postings),
        dataset_overview=lambda: market.overview_from_counts(
            posting_counts, len(external_postings.columns)
        ),
        postings_by_role=lambda: market.postings_by_role(
            posting_counts, weight="postings"
        ),
        top_countries=lambda: market.top_countries(posting_counts, weight="postings"),
        benefit_shares=lambda: market.benefit_shares(posting_counts, weight="postings"),
        top_cities=lambda: market.top_cities(postings),
        top_companies=lambda: market.top_companies(postings),
        monthly_company_hiring=lambda: market.monthly_company_hiring(postings),
        salary_describe=lambda: pay.salary_describe(postings),
        salary_histogram=lambda: pay.salary_histogram(postings),
        salary_density=lambda: pay.salary_density(postings),
        top_paid_skills=lambda: demand.top_paid_skills(salary_stats),
        top_demanded_skills=lambda: demand.top_demanded_skills(salary_stats),
    )
    release(posting_counts, country_postings, salary_stats)
    return _collect_key_figures(tables, _EXPLORATORY_FIGURES)


def run_skill_trends_report(
    spark: SparkSession,
    external_path: str,
    output_dir: str,
    segment: Segment = DEFAULT_SEGMENT,
) -> DataFrame:
    """Analyse monthly demand, co-occurrence, demand vs. salary and growth; write the summary."""
    postings = _materialise_segment(read_external(spark, external_path), segment)
    summary_path = join(output_dir, "skill_summary.csv")
    coverage, monthly_shares, cooccurrence_matrix, optimal_skills, summary = (
        run_concurrently(
            spark,
            lambda: market.segment_coverage(postings).first(),
            lambda: materialise(trends.monthly_skill_share(postings, top=10)),
            lambda: materialise(cooccurrence.cooccurrence_matrix(postings)),
            lambda: materialise(demand.optimal_skills(postings)),
            lambda: export_skill_summary(postings, summary_path),
        )
    )
    log.info("Coverage of %s: %s", segment, coverage.asDict())
    tables = _write_tables(
        spark,
        output_dir,
        top_skill_trends=lambda: trends.top_skill_trends(monthly_shares),
        skill_cooccurrence=lambda: cooccurrence.skill_cooccurrence(cooccurrence_matrix),
        top_skill_pairs=lambda: cooccurrence.top_skill_pairs(cooccurrence_matrix),
        optimal_skills=lambda: optimal_skills,
        skill_quadrants=lambda: demand.skill_quadrants(optimal_skills),
        skill_mom_change=lambda: trends.skill_mom_change(monthly_shares),
        skill_net_growth=lambda: trends.skill_net_growth(monthly_shares),
        skill_movers=lambda: trends.skill_movers(
            trends.skill_net_growth(monthly_shares)
        ),
        skill_summary=lambda: summary,
    )
    release(postings, monthly_shares, cooccurrence_matrix, optimal_skills, summary)
    return _collect_key_figures(tables, _TREND_FIGURES)


def _materialise_segment(
    external_postings: DataFrame, segment: Segment, *extra_columns: str
) -> DataFrame:
    postings = filter_segment(external_postings, segment)
    return materialise(
        postings.select(
            "job_skills", "salary_year_avg", "job_posted_date", *extra_columns
        )
    )


def _write_tables(
    spark: SparkSession, output_dir: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite each named Parquet table in ``output_dir`` and return the tables read back."""

    def make_writer(name: str) -> Callable[[], DataFrame]:
        def write() -> DataFrame:
            df = builders[name]()
            path = join(output_dir, f"{name}.parquet")
            validate_overwritable(spark, path)
            df.write.mode("overwrite").parquet(path)
            log.info("Saved %s", path)
            return spark.read.schema(df.schema).parquet(path)

        return write

    return dict(zip(builders, run_concurrently(spark, *map(make_writer, builders))))


def _collect_key_figures(
    tables: Mapping[str, DataFrame], columns: Mapping[str, tuple[str, str | None, str]]
) -> DataFrame:
    key_figure_dfs = [
        tables[name].select(
            F.lit(name).alias("report"),
            F.col(item).cast("string").alias("item"),
            (F.col(detail).cast("string") if detail else F.lit("")).alias("detail"),
            F.col(value).cast("double").alias("value"),
        )
        for name, (item, detail, value) in columns.items()
    ]
    return reduce(DataFrame.union, key_figure_dfs)
