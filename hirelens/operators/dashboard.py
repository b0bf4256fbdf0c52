"""BI tables of demand and salary by skill, role, city and experience level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.numbers import finite_or_null, percent, round_half_even
from hirelens.operators.mentions import (
    coerce_skill_arrays,
    count_mentions,
    explode_mentions_with_posting_rows,
    skill_mentions,
    with_posting_totals,
)
from hirelens.operators.segments import with_role
from hirelens.primitives import quantiles
from hirelens.primitives.joins import attach
from hirelens.storage.scratch import materialise
from hirelens.vocabulary import DEFAULT_SKILLS, UNKNOWN

DIMENSIONS = ("skill", "role", "city", "experience_level")
SHARE_KEYS = ("role", "city")
DASHBOARD_SCHEMA = (
    "skill string, role string, city string, experience_level string, job_count bigint, "
    "avg_salary double, median_salary double, pct_of_postings double"
)


def build_dashboard(postings: DataFrame, distinct_skills: bool = False) -> DataFrame:
    """Aggregate mentions, mean and exact median salary, and share of postings by ``DIMENSIONS``.

    Null is a valid grouping key, but ``job_count`` is zero for a null role. The share's denominator
    is all postings for the role and city, at any level and with or without skills. Duplicate skills
    in a posting are all counted, so a share can exceed 100 unless ``distinct_skills`` is set.
    """
    tally = build_dashboard_tally(postings, distinct_skills=distinct_skills)
    return dashboard_from_tally(materialise(tally))


def ensure_dimensions(postings: DataFrame) -> DataFrame:
    """Add missing role, city and level columns as ``Unknown``, and ``salary_usd`` if absent.

    The salary falls back to ``salary_year_avg``, or to null if that is missing too.
    """
    existing_cols = postings.columns
    defaults = {
        name: F.lit(UNKNOWN)
        for name in ("job_title", "location", "experience_level")
        if name not in existing_cols
    }
    if "salary_usd" not in existing_cols:
        fallback_salary = (
            F.col("salary_year_avg")
            if "salary_year_avg" in existing_cols
            else F.lit(None)
        )
        defaults["salary_usd"] = fallback_salary.cast("double")
    return postings.withColumns(defaults)


def build_dashboard_tally(
    postings: DataFrame, by: Sequence[str] = (), distinct_skills: bool = False
) -> DataFrame:
    """Build a salary frequency table per dashboard row. Rows with a null skill hold posting counts.

    Tallies of disjoint sets of postings are additive, which incremental refreshes rely on. ``by``
    lists extra grouping columns, such as a month, with a separate dashboard for each group.
    """
    return _tally_facts(
        _select_facts(postings, by, distinct_skills), [*by, *DIMENSIONS]
    )


def dashboard_from_tally(tally: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the dashboard from a stored or materialised :func:`build_dashboard_tally` result."""
    aggregates = quantiles.summarise(
        tally.filter(F.col("skill").isNotNull()),
        [*by, *DIMENSIONS],
        mentions=quantiles.count_rows(),
        avg_salary=quantiles.mean(),
        median_salary=F.rint(quantiles.median()),
    )
    return _format_dashboard(aggregates, _posting_totals(tally, [*by, *SHARE_KEYS]), by)


def approx_dashboard(postings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Build the dashboard with approximate medians, with a rank error of at most ``1 / accuracy``.

    Shuffle size depends only on the number of groups, not on the number of salaries in each.
    """
    facts = _select_facts(postings)
    counts = (
        skill_mentions(facts, "skills")
        .groupBy(*DIMENSIONS)
        .agg(F.count("*").alias("mentions"), F.avg("salary").alias("avg_salary"))
    )
    # Quantile sketches trigger sort-based aggregation, so filter out null salaries first.
    medians = (
        skill_mentions(facts.filter(F.col("salary").isNotNull()), "skills")
        .groupBy(*DIMENSIONS)
        .agg(F.percentile_approx("salary", 0.5, accuracy).alias("median_salary"))
    )
    totals = facts.groupBy(*SHARE_KEYS).agg(F.count("*").alias("postings"))
    return _format_dashboard(attach(counts, medians, DIMENSIONS), totals)


def role_city_share(postings: DataFrame) -> DataFrame:
    """Compute each skill's share of postings per role and city, across all experience levels."""
    counts = count_mentions(_select_facts(postings), SHARE_KEYS, "skills")
    share = round_half_even(percent("mentions", "postings"), 1)
    return with_posting_totals(counts, SHARE_KEYS, "mentions").select(
        "skill", *SHARE_KEYS, "mentions", "postings", share.alias("pct_of_postings")
    )


def dashboard_subtotals(external_postings: DataFrame) -> DataFrame:
    """Roll up mentions, exact median salary and share by skill (depth 1), role (2) and city (3)."""
    facts = external_postings.select(
        "job_title_short", "job_location", "salary_year_avg", "job_skills"
    )
    grouping_sets = [
        ["skill", "value", *SHARE_KEYS[:num_keys]]
        for num_keys in range(len(SHARE_KEYS) + 1)
    ]
    depth = len(grouping_sets) - F.grouping("role") - F.grouping("city")
    tally = materialise(
        _tally_facts(
            facts.toDF(*SHARE_KEYS, "salary", "skills"), ["skill", *SHARE_KEYS]
        )
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(depth.cast("int").alias("depth"), F.sum("n").alias("n"))
    )
    aggregates = quantiles.summarise(
        tally.filter(F.col("skill").isNotNull()),
        ["depth", "skill", *SHARE_KEYS],
        mentions=quantiles.count_rows(),
        median_salary=quantiles.median(),
    )
    join_keys = ["depth", *SHARE_KEYS]
    with_totals = attach(aggregates, _posting_totals(tally, join_keys), join_keys)
    return with_totals.withColumn(
        "pct_of_postings", percent("mentions", "postings")
    ).drop("postings")


def country_export(country_postings: DataFrame) -> DataFrame:
    """Aggregate mentions and mean salary by skill, role and city, excluding null roles and cities.

    ``job_count`` only counts mentions with a non-null ``job_title``.
    """
    located_postings = with_role(country_postings).filter(
        F.col("job_location").isNotNull()
    )
    return (
        skill_mentions(located_postings)
        .groupBy("skill", "role", F.col("job_location").alias("city"))
        .agg(
            F.count("job_title").alias("job_count"),
            F.rint(F.avg("salary_year_avg")).alias("avg_salary"),
        )
    )


def dashboard_order() -> list[Column]:
    """Return the sort order: role (nulls last), ``job_count`` descending, then the other keys."""
    return [
        F.asc_nulls_last("role"),
        F.desc("job_count"),
        *map(F.asc_nulls_last, ("skill", "city", "experience_level")),
    ]


def dashboard_preview(dashboard: DataFrame, n: int = 15) -> DataFrame:
    """Return the first ``n`` rows, sorted by :func:`dashboard_order`."""
    return dashboard.orderBy(dashboard_order()).limit(n)


def dashboard_totals(dashboard: DataFrame) -> DataFrame:
    """Return a single row with the counts of rows, distinct skills and distinct non-null roles."""
    return dashboard.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("skill").alias("skills"),
        F.count_distinct("role").alias("roles"),
    )


def _select_facts(
    postings: DataFrame, by: Sequence[str] = (), distinct_skills: bool = False
) -> DataFrame:
    skills = F.array_remove("required_skills", DEFAULT_SKILLS)
    return coerce_skill_arrays(ensure_dimensions(postings)).select(
        *by,
        F.col("job_title").alias("role"),
        F.col("location").alias("city"),
        "experience_level",
        finite_or_null(F.col("salary_usd").cast("double")).alias("salary"),
        (F.array_distinct(skills) if distinct_skills else skills).alias("skills"),
    )


def _tally_facts(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    value = F.when(F.col("skill").isNotNull(), F.col("salary")).alias("value")
    return (
        explode_mentions_with_posting_rows(facts, "skills")
        .groupBy(*keys, value)
        .agg(F.count("*").alias("n"))
    )


def _posting_totals(tally: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        tally.filter(F.col("skill").isNull())
        .groupBy(*keys)
        .agg(F.sum("n").alias("postings"))
    )


def _format_dashboard(
    aggregates: DataFrame, totals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    job_count = F.when(F.col("role").isNull(), 0).otherwise(F.col("mentions"))
    return attach(aggregates, totals, [*by, *SHARE_KEYS]).select(
        *by,
        *DIMENSIONS,
        job_count.alias("job_count"),
        F.rint("avg_salary").alias("avg_salary"),
        "median_salary",
        round_half_even(percent(job_count, "postings"), 1).alias("pct_of_postings"),
    )
