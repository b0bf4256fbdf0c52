"""Month-over-month and year-over-year trends in skill demand."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.dates import (
    MONTH_LABELS,
    month_index,
    month_label,
    month_of_index,
    year_month,
)
from hirelens.functions.numbers import percent, percent_change
from hirelens.operators.mentions import count_mentions, skill_mentions
from hirelens.operators.segments import filter_dated, with_role
from hirelens.primitives.joins import attach
from hirelens.primitives.ranking import rank_by_count, top_n, top_n_per_group
from hirelens.storage.scratch import materialise

Period = Literal["month", "year_month"]

# Maps each period type to two functions: timestamp -> period index, and period index -> label.
_PERIODS = {
    "month": (F.month, month_label),
    "year_month": (month_index, month_of_index),
}


def monthly_skill_counts(segment_df: DataFrame) -> DataFrame:
    """Pivot skill mentions from all years into 12 zero-filled month columns, ranked by total."""
    dated_df = filter_dated(segment_df).withColumn(
        "month_no", F.month("job_posted_date")
    )
    month_aggs = [
        F.count_if(F.col("month_no") == month_no).alias(f"mentions_{label.lower()}")
        for month_no, label in enumerate(MONTH_LABELS, 1)
    ]
    pivoted_df = (
        skill_mentions(dated_df)
        .groupBy("skill")
        .agg(*month_aggs, F.count("*").alias("total"))
    )
    return rank_by_count(pivoted_df, "total", "skill")


def monthly_skill_share(
    segment_df: DataFrame, top: int | None = None, period: Period = "month"
) -> DataFrame:
    """Compute each skill's mentions as a percentage of postings, for every month with postings.

    The share is 0 when the skill is absent, and null for a month with no skill mentions at all.
    ``top`` limits the result to the most mentioned skills and adds a ``rank`` column. The period
    ``month`` aggregates across years; ``year_month`` keeps each year separate.
    """
    period_index_fn, period_label_fn = _PERIODS[period]
    dated_df = filter_dated(segment_df).withColumn(
        "month_no", period_index_fn(F.col("job_posted_date"))
    )
    counts_df = materialise(count_mentions(dated_df, ["month_no"]))

    is_skill = F.col("skill").isNotNull()
    calendar_df = (
        counts_df.groupBy("month_no")
        .agg(
            F.sum(F.when(~is_skill, F.col("mentions"))).alias("postings"),
            F.max(is_skill).alias("has_skills"),
        )
        .agg(F.collect_list(F.struct("month_no", "postings", "has_skills")))
    )
    series_df = (
        counts_df.filter(is_skill)
        .groupBy("skill")
        .agg(
            _collect_series_map("month_no", "mentions").alias("series"),
            F.sum("mentions").alias("total"),
        )
    )
    if top is not None:
        series_df = top_n(series_df, [F.desc("total"), "skill"], top)

    mentions = _count_for_period("series", F.col("month_no"))
    return (
        series_df.withColumn("calendar", calendar_df.scalar())
        .select("*", F.inline_outer("calendar"))
        .select(
            *([] if top is None else ["rank"]),
            "month_no",
            period_label_fn(F.col("month_no")).alias("month_label"),
            "skill",
            mentions.alias("mentions"),
            "postings",
            F.when(F.col("has_skills"), percent(mentions, "postings")).alias("pct"),
        )
    )


def top_skill_trends(ranked_shares_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the time series of the top ``n`` skills from a ranked :func:`monthly_skill_share`."""
    top_skills_df = ranked_shares_df.filter(F.col("rank") <= n)
    return top_skills_df.select("rank", "skill", "month_no", "month_label", "pct")


def skill_mom_change(shares_df: DataFrame) -> DataFrame:
    """Compute the percentage change in each skill's share from the previous available month.

    Null shares are forward-filled. Growth from zero is null rather than infinite.
    """
    skill_window = Window.partitionBy("skill").orderBy("month_no")
    filled_df = shares_df.withColumn(
        "known", F.last("pct", ignorenulls=True).over(skill_window)
    )
    mom_change = percent_change(F.col("known"), F.lag("known").over(skill_window))
    return filled_df.select(
        "skill", "month_no", "month_label", "pct", mom_change.alias("mom_change")
    )


def skill_net_growth(shares_df: DataFrame) -> DataFrame:
    """Compute each skill's percentage change in share from first to last month, sorted ascending."""
    first_last_df = shares_df.groupBy("skill").agg(
        F.min_by("pct", "month_no").alias("first_pct"),
        F.max_by("pct", "month_no").alias("last_pct"),
    )
    share_delta = F.col("last_pct") - F.col("first_pct")
    return first_last_df.withColumn(
        "net_growth", percent(share_delta, "first_pct")
    ).orderBy(F.asc_nulls_last("net_growth"), "skill")


def skill_movers(net_growth_df: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` rising and top ``n`` falling skills from :func:`skill_net_growth`."""
    growth = F.col("net_growth")
    direction = F.when(growth > 0, "rising").otherwise("falling")
    changed_df = net_growth_df.filter(growth != 0).withColumn("direction", direction)
    movers_df = top_n_per_group(
        changed_df, ["direction"], [F.abs(growth).desc(), "skill"], n
    )
    return movers_df.select("direction", "rank", "skill", "net_growth")


def forecast_skill_share(
    segment_df: DataFrame, top: int = 10, months_ahead: int = 3
) -> DataFrame:
    """Forecast the top skills' monthly shares by least-squares linear regression, floored at 0."""
    regression_df = (
        monthly_skill_share(segment_df, top, period="year_month")
        .fillna({"pct": 0.0})
        .groupBy("skill")
        .agg(
            F.regr_slope("pct", "month_no").alias("slope"),
            F.avg("pct").alias("mean_pct"),
            F.avg("month_no").alias("mean_month"),
            F.max("month_no").alias("last_month"),
        )
        .filter(F.col("slope").isNotNull())
    )
    forecast_months = F.sequence(
        F.col("last_month") + 1, F.col("last_month") + months_ahead
    )
    predicted_pct = F.col("mean_pct") + F.col("slope") * (
        F.col("month_no") - F.col("mean_month")
    )
    return regression_df.withColumn("month_no", F.explode(forecast_months)).select(
        "skill",
        month_of_index(F.col("month_no")).alias("month"),
        F.greatest(predicted_pct, F.lit(0.0)).alias("forecast_pct"),
    )


def skill_yearly_growth(external_df: DataFrame) -> DataFrame:
    """Compute each skill's yearly share of a role's postings and its year-over-year growth."""
    dated_df = filter_dated(with_role(external_df)).withColumn(
        "posted_year", F.year("job_posted_date")
    )
    series_df = materialise(
        count_mentions(dated_df, ["role", "posted_year"])
        .groupBy("role", "skill")
        .agg(_collect_series_map("posted_year", "mentions").alias("series"))
    )
    totals_df = series_df.filter(F.col("skill").isNull()).select(
        "role", F.col("series").alias("totals")
    )
    yearly_df = attach(
        series_df.filter(F.col("skill").isNotNull()), totals_df, ["role"]
    ).withColumn("posted_year", F.explode(F.map_keys("totals")))
    year = F.col("posted_year")
    share, previous_share = (
        percent(_count_for_period("series", y), _count_for_period("totals", y))
        for y in (year, year - 1)
    )
    return yearly_df.select(
        "role",
        "skill",
        year,
        _count_for_period("series", year).alias("mentions"),
        share.alias("pct"),
        percent_change(share, previous_share).alias("growth"),
    )


def monthly_role_mentions(external_df: DataFrame) -> DataFrame:
    """Count mentions by ``month`` (yyyy-MM), role and skill. Null-skill rows hold posting counts."""
    dated_df = filter_dated(with_role(external_df))
    monthly_df = dated_df.withColumn("month", year_month(F.col("job_posted_date")))
    return count_mentions(monthly_df, ["month", "role"])


def monthly_role_shares(counts_df: DataFrame) -> DataFrame:
    """Convert stored :func:`monthly_role_mentions` to shares of postings per month and role."""
    join_keys = ["month", "role"]
    totals_df = (
        counts_df.filter(F.col("skill").isNull())
        .drop("skill")
        .toDF(*join_keys, "postings")
    )
    joined_df = attach(
        counts_df.filter(F.col("skill").isNotNull()), totals_df, join_keys
    )
    return joined_df.withColumn("pct", percent("mentions", "postings"))


def _collect_series_map(period: str, count_col: str) -> Column:
    """Collect a time series into a map with one entry per period, regardless of posting volume."""
    return F.map_from_entries(F.collect_list(F.struct(period, count_col)))


def _count_for_period(series_col: str, period: Column) -> Column:
    return F.coalesce(F.try_element_at(series_col, period), F.lit(0))
