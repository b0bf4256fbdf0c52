"""Salary distribution statistics for box plots, histograms and density curves."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.dates import month_index, year_month
from hirelens.operators.mentions import (
    deduplicate_skills,
    explode_mentions_with_posting_rows,
)
from hirelens.operators.segments import filter_salaried, with_role
from hirelens.primitives import quantiles
from hirelens.primitives.joins import attach, broadcast_if_small
from hirelens.primitives.ranking import restrict_to_top, top_n
from hirelens.primitives.small_tables import create_literal_table
from hirelens.storage.scratch import materialise

HISTOGRAM_BINS = 40
_WHISKER_IQR_MULTIPLIER = 1.5
_NEGLIGIBLE_DENSITY = 1e-200
# At this many bandwidths from its centre, a Gaussian kernel underflows to zero as a double.
_KERNEL_CUTOFF = 39


def salary_describe(segment: DataFrame) -> DataFrame:
    """Return one row with the salary count, mean, sample stddev, min, exact quartiles and max."""
    stddev = segment.agg(F.stddev_samp("salary_year_avg")).scalar()
    summary = quantiles.summarise(
        quantiles.value_counts(segment, [], "salary_year_avg"),
        [],
        salary_count=quantiles.count_values(),
        mean_salary=quantiles.mean(),
        min_salary=F.min("value"),
        **quantiles.quartiles(),
        max_salary=F.max("value"),
    )
    return summary.select(
        *summary.columns[:2], stddev.alias("std_salary"), *summary.columns[2:]
    )


def role_median_salary(country_postings: DataFrame, n: int = 6) -> DataFrame:
    """Return median salaries, highest first, of the ``n`` roles with the most salaried postings."""
    medians = quantiles.summarise(
        _tally_top_role_salaries(country_postings, n),
        ["role"],
        median_salary=quantiles.median(),
    )
    return medians.orderBy(F.desc("median_salary"), "role").limit(n)


def salary_box_stats(country_postings: DataFrame, n: int = 6) -> DataFrame:
    """Return box plot statistics for the ``n`` roles with the most salaried postings.

    Whiskers end at the furthest salaries within 1.5 interquartile ranges of the box. Salaries
    beyond them are counted as outliers.
    """
    salary_counts = _tally_top_role_salaries(country_postings, n)
    role_quartiles = quantiles.summarise(
        salary_counts,
        ["role"],
        salary_count=quantiles.count_values(),
        **quantiles.quartiles(),
    )
    max_whisker = (F.col("q3") - F.col("q1")) * _WHISKER_IQR_MULTIPLIER
    is_inlier = F.col("value").between(
        F.col("q1") - max_whisker, F.col("q3") + max_whisker
    )
    stats = (
        salary_counts.join(broadcast_if_small(role_quartiles, n), "role")
        .groupBy(*role_quartiles.columns)
        .agg(
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("outliers"),
        )
    )
    return top_n(stats, [F.desc("median"), "role"], n)


def salary_histogram(segment: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count postings in equal-width bins over the salary range. Only the last is right-closed."""
    spark = segment.sparkSession
    salary = F.col("salary_year_avg")
    min_salary, max_salary = segment.agg(F.min(salary), F.max(salary)).first()
    if min_salary is None:
        return create_literal_table(
            spark, "bin int, lower double, upper double, postings bigint"
        )
    margin = Fraction(1, 2) if min_salary == max_salary else 0
    low = Fraction(min_salary) - margin
    high = Fraction(max_salary) + margin
    edges = [low + (high - low) * i / bins for i in range(bins + 1)]

    # Compare against exact edges so rounding can't put a salary on an edge into the lower bin.
    counts_below = [F.count_if(salary < _ceil_to_double(edge)) for edge in edges[1:-1]]
    cumulative = segment.agg(
        F.array(F.lit(0), *counts_below, F.count(salary)).alias("below")
    )
    bin_no = F.col("bin")
    bounds = F.lit([float(edge) for edge in edges])
    return cumulative.withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).select(
        bin_no,
        bounds[bin_no - 1].alias("lower"),
        bounds[bin_no].alias("upper"),
        (F.col("below")[bin_no] - F.col("below")[bin_no - 1]).alias("postings"),
    )


def salary_density(
    segment: DataFrame, points: int = 200, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of salaries, using Scott's rule for bandwidth.

    ``scaled_count`` scales the density to overlay a histogram with ``bins`` bins. The result is
    empty if there are fewer than two distinct salaries.
    """
    spark = segment.sparkSession
    salary = F.col("salary_year_avg")
    count, stddev, min_salary, max_salary = segment.agg(
        F.count(salary), F.stddev_samp(salary), F.min(salary), F.max(salary)
    ).first()
    if min_salary == max_salary:
        return create_literal_table(
            spark, "point int, salary double, density double, scaled_count double"
        )
    bandwidth = stddev * count**-0.2
    point = F.col("point")
    step = (max_salary - min_salary) / (points - 1)
    grid_salary = F.when(point == points, max_salary).otherwise(
        min_salary + (point - 1) * step
    )
    distance = (grid_salary - salary) / bandwidth
    # Bandwidth shrinks as the data grows, so each salary contributes to fewer grid points.
    centre = (salary - min_salary) / step + 1
    radius = _KERNEL_CUTOFF * bandwidth / step
    points_in_range = F.sequence(
        F.greatest(F.floor(centre - radius), F.lit(1)),
        F.least(F.ceil(centre + radius), F.lit(points)),
    )
    kernel_weights = (
        filter_salaried(segment)
        .groupBy(salary)
        .count()
        .withColumn("point", F.explode(points_in_range))
        .select(point, (F.col("count") * F.exp(distance * distance / -2)).alias("mass"))
    )
    zero_grid = spark.range(1, points + 1, numPartitions=1).select("id", F.lit(0.0))
    curve = (
        kernel_weights.union(zero_grid)
        .groupBy(point.cast("int").alias("point"))
        .agg(F.sum("mass").alias("mass"))
    )
    estimate = F.col("mass") / (count * bandwidth * math.sqrt(2 * math.pi))
    density = F.when(estimate < _NEGLIGIBLE_DENSITY, 0.0).otherwise(estimate)
    return curve.select(
        point,
        grid_salary.alias("salary"),
        density.alias("density"),
        (density * count * (max_salary - min_salary) / bins).alias("scaled_count"),
    )


def experience_vs_salary(cleaned: DataFrame) -> DataFrame:
    """Return counts, mean salary and exact salary quartiles per country and experience level."""
    keys = ["country", "experience_level"]
    return quantiles.summarise(
        quantiles.value_counts(cleaned, keys, "salary_usd"),
        keys,
        postings=quantiles.count_rows(),
        salary_count=quantiles.count_values(),
        mean_salary=quantiles.mean(),
        **quantiles.quartiles(),
    )


def skill_salary_premium(country_postings: DataFrame) -> DataFrame:
    """Compare the exact median salary of each role's postings with and without each skill.

    Postings without a skill are never materialised, as that would be close to a cross join of
    skills and postings. Their median is looked up by position in the role's sorted salaries.
    """
    postings = deduplicate_skills(with_role(filter_salaried(country_postings)))
    keys = ["role", "skill"]
    salary_counts = quantiles.value_counts(
        explode_mentions_with_posting_rows(postings), keys, "salary_year_avg"
    )
    cumulative_counts = materialise(
        quantiles.add_cumulative_counts(salary_counts, keys)
    )
    role_counts = cumulative_counts.filter(F.col("skill").isNull())
    role_offsets = role_counts.select(
        "role",
        "value",
        F.col("before").alias("role_before"),
        F.col("group_total").alias("in_role"),
    )
    skill_counts = attach(
        cumulative_counts.filter(F.col("skill").isNotNull()),
        role_offsets,
        ["role", "value"],
    )

    count_without = F.col("in_role") - F.col("group_total")
    preceding_without = F.col("role_before") - F.col("before")
    # The k-th posting without the skill is at position k plus the number with it that sort earlier.
    median_positions = [
        F.max(k) + F.sum(F.when(preceding_without <= k, F.col("n")).otherwise(0))
        for k in (F.floor((count_without - 1) / 2), F.floor(count_without / 2))
    ]
    skill_stats = skill_counts.groupBy(keys).agg(
        quantiles.count_values().alias("postings_with"),
        quantiles.median().alias("median_with"),
        F.max(count_without).alias("postings_without"),
        F.array(*median_positions).alias("middles"),
    )
    group_cols = skill_stats.columns[:-1]
    lookup_positions = skill_stats.select(
        *group_cols,
        (F.col("postings_with") + F.col("postings_without")).alias("group_total"),
        F.explode("middles").alias("position"),
    )
    median_without = F.when(F.col("postings_without") > 0, F.avg("value"))
    return (
        quantiles.lookup_values_at_positions(lookup_positions, role_counts, ["role"])
        .groupBy(group_cols)
        .agg(median_without.alias("median_without"))
        .withColumn("premium", F.col("median_with") - F.col("median_without"))
    )


def monthly_pay_index(external: DataFrame) -> DataFrame:
    """Return each country's monthly median salary and a pay index adjusted for role mix.

    The index is 100 times the median ratio of salary to the overall median of its country and role.
    """
    posted_date = F.col("job_posted_date")
    value = F.col("value")
    salaried = with_role(external).filter(F.col("salary_year_avg") > 0)
    salaried = salaried.withColumns(
        {
            "country": salaried.job_country,
            "month": year_month(posted_date),
            "serial": month_index(posted_date),
        }
    )
    role_keys = ["country", "role"]
    month_keys = ["country", "month", "serial"]
    counts = quantiles.value_counts(
        salaried.dropna(subset=month_keys), [*month_keys, "role"], "salary_year_avg"
    )

    def compute_medians(df: DataFrame, keys: list[str]) -> DataFrame:
        merged = materialise(df.groupBy(*keys, "value").agg(F.sum("n").alias("n")))
        measures = {"median": quantiles.median(), "n": quantiles.count_rows()}
        return quantiles.summarise(merged, keys, **measures)

    with_baseline = attach(
        counts, compute_medians(counts, role_keys).drop("n"), role_keys
    )
    measures = F.posexplode(F.array(value, value / F.col("median"))).alias(
        "relative", "value"
    )
    monthly_medians = compute_medians(
        with_baseline.select(*month_keys, "n", measures), [*month_keys, "relative"]
    )
    monthly_stats = monthly_medians.groupBy(month_keys).agg(
        F.max("n").alias("salary_count"),
        F.min_by("median", "relative").alias("median_salary"),
        (F.max_by("median", "relative") * 100).alias("pay_index"),
    )
    year_ago_window = (
        Window.partitionBy("country").orderBy("serial").rangeBetween(-12, -12)
    )
    return monthly_stats.withColumn(
        "year_ago_index", F.max("pay_index").over(year_ago_window)
    ).drop("serial")


def _tally_top_role_salaries(postings: DataFrame, n: int) -> DataFrame:
    top_role_postings = restrict_to_top(with_role(filter_salaried(postings)), "role", n)
    return quantiles.value_counts(top_role_postings, ["role"], "salary_year_avg")


def _ceil_to_double(edge: Fraction) -> float:
    nearest = float(edge)
    return nearest if nearest >= edge else math.nextafter(nearest, math.inf)
