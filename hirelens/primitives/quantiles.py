"""Exact quantiles that never load a large group into a single task.

Spark's ``median`` keeps every distinct value of a group in the memory of a single task. This module
counts rows per distinct value, computes cumulative counts with :func:`running_totals`, and selects
the value whose position range contains the quantile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.primitives.joins import attach
from hirelens.primitives.running import running_totals
from hirelens.storage.scratch import materialise

# Number of equal-width buckets that a group's positions are split into for lookups.
_NUM_RANGE_BUCKETS = 4096


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count rows per group and value, including nulls. Returns ``keys``, ``value`` and ``n``."""
    grouped = df.groupBy(*keys, F.col(value_col).alias("value"))
    return materialise(grouped.agg(F.count("*").alias("n")))


def add_cumulative_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add to :func:`value_counts` output each value's offset in its group's sorted non-null values.

    A value occupies ``n`` positions starting at ``before``, out of ``group_total``.
    """
    return running_totals(counts_df, keys, ["value"], _non_null_count())


def summarise(
    counts_df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate :func:`value_counts` output per group, using expressions such as :func:`median`."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return running_totals(
        counts_df,
        keys,
        ["value"],
        _non_null_count(),
        lambda df: df.groupBy(*keys).agg(*agg_exprs),
    )


def lookup_values_at_positions(
    requests_df: DataFrame, cumulative_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add to each request the ``value`` at its zero-based ``position`` in ``cumulative_df``.

    ``cumulative_df`` is the output of :func:`add_cumulative_counts`. Requests must also have
    ``keys`` and ``group_total``. Positions are deduplicated, sorted together with the values in
    their range bucket, and forward-filled. Many requests for the same position therefore only
    affect the final join, where Spark can split skewed partitions.
    """

    def range_bucket(position: Column) -> Column:
        return F.floor(position / F.col("group_total") * _NUM_RANGE_BUCKETS)

    first_pos = F.col("before")
    last_pos = F.col("before") + F.col("n") - 1
    values_df = cumulative_df.filter(F.col("value").isNotNull()).select(
        *keys,
        F.explode(F.sequence(range_bucket(first_pos), range_bucket(last_pos))).alias(
            "_stretch"
        ),
        first_pos.alias("position"),
        F.col("value").alias("_found"),
    )
    requests_df = materialise(requests_df)
    join_keys = [*keys, "position"]
    positions_df = requests_df.select(
        *join_keys, range_bucket(F.col("position")).alias("_stretch")
    ).distinct()
    fill_window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy("position", F.asc_nulls_last("_found"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lookup_df = (
        positions_df.unionByName(values_df, allowMissingColumns=True)
        .withColumn("value", F.last("_found", ignorenulls=True).over(fill_window))
        .filter(F.col("_found").isNull())
        .select(*join_keys, "value")
    )
    return attach(requests_df, lookup_df, join_keys)


def quantile(p: float) -> Column:
    """Return the linearly interpolated value at ``p * (count - 1)``; null if there are none."""
    position = (F.col("group_total") - 1) * p
    lower = _value_at(F.floor(position))
    upper = _value_at(F.ceil(position))
    fraction = F.max(position % 1)
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def median() -> Column:
    """Return the middle value, or the mean of the two middle values."""
    return quantile(0.5)


def quartiles() -> dict[str, Column]:
    """Return the three quartiles as keyword arguments for :func:`summarise`."""
    return {"q1": quantile(0.25), "median": quantile(0.5), "q3": quantile(0.75)}


def count_rows() -> Column:
    """Return the number of source rows, including those with a null value."""
    return F.coalesce(F.sum("n"), F.lit(0))


def count_values() -> Column:
    """Return the number of source rows with a non-null value."""
    return F.coalesce(F.sum(_non_null_count()), F.lit(0))


def mean() -> Column:
    """Return the count-weighted mean of the non-null values; null if there are none."""
    return F.try_divide(F.sum(F.col("value") * F.col("n")), F.sum(_non_null_count()))


def _non_null_count() -> Column:
    return F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)


def _value_at(position: Column) -> Column:
    return F.max(F.when(F.col("before") <= position, F.col("value")))
