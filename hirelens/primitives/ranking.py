"""Frequency counts, top-k lists and full rankings. Ties are broken by the ranked key, ascending."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.primitives.joins import broadcast_if_small
from hirelens.primitives.running import SortOrder, running_totals
from hirelens.storage.scratch import materialise


def count_by_key(
    df: DataFrame, key: str, count: str = "postings", weight: str | None = None
) -> DataFrame:
    """Count the rows, or sum their ``weight``, for each non-null value of ``key``."""
    total = F.sum(weight) if weight else F.count("*")
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(total.alias(count))


def top_n(df: DataFrame, order_by: SortOrder, n: int, rank: str = "rank") -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return each group's top ``n`` rows with their ``rank``, pruning rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_df = df.withColumn("rank", row_number).filter(F.col("rank") <= n)
    return top_df.withColumn("rank", F.col("rank").cast("long"))


def most_frequent(
    df: DataFrame, key: str, n: int, skip: int = 0, count: str = "postings"
) -> DataFrame:
    """Return ``rank``, ``key`` and count of the ``n`` most frequent values, offset by ``skip``."""
    top_df = top_n(count_by_key(df, key, count), [F.desc(count), key], skip + n)
    return top_df.filter(F.col("rank") > skip)


def restrict_to_top(df: DataFrame, key: str, n: int, skip: int = 0) -> DataFrame:
    """Filter to rows whose ``key`` is among the values returned by :func:`most_frequent`."""
    top_keys_df = most_frequent(df, key, n, skip, count="_rows").select(key)
    return df.join(broadcast_if_small(top_keys_df, n), key, "left_semi").select(
        *df.columns
    )


def rank_by_count(
    df: DataFrame, count: str, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Prepend a ``rank`` column that numbers each group's rows from 1 by ``count`` descending.

    Unlike a plain window function, this sorts in parallel regardless of group size.
    """
    ranked_df = running_totals(
        materialise(df), group_cols, [F.desc(count), key], F.lit(1)
    )
    return ranked_df.select((F.col("before") + 1).alias("rank"), *df.columns)
