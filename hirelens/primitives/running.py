"""Running totals over groups of any size.

A window partitioned by group sorts the whole group in one task, so it is used only for groups that
are measured to be small. Large groups are range-partitioned into slices of roughly equal size. Each
slice is sorted independently, and only the per-slice totals are combined to compute offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hirelens.storage.scratch import materialise

SortOrder = Sequence[Column | str]

# Maximum size of a group that is sorted in a single task.
SMALL_GROUP_ROWS = 50_000
# Group sizes are measured per hash bucket, which bounds the shuffle and the collected result.
_NUM_BUCKETS = 1 << 14
_ROWS_PER_SLICE = 2_000_000
_SLICES_PER_CORE = 4


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    weight: Column,
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add ``before``, the summed weight of the group's preceding rows, and ``group_total``.

    ``rows`` is read more than once and should be materialised. Null is treated as a regular key
    value. A per-group step passed as ``transform`` reuses the shuffle of the small groups.
    """
    bucket = F.pmod(F.xxhash64(F.lit(0), *keys), F.lit(_NUM_BUCKETS))
    bucketed_df = rows.withColumn("_bucket", bucket)
    large_buckets_df = (
        bucketed_df.groupBy("_bucket").count().filter(F.col("count") > SMALL_GROUP_ROWS)
    )
    large_bucket_sizes = dict(large_buckets_df.collect())
    if not large_bucket_sizes:
        return transform(_single_window_totals(rows, keys, order_by, weight))

    is_large = F.expr(f"_bucket IN ({', '.join(map(str, large_bucket_sizes))})")
    small_df, large_df = (
        bucketed_df.filter(cond).drop("_bucket") for cond in (~is_large, is_large)
    )
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_slices = max(
        num_cores * _SLICES_PER_CORE,
        sum(large_bucket_sizes.values()) // _ROWS_PER_SLICE,
    )
    # Range boundaries are sampled, so materialise the slices to keep them stable across both reads.
    partitioned_df = large_df.repartitionByRange(num_slices, *keys, *order_by)
    sliced_df = materialise(partitioned_df.withColumn("_slice", F.spark_partition_id()))
    large_totals_df = transform(
        sliced_running_totals(sliced_df, keys, "_slice", order_by, weight).drop(
            "_slice"
        )
    )
    return (
        transform(_single_window_totals(small_df, keys, order_by, weight)).union(
            large_totals_df
        )
        if keys
        else large_totals_df
    )


def sliced_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    slice_col: str,
    order_by: SortOrder,
    weight: Column,
) -> DataFrame:
    """Compute :func:`running_totals` for rows ordered by ``slice_col`` and then ``order_by``."""
    # Struct equality is null-safe, so the join and the window can share one shuffle.
    slice_key = F.struct(*keys, slice_col).alias("_cell")
    slice_totals_df = rows.groupBy(*keys, slice_col).agg(F.sum(weight).alias("_weight"))
    offsets_df = _single_window_totals(
        slice_totals_df, keys, [slice_col], F.col("_weight")
    ).select(slice_key, F.col("before").alias("_offset"), "group_total")
    return (
        rows.select("*", slice_key)
        .withColumn(
            "before",
            _preceding_weight(weight, Window.partitionBy("_cell").orderBy(*order_by)),
        )
        .join(offsets_df, "_cell")
        .select(
            *rows.columns,
            (F.col("before") + F.col("_offset")).alias("before"),
            "group_total",
        )
    )


def _single_window_totals(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, weight: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "before": _preceding_weight(weight, window),
            "group_total": F.sum(weight).over(full_window),
        }
    )


def _preceding_weight(weight: Column, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(weight).over(cumulative_window) - weight
