"""Helpers for joining per-key aggregates back to their source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of narrow rows (short keys and metrics) to broadcast without runtime size stats.
MAX_BROADCAST_ROWS = 200_000


def attach(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``per_key`` to ``rows`` with a null-safe join on ``keys``.

    No broadcast hint is used: adaptive query execution (AQE) broadcasts ``per_key`` if it is small
    at runtime and otherwise splits the skewed partitions of ``rows``. Skew join optimisation only
    applies when both sides come directly from a shuffle. Null-safe join keys guarantee that, even
    when ``per_key`` was just grouped by ``keys``.
    """
    aliases = {key: f"_joined_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(per_key.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery, usable in any other DataFrame."""
    return df.agg(F.count("*")).scalar()


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows`` does not exceed ``MAX_BROADCAST_ROWS``.

    ``max_rows`` is a known upper bound on the row count of ``df``. Above the threshold, ``df`` is
    returned without a hint for use in a shuffle join.
    """
    return F.broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df
