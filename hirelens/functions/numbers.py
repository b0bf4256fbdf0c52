"""Numeric expressions for reports, including percentages and two rounding methods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An unsigned number with an optional decimal part.
NUMBER = r"[0-9]++(?:\.[0-9]+)?"


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part / total * 100``, or null when ``total`` is zero."""
    return F.try_divide(part, total) * 100


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or null when ``previous`` is zero."""
    return (F.try_divide(value, previous) - 1) * 100


def round_half_even(value: Column, digits: int) -> Column:
    """Scale by ``10 ** digits``, round to the nearest integer (ties to even), and scale back."""
    scale = float(10**digits)
    return F.rint(value * scale) / scale


def round_to_cents(value: Column) -> Column:
    """Round to two decimal places using the double's exact binary value.

    For example, 2.675 is stored as slightly less than 2.675, so it rounds to 2.67.
    """
    return F.replace(F.format_number(value, 2), F.lit(",")).try_cast("double")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so they do not corrupt means and rankings."""
    return F.when(F.abs(value) < float("inf"), value)


def array_mean(numbers: Column, scale: float = 1.0) -> Column:
    """Return the mean of an array of numeric strings, each multiplied by ``scale``.

    The result is null if the array is empty or contains a non-numeric string.
    """
    initial_value = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("seen"))
    return F.aggregate(
        numbers,
        initial_value,
        lambda acc, x: F.struct(
            (acc["total"] + x.try_cast("double") * scale).alias("total"),
            (acc["seen"] + 1).alias("seen"),
        ),
        lambda acc: F.try_divide(acc["total"], acc["seen"]),
    )
