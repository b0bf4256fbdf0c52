"""Date and time expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_LABELS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_timestamp(text: Column) -> Column:
    """Parse strict ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``; return null for other input."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_day(text: Column) -> Column:
    """Parse strict ``yyyy-MM-dd`` as a date; return null for other input."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_posted_date(text: Column, today: Column) -> Column:
    """Parse ``Posted today``, ``yesterday``, ``3 days ago`` or an ISO date; null otherwise."""
    lowered = F.lower(text)
    days_ago = F.coalesce(
        F.regexp_extract(lowered, r"(?<!\S)([0-9]{1,3}) days? ago", 1).try_cast("int"),
        F.when(lowered.contains("today"), 0).when(lowered.contains("yesterday"), 1),
    )
    return F.coalesce(parse_day(text), F.date_sub(today, days_ago))


def format_date(time: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``."""
    return time.cast("date").cast("string")


def year_month(time: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring_index(format_date(time), "-", 2)


def month_label(month_no: Column) -> Column:
    """Return the English abbreviation for a month number."""
    return F.elt(month_no, *map(F.lit, MONTH_LABELS))


def month_index(time: Column) -> Column:
    """Return a sequential month index, computed as ``12 * year + month``."""
    return F.year(time) * 12 + F.month(time)


def month_of_index(index: Column) -> Column:
    """Format a :func:`month_index` value as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", F.floor((index - 1) / 12), (index - 1) % 12 + 1)
