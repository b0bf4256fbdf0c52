"""Test reposts and advert histories against hand-computed results. The URLs are synthetic."""

from datetime import date

import pytest

from hirelens.operators import market
from tests.support import assert_rows_equal, external, settings


def test_windows_begin_on_monday_at_midnight(spark):
    timestamps = {"Sunday": "2024-01-28 23:59:59", "Monday": "2024-01-29 00:00:00"}
    rows = [
        {"company_name": name, "job_posted_date": ts} for name, ts in timestamps.items()
    ]
    postings = external(spark, rows)
    expected = [("Sunday", date(2024, 1, day)) for day in (1, 8, 15, 22)]
    expected += [("Monday", date(2024, 1, day)) for day in (8, 15, 22, 29)]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        windows = market.hiring_by_window(postings)
        assert_rows_equal(windows.select("company_name", "window_start"), expected)
