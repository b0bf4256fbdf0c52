"""Test the dashboard aggregation against hand-computed results, and its export job."""

import pytest

from hirelens.jobs.exports import run_dashboard
from hirelens.operators.dashboard import build_dashboard
from hirelens.sources.csv_io import export_csv
from hirelens.sources.tables import EXTERNAL_POSTINGS
from tests.support import assert_rows_equal, read_csv_rows, create_df, settings

EXPECTED_DASHBOARD = [
    ("SQL", "Analyst", "Austin", "Junior", 2, 60000.0, 60000.0, 50.0),
    ("SQL", "Analyst", None, "Junior", 2, 50000.0, 50000.0, 200.0),
    ("Excel", "Analyst", "Austin", "Junior", 1, 60000.0, 60000.0, 25.0),
    ("SQL", "Analyst", "Austin", "Senior", 1, None, None, 25.0),
    ("SQL", None, "Austin", "Junior", 0, 70000.0, 70000.0, 0.0),
]


@pytest.fixture
def postings(spark):
    return create_df(
        spark,
        [
            ("Analyst", "Austin", "Junior", "SQL, Excel", 60000.0),
            ("Analyst", "Austin", "Junior", "SQL", 60001.0),
            ("Analyst", "Austin", "Senior", "['SQL']", float("nan")),
            ("Analyst", "Austin", "Senior", "Not Listed", 90000.0),
            ("Analyst", None, "Junior", "SQL, SQL", 50000.0),
            (None, "Austin", "Junior", "SQL", 70000.0),
        ],
        "job_title string, location string, experience_level string, required_skills string, "
        "salary_usd double",
    )


def test_handles_nulls_duplicate_skills_and_half_even_rounding(postings):
    assert_rows_equal(build_dashboard(postings), EXPECTED_DASHBOARD)


def test_distinct_skills_counts_duplicates_once(postings):
    null_city_df = build_dashboard(postings, distinct_skills=True).filter(
        "city IS NULL"
    )
    assert_rows_equal(
        null_city_df, [("SQL", "Analyst", None, "Junior", 1, 50000.0, 50000.0, 100.0)]
    )


def test_only_skills_column_is_required(spark):
    skills_df = create_df(
        spark, [(["r", None, ""],), (None,)], "required_skills array<string>"
    )
    assert_rows_equal(
        build_dashboard(skills_df), [("r", *["Unknown"] * 3, 1, None, None, 50.0)]
    )


def test_prefers_cleaned_csv_over_external_source(spark, postings, small_dir, tmp_path):
    export_csv(postings, tmp_path / "cleaned")
    external_path = EXTERNAL_POSTINGS.path_in(small_dir)
    result = run_dashboard(spark, tmp_path / "out", tmp_path / "cleaned", external_path)
    assert [tuple(row) for row in result.preview] == EXPECTED_DASHBOARD
    assert result.totals == {"row_count": 5, "skills": 2, "roles": 1}


def test_fallback_export_is_sorted_across_part_files(spark, small_dir, tmp_path):
    external_path = EXTERNAL_POSTINGS.path_in(small_dir)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result = run_dashboard(
            spark, tmp_path / "out", tmp_path / "absent", external_path
        )
    sort_keys = [
        (not r["role"], r["role"], -int(r["job_count"]))
        for r in read_csv_rows(tmp_path / "out")
    ]
    assert len(list((tmp_path / "out").glob("*.csv"))) > 1
    assert len(sort_keys) == result.totals["row_count"] > 1000
    assert sort_keys == sorted(sort_keys)
    assert len(result.preview) == 15


def test_fails_when_no_source_exists(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_dashboard(spark, tmp_path / "out", tmp_path / "absent")
