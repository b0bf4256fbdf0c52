"""Test batch job outputs and behaviour on interruption or rerun."""

import logging

import pytest
from hirelens.operators.segments import Segment
from hirelens.plans import skills, skills_sql, trends
from hirelens.sources.tables import CRAWLS, SEARCH_PAGES
from tests.support import assert_matches_sql, read_csv_rows, run_sql


def crawl_table_paths(data_dir):
    return SEARCH_PAGES.path_in(data_dir), CRAWLS.path_in(data_dir)


def list_output_files(output_dir) -> dict[str, set[str]]:
    """Return the file names of each output in a directory. The names change on every rewrite."""
    return {
        output.name: {file.name for file in output.iterdir()}
        for output in output_dir.iterdir()
    }


def test_skill_summary_csv_is_sorted_by_rank(spark, sample_dir, tmp_path):
    summary_df = skills.skill_summary(
        spark, sample_dir, tmp_path, Segment("Germany", "Data Engineer")
    )
    expected_sql = f"""SELECT * EXCLUDE (country, role) FROM ({skills_sql.ALL_SEGMENT_SKILL_SUMMARY})
        WHERE country = 'Germany' AND role = 'Data Engineer'"""
    assert_matches_sql(summary_df, expected_sql, sample_dir)
    csv_rows = read_csv_rows(tmp_path / "skill_summary.csv")
    assert list(csv_rows[0]) == summary_df.columns
    assert [int(row["rank"]) for row in csv_rows] == list(
        range(1, summary_df.count() + 1)
    )


def test_trend_report_rerun_overwrites_previous_output(
    spark, small_dir, tmp_path, caplog
):
    trends.skill_trends_report(
        spark, small_dir, tmp_path, Segment("Germany", "Data Engineer")
    )
    with caplog.at_level(logging.INFO, "hirelens"):
        trends.skill_trends_report(spark, small_dir, tmp_path)

    report_dir = tmp_path / "skill_trends_report"
    assert "with_salary" in caplog.text
    assert len(list_output_files(report_dir)) == 10
    quadrants_df = spark.read.parquet(str(report_dir / "skill_quadrants.parquet"))
    assert_matches_sql(quadrants_df, skills_sql.SKILL_QUADRANTS, small_dir)
    expected_rows = sorted(run_sql(skills_sql.SKILL_SUMMARY, small_dir)[1])
    csv_rows = read_csv_rows(report_dir / "skill_summary.csv")
    assert [row["skill"] for row in csv_rows] == [
        skill for _, skill, *_ in expected_rows
    ]
