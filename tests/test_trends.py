"""Test monthly skill trends against hand-computed results."""

from hirelens.operators import trends
from tests.support import assert_rows_equal, external


def create_postings_for_months(spark, skills_by_month: dict[str, list[str]]):
    rows = [
        {"job_posted_date": f"{month}-15 00:00:00", "job_skills": skills}
        for month, skill_lists in skills_by_month.items()
        for skills in skill_lists
    ]
    return external(spark, rows)


def test_missing_months_are_skipped_and_growth_from_zero_is_null(spark):
    skills_by_month = {
        "2023-01": ["sql, excel", "sql"],
        "2023-02": ["sql, python", ""],
        "2023-04": ["sql, python, excel", "python"],
    }
    shares_df = trends.monthly_skill_share(
        create_postings_for_months(spark, skills_by_month), top=10
    )
    series = {
        "sql": [(1, 100.0, None), (2, 50.0, -50.0), (4, 50.0, 0.0)],
        "python": [(1, 0.0, None), (2, 50.0, None), (4, 100.0, 100.0)],
        "excel": [(1, 50.0, None), (2, 0.0, -100.0), (4, 50.0, None)],
    }
    expected_changes = [
        (skill, *point) for skill, points in series.items() for point in points
    ]
    assert_rows_equal(
        trends.skill_mom_change(shares_df).drop("month_label"), expected_changes
    )
    growth_df = trends.skill_net_growth(shares_df)
    expected_growth = [
        ("sql", 100.0, 50.0, -50.0),
        ("python", 0.0, 100.0, None),
        ("excel", 50.0, 50.0, 0.0),
    ]
    assert_rows_equal(growth_df, expected_growth)
    assert_rows_equal(trends.skill_movers(growth_df), [("falling", 1, "sql", -50.0)])


def test_mom_change_forward_fills_share_for_months_without_skills(spark):
    skills_by_month = {
        "2023-01": [""],
        "2023-02": ["r", ""],
        "2023-03": [""],
        "2023-04": ["r"],
    }
    shares_df = trends.monthly_skill_share(
        create_postings_for_months(spark, skills_by_month)
    )
    expected_changes = [
        ("Jan", None, None),
        ("Feb", 50.0, None),
        ("Mar", None, 0.0),
        ("Apr", 100.0, 100.0),
    ]
    assert_rows_equal(
        trends.skill_mom_change(shares_df).drop("skill", "month_no"), expected_changes
    )
    assert_rows_equal(trends.skill_net_growth(shares_df), [("r", None, 100.0, None)])


def test_monthly_share_merges_years_unless_period_is_year_month(spark):
    postings_df = create_postings_for_months(
        spark, {"2023-12": ["r"], "2024-12": ["r", "", ""]}
    )
    by_month_df = trends.monthly_skill_share(postings_df).select("month_label", "pct")
    assert_rows_equal(by_month_df, [("Dec", 50.0)])
    by_year_month_df = trends.monthly_skill_share(
        postings_df, period="year_month"
    ).select("month_label", "pct")
    assert_rows_equal(by_year_month_df, [("2023-12", 100.0), ("2024-12", 100 / 3)])


def test_forecast_crosses_year_boundary_and_clamps_at_zero(spark):
    postings_df = create_postings_for_months(
        spark, {"2023-09": ["r", "r"], "2023-11": ["r", "go", "go", "go"]}
    )
    expected = [
        ("go", "2023-12", 112.5),
        ("go", "2024-01", 150.0),
        ("go", "2024-02", 187.5),
    ]
    expected += [("r", month, 0.0) for _, month, _ in expected]
    assert_rows_equal(trends.forecast_skill_share(postings_df), expected)
    assert_rows_equal(
        trends.forecast_skill_share(
            create_postings_for_months(spark, {"2023-09": ["r"]})
        ),
        [],
    )
