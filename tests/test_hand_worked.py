"""Test query edge cases on small synthetic datasets with hand-computed results."""

from datetime import date

import pytest

from hirelens.plans.catalogue import named_queries
from tests.support import assert_rows_equal, make_external_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, external_rows=(), raw_rows=()):
        tables = {
            "external_postings": make_external_rows(external_rows),
            "raw_postings": raw_rows,
        }
        return named_queries()[name](spark, write_tables(tmp_path, **tables))

    return run_query


def posted_on(day: str) -> dict:
    return {"job_posted_date": f"{day} 12:00:00"}


def test_optimal_skills_require_more_than_five_percent_of_salaried_postings(run):
    postings = [
        {"job_skills": ["SQL", "r"], "salary_year_avg": 100.0},
        {"job_skills": ["SQL", "vba", "vba"], "salary_year_avg": 201.0},
        *[{"salary_year_avg": 1.0}] * 18,
        *[{"job_skills": ["r"]}] * 5,
    ]
    expected = [("SQL", 2, 150.5, 10.0, "Databases"), ("vba", 2, 201.0, 10.0, "Other")]
    assert_rows_equal(run("optimal_skills", postings), expected)


def test_top_skills_per_role_ranks_by_rounded_share(run):
    # Out of 2,500 postings, counts of two and three both round to 0.1%, and four rounds to 0.2%.
    skills = ["a", "a", "b", "b", "b", "c", "c", "c", "c"]
    postings = [{"job_skills": [skill]} for skill in skills] + [{}] * 2491
    postings += [{"job_title_short": "Empty"}] * 2
    postings += [
        {"job_title_short": role, "job_skills": ["x"]} for role in ("Third", "Zfourth")
    ]
    analyst_rows = [(1, "c", 0.2), (2, "a", 0.1), (3, "b", 0.1)]
    expected = [(1, "Data Analyst", *row) for row in analyst_rows] + [
        (3, "Third", 1, "x", 100.0)
    ]
    assert_rows_equal(run("top_skills_per_role", postings), expected)


def test_skill_yearly_growth_is_null_after_missing_year(run):
    year_skills = [
        (2019, "r"),
        (2019, ""),
        (2020, "r"),
        (2022, "r"),
        (2023, ""),
        (2024, "r"),
    ]
    postings = [
        posted_on(f"{year}-06-01") | {"job_skills": skills}
        for year, skills in year_skills
    ]
    yearly_rows = [
        (2019, 1, 50.0, None),
        (2020, 1, 100.0, 100.0),
        (2022, 1, 100.0, None),
    ]
    yearly_rows += [(2023, 0, 0.0, -100.0), (2024, 1, 100.0, None)]
    expected = [("Data Analyst", "r", *row) for row in yearly_rows]
    assert_rows_equal(
        run("skill_yearly_growth", [*postings, {"job_skills": "r"}]), expected
    )


def test_benefit_shares_exclude_nulls_from_denominator(run):
    postings = [{"job_work_from_home": flag} for flag in [True] * 15 + [False, None]]
    postings[0]["job_health_insurance"] = False
    remote_rows = [
        ("job_work_from_home", True, 15, 93.8),
        ("job_work_from_home", False, 1, 6.2),
    ]
    insurance_rows = [("job_health_insurance", False, 1, 100.0)]
    assert_rows_equal(run("benefit_shares", postings), remote_rows + insurance_rows)


def test_top_companies_skips_first_rank_even_when_tied(run):
    names = ["b", "b", "B", "B", "", "a ", None, None, None]
    postings = [{"company_name": name} for name in names]
    postings += [{"company_name": "abroad", "job_country": "India"}] * 3
    assert_rows_equal(
        run("top_companies", postings), [(2, "b", 2), (3, "", 1), (4, "a ", 1)]
    )


def test_monthly_company_hiring_includes_undated_postings_in_ranking(run):
    postings = [{"company_name": "Agency"}] * 3 + [
        posted_on("2023-01-05") | {"company_name": "Agency"}
    ]
    days = ("2023-01-31", "2023-01-01", "2024-01-01")
    postings += [posted_on(day) | {"company_name": "Mill"} for day in days] + [
        {"company_name": "Shop"}
    ]
    expected = [("2023-01", "Mill", 2), ("2024-01", "Mill", 1)]
    assert_rows_equal(run("monthly_company_hiring", postings), expected)


def test_source_skill_comparison_counts_posting_once_per_standardised_skill(run):
    external_rows = [
        {"job_skills": skills} for skills in (["sql", "SQL"], ["excel"], [], [])
    ]
    raw_rows = [{"job_title": "Cook", "required_skills": "sql, python"}] * 2 + [
        {"job_title": "Baker"}
    ]
    expected = [
        ("SQL", 1, 50.0, 1, 25.0),
        ("Python", 1, 50.0, 0, 0.0),
        ("Excel", 0, 0.0, 1, 25.0),
    ]
    assert_rows_equal(run("source_skill_comparison", external_rows, raw_rows), expected)
