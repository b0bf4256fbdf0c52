"""Equivalent DuckDB SQL for the queries in ``market``."""

from hirelens.plans.inputs_sql import (
    EXTERNAL,
    SEGMENT,
    union_key_metrics,
    pct,
    select_ranked,
    round_half_even,
)
from hirelens.plans.pay_sql import SALARY_BOX_STATS, SALARY_HISTOGRAM
from hirelens.plans.skills_sql import (
    TOP_DEMANDED_SKILLS,
    TOP_PAID_SKILLS,
    TOP_SKILLS_PER_ROLE,
)


def _rank_by_posting_count(
    table: str, column: str, alias: str, *rank_range: int
) -> str:
    counts_sql = f"""SELECT {column} AS {alias}, count(*) AS postings
        FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"""
    return select_ranked(counts_sql, f"postings DESC, {alias}", *rank_range)


DATASET_OVERVIEW = f"""
SELECT count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE external_postings))::INTEGER AS column_count,
       min(job_posted_date)::DATE AS first_date, max(job_posted_date)::DATE AS last_date,
       count(DISTINCT job_country) AS countries, count(DISTINCT job_title_short) AS roles
FROM {EXTERNAL}"""

SEGMENT_COVERAGE = f"""
SELECT count(*) AS postings, count(*) FILTER (len(job_skills) > 0) AS with_skills,
       count(salary_year_avg) AS with_salary
FROM {SEGMENT}"""

POSTINGS_BY_ROLE = _rank_by_posting_count(
    "external_postings", "job_title_short", "role"
)

TOP_COUNTRIES = _rank_by_posting_count(
    "external_postings", "job_country", "country", 1, 15
)

TOP_CITIES = _rank_by_posting_count(SEGMENT, "job_location", "city", 1, 15)

TOP_COMPANIES = _rank_by_posting_count(SEGMENT, "company_name", "company_name", 2, 16)

BENEFIT_SHARES = f"""
SELECT benefit, value, postings, {round_half_even(pct("postings", "total"), 1)} AS pct
FROM (
    SELECT benefit, value, count(*) AS postings, sum(count(*)) OVER (PARTITION BY benefit) AS total
    FROM (
        UNPIVOT external_postings
        ON job_work_from_home, job_no_degree_mention, job_health_insurance
        INTO NAME benefit VALUE value
    ) GROUP BY benefit, value
)"""

RESTRICT_TO_TOP = f"""
SELECT * FROM {SEGMENT}
WHERE company_name IN (SELECT company_name FROM ({TOP_COMPANIES}) WHERE rank <= 9)"""

MONTHLY_COMPANY_HIRING = f"""
SELECT strftime(job_posted_date, '%Y-%m') AS month, company_name, count(*) AS postings
FROM ({RESTRICT_TO_TOP}) WHERE job_posted_date IS NOT NULL GROUP BY ALL"""

EXPLORATORY_REPORT = union_key_metrics(
    postings_by_role=(POSTINGS_BY_ROLE, "role", "''", "postings"),
    top_countries=(TOP_COUNTRIES, "country", "''", "postings"),
    benefit_shares=(BENEFIT_SHARES, "benefit", "value", "pct"),
    top_cities=(TOP_CITIES, "city", "''", "postings"),
    top_companies=(TOP_COMPANIES, "company_name", "''", "postings"),
    monthly_company_hiring=(
        MONTHLY_COMPANY_HIRING,
        "company_name",
        "month",
        "postings",
    ),
    salary_box_stats=(SALARY_BOX_STATS, "role", "''", "median"),
    salary_histogram=(SALARY_HISTOGRAM, "bin", "''", "postings"),
    top_skills_per_role=(TOP_SKILLS_PER_ROLE, "role", "skill", "skill_pct"),
    top_paid_skills=(TOP_PAID_SKILLS, "skill", "''", "median_salary"),
    top_demanded_skills=(TOP_DEMANDED_SKILLS, "skill", "''", "salary_count"),
)
