"""DuckDB reference SQL for the queries in ``dashboards``."""

from hirelens.plans.cleaning_sql import READ_CLEANED_CSV
from hirelens.plans.ingest_sql import ADAPT_EXTERNAL
from hirelens.plans.inputs_sql import (
    EXTERNAL,
    COUNTRY_POSTINGS,
    decode_skill_list,
    mentions,
    pct,
    round_half_even,
)


def build_dashboard_sql(postings_sql: str, by: str = "") -> str:
    """Build the dashboard SQL. ``by`` lists extra grouping keys, each with a trailing comma."""
    with_totals = f"""(
        SELECT *, count(*) OVER (PARTITION BY {by} job_title, location) AS total FROM ({postings_sql})
    )"""
    return f"""
    SELECT {by} skill, job_title AS role, location AS city, experience_level,
           count(job_title) AS job_count, {round_half_even("avg(salary_usd)")} AS avg_salary,
           {round_half_even("median(salary_usd)")} AS median_salary,
           {round_half_even(pct("count(job_title)", "max(total)"), 1)} AS pct_of_postings
    FROM {mentions(with_totals, "required_skills")}
    WHERE skill <> 'Not Listed'
    GROUP BY {by} skill, job_title, location, experience_level"""


DASHBOARD = build_dashboard_sql(ADAPT_EXTERNAL)

DASHBOARD_FROM_EXTERNAL = DASHBOARD

DASHBOARD_FROM_CLEANED = build_dashboard_sql(
    f"SELECT * REPLACE ({decode_skill_list('required_skills')} AS required_skills) FROM ({READ_CLEANED_CSV})"
)

ENSURE_DIMENSIONS = f"""
SELECT job_title_short AS job_title, job_skills AS required_skills, salary_year_avg,
       'Unknown' AS location, 'Unknown' AS experience_level, salary_year_avg AS salary_usd
FROM {EXTERNAL}"""

DASHBOARD_MISSING_DIMENSIONS = build_dashboard_sql(ENSURE_DIMENSIONS)

_WITH_TOTALS = f"""(
    SELECT job_skills, salary_year_avg, job_title_short AS role, job_location AS city,
           count(*) OVER () AS in_all, count(*) OVER (PARTITION BY role) AS in_role,
           count(*) OVER (PARTITION BY role, city) AS in_city
    FROM {EXTERNAL}
)"""

ROLE_CITY_SHARE = f"""
SELECT skill, role, city, count(*) AS mentions, max(in_city) AS postings,
       {round_half_even(pct("count(*)", "max(in_city)"), 1)} AS pct_of_postings
FROM {mentions(_WITH_TOTALS)} WHERE skill <> 'Not Listed' GROUP BY skill, role, city"""

DASHBOARD_SUBTOTALS = f"""
WITH m AS {mentions(_WITH_TOTALS)}
SELECT 3 AS depth, skill, role, city, count(*) AS mentions,
       median(salary_year_avg) AS median_salary,
       {pct("count(*)", "max(in_city)")} AS pct_of_postings
FROM m GROUP BY skill, role, city
UNION ALL
SELECT 2, skill, role, NULL, count(*), median(salary_year_avg), {pct("count(*)", "max(in_role)")}
FROM m GROUP BY skill, role
UNION ALL
SELECT 1, skill, NULL, NULL, count(*), median(salary_year_avg), {pct("count(*)", "max(in_all)")}
FROM m GROUP BY skill"""

DASHBOARD_TOTALS = f"""
SELECT count(*) AS row_count, count(DISTINCT skill) AS skills, count(DISTINCT role) AS roles
FROM ({DASHBOARD})"""

DASHBOARD_PREVIEW = f"""
SELECT * FROM ({DASHBOARD})
ORDER BY role NULLS LAST, job_count DESC, skill, city NULLS LAST, experience_level LIMIT 15"""

COUNTRY_EXPORT = f"""
SELECT skill, job_title_short AS role, job_location AS city, count(job_title) AS job_count,
       {round_half_even("avg(salary_year_avg)")} AS avg_salary
FROM {mentions(COUNTRY_POSTINGS)}
WHERE role IS NOT NULL AND city IS NOT NULL GROUP BY skill, role, city"""
