"""Equivalent DuckDB SQL for the queries in ``skills``."""

from hirelens.plans import inputs_sql as sql
from hirelens.plans.inputs_sql import (
    CLEANED,
    EXTERNAL,
    COUNTRY_POSTINGS,
    SEGMENT,
    mentions,
    pct,
    select_ranked,
    round_half_even,
)
from hirelens.vocabulary import CHART_CATEGORIES

SKILL_MENTIONS = f"""
SELECT posting_id, generate_subscripts(job_skills, 1)::INTEGER AS mention_no,
       unnest(job_skills) AS skill, job_title_short, job_country, salary_year_avg,
       strftime(job_posted_date, '%Y-%m') AS month, month(job_posted_date)::INTEGER AS month_no,
       strftime(job_posted_date, '%b') AS month_str
FROM {EXTERNAL}"""

EXPLODE_SKILLS = f"""
SELECT * FROM {mentions(CLEANED, sql.parse_skills("required_skills"))}
WHERE skill <> 'Not Listed'"""

STANDARDISE_SKILLS = f"""
SELECT written, {sql.standardise_skill_name("trimmed")} AS skill, mentions
FROM (
    SELECT skill AS written, {sql.strip("skill")} AS trimmed, count(*) AS mentions
    FROM {mentions(EXTERNAL)} GROUP BY skill
)"""

CATEGORISE_SKILLS = f"""
SELECT skill, sum(mentions)::BIGINT AS mentions, {sql.category("skill")} AS skill_category
FROM ({STANDARDISE_SKILLS}) GROUP BY skill"""

SKILL_DEMAND = f"""
WITH cleaned AS {CLEANED}
SELECT skill, count(*) AS job_count,
       {round_half_even("avg(round(salary_usd * 100))")} / 100 AS avg_salary_usd,
       {round_half_even(pct("count(*)", "(SELECT count(*) FROM cleaned)"), 2)} AS pct_of_jobs,
       {sql.category("skill")} AS skill_category
FROM ({EXPLODE_SKILLS}) GROUP BY skill"""

TOP_SKILLS = select_ranked(
    f"SELECT skill, job_count FROM ({SKILL_DEMAND})", "job_count DESC, skill", 1, 20
)

SKILL_CATEGORY_DEMAND = f"""
WITH postings AS (
    SELECT *, job_title_short AS role, count(*) OVER (PARTITION BY role) AS total
    FROM {EXTERNAL} WHERE role IS NOT NULL
),
per_posting AS (
    SELECT role, {sql.category("names.skill")} AS skill_category, posting_id, total,
           salary_year_avg, count(*) AS mentions
    FROM {mentions("postings")} m JOIN ({STANDARDISE_SKILLS}) names ON m.skill = names.written
    GROUP BY ALL
)
SELECT role, skill_category, sum(mentions)::BIGINT AS mentions, count(*) AS postings,
       {pct("count(*)", "max(total)")} AS pct_of_postings, median(salary_year_avg) AS median_salary
FROM per_posting GROUP BY role, skill_category"""

SOURCE_SKILL_COMPARISON = f"""
WITH scraped AS (SELECT {sql.parse_skills("required_skills")} AS job_skills FROM {CLEANED}),
bought AS (SELECT {sql.standardise_skill_names("job_skills")} AS job_skills FROM {EXTERNAL}),
counts AS (
    SELECT skill, coalesce(a.n, 0) AS scraped_postings, coalesce(b.n, 0) AS external_postings
    FROM (SELECT skill, count(*) AS n FROM {sql.distinct_mentions("scraped")} GROUP BY skill) a
    FULL JOIN (SELECT skill, count(*) AS n FROM {sql.distinct_mentions("bought")} GROUP BY skill) b
    USING (skill)
)
SELECT skill, scraped_postings,
       {pct("scraped_postings", "(SELECT count(*) FROM scraped)")} AS scraped_pct,
       external_postings,
       {pct("external_postings", "(SELECT count(*) FROM bought)")} AS external_pct
FROM counts WHERE skill <> 'Not Listed'"""

SKILL_SHARE_BY_ROLE = f"""
WITH postings AS (
    SELECT job_skills, job_title_short AS role, count(*) OVER (PARTITION BY role) AS jobs_total
    FROM {COUNTRY_POSTINGS} WHERE role IS NOT NULL
)
SELECT role, skill, count(*) AS skill_count, jobs_total,
       {round_half_even(pct("count(*)", "jobs_total"), 1)} AS skill_pct
FROM {mentions("postings")} GROUP BY role, skill, jobs_total"""

TOP_SKILLS_PER_ROLE = f"""
WITH roles AS (
    SELECT job_title_short AS role, row_number() OVER (ORDER BY count(*) DESC, role) AS role_rank
    FROM {COUNTRY_POSTINGS} WHERE role IS NOT NULL GROUP BY role QUALIFY role_rank <= 3
)
SELECT role_rank, role,
       row_number() OVER (PARTITION BY role ORDER BY skill_pct DESC, skill) AS rank,
       skill, skill_pct
FROM ({SKILL_SHARE_BY_ROLE}) JOIN roles USING (role) QUALIFY rank <= 5"""

SKILL_SALARY_STATS = f"""
SELECT skill, count(*) AS salary_count, median(salary_year_avg) AS median_salary
FROM {mentions(SEGMENT)} WHERE salary_year_avg IS NOT NULL GROUP BY skill"""

TOP_PAID_SKILLS = select_ranked(SKILL_SALARY_STATS, "median_salary DESC, skill", 1, 10)

TOP_DEMANDED_SKILLS = f"""
SELECT *, row_number() OVER (ORDER BY median_salary, skill) AS pay_order
FROM ({select_ranked(SKILL_SALARY_STATS, "salary_count DESC, skill", 1, 10)})"""

OPTIMAL_SKILLS = f"""
SELECT * FROM (
    SELECT skill, salary_count AS skill_count, median_salary,
           salary_count / (SELECT count(salary_year_avg) FROM {SEGMENT}) * 100 AS skill_pct,
           {sql.label("lower(skill)", CHART_CATEGORIES, "'Other'")} AS category
    FROM ({SKILL_SALARY_STATS})
) WHERE skill_pct > 5"""

SKILL_QUADRANTS = f"""
SELECT *, if(median_salary >= pay_cut, 'high', 'low') || '_pay_'
       || if(skill_pct >= demand_cut, 'high', 'low') || '_demand' AS quadrant
FROM (
    SELECT skill, median_salary, skill_pct, median(median_salary) OVER () AS pay_cut,
           median(skill_pct) OVER () AS demand_cut
    FROM ({OPTIMAL_SKILLS})
)"""

ALL_SEGMENT_SKILL_SUMMARY = f"""
WITH postings AS (
    SELECT *, job_country AS country, job_title_short AS role,
           count(*) OVER (PARTITION BY country, role) AS total
    FROM {EXTERNAL} WHERE country IS NOT NULL AND role IS NOT NULL
)
SELECT country, role,
       row_number() OVER (PARTITION BY country, role ORDER BY count(*) DESC, skill) AS rank,
       skill, count(*) AS job_count, {round_half_even(pct("count(*)", "max(total)"), 1)} AS pct_of_postings,
       {round_half_even("median(salary_year_avg)")} AS median_salary,
       count(salary_year_avg) AS salary_count
FROM {mentions("postings")} GROUP BY country, role, skill"""

SKILL_SUMMARY = f"""
SELECT * EXCLUDE (country, role) FROM ({ALL_SEGMENT_SKILL_SUMMARY})
WHERE country = 'United States' AND role = 'Data Analyst'"""

SKILL_DEMAND_WITH_SALARY = f"SELECT * EXCLUDE (rank) FROM ({SKILL_SUMMARY})"
