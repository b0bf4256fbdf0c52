"""Equivalent DuckDB SQL for the queries in ``trends``."""

from hirelens.plans.combinations_sql import SKILL_COOCCURRENCE, TOP_SKILL_PAIRS
from hirelens.plans.inputs_sql import (
    EXTERNAL,
    SEGMENT,
    union_key_metrics,
    mentions,
    pct,
    select_ranked,
)
from hirelens.plans.skills_sql import OPTIMAL_SKILLS, SKILL_QUADRANTS, SKILL_SUMMARY

_DATED_POSTINGS = f"(SELECT * FROM {SEGMENT} WHERE job_posted_date IS NOT NULL)"


def _build_monthly_shares_sql(month_expr: str) -> str:
    return f"""(
    WITH postings AS (SELECT *, ({month_expr})::INTEGER AS month_no FROM {_DATED_POSTINGS}),
    months AS (
        SELECT month_no, any_value(strftime(job_posted_date, '%b')) AS month_label,
               count(*) AS postings, sum(len(job_skills)) > 0 AS has_skills
        FROM postings GROUP BY month_no
    ),
    counts AS (SELECT month_no, skill, count(*) AS n FROM {mentions("postings")} GROUP BY ALL),
    skills AS ({select_ranked("SELECT skill, sum(n) AS n FROM counts GROUP BY skill", "n DESC, skill")}),
    grid AS (
        SELECT rank, skill, unnest((SELECT list(month_no) FROM months)) AS month_no FROM skills
    )
    SELECT rank, month_no, month_label, skill, coalesce(n, 0) AS mentions, months.postings,
           CASE WHEN has_skills THEN {pct("mentions", "months.postings")} END AS pct
    FROM grid JOIN months USING (month_no) LEFT JOIN counts USING (month_no, skill)
)"""


_MONTHLY_SHARES = _build_monthly_shares_sql("month(job_posted_date)")

ADD_MONTH_COLUMNS = f"""
SELECT posting_id, job_posted_date, strftime(job_posted_date, '%Y-%m') AS month,
       month(job_posted_date)::INTEGER AS month_no, strftime(job_posted_date, '%b') AS month_str
FROM {EXTERNAL}"""

_MONTH_COLUMNS = ", ".join(
    f"count(*) FILTER (month(job_posted_date) = {month_no}) AS mentions_{name}"
    for month_no, name in enumerate(
        "jan feb mar apr may jun jul aug sep oct nov dec".split(), 1
    )
)
MONTHLY_SKILL_COUNTS = select_ranked(
    f"SELECT skill, {_MONTH_COLUMNS}, count(*) AS total FROM {mentions(_DATED_POSTINGS)} GROUP BY skill",
    "total DESC, skill",
)

MONTHLY_SKILL_SHARE = f"SELECT * EXCLUDE (rank) FROM {_MONTHLY_SHARES}"

TOP_SKILL_TRENDS = f"SELECT rank, skill, month_no, month_label, pct FROM {_MONTHLY_SHARES} WHERE rank <= 5"

SKILL_MOM_CHANGE = f"""
SELECT skill, month_no, month_label, pct,
       (known / nullif(lag(known) OVER (PARTITION BY skill ORDER BY month_no), 0) - 1) * 100
           AS mom_change
FROM (
    SELECT *, last_value(pct IGNORE NULLS) OVER (PARTITION BY skill ORDER BY month_no) AS known
    FROM {_MONTHLY_SHARES} WHERE rank <= 10
)"""

SKILL_NET_GROWTH = f"""
SELECT skill, first(pct ORDER BY month_no) AS first_pct, last(pct ORDER BY month_no) AS last_pct,
       {pct("(last_pct - first_pct)", "first_pct")} AS net_growth
FROM {_MONTHLY_SHARES} WHERE rank <= 10 GROUP BY skill"""

SKILL_MOVERS = f"""
SELECT if(net_growth > 0, 'rising', 'falling') AS direction,
       row_number() OVER (PARTITION BY direction ORDER BY abs(net_growth) DESC, skill) AS rank,
       skill, net_growth
FROM ({SKILL_NET_GROWTH}) WHERE net_growth <> 0 QUALIFY rank <= 3"""

FORECAST_SKILL_SHARE = f"""
WITH lines AS (
    SELECT skill, regr_slope(coalesce(pct, 0), month_no) AS slope,
           regr_intercept(coalesce(pct, 0), month_no) AS intercept, max(month_no) AS last_month
    FROM {_build_monthly_shares_sql("12 * year(job_posted_date) + month(job_posted_date)")}
    WHERE rank <= 10 GROUP BY skill HAVING count(*) > 1
)
SELECT skill, printf('%04d-%02d', (ahead - 1) // 12, (ahead - 1) % 12 + 1) AS month,
       greatest(intercept + slope * ahead, 0) AS forecast_pct
FROM (SELECT *, last_month + unnest([1, 2, 3]) AS ahead FROM lines)"""

SKILL_YEARLY_GROWTH = f"""
WITH postings AS (
    SELECT job_skills, job_title_short AS role, year(job_posted_date)::INTEGER AS posted_year
    FROM {EXTERNAL} WHERE role IS NOT NULL AND posted_year IS NOT NULL
),
counts AS (SELECT role, skill, posted_year, count(*) AS n FROM {mentions("postings")} GROUP BY ALL),
shares AS (
    SELECT role, skill, posted_year, coalesce(n, 0) AS mentions, {pct("mentions", "total")} AS pct
    FROM (SELECT role, posted_year, count(*) AS total FROM postings GROUP BY ALL)
    JOIN (SELECT DISTINCT role, skill FROM counts) USING (role)
    LEFT JOIN counts USING (role, skill, posted_year)
)
SELECT now.*, (now.pct / nullif(past.pct, 0) - 1) * 100 AS growth
FROM shares now LEFT JOIN shares past
  ON (now.role, now.skill, now.posted_year) = (past.role, past.skill, past.posted_year + 1)"""

SKILL_TRENDS_REPORT = union_key_metrics(
    top_skill_trends=(TOP_SKILL_TRENDS, "skill", "month_label", "pct"),
    skill_cooccurrence=(SKILL_COOCCURRENCE, "skill_a", "skill_b", "co_occurrences"),
    top_skill_pairs=(TOP_SKILL_PAIRS, "skill_pair", "rank", "co_occurrences"),
    optimal_skills=(OPTIMAL_SKILLS, "skill", "category", "skill_pct"),
    skill_quadrants=(SKILL_QUADRANTS, "skill", "quadrant", "median_salary"),
    skill_mom_change=(SKILL_MOM_CHANGE, "skill", "month_label", "mom_change"),
    skill_net_growth=(SKILL_NET_GROWTH, "skill", "''", "net_growth"),
    skill_movers=(SKILL_MOVERS, "skill", "direction", "net_growth"),
    skill_summary=(SKILL_SUMMARY, "skill", "''", "job_count"),
)
