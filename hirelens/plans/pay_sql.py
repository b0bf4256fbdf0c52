"""Equivalent DuckDB SQL for the queries in ``pay``."""

from hirelens.plans.inputs_sql import (
    CLEANED,
    EXTERNAL,
    COUNTRY_POSTINGS,
    SEGMENT,
    distinct_mentions,
    select_ranked,
)

_SALARIES = f"(SELECT salary_year_avg AS pay FROM {SEGMENT} WHERE pay IS NOT NULL)"
_SALARIED_ROLES = f"""(
    SELECT job_title_short AS role, salary_year_avg AS pay, job_skills FROM {COUNTRY_POSTINGS}
    WHERE role IS NOT NULL AND pay IS NOT NULL
)"""
_QUARTILES = "quantile_cont(pay, 0.25) AS q1, median(pay) AS median, quantile_cont(pay, 0.75) AS q3"

SALARY_DESCRIBE = f"""
SELECT count(*) AS salary_count, avg(pay) AS mean_salary, stddev_samp(pay) AS std_salary,
       min(pay) AS min_salary, {_QUARTILES}, max(pay) AS max_salary
FROM {_SALARIES}"""

SALARY_HISTOGRAM = f"""
WITH salaries AS {_SALARIES},
bounds AS (
    SELECT min(pay) - if(min(pay) = max(pay), 0.5, 0) AS lo,
           max(pay) + if(min(pay) = max(pay), 0.5, 0) AS hi
    FROM salaries HAVING count(*) > 0
),
bins AS (SELECT lo, hi, unnest(range(1, 41))::INTEGER AS bin FROM bounds)
SELECT bin, lo + (bin - 1) * (hi - lo) / 40 AS lower, lo + bin * (hi - lo) / 40 AS upper,
       (SELECT count(*) FROM salaries WHERE least(floor((pay - lo) * 40 / (hi - lo)) + 1, 40) = bin)
           AS postings
FROM bins"""

SALARY_DENSITY = f"""
WITH salaries AS {_SALARIES},
shape AS (
    SELECT count(*) AS n, min(pay) AS lo, max(pay) AS hi, stddev_samp(pay) * pow(n, -0.2) AS h
    FROM salaries HAVING lo < hi
),
grid AS (
    SELECT *, lo + (point - 1) * (hi - lo) / 199 AS salary
    FROM (SELECT *, unnest(range(1, 201))::INTEGER AS point FROM shape)
),
curve AS (
    SELECT *, (SELECT avg(exp(-pow((salary - pay) / h, 2) / 2)) FROM salaries)
        / (h * sqrt(2 * pi())) AS estimate
    FROM grid
)
SELECT point, salary, if(estimate < 1e-200, 0, estimate) AS density,
       density * n * (hi - lo) / 40 AS scaled_count
FROM curve"""

SALARY_BOX_STATS = select_ranked(
    f"""
    WITH salaries AS {_SALARIED_ROLES},
    boxes AS (
        SELECT role, count(*) AS salary_count, {_QUARTILES}
        FROM salaries GROUP BY role ORDER BY salary_count DESC, role LIMIT 6
    ),
    fenced AS (
        SELECT *, pay BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM salaries JOIN boxes USING (role)
    )
    SELECT role, salary_count, q1, median, q3, min(pay) FILTER (inside) AS whisker_low,
           max(pay) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
    FROM fenced GROUP BY ALL""",
    "median DESC, role",
)

ROLE_MEDIAN_SALARY = f"SELECT role, median AS median_salary FROM ({SALARY_BOX_STATS})"

SKILL_SALARY_PREMIUM = f"""
WITH salaries AS {_SALARIED_ROLES},
sides AS (
    SELECT role, skill, pay, list_contains(job_skills, skill) AS listed
    FROM (SELECT DISTINCT role, skill FROM {distinct_mentions("salaries")}) JOIN salaries USING (role)
)
SELECT role, skill, count(*) FILTER (listed) AS postings_with,
       median(pay) FILTER (listed) AS median_with, count(*) FILTER (NOT listed) AS postings_without,
       median(pay) FILTER (NOT listed) AS median_without, median_with - median_without AS premium
FROM sides GROUP BY role, skill"""

EXPERIENCE_VS_SALARY = f"""
SELECT country, experience_level, count(*) AS postings, count(pay) AS salary_count,
       avg(pay) AS mean_salary, {_QUARTILES}
FROM (SELECT *, salary_usd AS pay FROM {CLEANED}) GROUP BY country, experience_level"""

MONTHLY_PAY_INDEX = f"""
WITH paid AS (
    SELECT job_country AS country, date_trunc('month', job_posted_date) AS first_day,
           salary_year_avg AS pay,
           median(salary_year_avg) OVER (PARTITION BY job_country, job_title_short) AS usual
    FROM {EXTERNAL}
    WHERE salary_year_avg > 0 AND job_posted_date IS NOT NULL
      AND job_country IS NOT NULL AND job_title_short IS NOT NULL
), months AS (
    SELECT country, first_day, count(*) AS salary_count, median(pay) AS median_salary,
           100 * median(pay / usual) AS pay_index
    FROM paid GROUP BY ALL
)
SELECT now.country, strftime(now.first_day, '%Y-%m') AS month, now.salary_count, now.median_salary,
       now.pay_index, earlier.pay_index AS year_ago_index
FROM months now LEFT JOIN months earlier
  ON earlier.country = now.country AND earlier.first_day + INTERVAL 1 YEAR = now.first_day"""
