"""Equivalent DuckDB SQL for the queries in ``tracking``, after all input has been processed."""

from hirelens.plans.cleaning_sql import CLEAN_CSV_FILES, CLEAN_POSTINGS
from hirelens.plans.dashboards_sql import DASHBOARD, build_dashboard_sql
from hirelens.plans.ingest_sql import ADAPT_EXTERNAL
from hirelens.plans.inputs_sql import EXTERNAL, COUNTRY_POSTINGS, mentions, pct


def _posting_observations(postings_sql: str) -> str:
    return rf"""(
    SELECT *, try_cast(scraped_date AS DATE) AS seen FROM ({postings_sql})
    WHERE starts_with(source_url, 'http') AND regexp_full_match(scraped_date, '\d{{4}}-\d\d-\d\d')
      AND seen >= DATE '0001-01-01'
)"""


_ALL_REPOST_CHAINS = f"""
WITH gaps AS (
    SELECT posting_id, company_name, job_title, job_location, job_posted_date AS posted,
           epoch(posted) - lag(epoch(posted)) OVER (
               PARTITION BY company_name, job_title, job_location ORDER BY posted, posting_id
           ) AS gap
    FROM {EXTERNAL}
    WHERE company_name || job_title || job_location IS NOT NULL AND posted IS NOT NULL
),
chains AS (
    SELECT *, count(*) FILTER (gap > 30 * 86400) OVER (
        PARTITION BY company_name, job_title, job_location ORDER BY posted, posting_id
    ) AS chain_no
    FROM gaps
)
SELECT first(posting_id ORDER BY posted, posting_id) AS first_posting_id,
       company_name, job_title, job_location, count(*) AS postings,
       min(posted) AS first_posted, max(posted) AS last_posted
FROM chains GROUP BY company_name, job_title, job_location, chain_no"""

REPOST_CHAINS = f"SELECT * FROM ({_ALL_REPOST_CHAINS}) WHERE postings > 1"

REPOST_INFLATION = f"""
SELECT company_name, sum(postings)::BIGINT AS postings, count(*) AS vacancies,
       {pct("sum(postings - 1)", "sum(postings)")} AS repost_pct
FROM ({_ALL_REPOST_CHAINS}) GROUP BY company_name"""

ADVERT_LIFETIMES = rf"""
WITH sightings AS (
    SELECT *, regexp_extract(lower(posting_date), '(?:^|\s)(\d{{1,3}}) days? ago', 1) AS days_ago
    FROM {_posting_observations("FROM raw_postings")}
)
SELECT source_url,
       min(CASE WHEN days_ago <> '' THEN seen - days_ago::INTEGER
                WHEN posting_date ILIKE '%today%' THEN seen
                WHEN posting_date ILIKE '%yesterday%' THEN seen - 1
                WHEN posting_date LIKE '____-__-__' THEN try_cast(posting_date AS DATE)
           END) AS posted_on,
       min(seen) AS first_seen, max(seen) AS last_seen,
       (last_seen - least(posted_on, first_seen) + 1)::INTEGER AS days_open
FROM sightings GROUP BY source_url"""

POSTING_HISTORY = f"""
WITH daily AS (
    SELECT source_url, seen, location, required_skills, salary_usd FROM {_posting_observations(CLEAN_POSTINGS)}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source_url, seen
        ORDER BY location DESC, required_skills DESC, salary_usd DESC NULLS LAST
    )
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY source_url ORDER BY seen) - row_number() OVER (
        PARTITION BY source_url, location, required_skills, salary_usd ORDER BY seen
    ) AS run
    FROM daily
)
SELECT source_url, (row_number() OVER in_order)::INTEGER AS version,
       location, required_skills, salary_usd, min(seen) AS valid_from,
       lead(min(seen)) OVER in_order AS valid_to, count(*) AS days_seen
FROM runs GROUP BY source_url, location, required_skills, salary_usd, run
WINDOW in_order AS (PARTITION BY source_url ORDER BY min(seen))"""

_ALL_CLEANED = (
    f"{CLEAN_POSTINGS} UNION ALL SELECT * EXCLUDE (file_id) FROM ({CLEAN_CSV_FILES})"
)
UPSERT_POSTINGS = f"""
SELECT source_url, min(seen) OVER (PARTITION BY source_url) AS first_seen, seen AS last_seen,
       job_title, company_name, location, required_skills, salary_usd
FROM {_posting_observations(_ALL_CLEANED)}
QUALIFY 1 = row_number() OVER (
    PARTITION BY source_url ORDER BY seen DESC, job_title DESC, company_name DESC, location DESC,
        required_skills DESC, salary_usd DESC NULLS LAST
)"""

REFRESH_MONTHLY_DASHBOARD = build_dashboard_sql(
    f"""SELECT *, strftime(job_posted_date, '%Y-%m') AS month FROM ({ADAPT_EXTERNAL})
    WHERE job_posted_date IS NOT NULL""",
    by="month,",
)

STREAM_CLEAN_POSTINGS = CLEAN_POSTINGS

STREAM_DASHBOARD = DASHBOARD

STREAM_MONTHLY_SKILL_SHARE = f"""
WITH dated AS (
    SELECT job_skills, strftime(job_posted_date, '%Y-%m') AS month, job_title_short AS role,
           count(*) OVER (PARTITION BY month, role) AS postings
    FROM {COUNTRY_POSTINGS} WHERE month IS NOT NULL AND role IS NOT NULL
)
SELECT month, role, skill, count(*) AS mentions, postings, {pct("count(*)", "postings")} AS pct
FROM {mentions("dated")} GROUP BY month, role, skill, postings"""

STREAM_COMPANY_HIRING = f"""
SELECT window_start, window_start + 28 AS window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, company_name) AS rank,
       company_name, count(*) AS postings
FROM (
    SELECT company_name,
           date_trunc('week', job_posted_date)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM {EXTERNAL} WHERE company_name IS NOT NULL AND job_posted_date IS NOT NULL
)
GROUP BY window_start, company_name QUALIFY rank <= 10"""
