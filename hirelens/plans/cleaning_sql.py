"""DuckDB reference SQL for the queries in ``cleaning``."""

from hirelens.plans import inputs_sql as sql
from hirelens.plans.ingest_sql import RAW_COLUMNS_BY_HEADER, READ_RAW_CSV
from hirelens.plans.inputs_sql import CLEANED, RAW, RAW_COLUMNS

CLEAN_POSTINGS = f"SELECT * FROM {CLEANED}"

CLEAN_CSV_FILES = sql.build_cleaning_sql(
    f"(SELECT file_id, {RAW_COLUMNS_BY_HEADER} FROM (SELECT DISTINCT * FROM ({READ_RAW_CSV})))"
)

_EMPTY_AS_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in RAW_COLUMNS)
EXPORT_CSV = f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM {CLEANED}"

READ_CLEANED_CSV = sql.nullify_missing_markers(CLEANED)

CLEANING_REPORT = f"""
SELECT (SELECT count(*) FROM raw_postings) AS rows_read,
       (SELECT count(*) FROM raw_postings) - count(*) AS duplicates_removed,
       count(DISTINCT {sql.city("location")}) AS distinct_locations,
       {sql.pct(f"count({sql.salary_usd('salary')})", "count(*)")} AS pct_with_salary,
       count(*) FILTER ({sql.normalise_whitespace("job_title")} = '') AS untitled_dropped,
       (SELECT count(*) FROM {CLEANED}) AS rows_kept
FROM (SELECT DISTINCT * FROM {RAW})"""

MISSING_PROFILE = f"""
SELECT * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {RAW})
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count
) WHERE missing_count > 0"""

DROP_DUPLICATES = f"SELECT DISTINCT * FROM {RAW}"

DROP_DUPLICATE_POSTINGS = f"SELECT *, count(*) AS copies FROM {RAW} GROUP BY ALL"

CLEAN_TEXT_FIELDS = f"""
SELECT source_url, {sql.normalise_whitespace("job_title")} AS job_title, {sql.normalise_whitespace("company_name")} AS company_name,
       {sql.normalise_whitespace("job_description")} AS job_description
FROM raw_postings"""

PARSE_SALARIES = f"""
SELECT source_url, salary, {sql.salary_usd("salary")} AS salary_usd FROM raw_postings"""

BAND_SALARIES = f"""SELECT *, {sql.salary_band("salary_usd")} AS salary_band FROM ({PARSE_SALARIES})"""

NORMALISE_LOCATIONS = f"""
SELECT source_url, location, {sql.city("location")} AS city FROM raw_postings"""

INFER_COUNTRIES = f"""
SELECT city, {sql.country("city")} AS country, count(*) AS postings
FROM ({NORMALISE_LOCATIONS}) GROUP BY city"""

PARSE_SKILL_LISTS = f"""
SELECT source_url, required_skills, {sql.parse_skills("required_skills")} AS skills
FROM raw_postings"""

CLEAN_SKILLS = f"""
SELECT source_url,
       nullif(array_to_string({sql.parse_skills("required_skills")}, ', '), '') AS required_skills
FROM {RAW}"""

EXPERIENCE_FROM_TEXT = f"""
SELECT source_url, experience_level, {sql.level_from_text("experience_level")} AS level
FROM raw_postings"""

EXPERIENCE_FROM_TITLE = f"""
SELECT posting_id, job_title, {sql.level_from_title("job_title")} AS experience_level
FROM external_postings"""

DROP_UNTITLED = (
    f"""SELECT * FROM {RAW} WHERE {sql.normalise_whitespace("job_title")} <> ''"""
)

FILL_DEFAULTS = f"""
SELECT job_title, coalesce(company_name, 'Unknown Company') AS company_name,
       coalesce(location, 'Unknown') AS location, coalesce(salary, 'N/A') AS salary,
       coalesce(required_skills, 'Not Listed') AS required_skills,
       coalesce(experience_level, 'Not Specified') AS experience_level,
       coalesce(job_description, '') AS job_description,
       coalesce(posting_date, 'N/A') AS posting_date, scraped_date,
       coalesce(source_url, '') AS source_url, coalesce(source_portal, 'Unknown') AS source_portal
FROM {RAW}"""

ADD_DERIVED_COLUMNS = f"""
SELECT * REPLACE (substring(job_description, 1, 300) AS job_description),
       {sql.skill_count("required_skills")} AS skill_count
FROM {RAW}"""
