"""DuckDB reference SQL for the queries in ``ingest``. Page parsing has no SQL equivalent."""

from hirelens.plans.inputs_sql import (
    EXTERNAL,
    RAW,
    SEGMENT,
    salary_band,
    level_from_title,
    quote,
    null_if_missing,
)
from hirelens.vocabulary import HEADER_VARIANTS

_CSV_RECORDS = r"""(
    WITH files AS (
        SELECT file_id, [r FOR r IN regexp_extract_all(
            regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10),
            '((?:"[^"]*"|[^"\n])*?)\r?\n', 1) IF r <> ''] AS records
        FROM csv_files
    ), records AS (
        SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record
        FROM files
    ), split AS (
        SELECT *, [if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c) FOR c IN
            regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1)] AS cells
        FROM records
    )
    SELECT body.*, head.cells AS header
    FROM split body JOIN split head USING (file_id)
    WHERE head.record_no = 0 AND body.record_no > 0
)"""

READ_RAW_CSV = f"""
SELECT file_id, header, [{null_if_missing("c")} FOR c IN list_resize(cells, len(header))] AS cells
FROM {_CSV_RECORDS} WHERE len(cells) <= len(header)"""

REJECTED_CSV_RECORDS = f"""
SELECT file_id, record_no::INTEGER AS record_no, len(header)::INTEGER AS expected_cells,
       len(cells)::INTEGER AS found_cells, record
FROM {_CSV_RECORDS} WHERE len(cells) > len(header)"""

RAW_COLUMNS_BY_HEADER = ", ".join(
    f"list_any_value([cells[list_position(header, h)] FOR h IN [{quote(name, *aliases)}]]) AS {name}"
    for name, aliases in HEADER_VARIANTS.items()
)
STANDARDISE_COLUMNS = f"SELECT file_id, {RAW_COLUMNS_BY_HEADER} FROM ({READ_RAW_CSV})"

WRITE_RAW_CSV = f"SELECT * FROM {RAW}"

READ_EXTERNAL = f"SELECT * FROM {EXTERNAL}"

ADAPT_EXTERNAL = f"""
SELECT posting_id, job_title_short AS job_title, job_country, job_location AS location,
       company_name, job_skills AS required_skills, salary_year_avg AS salary_usd, job_posted_date,
       job_work_from_home, job_no_degree_mention, job_health_insurance, job_country AS country,
       {salary_band("salary_year_avg")} AS salary_band,
       {level_from_title("job_title_short")} AS experience_level
FROM {EXTERNAL}"""

LOAD_POSTINGS = ADAPT_EXTERNAL

COERCE_SKILL_ARRAYS = f"SELECT posting_id, job_skills FROM {EXTERNAL}"

FILTER_SEGMENT = f"SELECT * FROM {SEGMENT}"

FILTER_SALARIED = f"SELECT * FROM {EXTERNAL} WHERE salary_year_avg IS NOT NULL"
