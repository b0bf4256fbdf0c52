"""DuckDB reference SQL for the inputs shared by the named queries.

Each ``*_sql`` module defines the expected results of the corresponding query module in plain
single-node SQL. The stored tables must be registered as views with the same names. The library
never runs this SQL; the tests compare its output with the Spark results.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from hirelens import vocabulary

RAW_COLUMNS = tuple(vocabulary.HEADER_VARIANTS)
SPACE = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"
NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_QUOTED_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_LIST_ITEM_PATTERN = f"(?:{_QUOTED_STRING_PATTERN}|[0-9]+|None)"
_LIST_LITERAL_PATTERN = (
    rf"(?s)\[\s*(?:{_LIST_ITEM_PATTERN}(?:\s*,\s*{_LIST_ITEM_PATTERN})*\s*,?\s*)?\]"
)
_ESCAPE_PATTERN = r"""\\(['"\\])"""


def quote(*values: str) -> str:
    return ", ".join("'" + value.replace("'", "''") + "'" for value in values)


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def normalise_whitespace(text: str) -> str:
    return f"trim(regexp_replace(coalesce({text}, ''), '{SPACE}+', ' ', 'g'), ' ')"


def title(text: str) -> str:
    cased_letters = r"\p{Lu}\p{Ll}\p{Lt}"
    tokens = f"regexp_extract_all({text}, '[{cased_letters}]+|[^{cased_letters}]+')"
    return f"coalesce(array_to_string([upper(r[1]) || lower(r[2:]) FOR r IN {tokens}], ''), '')"


def label(
    value: str, values_by_label: Mapping[str, Iterable[str]], default: str
) -> str:
    when_clauses = " ".join(
        f"WHEN {value} IN ({quote(*values)}) THEN {quote(name)}"
        for name, values in values_by_label.items()
    )
    return f"CASE {when_clauses} ELSE {default} END"


def null_if_missing(value: str) -> str:
    return f"CASE WHEN {value} NOT IN ({quote(*vocabulary.MISSING_MARKERS)}) THEN {value} END"


def pct(numerator: str, denominator: str) -> str:
    return f"({numerator} / nullif({denominator}, 0) * 100)"


def round_half_even(value: str, digits: int = 0) -> str:
    return f"(round_even({value} * {10**digits}, 0) / {10**digits})"


def pieces(text: str) -> str:
    return f"[p FOR p IN [{strip('c')} FOR c IN string_split({text}, ',')] IF p <> '']"


def decode_skill_list(text: str) -> str:
    tokens = (
        f"regexp_extract_all({text}, {quote(f'(?s){_QUOTED_STRING_PATTERN}|[0-9]+')})"
    )
    item = rf"if(t[1] BETWEEN '0' AND '9', t, regexp_replace(t[2:-2], {quote(_ESCAPE_PATTERN)}, '\1', 'g'))"
    return f"""CASE WHEN {text} IS NULL THEN []::VARCHAR[]
        WHEN regexp_full_match({strip(text)}, {quote(_LIST_LITERAL_PATTERN)})
        THEN [i FOR i IN [{item} FOR t IN {tokens}] IF i <> '']
        ELSE {pieces(text)} END"""


def standardise_skill_name(trimmed_skill: str) -> str:
    aliases_by_skill = {
        name: (name.lower(), *aliases)
        for name, aliases in vocabulary.SKILL_ALIASES.items()
    }
    return label(f"lower({trimmed_skill})", aliases_by_skill, title(trimmed_skill))


def standardise_skill_names(skills: str) -> str:
    return f"[{standardise_skill_name('n')} FOR n IN [{strip('s')} FOR s IN {skills}] IF n <> '']"


def parse_skills(text: str) -> str:
    return f"""CASE WHEN lower({strip(text)}) IN ('n/a', 'not available') THEN []::VARCHAR[]
        ELSE {standardise_skill_names(decode_skill_list(text))} END"""


def category(skill: str) -> str:
    return label(skill, vocabulary.SKILL_CATEGORIES, "'Other'")


def city(location: str) -> str:
    lookup_key = f"lower({strip(location)})"
    alias_clauses = " ".join(
        f"WHEN regexp_matches({lookup_key}, '^({'|'.join(prefixes)})') THEN '{name}'"
        for name, prefixes in vocabulary.CITY_ALIASES.items()
    )
    first_part = strip(
        rf"regexp_split_to_array(regexp_replace({location}, '\(.*?\)', '', 'g'), '[/,]')[1]"
    )
    return f"""CASE WHEN {location} IS NULL OR {lookup_key} IN ('n/a', 'not mentioned') THEN 'Unknown'
        {alias_clauses} WHEN {first_part} = '' THEN 'Unknown' ELSE {title(first_part)} END"""


def country(canonical_city: str) -> str:
    return label(canonical_city, vocabulary.COUNTRY_CITIES, "'Other'")


def salary_usd(salary: str) -> str:
    text = f"regexp_replace({salary}, '[,₹$]', '', 'g')"
    lakh_pattern = (
        f"'(?i)({NUMBER_PATTERN}){SPACE}*-?{SPACE}*({NUMBER_PATTERN})?{SPACE}*lpa'"
    )
    low_usd, high_usd = (
        f"try_cast(regexp_extract({text}, {lakh_pattern}, {group_index}) AS DOUBLE) * 100000 / 83"
        for group_index in (1, 2)
    )
    thousands = f"regexp_extract_all({text}, '(?i)({NUMBER_PATTERN}){SPACE}*k', 1)"
    unitless_avg = f"list_avg([try_cast(n AS DOUBLE) FOR n IN regexp_extract_all({text}, '[0-9][0-9.]*')])"
    return rf"""nullif(printf('%.2f', CASE
        WHEN regexp_matches({text}, {lakh_pattern}) THEN ({low_usd} + coalesce({high_usd}, {low_usd})) / 2
        WHEN len({thousands}) > 0 THEN list_avg([n::DOUBLE * 1000 FOR n IN {thousands}])
        WHEN regexp_matches({text}, '[0-9]\.[0-9]*\.') THEN NULL
        WHEN {unitless_avg} > 100000 THEN {unitless_avg} / 83 ELSE {unitless_avg} END), 'inf')::DOUBLE"""


def salary_band(amount: str) -> str:
    when_clauses = " ".join(
        f"WHEN {amount} < {upper_bound} THEN '{name}'"
        for name, upper_bound in vocabulary.SALARY_BANDS
    )
    return f"CASE WHEN {amount} IS NULL THEN 'Not Disclosed' {when_clauses} ELSE '$140K+' END"


def level_from_text(text: str) -> str:
    years = f"list_avg(regexp_extract_all({text}, '{NUMBER_PATTERN}')[1:2]::DOUBLE[])"
    return f"""CASE WHEN {years} <= 1 THEN 'Entry Level' WHEN {years} <= 3 THEN 'Junior'
        WHEN {years} <= 6 THEN 'Mid Level' WHEN {years} <= 10 THEN 'Senior'
        WHEN {years} > 10 THEN 'Lead / Principal'
        WHEN regexp_matches(lower({text}), 'fresher|entry') THEN 'Entry Level'
        WHEN regexp_matches(lower({text}), 'senior|lead') THEN 'Senior' ELSE 'Not Specified' END"""


def level_from_title(text: str) -> str:
    return rf"""CASE
        WHEN regexp_matches(lower({text}), 'senior|sr\.|lead|principal|staff') THEN 'Senior'
        WHEN regexp_matches(lower({text}), 'junior|jr\.|associate|entry') THEN 'Entry Level'
        ELSE 'Mid Level' END"""


def skill_count(text: str) -> str:
    return (
        f"coalesce(len([k FOR k IN {pieces(text)} IF k <> 'Not Listed']), 0)::INTEGER"
    )


def build_cleaning_sql(raw_table: str) -> str:
    """Build the SQL that cleans a table of deduplicated raw postings."""
    return f"""
    SELECT * EXCLUDE (amount), {country("location")} AS country, amount AS salary_usd,
           {salary_band("amount")} AS salary_band, {skill_count("required_skills")} AS skill_count
    FROM (
        SELECT * REPLACE (
            {normalise_whitespace("job_title")} AS job_title,
            {normalise_whitespace("company_name")} AS company_name,
            {city("location")} AS location,
            coalesce(salary, 'N/A') AS salary,
            coalesce(nullif(array_to_string({parse_skills("required_skills")}, ', '), ''),
                     'Not Listed') AS required_skills,
            {level_from_text("experience_level")} AS experience_level,
            substring({normalise_whitespace("job_description")}, 1, 300) AS job_description,
            coalesce(posting_date, 'N/A') AS posting_date,
            coalesce(source_url, '') AS source_url,
            coalesce(source_portal, 'Unknown') AS source_portal
        ), {salary_usd("salary")} AS amount
        FROM {raw_table}
    )
    WHERE job_title <> ''"""


def nullify_missing_markers(table: str) -> str:
    replacements = ", ".join(
        f"{null_if_missing(name)} AS {name}" for name in RAW_COLUMNS
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


def select_ranked(
    subquery: str, order_by: str, min_rank: int = 1, max_rank: int | None = None
) -> str:
    """Build SQL that ranks a subquery's rows and keeps ranks ``min_rank`` through ``max_rank``."""
    return f"""SELECT row_number() OVER (ORDER BY {order_by}) AS rank, * FROM ({subquery})
    QUALIFY rank BETWEEN {min_rank} AND {max_rank or "rank"}"""


def mentions(postings: str, skills: str = "job_skills") -> str:
    return f"(SELECT *, unnest({skills}) AS skill FROM {postings})"


def distinct_mentions(postings: str) -> str:
    """Build a subquery with one row per posting and distinct skill."""
    return mentions(postings, "list_distinct(job_skills)")


def union_key_metrics(**reports: tuple[str, str, str, str]) -> str:
    """Build a UNION ALL of reports, each given as ``(subquery, item, detail, value)``."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS report, {item}::VARCHAR AS item, {detail}::VARCHAR AS detail,
        {value}::DOUBLE AS value FROM ({subquery})"""
        for name, (subquery, item, detail, value) in reports.items()
    )


RAW = f"({nullify_missing_markers('raw_postings')})"
CLEANED = f"({build_cleaning_sql(f'(SELECT DISTINCT * FROM {RAW})')})"

EXTERNAL = rf"""(
    SELECT * REPLACE (
        {decode_skill_list("job_skills")} AS job_skills,
        CASE WHEN isfinite(salary_year_avg) THEN salary_year_avg END AS salary_year_avg,
        CASE WHEN regexp_full_match(job_posted_date, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
              AND job_posted_date >= '0001'
             THEN try_cast(job_posted_date AS TIMESTAMP) END AS job_posted_date
    ) FROM external_postings
)"""
COUNTRY_POSTINGS = f"(SELECT * FROM {EXTERNAL} WHERE job_country = 'United States')"
SEGMENT = f"(SELECT * FROM {COUNTRY_POSTINGS} WHERE job_title_short = 'Data Analyst')"


def _distinct_skills(skills: str) -> str:
    return f"list_sort([s FOR s IN list_distinct({skills}) IF s NOT IN ('', 'Not Listed')])"


COMBINED = f"""(
    SELECT 'external' AS origin, job_title_short AS role, company_name, job_country AS country,
           job_location AS city, {level_from_title("job_title_short")} AS experience_level,
           job_posted_date::DATE AS day, salary_year_avg AS salary_usd,
           {_distinct_skills(standardise_skill_names("job_skills"))} AS skills
    FROM {EXTERNAL}
    UNION ALL
    SELECT 'scraped', job_title, company_name, country, location, experience_level,
           if(scraped_date ~ '[0-9]{{4}}(-[0-9]{{2}}){{2}}', try_cast(scraped_date AS DATE), NULL),
           salary_usd, {_distinct_skills(parse_skills("required_skills"))}
    FROM {CLEANED}
)"""
