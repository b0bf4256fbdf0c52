"""Test column expressions against hand-computed values and Python's string methods."""

import random
import sys
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.functions import (
    dates,
    experience,
    location,
    numbers,
    salary,
    skills,
    text,
)
from tests.awkward import NBSP, WIDE_SPACE
from tests.support import create_df, settings


@pytest.fixture
def check(spark):
    def check_cases(expression, cases: dict, input_type: str = "string") -> None:
        df = create_df(spark, [(value,) for value in cases], f"value {input_type}")
        results = [row[0] for row in df.select(expression(F.col("value"))).collect()]
        assert dict(zip(cases, results)) == cases

    return check_cases


def random_texts(alphabet: str, count: int = 3000) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(count)]


def test_whitespace_handling_matches_python(check):
    zero_width = "\N{ZERO WIDTH SPACE}"
    whitespace = "".join(filter(str.isspace, map(chr, range(sys.maxunicode))))
    texts = random_texts(whitespace + f"ab,é\N{ROCKET}{zero_width}  " * 4)
    check(text.strip, {value: value.strip() for value in texts})
    check(text.tidy, {None: "", **{value: " ".join(value.split()) for value in texts}})
    tokens = {
        value: [*filter(None, map(str.strip, value.split(",")))] for value in texts
    }
    check(text.comma_pieces, tokens)


def test_title_case_matches_python(check):
    texts = random_texts("aBcÉéßжЖ .-/'3ज\N{ROCKET}")
    check(text.title_case, {value: value.title() for value in texts})


def test_fingerprints_do_not_collide_for_similar_rows(spark):
    values = [None, "", ":", "1", "-1", "1:a", "a", "a:", "0:"]
    df = create_df(
        spark, [(a, b) for a in values for b in values], "a string, b string"
    )
    assert (
        df.select(text.fingerprint(df.a, df.b)).distinct().count() == len(values) ** 2
    )


def test_rounding_of_midpoints_matches_python_and_numpy(check):
    midpoints = [step / 1000 for step in range(5, 20000, 10)] + [
        0.125,
        1234567.885,
        1e22,
    ]
    check(
        numbers.round_to_cents,
        {value: round(value, 2) for value in midpoints},
        "double",
    )
    numpy_cases = {value: float(np.round(value, 2)) for value in midpoints}
    check(lambda value: numbers.round_half_even(value, 2), numpy_cases, "double")


def test_parses_salaries_to_annual_usd(check):
    check(
        salary.annual_usd,
        {
            "3 - 8 LPA": 6626.51,
            f"3{NBSP}-{NBSP}8{NBSP}Lpa": 6626.51,
            "12 lpa": 14457.83,
            "3 to 8 LPA": 9638.55,
            "11 to 12 LPA": 14457.83,
            "11 – 12 LPA": 14457.83,
            "12 lpa plus 401k": 14457.83,
            "₹6,00,000 - ₹12,00,000": 10843.37,
            "$80K - $120K": 100000.0,
            "80-120K": 120000.0,
            "100000": 100000.0,
            "$120,000": 1445.78,
            "About 90000.": 90000.0,
            "Rs 3.00 - 8.00 Lacs p.a.": 5.5,
            "1.2.3": None,
            "500 or 1..": None,
            "9" * 400: None,
            "Competitive": None,
            "": None,
            None: None,
        },
    )


def test_exchange_rate_and_threshold_are_configurable(check):
    cases = {"8 LPA": 10000.0, "$120,000": 120000.0, "800000": 10000.0}
    check(lambda value: salary.annual_usd(value, 80.0, 500_000.0), cases)


def test_salary_bands_include_lower_bound(check):
    cases = {
        None: "Not Disclosed",
        39999.99: "< $40K",
        40000.0: "$40K – $70K",
        70000.0: "$70K – $100K",
        100000.0: "$100K – $140K",
        140000.0: "$140K+",
    }
    check(salary.band_of, cases, "double")


def test_normalises_cities_and_maps_countries(check):
    check(
        location.city_of,
        {
            "BENGALURU": "Bangalore",
            f" Delhi / NCR{NBSP}": "Delhi",
            "noida/greater noida": "Noida",
            "New York, NY": "New York",
            "new yorker": "New Yorker",
            "Dallas (Hybrid), TX": "Dallas",
            "Anywhere": "Remote",
            "Las Vegas": "Los Angeles",
            "winston-salem, NC": "Winston-Salem",
            "Mirsel (unclosed": "Mirsel (Unclosed",
            "(tbd)": "Unknown",
            "/ Pune": "Unknown",
            " N/a ": "Unknown",
            None: "Unknown",
        },
    )
    countries = {
        "Noida": "India",
        "Dallas": "United States",
        "Remote": "Remote",
        "pune": "Other",
    }
    check(location.country_of, countries)


def test_city_matching_supports_word_boundaries_and_custom_aliases(check):
    cases = {
        "Las Vegas": "Las Vegas",
        "LA, CA": "Los Angeles",
        "Hyderabad": "Hyderabad",
    }
    check(lambda value: location.city_of(value, word_boundary=True), cases)
    aliases = {"St. Louis": ("st. l",)}
    check(
        lambda value: location.city_of(value, aliases),
        {"ST. L": "St. Louis", "stx l": "Stx L"},
    )


def test_infers_experience_level_from_requirements(check):
    check(
        lambda value: experience.infer_experience_level(
            value, experience.parse_years_required(value)
        ),
        {
            "0 - 2": "Entry Level",
            "Fresher or senior": "Entry Level",
            "Senior, 2 years": "Junior",
            "2-4 yrs (9 in retail)": "Junior",
            "6 months": "Mid Level",
            "8 - 12 yrs": "Senior",
            "Team LEAD": "Senior",
            "10.5": "Lead / Principal",
            "any": "Not Specified",
            None: "Not Specified",
        },
    )


def test_infers_experience_level_from_title(check):
    cases = {
        "Jr. Analyst": "Entry Level",
        "Senior Associate": "Senior",
        "Staffing Analyst": "Senior",
        "Sr Analyst": "Mid Level",
        None: "Mid Level",
    }
    check(experience.level_from_title, cases)


def test_decodes_list_literals_and_comma_separated_text(check):
    check(
        skills.decode_list,
        {
            None: [],
            " ": [],
            "[ ]": [],
            "['sql', None, '', 365, \"it's\",]": ["sql", "365", "it's"],
            f"{WIDE_SPACE}[' a, b ', 'None']": [" a, b ", "None"],
            "sql,, excel ,": ["sql", "excel"],
            "[sql, python]": ["[sql", "python]"],
            "['sql'] and more": ["['sql'] and more"],
            "['a',, 'b']": ["['a'", "'b']"],
            "[,]": ["[", "]"],
        },
    )


def test_decode_list_round_trips_python_repr(check):
    rng = random.Random(2)
    texts = random_texts("a1 ,'\"\\[]", 500)
    lists = [rng.choices(texts, k=rng.randrange(5)) for _ in range(2000)]
    check(skills.decode_list, {repr(items): [*filter(None, items)] for items in lists})


def test_decode_list_does_not_truncate_long_input(check):
    many_items = [f"skill {i}" for i in range(50_000)]
    long_item = ['it\'s "x" ' * 50_000]
    check(
        skills.decode_list,
        {
            repr(many_items): many_items,
            ", ".join(many_items): many_items,
            repr(long_item): long_item,
        },
    )


def test_parses_and_standardises_skills(check):
    check(
        skills.parse_skills,
        {
            "py, MS Excel ,, powerbi": ["Python", "Excel", "Power BI"],
            "['sql', ' ', 'spark', 1]": ["SQL", "Apache Spark", "1"],
            "python, py": ["Python", "Python"],
            "node.js, pl/sql": ["Node.Js", "Pl/Sql"],
            "Oracle SQL, QlikView": ["Oracle SQL", "QlikView"],
            "[sql, python]": ["[Sql", "Python]"],
            " NOT AVAILABLE ": [],
            "nan": ["Nan"],
            None: [],
        },
    )


def test_malformed_or_invalid_dates_parse_to_null(check):
    invalid = [
        "2023-02-30 00:00:00",
        "2023-01-01",
        "2023-01-01T00:00:00",
        "0000-01-01 00:00:00",
    ]
    invalid += [
        "2023-01-01 24:00:00",
        "2023-01-01 00:00:60",
        "2023-01-01 00:00:00\n",
        "",
        None,
    ]
    valid = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    check(dates.parse_timestamp, valid | dict.fromkeys(invalid))
    check(
        dates.parse_day,
        {"2024-07-01": date(2024, 7, 1), "2024-7-1": None, "2024-07-01 ": None},
    )


def test_parses_relative_posting_dates(check):
    cases = {
        "Posted Today": date(2024, 3, 1),
        "yesterday": date(2024, 2, 29),
        "Posted 1 day ago": date(2024, 2, 29),
        "30 days ago": date(2024, 1, 31),
        "2023-12-24": date(2023, 12, 24),
    }
    unparseable = [
        "Posted recently",
        "30+ days ago",
        "1.5 days ago",
        "99999999999 days ago",
        None,
    ]
    today = F.lit(date(2024, 3, 1))
    check(
        lambda value: dates.parse_posted_date(value, today),
        cases | dict.fromkeys(unparseable),
    )


def test_date_formatting_ignores_session_time_zone(spark, check):
    # Samoa's clocks skipped the whole of 30 December 2011.
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        days = {
            "2011-12-30 12:00:00": "2011-12-30",
            "2023-01-31 23:59:59": "2023-01-31",
        }
        check(lambda value: dates.format_date(dates.parse_timestamp(value)), days)
    months = {date(2023, 12, 31): "2023-12", date(2024, 1, 1): "2024-01"}
    check(dates.year_month, months, "date")
    check(lambda day: dates.month_of_index(dates.month_index(day)), months, "date")
