"""Test the cleaning jobs against hand-computed results. The postings are synthetic."""

import pytest
from hirelens.operators import cleaning, mentions
from hirelens.operators.cleaning import CleaningRules
from hirelens.sources.tables import RAW_POSTINGS
from tests.support import assert_rows_equal, create_df

RAW_CSV_TEXT = """Role,company,Location,Salary,skills,Experience,extra
Data  Analyst,Acme,blr,3 - 8 LPA,"py, sql",2 - 5 Years,x
Data  Analyst,Acme,blr,3 - 8 LPA,"py, sql",2 - 5 Years,x
Data  Analyst,Acme,blr,3 - 8 LPA,"py, sql",2 - 5 Years,y
N/A,Beta,nyc,80000,excel,Fresher,x
Data Engineer,,,N/A,N/A,,x
"""
MISSING_FIELD_VALUES = ("", "N/A", None, "", "Unknown")
ANALYST = (
    *("Data Analyst", "Acme", "Bangalore", "3 - 8 LPA", "Python, SQL", "Mid Level"),
    *(*MISSING_FIELD_VALUES, "India", 6626.51, "< $40K", 2),
)
EXPECTED_ENGINEER_ROW = (
    *("Data Engineer", "", "Unknown", "N/A", "Not Listed", "Not Specified"),
    *(*MISSING_FIELD_VALUES, "Other", None, "Not Disclosed", 0),
)


def test_deduplicates_missing_markers_but_keeps_whitespace_distinct(spark):
    rows = [
        {"job_title": "Cook", "salary": salary}
        for salary in (None, "N/A", "nan", "", " ")
    ]
    cleaned = cleaning.clean_postings(create_df(spark, rows, RAW_POSTINGS.schema))
    assert_rows_equal(cleaned.select("salary"), [("N/A",), (" ",)])


def test_applies_custom_cleaning_rules(spark):
    rules = CleaningRules(
        rupees_per_dollar=100,
        city_aliases={"Lyon": ("lugdunum",)},
        country_cities={"France": ("Lyon",)},
        skill_aliases={"Kubernetes": ("k8s",)},
    )
    row = dict(
        job_title="Cook", location="Lugdunum", salary="1 LPA", required_skills="K8s, py"
    )
    cleaned = cleaning.clean_postings(
        create_df(spark, [row], RAW_POSTINGS.schema), rules
    )
    columns = ["location", "country", "salary_usd", "required_skills"]
    assert_rows_equal(
        cleaned.select(columns), [("Lyon", "France", 1000.0, "Kubernetes, Py")]
    )


@pytest.mark.parametrize(
    "skills, kind",
    [
        (["qlik", None, "", "Oracle SQL"], "array<string>"),
        ("QlikView, oracle, Not Listed", "string"),
    ],
)
def test_explodes_skills_from_array_and_string_columns(spark, skills, kind):
    postings = create_df(spark, [(skills,), (None,)], f"required_skills {kind}")
    assert_rows_equal(
        mentions.explode_skills(postings).select("skill"),
        [("QlikView",), ("Oracle SQL",)],
    )
