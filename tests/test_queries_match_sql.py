"""Test that each named query with a reference SQL statement returns the same result as that SQL."""

import importlib
import random
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.util import find_spec

import pytest

from hirelens.plans.catalogue import named_queries
from tests.awkward import NBSP
from tests.support import assert_matches_sql, write_tables


def get_sql_for_query(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    statements = (
        vars(importlib.import_module(module_name)) if find_spec(module_name) else {}
    )
    return statements.get(query.__name__.upper())


QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if get_sql_for_query(query)
}


def compare(spark, name: str, data_dir: str) -> None:
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, data_dir), get_sql_for_query(query), data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir) -> dict[str, Future]:
    """Return a future per selected comparison. They run concurrently, as each uses few cores."""
    selected_names = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, spark, name, data_dir) for name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.fixture(scope="module")
def jumbled_dir(tmp_path_factory) -> str:
    """Write raw postings fuzzed with tokens the parsers look for, and return the data directory."""
    tokens = {
        "job_title": ["a", " ", NBSP, "\n"],
        "salary": [*"01579..--–,,  $₹kK", NBSP, "50", "00000", "lpa", "LPA", "to"],
        "location": [
            *"(())/, \n.-é",
            NBSP,
            "LA",
            "new",
            " york",
            " city",
            "n/a",
            "pUNe",
            "x",
        ],
        "required_skills": [
            *"[[]]'\",, 0",
            NBSP,
            "['",
            "']",
            "', '",
            "'py'",
            "None",
            "r",
            "n/a",
        ],
        "experience_level": [*"0136..- ", "10", "Entry", "lead"],
    }
    rng = random.Random(15)
    rows = [
        {
            column: "".join(rng.choices(tokens[column], k=rng.randrange(8)))
            for column in tokens
        }
        for _ in range(20_000)
    ]
    for row in rows[::2]:
        row["required_skills"] = f"[{row['required_skills']}]"
    return write_tables(tmp_path_factory.mktemp("jumbled"), raw_postings=rows)


@pytest.mark.parametrize(
    "name",
    [
        "parse_salaries",
        "normalise_locations",
        "parse_skill_lists",
        "experience_from_text",
        "explode_skills",
    ],
)
def test_parsers_match_reference_sql_on_fuzzed_input(spark, jumbled_dir, name):
    compare(spark, name, jumbled_dir)
