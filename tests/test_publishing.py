"""Test employer profiles and the star schema."""

from collections import Counter, defaultdict
from statistics import median

import pytest
from hirelens.plans import market
from hirelens.plans import inputs_sql as sql
from tests.support import assert_rows_equal, run_sql

DIMENSION_KEY_COLUMNS = {
    "role_key": ["role"],
    "company_key": ["company_name"],
    "place_key": ["country", "city"],
}


def test_employer_profiles_match_python_reference(spark, awkward_dir):
    profiles_df = market.employer_profiles(spark, awkward_dir)
    resolved_df = market.resolve_employers(spark, awkward_dir)
    employer_by_company = dict(resolved_df.select("company_name", "employer").collect())
    postings_sql = f"""
        SELECT company_name, salary_usd, if(origin = 'external', {sql.city("city")}, city), skills
        FROM {sql.COMBINED}"""
    postings_by_employer = defaultdict(list)
    expected = []
    for posting in run_sql(postings_sql, awkward_dir)[1]:
        postings_by_employer[employer_by_company.get(posting[0])].append(posting)

    def get_top_n(counts: Counter, n: int) -> list[str]:
        return sorted(counts, key=lambda item: (-counts[item], item))[:n]

    for employer in set(employer_by_company.values()):
        names, salaries, cities, skill_lists = zip(*postings_by_employer[employer])
        known_salaries = [salary for salary in salaries if salary is not None]
        city_counts = Counter(city for city in cities if city != "Unknown")
        skill_counts = Counter(skill for skills in skill_lists for skill in skills)
        metrics = (
            len(names),
            len(known_salaries),
            median(known_salaries) if known_salaries else None,
            len(city_counts),
        )
        top_values = get_top_n(city_counts, 3), get_top_n(skill_counts, 5)
        expected.append((employer, sorted(set(names)), *metrics, *top_values))
    assert_rows_equal(profiles_df, expected)
