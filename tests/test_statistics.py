"""Test quantiles, rankings and salary distributions against NumPy and plain Python."""

import math
import random
from collections import Counter
from fractions import Fraction
from statistics import median

import numpy as np
import pytest

from hirelens.operators import pay
from hirelens.primitives import quantiles, ranking, running
from tests.support import assert_rows_equal, external, create_df


@pytest.fixture(
    params=[0, 3, running.SMALL_GROUP_ROWS], ids=["large", "mixed", "small"]
)
def group_sizes(request, monkeypatch):
    """Vary the size threshold so that all, most or no groups count as too large for one task."""
    monkeypatch.setattr(running, "SMALL_GROUP_ROWS", request.param)


def create_postings_with_salaries(spark, salaries):
    return external(spark, [{"salary_year_avg": salary} for salary in salaries])


def test_grouped_quantiles_match_numpy_across_distributions(spark, group_sizes):
    rng = random.Random(9)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-8, 12) for _ in range(30_001)
        ],
        "narrow": [100_000 + rng.random() for _ in range(20_000)],
        "mostly one value": [95_000.0] * 5000
        + [rng.uniform(0, 2e5) for _ in range(6000)],
        "far apart": [1.0, 1e300],
        "lone": [0.0],
        None: [3.0, -2.0, 3.0, 8.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_df(spark, [*rows, ("unpaid", None)], "key string, pay double")
    probabilities = (0.0, 0.1, 0.25, 0.5, 0.75, 1.0)
    summary_df = quantiles.summarise(
        quantiles.value_counts(df, ["key"], "pay"),
        ["key"],
        rows=quantiles.count_rows(),
        values=quantiles.count_values(),
        **{
            f"at_{i}": quantiles.quantile(probability)
            for i, probability in enumerate(probabilities)
        },
    )
    expected = [
        (
            key,
            len(values) + 1,
            len(values),
            *np.quantile(values, probabilities).tolist(),
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(
        summary_df, [*expected, ("unpaid", 1, 0, *[None] * len(probabilities))]
    )


def test_rank_by_count_breaks_ties_by_code_point(spark, group_sizes):
    rng = random.Random(10)
    alphabet = "aAb é\N{FULLWIDTH TILDE}\N{ROCKET}"
    names = {"".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3000)}
    counts = [1, 1, 1, 2, 999, 1000, 10**12]
    rows = [
        (group, name, rng.choice(counts)) for group in ("x", None) for name in names
    ]
    expected = [
        (rank, *row)
        for group in ("x", None)
        for rank, row in enumerate(
            sorted((r for r in rows if r[0] == group), key=lambda r: (-r[2], r[1])), 1
        )
    ]
    df = create_df(spark, rows, "part string, name string, n long")
    assert_rows_equal(ranking.rank_by_count(df, "n", "name", ["part"]), expected)


@pytest.mark.parametrize(
    "salaries",
    [[float(n) for n in range(0, 4001, 50)], [0.1 * n for n in range(3, 124)]],
)
def test_histogram_handles_salaries_on_bin_edges(spark, salaries):
    low = Fraction(min(salaries))
    high = Fraction(max(salaries))
    bin_counts = Counter(
        min(math.floor((Fraction(s) - low) * 40 / (high - low)), 39) for s in salaries
    )
    histogram_df = pay.salary_histogram(
        create_postings_with_salaries(spark, salaries)
    ).select("bin", "postings")
    assert_rows_equal(histogram_df, [(i + 1, bin_counts[i]) for i in range(40)])


def test_statistics_handle_single_salary(spark, group_sizes):
    postings_df = create_postings_with_salaries(spark, [500.0, None, float("nan")])
    assert_rows_equal(
        pay.salary_describe(postings_df), [(1, 500.0, None, *[500.0] * 5)]
    )
    assert_rows_equal(
        pay.salary_histogram(postings_df).filter("postings > 0"),
        [(21, 500.0, 500.025, 1)],
    )
    assert_rows_equal(pay.salary_density(postings_df), [])


def test_density_matches_gaussian_kde_with_extreme_outlier(spark):
    salaries = np.array([*np.random.default_rng(16).normal(9e4, 1e3, 20_000), 9e6])
    bandwidth = salaries.std(ddof=1) * len(salaries) ** -0.2
    distances = (np.linspace(salaries.min(), 9e6, 200)[:, None] - salaries) / bandwidth
    expected = np.exp(-(distances**2) / 2).mean(axis=1) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    expected[expected < 1e-200] = 0
    curve = sorted(
        pay.salary_density(
            create_postings_with_salaries(spark, salaries.tolist())
        ).collect()
    )
    assert [row["density"] for row in curve] == pytest.approx(expected, rel=1e-9, abs=0)
    assert 100 < (expected == 0).sum() < 195


def test_whiskers_include_salaries_equal_to_iqr_fences(spark, group_sizes):
    postings_df = create_postings_with_salaries(
        spark, [-0.5, 0.0, 3.0, 3.0, 4.0, 5.0, 5.0, 8.0, 8.5]
    )
    box_stats_df = pay.salary_box_stats(postings_df).drop("rank", "role")
    assert_rows_equal(box_stats_df, [(9, 3.0, 4.0, 5.0, 0.0, 8.0, 2)])


def test_skill_salary_premium_matches_brute_force(spark, group_sizes):
    rng = random.Random(11)
    postings = []
    for _ in range(20_001):
        salary = rng.choice([80_000.0, rng.randint(1, 30) * 1e4, rng.uniform(2e4, 2e5)])
        probabilities = {
            "all": 1,
            "most": 0.9999,
            "half": 0.5,
            "rare": 0.001,
            "top": salary > 9e4,
        }
        probabilities |= {"bottom": salary <= 8e4}
        skills = [
            skill
            for skill, probability in probabilities.items()
            if rng.random() < probability
        ]
        postings.append({"salary_year_avg": salary, "job_skills": skills})
    expected = []
    for skill in probabilities:
        with_skill = [
            p["salary_year_avg"] for p in postings if skill in p["job_skills"]
        ]
        without_skill = [
            p["salary_year_avg"] for p in postings if skill not in p["job_skills"]
        ]
        comparison = (
            (median(without_skill), median(with_skill) - median(without_skill))
            if without_skill
            else (None, None)
        )
        metrics = (len(with_skill), median(with_skill), len(without_skill), *comparison)
        expected.append(("Data Analyst", skill, *metrics))
    assert_rows_equal(pay.skill_salary_premium(external(spark, postings)), expected)
