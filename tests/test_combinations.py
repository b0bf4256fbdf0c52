"""Test skill itemsets and the skill network against brute-force references."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from hirelens.operators import baskets, cooccurrence, network
from hirelens.plans import combinations as queries
from hirelens.plans.combinations_sql import SKILL_PAIR_LIFT
from hirelens.plans.inputs_sql import SEGMENT
from hirelens.primitives.components import connected_components
from tests.support import assert_rows_equal, external, create_df, run_sql


def postings_with(spark, skill_lists):
    return external(spark, [{"job_skills": list(skills)} for skills in skill_lists])


def test_duplicate_skills_multiply_cooccurrence_counts(spark):
    skill_lists = [["sql", "sql", "r"], ["sql", "go"], ["r", "rare"], [], ["go"]]
    matrix = cooccurrence.cooccurrence_matrix(postings_with(spark, skill_lists), top=3)
    cells = {
        ("sql", "sql"): 3,
        ("go", "go"): 2,
        ("r", "r"): 2,
        ("sql", "r"): 2,
        ("sql", "go"): 1,
    }
    cells |= {("go", "r"): 0}
    cells |= {(b, a): count for (a, b), count in cells.items()}
    assert_rows_equal(
        cooccurrence.skill_cooccurrence(matrix), [(*k, n) for k, n in cells.items()]
    )
    pairs = [(1, "sql + r", 2), (2, "sql + go", 1), (3, "go + r", 0)]
    assert_rows_equal(cooccurrence.top_skill_pairs(matrix), pairs)


def test_long_skill_lists_are_not_truncated(spark):
    rng = random.Random(5)
    vocabulary = [f"skill {i}" for i in range(220)]
    skill_lists = [
        rng.sample(vocabulary, size) for size in (1, 3, 63, 64, 65, 128, 129, 200, 220)
    ]
    skill_lists += [
        skill_lists[-2],
        vocabulary[:70] + [f"rare {i}" for i in range(20_000)],
    ]
    pair_counts = Counter(
        pair
        for skills in skill_lists
        for pair in combinations(sorted(set(skills) & set(vocabulary)), 2)
    )
    lift = baskets.skill_pair_lift(postings_with(spark, skill_lists))
    expected = [(*pair, count) for pair, count in pair_counts.items() if count >= 5]
    assert_rows_equal(lift.select("skill_a", "skill_b", "together"), expected)


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(6)
    skill_lists = [rng.choices("abcdefghij", k=rng.randrange(12)) for _ in range(200)]
    support = Counter(
        itemset
        for skills in skill_lists
        for size in range(2, 6)
        for itemset in combinations(sorted(set(skills)), size)
    )
    expected = [
        (list(itemset), len(itemset), n, n / 2)
        for itemset, n in support.items()
        if n >= 8
    ]
    assert {size for _, size, _, _ in expected} == {2, 3, 4, 5}
    assert_rows_equal(
        baskets.frequent_skill_sets(postings_with(spark, skill_lists), Fraction(1, 25)),
        expected,
    )


def reference_learning_path(skill_lists: list[list[str]]) -> list[tuple]:
    skill_sets = [set(skills) for skills in skill_lists if skills]
    skill_counts = Counter(skill for skills in skill_sets for skill in skills)
    learned, covered, path = set(), 0, []

    def coverage(skill: str) -> int:
        return sum(map((learned | {skill}).issuperset, skill_sets))

    for step in range(1, min(10, len(skill_counts)) + 1):
        skill = min(
            skill_counts.keys() - learned,
            key=lambda s: (-coverage(s), -skill_counts[s], s),
        )
        gain = coverage(skill) - covered
        covered = coverage(skill)
        path.append((step, skill, gain, covered, covered / len(skill_sets) * 100))
        learned.add(skill)
    return path


def test_learning_path_matches_greedy_reference(spark, data_dir):
    skill_lists = [
        skills
        for (skills,) in run_sql(f"SELECT job_skills FROM {SEGMENT}", data_dir)[1]
    ]
    assert_rows_equal(
        queries.skill_learning_path(spark, data_dir),
        reference_learning_path(skill_lists),
    )


@pytest.mark.parametrize("lists", [["abc", "cb", ""], ["abcdefghijklm", "mlk", "z"]])
def test_learning_path_includes_zero_gain_steps(spark, lists):
    assert_rows_equal(
        baskets.skill_learning_path(postings_with(spark, lists)),
        reference_learning_path(lists),
    )


def reference_centrality(edges: list[tuple]) -> list[tuple]:
    skills = sorted({skill for edge in edges for skill in edge[:2]})
    weights = np.zeros((len(skills), len(skills)))
    for src, dst, weight in edges:
        weights[skills.index(src), skills.index(dst)] = weight
    weights += weights.T
    coefficients = np.eye(len(skills)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(skills), 0.15) / len(skills))
    return [
        (skill, int((row > 0).sum()), int(row.sum()), float(score))
        for skill, row, score in zip(skills, weights, scores)
    ]


def test_centrality_matches_exact_pagerank(spark, data_dir):
    edges = [row[:3] for row in run_sql(SKILL_PAIR_LIFT, data_dir)[1]]
    assert_rows_equal(
        queries.skill_centrality(spark, data_dir), reference_centrality(edges)
    )


def test_centrality_on_star_path_and_isolated_edge(spark):
    edges = [("hub", f"leaf {n}", 5 * 10**n) for n in range(6)] + [("x", "y", 9)]
    edges += [(f"step {n}", f"step {n + 1}", 5) for n in range(8)]
    pairs = create_df(spark, edges, "skill_a string, skill_b string, together long")
    assert_rows_equal(network.skill_centrality(pairs), reference_centrality(edges))


def test_connected_components_on_long_paths_and_random_edges(spark):
    rng = random.Random(7)
    path = rng.sample(range(1000, 3000), 2000)
    edges = [*zip(path, path[1:]), *((n, n + 1) for n in range(5000, 6000))]
    edges += [rng.sample(range(900), 2) for _ in range(500)]
    groups = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups.update(dict.fromkeys(merged, merged))
    components = connected_components(create_df(spark, edges, "a int, b int"))
    assert_rows_equal(
        components, [(node, min(group)) for node, group in groups.items()]
    )
