"""Test models against held-out postings and closed-form solutions."""

import math
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.models import pay, profiles, ridge, roles
from hirelens.plans import inputs, predictions
from hirelens.plans.inputs_sql import CLEANED, EXTERNAL, COUNTRY_POSTINGS
from hirelens.plans.skills_sql import EXPLODE_SKILLS
from hirelens.primitives import incidence, linear
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    external,
    create_df,
    run_sql,
    settings,
)


def test_every_posting_gets_a_positive_estimate(spark, data_dir):
    estimates_df = predictions.estimate_salaries(spark, data_dir)
    splits_sql = f"""
        SELECT posting_id, CASE WHEN salary_year_avg >= 1000
            THEN if(posting_id % 5 = 0, 'test', 'train') ELSE 'unlabelled' END AS split,
            salary_year_avg
        FROM {EXTERNAL}"""
    assert_matches_sql(estimates_df.drop("estimated_salary"), splits_sql, data_dir)
    assert all(0 < row["estimated_salary"] < math.inf for row in estimates_df.collect())


def test_salary_model_beats_baseline_on_test_set(spark, sample_dir):
    result = pay.estimate_salaries(inputs.external(spark, sample_dir))
    estimates = {
        row["posting_id"]: row["estimated_salary"] for row in result.estimates.collect()
    }
    sql = f"""SELECT posting_id, (job_title_short, job_country), ln(salary_year_avg)
        FROM {EXTERNAL} WHERE salary_year_avg >= 1000"""
    train_labels, test_rows = defaultdict(list), []
    for posting_id, group, label in run_sql(sql, sample_dir)[1]:
        if posting_id % 5:
            train_labels[group].append(label)
            train_labels["any"].append(label)
        else:
            test_rows.append((math.log(estimates[posting_id]), group, label))
    means = {group: mean(labels) for group, labels in train_labels.items()}
    model_error = mean(abs(prediction - label) for prediction, _, label in test_rows)
    baseline_error = mean(
        abs(means.get(group, means["any"]) - label) for _, group, label in test_rows
    )
    assert result.model_error == pytest.approx(model_error)
    assert result.baseline_error == pytest.approx(baseline_error)
    assert model_error <= 0.9 * baseline_error


def test_held_out_salaries_do_not_leak_into_training(spark, small_dir):
    postings_df = inputs.external(spark, small_dir)
    salary = F.col("salary_year_avg")
    inflated_salary = F.when(F.col("posting_id") % 5 == 0, salary * 100).otherwise(
        salary
    )
    before_df, after_df = (
        pay.estimate_salaries(df).estimates.select("posting_id", "estimated_salary")
        for df in (
            postings_df,
            postings_df.withColumn("salary_year_avg", inflated_salary),
        )
    )
    assert_rows_equal(after_df, before_df.collect())


def test_rare_value_of_high_cardinality_feature_affects_estimate(spark):
    rows = [
        {"company_name": f"usual {n // 4}", "salary_year_avg": 50_000.0}
        for n in range(6000)
    ]
    rows += [
        {"company_name": "rare", "salary_year_avg": 500_000.0},
        {"company_name": "rare"},
    ]
    rows += [{"company_name": "unseen"}]
    estimates_df = pay.estimate_salaries(external(spark, rows)).estimates
    rare, unseen = sorted(estimates_df.filter("split = 'unlabelled'").collect())
    assert rare["estimated_salary"] > 1.2 * unseen["estimated_salary"]


def test_single_training_salary_gives_constant_estimate(spark):
    postings_df = external(
        spark, [{"salary_year_avg": 50_000.0}, {"job_country": None}]
    )
    estimates_df = pay.estimate_salaries(postings_df).estimates.select(
        "estimated_salary"
    )
    assert_rows_equal(estimates_df, [(50_000.0,), (50_000.0,)])


def solve_expected_pay_effects(data_dir: str) -> list[tuple]:
    sql = f"""SELECT job_title_short, list_distinct(job_skills), ln(salary_year_avg)
        FROM {COUNTRY_POSTINGS} WHERE job_title_short IS NOT NULL AND salary_year_avg >= 1000"""
    rows = run_sql(sql, data_dir)[1]
    skill_counts = Counter(skill for _, skills, _ in rows for skill in skills)
    vocabulary = [skill for skill, count in skill_counts.items() if count >= 20]
    if not vocabulary:
        return []
    known_roles = {role for role, _, _ in rows}
    design = np.array(
        [
            [
                *(skill in skills for skill in vocabulary),
                *(known == role for known in known_roles),
                1,
            ]
            for role, skills, _ in rows
        ]
    )
    penalty = np.diag([1] * (design.shape[1] - 1) + [0])
    solution = np.linalg.solve(
        design.T @ design + penalty, design.T @ [row[2] for row in rows]
    )
    return [
        (skill, skill_counts[skill], math.exp(effect))
        for skill, effect in zip(vocabulary, solution)
    ]


def test_pay_effects_match_closed_form_ridge_solution(spark, data_dir):
    assert_rows_equal(
        predictions.skill_pay_effects(spark, data_dir),
        solve_expected_pay_effects(data_dir),
    )


def test_solver_handles_terms_partitioned_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(linear, "_TERMS_PER_TASK", 4)
    factor = np.random.default_rng(3).normal(size=(9, 5))
    target = np.arange(5.0)
    matrix = factor.T @ factor
    rows = zip(range(5), np.diag(matrix), target)
    equations_df = create_df(spark, rows, "key int, diagonal double, target double")
    terms = [(a, b, matrix[a, b]) for a in range(5) for b in range(a)]
    terms = create_df(spark, terms, "a int, b int, value double")
    solution_df = linear.solve(equations_df, terms, 1e-11).select("key", "solution")
    assert_rows_equal(solution_df, enumerate(np.linalg.solve(matrix, target)))
    with pytest.raises(ArithmeticError, match="converge"):
        linear.solve(equations_df, terms, 1e-11, most_passes=1)


def test_ridge_fits_many_features_without_materialising_pairs(
    spark, monkeypatch, plans
):
    monkeypatch.setattr(incidence, "_MEMBERS_PER_PART", 5)
    feature_lists = [
        ["a", "b"],
        ["b", "c", "ignored"],
        [],
        ["c", None, "a"],
        ["d"],
        ["ignored"],
        ["b"],
    ]
    labels = np.arange(len(feature_lists)) ** 2.0
    train_df = create_df(
        spark, zip(feature_lists, labels), "features array<string>, label double"
    ).coalesce(2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        model_df = ridge.fit_coefficients(
            train_df, F.col("feature") != "ignored", 2.0, 1e-11
        )
    design = np.array(
        [[*(name in features for name in "abcd"), 1] for features in feature_lists]
    )
    solution = np.linalg.solve(
        design.T @ design + np.diag([2, 2, 2, 2, 0]), design.T @ labels
    )
    assert_rows_equal(
        model_df.select("feature", "coefficient"), zip([*"abcd", ""], solution)
    )
    assert not any("skill_a" in plan for plan in plans)


@pytest.mark.parametrize("common", [0, 2, 9])
def test_prediction_sums_common_and_rare_feature_coefficients(
    spark, monkeypatch, common
):
    monkeypatch.setattr(ridge, "_COMMON_FEATURES", common)
    model = [("", 9, 10.0), ("usual", 5, 0.5), ("rare", 1, -0.25), ("unique", 1, 2.0)]
    model = create_df(spark, model, "feature string, postings long, coefficient double")
    feature_lists = [
        [],
        ["usual"],
        ["rare", "usual", "unique"],
        ["unseen", None],
        ["unseen", "rare"],
    ]
    df = create_df(spark, enumerate(feature_lists), "id int, features array<string>")
    assert_rows_equal(
        ridge.predict(df, model, ["id"]), enumerate([10.0, 10.5, 12.25, 10.0, 9.75])
    )
    assert_rows_equal(
        ridge.predict(df, model.limit(0), ["id"]),
        enumerate([None] * len(feature_lists)),
    )


def test_every_title_gets_a_role_seen_in_training(spark, data_dir):
    classified_df = predictions.classify_roles(spark, data_dir)
    titles_sql = f"""
        SELECT 'external' AS origin, job_title, count(*) AS postings
        FROM external_postings WHERE job_title IS NOT NULL GROUP BY job_title
        UNION ALL SELECT 'scraped', job_title, count(*) FROM {CLEANED} GROUP BY job_title"""
    assert_matches_sql(classified_df.drop("predicted_role"), titles_sql, data_dir)

    train_roles_sql = """SELECT DISTINCT job_title_short FROM external_postings
        WHERE posting_id % 5 <> 0 AND job_title || job_title_short IS NOT NULL"""
    train_roles = {role for (role,) in run_sql(train_roles_sql, data_dir)[1]}
    role_by_tokens = {}
    for _, title, _, role in classified_df.collect():
        assert role in train_roles
        assert role_by_tokens.setdefault(tuple(title.lower().split()), role) == role


@pytest.mark.parametrize("folder", ["small_dir", "sample_dir"])
def test_role_classifier_accuracy_on_held_out_titles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = roles.classify_roles(
        inputs.external(spark, data_dir), inputs.cleaned(spark, data_dir)
    )
    predicted = {
        row["job_title"]: row["predicted_role"] for row in result.titles.collect()
    }
    held_out_sql = """SELECT job_title, job_title_short FROM external_postings
        WHERE posting_id % 5 = 0 AND job_title || job_title_short IS NOT NULL"""
    accuracy = mean(
        predicted[title] == role for title, role in run_sql(held_out_sql, data_dir)[1]
    )
    assert result.accuracy == pytest.approx(accuracy)
    assert accuracy >= 0.85


def test_scraped_postings_are_grouped_by_predicted_role(spark, data_dir):
    role_by_title = {
        row[1]: row[3] for row in predictions.classify_roles(spark, data_dir).collect()
    }
    titles = run_sql(f"SELECT job_title FROM {CLEANED}", data_dir)[1]
    mentions = run_sql(f"SELECT job_title, skill FROM ({EXPLODE_SKILLS})", data_dir)[1]
    totals = Counter(role_by_title[title] for (title,) in titles)
    counts = Counter((role_by_title[title], skill) for title, skill in mentions)
    assert_rows_equal(
        predictions.scraped_skill_share_by_role(spark, data_dir).drop("skill_pct"),
        [(role, skill, count, totals[role]) for (role, skill), count in counts.items()],
    )


def test_held_out_roles_do_not_leak_into_training(spark):
    postings_df = external(
        spark, [{"posting_id": 5, "job_title": "Cook", "job_title_short": "Chef"}]
    )
    result = roles.classify_roles(
        postings_df, create_df(spark, [("Cook",)], "job_title string")
    )
    assert_rows_equal(
        result.titles, [("external", "Cook", 1, None), ("scraped", "Cook", 1, None)]
    )


def test_clusters_are_compact_and_converged(spark, data_dir):
    sql = f"SELECT posting_id, list_distinct(job_skills) FROM {EXTERNAL}"
    skills_by_id = dict(run_sql(sql, data_dir)[1])
    skill_counts = Counter(
        skill for skills in skills_by_id.values() for skill in skills
    )
    vocabulary = sorted(skill_counts, key=lambda skill: (-skill_counts[skill], skill))[
        :50
    ]
    vectors = {
        key: [skill in skills for skill in vocabulary]
        for key, skills in skills_by_id.items()
    }

    clustered_df = predictions.skill_profile_clusters(spark, data_dir)
    expected = [(key, sum(vector)) for key, vector in vectors.items() if any(vector)]
    assert_rows_equal(clustered_df.drop("cluster_no"), expected)
    if not expected:
        return
    rows = clustered_df.collect()
    points = np.array([vectors[row["posting_id"]] for row in rows], float)
    labels = np.array([row["cluster_no"] - 1 for row in rows])
    assert set(labels) == set(range(8))
    assert len({*zip(map(tuple, points), labels)}) == len({*map(tuple, points)})
    distances = np.array(
        [((points - points[labels == k].mean(0)) ** 2).sum(1) for k in range(8)]
    )
    assigned_distances = distances[labels, np.arange(len(rows))]
    assert (assigned_distances <= distances.min(0)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.82 * ((points - points.mean(0)) ** 2).sum()


@pytest.mark.parametrize(
    "lists, clusters",
    [
        (["a", "b", "c", "ab", "ac", "bc", "abc", "d"], 8),
        (["abcdefghij", "abcdefghij", "k"], 2),
    ],
)
def test_clustering_uses_as_many_clusters_as_possible(spark, lists, clusters):
    postings_df = external(spark, [{"job_skills": list(skills)} for skills in lists])
    result = profiles.skill_profile_clusters(postings_df)
    sizes = Counter(row["cluster_no"] for row in result.assignments.collect())
    assert len(sizes) == clusters
    assert {
        cluster.cluster_no: cluster.postings for cluster in result.clusters
    } == sizes
    assert {"".join(sorted(c.leading_skills)) for c in result.clusters} == {
        s[:5] for s in lists
    }


def test_clustering_raises_when_not_converged(spark):
    postings_df = external(
        spark, [{"job_skills": list(skills)} for skills in ("ab", "bc", "cd")]
    )
    with pytest.raises(ArithmeticError, match="settle"):
        profiles.skill_profile_clusters(postings_df, most_passes=1)
