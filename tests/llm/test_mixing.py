"""Test raking (iterative proportional fitting) to target shares and the resulting sample."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from hirelens.llm.mixing import (
    MixtureConfig,
    TargetShares,
    mix_sources,
    rake_probabilities,
    build_sampling_plan,
)
from tests.llm.corpus import documents, edge_case_documents
from tests.support import assert_rows_equal, create_df

CELL_SCHEMA = "topic string, lang string, source string, tokens long"
MIXTURE = MixtureConfig(
    source=TargetShares({"big": 2}),
    lang=TargetShares({"en": 3, "de": 2}, default=0),
    topic=TargetShares({"legal": 1, "general": 4}),
    fraction=0.2,
)


@pytest.mark.parametrize("few", [0, 100])
def test_raking_matches_reference_proportional_fitting(
    spark, without_python, monkeypatch, few
):
    monkeypatch.setattr("hirelens.llm.mixing.SMALL_GROUP_ROWS", few)
    tokens = np.random.default_rng(8).integers(100, 300, (2, 2, 3))
    axis_labels = ("legal", "general"), ("en", "de"), ("big", "small", None)
    target_shares = (
        np.reshape([0.2, 0.8], (2, 1, 1)),
        np.reshape([0.6, 0.4], (2, 1)),
        [0.5, 0.25, 0.25],
    )
    fitted = tokens * 1.0
    for _ in range(200):
        for share, other_axes in zip(target_shares, [(1, 2), (0, 2), (0, 1)]):
            fitted *= np.multiply(share, tokens.sum() * 0.2) / fitted.sum(
                other_axes, keepdims=True
            )

    indices = list(np.ndindex(tokens.shape))
    cells = [
        (*(labels[i] for labels, i in zip(axis_labels, index)), tokens[index])
        for index in indices
    ]
    expected = [
        (*cell, fitted[index] / tokens[index]) for cell, index in zip(cells, indices)
    ]
    raked_df = rake_probabilities(
        create_df(spark, cells, CELL_SCHEMA), replace(MIXTURE, tolerance=1e-6)
    )
    assert_rows_equal(raked_df, expected, probability=1e-6)


def test_fully_samples_scarce_source_and_excludes_zero_weight_language(spark):
    sizes = [("en", "big", 1000), ("en", "scarce", 10), ("xx", "big", 490)]
    cells = [("general", *size) for size in sizes]
    probabilities = {
        row[:-1]: row[-1]
        for row in rake_probabilities(
            create_df(spark, cells, CELL_SCHEMA), MIXTURE
        ).collect()
    }
    assert [probabilities[cell] for cell in cells] == pytest.approx([0.2, 1, 0])
    with pytest.raises(ArithmeticError, match="settle"):
        rake_probabilities(
            create_df(spark, cells, CELL_SCHEMA), replace(MIXTURE, most_sweeps=1)
        )


def test_sample_matches_all_target_marginals(spark, without_python):
    rng, rows = random.Random(8), []
    for doc_id in range(20_000):
        source = rng.choice(["big", "big", "big", "small", None])
        lang = rng.choice(["en", "de", "de" if source == "big" else "en"])
        text = "word " * rng.randrange(1, 30) + rng.choice(
            ["", "", "All Rights reserved."]
        )
        rows.append((doc_id, text, lang, source))
    sampling_plan = build_sampling_plan(documents(spark, rows), MIXTURE).collect()
    token_budget = sum(row["n_tokens"] for row in sampling_plan) * MIXTURE.fraction
    actual_shares = Counter()
    for row in sampling_plan:
        actual_shares.update(
            dict.fromkeys(row[1:4], row["n_tokens"] * row["selected"] / token_budget)
        )
    expected_shares = {"big": 0.5, "small": 0.25, None: 0.25, "en": 0.6, "de": 0.4}
    expected_shares |= {"legal": 0.2, "general": 0.8}
    assert dict(actual_shares) == pytest.approx(expected_shares, abs=0.03)


def test_preserves_edge_case_rows_unless_they_have_no_tokens(spark):
    proportional_shares = TargetShares(exponent=1)
    rows = edge_case_documents(0)
    docs_df = documents(spark, rows)
    mixed_df = mix_sources(
        docs_df,
        MixtureConfig(
            proportional_shares, proportional_shares, proportional_shares, fraction=1
        ),
    )
    assert mixed_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        mixed_df.select("doc_id", "text"),
        [row for row in rows if (row[1] or "").strip()],
    )
