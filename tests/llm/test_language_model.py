"""Test the log-bilinear language model's token counts, gradient, normalization and training."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from hirelens.llm import queries
from hirelens.llm.language_model import (
    NceTrainer,
    Network,
    TrainingConfig,
    fit_language_model,
    score_texts,
)
from tests.llm.corpus import documents, edge_case_documents, random_text
from tests.support import assert_rows_equal, read_parquet_rows

SMALL_TRAINING_CONFIG = TrainingConfig(
    word_units=5, ending_units=4, dimensions=6, listed_words=20
)


def expected_counts(
    rows: list[tuple], train_texts: list[str | None]
) -> tuple[list[tuple], int]:
    def tokenize(text: str | None) -> list:
        return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    return expected, counts.total()


@pytest.mark.parametrize("learned_rows", [slice(None, None, 2), slice(0)])
def test_edge_case_counts_match_brute_force(spark, plans, learned_rows):
    rng = random.Random(10)
    rows = [
        *((doc_id, random_text(rng, 40).title()) for doc_id in range(20)),
        *edge_case_documents(100),
    ]
    model = fit_language_model(
        documents(spark, rows[learned_rows]), SMALL_TRAINING_CONFIG
    )
    expected, num_tokens = expected_counts(
        rows, [text for _, text in rows[learned_rows]]
    )
    scores_df = score_texts(documents(spark, rows), model)
    assert model.tokens == num_tokens
    assert_rows_equal(scores_df.drop("score"), expected, base_score=1e-9)
    assert all(-math.inf < row["score"] < 0 for row in scores_df.collect())


def test_text_probabilities_sum_to_one(spark):
    # "b", "c" and the single unknown word share one suffix unit. The training texts are short, so
    # texts longer than those enumerated here have negligible probability.
    config = TrainingConfig(word_units=1, ending_units=1, dimensions=4)
    train_df = documents(spark, enumerate(["a b", "a", "c a", *[""] * 300]))
    model = fit_language_model(train_df, config)
    texts = frontier = [""]
    for _ in range(5):
        frontier = [
            f"{text} {word}" for text in frontier for word in ("a", "b", "c", "unknown")
        ]
        texts = texts + frontier
    scores = score_texts(documents(spark, enumerate(texts)), model).collect()
    assert 0.9999 < sum(10 ** row["score"] for row in scores) <= 1 + 1e-9


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    num_units = 5
    dimensions = 3
    parameters = rng.normal(size=(2 * num_units + 2 * dimensions, dimensions))
    examples = rng.integers(num_units, size=(3, 2, 4))
    noise = rng.integers(num_units, size=(2, 3))

    def loss(weights: np.ndarray) -> float:
        network, (prev2, prev1, target) = Network(weights), examples
        prev2_vectors, prev1_vectors = network.contributions()
        logits = (
            prev2_vectors[prev2] + prev1_vectors[prev1]
        ) @ network.targets.T - math.log(noise.shape[1])
        data_logits = np.take_along_axis(logits, target[..., None], 2)
        noise_logits = np.take_along_axis(logits, noise[:, None, :], 2)
        return np.logaddexp(0, -data_logits).sum() + np.logaddexp(0, noise_logits).sum()

    perturbations = 1e-6 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    numerical_gradient = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6
        for delta in perturbations
    ]
    trainer = NceTrainer(Network(parameters), np.ones(num_units), 3, 0.1, rng)
    np.testing.assert_allclose(
        trainer.gradient(examples, noise).ravel(), numerical_gradient, atol=1e-6
    )


def test_learns_word_order(spark):
    texts = ["one two three four five " * (20 + i) for i in range(60)]
    model = fit_language_model(
        documents(spark, enumerate(texts)), SMALL_TRAINING_CONFIG
    )
    eval_rows = [
        (0, "one two three four five " * 9),
        (1, "five four three two one " * 9),
    ]
    forward, backward = sorted(
        score_texts(documents(spark, eval_rows), model).collect()
    )
    assert forward["base_score"] == pytest.approx(backward["base_score"])
    assert backward["score"] < forward["base_score"] < forward["score"] - 15


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    ]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    expected, num_tokens = expected_counts(
        rows, [text for doc_id, text in rows if doc_id not in held_out_ids]
    )
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert_rows_equal(
        scores_df.drop("score"),
        [
            (doc_id, doc_id in held_out_ids, *counts, num_tokens, base_score)
            for doc_id, *counts, base_score in expected
        ],
    )
    baseline_total, model_total = (
        scores_df.filter("held_out").groupBy().sum("base_score", "score").first()
    )
    assert model_total > 0.97 * baseline_total
