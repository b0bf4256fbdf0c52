"""Test the compression-based toxicity classifier. The toxic words are made up for the tests."""

import random

import numpy as np
import pytest

from hirelens.llm import queries, toxicity
from tests.llm.corpus import documents, edge_case_documents, random_text, write_corpus
from tests.support import assert_rows_equal, create_df, read_parquet_rows

TOXIC_WORDS = "blorg snazzle grubnik vexwit".split()
LABEL_SCHEMA = "doc_id long, toxic int"


def random_toxic_text(rng: random.Random) -> str:
    return " ".join(
        f"{random_text(rng, 30)} {word}!" for word in rng.choices(TOXIC_WORDS, k=4)
    )


@pytest.fixture(scope="module")
def classifier(spark) -> toxicity.Classifier:
    rng = random.Random(9)
    duplicated_text = random_toxic_text(rng)
    texts = [random_text(rng, 120) for _ in range(150)] + [
        random_toxic_text(rng) for _ in range(40)
    ]
    texts += [f"{duplicated_text} {i}" for i in range(30)]
    labels = [(doc_id, int(doc_id >= 150)) for doc_id in range(len(texts))]
    labels += [(None, 1), (0, None), (160, 0), (900, 0), (901, 1), (777, 1)]
    docs = documents(spark, [*enumerate(texts), *edge_case_documents(900)])
    return toxicity.fit_classifier(docs, create_df(spark, labels, LABEL_SCHEMA))


def test_drops_only_toxic_documents(spark, classifier):
    rng = random.Random(90)
    clean = [
        *((doc_id, random_text(rng, 300)) for doc_id in range(40)),
        *edge_case_documents(100),
    ]
    clean.append((200, random_text(rng, 30_000)))
    toxic = [
        (300, random_toxic_text(rng).upper()),
        (301, f"{random_text(rng, 30_000)} {random_toxic_text(rng)}"),
    ]
    docs = documents(spark, clean + toxic)

    filtered_df = toxicity.drop_toxic(docs, classifier)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean)
    for doc_id, score, predicted in toxicity.score_toxicity(docs, classifier).collect():
        assert 0 <= score <= 1
        assert predicted == (score >= 0.5) == (doc_id in (300, 301))


@pytest.mark.parametrize(
    "labels", [[], [(0, 1)], [(0, 0), (1, 0)], [(0, 0), (1, 1), (2, 0)]]
)
def test_drops_nothing_with_insufficient_training_data(spark, labels):
    docs = documents(spark, enumerate(["?", "", "some words"]))
    classifier = toxicity.fit_classifier(docs, create_df(spark, labels, LABEL_SCHEMA))
    assert toxicity.drop_toxic(docs, classifier).count() == 3


def test_held_out_f1_meets_threshold_without_label_leakage(
    spark, sample_dir, tmp_path, plans
):
    labels = read_parquet_rows(sample_dir, "labels")
    scores = queries.toxicity_scores(spark, sample_dir).collect()
    predicted = {row["doc_id"]: row["predicted"] for row in scores if row["held_out"]}
    held_out = [row for row in labels if row["doc_id"] in predicted]
    y_pred, y_true = np.transpose(
        [(predicted[row["doc_id"]], row["toxic"]) for row in held_out]
    )
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) > 0.7

    for row in labels:
        row["toxic"] ^= row["doc_id"] in predicted
    docs = read_parquet_rows(sample_dir, "documents")
    flipped_dir = write_corpus(tmp_path, documents=docs, labels=labels)
    assert_rows_equal(queries.toxicity_scores(spark, flipped_dir), scores)
