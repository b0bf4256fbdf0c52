"""Test language identification against brute-force segmentation and on held-out documents."""

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from hirelens.llm import language_id, queries
from tests.llm.corpus import SYLLABLES, documents, edge_case_documents, random_text
from tests.support import assert_rows_equal, read_parquet_rows

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b" a",
    b"ab",
    b"ba",
    b"aba",
    b" abb",
    b"bbbb",
]


def enumerate_segmentations(text: bytes) -> list[list[int]]:
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if text.startswith(piece)
    ]
    suffixes = [(piece_id, text[len(piece) :]) for piece_id, piece in prefixes]
    segmentations = [
        [piece_id, *tail]
        for piece_id, suffix in suffixes
        for tail in enumerate_segmentations(suffix)
    ]
    return segmentations or [[]]


@pytest.mark.parametrize("cells", [1 << 21, 40])
def test_lattice_sums_over_all_segmentations(monkeypatch, cells):
    monkeypatch.setattr(language_id, "_CELLS_AT_ONCE", cells)
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    matcher = language_id.PieceMatcher(PIECES, np.log(probabilities))
    words = [b"a", b"ababab", b"abbbbbba", "é".encode(), b"bab"]
    counts = np.arange(1, 6)

    likelihoods = []
    piece_counts = np.zeros(len(PIECES))
    for word, count in zip(words, counts):
        segmentations = enumerate_segmentations(b" " + word)
        likelihoods.append(
            sum(probabilities[piece_ids].prod(axis=0) for piece_ids in segmentations)
        )
        for piece_ids in segmentations:
            np.add.at(
                piece_counts,
                piece_ids,
                count * probabilities[piece_ids, 1].prod() / likelihoods[-1][1],
            )

    texts = pa.array([b"\n".join(words).upper(), b"", b"a a"])
    expected = [np.log(likelihoods).sum(axis=0), [0, 0], 2 * np.log(likelihoods[0])]
    np.testing.assert_allclose(matcher.log_likelihoods(texts), expected)
    np.testing.assert_allclose(
        matcher.expected_uses(pa.array(words), counts, 1), piece_counts
    )


def test_held_out_accuracy(spark, sample_dir, plans):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(sample_dir, "documents")
    }
    predictions = queries.document_languages(spark, sample_dir).collect()
    is_correct = [
        row["lang_pred"] == true_langs[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(true_langs)
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.95


def test_handles_short_and_edge_case_texts(spark):
    rng = random.Random(7)
    labelled_rows = [
        (0, random_text(rng, 200, lang), lang) for lang in [*SYLLABLES] * 3
    ]
    invalid_rows = [(1, "no label", None), (2, None, "xx"), (3, "", "en")]
    pieces = language_id.read_pieces(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECES_FILE)
    )
    models = language_id.fit_language_id_models(
        documents(spark, labelled_rows + invalid_rows), pieces
    )
    assert models.languages == sorted(SYLLABLES)
    np.testing.assert_allclose(np.exp(models.log_probabilities).sum(axis=0), 1)

    # The language label is deliberately wrong: prediction must ignore it.
    short_rows = [
        (doc_id, random_text(rng, 8, lang), "fr")
        for doc_id, lang in enumerate(SYLLABLES)
    ]
    rows = [*short_rows, *edge_case_documents(100)]
    predictions = language_id.identify_languages(
        documents(spark, rows), models
    ).collect()
    assert [row["lang_pred"] for row in predictions[: len(short_rows)]] == list(
        SYLLABLES
    )
    for (_, text, *_), (_, language, score) in zip(rows, predictions, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (language in SYLLABLES and 1 / 3 <= score <= 1)
            if has_letter
            else language == "und"
        )
        assert math.isfinite(score)


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [(1, "some words")])
    models = language_id.fit_language_id_models(docs_df, PIECES)
    assert_rows_equal(
        language_id.identify_languages(docs_df, models), [(1, "und", 0.0)]
    )
