"""Test the five pipeline stages end to end on a synthetic corpus with a test case for each."""

import inspect
import random

import pytest

import corpus_pipeline
from hirelens.llm import queries
from hirelens.llm.tables import DOCUMENTS
from hirelens.primitives.overlap import run_concurrently
from tests.llm.corpus import (
    edge_case_documents,
    random_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.llm.test_toxicity import random_toxic_text
from tests.support import assert_rows_equal
from tests.test_resilience import losing_executors


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    rng = random.Random(11)
    shared_line = random_text(rng, 60)
    benchmark_item = random_text(rng, 40)
    texts = {
        doc_id: f"{random_text(rng, 60)}\n{random_text(rng, 60)}"
        for doc_id in range(100)
    }
    texts |= {doc_id: random_toxic_text(rng) for doc_id in range(100, 130)}
    texts |= {doc_id: f"{random_text(rng, 50)}\n{shared_line}" for doc_id in (200, 201)}
    # An exact duplicate, and one that line deduplication misses because its line breaks differ.
    texts |= {300: texts[0], 301: texts[1].replace("\n", " ")}
    texts[400] = f"{random_text(rng, 90)} {benchmark_item} {random_text(rng, 90)}"
    rows = [
        (
            doc_id,
            text,
            "en",
            rng.choice(["big", "big", "small"]),
            text and len(text) or 0,
        )
        for doc_id, text in [*texts.items(), *edge_case_documents(-100)]
    ]
    labels = [(doc_id, 1, int(doc_id >= 100)) for doc_id in range(20, 125)]
    corpus_dir = tmp_path_factory.mktemp("planted")
    return write_corpus(
        corpus_dir, documents=rows, labels=labels, benchmark=[(1, benchmark_item)]
    )


@pytest.fixture(scope="module")
def stages(spark, planted_dir, tmp_path_factory) -> list[list]:
    """Return the input rows, followed by the output rows of each stage."""
    docs_df = add_conflicting_columns(DOCUMENTS.load(spark, planted_dir))
    output_dir = tmp_path_factory.mktemp("stages")
    expected_dtypes = docs_df.dtypes
    results = [docs_df.collect()]
    for name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, docs_df, planted_dir).write.parquet(str(output_dir / name))
        docs_df = spark.read.parquet(str(output_dir / name))
        assert docs_df.dtypes == expected_dtypes
        results.append(docs_df.collect())
    return results


def test_each_stage_removes_only_its_target_content(stages):
    texts_by_stage = [
        {row[0]: row[1] for row in rows if (row[0] or 0) > 0} for rows in stages
    ]
    raw, non_toxic, line_deduped, doc_deduped, decontaminated, mixed = texts_by_stage
    assert raw.keys() - non_toxic.keys() == set(range(100, 130))
    assert dict(line_deduped.items() - non_toxic.items()) == {
        201: raw[201].split("\n")[0],
        300: "",
    }
    assert non_toxic.keys() - doc_deduped.keys() == {300, 301}
    assert doc_deduped.keys() - decontaminated.keys() == {400}
    assert mixed.items() < decontaminated.items() and 30 < len(mixed) < 70
    assert all(row["n_chars"] == len(row["text"]) for row in stages[-1])


def test_output_is_unchanged_by_repeated_executor_loss(spark, planted_dir, stages):
    with losing_executors(spark):
        assert_rows_equal(
            corpus_pipeline.run(spark, planted_dir), [row[:5] for row in stages[-1]]
        )


def test_empty_tables_return_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    public_queries = [
        query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__ and not name.startswith("_")
    ]
    public_queries.append(corpus_pipeline.run)
    tasks = [
        lambda query=query: query(spark, data_dir).collect() for query in public_queries
    ]
    assert run_concurrently(spark, *tasks) == [[]] * 11
