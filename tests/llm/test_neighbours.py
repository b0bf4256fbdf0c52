"""Test graph-based approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from hirelens.llm import queries
from hirelens.llm.neighbours import GraphSettings, build_graph, search
from hirelens.llm.tables import EMBEDDINGS
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows_equal, create_df, read_parquet_rows


def recall_at_k(results: list, vectors: np.ndarray, query_ids: range, k: int) -> float:
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    true_pairs = {
        (query_id, vec_id)
        for query_id, row in zip(query_ids, scores)
        for vec_id in np.argsort(-row)[:k]
    }
    assert len(results) == len(true_pairs)
    for query_id, _, vec_id, score in results:
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], rel=1e-12)
    return len(
        true_pairs.intersection((row["query_id"], row["vec_id"]) for row in results)
    ) / len(true_pairs)


def test_nn_descent_and_bounded_search_achieve_high_recall(spark, plans):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 10)) * rng.uniform(0.8, 1.2, (3000, 1))
    vectors[:1000] = vectors[0] + rng.normal(0, 0.01, (1000, 10))
    embeddings_df = create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS.schema)
    graph = build_graph(
        embeddings_df, GraphSettings(degree=12, shard_size=1500, block_size=400)
    )

    shard_nodes = graph.nodes.filter("shard % 2 = 0").orderBy("node").collect()
    shard_vectors = vectors[[row["ids"][0] for row in shard_nodes]]
    true_neighbours = np.argsort(
        -shard_vectors @ shard_vectors.T + np.diag([np.inf] * len(shard_nodes))
    )[:, :12]
    is_linked = [
        np.isin(top_k, np.array(row["links"]) % 2**24)
        for top_k, row in zip(true_neighbours, shard_nodes)
    ]
    assert np.mean(is_linked) > 0.8

    results_df = search(
        graph, embeddings_df.filter("vec_id % 20 = 0"), 10, patience=200, block_size=60
    )
    assert recall_at_k(results_df.collect(), vectors, range(0, 3000, 20), 10) >= 0.95


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *[(0, [1.0, 0.0])] * 2,
        *((vec_id, [2.0, 0.0]) for vec_id in range(10, 400)),
        (5, [2.0, 7.0]),
        (6, [-1e30, 0.0]),
        (7, [1.0, 1.0, 1.0]),
        (8, [-1.0, 0.0, 0.0]),
        (9, [4.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 500),
    ]
    embeddings_df = add_conflicting_columns(create_df(spark, rows, EMBEDDINGS.schema))
    graph = build_graph(embeddings_df, GraphSettings(most_results=3))
    expected = {
        0: [(5, 2.0), (10, 2.0), (11, 2.0)],
        6: [(0, -1e30), (5, -2e30), (10, -2e30)],
        7: [(8, -1.0)],
        10: [(5, 4.0), (11, 4.0), (12, 4.0)],
    }
    assert_rows_equal(
        search(
            graph,
            embeddings_df.filter("vec_id IN (0, 6, 7, 9, 10) OR vec_id >= 500"),
            3,
        ),
        [
            (query_id, rank, *hit)
            for query_id in expected
            for rank, hit in enumerate(expected[query_id], 1)
        ],
    )
    with pytest.raises(ValueError, match="neighbours"):
        search(graph, embeddings_df, 4)


def test_recall_on_generated_embeddings(spark, small_dir):
    rows = sorted(
        read_parquet_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    results = queries.nearest_neighbours(spark, small_dir).collect()
    assert results == sorted(results, key=lambda row: (row["query_id"], -row["score"]))
    assert recall_at_k(results, vectors, range(0, len(rows), 20), 20) >= 0.9
