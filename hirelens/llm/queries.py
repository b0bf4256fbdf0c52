"""Queries that run each corpus operator on a data directory's full tables with default settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import (
    decontamination,
    language_id,
    language_model,
    line_dedup,
    mixing,
    neighbours,
    simhash,
    toxicity,
    url_filter,
)
from hirelens.llm.documents import in_fold
from hirelens.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from hirelens.llm.token_counts import count_tokens
from hirelens.llm.url_filter import ALLOW, BLOCK
from hirelens.primitives.small_tables import create_literal_table

# Crawl rules as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the crawl rules allow or block each page's URL."""
    rules = create_literal_table(spark, url_filter.RULE_SCHEMA, URL_RULES)
    return url_filter.apply_url_rules(PAGES.load(spark, data_dir), rules)


def nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = EMBEDDINGS.load(spark, data_dir)
    graph = neighbours.build_graph(embeddings, neighbours.GraphSettings(most_results=k))
    results = neighbours.search(graph, embeddings.filter(F.col("vec_id") % 20 == 0), k)
    return results.orderBy("query_id", "rank")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are near duplicates of an earlier corpus line."""
    return line_dedup.compute_line_removals(_load_documents(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether, and where, each document contains a passage from a benchmark item."""
    benchmark = BENCHMARK.load(spark, data_dir)
    return decontamination.detect_contamination(
        _load_documents(spark, data_dir), benchmark
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(_load_documents(spark, data_dir))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the context ``limit``."""
    path = _resolve_tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    counts = count_tokens(_load_documents(spark, data_dir), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _load_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    pieces = language_id.read_pieces(
        _resolve_tokenizer_path(tokenizer_dir, PIECES_FILE)
    )
    models = language_id.fit_language_id_models(docs.filter(~held_out), pieces)
    predictions = language_id.identify_languages(docs, models)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and whether it is in the balanced mixture."""
    return mixing.build_sampling_plan(_load_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = _load_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    classifier = toxicity.fit_classifier(
        docs, LABELS.load(spark, data_dir).filter(~held_out)
    )
    scores = toxicity.score_toxicity(docs, classifier)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability, holding out a fifth of them from training."""
    docs = _load_documents(spark, data_dir)
    held_out = in_fold(1, 5)
    model = language_model.fit_language_model(docs.filter(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOCUMENTS.load(spark, data_dir, spread=True)


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
