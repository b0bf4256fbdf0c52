"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage consumes the previous stage's output and returns the same columns. Results are
materialised as Parquet in the shared scratch directory, so executor loss does not recompute earlier
stages. See each stage's operator in ``hirelens.llm`` for null, empty and duplicate row handling.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from hirelens.llm import decontamination, line_dedup, mixing, simhash, toxicity
from hirelens.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from hirelens.session import build_session
from hirelens.storage.scratch import release, materialise_as_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_classifier(docs, LABELS.load(spark, sf_dir))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines. Documents are kept even if they become empty."""
    return line_dedup.remove_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster. Empty documents form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the default source, language and topic proportions."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the result."""
    docs = DOCUMENTS.load(spark, sf_dir, spread=True)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialise_as_parquet(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn a folder's documents into a training mixture."
    )
    parser.add_argument(
        "data", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the mixture, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
