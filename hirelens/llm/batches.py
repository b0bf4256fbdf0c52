"""Vectorised text processing: size-bounded chunks, tokenisation and per-worker model caching."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Maximum bytes of text processed at once. A text that exceeds the limit gets its own chunk.
MAX_CHUNK_BYTES = 2 << 20

Model = TypeVar("Model")


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, in their original order.

    For each token, ``which`` holds its index in the ``distinct`` vocabulary and ``owner`` holds
    the index of its source text.
    """

    distinct: pa.Array
    which: np.ndarray
    owner: np.ndarray


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Model], *args
) -> Callable[[], Model]:
    """Return a getter that lazily builds and caches ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so their size must be bounded.
    """
    broadcast = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(partial(factory, *args))}
    )

    def get_model() -> Model:
        cache = broadcast.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache["recipe"])()
        return cache["model"]

    return get_model


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes for use in tasks, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = MAX_CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of the ``text`` column as an Arrow UDF, giving one value per row."""

    @F.arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_chunks(texts, max_bytes)]
        )

    return apply_in_chunks(text_bytes())


def iter_chunks(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts``, each within ``max_bytes`` or one oversized text."""
    offsets = np.cumsum(
        np.append(0, pc.binary_length(texts).to_numpy()), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts[start:stop].cast(pa.binary())
        start = stop
    # Python workers stay alive between tasks, so release unused Arrow memory.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenise texts on ASCII whitespace, lowercasing ASCII letters only."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    tokens = token_lists.flatten().view(pa.binary())
    is_non_empty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_non_empty)
    return TokenizedBatch(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
    )


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the length of each value."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def count_words(docs: DataFrame, group: Column) -> DataFrame:
    """Return the ``count`` of each ``word`` per integer ``group`` of documents.

    Texts are tokenised with :func:`split_words`; the row for the empty word holds the document
    count. Counts are pre-aggregated per chunk before the shuffle, so frequent words do not become
    hot keys.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_id in batch["group"].unique():
                for chunk in iter_chunks(
                    batch["text"].filter(pc.equal(batch["group"], group_id))
                ):
                    tokens = split_words(chunk)
                    counts = np.append(len(chunk), np.bincount(tokens.which))
                    vocabulary = pa.concat_arrays([pa.array([b""]), tokens.distinct])
                    yield pa.record_batch(
                        {
                            "group": pa.repeat(group_id, len(vocabulary)),
                            "word": vocabulary.cast(batch["text"].type),
                            "count": counts,
                        }
                    )

    texts = docs.select(group.cast("int").alias("group"), text_bytes())
    partial_counts = texts.mapInArrow(
        count_partition, "group int, word binary, count bigint"
    )
    return partial_counts.groupBy("group", "word").agg(F.sum("count").alias("count"))
