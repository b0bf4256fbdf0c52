"""Near-duplicate document detection with SimHash (Charikar, 2002; Manku et al., 2007).

When fingerprints that differ in at most d bits are split into d + 3 blocks, at least three blocks
match exactly. Candidate pairs are therefore found by joining on every combination of three blocks,
then verified by Hamming distance. Oversized buckets are split recursively on their remaining bits
in the same way, which loses no pairs and keeps every comparison within a small bucket.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.text import nested_literal
from hirelens.llm.batches import apply_text_udf
from hirelens.llm.documents import document_key, with_document_key
from hirelens.primitives.components import connected_components
from hirelens.primitives.joins import attach
from hirelens.storage.scratch import release, materialise_as_parquet

SEED = 42
_MATCHING_BLOCKS = 3
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, the hexadecimal ``fingerprint`` and ``component_id`` for every row.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Text that is null or has no words gets fingerprint zero, which is matched like any other.
    """
    grouped = _assign_components(docs, shingle_words, max_distance)
    return grouped.select(
        "document.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each of the :func:`near_duplicate_groups`."""
    grouped = _assign_components(docs, shingle_words, max_distance)
    canonical_keys = (
        grouped.filter(F.col("document") == F.col("first"))
        .select("document")
        .distinct()
    )
    tiebreaker = F.col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy("document").orderBy(tiebreaker))
    deduplicated = (
        with_document_key(docs)
        .withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
    )
    return deduplicated.join(canonical_keys, "document", "left_semi").select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 256
) -> DataFrame:
    """Return all ``low``, ``high`` pairs of distinct fingerprints within ``max_distance`` bits.

    Buckets larger than ``max_bucket_size`` are split further. This does not affect the result.
    """
    bucket_keys = ["mask", "bits"]
    is_oversized = F.col("count") > max(max_bucket_size, 2**max_distance)
    pending = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("cut")
    ).distinct()
    masks, levels = [0], []
    while masks:
        refined_masks = {mask: _refine_mask(mask, max_distance) for mask in masks}
        child_masks = nested_literal(refined_masks, "map<string, array<bigint>>")[
            F.col("cut").cast("string")
        ]
        entries = pending.withColumn("mask", F.explode(child_masks)).select(
            "fingerprint",
            "mask",
            F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"),
        )
        bucket_sizes = entries.groupBy(bucket_keys).count().filter(F.col("count") > 1)
        levels.append(
            materialise_as_parquet(attach(entries, bucket_sizes, bucket_keys, "inner"))
        )
        pending = (
            levels[-1]
            .filter(is_oversized)
            .select("fingerprint", F.col("mask").alias("cut"))
        )
        masks = pending.agg(F.collect_set("cut")).first()[0]

    small_buckets = reduce(DataFrame.union, levels).filter(~is_oversized).drop("count")
    low_df, high_df = (
        small_buckets.withColumnRenamed("fingerprint", side) for side in ("low", "high")
    )
    low, high = F.col("low"), F.col("high")
    is_match = (low < high) & (F.bit_count(low.bitwiseXOR(high)) <= max_distance)
    pairs = materialise_as_parquet(
        low_df.join(high_df, bucket_keys).filter(is_match).select(low, high).distinct()
    )
    release(*levels)
    return pairs


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and its component's ``first`` key."""
    fingerprint = apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )
    fingerprinted = materialise_as_parquet(
        docs.select(document_key(), fingerprint.alias("fingerprint"))
    )
    edges = find_near_duplicate_pairs(fingerprinted, max_distance)
    components = connected_components(edges).toDF("fingerprint", "component")
    members = attach(fingerprinted, components, ["fingerprint"])
    members = materialise_as_parquet(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    release(fingerprinted, edges)
    min_key = F.min(F.struct(F.isnull("document.doc_id"), "document"))["document"]
    return attach(
        members, members.groupBy("component").agg(min_key.alias("first")), ["component"]
    )


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Extend ``mask`` so each near-duplicate pair in its bucket matches on at least one new mask."""
    # Masks are signed 64-bit integers like fingerprints, so the top bit is negative.
    free_bits = [
        bit
        for bit in [*(1 << position for position in range(63)), -1 << 63]
        if not mask & bit
    ]
    num_blocks = min(max_distance + _MATCHING_BLOCKS, len(free_bits))
    blocks = [sum(free_bits[i::num_blocks]) for i in range(num_blocks)]
    return [
        mask + sum(selected)
        for selected in combinations(blocks, num_blocks - max_distance)
    ]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in over half of its shingles' XXH64 hashes."""
    votes = np.zeros((len(texts), 64), np.int64)
    for i, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            votes[i] += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                bits
            )
    return pa.array(np.packbits(votes > 0).view(">i8").astype(np.int64))
