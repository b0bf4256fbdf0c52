"""Multiply a vector by an item co-occurrence matrix without materialising item pairs.

Sets are packed into dictionary-encoded blocks of bounded size, identified by ``part``. The blocks
are cached and are not reshuffled between multiplications. Each block receives only the vector
entries for its own items and emits one partial sum per item, so compute and shuffle costs scale
linearly with the total size of the sets.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.primitives.linear import MatrixVectorProduct
from hirelens.storage.scratch import materialise, release

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEMBERS_PER_PART = 4_000_000


@contextmanager
def cooccurrence_product(
    sets: DataFrame, keys: DataFrame
) -> Iterator[MatrixVectorProduct]:
    """Yield a function that multiplies a vector by the co-occurrence matrix of ``sets``.

    Each matrix entry counts the sets that contain both of two different items. ``sets`` has one
    column, an array of distinct strings. ``keys`` has two columns, an item and its integer key.
    Items without a key are ignored.
    """
    packed = sets.mapInArrow(
        _pack_batches, "items array<string>, places binary, sizes binary"
    )
    packed = materialise(packed.withColumn("part", F.monotonically_increasing_id()))
    num_partitions = max(packed.count(), 1)
    blocks = packed.drop("items").repartition(num_partitions, "part").persist()
    routing_table = packed.select("part", F.posexplode("items").alias("place", "item"))
    routing_table = routing_table.join(
        keys.toDF("item", "key").hint("merge"), "item"
    ).drop("item")
    routing_table = routing_table.repartition(num_partitions, "key").persist()
    values_agg = F.collect_list(F.struct("key", "place", "x")).alias("values")

    def multiply(vector: DataFrame) -> DataFrame:
        entries = routing_table.join(
            vector.repartition(num_partitions, "key").hint("shuffle_hash"), "key"
        )
        block_entries = (
            entries.repartition(num_partitions, "part").groupBy("part").agg(values_agg)
        )
        joined = blocks.join(block_entries.hint("shuffle_hash"), "part")
        return joined.mapInArrow(_multiply_batches, "key bigint, product double")

    try:
        yield multiply
    finally:
        blocks.unpersist()
        routing_table.unpersist()
        release(packed)


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoded, sizes = [], []
    for batch in batches:
        items = batch[0].flatten()
        set_ids = pc.list_parent_indices(batch[0])
        encoded.append(items.drop_null().dictionary_encode())
        sizes.append(
            np.bincount(set_ids.filter(items.is_valid()).to_numpy()).astype(np.int32)
        )
        if sum(map(len, encoded)) >= _MEMBERS_PER_PART:
            yield _build_packed_batch(encoded, sizes)
            encoded, sizes = [], []
    if encoded:
        yield _build_packed_batch(encoded, sizes)


def _build_packed_batch(
    encoded: list[pa.DictionaryArray], sizes: list[np.ndarray]
) -> pa.RecordBatch:
    members = pa.chunked_array(encoded).unify_dictionaries().combine_chunks()
    items = members.dictionary
    lengths = np.concatenate(sizes)
    return pa.record_batch(
        {
            "items": pa.ListArray.from_arrays([0, len(items)], items),
            "places": [members.indices.to_numpy().tobytes()],
            "sizes": [lengths[lengths > 0].tobytes()],
        }
    )


def _multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for *packed, entries in zip(batch["places"], batch["sizes"], batch["values"]):
            member_indices, sizes = (
                np.frombuffer(blob.as_buffer(), np.int32) for blob in packed
            )
            keys, key_indices, values = (
                field.to_numpy() for field in entries.values.flatten()
            )
            vector = np.zeros(member_indices.max() + 1)
            vector[key_indices] = values
            member_values = vector[member_indices]
            neighbour_sums = np.repeat(
                np.add.reduceat(member_values, np.cumsum(sizes) - sizes), sizes
            )
            neighbour_sums -= member_values
            yield pa.record_batch(
                {
                    "key": keys,
                    "product": np.bincount(member_indices, neighbour_sums)[key_indices],
                }
            )
