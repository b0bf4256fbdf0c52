"""Exactly-once sinks for the streaming jobs.

A job writes its output to ``<output_dir>/table`` and its checkpoint to ``<output_dir>/progress``.
When restarted with the same directory, it resumes from that checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hirelens.jobs.incremental import MaintainedTable
from hirelens.storage.files import join
from hirelens.storage.store import Store

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# No watermark evicts state, so keep it off-heap in RocksDB and use changelog checkpointing.
_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    Without ``poll_seconds`` the query processes the available files and stops; with it, the query
    keeps polling for new files at that interval. ``files_per_batch`` limits the micro-batch size.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None


def append_to_table(
    stream_df: DataFrame, output_dir: str, trigger: TriggerConfig
) -> DataFrame:
    """Append a stream to a Parquet table, and return the table when the query terminates."""
    spark = stream_df.sparkSession
    table_path = join(output_dir, "table")
    _run_streaming_query(
        spark,
        stream_df.writeStream.format("parquet").option("path", table_path),
        output_dir,
        trigger,
    )
    return spark.read.schema(stream_df.schema).parquet(table_path)


def apply_stream_to_table(
    stream_df: DataFrame,
    table: MaintainedTable,
    output_dir: str,
    trigger: TriggerConfig,
) -> DataFrame:
    """Apply each micro-batch as an incremental load; return the table when the query terminates.

    Loads are idempotent: a batch replayed after a restart has the same batch ID and is skipped.
    Spark does not push projections or filters down from the table's transformations into
    ``stream_df``, so apply them first.
    """
    spark = stream_df.sparkSession
    table_path = join(output_dir, "table")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(batch_df, f"batch {batch_id}", table_path)

    _run_streaming_query(
        spark, stream_df.writeStream.foreachBatch(apply_batch), output_dir, trigger
    )
    if not Store(spark, table_path).loads:
        table.apply(
            spark.createDataFrame([], stream_df.schema), "no input yet", table_path
        )
    return table.read(spark, table_path)


def _run_streaming_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    trigger: TriggerConfig,
) -> None:
    if trigger.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.poll_seconds} seconds")
    with _state_store_defaults(spark):
        query = writer.option(
            "checkpointLocation", join(output_dir, "progress")
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any missing state store configs. A query copies them when it starts."""
    missing_keys = [
        key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None
    ]
    for key in missing_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
