"""Build DataFrames from small results computed on the driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelens.functions.text import nested_literal


def create_literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Build a DataFrame from literals. Unlike ``createDataFrame``, it needs no Python workers."""
    col_names = StructType.fromDDL(schema).names
    records = nested_literal(
        [dict(zip(col_names, row)) for row in rows], f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))
