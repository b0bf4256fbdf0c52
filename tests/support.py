"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelens.sources.external import decode_external
from hirelens.sources.tables import (
    CRAWLS,
    CSV_FILES,
    EXTERNAL_POSTINGS,
    RAW_POSTINGS,
    SEARCH_PAGES,
)

TABLES = (EXTERNAL_POSTINGS, RAW_POSTINGS, CSV_FILES, CRAWLS, SEARCH_PAGES)

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def create_arrow_table(rows: Iterable, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def make_external_rows(rows: Iterable[Mapping]) -> list[dict]:
    """Build external posting rows with sequential IDs and the default segment, unless overridden."""
    defaults = {"job_title_short": "Data Analyst", "job_country": "United States"}
    postings = [{"posting_id": n, **defaults, **row} for n, row in enumerate(rows, 1)]
    for row in postings:
        if isinstance(row.get("job_skills"), list):
            row["job_skills"] = repr(row["job_skills"])
    return postings


def external(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return decode_external(
        create_df(spark, make_external_rows(rows), EXTERNAL_POSTINGS.schema)
    )


def write_table(path: Path, rows: Iterable, schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def write_tables(data_dir: Path, **rows: Iterable) -> str:
    """Write all five tables to a data directory. Tables without supplied rows are written empty."""
    for table in TABLES:
        write_table(
            Path(table.path_in(data_dir)), rows.get(table.name, []), table.schema
        )
    return str(data_dir)


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_csv_rows(export_dir: Path) -> list[dict]:
    """Read an exported CSV directory in filename order, as an external tool would."""
    rows = []
    for path in sorted(Path(export_dir).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over a data directory and return its Spark dtypes and rows."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(table.path_in(data_dir)).create_view(table.name)
        result = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, **tolerances: float
) -> None:
    dtypes, rows = run_sql(sql, data_dir)
    assert actual.dtypes == dtypes
    assert_rows_equal(actual, rows, **tolerances)


def assert_rows_equal(
    actual: DataFrame, expected: Iterable, **tolerances: float
) -> None:
    """Assert that the rows are equal, ignoring order.

    Doubles must agree to nine significant digits, or within the absolute tolerance given for
    their column in ``tolerances``.
    """
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    abs_tols = [tolerances.get(name, 1e-12) for name in actual.columns]
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row, abs_tols)
        )
        assert is_equal, f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final adaptive plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _is_close(mine: object, theirs: object, margin: float) -> bool:
    if isinstance(mine, float) and theirs is not None:
        return math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=margin)
    return mine == theirs


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]
