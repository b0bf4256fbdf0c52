"""Read and write CSV files: UTF-8, header row, quotes escaped by doubling, values preserved."""

from __future__ import annotations

import csv
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelens.functions.csv_text import (
    is_quoted,
    null_if_missing_marker,
    split_raw_cells,
)
from hirelens.functions.numbers import finite_or_null
from hirelens.functions.text import nested_literal
from hirelens.sources.tables import RAW_COLUMNS
from hirelens.storage.files import validate_input_complete, validate_overwritable
from hirelens.storage.scratch import materialise_as_parquet

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "multiLine": True,
}
_ROWS_PER_FILE = 500_000


@dataclass(frozen=True)
class CsvTable:
    """The shared ``header`` of a set of CSV files and their data rows from :func:`scan_records`."""

    header: list[str]
    records: DataFrame

    def accepted(self) -> DataFrame:
        """Return records that fit the header, null-padded, with missing-value markers as null."""
        cells = [
            null_if_missing_marker(F.col(name))
            for name in positional_column_names(len(self.header))
        ]
        return (
            self.records.filter(F.col("record").isNull())
            .select(cells)
            .toDF(*self.header)
        )

    def rejected(self) -> DataFrame:
        """Return records with more cells than the header, which can't be mapped to columns."""
        expected_cells = F.lit(len(self.header)).alias("expected_cells")
        malformed_df = self.records.filter(F.col("record").isNotNull())
        return malformed_df.select("file", expected_cells, "found_cells", "record")


def read_csv_table(spark: SparkSession, path: str) -> CsvTable:
    """Read a CSV file, or a directory of files with the same header, with all columns as strings.

    Multiline CSV is not splittable, so each file's task only parses it and stages the records as
    Parquet. Downstream work can then be parallelised according to the data size.
    """
    validate_input_complete(spark, path)
    header = _read_header(spark, path)
    cell_cols = positional_column_names(len(header))
    num_cells = F.col("found_cells")
    expected_header = nested_literal([name or None for name in header], "array<string>")
    records_df = materialise_as_parquet(
        scan_records(spark, path, len(header)).withColumns(
            {
                "record": F.when(num_cells > len(header), F.col("record")),
                "like_header": (F.array(cell_cols) == expected_header)
                & (num_cells == len(header)),
            }
        )
    )
    first_pos = F.min("position")
    first_header_pos = F.min(F.when(records_df.like_header, records_df.position))
    header_error = F.raise_error(F.format_string("%s has a different header", "file"))
    header_pos = (
        F.when(first_pos == first_header_pos, first_pos)
        .otherwise(header_error)
        .alias("position")
    )
    # Safe to broadcast: one position per file is smaller than the file listing Spark already holds.
    headers_df = F.broadcast(
        records_df.groupBy("file").agg(header_pos).select("position")
    )
    return CsvTable(header, records_df.join(headers_df, "position", "left_anti"))


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read rows with :func:`read_csv_table`, failing on malformed records instead of rejecting."""
    csv_table = read_csv_table(spark, path)
    message = "The CSV record that begins '%.80s' has more cells than the header"
    when_valid = F.when(F.col("record").isNull(), F.col("record"))
    validated_record = when_valid.otherwise(
        F.raise_error(F.format_string(message, "record"))
    )
    return CsvTable(
        csv_table.header, csv_table.records.withColumn("record", validated_record)
    ).accepted()


def scan_records(spark: SparkSession, path: str, num_cols: int) -> DataFrame:
    """Read all records, including headers, skipping empty lines. Handles LF and CRLF endings.

    Each row has the source ``file``, a ``position`` that increases within the file, the cell count
    ``found_cells``, the trimmed ``record`` text, and the first ``num_cols`` cells, named by
    :func:`positional_column_names`.
    """
    # An extra column makes nearly every record too short, so Spark also returns its raw text as a
    # corrupt record. Only that text distinguishes a CR in a quoted last cell from a CRLF ending.
    cell_cols = positional_column_names(num_cols + 1)
    reader = spark.read.options(
        **_CSV_OPTIONS | {"header": False}, columnNameOfCorruptRecord="record"
    )
    df = reader.schema(
        ", ".join(f"{name} string" for name in [*cell_cols, "record"])
    ).csv(str(path))
    record = F.coalesce("record", F.to_csv(F.struct(*cell_cols), {"escape": '"'}))
    df = df.filter(
        ~(F.col("_0").eqNullSafe("\r") & F.col("record").eqNullSafe(""))
    ).select(
        *cell_cols,
        F.col("_metadata.file_path").alias("file"),
        F.monotonically_increasing_id().alias("position"),
        record.alias("record"),
        split_raw_cells(record).alias("written"),
    )
    num_cells = F.size("written")
    is_last_unquoted = ~is_quoted(F.element_at("written", -1))

    def strip_trailing_cr(cell_no: int, name: str) -> Column:
        stripped = F.expr(f"nullif(regexp_replace({name}, r'\\r\\z', ''), '')")
        return F.when(is_last_unquoted & (num_cells == cell_no), stripped).otherwise(
            df[name]
        )

    cells = [
        strip_trailing_cr(cell_no, name).alias(name)
        for cell_no, name in enumerate(cell_cols[:-1], 1)
    ]
    return df.select(
        "file", "position", num_cells.alias("found_cells"), "record", *cells
    )


def positional_column_names(num_cols: int) -> list[str]:
    return [f"_{position}" for position in range(num_cols)]


def read_cleaned_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned postings CSV by its header, casting salary and skill count to numbers."""
    cleaned_df = read_text_csv(spark, path)
    casts = {
        "salary_usd": finite_or_null(F.col("salary_usd").try_cast("double")),
        "skill_count": F.col("skill_count").try_cast("int"),
    }
    return cleaned_df.withColumns(
        {name: casts[name] for name in casts if name in cleaned_df.columns}
    )


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read :func:`export_csv` output with a known schema. Only empty cells are read as null."""
    strict_reader = spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    return strict_reader.schema(schema).csv(path)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV to the directory ``path``, overwriting any previous export.

    Row order is preserved when the files are read in name order. ``single_file`` writes one file
    from a single task, so it is only suitable for small tables.
    """
    validate_overwritable(df.sparkSession, path)
    writer = (df.coalesce(1) if single_file else df).write.mode("overwrite")
    rows_per_file = 0 if single_file else _ROWS_PER_FILE
    writer.options(**_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=rows_per_file).csv(
        str(path)
    )


def write_raw_csv(postings_df: DataFrame, path: str) -> int:
    """Export the raw columns and return the row count. Empty input leaves ``path`` unchanged."""
    row_count = postings_df.count()
    if row_count:
        export_csv(postings_df.select(*RAW_COLUMNS), path)
    return row_count


def _read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the first non-empty record of any one file, or ``RAW_COLUMNS`` for empty input."""
    for line_limit in (100 << 4 * attempt for attempt in count()):
        lines = spark.read.text(str(path), lineSep="\n").head(line_limit)
        reader = csv.reader(line["value"] + "\n" for line in lines)
        header = next(filter(None, reader), list(RAW_COLUMNS))
        if reader.line_num < line_limit:
            return header
