"""Input readers and output path helpers shared by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators.cleaning import clean_postings
from hirelens.operators.segments import Segment, filter_country, filter_segment
from hirelens.sources.csv_io import export_csv
from hirelens.sources.deliveries import file_records
from hirelens.sources.external import decode_external
from hirelens.sources.tables import (
    CSV_FILES,
    EXTERNAL_POSTINGS,
    RAW_POSTINGS,
    SEARCH_PAGES,
)
from hirelens.storage.files import join
from hirelens.storage.scratch import create_scratch_dir

CLEANED_FILE = "cleaned_postings.csv"


def external(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the external postings, for queries with little per-row work."""
    return decode_external(EXTERNAL_POSTINGS.load(spark, data_dir))


def read_external_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, repartition and decode the external postings, for queries that process skill lists."""
    return decode_external(EXTERNAL_POSTINGS.load(spark, data_dir, spread=True))


def read_country_postings(
    spark: SparkSession, data_dir: str, country: str
) -> DataFrame:
    """Read the decoded external postings for one country."""
    return filter_country(external(spark, data_dir), country)


def read_segment_postings(
    spark: SparkSession, data_dir: str, segment: Segment
) -> DataFrame:
    """Read the decoded external postings for one country and role."""
    return filter_segment(external(spark, data_dir), segment)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw postings, for queries that already shuffle before any expensive step."""
    return RAW_POSTINGS.load(spark, data_dir)


def read_raw_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and repartition the raw postings, for queries that parse every row."""
    return RAW_POSTINGS.load(spark, data_dir, spread=True)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw postings and clean them with the default rules."""
    return clean_postings(read_raw(spark, data_dir))


def write_cleaned_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    """Write the cleaned postings to CSV and return the file path."""
    path = output(spark, output_dir, CLEANED_FILE)
    export_csv(cleaned(spark, data_dir), path)
    return path


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored search result pages, repartitioned so that parsing uses all cores."""
    return SEARCH_PAGES.load(spark, data_dir, spread=True)


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of the delivered CSV files, including those with too many fields."""
    return file_records(CSV_FILES.load(spark, data_dir))


def output(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, defaulting to a new scratch directory."""
    return join(output_dir or create_scratch_dir(spark, "output"), name)
