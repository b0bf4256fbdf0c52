"""Read and normalise the stored copy of a third-party job postings dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelens.functions.dates import parse_timestamp
from hirelens.functions.experience import level_from_title
from hirelens.functions.numbers import finite_or_null
from hirelens.functions.salary import band_of
from hirelens.functions.skills import decode_list
from hirelens.sources.csv_io import read_text_csv
from hirelens.sources.tables import EXTERNAL_POSTINGS

# Maps external column names to their names in the cleaned schema.
_CLEANED_COLUMN_MAPPING = {
    "job_title_short": "job_title",
    "job_location": "location",
    "job_skills": "required_skills",
    "salary_year_avg": "salary_usd",
}


def read_external(
    spark: SparkSession, path: str, repartition: bool = False
) -> DataFrame:
    """Read and decode external postings from Parquet, or from CSV if ``path`` ends in ``.csv``.

    ``repartition`` is passed to ``Table.read`` as ``spread``.
    """
    if str(path).rstrip("/").endswith(".csv"):
        return decode_external(_read_external_csv(spark, path))
    return decode_external(EXTERNAL_POSTINGS.read(spark, path, repartition))


def decode_external(raw_df: DataFrame) -> DataFrame:
    """Parse skills into arrays and dates into timestamps, and replace NaN salaries with null.

    Bad values never fail the job: a malformed date becomes null and a malformed list is parsed as
    comma-separated text.
    """
    return raw_df.withColumns(
        {
            "job_skills": decode_list(F.col("job_skills")),
            "salary_year_avg": finite_or_null(F.col("salary_year_avg")),
            "job_posted_date": parse_timestamp(F.col("job_posted_date")),
        }
    )


def adapt_external(external_df: DataFrame) -> DataFrame:
    """Map decoded external postings to the cleaned schema, using the standard role as the title."""
    derived_cols = {
        "country": F.col("job_country"),
        "salary_band": band_of(F.col("salary_usd")),
        "experience_level": level_from_title(F.col("job_title")),
    }
    return (
        external_df.drop("job_title")
        .withColumnsRenamed(_CLEANED_COLUMN_MAPPING)
        .withColumns(derived_cols)
    )


def _read_external_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the schema columns that are present in a CSV copy, cast to their declared types."""
    text_df = read_text_csv(spark, path)
    schema = StructType.fromDDL(EXTERNAL_POSTINGS.schema)
    present_fields = [field for field in schema if field.name in text_df.columns]
    return text_df.select(
        [F.col(field.name).try_cast(field.dataType) for field in present_fields]
    )
