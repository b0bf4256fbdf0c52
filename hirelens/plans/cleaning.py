"""Named queries for the cleaning job, its individual steps and its data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.jobs.cleaning import run_cleaning, run_delivery_cleaning
from hirelens.operators import cleaning, quality
from hirelens.operators.cleaning import DEFAULT_RULES, FREE_TEXT_COLUMNS, CleaningRules
from hirelens.plans import inputs
from hirelens.sources import csv_io
from hirelens.sources.tables import CSV_FILES


def clean_postings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Export the raw table to CSV, run the cleaning job on it and write the cleaned CSV."""
    raw_path = inputs.output(spark, None, "raw_postings.csv")
    csv_io.export_csv(inputs.read_raw_repartitioned(spark, data_dir), raw_path)
    cleaned_path = inputs.output(spark, output_dir, inputs.CLEANED_FILE)
    return run_cleaning(spark, raw_path, cleaned_path, rules).cleaned


def clean_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean each delivered CSV using its own header, and write the cleaned and rejected records."""
    cleaned_path = inputs.output(spark, output_dir, "cleaned_deliveries.csv")
    rejects_path = inputs.output(spark, output_dir, "rejected_records.csv")
    input_path = CSV_FILES.path_in(data_dir)
    return run_delivery_cleaning(
        spark, input_path, cleaned_path, rejects_path, rules
    ).cleaned


def export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned postings to CSV and read them back, with empty fields as null."""
    cleaned_df = inputs.cleaned(spark, data_dir)
    path = inputs.output(spark, output_dir, inputs.CLEANED_FILE)
    csv_io.export_csv(cleaned_df, path)
    return csv_io.read_typed_csv(spark, path, cleaned_df.schema)


def read_cleaned_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the cleaned CSV as downstream jobs do, casting numbers and nulling missing markers."""
    return csv_io.read_cleaned_csv(
        spark, inputs.write_cleaned_csv(spark, data_dir, output_dir)
    )


def cleaning_report(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Report the rows read, dropped and kept by the cleaning job, along with parsing metrics."""
    return quality.cleaning_report(
        quality.audit(inputs.read_raw(spark, data_dir), rules)
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw postings."""
    return quality.missing_profile(inputs.read_raw(spark, data_dir))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw postings after converting missing markers to null."""
    return cleaning.drop_duplicates(
        cleaning.nullify_missing_markers(inputs.read_raw(spark, data_dir))
    )


def drop_duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw postings and count the occurrences of each."""
    return cleaning.count_duplicates(
        cleaning.nullify_missing_markers(inputs.read_raw(spark, data_dir))
    )


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise whitespace in titles, company names and untruncated descriptions."""
    normalised_df = cleaning.clean_text_fields(
        inputs.read_raw_repartitioned(spark, data_dir)
    )
    return normalised_df.select("source_url", *FREE_TEXT_COLUMNS)


def parse_salaries(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse each raw posting's free-text salary into an annual USD amount."""
    parsed_df = cleaning.parse_salaries(
        inputs.read_raw_repartitioned(spark, data_dir), rules
    )
    return parsed_df.select("source_url", "salary", "salary_usd")


def band_salaries(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Assign each raw posting's parsed salary to a salary band."""
    return cleaning.band_salaries(parse_salaries(spark, data_dir, rules))


def normalise_locations(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Normalise each raw posting's free-text location to a canonical city."""
    normalised_df = cleaning.normalise_locations(
        inputs.read_raw_repartitioned(spark, data_dir), rules, into="city"
    )
    return normalised_df.select("source_url", "location", "city")


def infer_countries(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each canonical city with its inferred country and raw posting count."""
    location_counts_df = inputs.read_raw(spark, data_dir).groupBy("location").count()
    cities_df = cleaning.normalise_locations(location_counts_df, rules, into="city")
    countries_df = cleaning.infer_countries(cities_df, rules, city="city")
    return countries_df.groupBy("city", "country").agg(F.sum("count").alias("postings"))


def parse_skill_lists(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse each raw posting's skills into an array of standardised names."""
    parsed_df = cleaning.parse_skill_lists(
        inputs.read_raw_repartitioned(spark, data_dir), rules
    )
    return parsed_df.select("source_url", "required_skills", "skills")


def clean_skills(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Standardise each raw posting's skills as a comma-separated string, or null if it has none."""
    raw_df = cleaning.nullify_missing_markers(
        inputs.read_raw_repartitioned(spark, data_dir)
    )
    return cleaning.clean_skills(raw_df, rules).select("source_url", "required_skills")


def experience_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw posting's free-text experience requirement to one of six levels."""
    levels_df = cleaning.experience_from_text(
        inputs.read_raw_repartitioned(spark, data_dir), into="level"
    )
    return levels_df.select("source_url", "experience_level", "level")


def experience_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each external posting's experience level from its job title."""
    levels_df = cleaning.experience_from_title(inputs.external(spark, data_dir))
    return levels_df.select("posting_id", "job_title", "experience_level")


def drop_untitled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw postings with a missing or blank title."""
    return cleaning.drop_untitled(
        cleaning.nullify_missing_markers(inputs.read_raw(spark, data_dir))
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the raw postings with default labels."""
    return cleaning.fill_defaults(
        cleaning.nullify_missing_markers(inputs.read_raw(spark, data_dir))
    )


def add_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each raw posting's description and add its skill count."""
    return cleaning.add_derived_columns(
        cleaning.nullify_missing_markers(inputs.read_raw(spark, data_dir))
    )
