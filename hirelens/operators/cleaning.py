"""Transformations that clean raw postings. Deduplication is the only step that shuffles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens import vocabulary
from hirelens.functions.csv_text import null_if_missing_marker
from hirelens.functions.experience import (
    infer_experience_level,
    level_from_title,
    parse_years_required,
)
from hirelens.functions.location import city_of, country_of
from hirelens.functions.salary import (
    RUPEE_THRESHOLD,
    RUPEES_PER_DOLLAR,
    annual_usd,
    band_of,
)
from hirelens.functions.skills import parse_skills
from hirelens.functions.text import LabelGroups, comma_pieces, fingerprint, strip, tidy
from hirelens.sources.deliveries import standardise_records
from hirelens.sources.tables import CLEANED_COLUMNS, RAW_COLUMNS

FREE_TEXT_COLUMNS = ("job_title", "company_name", "job_description")


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for a cleaning run; see the expressions in ``hirelens.functions``."""

    rupees_per_dollar: float = RUPEES_PER_DOLLAR
    rupee_threshold: float = RUPEE_THRESHOLD
    word_boundary: bool = False
    city_aliases: LabelGroups = field(default_factory=lambda: vocabulary.CITY_ALIASES)
    country_cities: LabelGroups = field(
        default_factory=lambda: vocabulary.COUNTRY_CITIES
    )
    skill_aliases: LabelGroups = field(default_factory=lambda: vocabulary.SKILL_ALIASES)


DEFAULT_RULES = CleaningRules()


def clean_postings(
    raw_postings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate and clean raw postings, dropping untitled ones. Supports streaming input.

    Deduplication runs on the raw input, including unrecognised columns. Rows that only become
    identical after cleaning are all kept.
    """
    deduplicated = drop_duplicates(nullify_missing_markers(raw_postings))
    return finalise_postings(normalise(standardise_columns(deduplicated), rules))


def clean_deliveries(
    accepted_records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean delivered records, keeping ``file_id`` and deduplicating within each file."""
    raw_postings = standardise_records(accepted_records.distinct())
    return finalise_postings(normalise(raw_postings, rules), keep=["file_id"])


def normalise(
    raw_postings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Normalise text, location, skills, salary and experience without dropping any rows."""
    return (
        raw_postings.transform(clean_text_fields)
        .transform(normalise_locations, rules)
        .transform(infer_countries, rules)
        .transform(clean_skills, rules)
        .transform(parse_salaries, rules)
        .transform(band_salaries)
        .transform(experience_from_text)
    )


def finalise_postings(
    normalised_postings: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Drop untitled rows, fill defaults and select ``keep`` and the cleaned columns."""
    enriched = add_derived_columns(fill_defaults(drop_untitled(normalised_postings)))
    return enriched.select(*keep, *CLEANED_COLUMNS)


def with_positional_names(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Rename the columns by position and return the renamed DataFrame and its columns.

    Headers may repeat, differ only in case or contain dots, and Spark can't select those by name.
    """
    names = [f"_{position}" for position in range(len(df.columns))]
    return df.toDF(*names), [F.col(name) for name in names]


def nullify_missing_markers(df: DataFrame) -> DataFrame:
    """Replace missing-value markers with null in all string columns, as the CSV reader does."""
    renamed, columns = with_positional_names(df)
    exprs = [
        null_if_missing_marker(column) if dtype == "string" else column
        for column, (_, dtype) in zip(columns, df.dtypes)
    ]
    return renamed.select(exprs).toDF(*df.columns)


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all of their scalar columns.

    Rows are compared by hash, so only the columns used downstream are shuffled, and streaming
    state holds 32 bytes per row instead of the full text.
    """
    renamed, columns = with_positional_names(df)
    hashed = renamed.withColumn("_digest", fingerprint(*columns))
    if df.isStreaming:
        hashed = hashed.filter(_is_first_in_batch(F.col("_digest")))
    return hashed.dropDuplicates(["_digest"]).drop("_digest").toDF(*df.columns)


def _is_first_in_batch(digest: Column) -> Column:
    """Return whether this is the first occurrence of the digest in its Arrow batch.

    Streaming queries do no map-side deduplication, so without this filter every copy of a heavily
    duplicated row would be shuffled to the same task.
    """

    @F.arrow_udf("boolean")
    def is_first(digests: pa.Array) -> pa.Array:
        return pa.array(~digests.to_pandas().duplicated())

    return is_first.asNondeterministic()(digest)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``copies``."""
    renamed, columns = with_positional_names(df)
    return renamed.groupBy(columns).count().toDF(*df.columns, "copies")


def standardise_columns(df: DataFrame, keep_last: int = 0) -> DataFrame:
    """Map the input to the raw schema, coalescing each column's header variants in priority order.

    Headers must match exactly, and the leftmost is used if one repeats. Missing columns are null.
    Other columns are dropped, except for the last ``keep_last``.
    """
    renamed, columns = with_positional_names(df)
    headers = df.columns[: len(columns) - keep_last]
    exprs = []
    for name, variants in vocabulary.HEADER_VARIANTS.items():
        matches = [columns[headers.index(h)] for h in (name, *variants) if h in headers]
        exprs.append(F.coalesce(*(c.cast("string") for c in matches or [F.lit(None)])))
    passthrough = slice(len(headers), None)
    return renamed.select(*exprs, *columns[passthrough]).toDF(
        *RAW_COLUMNS, *df.columns[passthrough]
    )


def combine_batches(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union batches of raw postings, each labelled with its ``origin``, without deduplicating."""
    labelled_batches = [
        nullify_missing_markers(batch.select(*RAW_COLUMNS)).select(
            F.lit(origin).alias("origin"), "*"
        )
        for origin, batch in batches.items()
    ]
    return reduce(DataFrame.unionByName, labelled_batches)


def clean_text_fields(postings: DataFrame) -> DataFrame:
    """Normalise whitespace in the free-text columns and replace nulls with empty strings."""
    text_cols = [name for name in FREE_TEXT_COLUMNS if name in postings.columns]
    return postings.withColumns({name: tidy(F.col(name)) for name in text_cols})


def normalise_locations(
    postings: DataFrame, rules: CleaningRules = DEFAULT_RULES, into: str = "location"
) -> DataFrame:
    """Map ``location`` to a canonical city."""
    city = city_of(F.col("location"), rules.city_aliases, rules.word_boundary)
    return postings.withColumn(into, city)


def infer_countries(
    postings: DataFrame, rules: CleaningRules = DEFAULT_RULES, city: str = "location"
) -> DataFrame:
    """Add ``country``, looked up from a column of canonical cities."""
    return postings.withColumn("country", country_of(F.col(city), rules.country_cities))


def parse_skill_lists(
    postings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse ``required_skills`` into a ``skills`` array of canonical names."""
    skills = parse_skills(F.col("required_skills"), rules.skill_aliases)
    return postings.withColumn("skills", skills)


def clean_skills(
    postings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Rewrite ``required_skills`` as comma-separated canonical names, or null if there are none."""
    skills_text = F.array_join(
        parse_skills(F.col("required_skills"), rules.skill_aliases), ", "
    )
    normalised = postings.withColumn("required_skills", skills_text)
    return normalised.replace("", None, subset="required_skills")


def parse_salaries(
    postings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse ``salary`` into ``salary_usd``, an annual amount in US dollars."""
    amount = annual_usd(F.col("salary"), rules.rupees_per_dollar, rules.rupee_threshold)
    return postings.withColumn("salary_usd", amount)


def band_salaries(postings: DataFrame) -> DataFrame:
    """Bucket ``salary_usd`` into a ``salary_band`` column."""
    return postings.withColumn("salary_band", band_of(F.col("salary_usd")))


def experience_from_text(
    postings: DataFrame, into: str = "experience_level"
) -> DataFrame:
    """Map the free-text ``experience_level`` to one of six levels."""
    requirement = F.col("experience_level")
    return (
        postings.withColumn("_years", parse_years_required(requirement))
        .withColumn(into, infer_experience_level(requirement, F.col("_years")))
        .drop("_years")
    )


def experience_from_title(postings: DataFrame) -> DataFrame:
    """Infer ``experience_level`` from ``job_title``, for sources that don't provide it."""
    return postings.withColumn("experience_level", level_from_title(F.col("job_title")))


def has_title() -> Column:
    """Return whether ``job_title`` is neither null nor blank."""
    return F.coalesce(strip(F.col("job_title")) != "", F.lit(False))


def drop_untitled(postings: DataFrame) -> DataFrame:
    """Drop the postings whose title is null or blank."""
    return postings.filter(has_title())


def fill_defaults(postings: DataFrame) -> DataFrame:
    """Fill nulls with labels that BI tools can group by. Salary and scrape date stay null."""
    defaults = vocabulary.COLUMN_DEFAULTS
    return postings.fillna(
        {name: defaults[name] for name in postings.columns if name in defaults}
    )


def add_derived_columns(postings: DataFrame) -> DataFrame:
    """Truncate the description and add ``skill_count``."""
    skills = F.array_remove(
        comma_pieces(F.col("required_skills")), vocabulary.DEFAULT_SKILLS
    )
    skill_count = F.coalesce(F.array_size(skills), F.lit(0))
    return truncate_descriptions(postings).withColumn("skill_count", skill_count)


def truncate_descriptions(postings: DataFrame) -> DataFrame:
    """Truncate a whitespace-normalised ``job_description`` to the cleaned table's length limit."""
    truncated = F.substring("job_description", 1, vocabulary.MAX_DESCRIPTION_LENGTH)
    return postings.withColumn("job_description", truncated)
