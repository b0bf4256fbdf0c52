"""Explode postings into skill mentions: one row per element of a posting's skill array."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hirelens.functions.skills import (
    get_skill_category,
    decode_list,
    empty_skill_array,
    parse_skills,
    normalise_skill_name,
    standard_names,
)
from hirelens.functions.text import LabelGroups
from hirelens.primitives.joins import attach
from hirelens.primitives.ranking import most_frequent
from hirelens.storage.scratch import materialise
from hirelens.vocabulary import DEFAULT_SKILLS, SKILL_CATEGORIES


def coerce_skill_arrays(
    postings: DataFrame, column: str = "required_skills"
) -> DataFrame:
    """Convert a column of arrays, list literals or comma-separated text to non-null arrays.

    Skill names are not normalised.
    """
    skills = F.col(column)
    if _is_array(postings, column):
        return postings.withColumn(column, F.coalesce(skills, empty_skill_array()))
    return postings.withColumn(column, decode_list(skills))


def deduplicate_skills(postings: DataFrame, column: str = "job_skills") -> DataFrame:
    """Deduplicate each posting's skills, so that mention counts equal posting counts."""
    return postings.withColumn(column, F.array_distinct(column))


def skill_mentions(
    postings: DataFrame, skills: Column | str = "job_skills"
) -> DataFrame:
    """Explode ``skills`` into ``mention_no`` and ``skill``, keeping raw names and duplicates."""
    # A non-outer explode makes Spark add a filter on the array size, which decodes it twice.
    mentions = postings.select(
        "*", F.posexplode_outer(skills).alias("mention_no", "skill")
    )
    return mentions.filter(F.col("skill") != "").withColumn(
        "mention_no", F.col("mention_no") + 1
    )


def leading_skills(postings: DataFrame, n: int) -> list[str]:
    """Return the names of the ``n`` most mentioned skills, most frequent first."""
    top_rows = most_frequent(skill_mentions(postings), "skill", n).collect()
    return [row["skill"] for row in sorted(top_rows)]


def explode_mentions_with_posting_rows(
    postings: DataFrame, skills: Column | str = "job_skills"
) -> DataFrame:
    """Return one row per mention, plus one row per posting with a null ``skill``.

    This lets a single aggregation compute both the numerator and the denominator of a share.
    """
    padded_skills = F.concat(F.array(F.lit(None).cast("string")), skills)
    exploded = postings.select(
        "*", F.posexplode_outer(padded_skills).alias("mention_no", "skill")
    )
    is_posting_row = F.coalesce("mention_no", F.lit(0)) == 0
    return exploded.filter(is_posting_row | (F.col("skill") != "")).drop("mention_no")


def with_posting_totals(
    counts: DataFrame, keys: Sequence[str], count_col: str, total: str = "postings"
) -> DataFrame:
    """Move the posting totals from the null-skill rows into a column named ``total``.

    ``counts`` is :func:`explode_mentions_with_posting_rows` aggregated by ``keys`` and skill. Each
    skill row gets the ``count_col`` value of the null-skill row with the same keys.
    """
    counts = materialise(counts)
    skills = counts.filter(F.col("skill").isNotNull())
    totals = counts.filter(F.col("skill").isNull()).select(
        *keys, F.col(count_col).alias(total)
    )
    return (
        attach(skills, totals, keys)
        if keys
        else skills.withColumn(total, totals.scalar())
    )


def count_mentions(
    postings: DataFrame, keys: Sequence[str], skills: Column | str = "job_skills"
) -> DataFrame:
    """Count ``mentions`` by ``keys`` and ``skill``. Null-skill rows hold the posting count."""
    exploded = explode_mentions_with_posting_rows(postings, skills)
    return exploded.groupBy(*keys, "skill").agg(F.count("*").alias("mentions"))


def normalise_skill_column(
    postings: DataFrame, column: str = "required_skills"
) -> Column:
    """Normalise an array or text column of skills, removing the ``Not Listed`` placeholder."""
    normalise = standard_names if _is_array(postings, column) else parse_skills
    return F.array_remove(normalise(F.col(column)), DEFAULT_SKILLS)


def explode_skills(postings: DataFrame, column: str = "required_skills") -> DataFrame:
    """Explode to one row per normalised ``skill``, keeping all columns and duplicate skills."""
    return skill_mentions(postings, normalise_skill_column(postings, column)).drop(
        "mention_no"
    )


def standardise_skills(postings: DataFrame, column: str = "job_skills") -> DataFrame:
    """Return each raw spelling (``written``) with its normalised name and mention count."""
    spellings = (
        skill_mentions(postings, column)
        .groupBy(F.col("skill").alias("written"))
        .count()
    )
    return spellings.select(
        "written",
        normalise_skill_name(F.col("written")).alias("skill"),
        F.col("count").alias("mentions"),
    )


def categorise_skills(
    df: DataFrame, categories: LabelGroups = SKILL_CATEGORIES
) -> DataFrame:
    """Add a ``skill_category`` column derived from ``skill``."""
    return df.withColumn(
        "skill_category", get_skill_category(F.col("skill"), categories)
    )


def _is_array(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, ArrayType)
