"""Infer experience levels from requirement text and job titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions.numbers import NUMBER
from hirelens.functions.text import LabelGroups, find_all
from hirelens.vocabulary import (
    LEVELS_BY_YEARS,
    DEFAULT_EXPERIENCE,
    DEFAULT_TITLE_LEVEL,
    REQUIREMENT_KEYWORDS,
    TITLE_KEYWORDS,
    TOP_EXPERIENCE_LEVEL,
)


def parse_years_required(requirement: Column) -> Column:
    """Return the mean of the first two numbers in the text, or its only number, ignoring units."""
    numbers = find_all(requirement, NUMBER).cast("array<double>")
    min_years = F.get(numbers, 0)
    return (min_years + F.coalesce(F.get(numbers, 1), min_years)) / 2


def infer_experience_level(requirement: Column, years: Column) -> Column:
    """Map ``years`` (see :func:`parse_years_required`) to a level, using keywords if it is null."""
    level = F.when(
        years.isNull(),
        _match_keywords(requirement, REQUIREMENT_KEYWORDS, DEFAULT_EXPERIENCE),
    )
    for label, max_years in LEVELS_BY_YEARS:
        level = level.when(years <= max_years, label)
    return level.otherwise(TOP_EXPERIENCE_LEVEL)


def level_from_title(title: Column) -> Column:
    """Infer the level from keywords anywhere in the title, defaulting to ``Mid Level``."""
    return _match_keywords(title, TITLE_KEYWORDS, DEFAULT_TITLE_LEVEL)


def _match_keywords(text: Column, keywords: LabelGroups, default: str) -> Column:
    lowered = F.lower(text)
    matches = [
        F.when(lowered.contains(word), level)
        for level, words in keywords.items()
        for word in words
    ]
    return F.coalesce(*matches, F.lit(default))
