"""Normalise free-text locations to canonical cities and map cities to countries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions.text import LabelGroups, lookup_label, strip, title_case
from hirelens.vocabulary import (
    CITY_ALIASES,
    COUNTRY_CITIES,
    MISSING_LOCATION_MARKERS,
    OTHER,
    UNKNOWN,
)


def city_of(
    place: Column, aliases: LabelGroups = CITY_ALIASES, word_boundary: bool = False
) -> Column:
    """Resolve ``place`` to a city by alias prefix, or else title-case its first listed location.

    By default a prefix can end mid-word, so ``Las Vegas`` matches ``LA``. Set ``word_boundary``
    to require that the alias ends at a word boundary.
    """
    lookup_key = F.lower(strip(place))
    longest_first = sorted(
        (a for names in aliases.values() for a in names), key=len, reverse=True
    )
    alias_pattern = "|".join(rf"\Q{alias}\E" for alias in longest_first)
    boundary = r"(?![\p{L}\p{N}])" if word_boundary else ""
    matched_city = lookup_label(
        F.regexp_extract(lookup_key, rf"\A(?:{alias_pattern}){boundary}", 0), aliases
    )

    # Also match and restore an unclosed parenthesis, so the regex never rescans the same text.
    without_parens = F.regexp_replace(place, r"\([^)\n]*+\)|(\([^\n]*+)", "$1")
    first_location = strip(F.regexp_extract(without_parens, r"\A[^/,]*+", 0))
    city = F.coalesce(
        matched_city, F.when(first_location != "", title_case(first_location))
    )
    return F.coalesce(
        F.when(~lookup_key.isin(*MISSING_LOCATION_MARKERS), city), F.lit(UNKNOWN)
    )


def country_of(city: Column, countries: LabelGroups = COUNTRY_CITIES) -> Column:
    """Look up the country of a canonical ``city``, defaulting to ``Other``."""
    return F.coalesce(lookup_label(city, countries), F.lit(OTHER))
