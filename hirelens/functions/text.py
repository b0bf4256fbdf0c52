"""Unicode-aware text expressions.

Spark's ``trim``, ``\\s`` and ``initcap`` recognise only ASCII whitespace, but scraped text often
contains non-breaking spaces and punctuation inside words.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters and the four ASCII separators U+001C to U+001F.
_SPACES = r"\p{IsWhite_Space}\x1c-\x1f"
SPACE = f"[{_SPACES}]"
_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
# Maps each accented Latin letter to its base letter.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x180))
    if not unicodedata.is_normalized("NFD", letter)
}

LabelGroups = Mapping[str, Iterable[str]]


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    non_space = f"[^{_SPACES}]"
    return F.regexp_extract(text, f"(?s){non_space}(?:.*{non_space})?", 0)


def tidy(text: Column) -> Column:
    """Collapse whitespace runs to a single space and trim; null becomes an empty string."""
    return F.coalesce(F.trim(F.regexp_replace(text, f"{SPACE}++", " ")), F.lit(""))


def title_case(text: Column) -> Column:
    """Capitalise every run of cased letters, so that ``node.js`` becomes ``Node.Js``."""
    # initcap splits words only on spaces, so insert a temporary space before each run.
    spaced = F.regexp_replace(text, f"{_CASED}++", " $0")
    return F.regexp_replace(F.initcap(spaced), f" (?={_CASED})", "")


def strip_accents(text: Column) -> Column:
    """Remove accents from Latin letters, handling both precomposed and combining forms."""
    translated = F.translate(
        text, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return F.regexp_replace(translated, r"\p{InCombiningDiacriticalMarks}", "")


def comma_pieces(text: Column) -> Column:
    """Split comma-separated text into trimmed, non-blank items."""
    non_separator = f"[^,{_SPACES}]"
    return find_all(text, f"{non_separator}(?:[^,]*{non_separator})?")


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all matches of ``pattern``, or of the given capture group, as an array."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def lookup_label(member: Column, groups: LabelGroups) -> Column:
    """Return the label of the group containing ``member``, or null if there is none."""
    label_by_member = {name: label for label, names in groups.items() for name in names}
    return F.try_element_at(
        nested_literal(label_by_member, "map<string,string>"), member
    )


def fingerprint(*values: Column) -> Column:
    """Compute a SHA-256 row hash that distinguishes nulls from empty strings."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts += [F.coalesce(F.octet_length(text), F.lit(-1)).cast("string"), text]
    return F.unhex(F.sha2(F.concat_ws(":", *parts), 256))


def extract_words(text: Column) -> Column:
    """Tokenise ``text`` into lowercase runs of letters; null gives an empty array."""
    return find_all(F.lower(F.coalesce(text, F.lit(""))), r"[\p{L}\p{M}]++")


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a literal column of ``data_type``.

    A single JSON literal is constant-folded by the optimiser and is much faster to build than one
    literal per entry.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)
