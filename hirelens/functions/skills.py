"""Parse skill lists into arrays and map skills to canonical names and categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions.text import (
    SPACE,
    LabelGroups,
    comma_pieces,
    nested_literal,
    find_all,
    lookup_label,
    strip,
    title_case,
)
from hirelens.vocabulary import (
    MISSING_SKILL_MARKERS,
    OTHER,
    SKILL_ALIASES,
    SKILL_CATEGORIES,
)

# All quantifiers are possessive, so lists of any length are matched without recursion.
_SINGLE_QUOTED = r"(?:[^'\\]++|\\.)*+"
_DOUBLE_QUOTED = r'(?:[^"\\]++|\\.)*+'
_ITEM = f"""(?:'{_SINGLE_QUOTED}'|"{_DOUBLE_QUOTED}"|[0-9]++|None)"""
_LIST_LITERAL = rf"(?s)\A{SPACE}*+\[\s*+(?:{_ITEM}\s*+(?:,\s*+|(?=\])))*+\]{SPACE}*+\z"
# Fast path: the most common literal format can be parsed with a simple split.
_PLAIN_LITERAL = r"\A\['[^'\\,]++'(?:, '[^'\\,]++')*+\]\z"
# In a valid literal, group 2 captures an item without its quotes. It is empty for None.
_ITEM_TEXT = rf"""(?s)[\[,]\s*+(['"]?+)((?<='){_SINGLE_QUOTED}|(?<="){_DOUBLE_QUOTED}|[0-9]*+)\1"""


def decode_list(text: Column) -> Column:
    """Parse a list literal such as ``['sql', 'excel']``, or comma-separated text, into an array.

    Order, case and duplicates are preserved; ``None`` and empty items are dropped. A malformed
    literal is treated as comma-separated text, including its brackets. The result is never null.
    """
    inner_text = F.substr(text, F.lit(3), F.length(text) - 4)
    items = F.array_remove(find_all(text, _ITEM_TEXT, 2), "")
    unescaped = F.transform(
        items, lambda item: F.regexp_replace(item, r"""\\(['"\\])""", "$1")
    )
    return (
        F.when(text.isNull(), empty_skill_array())
        .when(text.rlike(_PLAIN_LITERAL), F.split(inner_text, "', '"))
        .when(~text.rlike(_LIST_LITERAL), comma_pieces(text))
        .when(text.contains("\\"), unescaped)
        .otherwise(items)
    )


def normalise_skill_name(skill: Column, aliases: LabelGroups = SKILL_ALIASES) -> Column:
    """Map a skill to its canonical name, ignoring case. Unknown skills are title-cased."""
    trimmed = strip(skill)
    lowered_aliases = {
        name: map(str.lower, (name, *variants)) for name, variants in aliases.items()
    }
    return F.coalesce(
        lookup_label(F.lower(trimmed), lowered_aliases), title_case(trimmed)
    )


def standard_names(skills: Column, aliases: LabelGroups = SKILL_ALIASES) -> Column:
    """Normalise an array of skills to canonical names, dropping blank entries."""
    return F.array_remove(
        F.transform(skills, lambda skill: normalise_skill_name(skill, aliases)), ""
    )


def parse_skills(text: Column, aliases: LabelGroups = SKILL_ALIASES) -> Column:
    """Parse scraped skills text into canonical names; missing-value markers give an empty array."""
    is_missing = F.lower(strip(text)).isin(*MISSING_SKILL_MARKERS)
    return F.when(is_missing, empty_skill_array()).otherwise(
        standard_names(decode_list(text), aliases)
    )


def get_skill_category(
    skill: Column, categories: LabelGroups = SKILL_CATEGORIES
) -> Column:
    """Look up the technology category of ``skill`` by exact match, defaulting to ``Other``."""
    return F.coalesce(lookup_label(skill, categories), F.lit(OTHER))


def encode_skill_indices(skills: Column | str, vocabulary: Sequence[str]) -> Column:
    """Encode skills as sorted zero-based indices into a small vocabulary, dropping unknown ones."""
    index_map = nested_literal(
        {name: index for index, name in enumerate(vocabulary)}, "map<string,int>"
    )
    indices = F.transform(skills, lambda skill: F.try_element_at(index_map, skill))
    return F.sort_array(F.array_compact(indices))


def empty_skill_array() -> Column:
    """Return an empty ``array<string>`` column."""
    return F.array().cast("array<string>")
