"""Column expressions for parsing CSV text stored in a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions.text import find_all
from hirelens.vocabulary import MISSING_MARKERS

# An opening quote is recognised only at the start of a cell. Possessive quantifiers avoid
# backtracking and stack overflows on large inputs.
_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_BOM = r"\A\x{FEFF}"
_RECORD = rf"(?:{_BOM})?+({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping the byte-order mark, line endings and empty lines."""
    return F.array_remove(find_all(text, _RECORD, 1), "")


def split_raw_cells(record: Column) -> Column:
    """Split a record into cells, preserving quotes."""
    return find_all(F.concat(F.lit(","), record), f",((?:{_QUOTED})?+[^,]*+)", 1)


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cells without trimming whitespace."""
    return F.transform(split_raw_cells(record), _unquote)


def is_quoted(cell: Column) -> Column:
    return cell.startswith('"') & cell.endswith('"')


def null_if_missing_marker(cell: Column) -> Column:
    """Replace a cell with null if it exactly matches a missing-value marker such as ``N/A``."""
    return F.when(~cell.isin(*MISSING_MARKERS), cell)


def _unquote(cell: Column) -> Column:
    content = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return F.when(
        is_quoted(cell), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
