"""Helpers for building small synthetic test corpora from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tests.support import create_df, write_table

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or nt ea ti st ou wh".split(),
    "de": "sch ung ein lich keit ge ber zu ie au ä ö ü tz pf ch ver heit en er".split(),
    "fr": "eau oi ai ou é è ç que ment tre eux elle aux ier vi pa le ré an on".split(),
}
# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "row document score toxic matches fingerprint lines kept tokens topic probability selected "
    "n_tokens count group word first copy place rule host path verdict vector a.b a`b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "?!",
    "x",
    "İß\u00a0中文 \N{ROCKET}\0",
    "a" * 30_000,
]


def random_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    lengths = rng.choices((1, 2, 3), k=num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Create a documents DataFrame with conflicting columns. Fields after ``text`` are optional."""
    return add_conflicting_columns(create_df(spark, rows, DOCUMENTS.schema))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def edge_case_documents(first_id: int) -> list[tuple]:
    """Return rows with edge-case texts, a null ID, an ID with two texts, and a duplicate row."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    duplicate_row = (first_id + 50, "this row is here twice over")
    rows += [(None, "a row without any id"), (first_id, "same id, other text")]
    return [*rows, duplicate_row, duplicate_row]


def write_corpus(data_dir: Path, **rows_by_table: Iterable) -> str:
    """Write all corpus tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table in (DOCUMENTS, LABELS, BENCHMARK, PAGES, EMBEDDINGS):
        write_table(
            Path(table.path_in(data_dir)),
            rows_by_table.get(table.name, []),
            table.schema,
        )
    return str(data_dir)
