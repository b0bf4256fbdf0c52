"""Extract job cards from a table of stored search result pages.

Real pages are not well-formed XML, so they are parsed in Python. Only the ``html`` column is sent
to the Python workers, in Arrow batches; the extracted text is cleaned with column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import comma_pieces, strip
from hirelens.sources import markup
from hirelens.sources.markup import Card, CardLayout, read_by_each
from hirelens.vocabulary import MAX_DESCRIPTION_LENGTH, NOT_AVAILABLE

CARD_FIELDS = (
    "job_title",
    "company_name",
    "location",
    "salary",
    "required_skills",
    "experience_level",
    "job_description",
    "posting_date",
    "source_url",
)

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 << 20
_PAGES_PER_BATCH = 64

# Pickle the card parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)


def parse_cards_by_layout(pages: DataFrame, layouts: Sequence[CardLayout]) -> Column:
    """Parse ``html`` into one array of card structs per layout. Null HTML yields no cards.

    Spark's default Arrow batch holds thousands of pages and can only be limited per session. This
    sets a byte limit on the session of ``pages`` unless one is already configured. Regardless of
    the limit, the UDF yields results in small chunks instead of buffering a whole batch of cards.
    """
    conf = pages.sparkSession.conf
    if not conf.get(_ARROW_BATCH_BYTES_KEY, None):
        conf.set(_ARROW_BATCH_BYTES_KEY, _MAX_BATCH_BYTES)
    *text_fields, details_field = Card._fields
    fields_ddl = (
        "".join(f"{name}: string, " for name in text_fields)
        + f"{details_field}: array<string>"
    )
    card_type = pa.struct(
        [
            *((name, pa.string()) for name in text_fields),
            (details_field, pa.list_(pa.string())),
        ]
    )

    @F.arrow_udf(f"array<array<struct<{fields_ddl}>>>")
    def job_cards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _PAGES_PER_BATCH):
                chunk = batch.slice(start, _PAGES_PER_BATCH)
                decoded_pages = (
                    (page.as_py() or b"").decode(errors="replace") for page in chunk
                )
                parsed_cards = [read_by_each(page, layouts) for page in decoded_pages]
                yield pa.array(parsed_cards, pa.list_(pa.list_(card_type)))

    return job_cards(F.col("html").cast("binary"))


def explode_cards(pages: DataFrame, *keep: str) -> DataFrame:
    """Explode ``cards`` into rows with the ``keep`` columns, ``card_no`` and ``CARD_FIELDS``."""
    card = F.col("card")
    field_exprs = {
        "job_title": card["title"],
        "company_name": card["company"],
        "location": card["location"],
        "salary": card["salary"],
        "required_skills": F.nullif(
            F.array_join(comma_pieces(card["skills"]), ", "), F.lit("")
        ),
        "experience_level": F.get(
            F.array_except(card["details"], F.lit(["", NOT_AVAILABLE])), 0
        ),
        "job_description": F.substring(card["description"], 1, MAX_DESCRIPTION_LENGTH),
        "posting_date": card["posted"],
        "source_url": F.when(card["href"] != "", strip(card["href"])),
    }
    cards_df = pages.select(
        *keep, F.posexplode_outer("cards").alias("position", "card")
    )
    return cards_df.filter(F.col("position").isNotNull()).select(
        *keep,
        (F.col("position") + 1).alias("card_no"),
        *(
            F.coalesce(field_exprs[name], F.lit(NOT_AVAILABLE)).alias(name)
            for name in CARD_FIELDS
        ),
    )


def extract_postings(
    pages: DataFrame,
    layout: CardLayout = CardLayout(),
    keep: tuple[str, ...] = ("page_id",),
) -> DataFrame:
    """Return one row per job card that has a title, filling missing fields with ``N/A``."""
    cards = parse_cards_by_layout(pages, [layout])[0]
    return explode_cards(pages.select(*keep, cards.alias("cards")), *keep)


def extract_job_cards(pages: DataFrame, layout: CardLayout = CardLayout()) -> DataFrame:
    """Return the title and URL of every job card."""
    return extract_postings(pages, layout).select(
        "page_id", "card_no", "job_title", "source_url"
    )
