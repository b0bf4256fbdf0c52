"""Table definitions for a corpus. Narrower numeric columns are upcast on read."""

from __future__ import annotations

from hirelens.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    key=("doc_id",),
)
LABELS = Table("labels", "doc_id bigint, quality bigint, toxic bigint", key=("doc_id",))
BENCHMARK = Table("benchmark", "item_id bigint, text string", key=("item_id",))
PAGES = Table("pages", "page_id bigint, url string, html string", key=("page_id",))
EMBEDDINGS = Table(
    "embeddings", "vec_id bigint, embedding array<double>", key=("vec_id",)
)
