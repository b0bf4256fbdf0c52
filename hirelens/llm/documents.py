"""Column expressions for document keys and hash-based fold assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """Return a composite key of ``doc_id`` and the text hash, since ids may be null or duplicated.

    The key is never null, and sorts by id with null ids first.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("version")).alias("document")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return the ``document`` key, with each row nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``; false for null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
