"""Test Arrow batching and Python worker memory usage on synthetic HTML pages."""

from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from hirelens.sources import pages
from tests.awkward import CARD_OPEN_TAG
from tests.support import assert_rows_equal, write_tables

ARROW_MAX_BYTES_PER_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def default_limit(spark):
    spark.conf.unset(ARROW_MAX_BYTES_PER_BATCH_KEY)
    yield
    spark.conf.unset(ARROW_MAX_BYTES_PER_BATCH_KEY)


def test_cards_keep_their_page_id_in_large_batch(spark):
    spark.conf.set(ARROW_MAX_BYTES_PER_BATCH_KEY, "32m")
    html = F.when(
        F.col("id") % 7 != 0,
        F.concat(F.lit(f"{CARD_OPEN_TAG}<h2>"), "id", F.lit("</h2>")),
    )
    pages_df = spark.range(300, numPartitions=1).select(
        F.col("id").alias("page_id"), html
    )
    titles_df = pages.extract_postings(pages_df.toDF("page_id", "html")).select(
        "page_id", "job_title"
    )
    assert_rows_equal(
        titles_df, [(page_id, str(page_id)) for page_id in range(300) if page_id % 7]
    )
    assert spark.conf.get(ARROW_MAX_BYTES_PER_BATCH_KEY) == "32m"


@pytest.fixture(scope="module")
def long_crawl(spark, tmp_path_factory) -> tuple[str, range]:
    """Write one crawl with about 5 MB of cards per core; return its data directory and page IDs."""
    page_ids = range(1, 640 * spark.sparkContext.defaultParallelism)
    crawl_time = datetime(2024, 7, 1)
    crawl_fields = dict(
        crawl_id=1, search_query="data", source_portal="Portal", started_at=crawl_time
    )
    page_fields = dict(
        crawl_id=1,
        url="https://portal.example/",
        fetched_at=crawl_time,
        http_status=200,
    )
    page_rows = [
        dict(
            page_fields,
            page_id=page_id,
            page_no=page_id,
            html=f"{CARD_OPEN_TAG}<h2>{page_id:x<8000}</h2>",
        )
        for page_id in page_ids
    ]
    crawl_rows = [dict(crawl_fields, max_pages=len(page_ids))]
    data_dir = tmp_path_factory.mktemp("long_crawl")
    return write_tables(data_dir, search_pages=page_rows, crawls=crawl_rows), page_ids


@pytest.fixture
def few_cards_held(spark, monkeypatch):
    """Allow large input batches, and fail any task whose worker buffers over 2 MB of cards."""
    spark.conf.set(ARROW_MAX_BYTES_PER_BATCH_KEY, "64m")
    original_read = pages.read_by_each
    allocated_bytes = []

    def read_with_memory_check(html, layouts):
        allocated_bytes.append(pa.total_allocated_bytes())
        if allocated_bytes[-1] - allocated_bytes[0] > 2 << 20:
            raise MemoryError(
                f"{allocated_bytes[-1] - allocated_bytes[0]} bytes of cards are held"
            )
        return original_read(html, layouts)

    monkeypatch.setattr(pages, "read_by_each", read_with_memory_check)
