"""Parquet table definitions with explicit schemas. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from hirelens.storage.files import Location, join
from hirelens.vocabulary import HEADER_VARIANTS

RAW_COLUMNS = tuple(HEADER_VARIANTS)
CLEANED_COLUMNS = (*RAW_COLUMNS, "country", "salary_usd", "salary_band", "skill_count")

_ROW_GROUP_BYTES = 128 << 20


@dataclass(frozen=True)
class Table:
    """A table definition: its default name in a data directory, schema and optional key columns."""

    name: str
    schema: str
    key: tuple[str, ...] = ()

    def path_in(self, data_dir: str) -> str:
        return join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, path: str, spread: bool = False) -> DataFrame:
        """Read the table from ``path``, a Parquet file or directory.

        Set ``spread`` before expensive per-row work to repartition a table that has too few row
        groups to keep all cores busy. Larger tables are not repartitioned.
        """
        df = spark.read.schema(self.schema).parquet(str(path))
        return self._spread(df, path) if spread else df

    def load(
        self, spark: SparkSession, data_dir: str, spread: bool = False
    ) -> DataFrame:
        """Read the table from its default path in ``data_dir``."""
        return self.read(spark, self.path_in(data_dir), spread)

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream existing and new files from ``path``, repartitioning small micro-batches."""
        reader = spark.readStream.schema(self.schema)
        source_path = str(path)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if Location(spark, path).is_file():
            # The file source needs a directory or a glob, so express a single file as a glob.
            parent_dir, separator, file_name = source_path.rpartition("/")
            source_path = f"{parent_dir}{separator}{{{file_name}}}"
        return self._spread(reader.parquet(source_path), path, files_per_batch)

    def _spread(
        self, df: DataFrame, path: str, max_files: int | None = None
    ) -> DataFrame:
        spark = df.sparkSession
        num_cores = spark.sparkContext.defaultParallelism
        file_sizes = list(
            islice(
                Location(spark, path).file_sizes(),
                min(max_files or num_cores, num_cores),
            )
        )
        if (
            len(file_sizes) < num_cores
            and sum(file_sizes) < num_cores * _ROW_GROUP_BYTES
        ):
            return df.repartition(num_cores, *self.key)
        return df


EXTERNAL_POSTINGS = Table(
    "external_postings",
    "posting_id bigint, job_title_short string, job_title string, job_country string, "
    "job_location string, company_name string, job_skills string, salary_year_avg double, "
    "job_posted_date string, job_work_from_home boolean, job_no_degree_mention boolean, "
    "job_health_insurance boolean",
    key=("posting_id",),
)
RAW_POSTINGS = Table(
    "raw_postings", ", ".join(f"{name} string" for name in RAW_COLUMNS)
)
CSV_FILES = Table(
    "csv_files",
    "file_id bigint, file_name string, received_at timestamp_ntz, csv_text string",
    key=("file_id",),
)
CRAWLS = Table(
    "crawls",
    "crawl_id bigint, search_query string, max_pages int, source_portal string, "
    "started_at timestamp_ntz",
    key=("crawl_id",),
)
SEARCH_PAGES = Table(
    "search_pages",
    "page_id bigint, crawl_id bigint, page_no int, url string, fetched_at timestamp_ntz, "
    "http_status int, html string",
    key=("page_id",),
)
