"""Readers for the input tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import spread

# Input tables of a collection folder.
INPUT_TABLES = [
    "vehicle_raw", "book_raw", "crawl_requests", "listing_pages",
    "run_log", "feedback_responses", "export_files", "scrape_specs",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of ``<folder>/<name>.parquet``; filters and projections
    applied later are pushed into the Parquet reader by the optimizer."""
    return spark.read.parquet(table_path(folder, name))


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The same table as a stream of its files. A folder is watched for its part
    files, a single file among its neighbours by name."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", place.getName()).parquet(folder)


# The tables below feed CPU-heavy per-row work (regex parsing, HTML and file
# parsing). When a table arrives as fewer splits than there are task slots
# (one small file), it is hash-spread on its key first; a large table keeps
# its scan splits and gets no extra shuffle.


def vehicle_raw(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "vehicle_raw"), "crawl_id", "page", "position")


def book_raw(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "book_raw"), "crawl_id", "page", "position")


def crawl_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_requests")


def listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "listing_pages"), "page_id")


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_log")


def feedback_responses(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "feedback_responses"), "response_id")


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "export_files"), "path")


def scrape_specs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scrape_specs")
