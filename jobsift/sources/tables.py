"""Explicit schemas and readers for the crawl's stored tables.

Every table is read with its schema stated up front, so a file with drifted
or missing columns fails loudly at the scan instead of deep in a job, and the
Parquet scan can prune columns and push filters without inferring anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampType()
_HEADERS = T.MapType(_S, _S)
_RECORD = T.MapType(_S, _S)

CRAWL_RUNS = T.StructType(
    [
        T.StructField("run_id", _L),
        T.StructField("site", _S),
        T.StructField("url_template", _S),
        T.StructField("first_page", _L),
        T.StructField("end_page", _L),
        T.StructField("started_at", _TS),
        T.StructField("note", _S),
    ]
)

LISTING_FETCHES = T.StructType(
    [
        T.StructField("capture_id", _L),
        T.StructField("run_id", _L),
        T.StructField("page", _L),
        T.StructField("url", _S),
        T.StructField("attempt", _I),
        T.StructField("fetched_at", _TS),
        T.StructField("status", _I),
        T.StructField("error", _S),
        T.StructField("headers", _HEADERS),
        T.StructField("body", T.BinaryType()),
    ]
)

DETAIL_FETCHES = T.StructType(
    [
        T.StructField("capture_id", _L),
        T.StructField("run_id", _L),
        T.StructField("visit_id", _L),
        T.StructField("url", _S),
        T.StructField("attempt", _I),
        T.StructField("fetched_at", _TS),
        T.StructField("stored_at", _TS),
        T.StructField("status", _I),
        T.StructField("error", _S),
        T.StructField("headers", _HEADERS),
        T.StructField("body", T.BinaryType()),
    ]
)

STORED_JOBS = T.StructType(
    [
        T.StructField("run_id", _L),
        T.StructField("shard", _L),
        T.StructField("ordinal", _L),
        T.StructField("url", _S),
        T.StructField("record", _RECORD),
        T.StructField("stored_at", _TS),
    ]
)

EXPORT_FILES = T.StructType(
    [
        T.StructField("path", _S),
        T.StructField("modified_at", _TS),
        T.StructField("content", _S),
    ]
)

QUEUE_MESSAGES = T.StructType(
    [
        T.StructField("delivery_id", _L),
        T.StructField("run", _L),
        T.StructField("seq", _L),
        T.StructField("published_at", _TS),
        T.StructField("received_at", _TS),
        T.StructField("body", T.BinaryType()),
    ]
)

SCHEMAS = {
    "crawl_runs": CRAWL_RUNS,
    "listing_fetches": LISTING_FETCHES,
    "detail_fetches": DETAIL_FETCHES,
    "stored_jobs": STORED_JOBS,
    "export_files": EXPORT_FILES,
    "queue_messages": QUEUE_MESSAGES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """The crawl's tables under one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
