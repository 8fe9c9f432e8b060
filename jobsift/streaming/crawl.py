"""Crawl records built incrementally while captures keep arriving.

Job-page captures arrive in the capture store over time, late ones and
retries included. The stream parses each capture once, when it arrives, and
appends a compact row (visit, attempt, status, page failure, record) to a
capture log. Pairing only ever looks at one run, so log and outcomes have a
folder for each run: a batch reads and replaces just the folders of the runs
its captures belong to, and never reads a page body again. A late attempt 2 or a late visit therefore replaces an earlier
outcome, an identical repeated capture changes nothing, and the records and
rejects views stay current.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators.crawl import job_records, outcomes_from, rejects
from jobsift.operators.pages import RECORD_FIELDS, page_outcomes, parse_pages
from jobsift.session import discard, exists, stored
from jobsift.sources.tables import DETAIL_FETCHES

LOG = (
    "capture_id bigint, visit_id bigint, url string, attempt int, fetched_at timestamp, "
    "status int, failure string, record map<string,string>, run_id bigint"
)
OUTCOME = "ordinal bigint, url string, shard bigint, status int, reason string, record map<string,string>, run_id bigint"


@dataclass(frozen=True)
class CrawlStreamPaths:
    captures: str
    links: str
    log: str
    outcomes: str
    checkpoint: str

    @classmethod
    def under(cls, root: str, captures: str) -> "CrawlStreamPaths":
        return cls(
            captures=captures,
            links=f"{root}/links",
            log=f"{root}/capture_log",
            outcomes=f"{root}/outcomes",
            checkpoint=f"{root}/checkpoint",
        )


def _dealt(rows: DataFrame) -> DataFrame:
    """Rows of one run in one task, so that its folder gets one file; Spark splits only very large runs."""
    return rows.hint("rebalance", "run_id")


def _write_outcomes(outcomes: DataFrame, path: str) -> None:
    (
        _dealt(outcomes)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )


def _compact(captures: DataFrame) -> DataFrame:
    # A batch is no table of files, so copies are dropped once pages have become records.
    pages = page_outcomes(parse_pages(captures, RECORD_FIELDS)).select("capture_id", "failure", "record").dropDuplicates(["capture_id"])
    meta = captures.select("capture_id", "run_id", "visit_id", "url", "attempt", "fetched_at", "status").dropDuplicates(
        ["capture_id"]
    )
    return meta.join(pages, "capture_id", "left")


def _refresh(links: DataFrame, paths: CrawlStreamPaths, touched: DataFrame) -> None:
    """Work out the outcomes of the ``touched`` runs (run_id) anew from the capture log."""
    runs = [r["run_id"] for r in touched.distinct().collect()]
    if runs or not exists(links.sparkSession, paths.outcomes):
        # Runs are folders of the log, so files of other runs are not read.
        of_runs = F.col("run_id").isin(runs)
        log = _logged(links.sparkSession, paths.log).where(of_runs).dropDuplicates(["capture_id"])
        _write_outcomes(outcomes_from(links.where(of_runs), log, log.where(F.col("status") == 200)), paths.outcomes)


def _changed_runs(links: DataFrame, before: DataFrame) -> DataFrame:
    """The runs whose links are not the same as before."""
    state = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("ordinal", "href")).alias("content")]
    now, then = (table.groupBy("run_id").agg(*state) for table in (links, before))
    return now.join(then, ["run_id", "n", "content"], "left_anti").select("run_id")


def run_crawl_stream(
    spark: SparkSession,
    links: DataFrame,
    paths: CrawlStreamPaths,
    max_files_per_batch: int | None = None,
) -> None:
    """Process every capture file in the store that is not processed yet, then stop.

    ``links`` are the runs' link occurrences (crawl_listing_links), read whole. A restart
    works out anew only the runs whose links changed.
    """
    links = stored(links.select("run_id", "ordinal", "href"), "stream-links")
    before = spark.read.schema(links.schema).parquet(paths.links) if exists(spark, paths.links) else links.limit(0)
    _refresh(links, paths, _changed_runs(links, before))
    # Written last: a start that breaks off before this finds the same changes again.
    links.write.mode("overwrite").parquet(paths.links)

    def batch(df: DataFrame, batch_id: int) -> None:
        # A replayed batch logs its captures again; readers of the log take each once.
        _dealt(_compact(df)).write.mode("append").partitionBy("run_id").parquet(paths.log)
        _refresh(links, paths, df.select("run_id"))

    reader = spark.readStream.schema(DETAIL_FETCHES)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    query = (
        reader.parquet(paths.captures)
        .writeStream.foreachBatch(batch)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    discard(links)


def _logged(spark: SparkSession, path: str) -> DataFrame:
    """The capture log, empty before the first capture."""
    return spark.read.schema(LOG).parquet(path) if exists(spark, path) else spark.createDataFrame([], LOG)


def stream_outcomes(spark: SparkSession, paths: CrawlStreamPaths) -> DataFrame:
    return spark.read.schema(OUTCOME).parquet(paths.outcomes)


def stream_records(spark: SparkSession, paths: CrawlStreamPaths) -> DataFrame:
    return job_records(stream_outcomes(spark, paths))


def stream_rejects(spark: SparkSession, paths: CrawlStreamPaths) -> DataFrame:
    return rejects(stream_outcomes(spark, paths))
