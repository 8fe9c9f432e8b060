"""The lasting jobs store: one folder that every crawl run is added to.

The store is a Parquet table of records (run_id, shard, ordinal, url, record, stored_at).
Adding a run appends new files and leaves those already there untouched; anyone can
read the store alone, and any later session can go on adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.text import posting_url
from jobsift.operators.crawl import crawl_outcomes, job_records
from jobsift.plans.crawl import _links
from jobsift.session import discard, exists, stored, work_dir
from jobsift.sources.tables import STORED_JOBS, Tables

GROWTH = "run_id bigint, n_before bigint, n_added bigint, n_after bigint, n_new_postings bigint"


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Every record added to ``store`` so far."""
    return spark.read.schema(STORED_JOBS).parquet(store)


def _append(records: DataFrame, store: str) -> None:
    records.select([F.col(f.name).cast(f.dataType) for f in STORED_JOBS.fields]).write.mode("append").parquet(store)


def add_runs(store: str, run_ids: list[int], records: DataFrame) -> list[Row]:
    """Append the ``records`` (run_id, shard, ordinal, url, record) of these runs, one run after another; what each added.

    Duplicates are kept. A run without records leaves the store as it is. The store is read
    once for all runs: a posting is new in the first run that has it, if the store did not.
    """
    spark = records.sparkSession
    turns = F.broadcast(spark.createDataFrame([(run_id, turn) for turn, run_id in enumerate(run_ids)], "run_id bigint, turn int"))
    before = read_store(spark, store)
    size = before.count()
    urls = records.join(turns, "run_id").select("turn", posting_url(F.col("url")).alias("posting_url"))
    first = urls.groupBy("posting_url").agg(F.min("turn").alias("turn"))
    new = first.join(before.select(posting_url(F.col("url")).alias("posting_url")), "posting_url", "left_anti")
    # Two rows for each run at most.
    n_added = {r["turn"]: r["count"] for r in urls.groupBy("turn").count().collect()}
    n_new = {r["turn"]: r["count"] for r in new.groupBy("turn").count().collect()}
    gains = []
    for turn, run_id in enumerate(run_ids):
        added = n_added.get(turn, 0)
        if added:
            _append(records.where(F.col("run_id") == run_id).withColumn("stored_at", F.current_timestamp()), store)
        gains.append(Row(run_id=run_id, n_before=size, n_added=added, n_after=size + added, n_new_postings=n_new.get(turn, 0)))
        size += added
    return gains


def add_run(store: str, run_id: int, records: DataFrame) -> Row:
    """``add_runs`` for a single run."""
    return add_runs(store, [run_id], records)[0]


def grow_jobs_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Add every crawled run to the jobs store, oldest first; what each run added.

    ``store`` is a folder (default: a fresh one). If there is none yet, it begins with the
    records of earlier crawls.
    """
    t = Tables(spark, data_dir)
    store = store or f"{work_dir(spark, 'jobs-store')}/jobs"
    if not exists(spark, store):
        _append(t.stored_jobs, store)
    links = stored(_links(t), "run-links")
    records = stored(job_records(crawl_outcomes(links, t.detail_fetches)), "run-records", by="run_id")
    # One row per run: as small as crawl_runs.
    runs = t.crawl_runs.join(links, "run_id", "left_semi").orderBy("started_at", "run_id").select("run_id").collect()
    gains = add_runs(store, [run["run_id"] for run in runs], records)
    discard(links, records)
    return spark.createDataFrame(gains, GROWTH)
