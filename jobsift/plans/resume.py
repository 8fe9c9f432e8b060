"""A crawl that can stop at any point and resume without losing or repeating records.

The work is cut into parts: a group of runs, and of these the links whose URL falls into
one of ``PARTS`` hash ranges. There are no more groups than ``RUN_GROUPS``, however many
runs there are. A part is one Spark job that writes to a folder of its own, which Spark
marks as complete (``_SUCCESS``) when all of it is there. The outcomes in complete folders
are the only record of progress: a restart takes them as they are and picks the captures of
the other links before any page is parsed, and what a stopped job left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import crawl as crawl_ops
from jobsift.operators.links import crawl_listing_links
from jobsift.session import discard, stored, work_dir
from jobsift.sources.tables import Tables

#: Parts of a group of runs, and groups. More of them lose less work in a stop, but each part reads its runs' captures.
PARTS = 2
RUN_GROUPS = 4
OUTCOMES = "run_id bigint, ordinal bigint, url string, shard bigint, status int, reason string, record map<string,string>"


def finished_parts(spark: SparkSession, root: str) -> dict[tuple[int, int], str]:
    """The folder of each complete part, by the first run of its group and its hash range."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/run=*/part=*/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    folders = sorted(mark.getPath().getParent().toString() for mark in found)
    return {tuple(int(name.split("=")[1]) for name in folder.split("/")[-3:-1]): folder for folder in folders}


def _part(url: Column) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(PARTS)).cast("int")


def crawl_parts(spark: SparkSession, data_dir: str, root: str, at_most: int | None = None) -> int:
    """Crawl up to ``at_most`` of the parts that are not complete yet; returns how many it did."""
    t = Tables(spark, data_dir)
    links = stored(crawl_listing_links(t.crawl_runs, t.listing_fetches).withColumn("part", _part(F.col("href"))), "links-to-crawl")
    finished = crawled_outcomes(spark, root).select("run_id", _part(F.col("url")).alias("part"))
    # PARTS rows for each run at most.
    todo = links.select("run_id", "part").distinct().join(finished.distinct(), ["run_id", "part"], "left_anti").collect()
    together = max(1, -(-len({row["run_id"] for row in todo}) // RUN_GROUPS))
    runs = {part: sorted(row["run_id"] for row in todo if row["part"] == part) for part in range(PARTS)}
    work = sorted((found[k : k + together], part) for part, found in runs.items() for k in range(0, len(found), together))
    for group, part in work[:at_most]:
        of_group = F.col("run_id").isin(group)
        detail = t.detail_fetches.where(of_group & (_part(F.col("url")) == part))
        outcomes = crawl_ops.crawl_outcomes(links.where(of_group & (F.col("part") == part)).drop("part"), detail)
        outcomes.write.parquet(f"{root}/run={group[0]}/part={part}/{uuid.uuid4().hex}")
    discard(links)
    return len(work[:at_most])


def crawled_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The outcomes in all complete parts."""
    folders = list(finished_parts(spark, root).values())
    return spark.read.schema(OUTCOMES).parquet(*folders) if folders else spark.createDataFrame([], OUTCOMES)


def resume_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl, stop after the first part, restart, and return the final jobs store.

    The store is every stored_jobs row once plus every new record once; the
    rejects of the finished crawl are written beside it.
    """
    root = work_dir(spark, "resumable-crawl")
    crawl_parts(spark, data_dir, f"{root}/outcomes", at_most=1)
    crawl_parts(spark, data_dir, f"{root}/outcomes")
    outcomes = crawled_outcomes(spark, f"{root}/outcomes")
    crawl_ops.rejects(outcomes).write.parquet(f"{root}/rejects")
    new = crawl_ops.job_records(outcomes).select("run_id", "shard", "ordinal", "url", "record")
    return Tables(spark, data_dir).stored_jobs.select("run_id", "shard", "ordinal", "url", "record").unionByName(new)
