"""A stopped crawl goes on where it was; a merge leaves the history it doesn't touch alone."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobsift.operators.crawl import job_records, rejects
from jobsift.operators.store import HISTORY, posting_history_scd2
from jobsift.plans import resume, store
from jobsift.plans.crawl import crawl_outcomes, quarantine_failures


def _rows(df):
    return Counter((r["run_id"], r["ordinal"], r["url"], str(sorted(r["record"].items()) if "record" in r else r["reason"])) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_finished_pages_are_not_parsed_again(spark, data_root, folder):
    data, root = f"{data_root}/{folder}", tempfile.mkdtemp(prefix="resume-test-")
    assert resume.crawl_parts(spark, data, f"{root}/outcomes", at_most=1) == 1
    ((run, part), first), = resume.finished_parts(spark, f"{root}/outcomes").items()
    # From now on the pages of that part are gone: were they parsed again, their records would be lost.
    later = f"{root}/later"
    for name in os.listdir(data):
        os.makedirs(later, exist_ok=True)
        os.symlink(f"{data}/{name}", f"{later}/{name}") if not name.startswith("detail_fetches") else None
    done = (F.col("run_id") == run) & (F.pmod(F.xxhash64("url"), F.lit(resume.PARTS)) == part)
    spark.read.parquet(f"{data}/detail_fetches.parquet").where(~done).write.parquet(f"{later}/detail_fetches.parquet")
    # What a stopped job leaves: files without the mark of completeness.
    open_part = f"{root}/outcomes/run={run}/part={1 - part}/stopped"
    spark.read.parquet(first).write.parquet(open_part)
    os.remove(f"{open_part}/_SUCCESS")
    assert resume.crawl_parts(spark, later, f"{root}/outcomes") > 0
    assert resume.crawl_parts(spark, later, f"{root}/outcomes") == 0
    outcomes = resume.crawled_outcomes(spark, f"{root}/outcomes")
    assert _rows(job_records(outcomes)) == _rows(job_records(crawl_outcomes(spark, data)))
    assert _rows(rejects(outcomes)) == _rows(quarantine_failures(spark, data))


def test_resumed_store_holds_everything_once(spark, sf0001):
    columns = ["run_id", "shard", "ordinal", "url", "record"]
    stored = spark.read.parquet(f"{sf0001}/stored_jobs.parquet").select(columns)
    wanted = stored.unionByName(job_records(crawl_outcomes(spark, sf0001)).select(columns))
    assert _rows(resume.resume_crawl(spark, sf0001)) == _rows(wanted)


def test_a_merge_rewrites_only_the_buckets_it_touches(spark):
    runs = spark.createDataFrame([(1, "2026-01-01"), (2, "2026-01-02"), (3, "2026-01-03")], "run_id long, day string")
    runs = runs.select("run_id", F.col("day").cast("timestamp").alias("started_at"))
    columns = "run_id long, shard long, ordinal long, url string, record map<string,string>, stored_at timestamp"
    rows = [(1, 1, i, f"https://s/{i}", {"a": str(i)}, None) for i in range(60)] + [(2, 1, 1, "https://s/7?x", {"a": "new"}, None), (3, 1, 2, "https://s/7", {"a": "7"}, None)]
    table = f"{tempfile.mkdtemp(prefix='history-test-')}/history"
    files = lambda: {(r[0], r[1]) for r in spark.read.parquet(table).select("_metadata.file_path", "_metadata.file_modification_time").distinct().collect()}
    seen = []
    for run in (1, 2, 3):
        store.merge_into_history(table, spark.createDataFrame([r for r in rows if r[0] == run], columns), runs, buckets=8)
        seen.append(files())
    assert len(seen[0]) == 8 and len(seen[0] & seen[1] & seen[2]) == 7 and len(seen[2]) == 8
    key = lambda df: Counter(str(r) for r in df.select([c.split()[0] for c in HISTORY.split(", ")]).collect())
    assert key(store.read_history(spark, table)) == key(posting_history_scd2(spark.createDataFrame(rows, columns), runs))


def test_many_runs_are_crawled_in_few_parts(spark, sf0001, tmp_path):
    copies = spark.range(9).select((F.col("id") * 1000).alias("shift"))
    for name in ("crawl_runs", "listing_fetches", "detail_fetches"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        moved = {c: F.col(c) + F.col("shift") * 1000 for c in table.columns if c in ("capture_id", "visit_id")} | {"run_id": F.col("run_id") + F.col("shift")}
        table.crossJoin(copies).withColumns(moved).select(table.columns).write.parquet(f"{tmp_path}/{name}.parquet")
    done = resume.crawl_parts(spark, str(tmp_path), f"{tmp_path}/outcomes", at_most=3)
    assert done == 3
    done += resume.crawl_parts(spark, str(tmp_path), f"{tmp_path}/outcomes")
    assert done <= resume.PARTS * resume.RUN_GROUPS + 2  # a stop may leave groups of another size
    assert _rows(job_records(resume.crawled_outcomes(spark, f"{tmp_path}/outcomes"))) == _rows(job_records(crawl_outcomes(spark, str(tmp_path))))


def test_many_runs_make_few_merges(spark, tmp_path, monkeypatch):
    runs = spark.range(1, 21).select(F.col("id").alias("run_id"), F.timestamp_seconds(F.col("id") * 1000).alias("started_at"))
    empty = [F.lit(None).cast("string").alias(c) for c in ("site", "url_template", "note")] + [F.lit(1).cast("long").alias(c) for c in ("first_page", "end_page")]
    runs.select("*", *empty).write.parquet(f"{tmp_path}/crawl_runs.parquet")
    rows = runs.crossJoin(spark.range(6).select(F.col("id").alias("p"))).select(
        "run_id", F.lit(1).cast("long").alias("shard"), F.col("p").alias("ordinal"), F.format_string("https://s/%d", "p").alias("url"),
        F.create_map(F.lit("a"), F.floor(F.col("run_id") / (F.col("p") + 1)).cast("string")).alias("record"), F.col("started_at").alias("stored_at"),
    )
    rows.write.parquet(f"{tmp_path}/stored_jobs.parquet")
    merges, merge = [], store.merge_into_history
    monkeypatch.setattr(store, "merge_into_history", lambda *given: merges.append(1) or merge(*given))
    key = lambda df: Counter(str(r) for r in df.select([c.split()[0] for c in HISTORY.split(", ")]).collect())
    assert key(store.posting_history_scd2(spark, str(tmp_path))) == key(posting_history_scd2(rows, runs))
    assert len(merges) <= store.HISTORY_MERGES
