"""Files on disk: publishing from folders, salvage of broken files, the growing jobs store."""

import json
import os
import random
import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from jobsift.plans import exports, growth
from jobsift.plans.crawl import crawl_job_records, crawl_listing_links


def test_crawled_files_are_published_from_disk(spark, sf0001):
    value = lambda r: (r["run_id"], r["filename"], json.dumps(json.loads(r["content"]), sort_keys=True))
    written = [value(r) for r in exports.crawl_to_shard_files(spark, sf0001).collect() if r["filename"] != "jobs.json"]
    sent = exports.publish_export_folder(spark, sf0001).collect()
    assert written and sorted(map(value, sent)) == sorted(written)
    for run in {r["run_id"] for r in sent}:
        names = [r["filename"] for r in sorted(sent, key=lambda r: r["seq"]) if r["run_id"] == run]
        assert names == sorted(names)


def test_a_name_no_file_can_have_does_not_stop_the_others(spark):
    names = ["n" * 300, "a\0b", "a.json", "trống.json"]
    latest = spark.createDataFrame([(n, "" if n[0] == "t" else "x\r\n") for n in names], "filename string, content string")
    root = tempfile.mkdtemp(prefix="restore-test-")
    found = exports.restored_files(latest, root).collect()
    assert sorted(map(tuple, found)) == [("a.json", 3, "x\r\n"), ("trống.json", 0, "")]
    assert {r["filename"] for r in spark.read.parquet(f"{root}/unwritable").collect()} == set(names[:2])


def _rows(df):
    return Counter((r["run_id"], r["ordinal"], r["url"], tuple(sorted(r["record"].items()))) for r in df.collect())


def test_the_jobs_store_grows_run_by_run(spark, sf0001):
    store = f"{tempfile.mkdtemp(prefix='store-test-')}/jobs"
    begun = _rows(spark.read.parquet(f"{sf0001}/stored_jobs.parquet"))
    crawled = _rows(crawl_job_records(spark, sf0001))
    runs = {r["run_id"] for r in crawl_listing_links(spark, sf0001).select("run_id").distinct().collect()}
    size = sum(begun.values())
    for session in (1, 2):  # a later session adds its runs to the same store
        files = spark.read.parquet(store).select("_metadata.file_path", "_metadata.file_modification_time").distinct().collect() if session > 1 else []
        gains = growth.grow_jobs_store(spark, sf0001, store).collect()
        assert {g["run_id"] for g in gains} == runs
        for g in gains:
            assert g["n_before"] == size and g["n_after"] == g["n_before"] + g["n_added"]
            size = g["n_after"]
            assert session == 1 or g["n_new_postings"] == 0
        assert _rows(growth.read_store(spark, store)) == begun + Counter({k: session * n for k, n in crawled.items()})
        after = spark.read.parquet(store).select("_metadata.file_path", "_metadata.file_modification_time").distinct().collect()
        assert set(files) < set(after)
        assert growth.read_store(spark, store).where(F.col("stored_at").isNull()).count() == 0


def test_new_postings_are_counted_once(spark):
    store = f"{tempfile.mkdtemp(prefix='store-test-')}/jobs"
    columns = "run_id long, shard long, ordinal long, url string, record map<string,string>"
    rows = lambda run, urls: spark.createDataFrame([(run, 0, i, u, {}) for i, u in enumerate(urls)], columns)
    growth._append(rows(1, ["https://s/a?x=1"]).withColumn("stored_at", F.current_timestamp()), store)
    assert tuple(growth.add_run(store, 2, rows(2, ["https://s/a", "https://s/b#1", "https://s/b"]))) == (2, 1, 3, 4, 1)
    assert tuple(growth.add_run(store, 3, rows(3, []))) == (3, 4, 0, 4, 0)
    assert tuple(growth.add_run(store, 4, rows(4, ["https://s/c", "https://s/b"]))) == (4, 4, 2, 6, 1)


def test_runs_added_together_count_as_one_after_another(spark):
    store = f"{tempfile.mkdtemp(prefix='store-test-')}/jobs"
    columns = "run_id long, shard long, ordinal long, url string, record map<string,string>"
    rows = lambda run, urls: [(run, 0, i, f"https://s/{u}", {}) for i, u in enumerate(urls)]
    growth._append(spark.createDataFrame(rows(1, ["a?x=1"]), columns).withColumn("stored_at", F.current_timestamp()), store)
    records = spark.createDataFrame(rows(9, ["a", "b#1", "b"]) + rows(4, ["c", "b"]) + rows(5, ["c?y", "d"]), columns)
    assert [tuple(g) for g in growth.add_runs(store, [9, 3, 4, 5], records)] == [(9, 1, 3, 4, 1), (3, 4, 0, 4, 0), (4, 4, 2, 6, 1), (5, 6, 2, 8, 1)]
    assert growth.read_store(spark, store).count() == 8
