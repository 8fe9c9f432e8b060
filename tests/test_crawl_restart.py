"""The streaming crawl keeps every record when it is started again."""

import os

from pyspark.sql import functions as F

from jobsift.operators.links import crawl_listing_links
from jobsift.plans.crawl import crawl_job_records
from jobsift.sources.tables import Tables
from jobsift.streaming.crawl import CrawlStreamPaths, run_crawl_stream, stream_records


def files(folder):
    return {str(f) for f in folder.rglob("*.parquet")}


def test_restart_with_and_without_new_captures(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    links = crawl_listing_links(t.crawl_runs, t.listing_fetches)
    paths = CrawlStreamPaths.under(f"file://{tmp_path}", captures=f"file://{tmp_path}/store")
    early = t.detail_fetches.where("capture_id % 3 <> 0")
    early.write.parquet(paths.captures)
    key = lambda df: sorted((r["run_id"], r["ordinal"], r["url"], sorted(r["record"].items())) for r in df.collect())
    run_crawl_stream(spark, links, paths)
    first = key(stream_records(spark, paths))
    written = files(tmp_path / "outcomes")
    run_crawl_stream(spark, links, paths)
    assert first and key(stream_records(spark, paths)) == first
    assert files(tmp_path / "outcomes") == written
    # One URL's late captures: outcomes of other groups stay as they are.
    url = t.detail_fetches.where("capture_id % 3 = 0").first()["url"]
    late = t.detail_fetches.where("capture_id % 3 = 0").withColumn("one", F.col("url") == url)
    late.where("one").drop("one").write.mode("append").parquet(paths.captures)
    run_crawl_stream(spark, links, paths)
    changed = {os.path.dirname(f) for f in written ^ files(tmp_path / "outcomes")}
    assert len(changed) == late.where("one").select("run_id").distinct().count()
    late.where("not one").drop("one").write.mode("append").parquet(paths.captures)
    run_crawl_stream(spark, links, paths)
    assert key(stream_records(spark, paths)) == key(crawl_job_records(spark, sf0001))


def test_links_that_appear_later_are_served_from_the_log(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    links = crawl_listing_links(t.crawl_runs, t.listing_fetches)
    paths = CrawlStreamPaths.under(f"file://{tmp_path}", captures=f"file://{tmp_path}/store")
    t.detail_fetches.write.parquet(paths.captures)
    run_crawl_stream(spark, links.limit(0), paths)
    assert stream_records(spark, paths).count() == 0
    run_crawl_stream(spark, links, paths)
    assert stream_records(spark, paths).count() == crawl_job_records(spark, sf0001).count() > 0


def test_a_batch_writes_one_file_for_each_run(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    paths = CrawlStreamPaths.under(f"file://{tmp_path}", captures=f"file://{tmp_path}/store")
    t.detail_fetches.write.parquet(paths.captures)
    run_crawl_stream(spark, crawl_listing_links(t.crawl_runs, t.listing_fetches), paths)
    runs = t.detail_fetches.select("run_id").distinct().count()
    assert len(files(tmp_path / "capture_log")) == len(files(tmp_path / "outcomes")) == runs
