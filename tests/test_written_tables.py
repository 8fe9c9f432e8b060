"""Jobs that write tables: what they leave in the shared folder."""

from collections import Counter

from pyspark.sql import functions as F

from jobsift.plans import crawl, exports
from jobsift.session import work_dir


def _urls(df):
    return Counter((r["run_id"], r["ordinal"], r["url"]) for r in df.select("run_id", "ordinal", "url").collect())


def test_appending_twice_leaves_old_files_alone(spark, sf0001):
    additions = work_dir(spark, "append-test")
    stored = _urls(spark.read.parquet(f"{sf0001}/stored_jobs.parquet"))
    crawled = _urls(crawl.crawl_job_records(spark, sf0001))
    assert _urls(exports.append_job_records(spark, sf0001, additions)) == stored + crawled
    files = spark.read.parquet(additions).select(F.col("_metadata.file_path"), F.col("_metadata.file_modification_time"))
    first = set(files.distinct().collect())
    assert _urls(exports.append_job_records(spark, sf0001, additions)) == stored + crawled + crawled
    files = spark.read.parquet(additions).select(F.col("_metadata.file_path"), F.col("_metadata.file_modification_time"))
    assert first < set(files.distinct().collect())


def test_rejects_tables_are_written_and_complete(spark, sf0001):
    failed = crawl.quarantine_failures(spark, sf0001)
    assert failed.inputFiles()
    links = crawl.crawl_listing_links(spark, sf0001).withColumnRenamed("href", "url")
    assert _urls(failed) + _urls(crawl.crawl_job_records(spark, sf0001)) == _urls(links)

    set_aside = exports.reject_bad_messages(spark, sf0001)
    assert set_aside.inputFiles()
    bad = exports.decode_envelopes(spark, sf0001).where("reason is not null")
    columns = ["delivery_id", "run", "seq", "reason"]
    assert Counter(set_aside.select(columns).collect()) == Counter(bad.select(columns).collect())
