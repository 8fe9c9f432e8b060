"""Reports that follow postings across stored and newly crawled runs: each takes (spark, data_dir)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobsift.operators import search, skill_pay as pay, tracking
from jobsift.operators.crawl import crawl_results
from jobsift.plans.crawl import _links, crawl_job_records
from jobsift.plans.exports import upsert_latest_postings
from jobsift.session import stored, work_dir
from jobsift.sources.tables import Tables


def missed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next crawl's retry list: postings that were shown but never recorded."""
    t = Tables(spark, data_dir)
    return tracking.missed_postings(crawl_results(_links(t), t.detail_fetches), t.stored_jobs, t.crawl_runs)


def stale_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current postings that the latest run's listings no longer show."""
    t = Tables(spark, data_dir)
    return tracking.stale_postings(upsert_latest_postings(spark, data_dir), t.stored_jobs, stored(_links(t), "run-links"), t.crawl_runs)


def posting_salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaries that changed from one run to the next."""
    t = Tables(spark, data_dir)
    return tracking.salary_changes(t.stored_jobs, crawl_job_records(spark, data_dir), t.crawl_runs)


def postings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat table of current postings, written for analysts."""
    flat = tracking.postings_table(upsert_latest_postings(spark, data_dir))
    folder = f"{work_dir(spark, 'postings-table')}/postings"
    flat.write.parquet(folder)
    return spark.read.schema(flat.schema).parquet(folder)


#: Searches that readers of the board make often, accents typed or not.
COMMON_SEARCHES = ("Kỹ sư dữ liệu", "ky su du lieu", "python aws đà nẵng", "Senior Data Engineer")


def search_postings(spark: SparkSession, data_dir: str, queries: Sequence[str] = COMMON_SEARCHES) -> DataFrame:
    """Index the current postings and answer each query with its ten best."""
    folder = f"{work_dir(spark, 'search-index')}/index"
    search.write_index(upsert_latest_postings(spark, data_dir), folder)
    return search.search(spark, folder, queries)


def skill_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """What current postings pay more or less for each technical skill."""
    return pay.skill_pay(tracking.postings_table(upsert_latest_postings(spark, data_dir)))
