"""Physical plans: one Python evaluation per parsed table, pushdown and pruning at the scan."""

import tempfile
from collections import Counter

import pytest

from jobsift.operators.crawl import crawl_results
from jobsift.plans import crawl as C
from jobsift.sources import captures
from jobsift.sources.tables import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_job_records_parse_each_page_once(spark, sf001):
    plan = _plan(C.extract_job_records(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200)]" in plan


def test_crawl_parses_job_pages_once_and_orders_links_without_bodies(spark, sf001):
    # Link ordering is written to the checkpoint folder while the plan is built
    # (the listing parse runs there); the final plan parses job pages once.
    plan = _plan(C.crawl_job_records(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    with_body = [line for line in scans if "body" in line.split("ReadSchema:")[-1]]
    assert len(with_body) == 1
    checkpointed = [line for line in plan.splitlines() if "Scan ExistingRDD" in line]
    assert checkpointed
    assert not any("body" in line for line in checkpointed)


@pytest.fixture(scope="module")
def many_files(spark, sf001):
    """The capture tables in more files than there are cores, as a large capture store is."""
    folder = tempfile.mkdtemp(prefix="plan-test-")
    files = 2 * spark.sparkContext.defaultParallelism
    for name in ("detail_fetches", "listing_fetches", "crawl_runs"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(files).write.parquet(f"{folder}/{name}.parquet")
    return folder


PAGE_JOBS = [C.decode_bodies, C.element_text, C.extract_title, C.require_description, C.extract_description_text, C.extract_company,
             C.extract_info_fields, C.extract_description_items, C.render_sections, C.parse_sections, C.sections_to_map, C.extract_job_records]


@pytest.mark.parametrize("job", PAGE_JOBS, ids=lambda job: job.__name__)
def test_pages_are_not_shuffled(spark, sf001, many_files, job):
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")  # one task a file
    try:
        df = job(spark, many_files)
        exchanges = [line for line in _plan(df).splitlines() if "Exchange" in line and "BroadcastExchange" not in line]
        assert exchanges == []
        key = lambda df: Counter(str(r) for r in df.collect())
        assert key(df) == key(job(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_rejects_are_found_without_building_records(spark, many_files):
    t = Tables(spark, many_files)
    plan = _plan(crawl_results(C.crawl_listing_links(spark, many_files), t.detail_fetches))
    assert "failure" in plan and "map_from" not in plan and "items" not in plan


def test_a_long_list_of_copies_is_joined_instead(spark, sf001, monkeypatch):
    table, folder = spark.read.parquet(f"{sf001}/detail_fetches.parquet"), tempfile.mkdtemp(prefix="copies-test-")
    for part in (table, table.where("capture_id % 7 = 0"), table.where("capture_id % 21 = 0")):
        part.write.mode("append").parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    distinct = copies.select("capture_id").distinct().count()
    for most in (captures.MOST_REPEATED, 0):
        monkeypatch.setattr(captures, "MOST_REPEATED", most)
        kept = captures.one_of_each(copies)
        assert kept.columns == copies.columns and kept.count() == kept.select("capture_id").distinct().count() == distinct
