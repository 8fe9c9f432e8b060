"""Crawl jobs over a folder of stored tables: each takes (spark, data_dir).

These are the entry points a scheduler runs. Each reads the tables it needs
with explicit schemas and returns a DataFrame; building one may run Spark jobs
for ranks and written tables, but no rows are collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import crawl as crawl_ops
from jobsift.operators import links as link_ops
from jobsift.operators import pages as page_ops
from jobsift.session import work_dir
from jobsift.sources import captures
from jobsift.sources.tables import Tables


def page_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing-page URLs each run must visit."""
    return link_ops.page_frontier(Tables(spark, data_dir).crawl_runs)


def scan_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct captured response with status, error and body size."""
    t = Tables(spark, data_dir)
    return captures.scan_captures(t.listing_fetches, t.detail_fetches)


def decode_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured bodies decoded with their declared charset."""
    t = Tables(spark, data_dir)
    return captures.decoded_bodies(t.listing_fetches, t.detail_fetches)


def filter_ok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures whose HTTP status is exactly 200."""
    t = Tables(spark, data_dir)
    return captures.ok_captures(t.listing_fetches, t.detail_fetches)


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job-card hrefs of every status-200 listing capture, in document order."""
    return link_ops.extract_links(Tables(spark, data_dir).listing_fetches)


def _pages(t: Tables) -> DataFrame:
    return link_ops.listing_pages(t.crawl_runs, t.listing_fetches)


def _links(t: Tables) -> DataFrame:
    return link_ops.links_from_pages(_pages(t))


def crawl_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's ordered list of raw job links."""
    return _links(Tables(spark, data_dir))


def listing_page_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing pages that gave no links because they failed, with the reason."""
    t = Tables(spark, data_dir)
    return link_ops.listing_page_failures(t.crawl_runs, t.listing_fetches)


def links_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link count of every good listing page, zero included."""
    return link_ops.links_per_page(_pages(Tables(spark, data_dir)))


def total_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links gathered per run, duplicates included."""
    t = Tables(spark, data_dir)
    return link_ops.total_links(t.crawl_runs, _pages(t))


def link_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each link occurrence's position within its run."""
    return _links(Tables(spark, data_dir)).select("run_id", "page", "pos", "ordinal")


def union_link_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All runs' links as one ordered list."""
    t = Tables(spark, data_dir)
    pages = _pages(t)
    return link_ops.union_link_batches(t.crawl_runs, pages, link_ops.links_from_pages(pages))


def first_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's trial link."""
    return link_ops.first_link(_links(Tables(spark, data_dir)))


def slice_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links 1 to 2000 of each run, the crawl's bulk range."""
    return link_ops.slice_links(_links(Tables(spark, data_dir)))


def assign_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard number and export file name of each link occurrence."""
    return link_ops.assign_shard(_links(Tables(spark, data_dir)))


def link_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links a run's listings show more than once."""
    return link_ops.link_repeat_counts(_links(Tables(spark, data_dir)))


def distinct_postings_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct links per run."""
    return link_ops.distinct_links_estimate(_links(Tables(spark, data_dir)))


def resolve_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective response of each job-page visit."""
    return crawl_ops.resolve_retry(Tables(spark, data_dir).detail_fetches)


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per run by first and effective status."""
    return crawl_ops.retry_outcomes(crawl_ops.resolve_retry(Tables(spark, data_dir).detail_fetches))


def capture_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late job-page captures reached the store, per run."""
    return crawl_ops.capture_arrival_lateness(Tables(spark, data_dir).detail_fetches)


def follow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each link occurrence with the visit that served it."""
    t = Tables(spark, data_dir)
    return crawl_ops.follow_links(_links(t), crawl_ops.resolve_retry(t.detail_fetches))


def crawl_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return crawl_ops.crawl_outcomes(_links(t), t.detail_fetches)


def crawl_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every run, crawled end to end from captures."""
    return crawl_ops.job_records(crawl_outcomes(spark, data_dir))


def quarantine_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl's rejects table: links that yield no record, with the first failure reason."""
    t = Tables(spark, data_dir)
    rejects = crawl_ops.rejects(crawl_ops.crawl_results(_links(t), t.detail_fetches))
    folder = f"{work_dir(spark, 'crawl-rejects')}/rejects"
    rejects.write.parquet(folder)
    return spark.read.schema(rejects.schema).parquet(folder)


def restore_cut_text(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Crawled records that lost text on their way into the store, as stored and as they stand on their page.

    All crawled records are written to ``folder`` (default: a fresh one) with the damaged
    ones replaced, ready to take the place of the crawl's own.
    """
    t = Tables(spark, data_dir)
    whole = crawl_ops.whole_records(_links(t), t.detail_fetches)
    folder = folder or f"{work_dir(spark, 'whole-records')}/records"
    whole.write.parquet(folder)
    written = spark.read.schema(whole.schema).parquet(folder)
    return written.where(F.col("old_record").isNotNull()).select("run_id", "ordinal", "url", "old_record", "record")


def crawl_rejects_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each listing page that yielded no record, by reason, to find pages that fail together."""
    t = Tables(spark, data_dir)
    pages = _pages(t)
    links = link_ops.links_from_pages(pages)
    return crawl_ops.rejects_by_page(pages, links, crawl_ops.crawl_results(links, t.detail_fetches))


def crawl_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: pages, links, records and rejects by reason."""
    t = Tables(spark, data_dir)
    pages = _pages(t)
    links = link_ops.links_from_pages(pages)
    used = link_ops.used_listing_captures(t.crawl_runs, t.listing_fetches)
    outcomes = crawl_ops.crawl_results(links, t.detail_fetches)
    return crawl_ops.crawl_run_summary(t.crawl_runs, used, pages, links, outcomes)


def _detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).detail_fetches


def element_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened text of each description-content block."""
    return page_ops.element_text(_detail(spark, data_dir))


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """First title of every good capture, unstripped."""
    t = Tables(spark, data_dir)
    return page_ops.extract_titles(t.listing_fetches, t.detail_fetches)


def require_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job pages that have a description container."""
    return page_ops.require_description(_detail(spark, data_dir))


def extract_description_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description container flattened to lines."""
    return page_ops.extract_description_text(_detail(spark, data_dir))


def extract_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-name pair of each job page."""
    return page_ops.extract_company(_detail(spark, data_dir))


def extract_info_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heading-value pair of each info section."""
    return page_ops.extract_info_fields(_detail(spark, data_dir))


def extract_description_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heading-content pair of each description item."""
    return page_ops.extract_description_items(_detail(spark, data_dir))


def render_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's pairs as sectioned text."""
    return page_ops.rendered_sections(_detail(spark, data_dir))


def parse_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sectioned text split back into stripped pairs."""
    return page_ops.parsed_sections(page_ops.rendered_sections(_detail(spark, data_dir)))


def sections_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed pairs folded into records."""
    return page_ops.section_maps(page_ops.rendered_sections(_detail(spark, data_dir)))


def extract_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record of every good job page."""
    return page_ops.extract_job_records(_detail(spark, data_dir))


def page_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job pages grouped by layout, to find layouts whose pages yield no records."""
    return page_ops.page_layouts(_detail(spark, data_dir))
