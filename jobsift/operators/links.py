"""From crawl runs and captured listing pages to the ordered list of job links.

A run visits listing pages ``first_page .. end_page - 1``. Each page's used
capture is its latest one; a status-200 page yields the href of every job
card in document order. Links are numbered per run by page, then position:
that ``ordinal`` decides which export shard a job lands in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.html import JOB_BOARD, PageLayout, listing_page_udf
from jobsift.functions.text import decode_body
from jobsift.operators.ranking import running_offset
from jobsift.sources.captures import one_of_each, spread

# Export layout of the crawl: 100 links per job_data_N.json file; the trial
# link (ordinal 0) is stored alone in jobs.json.
SHARD_SIZE = 100
TRIAL_FILENAME = "jobs.json"
SHARD_FILENAME = "job_data_{}.json"

# The crawl's bulk loop covers link ordinals 1 to 2000 inclusive.
SLICE_LO = 1
SLICE_HI = 2000


# The frontier in DuckDB SQL over the same tables; tests compare it with page_frontier.
PAGE_FRONTIER_SQL = """
SELECT run_id, page, replace(url_template, '{page}', CAST(page AS VARCHAR)) AS url
FROM (SELECT run_id, url_template, unnest(range(first_page, end_page)) AS page FROM crawl_runs)
"""


def page_frontier(crawl_runs: DataFrame) -> DataFrame:
    """One listing URL per run and page number in the run's range."""
    pages = F.when(
        F.col("end_page") > F.col("first_page"), F.sequence(F.col("first_page"), F.col("end_page") - 1)
    ).otherwise(F.array().cast("array<bigint>"))
    return crawl_runs.select("run_id", "url_template", F.explode(pages).alias("page")).select(
        "run_id",
        "page",
        F.replace(F.col("url_template"), F.lit("{page}"), F.col("page").cast("string")).alias("url"),
    )


def used_listing_captures(crawl_runs: DataFrame, listing: DataFrame) -> DataFrame:
    """Each page of a run's range with its latest capture, if any.

    Columns: run_id, page, capture_id, status, captured.
    """
    latest = (
        listing.select("run_id", "page", "capture_id", "fetched_at", "status")
        .groupBy("run_id", "page")
        .agg(F.max(F.struct("fetched_at", "capture_id", "status")).alias("used"))
    )
    return (
        page_frontier(crawl_runs)
        .join(latest, ["run_id", "page"], "left")
        .select(
            "run_id",
            "page",
            F.col("used.capture_id").alias("capture_id"),
            F.col("used.status").alias("status"),
            F.col("used").isNotNull().alias("captured"),
        )
    )


def parsed_listing_pages(listing: DataFrame, layout: PageLayout = JOB_BOARD) -> DataFrame:
    """(capture_id, title, hrefs) for every distinct status-200 listing capture."""
    parse = listing_page_udf(layout)
    return (
        spread(one_of_each(listing).where(F.col("status") == 200).select("capture_id", "headers", "body"))
        .select("capture_id", parse(decode_body(F.col("body"), F.col("headers"))).alias("p"))
        .select("capture_id", F.col("p.title").alias("title"), F.col("p.hrefs").alias("hrefs"))
    )


def extract_links(listing: DataFrame, layout: PageLayout = JOB_BOARD) -> DataFrame:
    """(capture_id, pos, href) for every job card link of every status-200 capture."""
    return parsed_listing_pages(listing, layout).select(
        "capture_id", F.posexplode("hrefs").alias("pos", "href")
    )


def listing_pages(crawl_runs: DataFrame, listing: DataFrame, layout: PageLayout = JOB_BOARD) -> DataFrame:
    """Pages of each run whose used capture has status 200, with their links.

    Columns: run_id, page, capture_id, hrefs, n_links, base (ordinal of the
    page's first link within the run).
    """
    used = used_listing_captures(crawl_runs, listing).where(F.col("status") == 200)
    parsed = parsed_listing_pages(listing, layout).select("capture_id", "hrefs")
    pages = (
        used.join(parsed, "capture_id", "left")
        .withColumn("hrefs", F.coalesce(F.col("hrefs"), F.array().cast("array<string>")))
        .withColumn("n_links", F.size("hrefs").cast("long"))
        .select("run_id", "page", "capture_id", "hrefs", "n_links")
    )
    return running_offset(pages, ["run_id"], ["page"], out="base", weight="n_links")


def links_from_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into link occurrences: run_id, page, pos, href, ordinal."""
    return pages.select(
        "run_id", "page", "base", F.posexplode("hrefs").alias("pos", "href")
    ).select(
        "run_id",
        "page",
        F.col("pos").cast("int").alias("pos"),
        "href",
        (F.col("base") + F.col("pos")).cast("long").alias("ordinal"),
    )


def crawl_listing_links(crawl_runs: DataFrame, listing: DataFrame, layout: PageLayout = JOB_BOARD) -> DataFrame:
    """Every link occurrence of every run, numbered by page, then position."""
    return links_from_pages(listing_pages(crawl_runs, listing, layout))


# Failing listing pages in DuckDB SQL; tests compare it with listing_page_failures.
LISTING_PAGE_FAILURES_SQL = """
WITH frontier AS (
  SELECT run_id, unnest(range(first_page, end_page)) AS page FROM crawl_runs
),
used AS (
  SELECT run_id, page, status FROM (
    SELECT run_id, page, status,
           row_number() OVER (PARTITION BY run_id, page
                              ORDER BY fetched_at DESC NULLS LAST, capture_id DESC NULLS LAST,
                                       status DESC NULLS LAST) AS rn
    FROM listing_fetches
  ) WHERE rn = 1
)
SELECT f.run_id, f.page, u.status,
       CASE WHEN u.run_id IS NULL THEN 'not_captured'
            WHEN u.status IS NULL THEN 'fetch_error'
            ELSE 'http_status' END AS reason
FROM frontier f LEFT JOIN used u ON f.run_id = u.run_id AND f.page = u.page
WHERE u.run_id IS NULL OR u.status IS NULL OR u.status <> 200
"""


def listing_page_failures(crawl_runs: DataFrame, listing: DataFrame) -> DataFrame:
    """Pages of a run's range whose used capture is missing or not status 200."""
    used = used_listing_captures(crawl_runs, listing)
    reason = (
        F.when(~F.col("captured"), "not_captured")
        .when(F.col("status").isNull(), "fetch_error")
        .otherwise("http_status")
    )
    return used.where(~F.col("captured") | F.col("status").isNull() | (F.col("status") != 200)).select(
        "run_id", "page", "status", reason.alias("reason")
    )


def links_per_page(pages: DataFrame) -> DataFrame:
    return pages.select("run_id", "page", "n_links")


def total_links(crawl_runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Links per run, duplicates included; 0 for runs without links."""
    counts = pages.groupBy("run_id").agg(F.sum("n_links").alias("n"))
    return crawl_runs.select("run_id").join(counts, "run_id", "left").select(
        "run_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_links")
    )


def union_link_batches(crawl_runs: DataFrame, pages: DataFrame, links: DataFrame) -> DataFrame:
    """All runs' links as one list: runs by start time, then each run's order."""
    per_run = (
        crawl_runs.select("run_id", "started_at")
        .join(pages.groupBy("run_id").agg(F.sum("n_links").alias("n")), "run_id", "left")
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    )
    bases = running_offset(per_run, [], ["started_at", "run_id"], out="run_base", weight="n")
    return links.join(bases.select("run_id", "run_base"), "run_id").select(
        (F.col("run_base") + F.col("ordinal")).cast("long").alias("global_ordinal"),
        "run_id",
        "ordinal",
        "href",
    )


def first_link(links: DataFrame) -> DataFrame:
    """The link with ordinal 0 of each run: the crawl's trial link."""
    return links.where(F.col("ordinal") == 0).select("run_id", "href", "page")


def slice_links(links: DataFrame, lo: int = SLICE_LO, hi: int = SLICE_HI) -> DataFrame:
    """Links with ordinal lo..hi inclusive; a short run just gives fewer."""
    return links.where(F.col("ordinal").between(lo, hi)).select("run_id", "ordinal", "href")


def shard_of(ordinal: Column, size: int = SHARD_SIZE) -> Column:
    """Shard 0 for the trial link, else (ordinal - 1) div size + 1."""
    return F.when(ordinal == 0, F.lit(0).cast("long")).otherwise(
        (F.floor((ordinal - 1) / F.lit(size)) + 1).cast("long")
    )


def shard_filename(shard: Column) -> Column:
    return F.when(shard == 0, F.lit(TRIAL_FILENAME)).otherwise(
        F.format_string(SHARD_FILENAME.replace("{}", "%d"), shard)
    )


def assign_shard(links: DataFrame, size: int = SHARD_SIZE) -> DataFrame:
    shard = shard_of(F.col("ordinal"), size)
    return links.select("run_id", "ordinal", shard.alias("shard"), shard_filename(shard).alias("filename"))


def link_repeat_counts(links: DataFrame) -> DataFrame:
    """(run, href) pairs shown more than once, such as pinned postings."""
    return (
        links.groupBy("run_id", "href")
        .agg(F.count("*").alias("n_occurrences"), F.min("ordinal").alias("first_ordinal"))
        .where(F.col("n_occurrences") > 1)
    )


def distinct_links_estimate(links: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct hrefs per run, from mergeable HyperLogLog++ sketches."""
    return links.groupBy("run_id").agg(F.approx_count_distinct("href", rsd).cast("long").alias("n_distinct"))
