"""Postings over time: never recorded, no longer shown, and with another salary; and their flat table.

Links may be relative. ``absolute`` gives them the site's address, so that a posting
is recognised however a page links to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.text import posting_url, with_canonical_record
from jobsift.operators.postings import CITY_KEYS, DESCRIPTION_KEYS, EXPERIENCE_KEYS, SALARY_KEYS, with_experience, with_salary
from jobsift.operators.store import sightings, with_run_start

#: The text columns of the postings table and the record headings they are taken from, in order.
TEXT_COLUMNS = {
    "company": ("Tên công ty",),
    "city": CITY_KEYS,
    "salary_text": SALARY_KEYS,
    "exp_text": EXPERIENCE_KEYS,
    "description": DESCRIPTION_KEYS,
    "requirements": ("Yêu cầu ứng viên", "Requirements"),
    "benefits": ("Quyền lợi", "Benefits"),
    "address": ("Địa điểm làm việc", "Work Location"),
    "hours": ("Thời gian làm việc", "Working Hours"),
    "how_to_apply": ("Cách thức ứng tuyển", "How to apply"),
}
SALARY = ("currency", "min_amount", "max_amount", "negotiable")


def absolute(url: Column, site: Column) -> Column:
    """``url`` with the site in front if it begins with exactly one '/'."""
    return F.when(url.rlike("^/(?!/)"), F.concat(F.lit("https://"), site, url)).otherwise(url)


def _at_site(rows: DataFrame, crawl_runs: DataFrame, url: str) -> DataFrame:
    sites = crawl_runs.select("run_id", "site", "started_at")
    return rows.join(sites, "run_id", "left").withColumn("posting_url", posting_url(absolute(F.col(url), F.col("site"))))


def missed_postings(results: DataFrame, stored_jobs: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Postings with links but no record in any run, with the newest link's failure.

    ``results`` has every link occurrence of every run: run_id, ordinal, url, status and
    reason, null where it gave a record.
    """
    newest = F.max_by(F.struct("run_id", "reason", "status"), F.struct("started_at", "run_id", "ordinal"))
    linked = _at_site(results, crawl_runs, "url").groupBy("posting_url").agg(
        F.count("*").alias("n_links"), F.count_distinct("run_id").alias("n_runs"), newest.alias("last"), F.max(F.col("reason").isNull()).alias("recorded")
    )
    stored = _at_site(stored_jobs.select("run_id", "url"), crawl_runs, "url").select("posting_url").distinct()
    return linked.where("not recorded").join(stored, "posting_url", "left_anti").select(
        "posting_url", "n_links", "n_runs", F.col("last.run_id").alias("last_run_id"), F.col("last.reason").alias("last_reason"), F.col("last.status").alias("last_status")
    )


def stale_postings(current: DataFrame, stored_jobs: DataFrame, links: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """(posting_url, last_run_id, last_seen_at) of current postings that the latest crawled run doesn't show."""
    hrefs = links.select("run_id", "href").distinct()
    shown = (
        stored_jobs.select(posting_url(F.col("url")).alias("posting_url"), "run_id")
        .unionByName(hrefs.select(posting_url(F.col("href")).alias("posting_url"), "run_id"))
        .unionByName(_at_site(hrefs, crawl_runs, "href").select("posting_url", "run_id"))
    )
    run = F.struct("started_at", "run_id")
    last = with_run_start(shown, crawl_runs).groupBy("posting_url").agg(F.max(run).alias("last"))
    latest = with_run_start(links.select("run_id").distinct(), crawl_runs).agg(F.max(run).alias("latest"))
    stale = current.select("posting_url").join(last, "posting_url").crossJoin(F.broadcast(latest)).where("last < latest")
    return stale.select("posting_url", F.col("last.run_id").alias("last_run_id"), F.col("last.started_at").alias("last_seen_at"))


def salary_changes(stored_jobs: DataFrame, crawled: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Postings whose parsed salary differs between neighbouring runs that recorded them, before and after."""
    columns = ["posting_url", "run_id", "ordinal", "record"]
    both = sightings(stored_jobs).select(*columns, "stored_at", F.lit(0).alias("fresh")).unionByName(
        sightings(crawled).select(*columns, F.lit(None).cast("timestamp").alias("stored_at"), F.lit(1).alias("fresh"))
    )
    last = both.groupBy("posting_url", "run_id").agg(F.max_by("record", F.struct("ordinal", "fresh", "stored_at")).alias("record"))
    texts = with_canonical_record(last).select("posting_url", "run_id", _text("salary_text").alias("salary_text"))
    parsed = with_run_start(with_salary(texts, "salary_text"), crawl_runs)
    # A posting has one row per run here, so its window holds as many rows as there are runs at most.
    runs = Window.partitionBy("posting_url").orderBy("started_at", "run_id")
    pairs = parsed.withColumn("before", F.lag(F.struct("run_id", "s")).over(runs)).where("before is not null and not (before.s <=> s)")
    return pairs.select(
        "posting_url",
        F.col("before.run_id").alias("from_run_id"),
        F.col("run_id").alias("to_run_id"),
        *[F.col(f"before.s.{c}").alias(f"old_{c}") for c in SALARY],
        *[F.col(f"s.{c}").alias(f"new_{c}") for c in SALARY],
    )


def _heading(column: str) -> Column:
    """The first of a text column's headings that the record has."""
    return F.coalesce(*[F.when(F.map_contains_key("record", F.lit(k)), F.lit(k)) for k in TEXT_COLUMNS[column]])


def _text(column: str) -> Column:
    return F.try_element_at("record", _heading(column))


def postings_table(current: DataFrame) -> DataFrame:
    """One flat row per posting: Vietnamese and English headings united, salary and experience parsed.

    ``other`` holds the entries of the record that no column took.
    """
    records = with_canonical_record(current.select("posting_url", "record"))
    taken = F.array_compact(F.array(*[_heading(c) for c in TEXT_COLUMNS]))
    flat = records.withColumn("taken", taken).select(
        "posting_url", *[_text(c).alias(c) for c in TEXT_COLUMNS], F.map_filter("record", lambda k, v: ~F.array_contains(F.col("taken"), k)).alias("other")
    )
    parsed = with_experience(with_salary(flat, "salary_text"), "exp_text")
    return parsed.select(
        "posting_url", "company", "city", "salary_text", *[f"s.{c}" for c in SALARY], "exp_text", "e.min_years", "e.max_years",
        "description", "requirements", "benefits", "address", "hours", "how_to_apply", "other",
    )
