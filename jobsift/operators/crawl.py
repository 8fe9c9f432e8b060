"""The crawl from captures: links -> visits -> pages -> records or rejects.

The crawl requested every link occurrence of its listing pages in order, so
a link repeated on the listings was requested repeatedly. Pairing works the
same way: within a run, the n-th occurrence of an href is served by the n-th
visit of that URL (visits ordered by first fetch time, then visit id).
Positions are computed with the skew-safe ranking operator, so a pinned
posting that holds a large share of all visits never lands in one task, and
the final pairing is an equi-join on (run, url, position), a key that is
unique on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.html import JOB_BOARD, PageLayout
from jobsift.operators.links import SHARD_SIZE, shard_of
from jobsift.operators.pages import RECORD_FIELDS, page_failures, page_outcomes, parsed_job_pages, uncut_records
from jobsift.operators.ranking import position_within

# Rejection reasons, in the order they are checked.
REASONS = ("not_captured", "fetch_error", "http_status", "no_description", "bad_item")

RATE_LIMITED = 429


# Visits per run by first and effective status, in DuckDB SQL; tests compare
# it with retry_outcomes(resolve_retry(...)).
RETRY_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT visit_id, run_id, attempt, capture_id, status FROM detail_fetches),
a1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY capture_id) AS rn
                      FROM d WHERE attempt = 1) WHERE rn = 1),
a2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY capture_id) AS rn
                      FROM d WHERE attempt = 2) WHERE rn = 1)
SELECT a1.run_id,
       a1.status AS first_status,
       CASE WHEN a1.status = 429 AND a2.visit_id IS NOT NULL THEN a2.status ELSE a1.status END AS status,
       count(*) AS n_visits
FROM a1 LEFT JOIN a2 USING (visit_id)
GROUP BY ALL
"""

# Capture lateness per run in DuckDB SQL; tests compare it with capture_arrival_lateness.
CAPTURE_ARRIVAL_LATENESS_SQL = """
WITH d AS (SELECT DISTINCT capture_id, run_id, fetched_at, stored_at FROM detail_fetches)
SELECT run_id,
       count(*) AS n_captures,
       count(*) FILTER (WHERE epoch_us(stored_at) - epoch_us(fetched_at) > 3600000000) AS n_late,
       max(epoch_us(stored_at) - epoch_us(fetched_at)) / 1e6 AS max_delay_seconds
FROM d GROUP BY run_id
"""


# The effective capture of each visit in DuckDB SQL; tests compare it with resolve_retry.
RESOLVE_RETRY_SQL = """
WITH d AS (SELECT DISTINCT visit_id, run_id, url, attempt, capture_id, fetched_at, status FROM detail_fetches),
a1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY capture_id) AS rn
                      FROM d WHERE attempt = 1) WHERE rn = 1),
a2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY capture_id) AS rn
                      FROM d WHERE attempt = 2) WHERE rn = 1)
SELECT a1.visit_id, a1.run_id, a1.url,
       timezone('UTC', a1.fetched_at) AS first_fetched_at,
       a1.status AS first_status,
       CASE WHEN a1.status = 429 AND a2.visit_id IS NOT NULL THEN a2.capture_id ELSE a1.capture_id END AS capture_id,
       CASE WHEN a1.status = 429 AND a2.visit_id IS NOT NULL THEN 2 ELSE 1 END AS attempt,
       CASE WHEN a1.status = 429 AND a2.visit_id IS NOT NULL THEN a2.status ELSE a1.status END AS status
FROM a1 LEFT JOIN a2 USING (visit_id)
"""


def resolve_retry(detail: DataFrame) -> DataFrame:
    """The effective response of each visit: the retry only after a 429.

    One row per visit with an attempt-1 capture; attempts above 2 are never
    used, and among several captures with one attempt number the smallest
    capture_id counts.
    """
    attempts = (
        detail.select("visit_id", "run_id", "url", "attempt", "capture_id", "fetched_at", "status")
        .groupBy("visit_id")
        .agg(
            F.min(
                F.when(F.col("attempt") == 1, F.struct("capture_id", "run_id", "url", "fetched_at", "status"))
            ).alias("a1"),
            F.min(F.when(F.col("attempt") == 2, F.struct("capture_id", "status"))).alias("a2"),
        )
        .where(F.col("a1").isNotNull())
    )
    retried = (F.col("a1.status") == RATE_LIMITED) & F.col("a2").isNotNull()
    return attempts.select(
        "visit_id",
        F.col("a1.run_id").alias("run_id"),
        F.col("a1.url").alias("url"),
        F.col("a1.fetched_at").alias("first_fetched_at"),
        F.col("a1.status").alias("first_status"),
        F.when(retried, F.col("a2.capture_id")).otherwise(F.col("a1.capture_id")).alias("capture_id"),
        F.when(retried, F.lit(2)).otherwise(F.lit(1)).alias("attempt"),
        F.when(retried, F.col("a2.status")).otherwise(F.col("a1.status")).alias("status"),
    )


def follow_links(links: DataFrame, visits: DataFrame) -> DataFrame:
    """Pair every link occurrence with the visit that served it (or none)."""
    occurrences = position_within(
        links.select("run_id", "ordinal", "href"), ["run_id", "href"], ["ordinal"], "nth"
    )
    served = position_within(
        visits.select("run_id", "url", "first_fetched_at", "visit_id", "capture_id", "status"),
        ["run_id", "url"],
        ["first_fetched_at", "visit_id"],
        "nth",
    ).select(
        F.col("run_id").alias("v_run_id"),
        F.col("url").alias("v_url"),
        F.col("nth").alias("v_nth"),
        "visit_id",
        "capture_id",
        "status",
    )
    on = (
        (occurrences["run_id"] == served["v_run_id"])
        & (occurrences["href"] == served["v_url"])
        & (occurrences["nth"] == served["v_nth"])
    )
    return occurrences.join(served, on, "left").select(
        "run_id", "ordinal", "href", "visit_id", "capture_id", "status"
    )


def outcomes_from(links: DataFrame, captures: DataFrame, pages: DataFrame, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Outcomes from link occurrences, capture metadata and page results.

    ``captures`` needs visit_id, run_id, url, attempt, capture_id, fetched_at
    and status; ``pages`` has one row per capture_id with failure and, if wanted, record and old_record.
    Columns: run_id, ordinal, url, shard, status, reason and those of the two that ``pages`` has.
    """
    record = [c for c in pages.columns if c in ("record", "old_record")]
    followed = follow_links(links, resolve_retry(captures))
    joined = followed.join(pages.select("capture_id", "failure", F.lit(True).alias("parsed"), *record), "capture_id", "left")
    reason = (
        F.when(F.col("visit_id").isNull(), F.lit("not_captured"))
        .when(F.col("status").isNull(), F.lit("fetch_error"))
        .when(F.col("status") != 200, F.lit("http_status"))
        .otherwise(F.coalesce(F.col("failure"), F.when(F.col("parsed").isNull(), F.lit("no_description"))))
    )
    return joined.select(
        "run_id",
        "ordinal",
        F.col("href").alias("url"),
        shard_of(F.col("ordinal"), shard_size).alias("shard"),
        "status",
        reason.alias("reason"),
        *record,
    )


def crawl_outcomes(
    links: DataFrame,
    detail: DataFrame,
    layout: PageLayout = JOB_BOARD,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Every link occurrence with its record or its first failure reason.

    Columns: run_id, ordinal, url, shard, status, reason, record.
    """
    pages = page_outcomes(parsed_job_pages(detail, *RECORD_FIELDS, layout=layout), layout)
    return outcomes_from(links, detail, pages, shard_size)


def crawl_results(links: DataFrame, detail: DataFrame, layout: PageLayout = JOB_BOARD) -> DataFrame:
    """``crawl_outcomes`` without the records, which are not built either."""
    return outcomes_from(links, detail, page_failures(detail, layout))


def first_link_outcomes(links: DataFrame, detail: DataFrame, layout: PageLayout = JOB_BOARD) -> DataFrame:
    """The outcome of each run's first link, as in ``crawl_outcomes``.

    Only the pages of those links are parsed. A run's first link is also the first
    occurrence of its href, so it is served by the same visit as in the whole crawl.
    """
    first = links.where(F.col("ordinal") == 0)
    used = follow_links(first, resolve_retry(detail)).where(F.col("capture_id").isNotNull()).select("capture_id")
    # One capture id for each run at most, so the page bodies stay where they are.
    needed = detail.join(F.broadcast(used), "capture_id", "left_semi")
    return outcomes_from(first, detail, page_outcomes(parsed_job_pages(needed, *RECORD_FIELDS, layout=layout), layout))


def rejects_by_page(pages: DataFrame, links: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per listing page: its links, how many yielded no record, and how many for each reason."""
    placed = links.select("run_id", "page", "ordinal").join(outcomes.select("run_id", "ordinal", "reason"), ["run_id", "ordinal"])
    counts = placed.groupBy("run_id", "page").agg(
        F.count("reason").alias("n_rejected"), *[F.count(F.when(F.col("reason") == r, 1)).alias(f"n_{r}") for r in REASONS]
    )
    found = pages.select("run_id", "page", F.col("n_links").cast("long").alias("n_links")).join(counts, ["run_id", "page"], "left")
    names = ["n_rejected", *[f"n_{r}" for r in REASONS]]
    return found.select("run_id", "page", "n_links", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in names])


def job_records(outcomes: DataFrame) -> DataFrame:
    """Link occurrences that yielded a record: run_id, ordinal, url, shard, record."""
    return outcomes.where(F.col("reason").isNull()).select("run_id", "ordinal", "url", "shard", "record")


def whole_records(links: DataFrame, detail: DataFrame, layout: PageLayout = JOB_BOARD) -> DataFrame:
    """``job_records`` with nothing cut from any record: run_id, ordinal, url, shard, record, old_record.

    ``old_record`` is what the crawl stored where it lost or misread text, else null.
    """
    outcomes = outcomes_from(links, detail, uncut_records(detail, layout))
    return outcomes.where(F.col("reason").isNull()).select("run_id", "ordinal", "url", "shard", "record", "old_record")


def rejects(outcomes: DataFrame) -> DataFrame:
    """Link occurrences that yielded no record: run_id, ordinal, url, status, reason."""
    return outcomes.where(F.col("reason").isNotNull()).select("run_id", "ordinal", "url", "status", "reason")


def retry_outcomes(visits: DataFrame) -> DataFrame:
    return visits.groupBy("run_id", "first_status", "status").agg(F.count("*").alias("n_visits"))


def capture_arrival_lateness(detail: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per run: distinct captures, how many arrived late, and the worst delay."""
    delay = F.unix_micros("stored_at") - F.unix_micros("fetched_at")
    captures = detail.select("run_id", "capture_id", delay.alias("delay")).dropDuplicates(["capture_id"])
    return captures.groupBy("run_id").agg(
        F.count("*").alias("n_captures"),
        F.count(F.when(F.col("delay") > late_after_seconds * 1_000_000, 1)).alias("n_late"),
        (F.max("delay") / 1e6).cast("double").alias("max_delay_seconds"),
    )


def crawl_run_summary(
    crawl_runs: DataFrame,
    used_pages: DataFrame,
    pages: DataFrame,
    links: DataFrame,
    outcomes: DataFrame,
) -> DataFrame:
    """Per run: pages, good pages, links, distinct links, records, rejects by reason."""
    page_counts = used_pages.groupBy("run_id").agg(
        F.count("*").alias("n_pages"), F.count(F.when(F.col("status") == 200, 1)).alias("n_pages_ok")
    )
    link_counts = pages.groupBy("run_id").agg(F.sum("n_links").alias("n_links"))
    distinct = links.select("run_id", "href").distinct().groupBy("run_id").agg(F.count("*").alias("n_distinct_links"))
    results = outcomes.groupBy("run_id").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_records"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(f"n_{r}") for r in REASONS],
    )
    counts = ["n_pages", "n_pages_ok", "n_links", "n_distinct_links", "n_records"] + [f"n_{r}" for r in REASONS]
    summary = (
        crawl_runs.select("run_id")
        .join(page_counts, "run_id", "left")
        .join(link_counts, "run_id", "left")
        .join(distinct, "run_id", "left")
        .join(results, "run_id", "left")
    )
    return summary.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
