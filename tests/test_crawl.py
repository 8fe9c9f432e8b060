"""The crawl from small captured tables built here: links, retries, pairing, reasons."""

import datetime as dt

from pyspark.sql import functions as F

from jobsift.operators import crawl as crawl_ops
from jobsift.operators import links as link_ops
from jobsift.sources.tables import CRAWL_RUNS, DETAIL_FETCHES, LISTING_FETCHES

T0 = dt.datetime(2026, 1, 5, 8, 0, 0)
UTF8 = {"Content-Type": "text/html; charset=UTF-8"}


def card(href):
    return f'<div class="job-item-2"><a href="{href}">job</a></div>' if href else '<div class="job-item-2"><a>x</a></div>'


def listing_row(cid, run, page, hrefs, status=200, minutes=0, headers=UTF8):
    body = ("<html><body>" + "".join(card(h) for h in hrefs) + "</body></html>").encode() if status else None
    return (cid, run, page, f"https://site.example/list?page={page}", 1, T0 + dt.timedelta(minutes=minutes),
            status, None if status else "timeout", headers if status else None, body)


def job_html(company, salary, items):
    blocks = "".join(
        f'<div class="job-description__item">{"<h3>" + k + "</h3>" if k else ""}'
        f'<div class="job-description__item--content">{v}</div></div>' for k, v in items
    )
    return (f'<div class="company-name-label"><a>{company}</a></div>'
            f'<div class="job-detail__info--section"><div class="job-detail__info--section-content-title">Mức lương</div>'
            f'<div class="job-detail__info--section-content-value">{salary}</div></div>'
            f'<div class="job-description">{blocks}</div>')


def detail_row(cid, run, visit, url, attempt, status, html=None, minutes=0):
    body = html.encode() if html is not None else None
    return (cid, run, visit, url, attempt, T0 + dt.timedelta(minutes=minutes), T0 + dt.timedelta(minutes=minutes, seconds=5),
            status, None if status else "ConnectionError", UTF8 if status else None, body)


def tables(spark):
    runs = spark.createDataFrame([(1, "site.example", "https://site.example/list?page={page}", 2, 6, T0, None)], CRAWL_RUNS)
    listing = spark.createDataFrame(
        [
            listing_row(10, 1, 2, ["https://s/a", "https://s/b", "https://s/a"]),
            listing_row(11, 1, 3, [], status=503),
            listing_row(12, 1, 3, ["https://s/c"], minutes=5),   # later capture of page 3 is used
            listing_row(12, 1, 3, ["https://s/c"], minutes=5),   # an identical copy
            listing_row(13, 1, 4, []),                           # a page with no cards
            listing_row(14, 1, 9, ["https://s/out"]),            # outside the run's range
        ],
        LISTING_FETCHES,
    )
    good = job_html("ACME", "10 - 20 triệu", [("Mô tả công việc", "<p>x == y<p>z"), ("Mức lương", "Thỏa thuận")])
    bad = job_html("B", "1", [("A", "ok"), (None, "no heading")])
    detail = spark.createDataFrame(
        [
            detail_row(100, 1, 1, "https://s/a", 1, 429, minutes=1),
            detail_row(101, 1, 1, "https://s/a", 2, 200, good, minutes=2),
            detail_row(102, 1, 2, "https://s/b", 1, 200, bad, minutes=3),
            detail_row(103, 1, 3, "https://s/a", 1, 404, minutes=4),
            detail_row(104, 1, 3, "https://s/a", 2, 200, good, minutes=5),
            detail_row(103, 1, 3, "https://s/a", 1, 404, minutes=4),  # an identical copy
        ],
        DETAIL_FETCHES,
    )
    return runs, listing, detail


def test_links_pages_and_failures(spark):
    runs, listing, _ = tables(spark)
    pages = link_ops.listing_pages(runs, listing)
    links = sorted((r["ordinal"], r["page"], r["pos"], r["href"]) for r in link_ops.links_from_pages(pages).collect())
    assert links == [(0, 2, 0, "https://s/a"), (1, 2, 1, "https://s/b"), (2, 2, 2, "https://s/a"), (3, 3, 0, "https://s/c")]
    assert sorted((r["page"], r["n_links"]) for r in link_ops.links_per_page(pages).collect()) == [(2, 3), (3, 1), (4, 0)]
    failures = link_ops.listing_page_failures(runs, listing).collect()
    assert [(r["page"], r["status"], r["reason"]) for r in failures] == [(5, None, "not_captured")]


def test_retry_resolution(spark):
    _, _, detail = tables(spark)
    visits = {r["visit_id"]: (r["attempt"], r["status"]) for r in crawl_ops.resolve_retry(detail).collect()}
    assert visits == {1: (2, 200), 2: (1, 200), 3: (1, 404)}


def test_outcomes_pairing_and_reasons(spark):
    runs, listing, detail = tables(spark)
    links = link_ops.crawl_listing_links(runs, listing)
    outcomes = {r["ordinal"]: r for r in crawl_ops.crawl_outcomes(links, detail).collect()}
    assert outcomes[0]["reason"] is None
    assert dict(outcomes[0]["record"]) == {"Tên công ty": "ACME", "Mức lương": "Thỏa thuận", "Mô tả công việc": "x"}
    assert outcomes[0]["shard"] == 0
    assert outcomes[1]["reason"] == "bad_item"
    assert (outcomes[2]["status"], outcomes[2]["reason"]) == (404, "http_status")
    assert outcomes[3]["reason"] == "not_captured"
    assert len(outcomes) == 4


def test_records_plus_rejects_equal_links(spark, sf001):
    from jobsift.plans import crawl as C

    outcomes = C.crawl_outcomes(spark, sf001).cache()
    links = C.crawl_listing_links(spark, sf001)
    assert outcomes.count() == links.count()
    assert outcomes.select("run_id", "ordinal").distinct().count() == links.count()
    assert crawl_ops.job_records(outcomes).count() + crawl_ops.rejects(outcomes).count() == links.count()
    ordinals = links.groupBy("run_id").agg(F.min("ordinal").alias("lo"), F.max("ordinal").alias("hi"), F.count("*").alias("n"))
    for r in ordinals.collect():
        assert (r["lo"], r["hi"]) == (0, r["n"] - 1)
