"""Link-level queries against plain Python over the same listing captures."""

import os

import pandas as pd
import pytest

from jobsift.functions.html import parse_listing_page
from jobsift.plans import crawl as C
from tests.test_crawl_brute_force import _decode


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    runs = pd.read_parquet(os.path.join(folder, "crawl_runs.parquet"))
    listing = pd.read_parquet(os.path.join(folder, "listing_fetches.parquet")).drop_duplicates("capture_id")
    pages, failures, links = {}, {}, {}
    for run in runs.itertuples():
        links[run.run_id] = []
        for page in range(run.first_page, run.end_page):
            caps = listing[(listing.run_id == run.run_id) & (listing.page == page)]
            if caps.empty:
                failures[(run.run_id, page)] = (None, "not_captured")
                continue
            used = caps.sort_values(["fetched_at", "capture_id"]).iloc[-1]
            if pd.isna(used.status):
                failures[(run.run_id, page)] = (None, "fetch_error")
            elif used.status != 200:
                failures[(run.run_id, page)] = (int(used.status), "http_status")
            else:
                hrefs = parse_listing_page(_decode(used.body, used.headers))["hrefs"] if used.body is not None else []
                pages[(run.run_id, page)] = len(hrefs)
                links[run.run_id] += [(page, pos, h) for pos, h in enumerate(hrefs)]
    return folder, runs, pages, failures, links


def test_pages_and_failures(spark, case):
    folder, runs, pages, failures, links = case
    assert {(r["run_id"], r["page"]): r["n_links"] for r in C.links_per_page(spark, folder).collect()} == pages
    got = {(r["run_id"], r["page"]): (r["status"], r["reason"]) for r in C.listing_page_failures(spark, folder).collect()}
    assert got == failures
    assert {r["run_id"]: r["n_links"] for r in C.total_links(spark, folder).collect()} == {k: len(v) for k, v in links.items()}


def test_link_lists(spark, case):
    folder, runs, _, _, links = case
    got = {(r["run_id"], r["ordinal"]): (r["page"], r["pos"], r["href"]) for r in C.crawl_listing_links(spark, folder).collect()}
    assert got == {(run, i): link for run, items in links.items() for i, link in enumerate(items)}
    order = runs.sort_values(["started_at", "run_id"]).run_id.tolist()
    flat = [(run, i, link[2]) for run in order for i, link in enumerate(links[run])]
    got = sorted(tuple(r) for r in C.union_link_batches(spark, folder).collect())
    assert got == [(g, run, i, h) for g, (run, i, h) in enumerate(flat)]
    got = {r["run_id"]: (r["href"], r["page"]) for r in C.first_link(spark, folder).collect()}
    assert got == {run: (items[0][2], items[0][0]) for run, items in links.items() if items}
    got = sorted(tuple(r) for r in C.slice_links(spark, folder).collect())
    assert got == sorted((run, i, link[2]) for run, items in links.items() for i, link in enumerate(items) if 1 <= i <= 2000)
    got = sorted(tuple(r) for r in C.assign_shard(spark, folder).collect())
    expected = []
    for run, items in links.items():
        for i in range(len(items)):
            shard = 0 if i == 0 else (i - 1) // 100 + 1
            expected.append((run, i, shard, "jobs.json" if shard == 0 else f"job_data_{shard}.json"))
    assert got == sorted(expected)


def test_repeats_and_distinct(spark, case):
    folder, _, _, _, links = case
    expected = {}
    for run, items in links.items():
        for i, (_, _, href) in enumerate(items):
            n, first = expected.get((run, href), (0, i))
            expected[(run, href)] = (n + 1, first)
    got = {(r["run_id"], r["href"]): (r["n_occurrences"], r["first_ordinal"]) for r in C.link_repeat_counts(spark, folder).collect()}
    assert got == {k: v for k, v in expected.items() if v[0] > 1}
    got = {r["run_id"]: r["n_distinct"] for r in C.distinct_postings_approx(spark, folder).collect()}
    exact = {run: len({h for _, _, h in items}) for run, items in links.items() if items}
    assert set(got) == set(exact)
    assert all(abs(got[run] - exact[run]) <= 0.02 * exact[run] for run in exact)
