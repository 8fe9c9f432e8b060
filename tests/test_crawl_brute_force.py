"""The Spark crawl against a plain-Python crawl of the same tables at sf0.01.

The brute force shares only the page parser; ordering, retries, pairing,
reasons, the section split (Python's re) and the record fold are written
again here with loops over pandas rows.
"""

import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from jobsift.functions.html import parse_job_page, parse_listing_page
from jobsift.plans import crawl as C

PATTERN = re.compile(r"===\s*(.*?)\s*===\s*([\s\S]*?)(?===|$)")


def _decode(body, headers):
    if body is None:
        return None
    charset = ""
    for key, value in (headers or {}).items() if isinstance(headers, dict) else (headers or []):
        if key.lower() == "content-type":
            m = re.search(r"(?i)charset\s*=\s*[\"']?([^\"';\s]+)", value or "")
            charset = m.group(1).lower() if m else ""
            break
    if charset in ("iso-8859-1", "latin-1"):
        return bytes(body).decode("latin-1")
    return bytes(body).decode("utf-8", "replace")


def _record(page):
    lines = []
    pairs = ([("Tên công ty", page["company"])] if page["company"] is not None else [])
    pairs += [(p["key"], p["value"]) for p in page["info"]] + [(p["key"], p["value"]) for p in page["items"]]
    for k, v in pairs:
        lines += [f"=== {k} ===", v]
    record = {}
    for k, v in PATTERN.findall("\n".join(lines)):
        record[k.strip()] = v.strip()
    return record


def brute_force_visits(folder):
    """Effective response per visit: {visit_id: (run_id, url, first_status, capture_id, attempt, status)}."""
    detail = pd.read_parquet(os.path.join(folder, "detail_fetches.parquet")).drop_duplicates("capture_id")
    out = {}
    for visit_id, group in detail.groupby("visit_id"):
        first = group[group.attempt == 1].sort_values("capture_id")
        if first.empty:
            continue
        a1 = first.iloc[0]
        second = group[group.attempt == 2].sort_values("capture_id")
        eff, attempt = (second.iloc[0], 2) if (a1.status == 429 and not second.empty) else (a1, 1)
        status = None if pd.isna(eff.status) else int(eff.status)
        first_status = None if pd.isna(a1.status) else int(a1.status)
        out[visit_id] = (a1.run_id, a1.url, first_status, eff.capture_id, attempt, status)
    return out


def brute_force(folder):
    runs = pd.read_parquet(os.path.join(folder, "crawl_runs.parquet"))
    listing = pd.read_parquet(os.path.join(folder, "listing_fetches.parquet")).drop_duplicates("capture_id")
    detail = pd.read_parquet(os.path.join(folder, "detail_fetches.parquet")).drop_duplicates("capture_id")
    out = {}
    for run in runs.itertuples():
        links = []
        for page in range(run.first_page, run.end_page):
            caps = listing[(listing.run_id == run.run_id) & (listing.page == page)]
            if caps.empty:
                continue
            used = caps.sort_values(["fetched_at", "capture_id"]).iloc[-1]
            if used.status != 200:
                continue
            links += parse_listing_page(_decode(used.body, used.headers))["hrefs"]
        visits = {}
        for visit_id, group in detail[detail.run_id == run.run_id].groupby("visit_id"):
            first = group[group.attempt == 1].sort_values("capture_id")
            if first.empty:
                continue
            a1 = first.iloc[0]
            second = group[group.attempt == 2].sort_values("capture_id")
            eff = second.iloc[0] if (a1.status == 429 and not second.empty) else a1
            visits.setdefault(a1.url, []).append((a1.fetched_at, visit_id, eff))
        for url in visits:
            visits[url].sort(key=lambda v: (v[0], v[1]))
        used_n = {}
        for ordinal, href in enumerate(links):
            n = used_n.get(href, 0)
            used_n[href] = n + 1
            queue = visits.get(href, [])
            if n >= len(queue):
                out[(run.run_id, ordinal)] = ("not_captured", None)
                continue
            eff = queue[n][2]
            if pd.isna(eff.status):
                out[(run.run_id, ordinal)] = ("fetch_error", None)
            elif eff.status != 200:
                out[(run.run_id, ordinal)] = ("http_status", None)
            else:
                page = parse_job_page(_decode(eff.body, eff.headers))
                if page["container_class"] is None:
                    out[(run.run_id, ordinal)] = ("no_description", None)
                elif any(i["key"] is None or i["value"] is None for i in page["items"]):
                    out[(run.run_id, ordinal)] = ("bad_item", None)
                else:
                    out[(run.run_id, ordinal)] = (None, _record(page))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crawl_equals_brute_force(spark, data_root, folder):
    sf001 = os.path.join(data_root, folder)
    expected = brute_force(sf001)
    got = {}
    for r in C.crawl_outcomes(spark, sf001).collect():
        got[(r["run_id"], r["ordinal"])] = (r["reason"], None if r["record"] is None else dict(r["record"]))
    assert set(got) == set(expected)
    mismatched = [k for k in expected if got[k] != expected[k]]
    assert not mismatched, [(k, got[k], expected[k]) for k in mismatched[:3]]
    records = C.crawl_job_records(spark, sf001).orderBy("run_id", "ordinal").limit(5)
    order = [list(r["keys"]) for r in records.select(F.map_keys("record").alias("keys")).collect()]
    first = [list(v[1].keys()) for k, v in sorted(expected.items()) if v[1] is not None][:5]
    assert order == first


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retries_and_pairing_equal_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    visits = brute_force_visits(path)
    got = {r["visit_id"]: (r["run_id"], r["url"], r["first_status"], r["capture_id"], r["attempt"], r["status"])
           for r in C.resolve_retry(spark, path).collect()}
    assert got == visits
    first_fetch = pd.read_parquet(os.path.join(path, "detail_fetches.parquet"))
    first_fetch = first_fetch[first_fetch.attempt == 1].sort_values("capture_id").drop_duplicates("visit_id")
    fetched = dict(zip(first_fetch.visit_id, first_fetch.fetched_at))
    queues = {}
    for visit_id, v in visits.items():
        queues.setdefault((v[0], v[1]), []).append((fetched[visit_id], visit_id))
    for q in queues.values():
        q.sort()
    links = {(r["run_id"], r["ordinal"]): r["href"] for r in C.crawl_listing_links(spark, path).collect()}
    expected, seen = {}, {}
    for (run, ordinal) in sorted(links):
        href = links[(run, ordinal)]
        n = seen.get((run, href), 0)
        seen[(run, href)] = n + 1
        queue = queues.get((run, href), [])
        if n < len(queue):
            vid = queue[n][1]
            expected[(run, ordinal)] = (href, vid, visits[vid][3], visits[vid][5])
        else:
            expected[(run, ordinal)] = (href, None, None, None)
    got = {(r["run_id"], r["ordinal"]): (r["href"], r["visit_id"], r["capture_id"], r["status"])
           for r in C.follow_links(spark, path).collect()}
    assert got == expected
