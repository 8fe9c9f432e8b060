"""Page-extraction queries against plain Python over the same captures.

The Python side shares the page parser but filters, deduplicates, numbers
and splits sectioned text on its own (with Python's re), so it checks the
Spark plumbing and the Java form of the section pattern on real pages.
"""

import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from jobsift.functions.html import parse_job_page, parse_listing_page
from jobsift.plans import crawl as C

PATTERN = re.compile(r"===\s*(.*?)\s*===\s*([\s\S]*?)(?===|$)")
COMPANY = "Tên công ty"


def _decode(body, headers):
    charset = ""
    items = headers.items() if isinstance(headers, dict) else (headers or [])
    for key, value in items:
        if key.lower() == "content-type":
            m = re.search(r"(?i)charset\s*=\s*[\"']?([^\"';\s]+)", value or "")
            charset = m.group(1).lower() if m else ""
            break
    raw = bytes(body)
    return raw.decode("latin-1") if charset in ("iso-8859-1", "latin-1") else raw.decode("utf-8", "replace")


def _pages(folder, table):
    df = pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
    df = df[df.status == 200].drop_duplicates("capture_id")
    return {r.capture_id: _decode(r.body, r.headers) if r.body is not None else None for r in df.itertuples()}


def _pairs(page):
    pairs = [(COMPANY, page["company"])] if page["company"] is not None else []
    return pairs + [(p["key"], p["value"]) for p in page["info"]] + [(p["key"], p["value"]) for p in page["items"]]


def _text(pairs):
    return "\n".join(f"=== {k} ===\n{v}" for k, v in pairs)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    parsed = {cid: parse_job_page(html) for cid, html in _pages(folder, "detail_fetches").items()}
    return folder, parsed


def _good(parsed):
    return {
        cid: p for cid, p in parsed.items()
        if p["container_class"] is not None and not any(i["key"] is None or i["value"] is None for i in p["items"])
    }


def test_container_company_and_info(spark, case):
    folder, parsed = case
    got = {r["capture_id"]: r["container_class"] for r in C.require_description(spark, folder).collect()}
    assert got == {c: p["container_class"] for c, p in parsed.items() if p["container_class"] is not None}
    got = {r["capture_id"]: r["text"] for r in C.extract_description_text(spark, folder).collect()}
    assert got == {c: p["container_text"] for c, p in parsed.items() if p["container_class"] is not None}
    got = {r["capture_id"]: (r["key"], r["value"]) for r in C.extract_company(spark, folder).collect()}
    assert got == {c: (COMPANY, p["company"]) for c, p in parsed.items() if p["company"] is not None}
    got = sorted(tuple(r) for r in C.extract_info_fields(spark, folder).collect())
    assert got == sorted((c, i, q["key"], q["value"]) for c, p in parsed.items() for i, q in enumerate(p["info"]))


def test_items_and_element_text(spark, case):
    folder, parsed = case
    good = _good(parsed)
    got = sorted(tuple(r) for r in C.extract_description_items(spark, folder).collect())
    assert got == sorted((c, i, q["key"], q["value"]) for c, p in good.items() for i, q in enumerate(p["items"]))
    got = sorted(tuple(r) for r in C.element_text(spark, folder).collect())
    expected = sorted(
        (c, i, q["text_lines"], q["text_flat"])
        for c, p in parsed.items() if p["container_class"] is not None for i, q in enumerate(p["contents"])
    )
    assert got == expected


def test_sections_round_trip(spark, case):
    folder, parsed = case
    good = _good(parsed)
    got = {r["capture_id"]: (r["n_pairs"], r["text"]) for r in C.render_sections(spark, folder).collect()}
    assert got == {c: (len(_pairs(p)), _text(_pairs(p))) for c, p in good.items()}
    split = {c: [(k.strip(), v.strip()) for k, v in PATTERN.findall(_text(_pairs(p)))] for c, p in good.items()}
    got = sorted(tuple(r) for r in C.parse_sections(spark, folder).collect())
    assert got == sorted((c, i, k, v) for c, pairs in split.items() for i, (k, v) in enumerate(pairs))
    maps = C.sections_to_map(spark, folder).select("capture_id", "keys", F.map_values("record").alias("values"))
    got = {r["capture_id"]: (list(r["keys"]), list(r["values"])) for r in maps.collect()}
    expected = {}
    for c, pairs in split.items():
        record = {}
        for k, v in pairs:
            record[k] = v
        expected[c] = (list(record), list(record.values()))
    assert got == expected


def test_titles(spark, case):
    folder, _ = case
    expected = {}
    for source, table in (("listing", "listing_fetches"), ("detail", "detail_fetches")):
        for cid, html in _pages(folder, table).items():
            title = parse_listing_page(html)["title"]
            if title is not None:
                expected[(source, cid)] = title
    got = {(r["source"], r["capture_id"]): r["title"] for r in C.extract_title(spark, folder).collect()}
    assert got == expected
