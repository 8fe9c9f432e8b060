"""Page layouts and records restored from their pages, against plain Python over the same captures."""

from collections import defaultdict
from html.parser import HTMLParser

import pytest

from jobsift.operators import pages
from jobsift.plans import crawl as C
from jobsift.sources.tables import DETAIL_FETCHES, Tables


class Divs(HTMLParser):
    def __init__(self, text):
        super().__init__()
        self.tokens = set()
        self.feed(text)

    def handle_starttag(self, tag, attrs):
        if tag == "div":
            self.tokens.update((dict(attrs).get("class") or "").split())


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_page_layouts(spark, data_root, table):
    folder = f"{data_root}/{table}"
    ids = lambda df: {r["capture_id"] for r in df.select("capture_id").collect()}
    records, described = ids(C.extract_job_records(spark, folder)), ids(C.require_description(spark, folder))
    fetched = {r["capture_id"]: r["fetched_at"] for r in Tables(spark, folder).detail_fetches.where("status = 200").collect()}
    wanted = defaultdict(list)
    for r in C.decode_bodies(spark, folder).where("source = 'detail'").collect():
        if r["capture_id"] in fetched:
            wanted[" ".join(sorted(Divs(r["text"]).tokens))].append(r["capture_id"])
    got = {r["layout"]: tuple(r)[1:] for r in C.page_layouts(spark, folder).collect()}
    assert got == {
        layout: (len(c), len(records & set(c)), len(set(c) - described), len((described - records) & set(c)), min(fetched[i] for i in c), max(fetched[i] for i in c), min(c))
        for layout, c in wanted.items()
    }


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_restore_cut_text(spark, data_root, table, tmp_path):
    folder = f"{data_root}/{table}"
    full = defaultdict(dict)
    for r in C.extract_company(spark, folder).collect():
        full[r["capture_id"]][r["key"]] = r["value"]
    for pairs in (C.extract_info_fields, C.extract_description_items):
        for r in sorted(pairs(spark, folder).collect(), key=lambda r: (r["capture_id"], r["pos"])):
            full[r["capture_id"]][r["key"]] = r["value"]
    page = {(r["run_id"], r["ordinal"]): r["capture_id"] for r in C.follow_links(spark, folder).collect()}
    stored = {(r["run_id"], r["ordinal"], r["url"]): r["record"] for r in C.crawl_job_records(spark, folder).collect()}
    wanted = {key: (old, full[page[key[:2]]]) for key, old in stored.items()}
    key = lambda r: (r["run_id"], r["ordinal"], r["url"])
    got = C.restore_cut_text(spark, folder, f"{tmp_path}/records").collect()
    assert {key(r): (r["old_record"], r["record"]) for r in got} == {k: v for k, v in wanted.items() if v[0] != v[1]}
    assert got
    assert {key(r): r["record"] for r in spark.read.parquet(f"{tmp_path}/records").collect()} == {k: new for k, (_, new) in wanted.items()}


def test_built_pages(spark):
    # Made-up pages: values with equals signs, a heading given twice, and div classes that differ in case.
    def page(n, *items, classes="job-description"):
        blocks = "".join(f'<div class="job-description__item"><h3>{k}</h3><div class="job-description__item--content">{v}</div></div>' for k, v in items)
        return (n, 1, n, "u", 1, None, None, 200, None, None, f'<div class="{classes}">{blocks}</div>'.encode())

    rows = [
        page(1, ("a", "x == y"), ("b", "2")),
        page(2, ("a", "x = y"), ("a", "z")),
        page(3, ("a", "p === q"), ("b", "")),
        page(4, ("a", "1"), classes="job-description  B b\tB"),
        (5, 1, 5, "u", 1, None, None, 200, None, None, b""),
        (6, 1, 6, "u", 1, None, None, 200, None, None, None),
    ]
    detail = spark.createDataFrame(rows + rows[:1], DETAIL_FETCHES)
    found = {r["capture_id"]: r for r in pages.uncut_records(detail).collect()}
    assert found[1]["record"] == {"a": "x == y", "b": "2"} and found[1]["old_record"] == {"a": "x", "b": "2"}
    assert found[2]["record"] == {"a": "z"} and found[2]["old_record"] is None
    assert found[3]["record"] == {"a": "p === q", "b": ""} and found[3]["old_record"] not in (None, found[3]["record"])
    layouts = {r["layout"]: (r["n_pages"], r["n_records"], r["n_no_description"]) for r in pages.page_layouts(detail).collect()}
    items = "job-description job-description__item job-description__item--content"
    assert layouts == {items: (3, 3, 0), f"B b {items}": (1, 1, 0), "": (1, 0, 1)}
