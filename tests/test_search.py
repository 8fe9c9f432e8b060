"""Postings search against a plain scoring of every posting."""

import math
import re
import shutil
import unicodedata
from collections import Counter

import pytest

from jobsift.operators import search
from jobsift.plans import tracking
from jobsift.plans.exports import upsert_latest_postings


def words(text):
    bare = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.category(c).startswith("M"))
    return re.findall(r"[^\W_]+", bare.replace("đ", "d"))


def exact(rows, queries, k=10):
    held = {url: Counter(w for text in [url, *(record or {}).values()] if text for w in words(text)) for url, record in rows}
    mean = sum(sum(c.values()) for c in held.values()) / len(held)
    found = {}
    for query in queries:
        scores = {}
        for word in set(words(query)):
            n = sum(word in c for c in held.values())
            for url, c in held.items():
                if word in c:
                    part = math.log(1 + (len(held) - n + 0.5) / (n + 0.5)) * 2.2 * c[word] / (c[word] + 0.3 + 0.9 * sum(c.values()) / mean)
                    scores[url] = scores.get(url, 0) + part
        found[query] = sorted(((round(s, 6), url) for url, s in scores.items()), key=lambda x: (-x[0], x[1]))[:k]
    return {q: best for q, best in found.items() if best}


def by_query(rows):
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r["query"], []).append((r["score"], r["posting_url"]))
        assert r["rank"] == len(found[r["query"]])
    return found


def agree(got, wanted):
    assert got.keys() == wanted.keys()
    for query, best in wanted.items():
        # Sums may round differently in the last place, which can swap neighbours.
        assert [s for s, _ in got[query]] == pytest.approx([s for s, _ in best], abs=2e-6)
        assert len({u for _, u in got[query]}) == len(best)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_current_postings(spark, data_root, table):
    folder = f"{data_root}/{table}"
    rows = [(r["posting_url"], r["record"]) for r in upsert_latest_postings(spark, folder).collect()]
    got = by_query(tracking.search_postings(spark, folder).collect())
    agree(got, exact(rows, tracking.COMMON_SEARCHES))
    assert got["Kỹ sư dữ liệu"] == got["ky su du lieu"]


def test_index_answers_alone_and_odd_texts(spark, tmp_path):
    # Made-up postings: no record, no values, accents in both normal forms, values that must not run together.
    rows = [("https://s/a", None), ("https://s/b", {}), ("https://s/đà-nẵng", {"x": "Kỹ sư", "y": "Đà"}), ("https://s/c", {"x": unicodedata.normalize("NFD", "kỹ SƯ sư"), "y": None})]
    rows += [(f"https://s/tie{i}", {"x": "ja", "y": "va"}) for i in range(15)]
    table = f"{tmp_path}/postings"
    spark.createDataFrame(rows, "posting_url string, record map<string,string>").write.parquet(table)
    search.write_index(spark.read.parquet(table), f"{tmp_path}/index")
    shutil.rmtree(table)
    queries = ["KY SU", "đà nẵng", "java", "ja ja", "", "?!", "nobody", "https"]
    got = by_query(search.search(spark, f"{tmp_path}/index", queries + ["ja ja"]).collect())
    assert got == {q: [(pytest.approx(s, abs=2e-6), u) for s, u in best] for q, best in exact(rows, queries).items()}
    assert "java" not in got and len(got["ja ja"]) == 10
    assert search.search(spark, f"{tmp_path}/index", []).count() == 0


def test_no_postings(spark, tmp_path):
    search.write_index(spark.createDataFrame([], "posting_url string, record map<string,string>"), f"{tmp_path}/index")
    assert search.search(spark, f"{tmp_path}/index", ["a"]).count() == 0


def test_words_are_counted_within_their_posting(spark):
    rows = [("a", ["x", "b", "x", "đ", "x"]), ("b", ["y"]), ("c", []), (None, ["x", "x"]), ("d", None)]
    counted = search.word_counts(spark.createDataFrame(rows, "posting_url string, words array<string>"))
    found = {r["posting_url"]: (r["length"], dict(map(tuple, r["counts"] or []))) for r in counted.collect()}
    assert {url: counts for url, (_, counts) in found.items()} == {url: dict(Counter(words or [])) for url, words in rows}
    assert {url: length for url, (length, _) in found.items() if url != "d"} == {url: len(words) for url, words in rows if words is not None}
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan


def test_a_task_sorts_a_bounded_part_of_the_entries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "SORTED_AT_ONCE", 50)
    rows = [(f"https://s/{i}", {"x": "common words"}) for i in range(200)]
    search.write_index(spark.createDataFrame(rows, "posting_url string, record map<string,string>"), f"{tmp_path}/index")
    entries = spark.read.parquet(f"{tmp_path}/index/entries")
    common = entries.where("word = 'common'")
    assert common.count() == 200 and common.select("_metadata.file_path").distinct().count() >= 3
