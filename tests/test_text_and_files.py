"""Envelopes, export files, heading normalisation and free-text parsing."""

import json
import unicodedata

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from jobsift.functions.html import listing_page_udf
from jobsift.functions.text import RECORDS_AT_ONCE, _canonical_map, canonical_keys, decode_body, pieces, strip
from jobsift.operators.postings import with_experience, with_salary


def test_strip_removes_what_python_strips_without_a_pattern(spark):
    texts = [f"{chr(c)}a{chr(c)}b {chr(c)}" for c in range(1, 0x3100)] + ["", " ", "\u3000\n", None]
    stripped = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip(F.col("t")).alias("s"))
    assert all(r["s"] == (None if r["t"] is None else r["t"].strip()) for r in stripped.collect())
    assert "regexp" not in stripped._jdf.queryExecution().optimizedPlan().toString()


def test_canonical_keys():
    nfd = unicodedata.normalize("NFD", "Mức lương")
    assert _canonical_map({nfd: "a", "Mức lương": "b"}) == {"Mức lương": "b"}
    assert _canonical_map({" k ": "2", "\tk": "9"}) == {"k": "9"}
    assert _canonical_map({"x": "1"}) == {"x": "1"}
    assert _canonical_map(None) is None


def test_decode_body_charsets(spark):
    rows = [
        ("caf\xe9".encode("latin-1"), {"content-type": 'text/html; charset="ISO-8859-1"'}),
        ("café".encode("utf-8"), {"Content-Type": "text/html"}),
        (b"ab\xe1\xbbx", {"Content-Type": "text/html; charset=utf-8"}),
        (b"", None),
    ]
    df = spark.createDataFrame(rows, "body binary, headers map<string,string>")
    got = [r[0] for r in df.select(decode_body(F.col("body"), F.col("headers"))).collect()]
    assert got == ["café", "café", b"ab\xe1\xbbx".decode("utf-8", "replace"), ""]


def test_salary_and_experience_forms(spark):
    salaries = ["12 - 18 triệu", "Trên 20  TRIỆU", "Tới 3,000 USD", "1,500 - 2,500 usd", "Thỏa thuận", "Negotiable",
                "khoảng 10 triệu", None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(salaries)], "i int, t string")
    got = [tuple(r["s"]) for r in with_salary(df, "t").orderBy("i").collect()]
    assert got == [
        ("VND", 12e6, 18e6, False), ("VND", 20e6, None, False), ("USD", None, 3000.0, False),
        ("USD", 1500.0, 2500.0, False), (None, None, None, True), (None, None, None, True),
        (None, None, None, False), (None, None, None, False),
    ]
    exps = ["Không yêu cầu kinh nghiệm", "Dưới 1 năm", "2 năm", "Trên 5 năm", "Dưới 2 năm", None]
    df = spark.createDataFrame([(i, e) for i, e in enumerate(exps)], "i int, t string")
    got = [tuple(r["e"]) for r in with_experience(df, "t").orderBy("i").collect()]
    assert got == [(0, 0), (0, 1), (2, 2), (5, None), (None, None), (None, None)]


def test_pieces_of_a_batch_are_all_of_it():
    texts = pd.Series(["aaaa", None, "b" * 9, "", "cc", "dddddd", "e"])
    found = [list(piece) for piece in pieces(texts, 10)]
    assert sum(found, []) == list(texts) and len(found) == 3
    assert list(pieces(texts[:0])) == []


def test_pages_are_parsed_slice_by_slice():
    # Made-up pages; a slice holds one of the long ones.
    pages = pa.array(["<title>a</title>" + " " * (1 << 20), None, "", "<title>b</title>" + " " * (1 << 20)])
    found = [part.to_pylist() for part in listing_page_udf().func(iter([pages, pages[:0]]))]
    assert max(map(len, found)) < len(pages)
    assert [page["title"] for part in found for page in part] == ["a", None, None, "b"]


def test_records_are_changed_a_few_at_a_time():
    # Made-up records. A batch whose keys are canonical is handed on as it is.
    kind = pa.map_(pa.string(), pa.string())
    odd = pa.array([[(" k", "1")], None, [], [("k", None), (" k", "2")]] * RECORDS_AT_ONCE, kind)
    found = [part.to_pylist() for part in canonical_keys.func(iter([odd]))]
    assert max(map(len, found)) == RECORDS_AT_ONCE
    assert [record for part in found for record in part] == [[("k", "1")], None, [], [("k", None)]] * RECORDS_AT_ONCE
    plain = pa.array([[("k", "1"), ("a", None)], None], kind)
    assert next(canonical_keys.func(iter([plain]))) is plain
