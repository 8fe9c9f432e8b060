"""Sectioned text: render, split with the two-equals cut, fold into records."""

import re

from pyspark.sql import functions as F

from jobsift.functions.sections import parse_sections, render_sections, sections_to_map

CASES = [
    ("=== A ===\nx\ny\n=== B ===\nz", [("A", "x\ny"), ("B", "z")]),
    ("=== A ===\n\n=== B ===\nz", [("A", ""), ("B", "z")]),
    ("=== A ===\nx == y\n=== B ===\nz", [("A", "x"), ("B", "z")]),
    ("=== A ===\nx === y\n=== B ===\nz\n=== C ===\nw", [("A", "x"), ("y", "B"), ("z", "C")]),
    ("===  ===\nv", [("", "v")]),
    ("pre\n=== A ===\n1\n=== B ===\n2\n=== A ===\n3", [("A", "1"), ("B", "2"), ("A", "3")]),
    ("none", []),
    ("", []),
]


def test_parse_sections(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "id int, text string")
    rows = df.select("id", parse_sections(F.col("text")).alias("p")).orderBy("id").collect()
    for row, (_, expected) in zip(rows, CASES):
        assert [(p["key"], p["value"]) for p in row["p"]] == expected


def test_last_value_wins_first_position_kept(spark):
    df = spark.createDataFrame([("pre\n=== A ===\n1\n=== B ===\n2\n=== A ===\n3",)], "text string")
    record = df.select(sections_to_map(parse_sections(F.col("text"))).alias("m")).first()["m"]
    assert list(record.items()) == [("A", "3"), ("B", "2")]


def test_render_then_parse_round_trips_plain_pairs(spark):
    pairs = [("Tên công ty", "ACME"), ("Mức lương", ""), ("Mô tả", "a\nb")]
    df = spark.createDataFrame([(pairs,)], "pairs array<struct<key:string,value:string>>")
    text = df.select(render_sections(F.col("pairs")).alias("t")).first()["t"]
    assert text == "=== Tên công ty ===\nACME\n=== Mức lương ===\n\n=== Mô tả ===\na\nb"
    back = df.select(parse_sections(render_sections(F.col("pairs"))).alias("p")).first()["p"]
    assert [(p["key"], p["value"]) for p in back] == pairs


def test_values_with_equals_signs_and_any_white_space(spark):
    # Made-up texts: single, double and triple equals signs at every place of a value, and all kinds of white space.
    values = ["a=b", "=", "a=", "=a", "a=b=c==d", "a==", "== a", "a\n=\n", "\u3000a\xa0=\x1c", "x" * 5000 + "=" + "y" * 5000 + "==z", ""]
    texts = [f"=== k ===\n{v}\n=== l\u2003===\n{w}" for v in values for w in values]
    plain = re.compile(r"===\s*(.*?)\s*===\s*([\s\S]*?)(?===|\Z)")
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", parse_sections(F.col("text")).alias("p"))
    for row in df.collect():
        assert [tuple(p) for p in row["p"]] == [(k.strip(), v.strip()) for k, v in plain.findall(row["text"])]
