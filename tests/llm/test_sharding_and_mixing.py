"""Shards against an exhaustive search; the mix against targets worked out in plain Python."""

import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsift.llm.mixing import mix_sources
from jobsift.llm.sharding import minimax_cuts, shard


def test_cuts_are_minimax():
    r = random.Random(7)
    for _ in range(100):
        sizes, k = [r.randint(1, 30) for _ in range(r.randint(0, 8))], r.randint(1, 4)
        largest = lambda ends: max(sum(sizes[a:b]) for a, b in zip([0, *ends], [*ends, len(sizes)]))
        best = min(largest(c) for c in itertools.combinations_with_replacement(range(len(sizes) + 1), k - 1))
        ends = minimax_cuts(np.array(sizes, np.int64), k)
        assert ends[-1] == len(sizes) and largest(ends[:-1]) == best
        smallest = lambda ends: min(sum(sizes[a:b]) for a, b in zip([0, *ends], [*ends, len(sizes)]))
        fair = [smallest(c) for c in itertools.combinations_with_replacement(range(len(sizes) + 1), k - 1) if largest(c) == best]
        assert smallest(ends[:-1]) == max(fair)


def test_shards(spark):
    r = random.Random(8)
    rows = [(i, r.choice([None, "", "same", "é" * r.randint(1, 60), "x" * r.randint(0, 90)]), i, "a") for i in range(900)]
    rows += [rows[0], (None, "no id", 1, None)]
    schema = "doc_id long, text string, size long, shard string"
    found = shard(spark.createDataFrame(rows, schema).repartition(5)).toPandas()
    assert len(found) == len(rows)
    assert found.groupby("text_crc32")["shard"].nunique().max() == 1
    for _, part in found.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    expected = sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t, _, _ in rows)
    assert sorted(zip(found["size"], found["text_crc32"])) == expected
    sums = found.groupby("shard")["size"].sum()
    assert len(sums) <= 8 and sums.max() <= sums.sum() / 8 + found.groupby("text_crc32")["size"].sum().max()
    assert shard(spark.createDataFrame([], schema)).count() == 0


def test_a_large_group_of_equal_texts_leaves_no_shard_empty(spark):
    rows = [(i, "same " * 30) for i in range(1000)] + [(i, f"text {i} " + "x" * 90) for i in range(1000, 4000)]
    sums = shard(spark.createDataFrame(rows, "doc_id long, text string")).groupBy("shard").agg(F.sum("size").alias("size")).toPandas()["size"]
    assert len(sums) == 8 and sums.max() < 200_000
    assert sums.nsmallest(7).min() > 0.5 * sums.nsmallest(7).max()


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while True:
        level = left / max(1, sum(weight[s] for s in open_))
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        open_ -= full


def test_mix(spark):
    r = random.Random(9)
    sources = ["b", "a", "é", "Z", None, "hot", "hot", "hot", "hot", "zz"]
    rows = [(i, r.choice(["a  b\x0b", "é c d\n"]) * r.randint(0, 300), r.choice(sources), "x", 1) for i in range(3000)]
    rows += [(5000, None, "a", None, 2), (5001, "", None, "y", 3), rows[0], (None, "no id", "only", "", 4)]
    schema = "doc_id long, text string, source string, size string, target int"
    docs = spark.createDataFrame(rows, schema).repartition(4)
    found = mix_sources(docs).toPandas()
    sizes, of = {}, {}
    for doc_id, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        of[doc_id if doc_id is not None else -1] = source
    targets = plain_targets(sizes)
    found["source"] = [of[int(i)] for i in found["doc_id"].fillna(-1)]
    assert len(found) == len(rows) and (found["taken"] <= 2 * found["size"]).all()
    for source, target in targets.items():
        part = found[found["source"].isna()] if source is None else found[found["source"] == source]
        assert (part["source_size"] == sizes[source]).all() and part["target"].to_numpy() == pytest.approx(target)
        assert abs(part["taken"].sum() - target) <= max(64, 0.01 * target)
    again = mix_sources(docs.repartition(2)).toPandas()
    key = ["doc_id", "size", "taken"]
    assert found[key].sort_values(key).fillna(-1).to_numpy().tolist() == again[key].sort_values(key).fillna(-1).to_numpy().tolist()
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0


def test_small_sources_in_a_large_corpus(spark):
    large = spark.range(2500).selectExpr("id AS doc_id", "repeat('a ', 4000) AS text", "concat('large ', id % 3) AS source")
    small = spark.range(5000, 5400).selectExpr("id AS doc_id", "repeat('b ', 10) AS text", "concat('small ', id % 4) AS source")
    found = mix_sources(large.unionByName(small)).where("size = 10").groupBy((F.col("doc_id") % 4).alias("source"))
    found = found.agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(found) == 4
    for row in found:
        assert row.target == 2000 and abs(row.taken - row.target) <= 64


def test_tiny_sources_in_a_large_corpus(spark):
    large = spark.range(300).selectExpr("id AS doc_id", "repeat('a ', 4000) AS text", "concat('large ', id % 3) AS source")
    tiny = spark.range(5000, 5004).selectExpr("id AS doc_id", "repeat('b ', 10) AS text", "concat('tiny ', id) AS source")
    found = mix_sources(large.unionByName(tiny)).where("size = 10").collect()
    assert [row.target for row in found] == [20] * 4
    assert all(abs(row.taken - row.target) <= 2 for row in found)
