"""Ranked search, nearest vectors and hard negatives against plain comparisons of all rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsift.llm import exact_search, hard_negatives, ranked_search, top_lists, vector_tiles
from jobsift.llm.top_lists import TopLists


def odd_vectors(r, clusters=12, size=8):
    """(vec_id, vector, label): close groups, ties, and vectors that take no part; made up for the test."""
    rows = []
    for _ in range(clusters):
        centre = r.normal(size=size)
        rows += [(centre + r.normal(size=size) * 0.3).tolist() for _ in range(25)]
    rows += [rows[3]] * 30 + [[0.0] * size, [1e30] + [0.0] * (size - 1), None, [None] + [1.0] * (size - 1), [float("nan")] * size, [float("inf")] * size, [1.0, 2.0], [2.0, 1.0], []]
    rows = [(i, v, None if i % 41 == 0 else i % 3) for i, v in enumerate(rows)]
    return rows + [rows[40], rows[0], (None, rows[3][1], 1)]


def whole(vector, scale):
    """The scaled vector, or None if it takes no part."""
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    limit = math.floor(math.sqrt(2**53 / max(1, len(vector))))
    return [max(-limit, min(limit, math.floor(scale * x))) for x in vector]


def ranked(query, rows):
    """(id, score, label) of the other rows, the best first."""
    found = [(i, sum(a * b for a, b in zip(query[1], v)), label) for i, v, label in rows if i != query[0] and len(v) == len(query[1])]
    return sorted(found, key=lambda x: (-x[1], math.inf if x[0] is None else x[0]))


@pytest.fixture(params=[False, True])
def small_steps(request, monkeypatch):
    """Once with usual sizes, once with several blocks, tiles, steps and merges."""
    if request.param:
        monkeypatch.setattr(exact_search, "BLOCK", 7)
        monkeypatch.setattr(hard_negatives, "BLOCK", 7)
        monkeypatch.setattr(hard_negatives, "TILE", 50)
        monkeypatch.setattr(hard_negatives, "STEP", 4)
        monkeypatch.setattr(hard_negatives, "MEMBERS", 2)
        monkeypatch.setattr(vector_tiles, "TILE", 16)
        monkeypatch.setattr(top_lists, "FAN", 2)


def vectors_of(spark, rows):
    table = [(i, v, label, "x", 1, 2) for i, v, label in rows]
    return spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, member string, rank int, vector int").repartition(5)


def test_nearest_vectors(spark, small_steps):
    rows = odd_vectors(np.random.default_rng(1))
    fine = [(i, v, label) for i, v, label in ((i, whole(v, 64), label) for i, v, label in rows) if v is not None]
    wanted = []
    for query in {q[0]: q for q in fine if q[0] is not None and q[0] % 5 == 0}.values():
        wanted += [(query[0], k + 1, i, score) for k, (i, score, _) in enumerate(ranked(query, fine)[:20])]
    found = exact_search.nearest_vectors(vectors_of(spark, rows), F.col("vec_id") % 5 == 0, k=20)
    key = lambda x: (x[0], x[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(wanted, key=key)
    assert exact_search.nearest_vectors(vectors_of(spark, rows).limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_hard_negatives(spark, small_steps):
    rows = odd_vectors(np.random.default_rng(2))
    fine = [(i, v, label) for i, v, label in ((i, whole(v, 256), label) for i, v, label in rows) if v is not None and label is not None]
    wanted = []
    for anchor in {a[0]: a for a in fine if a[0] is not None and a[0] % 4 == 0}.values():
        others = ranked(anchor, fine)
        for positive, score, _ in [o for o in others if o[2] == anchor[2]][:5]:
            fits = [o for o in others if o[2] != anchor[2] and 30 * score <= 100 * o[1] <= 90 * score][:10]
            wanted += [(anchor[0], positive, k + 1, i, score, s) for k, (i, s, _) in enumerate(fits)]
    found = hard_negatives.mine(vectors_of(spark, rows), F.col("vec_id") % 4 == 0)
    key = lambda x: [math.inf if v is None else v for v in x]
    assert sorted(map(tuple, found.collect()), key=key) == sorted(wanted, key=key)
    assert hard_negatives.mine(vectors_of(spark, rows).limit(0), F.col("vec_id") % 4 == 0).count() == 0


def test_a_walk_ends_early():
    r = np.random.default_rng(3)
    x = np.floor(256 * np.concatenate([r.normal(size=(50, 16)) * 0.1 + c for c in r.normal(size=(80, 16)) * 3]))
    tile = vector_tiles.Tile(np.arange(len(x)), x, np.zeros(len(x), int))
    anchors = vector_tiles.Tile(np.arange(50), x[:50], np.zeros(50, int))
    free = np.full(50, np.inf)
    (cluster,) = hard_negatives.clustered(anchors, hard_negatives.directions(anchors.x, 1), np.arange(50), np.arange(50), -free, free)
    best = TopLists(50, 5)
    angles = np.arccos(np.clip(hard_negatives.unit(x) @ cluster.centre, -1, 1))
    scored = hard_negatives.walk(tile, np.linalg.norm(x, axis=1), angles, cluster, best, True)
    assert len(best.id) == 250 and scored < 0.5 * 50 * len(x)


WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected_matches(docs, queries, k):
    counts = [(i, Counter(terms_of(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_words = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    out = []
    for item in sorted({q[0] for q in queries}, key=lambda x: (x is None, x)):
        terms = {t for i, text in queries if i == item for t in terms_of(text)} & set(held)
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in terms}
        scored = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // n_words
            scored.append((i, sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)))
        scored = sorted((s for s in scored if s[1] > 0), key=lambda s: (-s[1], math.inf if s[0] is None else s[0]))
        out += [(item, rank + 1, i, score) for rank, (i, score) in enumerate(scored[:k])]
    return out


@pytest.mark.parametrize("segment, merge", [(2 << 20, 64), (600, 2)])
def test_ranked_search(spark, monkeypatch, segment, merge):
    monkeypatch.setattr(ranked_search, "SEGMENT_BYTES", segment)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", segment)
    monkeypatch.setattr(top_lists, "FAN", merge)
    r = np.random.default_rng(4)
    vocabulary = [f"{a}{b}" for a in ("xin", "Chào", "đá", "w", "Ö", "7") for b in range(20)]
    text = lambda n: " ,.\n"[int(r.integers(4))].join(vocabulary[int(119 * r.random() ** 3)] for _ in range(n))
    docs = [(i, text(int(r.integers(1, 40)))) for i in range(300)]
    docs += [(300 + i, docs[5][1]) for i in range(40)] + [docs[7], docs[7], (400, None), (401, ""), (402, " ,;"), (None, docs[5][1]), (403, "xin0 " * 20000)]
    queries = [(i, text(int(r.integers(1, 15)))) for i in range(12)] + [(20, None), (21, "?!"), (22, "nowhere"), (3, "w1 đá2"), (3, "w1 đá2"), (None, "đá3")]
    table = spark.createDataFrame([(i, t, "x", 0, 0) for i, t in docs], "doc_id long, text string, item_id string, member int, rank int").repartition(4)
    asked = spark.createDataFrame([(i, t, 0, 0) for i, t in queries], "item_id long, text string, doc_id int, score int")
    key = lambda x: (math.inf if x[0] is None else x[0], x[1])
    found = sorted(map(tuple, ranked_search.search(table, asked, k=10).collect()), key=key)
    assert found == sorted(expected_matches(docs, queries, 10), key=key)
    assert ranked_search.search(table.limit(0), asked).count() == 0
    assert ranked_search.search(table, asked.limit(0)).count() == 0
