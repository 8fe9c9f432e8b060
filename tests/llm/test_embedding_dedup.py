"""Near-duplicate embeddings against all cosines."""

import numpy as np

from jobsift.llm import embedding_dedup
from jobsift.llm.embedding_dedup import similar_vectors


def expected(rows):
    fine = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and np.any(v) for _, v in rows]
    links, low = [0] * len(rows), list(range(len(rows)))

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            a, b = rows[i][1], rows[j][1]
            if fine[i] and fine[j] and len(a) == len(b) and np.dot(a, b) >= 0.9 * np.linalg.norm(a) * np.linalg.norm(b):
                links[i] += 1
                links[j] += 1
                low[root(i)] = root(j)
    least = {}
    for i, (vec_id, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), vec_id), vec_id)
    return sorted((vec_id, links[i], least[root(i)], vec_id == least[root(i)]) for i, (vec_id, _) in enumerate(rows))


def test_equals_all_cosines(spark, monkeypatch):
    r = np.random.default_rng(7)
    rows = [(0, None), (1, []), (2, [0.0] * 16), (3, [1.0, None] * 8), (4, [float("nan")] * 16), (5, [float("inf")] * 16), (6, [1.0, 2.0]), (7, [2.0, 4.0])]
    for _ in range(25):
        centre = r.normal(size=16)
        for _ in range(int(r.integers(1, 12))):
            rows.append((len(rows), (centre + r.normal(size=16) * 0.12).tolist()))
    rows += [(len(rows) + i, rows[20][1]) for i in range(40)]
    docs = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, label string, node int").repartition(3)
    for size in (1000, 9):  # whole buckets, and buckets in slices
        monkeypatch.setattr(embedding_dedup, "SLICE", size)
        found = sorted(tuple(x) for x in similar_vectors(docs).collect())
        wanted = expected(rows)
        met, every = sum(x[1] for x in found), sum(x[1] for x in wanted)
        assert 0.98 * every <= met <= every
        assert np.mean([a == b for a, b in zip(found, wanted)]) > 0.9
    assert similar_vectors(docs.limit(0)).count() == 0


def test_sketches_keep_pairs_at_the_threshold():
    r = np.random.default_rng(8)
    a, b = r.normal(size=(2, 4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    pairs = np.stack([embedding_dedup.sketches(a), embedding_dedup.sketches(0.9 * a + np.sqrt(1 - 0.81) * b)], axis=1)
    most = embedding_dedup.most_apart(0.9)
    assert np.mean([embedding_dedup.near_another(pair, most).all() for pair in pairs]) > 0.999
    assert embedding_dedup.near_another(embedding_dedup.sketches(a[:500]), most).mean() < 0.05
    assert not embedding_dedup.near_another(pairs[0, :1], most).any()
