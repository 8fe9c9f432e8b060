"""Near duplicates and clusters against brute force."""

import itertools
import random

from jobsift.operators.similarity import duplicate_clusters, near_duplicate_pairs

WORDS = "dữ liệu python spark kafka hệ thống phân tích báo cáo khách hàng nền tảng đội ngũ".split()


def _postings(seed=11, n=60):
    rng = random.Random(seed)
    base = [[rng.choice(WORDS) for _ in range(30)] for _ in range(8)]
    rows = []
    for i in range(n):
        words = list(base[rng.randrange(len(base))])
        for _ in range(rng.choice([0, 0, 1, 3, 8])):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        rows.append((f"https://s/p{i:03d}", {"Mô tả công việc": " ".join(words)}))
    rows.append(("https://s/short", {"Mô tả công việc": "hai từ"}))
    rows.append(("https://s/none", {"Kinh nghiệm": "2 năm"}))
    return rows


def _shingles(text):
    words = text.lower().split()
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def _truth(rows, threshold=0.8):
    sets = {u: _shingles(r.get("Mô tả công việc", "")) for u, r in rows}
    pairs = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= threshold:
                pairs[(a, b)] = j
    return pairs


def test_near_duplicates_are_exact(spark):
    rows = _postings()
    postings = spark.createDataFrame(rows, "posting_url string, record map<string,string>")
    got = {(r["posting_a"], r["posting_b"]): r["similarity"] for r in near_duplicate_pairs(postings).collect()}
    truth = _truth(rows)
    assert truth, "the built postings must hold near duplicates"
    assert set(got) == set(truth)
    assert all(abs(got[k] - truth[k]) < 1e-12 for k in truth)


def test_clusters_are_connected_components(spark):
    rows = _postings(seed=4)
    postings = spark.createDataFrame(rows, "posting_url string, record map<string,string>")
    got = {r["posting_url"]: (r["cluster"], r["cluster_size"]) for r in duplicate_clusters(postings).collect()}
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in _truth(rows):
        parent[root(a)] = root(b)
    members = {}
    for u in parent:
        members.setdefault(root(u), []).append(u)
    expected = {u: (min(m), len(m)) for m in members.values() for u in m}
    assert got == expected


def test_connected_labels_on_a_long_chain(spark):
    from jobsift.operators.similarity import connected_labels

    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(80)]
    other = [("x1", "x2"), ("x3", "x2")]
    edges = spark.createDataFrame(chain + other, "src string, dst string")
    names = sorted({n for e in chain + other for n in e} | {"alone"})
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    labels = {r["node"]: r["label"] for r in connected_labels(edges, nodes).collect()}
    assert all(labels[f"n{i:03d}"] == "n000" for i in range(81))
    assert {labels["x1"], labels["x2"], labels["x3"]} == {"x1"}
    assert labels["alone"] == "alone"
