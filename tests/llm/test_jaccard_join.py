"""The n-gram Jaccard join against a comparison of all pairs."""

import random

import pytest

from jobsift.llm import jaccard_join
from jobsift.llm.jaccard_join import near_duplicates


def sets_of(rows, size):
    out = []
    for doc_id, text in rows:
        raw = (text or "").encode()
        words = bytes(b + 32 if 65 <= b <= 90 else b for b in raw).split()
        grams = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        out.append((doc_id, grams or ({tuple(words)} if words else set())))
    return out


def components(rows, size, percent):
    sets = sets_of(rows, size)
    low, links = list(range(len(sets))), [0] * len(sets)

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j in range(i):
            b = sets[j][1]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low[root(i)] = root(j)
                links[i] += 1
                links[j] += 1
    least = {}
    for i, (doc_id, _) in enumerate(sets):
        least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted((doc_id, len(s), least[root(i)], links[i]) for i, (doc_id, s) in enumerate(sets))


def corpus(seed):
    """Made-up word salad: edited copies of a few texts, shared lines, and odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 5)))
    line = " ".join(word() for _ in range(14))
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One"), (4, "one"), (5, "one two"), (6, "x y"), (7, "a b c"), (8, "A  b\nC")]
    for _ in range(12):
        base = [word() for _ in range(r.choice([9, 12, 25, 60, 200]))]
        for _ in range(r.randint(1, 9)):
            text = list(base)
            for _ in range(r.randint(0, 1 + len(base) // 25)):
                text[r.randrange(len(text))] = word()
            rows.append((len(rows) * 3, (line + "\n") * r.randint(0, 1) + " ".join(text)))
    return rows


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_equals_all_pairs(spark, size, percent):
    rows = corpus(size)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = near_duplicates(docs, size, percent / 100).collect()
    assert sorted(map(tuple, found)) == components(rows, size, percent)


def test_large_groups_in_slices(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SLICE", 3)
    monkeypatch.setattr(jaccard_join, "COLUMNS", 7)
    rows = corpus(4)
    rows += [(1000 + i, text) for i, (_, text) in enumerate(rows[::5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted(map(tuple, near_duplicates(docs, 3, 0.8).collect()))
    assert found == components(rows, 3, 80)
    assert [x[:3] for x in found] == sorted(map(tuple, near_duplicates(docs, 3, 0.8, count_links=False).collect()))


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, key long, n string, set_key int, component string")
    assert near_duplicates(docs).count() == 0
    docs = spark.createDataFrame([(5, "a b c d e f", 1, "x", None), (5, "a b c d e f", 2, None, 3)], "doc_id long, text string, key long, n string, set_key int")
    assert [tuple(r) for r in near_duplicates(docs).collect()] == [(5, 2, 5, 1), (5, 2, 5, 1)]


def test_rows_without_an_id_are_in_no_group(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(None, text), (None, text), (4, text), (9, text)], "doc_id long, text string")
    found = [tuple(r) for r in near_duplicates(docs, 3, 0.9).collect()]
    assert sorted(found, key=str) == [(4, 5, 4, 1), (9, 5, 4, 1), (None, 5, None, 0), (None, 5, None, 0)]


def test_a_crowd_of_almost_similar_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PAIRED", 2)
    r = random.Random(7)
    base = [f"w{i}" for i in range(150)]
    rows = []  # made-up edits of one text, some pairs just above the threshold and most just below it
    for i in range(60):
        text = list(base)
        for at in r.sample(range(150), r.randint(2, 6)):
            text[at] = f"x{r.randrange(40)}"
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, near_duplicates(docs, 5, 0.8).collect())) == components(rows, 5, 80)


def test_rows_of_a_crowd_grow_with_its_sets(spark):
    columns = "key long, together long, node long, part long, n long, sketch array<long>"
    crowd = spark.createDataFrame([(1, 200, i, i, 50, [0] * 8) for i in range(200)], columns)
    found = jaccard_join._close_sets(crowd, jaccard_join.Fraction(4, 5)).collect()
    assert sorted(map(tuple, found)) == [(0, i, True) for i in range(1, 200)]
    few = spark.createDataFrame([(1, 3, i, i, 50, [0] * 8) for i in range(3)], columns)
    found = jaccard_join._close_sets(few, jaccard_join.Fraction(4, 5)).collect()
    assert sorted(map(tuple, found)) == [(0, 1, False), (0, 2, False), (1, 2, False)]
