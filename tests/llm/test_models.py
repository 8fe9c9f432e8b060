"""Classifiers on made-up texts that they did not learn from, and the rule counts by plain Python."""

import random
import time
import re

import numpy as np
import pytest

from jobsift.llm import language_id, quality_crf, quality_rules, samples, toxicity
from jobsift.llm.blocks import blocks
import pyarrow as pa

ODD = [(9001, None), (9002, ""), (9003, " \n\n "), (9004, "x"), (9005, "12 !!"), (None, "no id here"), (9006, "lang " * 30000)]


def prose(r, letters="abcdefghijklmnop", words=120):
    return "".join("".join(r.choice(letters) for _ in range(r.randint(2, 8))) + r.choice("     \n") for _ in range(words))


def scored(spark, module, model, rows):
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, t in rows], "doc_id long, text string, label string, score double")
    return {r["doc_id"]: r["score"] for r in module.score(docs.repartition(2), model).collect()}


def fitted(spark, module, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return module.fit(docs, spark.createDataFrame(labels, "doc_id long, label int"))


def test_toxicity(spark):
    """Four invented insults stand in for real ones."""
    r = random.Random(1)
    rows, labels = [], []
    for i in range(900):
        words, toxic = prose(r).split(" "), int(i % 3 == 0)
        for _ in range(3 * toxic):
            words[r.randrange(len(words))] = r.choice(["zuqqle", "Vrexxo,", "quizzor!", "wyzzard"])
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    net = fitted(spark, toxicity, rows[:600], labels[:600])
    found = scored(spark, toxicity, net, rows[600:] + ODD)
    assert np.mean([(found[i] >= 0.5) == y for i, y in labels[600:]]) > 0.95
    assert len(found) == 300 + len(ODD) and all(0 <= s <= 1 for s in found.values())
    assert set(scored(spark, toxicity, fitted(spark, toxicity, rows[:5], []), rows[:5]).values()) == {0.0}


def test_line_quality(spark):
    r = random.Random(2)
    junk = [lambda: "HOME | CART | LOGIN\n" * 20, lambda: prose(r).upper().replace(" ", "!! "), lambda: "buy buy buy now now " * 40]
    rows = [(i, r.choice(junk)() if i % 3 == 0 else prose(r)) for i in range(600)]
    labels = [(i, int(i % 3 != 0)) for i in range(600)]
    field = fitted(spark, quality_crf, rows[:400], labels[:400])
    found = scored(spark, quality_crf, field, rows[400:] + ODD)
    assert np.mean([(found[i] >= 0.7) == y for i, y in labels[400:]]) > 0.95
    assert len(found) == 200 + len(ODD) and all(0 <= s <= 1 for s in found.values())
    assert set(scored(spark, quality_crf, fitted(spark, quality_crf, rows[:5], []), rows[:5]).values()) == {0.5}


def test_forward_backward_equals_enumeration():
    r = np.random.default_rng(3)
    scores, links, doc = r.normal(size=(4, 2)), r.normal(size=(2, 2)), np.array([0, 0, 0, 1])
    weight = {}
    for k in range(8):
        y = [k & 1, k >> 1 & 1, k >> 2]
        weight[tuple(y)] = np.exp(sum(scores[i, y[i]] for i in range(3)) + links[y[0], y[1]] + links[y[1], y[2]])
    p, pairs, log_total = quality_crf.forward_backward(scores, links, doc)
    total = sum(weight.values())
    for i in range(3):
        assert p[i, 1] == pytest.approx(sum(w for y, w in weight.items() if y[i]) / total)
    assert pairs.sum() == pytest.approx(2)
    assert log_total == pytest.approx(np.log(total) + np.log(np.exp(scores[3]).sum()))


def test_language(spark):
    r = random.Random(4)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "éàbcdhij"}
    rows = [(i, prose(r, letters[k], r.choice([3, 60])), k) for i, k in ((i, r.choice(list(letters))) for i in range(600))]
    schema = "doc_id long, text string, lang string"
    model = language_id.fit(spark.createDataFrame([*rows[:400], (7000, "no language", None), (7001, None, "aa")], schema))
    docs = spark.createDataFrame(rows[400:] + [(i, t, None) for i, t in ODD], schema)
    found = {x["doc_id"]: x for x in language_id.identify(docs, model).collect()}
    assert np.mean([found[i]["lang_pred"] == k for i, _, k in rows[400:]]) > 0.95
    assert all(found[i]["lang_pred"] == "und" for i in (9001, 9002, 9003, 9005))
    kept = {x["doc_id"] for x in language_id.with_known_language(docs, model).collect()}
    assert not kept & {9001, 9002, 9003, 9005} and len(kept) > 190
    nothing = language_id.fit(spark.createDataFrame([], schema))
    assert {x["lang_pred"] for x in language_id.identify(docs, nothing).collect()} == {"und"}


def test_ngram_counts_and_sparse_rows():
    texts = ["abca", "", "ÀB a", "aaaa", "ñ"]
    (block,) = blocks(pa.array(texts))
    counts = language_id.ngram_counts(*language_id.characters(block), len(block))
    parts = lambda t, sizes=(1, 2, 3): [t[i : i + n] for n in sizes for i in range(len(t) - n + 1)]

    def alone(gram):
        """Counts with 1 in the bucket of this n-gram: what it has beyond its shorter ones."""
        (one,) = blocks(pa.array([gram]))
        counts = language_id.ngram_counts(*language_id.characters(one), 1)[0]
        return counts - sum(alone(part) for part in parts(gram, range(1, len(gram))))

    for text, row in zip(texts, counts, strict=True):
        assert np.array_equal(row, sum((alone(g) for g in parts(text.lower())), np.zeros(language_id.BUCKETS, int)))
    x = language_id.tf_idf(counts, np.ones(language_id.BUCKETS, np.float32))
    sparse = language_id.SparseRows.of(iter([x[:2], x[2:]]))
    assert np.allclose(sparse.dense(np.array([4, 0, 0, 1, 2])), x[[4, 0, 0, 1, 2]], atol=1e-3)


def test_toxicity_slopes_equal_small_steps():
    (block,) = blocks(pa.array(["some words in a row", "other words, longer here: " * 8]))
    net, v = toxicity.Network(3), toxicity.Vocabulary(block)
    net.p = {k: x.astype(float) for k, x in net.p.items()}
    windows, text = v.windows(len(block))
    y = (text == 1).astype(float)

    def loss():
        odds = net.forward(net.vectors(v), windows).astype(float)
        return float(np.mean(np.log1p(np.exp(odds)) - y * odds))

    slopes, r = net.slopes(v, windows, y), np.random.default_rng(1)
    for name, g in slopes.items():
        flat = net.p[name].reshape(-1)
        for i in [int(np.abs(g).argmax()), int(r.integers(flat.size))]:
            kept, step = flat[i], 1e-2
            flat[i] = kept + step
            above = loss()
            flat[i] = kept - step
            below = loss()
            flat[i] = kept
            assert (above - below) / (2 * step) == pytest.approx(np.asarray(g).reshape(-1)[i], rel=0.02, abs=2e-4), name


def test_very_long_texts_are_not_learned_from(spark):
    rows = [(i, "é" * (samples.TEXT_BYTES // 2 + i - 5)) for i in range(10)]
    found = samples.texts_of(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, label int"), 100)
    assert found["doc_id"].tolist() == list(range(6))


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    twice, seen, dup = {w for w in windows if windows.count(w) > 1}, set(), 0
    covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(8)}
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(covered))


def test_rules(spark):
    r = random.Random(5)
    texts = [None, "", "\n \n", "é é\n\né é", "a#\na# \na#"] + [prose(r) for _ in range(20)]
    texts += [" ".join(r.choice("ab") for _ in range(r.randint(5, 60))) + "\nline two\nline two\n" for _ in range(30)]
    texts += ["| menu " * 30, prose(r).upper(), "w" * 5000]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, kept string, n_words int")
    for row in quality_rules.judge(docs.repartition(3)).collect():
        counts = plain_counts(texts[row["doc_id"]])
        assert tuple(row)[1:6] == counts
        assert row["base_failed"] == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row["base_failed"] and row["kept"])
        assert row["kept"] or not 5 <= row["doc_id"] < 25
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_cascade_order_never_changes_a_verdict(spark):
    r = random.Random(6)
    texts = [prose(r), prose(r).upper(), "| a " * 30, "no! no? " * 30, "same same " * 30, "line\n" * 40]
    (block,) = blocks(pa.array(texts))
    verdicts = {tuple(quality_rules.passes(block, np.ones(6, bool), r.sample(quality_rules.RULES, 5)).tolist()) for _ in range(10)}
    assert verdicts == {(True, False, False, False, False, False)}
    table = spark.createDataFrame([(t,) for t in texts * 20], "text string").repartition(3)
    # The first rule rejects nothing and takes its time, so it goes last.
    slow = lambda block: (time.sleep(0.01), np.zeros(len(block), bool))[1]
    ordered = quality_rules.order_rules(table, (slow, *quality_rules.RULES))
    assert ordered[-1] is slow and set(ordered[:-1]) == set(quality_rules.RULES)
    assert quality_rules.order_rules(table.limit(0)) == list(quality_rules.RULES)
