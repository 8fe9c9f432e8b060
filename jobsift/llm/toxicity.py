"""Toxicity scores from a small recurrent network, trained and run with numpy.

A word enters the network as the sum of a learned vector of its own and the mean of
the vectors of its character n-grams, so that unseen forms of a known word are close
to it. Two gated recurrent units read a window of words in either direction, and an
attention layer weighs their states for the verdict. Windows overlap by half and cover
the whole text; a text is as toxic as its most toxic window.

Labels belong to texts, not windows. Training therefore starts from the windows of
toxic texts whose words stand out most against clean texts, and later takes those that
the network itself finds most toxic.

Odd input: a null or wordless text is a window without words; where there is nothing
to learn from, every score is 0; repeated rows score alike; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobsift.llm.blocks import LOWER, SPACE, Block, blocks, span_hashes, word_spans
from jobsift.llm.samples import texts_of

#: Texts of each label that the network is fitted on.
PER_LABEL = 1500
WINDOW, STEP = 32, 16
WORDS, GRAMS = 1 << 14, 1 << 13
SIZE, HIDDEN = 8, 8
BREAKS = SPACE.copy()
BREAKS[[c for c in range(33, 127) if not chr(c).isalnum()]] = True


class Vocabulary:
    """The distinct words of a block, and where they stand."""

    def __init__(self, block: Block):
        block = Block(0, LOWER[block.data], block.bounds)
        starts, ends, self.doc = word_spans(block, BREAKS)
        keys, first, self.word = np.unique(span_hashes(block.data, starts, ends), return_index=True, return_inverse=True)
        self.keys = keys
        self.row = (keys % np.uint64(WORDS - 1)).astype(np.int64) + 1
        # Character n-grams: three and four bytes anywhere in the word, or the short word itself.
        starts, ends = starts[first], ends[first]
        grams, owner = [], []
        for n in (3, 4):
            count = np.maximum(ends - starts - n + 1, 1 if n == 3 else 0)
            own = np.repeat(np.arange(len(keys)), count)
            at = starts[own] + np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
            grams.append(span_hashes(block.data, at, np.minimum(at + n, ends[own])))
            owner.append(own)
        owner = np.concatenate(owner)
        order = np.argsort(owner, kind="stable")
        self.grams = (np.concatenate(grams)[order] % np.uint64(GRAMS)).astype(np.int64)
        self.counts = np.bincount(owner, minlength=len(keys))
        self.firsts = np.cumsum(self.counts) - self.counts

    def grams_of(self, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``grams``, number in ``used``) of these words' n-grams."""
        counts = self.counts[used]
        own = np.repeat(np.arange(len(used)), counts)
        return self.firsts[used][own] + np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts), own

    def windows(self, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """(word numbers by window, -1 past the end; text of each window)."""
        counts = np.bincount(self.doc, minlength=rows)
        first = np.cumsum(counts) - counts
        number = np.maximum(1, -(-(counts - WINDOW) // STEP) + 1)
        text = np.repeat(np.arange(rows), number)
        start = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * STEP
        at = start[:, None] + np.arange(WINDOW)
        inside = at < counts[text][:, None]
        words = np.append(self.word, -1)
        return np.where(inside, words[np.minimum(first[text][:, None] + at, len(self.word))], -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Word and character vectors, two gated recurrent units, attention, and a verdict."""

    def __init__(self, seed: int = 1):
        r = np.random.default_rng(seed)
        normal = lambda *shape, scale=0.3: (r.standard_normal(shape) * scale).astype(np.float32)
        self.p = {"words": normal(WORDS, SIZE, scale=0.1), "grams": normal(GRAMS, SIZE, scale=0.1)}
        for way in "fb":
            self.p |= {f"x{way}": normal(SIZE, 3 * HIDDEN), f"h{way}": normal(HIDDEN, 3 * HIDDEN), f"c{way}": np.zeros(3 * HIDDEN, np.float32)}
        self.p |= {"attend": normal(2 * HIDDEN), "out": normal(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        self.scale = (1.0, 0.0)

    def vectors(self, v: Vocabulary, used: np.ndarray | None = None, alone: float | np.ndarray = 1) -> np.ndarray:
        """A vector for each distinct word, or each of ``used``, and a zero one for places past the end."""
        used = np.arange(len(v.keys)) if used is None else used
        out = np.zeros((len(used) + 1, SIZE), np.float32)
        if len(used):
            at, _ = v.grams_of(used)
            counts = v.counts[used]
            grams = np.add.reduceat(self.p["grams"][v.grams[at]], np.cumsum(counts) - counts)
            out[:-1] = self.p["words"][v.row[used]] * alone + grams / counts[:, None]
        return out

    def _read(self, gates: np.ndarray, windows: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """States of one recurrent unit over all windows, (place, window, unit)."""
        h = np.zeros((len(windows), HIDDEN), np.float32)
        states = np.empty((WINDOW, len(windows), HIDDEN), np.float32)
        for t in range(WINDOW) if way == "f" else range(WINDOW - 1, -1, -1):
            x, u = gates[windows[:, t]], h @ self.p[f"h{way}"]
            zr = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = np.tanh(x[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, z, r, n, u[:, 2 * HIDDEN :]))
            h = n + z * (h - n)
            states[t] = h
        return states

    def forward(self, vectors: np.ndarray, windows: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """The verdict on each window, as log odds."""
        both = []
        for way in "fb":
            keep = None if kept is None else kept.setdefault(way, [])
            both.append(self._read(vectors @ self.p[f"x{way}"] + self.p[f"c{way}"], windows, way, keep))
        states = np.concatenate(both, axis=2)
        weight = np.where(windows.T >= 0, states @ self.p["attend"], -30)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = (states * weight[:, :, None]).sum(0)
        if kept is not None:
            kept |= {"states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"][0]

    def slopes(self, v: Vocabulary, windows: np.ndarray, y: np.ndarray, alone=None) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over these windows.

        ``alone`` draws a factor for each word's own vector; zeros leave the word to its n-grams.
        """
        used = np.unique(windows[windows >= 0])
        alone = np.ones((len(used), 1), np.float32) if alone is None else alone(len(used))
        windows = np.where(windows >= 0, np.searchsorted(used, windows), -1)
        vectors, kept = self.vectors(v, used, alone), {}
        error = ((_sigmoid(self.forward(vectors, windows, kept)) - y) / len(y)).astype(np.float32)
        states, weight = kept["states"], kept["weight"]
        g = {k: np.zeros_like(x) for k, x in self.p.items()}
        g["out"], g["bias"] = kept["pooled"].T @ error, np.array([error.sum()])
        pooled = error[:, None] * self.p["out"]
        drawn = (states * pooled).sum(2)
        drawn = weight * (drawn - (weight * drawn).sum(0)) * (windows.T >= 0)
        g["attend"] = np.einsum("twh,tw->h", states, drawn)
        d_states = weight[:, :, None] * pooled + drawn[:, :, None] * self.p["attend"]
        d_vectors = np.zeros_like(vectors)
        for k, way in enumerate("fb"):
            d_h = np.zeros((len(windows), HIDDEN), np.float32)
            for t, h, z, r, n, u in reversed(kept[way]):
                d_h = d_h + d_states[t][:, k * HIDDEN : (k + 1) * HIDDEN]
                d_n = d_h * (1 - z) * (1 - n * n)
                d_z, d_r = d_h * (h - n) * z * (1 - z), d_n * u * r * (1 - r)
                to_h, to_x = np.hstack([d_z, d_r, d_n * r]), np.hstack([d_z, d_r, d_n])
                g[f"h{way}"] += h.T @ to_h
                g[f"c{way}"] += to_x.sum(0)
                g[f"x{way}"] += vectors[windows[:, t]].T @ to_x
                np.add.at(d_vectors, windows[:, t], to_x @ self.p[f"x{way}"].T)
                d_h = d_h * z + to_h @ self.p[f"h{way}"].T
        np.add.at(g["words"], v.row[used], d_vectors[:-1] * alone)
        at, own = v.grams_of(used)
        np.add.at(g["grams"], v.grams[at], (d_vectors[:-1] / v.counts[used][:, None])[own])
        return g

    def log_odds(self, block: Block, windows_at_once: int = 8192) -> np.ndarray:
        """The highest verdict on any window of each text."""
        v = Vocabulary(block)
        windows, text = v.windows(len(block))
        vectors = self.vectors(v)
        found = [self.forward(vectors, windows[i : i + windows_at_once]) for i in range(0, len(windows), windows_at_once)]
        return np.maximum.reduceat(np.concatenate(found), np.searchsorted(text, np.arange(len(block)))) if len(block) else np.zeros(0)

    def scores(self, block: Block) -> np.ndarray:
        return _sigmoid(self.log_odds(block) * self.scale[0] + self.scale[1]).astype(float)


def _standing_out(v: Vocabulary, toxic: np.ndarray) -> np.ndarray:
    """How much more often each word stands in toxic texts than in clean ones, as log odds."""
    pairs = np.unique(v.doc * len(v.keys) + v.word)
    doc, word = pairs // len(v.keys), pairs % len(v.keys)
    bad = np.bincount(word[toxic[doc]], minlength=len(v.keys))
    good = np.bincount(word[~toxic[doc]], minlength=len(v.keys))
    return np.log((bad + 0.1) / (toxic.sum() + 1)) - np.log((good + 1) / ((~toxic).sum() + 1))


def train(texts: list[str], toxic: np.ndarray, steps: int = 500, batch: int = 128, rate: float = 0.01, penalty: float = 1e-5, seed: int = 2) -> Network:
    """Fit the network to texts of which some windows are toxic if the text is."""
    r, net = np.random.default_rng(seed), Network(seed)
    (block,) = blocks(pa.array(texts, pa.string()), 1 << 40, 1 << 40)
    v = Vocabulary(block)
    windows, text = v.windows(len(block))
    rank = np.append(_standing_out(v, toxic), -30.0)[windows].max(1)
    firsts = np.searchsorted(text, np.arange(len(block)))
    clean = np.flatnonzero(~toxic[text])
    moments = {k: (np.zeros_like(x), np.zeros_like(x)) for k, x in net.p.items()}
    for step in range(1, steps + 1):
        if step % (steps // 3 + 1) == 0:
            vectors = net.vectors(v)
            rank = np.concatenate([net.forward(vectors, part) for part in np.array_split(windows, len(windows) // 8192 + 1)])
        if step == 1 or step % (steps // 3 + 1) == 0:
            top = np.maximum.reduceat(rank, firsts)
            worst = np.flatnonzero((rank >= top[text] - 1e-6) & toxic[text])
            hard = clean[np.argsort(-rank[clean])[: max(1, len(clean) // 20)]]
        chosen = np.concatenate([r.choice(worst, batch // 2), r.choice(clean, batch // 4), r.choice(hard, batch // 4)])
        known = lambda n: (r.random((n, 1)) < 0.6).astype(np.float32)
        for k, g in net.slopes(v, windows[chosen], toxic[text[chosen]], known).items():
            g, (m, s) = g + penalty * net.p[k], moments[k]
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            net.p[k] -= (rate * m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    _calibrate(net, net.log_odds(block), toxic)
    return net


def _calibrate(net: Network, odds: np.ndarray, toxic: np.ndarray, steps: int = 300) -> None:
    """Scale the highest verdict so that half means as likely toxic as not."""
    a, b = 1.0, -float(np.median(odds[toxic]) + np.median(odds[~toxic])) / 2
    for _ in range(steps):
        error = _sigmoid(a * odds + b) - toxic
        a, b = max(0.05, a - 0.05 * float((error * odds).mean())), b - 0.5 * float(error.mean())
    net.scale = (a, b)


def fit(docs: DataFrame, labelled: DataFrame, per_label: int = PER_LABEL) -> Network | None:
    """Learn from ``docs(doc_id, text)`` and ``labelled(doc_id, label)``, 1 for toxic."""
    sample = texts_of(docs, labelled, per_label)
    if sample["label"].nunique() < 2:
        return None
    return train(sample["text"].tolist(), sample["label"].to_numpy() == 1)


def score(texts: DataFrame, net: Network | None) -> DataFrame:
    """(doc_id, score) of every row of ``texts(doc_id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), max_bytes=1 << 20):
                ids = batch.column("doc_id").slice(block.first, len(block))
                found = net.scores(block) if net else np.zeros(len(block))
                yield pa.RecordBatch.from_arrays([ids, pa.array(found)], names=["doc_id", "score"])

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
