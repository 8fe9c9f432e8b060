"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features describe its letters, symbols, words and
repetitions, and those of the lines before and after it; a transition weight ties
neighbouring labels. The field is trained on documents whose lines all bear the
document's label. A document's quality is the mean probability of its lines to be
good, by forward-backward, each line weighing its length.

Odd input: a null or empty text is one empty line; lines may have any length; where
there is nothing to learn from, every score is 0.5; repeated rows score alike; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobsift.llm.blocks import LOWER, Block, blocks, lines_of, span_hashes, word_spans
from jobsift.llm.samples import texts_of

#: Documents of each label that the field is fitted on.
PER_LABEL = 1500


def _class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_KINDS = [
    _class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    _class(b"0123456789"),
    _class(b"#*$%&|<>"),
    _class(b"!?"),
    _class(b".,;:"),
    _class(b"{}[]()=/\\_~^+@"),
]


def line_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, length, text number) of every line, its neighbours' features included."""
    starts, ends, doc = lines_of(block)
    size = ends - starts
    bytes_ = np.maximum(size, 1)
    columns = []
    for kind in _KINDS:
        sums = np.concatenate([[0], np.cumsum(kind[block.data])])
        columns.append((sums[ends] - sums[starts]) / bytes_)
    lowered = Block(0, LOWER[block.data], block.bounds)
    w_start, w_end, w_doc = word_spans(lowered)
    line = np.searchsorted(starts, w_start, "right") - 1
    words = np.maximum(np.bincount(line, minlength=len(starts)), 1)
    hashes = span_hashes(lowered.data, w_start, w_end)
    order = np.lexsort((np.arange(len(hashes)), hashes, w_doc))
    seen = np.zeros(len(hashes), bool)
    same = (hashes[order][1:] == hashes[order][:-1]) & (w_doc[order][1:] == w_doc[order][:-1])
    near = order[1:] - order[:-1] <= 2
    seen[order[1:][same & near]] = True
    columns.append(np.bincount(line[seen], minlength=len(starts)) / words)
    columns.append(np.minimum(np.bincount(line, weights=w_end - w_start, minlength=len(starts)) / words / 20, 2))
    lines = span_hashes(block.data, starts, ends)
    order = np.lexsort((np.arange(len(lines)), lines, doc))
    again = np.zeros(len(lines))
    again[order[1:]] = (lines[order][1:] == lines[order][:-1]) & (doc[order][1:] == doc[order][:-1]) & (size[order][1:] > 0)
    columns += [again, np.log1p(size) / 8, size == 0]
    own = np.stack(columns, 1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    joined = (doc[1:] == doc[:-1])[:, None]
    before[1:], after[:-1] = own[:-1] * joined, own[1:] * joined
    return np.hstack([own, np.sqrt(own[:, :7]), before, after, np.ones((len(own), 1))]), size + 1.0, doc


def forward_backward(scores: np.ndarray, links: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """(each line's label probabilities, summed pair probabilities, log partition) of all chains.

    Lines are ordered by text. Chains advance together, longest first, so each step
    is one operation on the chains that still have a line there.
    """
    counts = np.bincount(doc)
    chains = np.argsort(-counts, kind="stable")
    chains = chains[counts[chains] > 0]
    first = (np.cumsum(counts) - counts)[chains]
    counts = counts[chains]
    active = np.searchsorted(-counts, -np.arange(1, counts[0] + 1), "right") if len(counts) else []
    top = scores.max(1, keepdims=True)
    local, link = np.exp(scores - top), np.exp(links)
    forward, scale = np.empty_like(scores), np.empty(len(scores))
    for t, k in enumerate(active):
        at = first[:k] + t
        a = local[at] if t == 0 else (forward[at - 1] @ link) * local[at]
        scale[at] = a.sum(1)
        forward[at] = a / scale[at, None]
    backward, pairs = np.ones_like(scores), np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        ahead = backward[at] * local[at] / scale[at, None]
        pairs += forward[at - 1].T @ ahead * link
        backward[at - 1] = ahead @ link.T
    return forward * backward, pairs, float(np.log(scale).sum() + top.sum())


@dataclass
class LineField:
    """Weights of the features for a good line, and of neighbouring labels."""

    weights: np.ndarray | None
    links: np.ndarray

    def scores(self, block: Block) -> np.ndarray:
        """Length-weighted share of good lines of each text."""
        if self.weights is None:
            return np.full(len(block), 0.5)
        x, size, doc = line_features(block)
        good = forward_backward(np.stack([np.zeros(len(x)), x @ self.weights], 1), self.links, doc)[0][:, 1]
        share = np.bincount(doc, weights=good * size, minlength=len(block)) / np.bincount(doc, weights=size, minlength=len(block))
        return np.clip(share, 0, 1)


def train(texts: list[str], good: np.ndarray, steps: int = 150, rate: float = 0.15, penalty: float = 1e-4) -> LineField:
    """Maximise the labels' likelihood given the lines, each document weighing the same."""
    parts, first = [], 0
    for block in blocks(pa.array(texts, pa.string())):
        x, _, doc = line_features(block)
        parts.append((x, doc, good[first : first + len(block)].astype(int)[doc], len(block)))
        first += len(block)
    w, links = np.zeros(parts[0][0].shape[1]), np.zeros((2, 2))
    moments = [np.zeros(len(w) + 4), np.zeros(len(w) + 4)]
    lines = sum(len(x) for x, *_ in parts)
    for step in range(1, steps + 1):
        slope, pull = -penalty * lines * w, -penalty * lines * links
        for x, doc, y, _ in parts:
            p, pairs, _ = forward_backward(np.stack([np.zeros(len(x)), x @ w], 1), links, doc)
            slope = slope + x.T @ (y - p[:, 1])
            joined = doc[1:] == doc[:-1]
            pull = pull - pairs
            np.add.at(pull, (y[:-1][joined], y[1:][joined]), 1)
        g = np.concatenate([slope, pull.ravel()]) / lines
        moments = [0.9 * moments[0] + 0.1 * g, 0.99 * moments[1] + 0.01 * g * g]
        move = rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        w, links = w + move[:-4], np.clip(links + move[-4:].reshape(2, 2), -2, 2)
    return LineField(w, links)


def fit(docs: DataFrame, labelled: DataFrame, per_label: int = PER_LABEL) -> LineField:
    """Learn from ``docs(doc_id, text)`` and ``labelled(doc_id, label)``, 1 for good."""
    sample = texts_of(docs, labelled, per_label)
    if sample["label"].nunique() < 2:
        return LineField(None, np.zeros((2, 2)))
    return train(sample["text"].tolist(), sample["label"].to_numpy() == 1)


def score(texts: DataFrame, field: LineField) -> DataFrame:
    """(doc_id, score) of every row of ``texts(doc_id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                ids = batch.column("doc_id").slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([ids, pa.array(field.scores(block))], names=["doc_id", "score"])

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
