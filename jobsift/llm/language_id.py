"""Language identification by a sparse linear model of character n-grams.

Texts are vectors of hashed one- to three-character n-grams, weighted by TF-IDF with
the document frequencies of all documents to learn from. The multinomial logistic
regression is trained with follow-the-regularised-leader, whose L1 penalty leaves
most weights zero and whose L2 penalty keeps the others small; a temperature fitted
on rows left out of the training turns its outputs into calibrated probabilities.

Odd input: a text that is null or holds no letter is ``und`` with score 0, as is
everything where there is nothing to learn from; rows without a language teach
nothing; repeated rows are predicted alike; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.blocks import Block, blocks, tidy
from jobsift.llm.samples import texts_of

UNKNOWN = "und"
BUCKETS = 4096
#: Texts of each language that the model is fitted on.
PER_LANGUAGE = 1500
BLOCK_ROWS = 256


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def characters(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(code points in lower case up to Latin-1, text number) of a block's characters."""
    codes = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).copy()
    first = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])[block.bounds]
    upper = ((codes >= 65) & (codes <= 90)) | ((codes >= 0xC0) & (codes <= 0xDE) & (codes != 0xD7))
    codes[upper] += 32
    return codes, np.repeat(np.arange(len(block)), np.diff(first))


def ngram_counts(codes: np.ndarray, doc: np.ndarray, rows: int) -> np.ndarray:
    """Counts of hashed n-grams, a row for each text."""
    place = doc * BUCKETS
    total = np.zeros(rows * BUCKETS, np.int64)
    mixed = np.zeros(len(codes), np.uint32)
    for size in (1, 2, 3):
        n = len(codes) - size + 1
        if n <= 0:
            break
        mixed = (mixed[:n] * np.uint32(0x01000193)) ^ (codes[size - 1 :] * np.uint32(0x9E3779B1))
        bucket = (mixed * np.uint32(0x85EBCA6B) >> np.uint32(20)).astype(np.int64)
        inside = doc[:n] == doc[size - 1 :]
        total += np.bincount((place[:n] + bucket)[inside], minlength=len(total))
    return total.reshape(rows, BUCKETS)


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Rows of length one: one plus the log of each count, times ``idf``."""
    x = np.log1p(counts.astype(np.float32)) * idf
    return x / np.maximum(np.sqrt((x * x).sum(1, keepdims=True)), 1e-9)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


@dataclass
class SparseRows:
    """Rows of which only the filled places are kept; ``dense`` gives a few at a time."""

    ends: np.ndarray
    places: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, parts: Iterator[np.ndarray]) -> SparseRows:
        """From matrices that follow each other."""
        sizes, places, values = [np.zeros(1, np.int64)], [np.zeros(0, np.uint16)], [np.zeros(0, np.float16)]
        for x in parts:
            row, place = np.nonzero(x)
            sizes.append(np.bincount(row, minlength=len(x)))
            places.append(place.astype(np.uint16))
            values.append(x[row, place].astype(np.float16))
        return cls(np.cumsum(np.concatenate(sizes)), np.concatenate(places), np.concatenate(values))

    def dense(self, rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), BUCKETS), np.float32)
        for to, row in zip(out, rows, strict=True):
            at = slice(self.ends[row], self.ends[row + 1])
            to[self.places[at]] = self.values[at]
        return out


def follow_the_leader(
    x: SparseRows, y: np.ndarray, learned: np.ndarray, labels: int, l1: float = 0.02, l2: float = 0.05, rate: float = 1.0, rounds: int = 6, seed: int = 3
) -> np.ndarray:
    """Weights of a multinomial logistic regression on the ``learned`` rows, most of them zero."""
    z = np.zeros((BUCKETS, labels), np.float32)
    n = np.zeros_like(z)
    w = np.zeros_like(z)
    r = np.random.default_rng(seed)
    for _ in range(rounds):
        for rows in np.array_split(r.permutation(learned), max(1, len(learned) // 32)):
            part = x.dense(rows)
            p = softmax(part @ w)
            p[np.arange(len(rows)), y[rows]] -= 1
            g = part.T @ p
            root = np.sqrt(n + g * g)
            z += g - (root - np.sqrt(n)) / rate * w
            n += g * g
            w = np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((0.1 + np.sqrt(n)) / rate + l2), 0).astype(np.float32)
    return w


def temperature(scores: np.ndarray, y: np.ndarray) -> float:
    """The factor on the scores under which the labels are likeliest."""
    factors = np.geomspace(0.1, 50, 60)
    loss = [-np.log(np.maximum(softmax(scores * f)[np.arange(len(y)), y], 1e-9)).mean() for f in factors]
    return float(factors[int(np.argmin(loss))])


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray

    def predict(self, block: Block) -> tuple[list[str], np.ndarray]:
        """(language, score) of each text of a block."""
        codes, doc = characters(block)
        written = np.bincount(doc[_letters()[codes]], minlength=len(block)) > 0
        if not self.languages:
            return [UNKNOWN] * len(block), np.zeros(len(block))
        p = softmax(tf_idf(ngram_counts(codes, doc, len(block)), self.idf) @ self.weights)
        best = p.argmax(1)
        names = [self.languages[k] if w else UNKNOWN for k, w in zip(best, written, strict=True)]
        return names, np.where(written, p[np.arange(len(p)), best], 0).astype(float)


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text"), max_rows=BLOCK_ROWS):
                found[:-1] += (ngram_counts(*characters(block), len(block)) > 0).sum(0)
                found[-1] += len(block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(found)], names=["bucket", "n"])

    counts = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS + 1)
    out[counts["bucket"]] = counts["n"]
    return out


def _snippets(text: str, r: np.random.Generator) -> list[str]:
    """The text and a short piece of it, so that short texts are learned as well."""
    words = text.split()
    at = int(r.integers(0, max(1, len(words))))
    return [text, " ".join(words[at : at + int(r.integers(1, 12))])]


def fit(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs(doc_id, text, lang)``: frequencies of all, weights from a bounded sample."""
    known = docs.where("lang is not null and text is not null")
    sample = texts_of(known, known.select("doc_id", F.col("lang").alias("label")), per_language)
    frequencies = _document_frequencies(known)
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])).astype(np.float32) + 0.1
    languages = sorted(sample["label"].unique())
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0), np.float32))
    r = np.random.default_rng(1)
    texts = pa.array([piece for text in sample["text"] for piece in _snippets(text, r)], pa.string())
    x = SparseRows.of(tf_idf(ngram_counts(*characters(b), len(b)), idf) for b in blocks(texts, max_rows=BLOCK_ROWS))
    y = np.repeat(np.searchsorted(languages, sample["label"].to_numpy(str)), 2)
    check = np.repeat(r.random(len(sample)) < 0.15, 2)
    check[:2] = False
    weights = follow_the_leader(x, y, np.flatnonzero(~check), len(languages))
    if check.any():
        parts = np.array_split(np.flatnonzero(check), max(1, check.sum() // BLOCK_ROWS))
        weights = weights * np.float32(temperature(np.concatenate([x.dense(rows) @ weights for rows in parts]), y[check]))
    return LanguageModel(languages, idf, weights)


def identify(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``texts(doc_id, text)``."""

    @tidy
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), max_rows=BLOCK_ROWS):
                names, score = model.predict(block)
                ids = batch.column("doc_id").slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([ids, pa.array(names, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return texts.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def with_known_language(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is in a known language with score ``least`` or more."""

    @tidy
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(block) for block in blocks(batch.column("text"), max_rows=BLOCK_ROWS)]
            known = [name != UNKNOWN and score >= least for names, scores in found for name, score in zip(names, scores, strict=True)]
            yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
