"""Rule-based quality filter as a cascade that stops at the first failed rule.

Every text is measured for the base rules. Those that pass run through the further
rules; a text that fails one is not looked at again. What a rule costs and how much
it rejects is estimated on a sample, and the rules run in the order of texts rejected
for each second spent. The order changes the time only, never a verdict.

Odd input: a null text is an empty one; an empty text has no words and fails the base
rules; repeated rows are judged alike; other columns are ignored; an empty table gives
an empty one.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.blocks import SPACE, Block, blocks, lines_of, span_hashes, window_hashes, word_spans

WINDOW = 8
#: About so many texts, drawn by hash, are what the rules' costs and selectivities are estimated on.
SAMPLE = 400
_ROW_BITS = np.uint64(11)
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOLS = _class(b"#*$%&|<>")
_SHOUTS = _class(b"!?")
_UPPER = _class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _UPPER | _class(b"abcdefghijklmnopqrstuvwxyz")


def _per_text(block: Block, marked: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marked)])[block.bounds])


def _in_text(doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The hashes, made different for different texts of a block."""
    return doc.astype(np.uint64) << (np.uint64(64) - _ROW_BITS) | hashes >> _ROW_BITS


def measure(block: Block) -> dict[str, np.ndarray]:
    """The counts that the base rules and the reports need, for each text."""
    starts, ends, doc = word_spans(block)
    words = np.bincount(doc, minlength=len(block))
    letters = ~SPACE[block.data] & ((block.data & 0xC0) != 0x80)

    l_start, l_end, l_doc = lines_of(block)
    sums = np.concatenate([[0], np.cumsum(letters)])
    filled = sums[l_end] > sums[l_start]
    lines = _in_text(l_doc, span_hashes(block.data, l_start, l_end))[filled]
    distinct = np.bincount((np.unique(lines) >> (np.uint64(64) - _ROW_BITS)).astype(np.int64), minlength=len(block))

    repeated = np.zeros(len(doc) + 1, np.int64)
    if len(doc) >= WINDOW:
        at = np.flatnonzero(doc[: len(doc) - WINDOW + 1] == doc[WINDOW - 1 :])
        windows = _in_text(doc[at], window_hashes(span_hashes(block.data, starts, ends), WINDOW)[at])
        ordered = np.sort(windows)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            found = at[twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows]
            np.add.at(repeated, found, 1)
            np.add.at(repeated, found + WINDOW, -1)
    covered = np.cumsum(repeated)[:-1] > 0
    return {
        "n_words": words,
        "word_chars": _per_text(block, letters),
        "n_symbols": _per_text(block, _SYMBOLS[block.data]),
        "n_dup_lines": np.bincount(l_doc[filled], minlength=len(block)) - distinct,
        "n_repeat_words": np.bincount(doc[covered], minlength=len(block)),
    }


def fails_base(m: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or too many of them in repeated passages."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def _symbols(block: Block) -> np.ndarray:
    """More than one symbol for five words."""
    return 5 * _per_text(block, _SYMBOLS[block.data]) > np.bincount(word_spans(block)[2], minlength=len(block))


def _shouting(block: Block) -> np.ndarray:
    """More than two exclamation or question marks for five words."""
    return 5 * _per_text(block, _SHOUTS[block.data]) > 2 * np.bincount(word_spans(block)[2], minlength=len(block))


def _capitals(block: Block) -> np.ndarray:
    """More than three in five letters are capitals."""
    return 5 * _per_text(block, _UPPER[block.data]) > 3 * _per_text(block, _LETTERS[block.data])


def _one_word(block: Block) -> np.ndarray:
    """More than three in ten words only repeat the word before them."""
    starts, ends, doc = word_spans(block)
    words = span_hashes(block.data, starts, ends)
    same = np.concatenate([[False], (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])])[: len(doc)]
    return 10 * np.bincount(doc[same], minlength=len(block)) > 3 * np.bincount(doc, minlength=len(block))


def _same_lines(block: Block) -> np.ndarray:
    """More than half of the lines repeat an earlier one."""
    start, end, doc = lines_of(block)
    keys = np.unique(_in_text(doc, span_hashes(block.data, start, end)))
    distinct = np.bincount((keys >> (np.uint64(64) - _ROW_BITS)).astype(np.int64), minlength=len(block))
    return 2 * distinct < np.bincount(doc, minlength=len(block))


Rule = Callable[[Block], np.ndarray]
RULES: tuple[Rule, ...] = (_symbols, _shouting, _capitals, _one_word, _same_lines)


def _part(block: Block, rows: np.ndarray) -> Block:
    """The block of the given texts only."""
    pieces = [block.data[block.bounds[i] : block.bounds[i + 1]] for i in rows]
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in pieces], dtype=np.int64)])
    return Block(0, np.concatenate(pieces) if pieces else block.data[:0], bounds)


def order_rules(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """The rules by texts rejected for each second, as measured on ``texts(text)`` where they are."""

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rejected, seconds = np.zeros(len(rules), np.int64), np.zeros(len(rules))
        for batch in batches:
            for block in blocks(batch.column("text")):
                for i, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected[i] += int(rule(block).sum())
                    seconds[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules)), pa.int32()), pa.array(rejected), pa.array(seconds)], names=["rule", "rejected", "seconds"])

    tried = texts.select("text").mapInArrow(trial, "rule int, rejected long, seconds double")
    worth = (F.sum("rejected") + 0.5) / (F.sum("seconds") + 1e-9)
    found = {r["rule"]: r["worth"] for r in tried.groupBy("rule").agg(worth.alias("worth")).collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -found.get(i, 0.0))]


def passes(block: Block, open_: np.ndarray, rules: list[Rule]) -> np.ndarray:
    """Which of the ``open_`` texts pass all rules; each rule sees only what passed before."""
    left = np.flatnonzero(open_)
    for rule in rules:
        if not len(left):
            break
        left = left[~rule(block if len(left) == len(block) else _part(block, left))]
    out = np.zeros(len(block), bool)
    out[left] = True
    return out


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept)."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    every = max(1, docs.count() // SAMPLE)
    sample = texts.where("text is not null").where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    ordered = order_rules(sample, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = measure(block)
                failed = fails_base(found)
                columns = [batch.column("doc_id").slice(block.first, len(block))]
                columns += [pa.array(found[c].astype(np.int64)) for c in _MEASURES]
                columns += [pa.array(failed), pa.array(passes(block, ~failed, ordered))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *_MEASURES, "base_failed", "kept"])

    return texts.mapInArrow(run, f"doc_id long, {' long, '.join(_MEASURES)} long, base_failed boolean, kept boolean")
