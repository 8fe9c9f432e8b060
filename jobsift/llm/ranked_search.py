"""Ranked search of documents by the words of many queries.

The documents are indexed in segments of some megabytes of text: for each word that a
query holds, which documents of the segment hold it and how often. Word statistics are
sums over all segments. A segment is then searched term at a time, the rarest word
first. Each document met gets an accumulator for its partial score. Once the most that
the remaining words can add is below the ``k``-th best score so far, no document without
an accumulator can reach the list: no more are created, and only the survivors go on
to their exact scores. Scores carry over from segment to segment and the tasks' lists
are merged in a tree.

Queries are taken in blocks of bounded size, so the words looked for fit each task.
Words are told apart by 64-bit hashes.

Odd input: a null text has no words, and a document without words does not count;
repeated rows are documents like any others; one without an id comes last among equal
scores. Rows that share a query's id are one query; one without words finds nothing.
Other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.blocks import LOWER, Block, blocks, span_hashes, tidy, word_spans
from jobsift.llm.top_lists import NO_ID, SCHEMA, TopLists, merged
from jobsift.session import discard, stored

#: Text in a segment, and text of the queries searched at a time.
SEGMENT_BYTES = 2 << 20
QUERY_BYTES = 4 << 20

#: Bytes that separate words: ASCII characters other than digits and letters.
BREAKS = np.ones(256, bool)
BREAKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

SEGMENT = "doc_ids array<long>, lengths array<long>, terms array<long>, counts array<long>, docs array<int>, times array<int>"


def words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of every word of a block."""
    start, end, doc = word_spans(block, BREAKS)
    return span_hashes(LOWER[block.data], start, end), doc


def _query_terms(queries: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(query ids, the distinct terms of all queries, each query's places in them)."""
    ids = queries["item_id"].fill_null(NO_ID).to_numpy()
    names, of = np.unique(ids, return_inverse=True)
    found = [(hashes, of[b.first + doc]) for b in blocks(queries["text"].combine_chunks()) for hashes, doc in [words(b)]]
    hashes, of = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    terms, place = np.unique(hashes, return_inverse=True)
    return names, terms, [np.unique(place[of == i]) for i in range(len(names))]


def index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Segments of ``docs(doc_id, text)``: for each of ``terms``, the documents that hold it."""

    @tidy
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), SEGMENT_BYTES, 4096):
                hashes, doc = words(block)
                place = np.searchsorted(terms, hashes)
                known = terms[np.minimum(place, len(terms) - 1)] == hashes if len(terms) else np.zeros(len(hashes), bool)
                held, times = np.unique(place[known] * len(block) + doc[known], return_counts=True)
                term, counts = np.unique(held // len(block), return_counts=True)
                ids = batch.column("doc_id").slice(block.first, len(block))
                columns = [ids, np.bincount(doc, minlength=len(block)), term, counts, (held % len(block)).astype(np.int32), times.astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns],
                    names=["doc_ids", "lengths", "terms", "counts", "docs", "times"],
                )

    return docs.select("doc_id", "text").mapInArrow(build, SEGMENT)


def best_documents(local: np.ndarray, bounds: np.ndarray, ends: np.ndarray, docs: np.ndarray, adds: np.ndarray, documents: int, k: int, least: float):
    """(document, score) of a query's best in a segment, of those that reach ``least``.

    ``local`` are the query's terms, the rarest first; term t adds ``adds`` to ``docs``
    from ``ends[t]`` to ``ends[t + 1]``, and ``bounds[t]`` at most.
    """
    scores = np.zeros(documents, np.int64)
    remaining = np.cumsum(bounds[local][::-1])[::-1]
    creating = True
    for term, most in zip(local, remaining, strict=True):
        at = slice(ends[term], ends[term + 1])
        holders, added = docs[at], adds[at]
        if creating and most < scores.max():  # else it can't be below the k-th either
            creating = documents < k or most >= np.partition(scores, -k)[-k]
        creating = creating and most >= least
        if not creating:
            live = scores[holders] > 0
            holders, added = holders[live], added[live]
        scores[holders] += added
    kth = np.partition(scores, -k)[-k] if documents >= k else 0
    found = np.flatnonzero(scores >= max(1, least, kth))
    return found, scores[found]


def _search(segments: DataFrame, names: np.ndarray, weights: np.ndarray, items: list[np.ndarray], n_docs: int, n_words: int, k: int) -> DataFrame:
    """(member, rank, id, score) of the best ``k`` documents of each query."""
    items = [terms[np.argsort(-weights[terms], kind="stable")] for terms in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = TopLists(len(items), k, 1)
        for batch in batches:
            for row in range(batch.num_rows):
                column = {name: batch.column(name)[row].values for name in batch.schema.names}
                ids = column["doc_ids"].fill_null(NO_ID).to_numpy()
                lengths, terms, counts, docs, times = (column[c].to_numpy() for c in ("lengths", "terms", "counts", "docs", "times"))
                if not len(terms):
                    continue
                size = 50 + 50 * lengths * n_docs // n_words
                adds = np.repeat(weights[terms], counts) * (1_000_000_000 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 20 * size[docs]))
                ends = np.concatenate([[0], np.cumsum(counts)])
                bounds = np.maximum.reduceat(adds, ends[:-1])
                place = np.full(len(weights), -1)
                place[terms] = np.arange(len(terms))
                found = []
                for member, item in enumerate(items):
                    local = place[item]
                    hits, scores = best_documents(local[local >= 0], bounds, ends, docs, adds, len(ids), k, best.least[member])
                    found.append((np.full(len(hits), member), ids[hits], scores))
                best.add(*(np.concatenate(c) for c in zip(*found, strict=True)))
        yield best.batch(names)

    return merged(segments.mapInArrow(search, SCHEMA), k, segments.rdd.getNumPartitions())


def _search_block(docs: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    names, terms, items = _query_terms(queries)
    segments = stored(index(docs, terms), "index-segments")
    held = segments.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts").alias("held")).toArrow()
    length = F.explode("lengths").alias("length")
    n_docs, n_words = segments.select(length).where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    weights = np.zeros(len(terms), np.int64)
    for term, n in zip(held["terms"].to_pylist(), held["held"].to_pylist(), strict=True):
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
    found = stored(_search(segments, names, weights, items, n_docs, n_words, k), "found-documents")
    discard(segments)
    return found


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of each query, whole-number scores above 0.

    A term weighs floor(1000 ln((2N + 2) / (2 df + 1))) and adds that times
    10^9 tf div (1000 tf + 20 m), with m = 50 + 50 n N div L for a document of n of all
    L words; N documents hold words, df of them the term.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    queries = queries.select(F.col(query_id_col).cast("long").alias("item_id"), F.coalesce(query_text_col, F.lit("")).alias("text"))
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks_ = max(1, -(-size // QUERY_BYTES))
    number = F.pmod(F.xxhash64("item_id"), F.lit(blocks_))
    found = reduce(DataFrame.unionByName, [_search_block(docs, queries.where(number == i).toArrow(), k) for i in range(blocks_)])
    name = F.when(F.col("member") != NO_ID, F.col("member"))
    return found.select(name.alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
