"""Packing of tokenized documents into training sequences of a fixed length.

A document longer than a sequence is cut; its full pieces are sequences of their
own. The remaining pieces are dealt at random into groups of bounded size. Within a
group, Karmarkar-Karp differencing splits the pieces over just enough sequences:
every piece starts as a partition of its own, and the two partitions whose sums are
most uneven are merged, the fullest sequence of one with the emptiest of the other.
Where the fullest sequence exceeds the length, the group gets one sequence more.

Odd input: a null text is an empty one; an empty text is its end token alone;
repeated rows are packed like any others; rows without an id are kept, as a piece
without an id; other columns are ignored; an empty table gives no pieces.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.blocks import blocks, tidy
from jobsift.llm.tokenize import word_tokenizer
from jobsift.session import stored

LENGTH = 4096
END_TOKEN = 2
#: Sequences that a group of pieces fills, on average.
GROUP_SEQUENCES = 48


def differencing(sizes: np.ndarray, parts: int) -> np.ndarray:
    """The part, 0 to ``parts`` - 1, of each size, such that the sums are nearly equal."""
    heap = []
    for i, size in enumerate(sizes):
        sums, members = np.zeros(parts, np.int64), np.full(parts, -1)
        sums[0], members[0] = size, i
        heap.append((-int(size), i, sums, members))
    heapq.heapify(heap)
    # Members form binary trees: node len(sizes) + k joins the two of joined[k].
    joined: list[tuple[int, int]] = []
    made = len(sizes)
    while len(heap) > 1:
        _, _, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heapq.heappop(heap)
        sums, b_members = a + b[::-1], in_b[::-1]
        members = np.where(in_a < 0, b_members, in_a)
        for k in np.flatnonzero((in_a >= 0) & (b_members >= 0)):
            joined.append((int(in_a[k]), int(b_members[k])))
            members[k] = len(sizes) + len(joined) - 1
        order = np.argsort(-sums, kind="stable")
        sums, members = sums[order] - sums.min(), members[order]
        heapq.heappush(heap, (-int(sums[0]), made, sums, members))
        made += 1
    part = np.zeros(len(sizes) + len(joined), np.int64)
    if heap:
        for k, member in enumerate(heap[0][3]):
            if member >= 0:
                part[member] = k
    for k in range(len(joined) - 1, -1, -1):
        part[list(joined[k])] = part[len(sizes) + k]
    return part[: len(sizes)]


def fill(sizes: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The sequence of each piece: as few nearly equal ones as differencing can fill."""
    parts = max(1, -(-int(sizes.sum()) // length))
    while True:
        part = differencing(sizes, parts)
        if np.bincount(part, weights=sizes).max() <= length:
            return part
        parts += 1


def pieces(docs: DataFrame, tokenizer: str, length: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, ids) of every piece of every document."""

    @tidy
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            for block in blocks(batch.column("text")):
                ids, counts = encoder.encode(block)
                ends = np.cumsum(counts)
                with_end = np.insert(ids, ends, END_TOKEN).astype("<u4")
                counts = counts + 1
                base = np.cumsum(counts) - counts
                number = -(-counts // length)
                doc = np.repeat(np.arange(len(block)), number)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)) * length
                size = np.minimum(length, counts[doc] - start)
                at = base[doc] + start
                checks = [zlib.crc32(with_end[a : a + n]) for a, n in zip(at, size, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(block.first + doc)), *map(pa.array, (start, size, checks, counts[doc]))],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack(
    docs: DataFrame, tokenizer: str, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The pieces of all documents with their sequence and their offset in it."""
    cut = stored(pieces(docs, tokenizer, length, id_col, text_col), "token-pieces")
    total = cut.where(F.col("length") < length).agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    groups = max(1, round(total / (length * GROUP_SEQUENCES)))
    rest = cut.where(F.col("length") < length).withColumn("group", F.pmod(F.xxhash64("doc_id", "ids_crc32"), F.lit(groups)))

    def arrange(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "ids_crc32", "start"], ascending=False, ignore_index=True)
        part = fill(group["length"].to_numpy(), length)
        group["sequence_id"] = group["group"] * (1 << 20) + part
        group = group.sort_values("sequence_id", kind="stable")
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group.drop(columns="group")

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    # Full pieces number their sequences below zero, the shared ones from zero.
    full = cut.where(F.col("length") == length).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return rest.groupBy("group").applyInPandas(arrange, schema).unionByName(full)
