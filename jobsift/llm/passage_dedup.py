"""Removal of passages that occurred before, byte by byte, across all documents.

A byte goes if some string of ``length`` bytes around it also starts earlier: in a
document with a smaller id, or earlier in the same one. To bring equal strings
together without sending every suffix of the corpus over the network:

1. Each string of that length is filed under an anchor, the 16 bytes in it with the
   smallest hash. Neighbouring strings mostly share their anchor and form a segment.
   Equal strings have equal anchors.
2. Under each anchor, equal segments are folded into the first; the later ones go
   whole. Most anchors then hold one segment and are done.
3. Where different segments share an anchor (where a copied passage begins, ends or
   was edited), their suffixes are sorted, and adjacent suffixes with a common prefix
   of the full length give the strings that occurred before. Anchors with very many
   different segments would not fit one task; their strings are grouped by hash.

Odd input: a null text is an empty one; repeated rows (same id and text) are one
document, so each gets its result; different texts under one id are ordered by
position; rows without an id come before all others; texts shorter than ``length``
stay whole; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.llm.blocks import Block, blocks, mix, span_hashes, tidy, whole_groups
from jobsift.llm.suffix_array import common_prefixes, suffix_array
from jobsift.session import discard, release_shuffles, stored

ANCHOR = 16
#: Anchors with more different segments than this are resolved by grouping.
CROWD = 5000
#: Segments sorted at a time, or those of one anchor.
SORT_ROWS = 8000
NO_ID = -(1 << 63)


def _pack(start, anchor, count, tag):
    """A segment's place: first string (33 bits), its anchor from there (7), number of strings (7), text tag (16)."""
    return start << 30 | anchor << 23 | count << 16 | tag


def _unpack(place):
    return place >> 30, place >> 16 & 127, place & 0xFFFF


def _tags(block: Block) -> np.ndarray:
    return (span_hashes(block.data, block.bounds[:-1], block.bounds[1:]) >> np.uint64(48)).astype(np.int64)


def segments(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """(text number, start in the block, strings, anchor's start, anchor hash) of each segment."""
    data, width = block.data, length - ANCHOR + 1
    sizes = np.diff(block.bounds)
    usable = np.flatnonzero(sizes >= length)
    if not len(usable):
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    eight = np.ascontiguousarray(eight).view(np.uint64).ravel()
    anchors = mix(eight[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ mix(eight[8:]))
    least = anchors >> np.uint64(32) << np.uint64(32) | np.arange(len(anchors), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    counts = sizes[usable] - length + 1
    doc = np.repeat(usable, counts)
    starts = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts) + block.bounds[doc]
    anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])]))
    return doc[first], starts[first], np.diff(np.append(first, len(doc))), anchor[first], anchors[anchor[first]]


def _later_copies(anchor: np.ndarray, content: np.ndarray, ids: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which segments have an equal one before them among these."""
    key = anchor ^ mix(content)
    order = np.lexsort((place, ids, key))
    later = np.zeros(len(key), bool)
    later[order[1:]] = key[order][1:] == key[order][:-1]
    return later


def _placed_segments(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, content, doc_id, place, later) of every segment.

    Copies of a whole text within a batch speak once. Segments known to be ``later`` than
    an equal one need no comparison; they get an anchor of their own, so that a passage
    in very many documents does not gather in one task.
    """

    @tidy
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            whole = np.concatenate(
                [span_hashes(b.data, b.bounds[:-1], b.bounds[1:]) for b in blocks(batch.column("text"))] or [np.zeros(0, np.uint64)]
            )
            order = np.lexsort((ids, whole))
            lowest = np.zeros(len(ids), bool)
            lowest[order] = np.concatenate([[True], whole[order][1:] != whole[order][:-1]])[: len(order)]
            for block in blocks(batch.column("text")):
                found = segments(block, length)
                kept = lowest[block.first + found[0]]
                doc, start, count, at, anchor = (x[kept] for x in found)
                content = span_hashes(block.data, start, start + count + length - 1)
                place = _pack(start - block.bounds[doc], at - start, count, _tags(block)[doc])
                doc_id = ids[block.first + doc]
                later = _later_copies(anchor, content, doc_id, place)
                anchor = np.where(later, mix(doc_id.astype(np.uint64) ^ mix(place.astype(np.uint64))), anchor)
                columns = [anchor.astype(np.int64), content.astype(np.int64), doc_id, place, later]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "content", "doc_id", "place", "later"])

    return texts.mapInArrow(emit, "anchor long, content long, doc_id long, place long, later boolean")


def _cut_segments(held: DataFrame, length: int) -> DataFrame:
    """The bytes of each document's open segments; of crowded anchors the strings' hashes."""

    @tidy
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("open").to_pylist()
            for block in blocks(batch.column("text")):
                tags, rows = _tags(block), []
                for i in range(len(block)):
                    text = block.data[block.bounds[i] : block.bounds[i + 1]]
                    doc_id = batch.column("doc_id")[block.first + i].as_py()
                    for part in lists[block.first + i]:
                        start, count, tag = _unpack(part["place"])
                        if tag != tags[i]:
                            continue
                        if not part["crowded"]:
                            rows.append((part["anchor"], doc_id, part["place"], text[start : start + count + length - 1].tobytes()))
                            continue
                        at = np.arange(count)
                        for k, key in enumerate(span_hashes(text[start : start + count + length - 1], at, at + length).astype(np.int64)):
                            rows.append((int(key), doc_id, _pack(start + k, 0, 1, tag), None))
                columns = list(zip(*rows, strict=True)) or [()] * 4
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["anchor", "doc_id", "place", "bytes"]
                )

    return held.mapInArrow(cut, "anchor long, doc_id long, place long, bytes binary")


def _may_repeat(anchors: np.ndarray, places: np.ndarray, text: np.ndarray, begins: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Which segments agree with another one of their anchor on most of some string.

    A common string starts 0 to ``length - ANCHOR`` bytes before the anchor. Whichever
    quarter of that range it starts in, the segments agree on all that the quarter's
    strings have in common.
    """
    at = begins + (places >> 23 & 127)
    width = (length - ANCHOR) // 4 + 1
    out = np.zeros(len(places), bool)
    for least in range(0, length - ANCHOR + 1, width):
        low, high = at - least, at - least - width + 1 + length
        inside = np.flatnonzero((low >= begins) & (high <= begins + sizes))
        keys = span_hashes(text, low[inside], high[inside]) ^ anchors[inside].astype(np.uint64)
        _, back, counts = np.unique(keys, return_inverse=True, return_counts=True)
        out[inside[counts[back] > 1]] = True
    return out


def repeated_strings(ids: np.ndarray, places: np.ndarray, parts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(doc_id, place) of the strings of these segments that start earlier in another one."""
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, count, tag = _unpack(places)
    text = np.frombuffer(b"".join(parts), np.uint8)
    sizes = count + length - 1
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(parts)), sizes)
    order = suffix_array(text, length)
    order = order[order - begins[owner[order]] < count[owner[order]]]
    run = np.cumsum(common_prefixes(text, order, length) < length)
    part = owner[order]
    at = start[part] + order - begins[part]
    by = np.lexsort((tag[part], at, ids[part], run))
    later = np.concatenate([[False], run[by][1:] == run[by][:-1]])
    found = np.sort(order[by][later])
    if not len(found):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate([[True], (np.diff(found) > 1) | (np.diff(owner[found]) > 0)]))
    part = owner[found[first]]
    return ids[part], _pack(start[part] + found[first] - begins[part], 0, np.diff(np.append(first, len(found))), tag[part])


def _sorted_repeats(cut: DataFrame, length: int) -> DataFrame:
    """(doc_id, place) of repeated strings.

    A repeated row has its segments cut once for each copy; one of them is compared.
    """

    @tidy
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor", SORT_ROWS):
            anchors, ids, places = (table[c].to_numpy() for c in ("anchor", "doc_id", "place"))
            new = np.ones(len(places), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (ids[1:] != ids[:-1]) | (places[1:] != places[:-1])
            anchors, ids, places = anchors[new], ids[new], places[new]
            parts = table["bytes"].filter(pa.array(new)).to_pylist()
            sizes = np.fromiter(map(len, parts), np.int64, len(parts))
            text = np.frombuffer(b"".join(parts), np.uint8)
            near = np.flatnonzero(_may_repeat(anchors, places, text, np.cumsum(sizes) - sizes, sizes, length))
            found = repeated_strings(ids[near], places[near], [parts[i] for i in near], length)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["doc_id", "place"])

    return cut.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "place").mapInArrow(scan, "doc_id long, place long")


def repeated_places(texts: DataFrame, length: int) -> DataFrame:
    """(doc_id, place): every string that occurred before, neighbours in one place."""
    placed = _placed_segments(texts, length).repartition("anchor")  # both windows below work on this one shuffle
    by_anchor = Window.partitionBy("anchor")
    by_content = Window.partitionBy("anchor", "content").orderBy("doc_id", "place")
    ranked = placed.withColumn("_first", F.first(F.struct("doc_id", "place")).over(by_content))
    ranked = ranked.withColumn("_later", F.col("later") | (F.struct("doc_id", "place") != F.col("_first")))
    ranked = ranked.withColumn("_row", F.row_number().over(by_content))
    ranked = ranked.withColumn("_kinds", F.sum((F.col("_row") == 1).cast("long")).over(by_anchor))
    kept = stored(
        ranked.where("_later or (_kinds > 1 and _row = 1)").select(
            "anchor", "doc_id", "place", "_later", (F.col("_kinds") > CROWD).alias("crowded")
        ),
        "repeated-segments",
    )
    release_shuffles(texts.sparkSession)
    open_ = kept.where("not _later").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "place", "crowded")).alias("open"))
    cut = stored(_cut_segments(texts.join(open_, "doc_id"), length), "open-segments")
    release_shuffles(texts.sparkSession)
    strings = cut.where("bytes is null").select("anchor", F.struct("doc_id", "place").alias("at"))
    firsts = strings.groupBy("anchor").agg(F.min("at").alias("first"))
    crowded = strings.join(firsts, "anchor").where("at <> first").select("at.doc_id", "at.place")
    places = stored(
        kept.where("_later")
        .select("doc_id", "place")
        .unionByName(_sorted_repeats(cut.where("bytes is not null"), length))
        .unionByName(crowded),
        "repeated-places",
    )
    discard(kept, cut)
    release_shuffles(texts.sparkSession)
    return places


def _copies(texts: DataFrame, length: int) -> DataFrame:
    """Ids of the rows whose whole text stands in a row with a smaller id."""
    keyed = texts.select("doc_id", F.xxhash64("text").alias("text_key"), F.octet_length("text").alias("size"))
    keyed = keyed.where(F.col("size") >= length)
    lowest = keyed.groupBy("text_key", "size").agg(F.min("doc_id").alias("low"))
    return keyed.join(lowest, ["text_key", "size"]).where("doc_id > low").select("doc_id", "text_key").distinct()


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: tuple[str, ...] = (),
    whole_characters: bool = False,
) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, rest, others) of every row.

    ``rest`` holds the bytes that stay, which may begin or end within a character, unless
    ``whole_characters`` makes characters go whole. ``others`` holds the columns named in
    ``carry``.
    """
    doc_id = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id")
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    others = F.struct(*carry) if carry else F.struct(F.lit(None).cast("string").alias("none"))
    texts = docs.select(doc_id, text)
    marks = repeated_places(texts, length).groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    copies = _copies(texts, length).groupBy("doc_id").agg(F.collect_set("text_key").alias("copied"))

    @tidy
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places, copied = (batch.column(c) for c in ("doc_id", "places", "copied"))
            for block in blocks(batch.column("text")):
                tags, out = _tags(block), []
                for i in range(len(block)):
                    text = block.data[block.bounds[i] : block.bounds[i + 1]]
                    at, doc_id = block.first + i, ids[block.first + i].as_py()
                    gone = np.zeros(len(text), bool)
                    if copied[at].as_py():
                        gone[:] = True
                    elif places[at].is_valid:
                        start, count, tag = _unpack(places[at].values.to_numpy())
                        own = tag == tags[i]
                        edge = np.zeros(len(text) + 1, np.int64)
                        np.add.at(edge, start[own], 1)
                        np.add.at(edge, start[own] + count[own] + length - 1, -1)
                        gone = np.cumsum(edge)[:-1] > 0
                        if whole_characters and gone.any():
                            character = np.cumsum((text & 0xC0) != 0x80) - 1
                            gone = (np.bincount(character, gone) > 0)[character]
                    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
                    out.append((None if doc_id == NO_ID else doc_id, len(text), int(gone.sum()), spans, text[~gone].tobytes()))
                kinds = [pa.int64()] * 4 + [pa.binary()]
                columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, batch.column("others").slice(block.first, len(block))],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "rest", "others"],
                )

    held = docs.select(doc_id, text, others.alias("others")).join(marks, "doc_id", "left").join(copies, "doc_id", "left")
    held = held.select("doc_id", "text", "others", "places", F.array_contains("copied", F.xxhash64("text")).alias("copied"))
    schema = f"doc_id long, n_bytes long, n_removed long, n_spans long, rest binary, others {held.schema['others'].dataType.simpleString()}"
    return held.mapInArrow(remove, schema)
