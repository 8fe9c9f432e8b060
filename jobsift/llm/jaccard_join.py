"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The overlaps of all documents are the product of the sparse document by n-gram
incidence matrix with its transpose. It is formed in blocks, and only where a
pair can still reach the threshold:

* Two sets of sizes a and b with similarity t or more differ in at most
  ``(1 - t) / (1 + t) * (a + b)`` n-grams. The columns are dealt into more blocks
  than that, so such a pair has whole blocks in common. Rows meet only in blocks
  that agree, which unrelated documents with a shared passage rarely do.
* Each set also has a bitmap in which every n-gram flips one bit. Two bitmaps differ
  in no more bits than the sets do in n-grams, so most pairs that meet by chance are
  discarded by their sizes and bitmaps alone, and never become rows.
* Of the pairs left, the overlap counts are added up over the hash ranges of
  the columns, and the pair is dropped as soon as its sizes show that the rest
  cannot make up the difference.

The result is exact; no pair is lost to hashing into blocks. N-grams that stand in
a fixed share of all documents (common lines) get blocks of their own, which are
used only for documents made of little else. Equal sets are one row of the matrix.

Every link lies within a group, so once the groups are known, each pair of a group is
compared to count the links. Large groups, and crowds of texts that are almost similar
enough, are compared in slices, and a task reports numbers of links or what belongs
together, never the pairs.

Odd input: a row without an id is in no link and no group; a null text is an empty one;
an empty text has no n-grams, size 0 and no links; a text with fewer words than an n-gram counts as one n-gram; rows with a
repeated id are compared like any others; columns besides the id and the text are
ignored; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.llm.blocks import LOWER, Block, blocks, mix, span_hashes, tidy, whole_groups, window_hashes, word_spans
from jobsift.operators.components import connected_components
from jobsift.session import discard, release_shuffles, stored

#: An n-gram is common if it stands in so many documents of a batch, on average.
COMMON_IN_BATCH = 12
#: Hash ranges over which the overlap of a pair is added up.
RANGES = 4
#: Bits of a set's sketch, and the most sets of one block that are compared in one group.
SKETCH_BITS = 512
CELL = 4096
#: The most sets of a cluster that are compared pair by pair; larger ones are compared as a whole.
PAIRED = 8
#: Sets in a slice of a group whose links are counted, and the n-grams multiplied at a time.
SLICE = 500
COLUMNS = 4096
_ROW_BITS = np.uint64(11)


def ngram_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, n-gram hash) of every distinct n-gram, in this order, and the sets' sizes."""
    block = Block(block.first, LOWER[block.data], block.bounds)
    starts, ends, doc = word_spans(block)
    words = span_hashes(block.data, starts, ends)
    grams, owner = [], []
    if len(words) >= size:
        whole = doc[: len(doc) - size + 1] == doc[size - 1 :]
        grams.append(window_hashes(words, size)[whole])
        owner.append(doc[: len(whole)][whole])
    counts = np.bincount(doc, minlength=len(block))
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            grams.append(mix(window_hashes(words, n)[firsts[short]] + np.uint64(n)))
            owner.append(short)
    if not grams:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(len(block), np.int64)
    keys = np.concatenate(owner).astype(np.uint64) << (np.uint64(64) - _ROW_BITS) | np.concatenate(grams) >> _ROW_BITS
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    doc = (keys >> (np.uint64(64) - _ROW_BITS)).astype(np.int64)
    return doc, keys << _ROW_BITS >> _ROW_BITS, np.bincount(doc, minlength=len(block))


def set_keys(doc: np.ndarray, grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for each set, the same for equal sets."""
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mix(grams + np.uint64(1)), out=sums[1:])
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))


class Levels:
    """Column blocks for each size of set.

    Level L serves pairs whose larger set lies in size band L; by the bands' width
    the smaller one lies in band L or L - 1, so a set joins levels L and L + 1.
    """

    def __init__(self, threshold: Fraction, largest: int = 1 << 40):
        num, den = threshold.numerator, threshold.denominator
        edges = [1, 2]
        while edges[-1] <= largest:
            edges.append(max(edges[-1] + 1, (edges[-1] - 1) * den // num + 1))
        self.edges = np.array(edges)
        self.differ = np.array([(den - num) * 2 * (top - 1) // (den + num) for top in edges[1:]])
        least = np.array([1, *edges[:-2]])
        # Some blocks stay empty. So many more are dealt that a set with as many
        # empty blocks as two similar sets must have in common is an exception.
        self.blocks = self.differ + 2
        for _ in range(20):
            empty = self.blocks * np.exp(-least / self.blocks)
            self.blocks = self.differ + 2 + np.ceil(empty + 4 * np.sqrt(empty)).astype(np.int64)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, sizes, "right") - 1


def _block_keys(doc, grams, level, levels, salt) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, key) of each filled block, and each text's number of filled blocks."""
    if not len(grams):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(len(level), np.int64)
    scrambled = mix(grams + np.uint64(salt))
    column = (scrambled >> np.uint64(16)) % levels.blocks[level[doc]].astype(np.uint64)
    place = doc.astype(np.uint64) << np.uint64(40) | column
    order = np.argsort(place, kind="stable")
    place = place[order]
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    sums = np.add.reduceat(mix(scrambled[order]), first)
    owner = doc[order][first]
    key = mix(sums + column[order][first]) ^ mix(level[owner].astype(np.uint64) + np.uint64(salt))
    return owner, key, np.bincount(owner, minlength=len(level))


def _meeting_keys(doc, grams, sizes, levels: Levels, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, key) of every column block in which a text can meet a similar one."""
    owners, keys = [], []
    at = np.minimum(np.searchsorted(common, grams), max(len(common) - 1, 0))
    often = common[at] == grams if len(common) else np.zeros(len(grams), bool)
    for up in (0, 1):
        level = levels.of(np.maximum(sizes, 1)) + up
        used = (levels.differ[level] > 0) & (sizes > 0)
        shared = levels.blocks[level] - levels.differ[level]
        open_ = used
        for salt, part in ((1, ~often), (2, often)):
            part = part & open_[doc]
            owner, key, filled = _block_keys(doc[part], grams[part], level, levels, salt)
            owners.append(owner)
            keys.append(key)
            open_ = open_ & (levels.blocks[level] - filled >= shared)
        rest = np.flatnonzero(open_)
        owners.append(rest)
        keys.append(mix(level[rest].astype(np.uint64) + np.uint64(3)))
    return np.concatenate(owners), np.concatenate(keys)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))


def common_ngrams(texts: DataFrame, size: int) -> np.ndarray:
    """Hashes of the n-grams that stand in a fixed share of all documents.

    Every batch reports what it holds often. An n-gram is kept if the reports add up
    to COMMON_IN_BATCH for each batch, which bounds the list by a batch's n-grams over
    that number, whatever the table's size.
    """

    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_sets(b, size)[1] for b in blocks(batch.column("text"))]
            grams, often = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            kept = often >= COMMON_IN_BATCH
            # A zero hash with one row for each batch counts the batches.
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([[0], grams[kept].astype(np.int64)]), pa.int64()),
                    pa.array(np.concatenate([[1], often[kept]]), pa.int64()),
                ],
                names=["gram", "n"],
            )

    counts = texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = stored(counts, "common-ngrams")
    batches = counts.where("gram = 0").agg(F.coalesce(F.sum("n"), F.lit(1))).first()[0]
    rows = counts.where((F.col("gram") != 0) & (F.col("n") >= COMMON_IN_BATCH * max(batches, 2))).select("gram").toPandas()
    return np.sort(rows["gram"].to_numpy(np.uint64))


def meetings(texts: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """(key, doc_id) of the column blocks in which more than one document agrees."""
    levels, common = Levels(threshold), common_ngrams(texts, size)

    @tidy
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, seen = batch.column("doc_id"), np.zeros(0, np.uint64)
            for block in blocks(batch.column("text")):
                doc, grams, sizes = ngram_sets(block, size)
                sets = set_keys(doc, grams, sizes)
                new = np.zeros(len(sets), bool)
                new[np.unique(sets, return_index=True)[1]] = True
                new &= ~np.isin(sets, seen)  # one copy speaks for the others of the batch
                seen = np.concatenate([seen, sets[new]])
                part = new[doc]
                owner, keys = _meeting_keys(doc[part], grams[part], np.where(new, sizes, 0), levels, common)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((keys >> np.uint64(8)).astype(np.int64)), ids.take(pa.array(owner + block.first))],
                    names=["key", "doc_id"],
                )

    by_key = Window.partitionBy("key").orderBy("doc_id")
    placed = texts.where("doc_id is not null").mapInArrow(emit, "key long, doc_id long")
    met = placed.select(
        "key", "doc_id", F.first("doc_id").over(by_key).alias("low"), F.lead("doc_id").over(by_key).alias("next")
    )
    return met.where("doc_id <> low or next <> low").select("key", "doc_id")


def _sets_of(texts: DataFrame, size: int) -> DataFrame:
    """(doc_id, set_key, n, sketch) of each row."""

    @tidy
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                doc, grams, sizes = ngram_sets(block, size)
                bit = doc * SKETCH_BITS + (mix(grams) % np.uint64(SKETCH_BITS)).astype(np.int64)
                odd = np.bincount(bit, minlength=len(block) * SKETCH_BITS) & 1
                words = pa.array(np.packbits(odd.astype(bool)).view(np.int64))
                ends = np.arange(0, len(words) + 1, SKETCH_BITS // 64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, len(block)),
                        pa.array(set_keys(doc, grams, sizes).astype(np.int64)),
                        pa.array(sizes.astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words),
                    ],
                    names=["doc_id", "set_key", "n", "sketch"],
                )

    return texts.mapInArrow(measure, "doc_id long, set_key long, n long, sketch array<long>")


def _grams_of(texts: DataFrame, size: int) -> DataFrame:
    """(set_key, n, grams) of each different set, its n-grams by hash range."""

    @tidy
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                doc, grams, sizes = ngram_sets(block, size)
                part = (grams >> np.uint64(53 - RANGES.bit_length() + 1)).astype(np.int64)
                ends = np.searchsorted(doc * RANGES + part, np.arange(len(block) * RANGES + 1))
                inner = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams.astype(np.int64)))
                outer = pa.array(np.arange(0, len(block) * RANGES + 1, RANGES), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(set_keys(doc, grams, sizes).astype(np.int64)),
                        pa.array(sizes.astype(np.int64)),
                        pa.ListArray.from_arrays(outer, inner),
                    ],
                    names=["set_key", "n", "grams"],
                )

    found = texts.select("text").mapInArrow(measure, "set_key long, n long, grams array<array<long>>")
    return found.groupBy("set_key").agg(F.first("n").alias("n"), F.first("grams").alias("grams"))


def _similar_sketches(pairs: DataFrame, nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """The rows of ``pairs(a, b)`` that sizes and bitmaps do not rule out."""
    num, den = threshold.numerator, threshold.denominator
    left = nodes.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("s_a"))
    right = nodes.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("s_b"))
    fits = (F.col("n_a") * den >= F.col("n_b") * num) & (F.col("n_b") * den >= F.col("n_a") * num)
    differ = [F.bit_count(F.col("s_a")[k].bitwiseXOR(F.col("s_b")[k])) for k in range(SKETCH_BITS // 64)]
    near = reduce(lambda x, y: x + y, differ) * (den + num) <= (F.col("n_a") + F.col("n_b")) * (den - num)
    return pairs.join(left, "a").join(right, "b").where(fits & near).select("a", "b")


def linked_pairs(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """The rows of ``pairs(a, b)`` whose sets are similar enough, by blocked overlap counts; stored.

    Only the sets in ``pairs`` are formed again, each from the text of one document.
    """
    num, den = threshold.numerator, threshold.denominator
    used = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    speakers = nodes.join(used, "node", "left_semi").select(F.col("low").alias("doc_id")).distinct()
    sets = stored(_grams_of(texts.join(speakers, "doc_id", "left_semi"), size), "compared-ngrams")
    release_shuffles(texts.sparkSession)
    left = sets.select(F.col("set_key").alias("a"), F.col("n").alias("n_a"), F.col("grams").alias("g_a"))
    right = sets.select(F.col("set_key").alias("b"), F.col("n").alias("n_b"), F.col("grams").alias("g_b"))
    fits = (F.col("n_a") * den >= F.col("n_b") * num) & (F.col("n_b") * den >= F.col("n_a") * num)
    both = pairs.join(left, "a").join(right, "b").where(fits)
    shared = [F.size(F.array_intersect(F.col("g_a")[k], F.col("g_b")[k])) for k in range(RANGES)]
    at_most = [F.least(F.size(F.col("g_a")[k]), F.size(F.col("g_b")[k])) for k in range(RANGES)]
    enough = [
        reduce(lambda x, y: x + y, shared[:k] + at_most[k:]) * (den + num) >= (F.col("n_a") + F.col("n_b")) * num
        for k in range(RANGES + 1)
    ]
    links = stored(both.where(reduce(lambda x, y: x & y, enough)).select("a", "b"), "similar-sets")
    discard(sets)
    release_shuffles(texts.sparkSession)
    return links


def _merged(low: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``low``, the first row of each row's cluster, once the rows ``a`` and ``b`` are in one cluster."""
    while True:
        x, y = low[a], low[b]
        if np.array_equal(x, y):
            return low
        low = low.copy()
        np.minimum.at(low, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(low, low[low]):
            low = low[low]


def _close_sets(apart: DataFrame, threshold: Fraction) -> DataFrame:
    """(a, b, crowded) of sets that share a block, lie in different components and may be similar.

    ``apart(key, together, node, part, n, sketch)``: a block with very many sets is
    compared in several groups, each of two slices of it. In a cluster of up to PAIRED
    sets every pair that may be similar is a row. A larger cluster is crowded: each of its
    sets has one row, with the cluster's first set, so rows grow with sets, not with pairs.
    """
    num, den = threshold.numerator, threshold.denominator
    slices = F.ceil(F.col("together") / CELL)
    sliced = apart.withColumn("slice", F.pmod(F.xxhash64("node"), slices)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1))
    )
    cell = F.xxhash64("key", F.least("slice", "other"), F.greatest("slice", "other"))
    cells = sliced.select(cell.alias("cell"), "node", "part", "n", "sketch")

    @tidy
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", 2 * CELL):
            cell, node, part, n = (table[c].to_numpy() for c in ("cell", "node", "part", "n"))
            bits = pc.list_flatten(table["sketch"]).to_numpy().view(np.uint64).reshape(len(node), -1)
            at, step, pairs = np.arange(len(node)), 0, [np.zeros((2, 0), np.int64)]
            low, met = at, np.zeros(len(node), np.int64)
            while len(at):
                step += 1
                at = at[at + step < len(node)]
                at = at[cell[at] == cell[at + step]]
                a = at[part[at] != part[at + step]]
                b = a + step
                differ = np.bitwise_count(bits[a] ^ bits[b]).sum(1, dtype=np.int64)
                near = differ * (den + num) <= (n[a] + n[b]) * (den - num)
                near &= np.minimum(n[a], n[b]) * den >= np.maximum(n[a], n[b]) * num
                a, b = a[near], b[near]
                low = _merged(low, a, b)
                met[a] += 1
                few = met[a] < PAIRED  # a set that meets more is in a crowded cluster
                pairs.append(np.stack([a[few], b[few]]))
            crowded = np.bincount(low, minlength=len(node))[low] > PAIRED
            a, b = np.concatenate(pairs, axis=1)
            others = np.flatnonzero(crowded & (low != np.arange(len(node))))
            for (a, b), crowd in (((a[~crowded[a]], b[~crowded[a]]), False), ((others, low[others]), True)):
                found = np.unique(np.sort(np.stack([node[a], node[b]]), axis=0), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[0]), pa.array(found[1]), pa.array(np.full(found.shape[1], crowd))], names=["a", "b", "crowded"]
                )

    ordered = cells.repartition("cell").sortWithinPartitions("cell", "node")
    return ordered.mapInArrow(compare, "a long, b long, crowded boolean").distinct()


def shared_ngrams(owner: np.ndarray, grams: np.ndarray, sets: int) -> np.ndarray:
    """How many n-grams each two of the sets have in common."""
    _, column, held = np.unique(grams, return_inverse=True, return_counts=True)
    often = held[column] > 1
    column, owner = (np.cumsum(held > 1) - 1)[column[often]], owner[often]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out = np.zeros((sets, sets), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [first, first + COLUMNS])
        part = np.zeros((sets, int(column[high - 1]) + 1 - first), np.float32)
        part[owner[low:high], column[low:high] - first] = 1
        out += part @ part.T
    return out


def _compared_in_slices(members: DataFrame, texts: DataFrame, size: int, threshold: Fraction, report, schema: str) -> DataFrame:
    """What ``report(node, copies, linked)`` makes of the links within each group.

    ``members(component, together, node, low, copies)``: the sets of groups, the number of
    sets in the group, and the smallest id and the number of the documents with the set.
    A large group is compared in slices: ``linked`` tells for each two sets of two slices
    whether they are similar enough.
    """
    num, den = threshold.numerator, threshold.denominator
    slices = F.ceil(F.col("together") / SLICE)
    sliced = members.withColumn("slice", F.pmod(F.xxhash64("node"), slices)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1))
    )
    cell = F.xxhash64("component", F.least("slice", "other"), F.greatest("slice", "other"))
    side = F.signum(F.col("slice") - F.col("other")).cast("int")
    speakers = members.select(F.col("low").alias("doc_id")).distinct()
    sets = _grams_of(texts.join(speakers, "doc_id", "left_semi"), size)
    sets = sets.select(F.col("set_key").alias("node"), F.flatten("grams").alias("grams"))
    cells = sliced.select(cell.alias("cell"), side.alias("side"), "node", "copies").join(sets, "node")

    @tidy
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", 2 * SLICE):
            cell, side, node, copies = (table[c].to_numpy() for c in ("cell", "side", "node", "copies"))
            sizes = pc.list_value_length(table["grams"]).to_numpy().astype(np.int64)
            grams, ends = pc.list_flatten(table["grams"]).to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
            cuts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
            for first, last in zip(cuts[:-1], cuts[1:], strict=True):
                n, of = sizes[first:last], side[first:last]
                shared = shared_ngrams(np.repeat(np.arange(len(n)), n), grams[ends[first] : ends[last]], len(n))
                linked = shared.astype(np.int64) * (den + num) >= (n[:, None] + n) * num
                # Two slices are compared with each other; a slice with itself has side 0 only.
                linked &= of[:, None] == -of
                np.fill_diagonal(linked, False)
                yield report(node[first:last], copies[first:last], linked)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, schema)


def _links_in_groups(members: DataFrame, texts: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """(node, links): how many documents with other sets each set of ``members`` links to."""

    def count(node: np.ndarray, copies: np.ndarray, linked: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(linked @ copies)], names=["node", "links"])

    found = _compared_in_slices(members, texts, size, threshold, count, "node long, links long")
    return found.groupBy("node").agg(F.sum("links").alias("links"))


def _joined_in_crowds(close: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """(a, b) that join the linked sets of crowded clusters, at most one row for each set of a slice."""

    def join(node: np.ndarray, copies: np.ndarray, linked: np.ndarray) -> pa.RecordBatch:
        low = _merged(np.arange(len(node)), *np.nonzero(linked))
        rows = np.flatnonzero(low != np.arange(len(node)))
        return pa.RecordBatch.from_arrays([pa.array(node[rows]), pa.array(node[low[rows]])], names=["a", "b"])

    crowds = connected_components(close.where("crowded").select(F.col("a").alias("src"), F.col("b").alias("dst")))
    members = crowds.join(crowds.groupBy("component").agg(F.count("*").alias("together")), "component")
    members = members.join(nodes.select("node", "low", "copies"), "node")
    return _compared_in_slices(members, texts, size, threshold, join, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    size: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) of every row of ``docs``.

    ``n_shingles`` is the number of distinct n-grams of ``size`` words;
    ``component_id`` the smallest id that can be reached over pairs with similarity
    ``threshold`` or more, the row's own id included; ``n_links`` the number of other rows
    with such a similarity to this one. Without ``count_links`` it is left out.
    """
    t = Fraction(threshold).limit_denominator(10_000)
    texts = _texts(docs, id_col, text_col)
    met = stored(meetings(texts, size, t), "meetings")
    release_shuffles(docs.sparkSession)
    every = stored(_sets_of(texts, size), "sets")
    keys = every.select("doc_id", "set_key").distinct()
    rows = stored(met.join(keys, "doc_id").select("key", F.col("set_key").alias("node")).distinct(), "meeting-sets")
    discard(met)
    release_shuffles(docs.sparkSession)
    nodes = every.where("n > 0").groupBy(F.col("set_key").alias("node")).agg(
        F.min("doc_id").alias("low"), F.count("doc_id").alias("copies"), F.first("n").alias("n"), F.first("sketch").alias("sketch")
    )
    nodes = stored(nodes, "different-sets")

    # Most of a large group is linked through its centre, the text that the others are
    # copies of: for its size, it meets the most others. Only what this leaves in
    # different components has to be compared further.
    meets = rows.join(rows.groupBy("key").agg(F.count("*").alias("together")), "key").groupBy("node").agg(F.sum("together").alias("meets"))
    central = meets.join(nodes, "node").select("node", (F.col("meets") / F.col("n")).alias("central"))
    hubs = rows.join(central, "node").groupBy("key").agg(F.max(F.struct("central", "node")).alias("top")).select("key", F.col("top.node").alias("hub"))
    first = rows.join(hubs, "key").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    first = stored(_similar_sketches(first, nodes, t), "hub-pairs")
    release_shuffles(docs.sparkSession)
    by_hub = linked_pairs(first, nodes, texts, size, t)
    found = connected_components(by_hub.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    named = rows.join(found.withColumnRenamed("component", "part"), "node", "left").withColumn("part", F.coalesce("part", "node"))
    spread = named.groupBy("key").agg(F.min("part").alias("x"), F.max("part").alias("y"), F.count("*").alias("together"))
    apart = named.join(spread.where("x <> y").select("key", "together"), "key")
    rest = stored(_close_sets(apart.join(nodes.drop("low", "copies"), "node"), t), "close-sets")
    discard(rows)
    release_shuffles(docs.sparkSession)
    late = linked_pairs(rest.where("not crowded").select("a", "b"), nodes, texts, size, t)
    crowds = stored(_joined_in_crowds(rest, nodes, texts, size, t), "linked-in-crowds")
    release_shuffles(docs.sparkSession)
    edges = by_hub.unionByName(late).unionByName(crowds)
    parts = connected_components(edges.select(F.col("a").alias("src"), F.col("b").alias("dst")))

    named = nodes.join(parts, "node", "left").select("node", "low", "copies", F.coalesce("component", "node").alias("component"))
    named = stored(named, "set-components")
    discard(nodes, first, by_hub, rest, late, crowds)
    release_shuffles(docs.sparkSession)
    of_part = named.groupBy("component").agg(
        F.min("low").alias("component_id"), F.count("*").alias("together"), F.sum("copies").alias("documents")
    )
    of_set = named.join(of_part, "component")
    found = ["doc_id", F.col("n").alias("n_shingles")]
    found.append(F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))
    if count_links:
        # One or two different sets are all linked; only larger groups have to be compared.
        links = stored(_links_in_groups(of_set.where("together > 2"), texts, size, t), "set-links")
        release_shuffles(docs.sparkSession)
        others = F.coalesce(F.col("links") + F.col("copies"), F.col("documents")) - 1
        of_set = of_set.join(links, "node", "left").withColumn("others", others)
        linked = F.when(F.col("doc_id").isNotNull(), F.col("others"))
        found.append(F.coalesce(linked, F.lit(0)).cast("long").alias("n_links"))
    of_set = of_set.withColumnRenamed("node", "set_key").drop("component", "low", "copies", "together", "documents", "links")
    return every.drop("sketch").join(of_set, "set_key", "left").select(*found)
