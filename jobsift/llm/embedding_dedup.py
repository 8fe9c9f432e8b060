"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines.

Several hash tables file each vector by the sides of random hyperplanes it lies on. The
number of planes grows with the logarithm of the vectors, so that a bucket stays small,
and the number of tables follows from the recall wanted at the threshold. Only the ids
and the sides of further planes, 256 bits a vector, travel to every table. Vectors so
near in these bits to another one of their bucket that the pair may reach the threshold
follow, and are compared by their cosine in double precision. A bucket with very many
vectors is compared in slices. A pair that meets in several tables counts in the first.

A task reports for each vector how many others it links to and one vector it is
connected with, never the pairs, so a large group gives as many rows as it has vectors.
Equal vectors are compared once and count as often as they occur.

Odd input: vectors that are null, empty or zero, or hold null or non-finite components,
link with nothing, nor do vectors of different lengths with each other; repeated rows
are vectors like any others; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.blocks import whole_groups
from jobsift.operators.components import connected_components
from jobsift.session import stored

BUCKET = 500
RECALL = 0.995
SLICE = 1000
SEED = 11
#: Sides of planes that vectors are compared by first, in 64-bit words.
SKETCH_WORDS = 4


def plan(vectors: int, threshold: float, recall: float = RECALL) -> tuple[int, int]:
    """(hyperplanes a table, tables) for so many vectors."""
    planes = min(60, max(4, math.ceil(math.log2(max(1, vectors / BUCKET)))))
    met = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(1 - recall) / math.log(1 - met)))


def codes(vectors: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """The bucket of each vector in each table."""
    normals = np.random.default_rng(SEED).standard_normal((vectors.shape[1], tables * planes))
    sides = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return sides @ (1 << np.arange(planes, dtype=np.int64))


def sketches(vectors: np.ndarray) -> np.ndarray:
    """Bits that two vectors share the more of, the smaller their angle is."""
    normals = np.random.default_rng(SEED + 1).standard_normal((vectors.shape[1], 64 * SKETCH_WORDS))
    return np.packbits(vectors @ normals > 0, axis=1).view(np.int64)


def most_apart(threshold: float) -> int:
    """Differing bits that a pair at the threshold exceeds in about one of 300,000 cases."""
    bits, odds = 64 * SKETCH_WORDS, math.acos(threshold) / math.pi
    return math.ceil(bits * odds + 4.5 * math.sqrt(bits * odds * (1 - odds)))


def near_another(sketch: np.ndarray, most: int) -> np.ndarray:
    """Which sketches differ from some other one in ``most`` bits at most."""
    apart = np.zeros((len(sketch), len(sketch)), np.uint8)
    for word in np.ascontiguousarray(sketch).view(np.uint64).T:  # bits are counted in unsigned numbers only
        apart += np.bitwise_count(word[:, None] ^ word)
    np.fill_diagonal(apart, 255)
    return apart.min(1, initial=255) <= most


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"  # half the size on disk
    v = F.col(vector_col).cast("array<float>" if single else "array<double>")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fine = (F.size(v) > 0) & ~odd & F.exists(v, lambda x: x != 0)
    # Adding zero turns a negative zero into a positive one, so that equal vectors have equal hashes.
    plain = F.transform(v, lambda x: x + F.lit(0.0).cast("float" if single else "double"))
    return vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.when(F.coalesce(fine, F.lit(False)), plain).alias("vector"))


def _matrix(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat_values = flat.flatten().to_numpy(zero_copy_only=False)
    return flat_values.astype(float if flat_values.dtype.kind == "f" else np.int64).reshape(len(flat), -1)


def _links_within(node: np.ndarray, copies: np.ndarray, x: np.ndarray, code: np.ndarray, table: int, threshold: float):
    """(node, linked vectors, a node connected with it) over the links of one bucket slice."""
    x = x / np.sqrt((x * x).sum(1, keepdims=True))
    a, b = np.nonzero(np.triu(x @ x.T >= threshold, 1))
    met_before = (code[a, :table] == code[b, :table]).any(1)
    a, b = a[~met_before], b[~met_before]
    links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
    root = np.arange(len(node))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        if (new == root).all():
            break
        root = new
    linked = np.flatnonzero(links)
    return node[linked], links[linked].astype(np.int64), node[root[linked]]


def similar_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row."""
    rows = _usable(vectors, id_col, vector_col).withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = rows.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("low"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    distinct = stored(distinct, "distinct-vectors")
    rows = stored(rows.select("vec_id", "node"), "vectors")
    planes, tables = plan(distinct.count(), threshold)
    most = most_apart(threshold)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            for length in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                x = _matrix(part.column("vector"))
                found = [pa.FixedSizeListArray.from_arrays(pa.array(c.ravel()), c.shape[1]).cast(pa.list_(pa.int64())) for c in (codes(x, planes, tables), sketches(x))]
                size = pa.array(np.full(len(part), length, np.int32))
                yield pa.RecordBatch.from_arrays([part.column("node"), size, *found], names=["node", "length", "codes", "sketch"])

    coded = stored(distinct.select("node", "vector").mapInArrow(place, "node long, length int, codes array<long>, sketch array<long>"), "vector-codes")
    placed = coded.select("node", "length", "sketch", F.posexplode("codes").alias("table", "code"))
    key = ["table", "code", "length"]
    full = placed.groupBy(*key).agg(F.count("*").alias("together")).where("together > 1")
    slices = F.ceil(F.col("together") / SLICE)
    sliced = placed.join(full, key).withColumn("slice", F.pmod(F.xxhash64("node"), slices)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1))
    )
    low, high = F.least("slice", "other"), F.greatest("slice", "other")
    met = sliced.select(F.xxhash64(*key, low, high).alias("cell"), (low != high).alias("two"), "slice", "table", "node", "sketch")

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", 2 * SLICE):
            cell, sketch = table["cell"].to_numpy(), _matrix(table["sketch"])
            cuts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
            kept = np.concatenate([near_another(sketch[a:b], most) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
            yield from table.drop_columns("sketch").filter(pa.array(kept)).to_batches()

    close = met.repartition("cell").sortWithinPartitions("cell").mapInArrow(near, "cell long, two boolean, slice long, table int, node long")
    cells = stored(close, "near-vectors").join(distinct.select("node", "copies", "vector"), "node").join(coded.select("node", "codes"), "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", 2 * SLICE):
            cell = table["cell"].to_numpy()
            cuts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
            node, copies, number, two, side = (table[c].to_numpy() for c in ("node", "copies", "table", "two", "slice"))
            for first, last in zip(cuts[:-1], cuts[1:], strict=True):
                part = table.slice(first, last - first)
                at = slice(first, last)
                x, code = _matrix(part["vector"]), _matrix(part["codes"])
                if two[first]:
                    # Pairs within a slice belong to the slice's own cell: an extra code tells the sides apart.
                    found = _links_within(node[at], copies[at], x, np.column_stack([side[at], code]), int(number[first]) + 1, threshold)
                else:
                    found = _links_within(node[at], copies[at], x, code, int(number[first]), threshold)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["node", "links", "other"])

    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "node long, links long, other long")
    links = stored(links, "vector-links")
    parts = connected_components(links.select(F.col("node").alias("src"), F.col("other").alias("dst")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = distinct.select("node", "low", "copies").join(counts, "node", "left").join(parts, "node", "left")
    named = stored(named.withColumn("component", F.coalesce("component", "node")), "vector-components")
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    named = named.join(lowest, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    found = rows.select("vec_id", "node").join(named, "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
