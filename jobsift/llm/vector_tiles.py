"""Vectors as whole numbers in tiles, so that tasks score them by exact matrix products.

A vector takes part if it is not null and holds neither null nor non-finite components.
Its components are scaled and rounded down. Those beyond about ten million (for 64
components) count as that, which keeps every inner product exact in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.top_lists import NO_ID
from jobsift.session import stored

TILE = 1024


def fine_vector(vector: Column) -> Column:
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return vector.isNotNull() & ~odd


@dataclass
class Tile:
    """Rows with vectors of one length, by id."""

    ids: np.ndarray
    x: np.ndarray
    labels: np.ndarray | None = None


def tiles(table: pa.RecordBatch | pa.Table, scale: float, rows: int = TILE) -> Iterator[Tile]:
    """Tiles of the rows of ``table(vec_id, vector[, label])``."""
    if isinstance(table, pa.RecordBatch):
        table = pa.Table.from_batches([table])
    table = table.combine_chunks()
    if not table.num_rows:
        return
    ids = table["vec_id"].fill_null(NO_ID).to_numpy()
    vectors = table["vector"].chunk(0)
    lengths = np.diff(vectors.offsets.to_numpy())
    order = np.lexsort((ids, lengths))
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for same in np.split(order, cuts):
        length = int(lengths[same[0]])
        limit = np.floor(np.sqrt(2.0**53 / max(1, length)))
        for at in np.split(same, range(rows, len(same), rows)):
            flat = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(float)
            x = np.clip(np.floor(scale * flat), -limit, limit).reshape(len(at), length)
            yield Tile(ids[at], x, table["label"].to_numpy()[at] if "label" in table.column_names else None)


def in_blocks(queries: DataFrame, rows: int, search: Callable[[pa.Table], DataFrame]) -> DataFrame:
    """``search`` over ``queries(vec_id, ...)`` in blocks of about ``rows`` rows.

    The driver holds one block at a time: its result is written before the next begins.
    """
    queries = stored(queries, "queries")
    blocks = max(1, -(-queries.count() // rows))
    number = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    return reduce(DataFrame.unionByName, [stored(search(queries.where(number == i).toArrow()), "found") for i in range(blocks)])
