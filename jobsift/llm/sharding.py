"""Shards of near-equal bytes that keep equal texts together.

Texts are ordered by hash and grouped into a fixed number of atoms, so the atoms'
sizes fit the driver whatever the table's size. The smallest capacity at which the
atoms, taken in order, still fit the wanted number of shards is found by binary
search; each trial fills one shard after the other. Where a large group of equal texts
forces that capacity up, filling every shard so far would leave others empty. So the
shards are cut within the capacity such that the smallest is as large as possible.

Odd input: a null text has no bytes and forms an atom with the empty ones; repeated
rows go to one shard and get a slot each; rows without an id come first; an empty
table gives an empty one; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.operators.ranking import position_within

#: Hash ranges; the shards' sizes differ by about one of them, or by a single large group of equal texts.
ATOMS = 1 << 16


def cuts(sizes: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """End of each shard if no shard exceeds ``capacity``, None if they don't suffice."""
    ends, at, sums = [], 0, np.concatenate([[0], np.cumsum(sizes)])
    for _ in range(shards):
        at = int(np.searchsorted(sums, sums[at] + capacity, "right")) - 1
        ends.append(at)
    return ends if at == len(sizes) else None


def even_cuts(sizes: np.ndarray, least: int, capacity: int, shards: int) -> list[int] | None:
    """Ends of ``shards`` runs that each hold ``least`` to ``capacity``, None if there are none."""
    sums = np.concatenate([[0], np.cumsum(sizes)])
    first, last = np.searchsorted(sums, sums - capacity), np.searchsorted(sums, sums - least, "right")
    # within[j][i]: the first i sizes can be cut into j such runs.
    within = [np.arange(len(sums)) == 0]
    for _ in range(shards):
        before = np.concatenate([[0], np.cumsum(within[-1])])
        within.append(before[last] > before[first])
    if not within[-1][-1]:
        return None
    ends = [len(sizes)]
    for reached in within[-2:0:-1]:
        begin = np.flatnonzero(reached[first[ends[0]] : last[ends[0]]])
        ends.insert(0, int(first[ends[0]] + begin[-1]))
    return ends


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Ends of ``shards`` runs of ``sizes``: the largest sum as small as possible, then the smallest as large."""
    low, high = int(sizes.max(initial=0)), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if cuts(sizes, middle, shards):
            high = middle
        else:
            low = middle + 1
    least, most = 0, int(sizes.sum()) // shards
    while least < most:
        middle = (least + most + 1) // 2
        if even_cuts(sizes, middle, low, shards):
            least = middle
        else:
            most = middle - 1
    return even_cuts(sizes, least, low, shards)


def shard(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(ATOMS)).alias("atom"),
    )
    atoms = rows.groupBy("atom").agg(F.sum("size").alias("size")).toPandas().sort_values("atom")
    ends = minimax_cuts(atoms["size"].to_numpy(np.int64), shards)
    last = [int(atoms["atom"].iloc[end - 1]) if end else -1 for end in ends]
    number = sum((F.col("atom") > atom).cast("int") for atom in last[:-1]) if shards > 1 else F.lit(0)
    placed = rows.select("doc_id", "size", "text_crc32", number.alias("shard"))
    return position_within(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot")
