"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Anchors are clustered by direction. In every tile of rows, each cluster gets one list of
the rows, sorted by an upper bound of their inner product with any of its members: the
angle between a row and the cluster's centre, less the widest angle of a member, bounds
the angle between the row and every member. Each member walks that list from the top
and stops as soon as the bound of what follows is below its worst result so far, which
certifies that nothing better is left. Results carry over from tile to tile, so later
tiles are left sooner; the tasks' lists are merged at the end.

One walk over rows of the anchor's label finds its positives, a second one over rows of
other labels finds the best negatives within each positive's range of scores.

Odd input: rows without a label, and vectors that are null or hold null or non-finite
components, take no part; vectors of different lengths are not compared. Rows that share
an id are one anchor, with the least of their labels and vectors, and separate
candidates; none of them is its own positive or negative. A row without an id is a
candidate only and comes last among equal scores. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.top_lists import SCHEMA, TopLists, best_of_tile, merged
from jobsift.llm.vector_tiles import Tile, fine_vector, in_blocks, tiles

#: Anchors on the driver and in each task at a time.
BLOCK = 1 << 14
#: Rows in a tile, and in the first step of a walk down a list; each further step is twice as long.
TILE = 4096
STEP = 128
MEMBERS = 64


@dataclass
class Cluster:
    """Members that share lists, each with its anchor's row in ``anchors`` and the scores it accepts."""

    anchors: Tile
    member: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    norm: np.ndarray
    centre: np.ndarray
    angle: float


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def directions(x: np.ndarray, clusters: int, rounds: int = 8, seed: int = 9) -> tuple[np.ndarray, np.ndarray]:
    """(the cluster of each row, unit centres) by spherical k-means."""
    x = unit(x)
    centres = x[np.random.default_rng(seed).permutation(len(x))[:clusters]]
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        np.add.at(sums, (x @ centres.T).argmax(1), x)
        centres = np.where(np.any(sums, axis=1, keepdims=True), unit(sums), centres)
    return (x @ centres.T).argmax(1), centres


def clustered(anchors: Tile, groups: tuple[np.ndarray, np.ndarray], member: np.ndarray, anchor: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[Cluster]:
    """The members by cluster of their anchors, which ``groups`` gives for the rows of ``anchors``."""
    nearest, centres = groups
    norms = np.linalg.norm(anchors.x, axis=1)
    out = []
    for number in np.unique(nearest[anchor]):
        at = np.flatnonzero(nearest[anchor] == number)
        cosines = unit(anchors.x[anchor[at]]) @ centres[number]
        angle = float(np.arccos(np.clip(cosines, -1, 1)).max())
        out.append(Cluster(anchors, member[at], anchor[at], low[at], high[at], norms[anchor[at]], centres[number], angle))
    return out


def walk(tile: Tile, norms: np.ndarray, angles: np.ndarray, cluster: Cluster, best: TopLists, same_label: bool) -> int:
    """Bring the members' lists up to date with a tile; returns how many scores that took.

    ``norms`` are the lengths of the tile's vectors, ``angles`` those to the cluster's centre.
    """
    bounds = norms * np.cos(np.maximum(0, angles - cluster.angle))
    order = np.argsort(-bounds, kind="stable")
    slack = 1e-7 * cluster.norm * norms.max(initial=0)  # covers the rounding of angles
    at, step, scored = 0, STEP, 0
    while at < len(order):
        least = np.maximum(best.least[cluster.member], cluster.low)
        going = np.flatnonzero(cluster.norm * bounds[order[at]] + slack >= least)
        if not len(going):
            break
        part = np.sort(order[at : at + step])  # by id again, which decides ties
        anchor, back = np.unique(cluster.anchor[going], return_inverse=True)
        scores = cluster.anchors.x[anchor] @ tile.x[part].T
        scored += scores.size
        fits = (cluster.anchors.labels[anchor][:, None] == tile.labels[part]) == same_label
        scores[~fits | (cluster.anchors.ids[anchor][:, None] == tile.ids[part])] = -np.inf
        scores = scores[back]
        scores[scores > cluster.high[going][:, None]] = -np.inf
        row, column = best_of_tile(scores, best.k, least[going])
        best.add(cluster.member[going[row]], tile.ids[part[column]], scores[row, column])
        at, step = at + step, step * 2
    return scored


def _walked(rows: DataFrame, clusters: list[Cluster], members: int, k: int, scale: float, same_label: bool) -> DataFrame:
    """(member, rank, id, score): the best ``k`` rows of each member."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = TopLists(members, k)
        for batch in batches:
            for tile in tiles(batch, scale, TILE):
                norms, directed = np.linalg.norm(tile.x, axis=1), unit(tile.x)
                for cluster in clusters:
                    if len(cluster.centre) == tile.x.shape[1]:
                        angles = np.arccos(np.clip(directed @ cluster.centre, -1, 1))
                        walk(tile, norms, angles, cluster, best, same_label)
        yield best.batch(np.arange(members))

    return merged(rows.mapInArrow(search, SCHEMA), k, rows.rdd.getNumPartitions())


def _mine(rows: DataFrame, block: pa.Table, positives: int, k: int, scale: float, least: int, most: int) -> DataFrame:
    """What ``mine`` returns, for a block of anchors."""
    anchors = list(tiles(block, scale, max(1, block.num_rows)))
    groups = [directions(a.x, math.ceil(len(a.ids) / MEMBERS)) for a in anchors]
    ids = np.concatenate([np.zeros(0, np.int64), *(a.ids for a in anchors)])
    firsts = np.cumsum([0, *(len(a.ids) for a in anchors)])

    whole = []
    for a, group, first in zip(anchors, groups, firsts, strict=False):
        every, free = np.arange(len(a.ids)), np.full(len(a.ids), np.inf)
        whole += clustered(a, group, first + every, every, -free, free)
    found = _walked(rows, whole, len(ids), positives, scale, True).toArrow().sort_by([("member", "ascending"), ("rank", "ascending")])

    # Each positive is a member of its own now: 100 * negative lies between least and most times its score.
    anchor, score = found["member"].to_numpy(), found["score"].to_numpy()
    low, high = -((-least * score) // 100), most * score // 100
    windows = []
    for a, group, first in zip(anchors, groups, firsts, strict=False):
        pair = np.flatnonzero((anchor >= first) & (anchor < first + len(a.ids)) & (low <= high))
        windows += clustered(a, group, pair, anchor[pair] - first, low[pair], high[pair])
    negatives = _walked(rows, windows, len(anchor), k, scale, False)
    pairs = pa.table({"member": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": found["id"], "positive_score": found["score"]})
    return negatives.join(F.broadcast(rows.sparkSession.createDataFrame(pairs)), "member").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    k: int = 10,
    scale: float = 256,
    least: int = 30,
    most: int = 90,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    For each anchor and each of its ``positives`` best rows of the same label, the ``k``
    best rows of other labels that score ``least`` to ``most`` percent of the positive.
    """
    label = F.col(label_col)
    fine = vectors.where(label.isNotNull() & fine_vector(F.col(vector_col)))
    named = (F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), label.cast("long").alias("label"))
    anchors = fine.where(is_anchor & F.col(id_col).isNotNull()).select(*named).groupBy("vec_id")
    anchors = anchors.agg(F.min(F.struct("label", "vector")).alias("a")).select("vec_id", "a.vector", "a.label")
    return in_blocks(anchors, BLOCK, lambda block: _mine(fine.select(*named), block, positives, k, scale, least, most))
