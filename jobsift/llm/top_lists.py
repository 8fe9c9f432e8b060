"""Lists of the highest-scored rows: within a task, and merged over all tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Stands for a missing id, so that it comes after all others of equal score.
NO_ID = np.iinfo(np.int64).max
#: Lists merged into one at each level of the tree.
FAN = 64
SCHEMA = "member long, id long, score long, branch long"


def best_of_tile(scores: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's ``k`` highest scores that reach its ``least``; of equal ones the first."""
    hit = scores >= least[:, None]
    full = np.flatnonzero(hit.sum(1) > k)
    if len(full):
        part = scores[full]
        kth = np.partition(part, -k, axis=1)[:, -k, None]
        above, tied = part > kth, part == kth
        hit[full] = above | (tied & (np.cumsum(tied, 1, dtype=np.int32) <= k - above.sum(1, keepdims=True)))
    return np.nonzero(hit)


class TopLists:
    """The ``k`` highest scores of each of some members so far, ties to the smaller id."""

    def __init__(self, members: int, k: int, least: np.ndarray | float = -np.finfo(float).max):
        self.k = k
        self.member, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))
        #: What a further score must reach to change a member's list.
        self.least = np.full(members, least, float)

    def add(self, member: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        if not len(member):
            return
        member, ids, score = (
            np.concatenate([a, b.astype(np.int64)]) for a, b in ((self.member, member), (self.id, ids), (self.score, score))
        )
        order = np.lexsort((ids, -score, member))
        member = member[order]
        place = np.arange(len(member)) - np.searchsorted(member, member)
        kept = order[place < self.k]
        self.member, self.id, self.score = member[place < self.k], ids[kept], score[kept]
        last = place == self.k - 1
        self.least[member[last]] = np.maximum(self.least[member[last]], score[order[last]])

    def batch(self, names: np.ndarray) -> pa.RecordBatch:
        """The lists as rows, each member by its name."""
        branch = np.full(len(self.member), TaskContext.get().partitionId())
        ids = pa.array(self.id, mask=self.id == NO_ID)
        return pa.RecordBatch.from_arrays(
            [pa.array(names[self.member].astype(np.int64)), ids, pa.array(self.score), pa.array(branch)], names=["member", "id", "score", "branch"]
        )


def merged(lists: DataFrame, k: int, tasks: int) -> DataFrame:
    """(member, rank, id, score): the ``k`` best of each member over the lists of ``tasks`` tasks.

    Lists are merged ``FAN`` at a time, so no task gets more than that many for one member.
    """
    best = [F.desc("score"), F.asc_nulls_last("id")]
    while tasks > FAN:
        tasks = -(-tasks // FAN)
        lists = lists.withColumn("branch", F.floor(F.col("branch") / FAN))
        place = F.row_number().over(Window.partitionBy("member", "branch").orderBy(*best))
        lists = lists.withColumn("rank", place).where(F.col("rank") <= k).drop("rank")
    place = F.row_number().over(Window.partitionBy("member").orderBy(*best))
    return lists.withColumn("rank", place).where(F.col("rank") <= k).select("member", "rank", "id", "score")
