"""Exact nearest vectors by inner product.

The queries are taken in blocks of bounded size. For each block, every task multiplies
the tiles of its vectors with the block, picks each query's best of the tile and keeps
one list a query; the tasks' lists are merged in a tree. No vector is sent anywhere
but to the task that reads it, and tasks return ``k`` rows a query at most.

Odd input: vectors that are null or hold null or non-finite components take no part;
those of different lengths are not compared. Rows that share an id are one query, with
the least of their vectors, and separate candidates; none of them is its own match.
A row without an id is a candidate only and comes last among equal scores. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.top_lists import SCHEMA, TopLists, best_of_tile, merged
from jobsift.llm.vector_tiles import fine_vector, in_blocks, tiles

#: Queries on the driver and in each task at a time, and those multiplied with a tile at once.
BLOCK = 1 << 16
ROWS = 2048


def _nearest(candidates: DataFrame, block: pa.Table, k: int, scale: float) -> DataFrame:
    queries = list(tiles(block, scale, ROWS))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [TopLists(len(q.ids), k) for q in queries]
        for batch in batches:
            for tile in tiles(batch, scale):
                for query, best in zip(queries, lists, strict=True):
                    if query.x.shape[1] != tile.x.shape[1]:
                        continue
                    scores = query.x @ tile.x.T
                    own = np.flatnonzero(np.isin(tile.ids, query.ids))
                    scores[np.searchsorted(query.ids, tile.ids[own]), own] = -np.inf
                    row, column = best_of_tile(scores, k, best.least)
                    best.add(row, tile.ids[column], scores[row, column])
        for query, best in zip(queries, lists, strict=True):
            yield best.batch(query.ids)

    return merged(candidates.mapInArrow(search, SCHEMA), k, candidates.rdd.getNumPartitions())


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the highest inner products with each query."""
    named = (F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    fine = vectors.where(fine_vector(F.col(vector_col)))
    queries = fine.where(is_query & F.col(id_col).isNotNull()).select(*named).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    found = in_blocks(queries, BLOCK, lambda block: _nearest(fine.select(*named), block, k, scale))
    return found.select(F.col("member").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
