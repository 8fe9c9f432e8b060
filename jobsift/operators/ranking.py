"""Exact positions and running totals within groups, safe under heavy skew.

``row_number()`` over ``Window.partitionBy(key)`` sends every row of a key to
one task. The crawl's keys are skewed by nature (one run holds all of its
links; a pinned posting's URL holds a large share of all visits), so positions
are computed in three bounded steps instead:

1. range-partition the rows on ``keys + order``: the range boundaries fall
   inside a hot key, so no partition holds more than its share of rows;
2. number rows within (partition, key), a group no larger than a partition;
3. add, per (key, partition), the total weight of the same key in all
   earlier partitions: a table of at most (#keys x #partitions) rows whose
   per-key window spans at most #partitions rows.

The order must be total within a key (end it with a unique column) for the
result to be deterministic.

Steps 2 and 3 both read the partition number assigned in step 1, so the
range-partitioned rows are checkpointed (written to the session's checkpoint
folder) right after the assignment: each branch then reads the same rows
with the same partition numbers, however the planner prunes columns or
coalesces partitions in either branch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.session import ensure_checkpoint_dir


def running_offset(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    out: str,
    weight: str | None = None,
) -> DataFrame:
    """Add ``out``: total ``weight`` of the rows before this one within ``keys``.

    With ``weight=None`` every row weighs 1, so ``out`` is the 0-based
    position of the row within its key in ``order``.
    """
    w = F.lit(1).cast("long") if weight is None else F.coalesce(F.col(weight).cast("long"), F.lit(0))
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(*[F.col(c) for c in keys + order])
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_w", w)
        .checkpoint()
    )
    within = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum("_w").over(within) - F.col("_w"))

    totals = ranged.groupBy(*keys, "_part").agg(F.sum("_w").alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.withColumn("_base", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    bases = bases.select([F.col(c).alias(f"_b_{c}") for c in keys] + [F.col("_part").alias("_b_part"), "_base"])

    conditions = [local[c].eqNullSafe(bases[f"_b_{c}"]) for c in keys] + [local["_part"] == bases["_b_part"]]
    joined = local.join(bases, reduce(lambda a, b: a & b, conditions))
    return joined.withColumn(out, (F.col("_base") + F.col("_local")).cast("long")).drop(
        "_part", "_w", "_local", "_base", "_b_part", *[f"_b_{c}" for c in keys]
    )


def position_within(df: DataFrame, keys: list[str], order: list[str], out: str) -> DataFrame:
    """Add ``out``: the row's 0-based position within ``keys`` in ``order``."""
    return running_offset(df, keys, order, out)


def running_max_before(df: DataFrame, keys: list[str], order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: greatest ``value`` among rows of the same keys with a smaller ``order``.

    ``order`` is a numeric column; rows with an equal ``order`` never see each
    other. Range partitioning on (keys, order) keeps equal orders together, so
    the per-partition maxima combine exactly.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(*[F.col(c) for c in keys], F.col(order))
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    before = Window.partitionBy("_part", *keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(before))
    maxima = ranged.groupBy(*keys, "_part").agg(F.max(value).alias("_pmax"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = maxima.withColumn("_base", F.max("_pmax").over(earlier)).select(
        *[F.col(c).alias(f"_b_{c}") for c in keys], F.col("_part").alias("_b_part"), "_base"
    )
    conditions = [local[c].eqNullSafe(bases[f"_b_{c}"]) for c in keys] + [local["_part"] == bases["_b_part"]]
    joined = local.join(bases, reduce(lambda a, b: a & b, conditions))
    return joined.withColumn(out, F.greatest("_local", "_base")).drop(
        "_part", "_local", "_base", "_b_part", *[f"_b_{c}" for c in keys]
    )
