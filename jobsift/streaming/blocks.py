"""Warnings while a crawl runs: the site has begun to turn requests away with status 429.

The capture store is read as a stream. Spark's state holds the ids of the captures seen,
so that a copy counts once, and the counts of each run and ten-minute period. A capture
counts in the period it was fetched in, however late it arrives, and corrects that period.
No watermark drops late captures, so the ids stay in the state, at a few dozen bytes each;
with many of them use Spark's RocksDB state store, which keeps them on disk.

Each micro-batch writes the periods it changed, and a warning for each period that is
blocked for the first time. Both go to a partition of the batch's own, so a batch replayed
after a crash writes the same again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobsift.operators.crawl import RATE_LIMITED
from jobsift.session import exists, small_state
from jobsift.sources.tables import DETAIL_FETCHES

PERIOD = "10 minutes"
#: Share of a period's requests turned away from which on it counts as blocked.
BLOCKED_SHARE = 0.1

PERIODS = "run_id bigint, period_start timestamp, n_requests bigint, n_rate_limited bigint, n_failed bigint, blocked boolean"


@dataclass(frozen=True)
class WatchPaths:
    """Where a watch finds captures and keeps its tables and state."""

    captures: str
    periods: str
    warnings: str
    checkpoint: str

    @classmethod
    def under(cls, root: str, captures: str) -> "WatchPaths":
        return cls(captures=captures, periods=f"{root}/periods", warnings=f"{root}/warnings", checkpoint=f"{root}/checkpoint")


def request_periods(captures: DataFrame, blocked_share: float = BLOCKED_SHARE) -> DataFrame:
    """Requests of each run and period, those turned away and those failed; for tables and streams alike."""
    requests = captures.select("capture_id", "run_id", "fetched_at", "status").dropDuplicates(["capture_id"])
    limited = F.count_if(F.col("status") == RATE_LIMITED)
    counts = requests.groupBy("run_id", F.window("fetched_at", PERIOD).alias("period")).agg(
        F.count("*").alias("n_requests"), limited.alias("n_rate_limited"), F.count_if(~F.col("status").eqNullSafe(200)).alias("n_failed")
    )
    return counts.select(
        "run_id",
        F.col("period.start").alias("period_start"),
        "n_requests",
        "n_rate_limited",
        "n_failed",
        (F.col("n_rate_limited") / F.col("n_requests") >= blocked_share).alias("blocked"),
    )


def watch_blocks(
    spark: SparkSession, paths: WatchPaths, blocked_share: float = BLOCKED_SHARE, max_files_per_batch: int | None = None, until_empty: bool = False
) -> StreamingQuery:
    """Start watching; a later watch on the same paths goes on where this one stopped.

    With ``until_empty`` it ends once the store holds nothing new.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        folder = f"{paths.periods}/batch_id={batch_id}"
        changed.write.mode("overwrite").parquet(folder)
        blocked = spark.read.schema(PERIODS).parquet(folder).where("blocked")
        if exists(spark, paths.warnings):
            earlier = _read(spark, paths.warnings).where(F.col("batch_id") < batch_id)
            blocked = blocked.join(earlier, ["run_id", "period_start"], "left_anti")
        blocked.write.mode("overwrite").parquet(f"{paths.warnings}/batch_id={batch_id}")

    reader = spark.readStream.schema(DETAIL_FETCHES)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    periods = request_periods(reader.parquet(paths.captures), blocked_share)
    writer = periods.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    with small_state(spark):
        return writer.trigger(**({"availableNow": True} if until_empty else {"processingTime": "0 seconds"})).start()


def _read(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{PERIODS}, batch_id bigint").parquet(folder)


def current_periods(spark: SparkSession, paths: WatchPaths) -> DataFrame:
    """Every run's periods as the captures that have arrived so far show them."""
    columns = [c.split()[0] for c in PERIODS.split(", ")]
    newest = F.max_by(F.struct(*columns[2:]), "batch_id").alias("p")
    return _read(spark, paths.periods).groupBy("run_id", "period_start").agg(newest).select("run_id", "period_start", "p.*")


def block_warnings(spark: SparkSession, paths: WatchPaths) -> DataFrame:
    """One row per warning, with the counts at that moment; ``batch_id`` tells their order."""
    return _read(spark, paths.warnings)
