"""Jobs-store and posting analytics jobs: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import postings as posting_ops
from jobsift.operators import related
from jobsift.operators import similarity
from jobsift.operators import store as store_ops
from jobsift.plans.crawl import _links
from jobsift.session import discard, exists, stored, work_dir
from jobsift.sources.tables import Tables


def _current(t: Tables) -> DataFrame:
    return store_ops.current_postings(t.stored_jobs, t.crawl_runs)


def record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per heading and value of every stored record."""
    return store_ops.record_fields(Tables(spark, data_dir).stored_jobs)


def canonical_heading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records with NFC, stripped headings."""
    return store_ops.canonical_heading_keys(Tables(spark, data_dir).stored_jobs)


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each heading occurs among distinct stored records."""
    return store_ops.field_coverage(Tables(spark, data_dir).stored_jobs)


def schema_drift_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headings first stored by each run."""
    t = Tables(spark, data_dir)
    return store_ops.schema_drift_keys(t.stored_jobs, t.crawl_runs)


def company_posting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings per company and run."""
    return store_ops.company_posting_counts(Tables(spark, data_dir).stored_jobs)


def posting_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each posting was first and last seen, and in how many runs."""
    t = Tables(spark, data_dir)
    return store_ops.posting_lifecycle(t.stored_jobs, _links(t), t.crawl_runs)


def record_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-level changes of postings between consecutive runs."""
    t = Tables(spark, data_dir)
    return store_ops.record_changes_between_runs(t.stored_jobs, t.crawl_runs)


#: Parts of the posting history by hash of the URL: what a merge rewrites at least.
HISTORY_BUCKETS = 32
#: Merges that build a history from the start. Each takes the next runs in order, so however many there are, the
#: history is rewritten no more often than this.
HISTORY_MERGES = 8


def merge_into_history(table: str, run_rows: DataFrame, crawl_runs: DataFrame, buckets: int = HISTORY_BUCKETS) -> None:
    """Apply the stored rows of one or more new runs to the history table in the folder ``table``.

    Only the buckets that hold one of the runs' postings are read and rewritten; the
    files of all others stay as they are. The merged buckets are written in full before
    they replace the old ones. Runs are applied in start order.
    """
    spark = run_rows.sparkSession
    bucket = F.pmod(F.xxhash64("posting_url"), F.lit(buckets)).cast("int")
    touched = [r["bucket"] for r in store_ops.sightings(run_rows).select(bucket.alias("bucket")).distinct().collect()]
    history = spark.createDataFrame([], store_ops.HISTORY)
    if exists(spark, table):
        history = spark.read.schema(f"{store_ops.HISTORY}, bucket int").parquet(table).where(F.col("bucket").isin(touched)).drop("bucket")
    merged = stored(store_ops.merge_runs_into_history(history, run_rows, crawl_runs).withColumn("bucket", bucket), "merged-history")
    writer = merged.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("bucket").parquet(table)
    discard(merged)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(f"{store_ops.HISTORY}, bucket int").parquet(table).drop("bucket")


def posting_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record versions of every posting, built by merging the runs in start order.

    Each merge closes the versions a run changed and opens new ones.
    """
    t = Tables(spark, data_dir)
    # One row per run: the list of runs to apply is as small as crawl_runs.
    runs = (
        t.stored_jobs.select("run_id").distinct().join(t.crawl_runs.select("run_id", "started_at"), "run_id", "left")
        .orderBy(F.col("started_at").asc_nulls_first(), "run_id")
        .collect()
    )
    table = f"{work_dir(spark, 'posting-history')}/history"
    together = -(-len(runs) // HISTORY_MERGES)
    for first in range(0, len(runs), max(together, 1)):
        new = [run["run_id"] for run in runs[first : first + together]]
        merge_into_history(table, t.stored_jobs.where(F.col("run_id").isin(new)), t.crawl_runs)
    return read_history(spark, table) if runs else spark.createDataFrame([], store_ops.HISTORY)


def salary_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency and amounts of each current posting's salary."""
    return posting_ops.salary_normalize(_current(Tables(spark, data_dir)))


def experience_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years of experience each current posting asks for."""
    return posting_ops.experience_years(_current(Tables(spark, data_dir)))


def salary_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and mean VND salary midpoint per city."""
    return posting_ops.salary_by_city(_current(Tables(spark, data_dir)))


def salary_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of VND salary midpoints per city."""
    return posting_ops.salary_quantiles(_current(Tables(spark, data_dir)))


def skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current postings asking for each technical skill."""
    return posting_ops.skill_counts(_current(Tables(spark, data_dir)))


def top_description_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent description words."""
    return posting_ops.top_description_words(_current(Tables(spark, data_dir)))


def near_duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of current postings with nearly the same description."""
    return similarity.near_duplicate_pairs(_current(Tables(spark, data_dir)))


def duplicate_posting_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of near-duplicate current postings."""
    return similarity.duplicate_clusters(_current(Tables(spark, data_dir)))


def related_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five other postings whose descriptions are most like each current posting's."""
    return related.related_postings(_current(Tables(spark, data_dir)))
