"""Export, file and queue jobs: each takes (spark, data_dir).

Jobs that write (shard files, the jobs store, the queue transport, restored
files) put their output in a fresh folder under the session's shared root
(``spark.checkpoint.dir``) and return what they wrote, read back from that
durable copy rather than recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import crawl as crawl_ops
from jobsift.operators import exports as export_ops
from jobsift.operators import links as link_ops
from jobsift.operators import messages as message_ops
from jobsift.operators import store as store_ops
from jobsift.operators.links import TRIAL_FILENAME
from jobsift.operators.ranking import position_within
from jobsift.plans.crawl import crawl_outcomes
from jobsift.session import stored, work_dir
from jobsift.sources import exports as file_ops
from jobsift.sources.named_files import list_folders, read_named_files, writable_name, write_named_files
from jobsift.sources.tables import Tables
from jobsift.streaming import queue


def scan_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard files of every run export folder, newlines normalised."""
    return file_ops.scan_whole_files(Tables(spark, data_dir).export_files)


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file to publish with its length in characters."""
    return file_ops.file_manifest(scan_whole_files(spark, data_dir))


def order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication order of each folder's files."""
    return file_ops.order_files(scan_whole_files(spark, data_dir))


def encode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file wrapped as a JSON message."""
    return file_ops.encode_envelopes(scan_whole_files(spark, data_dir))


def read_job_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every readable exported JSON file."""
    return file_ops.read_job_files(Tables(spark, data_dir).export_files)


def unreadable_job_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported JSON files that hold no records, with the reason."""
    return file_ops.unreadable_job_files(Tables(spark, data_dir).export_files)


def _materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_job_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the jobs store as shard files, one folder per run."""
    root = work_dir(spark, "job-shards")
    files = export_ops.shard_files(Tables(spark, data_dir).stored_jobs, ["ordinal", "stored_at"])
    table = _materialise(files, f"{root}/table")
    export_ops.write_shard_files(table, f"{root}/files")
    return table


def _crawl_to_folder(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Crawl every run into the folders ``root/files/run-<run_id>/``; returns the files as a table."""
    outcomes = _materialise(crawl_outcomes(spark, data_dir), f"{root}/outcomes")
    crawl_ops.rejects(outcomes).write.mode("overwrite").parquet(f"{root}/rejects")
    table = _materialise(export_ops.shard_files(crawl_ops.job_records(outcomes)), f"{root}/table")
    export_ops.write_shard_files(table, f"{root}/files")
    return table


def crawl_to_shard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl every run and export its records as shard files; rejects kept."""
    return _crawl_to_folder(spark, data_dir, work_dir(spark, "crawl-shards"))


def trial_job_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's trial record, also written alone as run-<id>/jobs.json."""
    root = work_dir(spark, "trial")
    t = Tables(spark, data_dir)
    links = link_ops.crawl_listing_links(t.crawl_runs, t.listing_fetches)
    records = crawl_ops.job_records(crawl_ops.first_link_outcomes(links, t.detail_fetches))
    table = _materialise(records, f"{root}/table")
    export_ops.write_shard_files(export_ops.shard_files(table), f"{root}/files")
    return table.select("run_id", "url", F.lit(TRIAL_FILENAME).alias("filename"), "record")


def append_job_records(spark: SparkSession, data_dir: str, additions: str | None = None) -> DataFrame:
    """The jobs store after appending one crawl's records (duplicates kept).

    Rows already stored are neither copied nor rewritten: new ones go to new files in
    the folder ``additions`` (default: a fresh one), which grows with each call that names it.
    """
    columns = ["run_id", "shard", "ordinal", "url", "record"]
    additions = additions or f"{work_dir(spark, 'jobs-store')}/additions"
    new = crawl_ops.job_records(crawl_outcomes(spark, data_dir)).select(*columns, F.current_timestamp().alias("stored_at"))
    new.write.mode("append").parquet(additions)
    added = spark.read.schema(new.schema).parquet(additions)
    return Tables(spark, data_dir).stored_jobs.select(*columns).unionByName(added.select(*columns))


def upsert_latest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-postings table after merging the store and a fresh crawl."""
    t = Tables(spark, data_dir)
    table = f"{work_dir(spark, 'postings')}/postings"
    empty = spark.createDataFrame([], "posting_url string, run_id bigint, ordinal bigint, record map<string,string>")
    merged = store_ops.merge_latest_postings(empty, t.stored_jobs, t.crawl_runs)
    merged = _materialise(merged, f"{table}/v1")
    crawled = crawl_ops.job_records(crawl_outcomes(spark, data_dir))
    return _materialise(store_ops.merge_latest_postings(merged, crawled, t.crawl_runs), f"{table}/v2")


def salvage_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole records of exported files that broke off while being written."""
    return file_ops.salvage_job_records(Tables(spark, data_dir).export_files)


def dedupe_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The jobs store rewritten without rerun duplicates."""
    path = f"{work_dir(spark, 'jobs-dedup')}/stored_jobs"
    return _materialise(store_ops.dedupe_stored_records(Tables(spark, data_dir).stored_jobs), path)


def _messages(t: Tables) -> DataFrame:
    return t.queue_messages


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every received delivery decoded, or the reason it is rejected."""
    return message_ops.decode_envelopes(_messages(Tables(spark, data_dir)))


def reject_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumer's rejects table: deliveries set aside with their reason while the others went on."""
    rejects = queue.consumer_rejects(spark, _consume_queue(spark, data_dir))
    return rejects.where(F.col("reason") != queue.UNWRITABLE)  # a valid message, though no file can have its name


def latest_per_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest valid content per file name."""
    return message_ops.latest_per_filename(decode_envelopes(spark, data_dir))


def redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published messages with their delivery counts."""
    return message_ops.redelivery_dedup(_messages(Tables(spark, data_dir)))


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness, disorder and repetition of deliveries per publisher run."""
    return message_ops.message_lateness(_messages(Tables(spark, data_dir)))


def restore_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each name's newest content as a file and list the folder."""
    return restored_files(latest_per_filename(spark, data_dir), work_dir(spark, "restore"))


def restored_files(latest: DataFrame, root: str) -> DataFrame:
    """Write ``latest(filename, content)`` to files in ``root/files``; returns what stands there.

    A name that no file system takes is set aside in the table ``root/unwritable``.
    """
    latest = _materialise(latest.withColumn("relpath", F.col("filename")), f"{root}/table")
    fits = writable_name(F.col("filename"))
    latest.where(~fits).drop("relpath").write.parquet(f"{root}/unwritable")
    write_named_files(latest.where(fits), f"{root}/files")
    found = read_named_files(latest.where(fits), f"{root}/files")
    return found.select(F.col("path").alias("filename"), "n_bytes", "content")


def _consume_queue(spark: SparkSession, data_dir: str, max_per_batch: int | None = None) -> queue.ConsumerPaths:
    paths = queue.ConsumerPaths.under(work_dir(spark, "consumer"))
    received = _messages(Tables(spark, data_dir)).repartitionByRange("received_at", "delivery_id")
    queue.append_messages(received, paths.transport, max_per_file=max_per_batch)
    queue.consume(spark, paths, max_per_batch=1 if max_per_batch else None)
    return paths


def _files_of(spark: SparkSession, paths: queue.ConsumerPaths) -> DataFrame:
    return queue.consumed_files(spark, paths).select("filename", "run", "seq", "content")


def consume_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the received queue as a stream into an output folder."""
    return _files_of(spark, _consume_queue(spark, data_dir))


def limit_intake(spark: SparkSession, data_dir: str, max_deliveries: int = 1) -> DataFrame:
    """Consume with at most ``max_deliveries`` deliveries per micro-batch."""
    return _files_of(spark, _consume_queue(spark, data_dir, max_per_batch=max_deliveries))


def _publish(scanned: DataFrame, transport: str) -> tuple[DataFrame, DataFrame]:
    """Append every file of ``scanned(folder, filename, content)`` to the transport as a message.

    Each folder is one publisher run; run numbers continue after the last run already in
    the transport. Returns the messages and (run, folder).
    """
    spark = scanned.sparkSession
    rows = file_ops.publish_rows(scanned)
    first_run = queue.last_run(spark, transport) + 1
    folders = position_within(rows.select("folder").distinct(), [], ["folder"], "_run")
    runs = folders.select((F.col("_run") + first_run).alias("run"), "folder")
    messages = rows.join(runs, "folder").select(
        F.lit(None).cast("bigint").alias("delivery_id"),
        "run",
        "seq",
        F.current_timestamp().alias("published_at"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.encode("value", "UTF-8").alias("body"),
    )
    queue.append_messages(messages, transport)
    return rows, runs


def publish_files(spark: SparkSession, data_dir: str, transport: str | None = None) -> DataFrame:
    """Publish every export folder's shard files to the durable transport; a rerun sends all again."""
    scanned = file_ops.scan_whole_files(Tables(spark, data_dir).export_files)
    return _publish(scanned, transport or f"{work_dir(spark, 'publish')}/transport")[0]


def publish_folders(spark: SparkSession, root: str, folders: DataFrame, transport: str) -> DataFrame:
    """Publish the shard files that lie in each ``folder`` under ``root``, whoever wrote them: (run, folder).

    Files directly in a folder named ``job_data_*.json`` are sent in name order, empty
    ones included; line ends are normalised as in text files. The folder "" is ``root``.
    """
    listed = list_folders(root, folders).where(F.col("filename").rlike(file_ops.SHARD_FILE_PATTERN))
    # One folder may hold most files, so they are dealt out by name before they are read.
    files = stored(listed.repartition("folder", "filename").withColumn("relpath", F.concat_ws("/", "folder", "filename")), "listed-files")
    found = read_named_files(files, root).withColumnRenamed("path", "relpath").join(files.select("relpath", "folder", "filename"), "relpath")
    scanned = stored(found.select("folder", "filename", file_ops.text_lines(F.col("content")).alias("content")), "read-files")
    return _publish(scanned, transport)[1]


def publish_export_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl every run to files on disk and publish them from there: the messages in the transport."""
    root = work_dir(spark, "publish-folder")
    exported = _crawl_to_folder(spark, data_dir, root)
    folders = exported.select(F.format_string("run-%d", "run_id").alias("folder")).distinct()
    runs = publish_folders(spark, f"{root}/files", folders, f"{root}/transport")
    sent = message_ops.decode_envelopes(spark.read.schema(queue.MESSAGE).parquet(f"{root}/transport")).join(runs, "run")
    run_id = F.regexp_extract("folder", r"run-(\d+)$", 1).cast("long")
    return sent.select(run_id.alias("run_id"), "seq", "filename", "content")


def end_to_end_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl, export, publish, consume: the restored files with their run."""
    t = Tables(spark, data_dir)
    root = work_dir(spark, "end-to-end")
    outcomes = _materialise(crawl_outcomes(spark, data_dir), f"{root}/outcomes")
    crawl_ops.rejects(outcomes).write.mode("overwrite").parquet(f"{root}/crawl-rejects")
    shards = _materialise(export_ops.shard_files(crawl_ops.job_records(outcomes)), f"{root}/shards")
    export_ops.write_shard_files(shards, f"{root}/exports")

    runs = store_ops.run_order(t.crawl_runs).select("run_id", "run_number")
    published = shards.where(F.col("filename").rlike(file_ops.SHARD_FILE_PATTERN)).join(runs, "run_id")
    ordered = position_within(published, ["run_id"], ["filename"], "_pos")
    messages = ordered.select(
        (F.col("run_number") * F.lit(1 << 32) + F.col("_pos")).alias("delivery_id"),
        F.col("run_number").cast("bigint").alias("run"),
        (F.col("_pos") + 1).alias("seq"),
        F.current_timestamp().alias("published_at"),
        F.current_timestamp().alias("received_at"),
        F.encode(
            F.to_json(F.struct(F.col("filename"), F.col("content"))), "UTF-8"
        ).alias("body"),
    )
    paths = queue.ConsumerPaths.under(f"{root}/consumer")
    queue.append_messages(messages, paths.transport)
    queue.consume(spark, paths)
    restored = queue.consumed_files(spark, paths)
    return restored.join(runs.withColumnRenamed("run_number", "run"), "run").select("filename", "run_id", "content")
