"""Session helpers: the shared work folder and file-system access on executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: The folders that ``stored`` made in this run, by the table read back from them.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    a job that needs durable intermediate output refuses to run without one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/jobsift/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared root if it is not set yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd")


def exists(spark: SparkSession, folder: str) -> bool:
    """Whether there is something at ``folder``, wherever Spark finds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def stored(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """``df`` written once to the shared folder and read back from there.

    Cuts the lineage, so later steps neither repeat the work nor lose it with an
    executor. The folder is deleted when the application ends. With ``by``, a filter on
    that column reads only the files that hold its value.
    """
    spark = df.sparkSession
    folder = work_dir(spark, name)
    (df.write.partitionBy(by) if by else df.write).parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    table = spark.read.schema(df.schema).parquet(folder)
    _FOLDERS[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables made by ``stored`` now, once all that reads them is stored itself."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Delete the shuffle files of finished steps now.

    Spark deletes them once the driver's JVM finds their steps unreferenced, which
    it may not look for while its own memory lasts; the executors' disks are fuller.
    """
    spark._jvm.System.gc()


@contextmanager
def small_state(spark: SparkSession) -> Iterator[None]:
    """Streaming queries that start in here for the first time keep their state in one part per core at most.

    Each part costs a task in every micro-batch, with a report of its own to the driver, however little there is to do.
    """
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder's full address: a plain path lies where Spark's default file system is."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def filesystem(uri: str):
    """(pyarrow FileSystem, path) for a folder URI; plain paths are local."""
    from pyarrow import fs as pafs

    if uri.startswith("file:"):
        path = "/" + uri[len("file:"):].lstrip("/")
        return pafs.LocalFileSystem(), path
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri
