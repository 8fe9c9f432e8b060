"""The capture store: HTTP responses of listing and job pages as captured.

Both capture tables may hold a capture twice (identical rows, same
``capture_id``). Copies are found on the ids alone and dropped where they are
read, so page bodies and texts are never shuffled for it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import decode_body
from jobsift.session import stored

#: Captures stored more than once that are sent to every task; 16 bytes each.
MOST_REPEATED = 4_000_000

_META = ["capture_id", "run_id", "url", "attempt", "fetched_at", "status", "error"]


# Status-200 captures in DuckDB SQL; tests compare it with ok_captures.
FILTER_OK_SQL = """
SELECT DISTINCT 'listing' AS source, capture_id, run_id, url, attempt FROM listing_fetches WHERE status = 200
UNION ALL
SELECT DISTINCT 'detail' AS source, capture_id, run_id, url, attempt FROM detail_fetches WHERE status = 200
"""


# Every distinct capture with its body size, in DuckDB SQL; tests compare it with scan_captures.
SCAN_CAPTURES_SQL = """
SELECT DISTINCT 'listing' AS source, capture_id, run_id, url, attempt, timezone('UTC', fetched_at) AS fetched_at,
       status, error, octet_length(body) AS body_bytes
FROM listing_fetches
UNION ALL
SELECT DISTINCT 'detail' AS source, capture_id, run_id, url, attempt, timezone('UTC', fetched_at) AS fetched_at,
       status, error, octet_length(body) AS body_bytes
FROM detail_fetches
"""


def one_of_each(captures: DataFrame) -> DataFrame:
    """The rows of a capture table without copies, bodies left where they are.

    The few captures stored more than once are listed with the place of one of their
    rows; all tasks get that list and keep only this row. A list too long for that is
    joined as Spark sees fit. Rows that don't come from files have no place, so there
    copies are dropped by comparing ids.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    try:
        placed = captures.withColumn("_place", place)
    except AnalysisException:
        return captures.dropDuplicates(["capture_id"])
    repeated = placed.groupBy("capture_id").agg(F.min("_place").alias("_kept"), F.count("*").alias("_rows")).where("_rows > 1")
    repeated = stored(repeated.select("capture_id", "_kept"), "repeated-captures")
    if repeated.count() <= MOST_REPEATED:
        repeated = F.broadcast(repeated)
    return placed.join(repeated, "capture_id", "left").where("_kept is null or _kept = _place").select(captures.columns)


def _tagged(listing: DataFrame, detail: DataFrame, columns: list) -> DataFrame:
    return listing.select(F.lit("listing").alias("source"), *columns).unionByName(
        detail.select(F.lit("detail").alias("source"), *columns)
    )


def scan_captures(listing: DataFrame, detail: DataFrame) -> DataFrame:
    """Every distinct capture of both tables with its status, error and body size."""
    columns = [F.col(c) for c in _META] + [F.octet_length("body").cast("long").alias("body_bytes")]
    return _tagged(listing, detail, columns).dropDuplicates(["source", "capture_id"])


def decoded_bodies(listing: DataFrame, detail: DataFrame) -> DataFrame:
    """(source, capture_id, text) for every distinct capture that has a body."""
    columns = [F.col("capture_id"), decode_body(F.col("body"), F.col("headers")).alias("text")]
    filled = F.col("body").isNotNull()
    return _tagged(one_of_each(listing).where(filled), one_of_each(detail).where(filled), columns)


def ok_captures(listing: DataFrame, detail: DataFrame) -> DataFrame:
    """Distinct captures whose HTTP status is exactly 200."""
    columns = [F.col(c) for c in ["capture_id", "run_id", "url", "attempt"]]
    both = _tagged(listing.where(F.col("status") == 200), detail.where(F.col("status") == 200), columns)
    return both.dropDuplicates(["source", "capture_id"])


def spread(df: DataFrame) -> DataFrame:
    """Give page parsing at least one task per core.

    A large capture store is read in many splits and is returned as it is;
    a store held in fewer files or row groups than the cluster has cores is
    spread round-robin first, so the Python parse does not run on one core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
