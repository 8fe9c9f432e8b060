"""The jobs store: records appended by crawl runs, and views over it.

``stored_jobs`` holds one row per stored record: run, shard, link ordinal,
URL, the record (heading -> text) and when it was stored. A rerun appends its
records again, so the store holds exact copies. A posting is identified by
its URL without query string or fragment.

Run order is the runs' start time, then run id; the small ``crawl_runs``
table supplies it through an equi-join that the planner broadcasts only when
its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.text import collapse_spaces, nfc, posting_url, with_canonical_record
from jobsift.operators.ranking import position_within


def sorted_entries(record: Column) -> Column:
    """A map as a sorted array of (key, value): equal maps give equal arrays."""
    return F.array_sort(F.map_entries(record))


def with_run_start(df: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    return df.join(crawl_runs.select("run_id", "started_at"), "run_id", "left")


def sightings(stored: DataFrame) -> DataFrame:
    """Stored rows with their posting_url."""
    return stored.withColumn("posting_url", posting_url(F.col("url")))


def newest_per_posting(rows: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """The newest row per posting_url: latest run start, run id, then ordinal.

    ``rows`` needs run_id, ordinal, url and record. Partial aggregation keeps
    a hot posting from gathering in one task.
    """
    ranked = with_run_start(sightings(rows), crawl_runs)
    newest = ranked.groupBy("posting_url").agg(
        F.max_by(
            F.struct("run_id", "ordinal", "url", "record"), F.struct("started_at", "run_id", "ordinal")
        ).alias("n")
    )
    return newest.select("posting_url", "n.run_id", "n.ordinal", "n.url", "n.record")


def current_postings(stored: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Newest stored record per posting, with NFC, stripped keys."""
    return with_canonical_record(newest_per_posting(stored, crawl_runs))


# One row per record entry, in DuckDB SQL; tests compare it with record_fields.
RECORD_FIELDS_SQL = """
SELECT run_id, ordinal, url, unnest(map_keys(record)) AS key, unnest(map_values(record)) AS value
FROM stored_jobs
"""


def record_fields(stored: DataFrame) -> DataFrame:
    return stored.select("run_id", "ordinal", "url", F.explode("record").alias("key", "value"))


# Distinct stored records (maps compared entry by entry) with their copy
# counts, in DuckDB SQL; tests compare it with dedupe_stored_records.
DEDUPE_STORED_RECORDS_SQL = """
SELECT run_id, ordinal, url, min(shard) AS shard, any_value(record) AS record,
       timezone('UTC', min(stored_at)) AS first_stored_at, count(*) AS n_copies
FROM stored_jobs
GROUP BY run_id, ordinal, url, list_sort(map_entries(record))
"""


def dedupe_stored_records(stored: DataFrame) -> DataFrame:
    """One row per distinct (run_id, ordinal, url, record) with its copy count."""
    return (
        stored.withColumn("_entries", sorted_entries(F.col("record")))
        .groupBy("run_id", "ordinal", "url", "_entries")
        .agg(
            F.min("shard").alias("shard"),
            F.first("record").alias("record"),
            F.min("stored_at").alias("first_stored_at"),
            F.count("*").alias("n_copies"),
        )
        .select("run_id", "ordinal", "url", "shard", "record", "first_stored_at", "n_copies")
    )


def canonical_heading_keys(stored: DataFrame) -> DataFrame:
    return with_canonical_record(stored.select("run_id", "ordinal", "url", "stored_at", "record"))


def distinct_canonical_records(stored: DataFrame) -> DataFrame:
    """Distinct (run_id, ordinal, url, record) with NFC, stripped keys."""
    distinct = (
        stored.withColumn("_entries", sorted_entries(F.col("record")))
        .groupBy("run_id", "ordinal", "url", "_entries")
        .agg(F.first("record").alias("record"))
        .drop("_entries")
    )
    return with_canonical_record(distinct)


# A heading in NFC, stripped of Unicode white space (the characters Python's
# str.strip() removes), as a DuckDB SQL expression over ``e.key``.
_CANONICAL_KEY_SQL = r"""nfc_normalize(regexp_replace(nfc_normalize(e.key),
           '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
           '', 'g'))"""

# Distinct stored records with their canonical headings, in DuckDB SQL.
_RECORD_KEYS_SQL = """
WITH records AS (
  SELECT DISTINCT run_id, ordinal, url, list_sort(map_entries(record)) AS entries FROM stored_jobs
), numbered AS (
  SELECT row_number() OVER () AS rid, run_id, entries FROM records
), record_keys AS (
  SELECT DISTINCT rid, run_id, """ + _CANONICAL_KEY_SQL + """ AS key
  FROM (SELECT rid, run_id, unnest(entries) AS e FROM numbered)
)
"""

# Every stored row with canonical headings (an already canonical heading's
# value wins a collision, else the greatest value), in DuckDB SQL; tests
# compare it with canonical_heading_keys.
CANONICAL_HEADING_KEYS_SQL = """
WITH numbered AS (
  SELECT row_number() OVER () AS rid, run_id, ordinal, url, stored_at, record FROM stored_jobs
), entries AS (
  SELECT rid, e.key AS orig, e.value AS value, """ + _CANONICAL_KEY_SQL + """ AS key
  FROM (SELECT rid, unnest(map_entries(record)) AS e FROM numbered)
), picked AS (
  SELECT rid, key,
         CASE WHEN bool_or(orig = key) THEN max(value) FILTER (WHERE orig = key) ELSE max(value) END AS value
  FROM entries GROUP BY rid, key
), rebuilt AS (
  SELECT rid, map_from_entries(list(struct_pack(key := key, value := value))) AS record
  FROM picked GROUP BY rid
)
SELECT n.run_id, n.ordinal, n.url, timezone('UTC', n.stored_at) AS stored_at,
       CASE WHEN n.record IS NULL THEN NULL
            ELSE coalesce(r.record, CAST(MAP {} AS MAP(VARCHAR, VARCHAR))) END AS record
FROM numbered n LEFT JOIN rebuilt r USING (rid)
"""

# Share of distinct records holding each heading; tests compare it with field_coverage.
FIELD_COVERAGE_SQL = _RECORD_KEYS_SQL + """
SELECT key, count(*) AS n_records, count(*) / (SELECT count(*) FROM records) AS share
FROM record_keys GROUP BY key
"""

# Headings no earlier run (by started_at, then run_id) had stored; tests
# compare it with schema_drift_keys.
SCHEMA_DRIFT_KEYS_SQL = _RECORD_KEYS_SQL + """
, run_rank AS (
  SELECT r.run_id, row_number() OVER (ORDER BY c.started_at NULLS FIRST, r.run_id) AS pos
  FROM (SELECT DISTINCT run_id FROM stored_jobs) r LEFT JOIN crawl_runs c USING (run_id)
), per_run AS (
  SELECT k.run_id, k.key, count(*) AS n_records, min(p.pos) AS pos
  FROM record_keys k JOIN run_rank p USING (run_id) GROUP BY k.run_id, k.key
)
SELECT run_id, key, n_records FROM per_run
WHERE pos = (SELECT min(pos) FROM per_run f WHERE f.key = per_run.key)
"""


def field_coverage(stored: DataFrame) -> DataFrame:
    """Share of distinct records holding each (canonical) heading."""
    records = distinct_canonical_records(stored)
    per_key = records.select(F.explode(F.map_keys("record")).alias("key")).groupBy("key").agg(
        F.count("*").alias("n_records")
    )
    total = records.agg(F.count("*").alias("_total")).withColumn("_one", F.lit(1))
    # ``total`` is a single row, so broadcasting it is bounded by construction.
    return (
        per_key.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .select("key", "n_records", (F.col("n_records") / F.col("_total")).cast("double").alias("share"))
    )


def schema_drift_keys(stored: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Headings a run stored that no earlier run had stored."""
    keyed = with_run_start(distinct_canonical_records(stored), crawl_runs).select(
        "run_id", "started_at", F.explode(F.map_keys("record")).alias("key")
    )
    per_run = keyed.groupBy("run_id", "started_at", "key").agg(F.count("*").alias("n_records"))
    first = per_run.groupBy("key").agg(F.min(F.struct("started_at", "run_id")).alias("first"))
    return (
        per_run.join(first, "key")
        .where(F.col("run_id") == F.col("first.run_id"))
        .select("run_id", "key", "n_records")
    )


def posting_lifecycle(stored: DataFrame, links: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """First and last run seeing each posting, and how many runs saw it."""
    seen = sightings(stored).select("posting_url", "run_id").unionByName(
        links.where(F.col("href").startswith("http")).select(
            posting_url(F.col("href")).alias("posting_url"), "run_id"
        )
    )
    per_run = with_run_start(seen.distinct(), crawl_runs)
    lifecycle = per_run.groupBy("posting_url").agg(
        F.min(F.struct("started_at", "run_id")).alias("first"),
        F.max(F.struct("started_at", "run_id")).alias("last"),
        F.count("*").alias("n_runs"),
    )
    return lifecycle.select(
        "posting_url",
        F.col("first.run_id").alias("first_run_id"),
        F.col("last.run_id").alias("last_run_id"),
        F.col("first.started_at").alias("first_seen_at"),
        F.col("last.started_at").alias("last_seen_at"),
        "n_runs",
    )


# Field-level changes between consecutive runs storing a posting (runs by
# started_at, then run_id), in DuckDB SQL; tests compare it with
# record_changes_between_runs.
RECORD_CHANGES_SQL = r"""
WITH keyed AS (
  SELECT regexp_replace(url, '(?s)[?#].*', '') AS posting_url, run_id, ordinal, stored_at, record
  FROM stored_jobs
), per_run AS (
  SELECT posting_url, run_id, record FROM (
    SELECT *, row_number() OVER (PARTITION BY posting_url, run_id
                                 ORDER BY ordinal DESC NULLS LAST, stored_at DESC NULLS LAST) AS rn
    FROM keyed) WHERE rn = 1
), paired AS (
  SELECT p.posting_url, p.run_id, p.record,
         lag(p.run_id) OVER w AS from_run_id, lag(p.record) OVER w AS old
  FROM per_run p LEFT JOIN crawl_runs c USING (run_id)
  WINDOW w AS (PARTITION BY p.posting_url ORDER BY c.started_at NULLS FIRST, p.run_id)
), keyed_pairs AS (
  SELECT posting_url, from_run_id, run_id AS to_run_id, old, record,
         unnest(list_distinct(list_concat(map_keys(old), map_keys(record)))) AS key
  FROM paired WHERE from_run_id IS NOT NULL
)
SELECT posting_url, from_run_id, to_run_id, key, old[key] AS old_value, record[key] AS new_value
FROM keyed_pairs
WHERE old[key] IS DISTINCT FROM record[key]
   OR list_contains(map_keys(old), key) <> list_contains(map_keys(record), key)
"""


def record_changes_between_runs(stored: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Field-level changes of each posting between consecutive runs storing it."""
    per_run = (
        sightings(stored)
        .groupBy("posting_url", "run_id")
        .agg(F.max_by("record", F.struct("ordinal", "stored_at")).alias("record"))
    )
    # One row per (posting, run): a posting's rows are bounded by the number of runs.
    ordered = position_within(with_run_start(per_run, crawl_runs), ["posting_url"], ["started_at", "run_id"], "nth")
    prev = ordered.select(
        F.col("posting_url").alias("p_url"),
        (F.col("nth") + 1).alias("p_next"),
        F.col("run_id").alias("from_run_id"),
        F.col("record").alias("old"),
    )
    pairs = ordered.join(prev, (ordered["posting_url"] == prev["p_url"]) & (ordered["nth"] == prev["p_next"]))
    keys = F.array_union(F.map_keys("old"), F.map_keys("record"))
    return (
        pairs.select("posting_url", "from_run_id", F.col("run_id").alias("to_run_id"), "old", "record", F.explode(keys).alias("key"))
        .where(
            ~F.col("old")[F.col("key")].eqNullSafe(F.col("record")[F.col("key")])
            | (F.array_contains(F.map_keys("old"), F.col("key")) != F.array_contains(F.map_keys("record"), F.col("key")))
        )
        .select(
            "posting_url",
            "from_run_id",
            "to_run_id",
            "key",
            F.col("old")[F.col("key")].alias("old_value"),
            F.col("record")[F.col("key")].alias("new_value"),
        )
    )


def _distinct_sightings(stored: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Sightings with rerun copies counted once, with run start and a tie-breaker."""
    distinct = (
        sightings(stored)
        .withColumn("_entries", sorted_entries(F.col("record")))
        .groupBy("posting_url", "run_id", "ordinal", "url", "_entries")
        .agg(F.first("record").alias("record"))
        .withColumn("_tie", F.xxhash64(F.col("url"), F.to_json(F.col("_entries"))))
    )
    return with_run_start(distinct, crawl_runs)


def _segments(distinct: DataFrame) -> DataFrame:
    """Runs of consecutive equal records per posting.

    Returns posting_url, seg (0-based), record, _entries, valid_from.
    """
    ordered = position_within(distinct, ["posting_url"], ["started_at", "run_id", "ordinal", "_tie"], "nth")
    prev = ordered.select(
        F.col("posting_url").alias("p_url"), (F.col("nth") + 1).alias("p_next"), F.col("_entries").alias("p_entries")
    )
    flagged = ordered.join(
        prev, (ordered["posting_url"] == prev["p_url"]) & (ordered["nth"] == prev["p_next"]), "left"
    ).where(F.col("p_entries").isNull() | (F.col("p_entries") != F.col("_entries")))
    return position_within(flagged, ["posting_url"], ["nth"], "seg").select(
        "posting_url", "seg", "record", "_entries", F.col("started_at").alias("valid_from")
    )


# Version intervals per posting (sightings by started_at, run_id, ordinal;
# rerun copies once; a new version whenever the record differs from the
# previous sighting's), in DuckDB SQL; tests compare it with the history.
POSTING_HISTORY_SQL = r"""
WITH sighted AS (
  SELECT DISTINCT regexp_replace(url, '(?s)[?#].*', '') AS posting_url, run_id, ordinal, url,
         list_sort(map_entries(record)) AS entries
  FROM stored_jobs
), ordered AS (
  SELECT s.*, c.started_at,
         lag(s.entries) OVER w AS prev_entries,
         row_number() OVER w AS pos
  FROM sighted s LEFT JOIN crawl_runs c USING (run_id)
  WINDOW w AS (PARTITION BY s.posting_url ORDER BY c.started_at NULLS FIRST, s.run_id, s.ordinal)
), numbered AS (
  SELECT *, sum(CASE WHEN pos = 1 OR entries IS DISTINCT FROM prev_entries THEN 1 ELSE 0 END)
              OVER (PARTITION BY posting_url ORDER BY pos) AS version
  FROM ordered
), versions AS (
  SELECT posting_url, version, arg_min(entries, pos) AS entries, arg_min(started_at, pos) AS valid_from
  FROM numbered GROUP BY posting_url, version
)
SELECT posting_url, CAST(version AS INTEGER) AS version, map_from_entries(entries) AS record,
       timezone('UTC', valid_from) AS valid_from,
       timezone('UTC', lead(valid_from) OVER (PARTITION BY posting_url ORDER BY version)) AS valid_to,
       version = max(version) OVER (PARTITION BY posting_url) AS is_current
FROM versions
"""


def posting_history_scd2(stored: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Each posting's record history as validity intervals, computed in one pass."""
    versions = _segments(_distinct_sightings(stored, crawl_runs)).select(
        "posting_url", (F.col("seg") + 1).cast("int").alias("version"), "record", "valid_from"
    )
    following = versions.select(
        F.col("posting_url").alias("n_url"), (F.col("version") - 1).alias("n_prev"), F.col("valid_from").alias("valid_to")
    )
    return versions.join(
        following, (versions["posting_url"] == following["n_url"]) & (versions["version"] == following["n_prev"]), "left"
    ).select(
        "posting_url", "version", "record", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


HISTORY = "posting_url string, version int, record map<string,string>, valid_from timestamp, valid_to timestamp, is_current boolean"


def merge_runs_into_history(history: DataFrame, run_rows: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Apply the stored rows of one or more new runs to a history table as a merge.

    The runs must start after every run already applied. Per posting, their
    sightings collapse into segments of equal records; a first segment equal
    to the current version continues it, otherwise the current version is
    closed at the start of the first new segment's run. The segments become new
    versions, the last one current.
    """
    segs = _segments(_distinct_sightings(run_rows, crawl_runs))
    current = history.where(F.col("is_current")).select(
        "posting_url", F.col("version").alias("c_version"), sorted_entries(F.col("record")).alias("c_entries")
    )
    first = (
        segs.where(F.col("seg") == 0)
        .join(current, "posting_url", "left")
        .select(
            "posting_url",
            F.coalesce(F.col("c_version"), F.lit(0)).alias("c_version"),
            F.coalesce(F.col("c_entries") == F.col("_entries"), F.lit(False)).alias("continues"),
        )
    )
    last = segs.groupBy("posting_url").agg(F.max("seg").alias("last_seg"))
    fresh = (
        segs.join(first, "posting_url")
        .join(last, "posting_url")
        .where(~((F.col("seg") == 0) & F.col("continues")))
    )
    following = segs.select("posting_url", (F.col("seg") - 1).alias("seg"), F.col("valid_from").alias("next_from"))
    new_versions = fresh.join(following, ["posting_url", "seg"], "left").select(
        "posting_url",
        (F.col("c_version") + F.col("seg") + 1 - F.col("continues").cast("int")).cast("int").alias("version"),
        "record",
        "valid_from",
        F.col("next_from").alias("valid_to"),
        (F.col("seg") == F.col("last_seg")).alias("is_current"),
    )
    changed = fresh.groupBy("posting_url").agg(F.min("valid_from").alias("closed_at"))
    kept = history.join(changed, "posting_url", "left")
    closed = kept.select(
        "posting_url",
        "version",
        "record",
        "valid_from",
        F.when(F.col("is_current") & F.col("closed_at").isNotNull(), F.col("closed_at"))
        .otherwise(F.col("valid_to"))
        .alias("valid_to"),
        (F.col("is_current") & F.col("closed_at").isNull()).alias("is_current"),
    )
    return closed.unionByName(new_versions)


# Distinct postings per company and run in DuckDB SQL; tests compare it with
# company_posting_counts. The character class is Unicode white space as
# Python's str.strip() sees it.
COMPANY_POSTING_COUNTS_SQL = r"""
WITH entries AS (
  SELECT run_id, regexp_replace(url, '(?s)[?#].*', '') AS posting_url, unnest(map_entries(record)) AS e
  FROM stored_jobs
)
SELECT lower(regexp_replace(
         regexp_replace(nfc_normalize(e.value),
           '[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'),
         '^ | $', '', 'g')) AS company_key,
       run_id,
       count(DISTINCT posting_url) AS n_postings
FROM entries
WHERE nfc_normalize(e.key) = nfc_normalize('Tên công ty') AND e.value IS NOT NULL
GROUP BY ALL
"""


def company_posting_counts(stored: DataFrame, company_key: str = "Tên công ty") -> DataFrame:
    """Distinct postings per normalised company name and run."""
    canonical = with_canonical_record(sightings(stored).select("run_id", "posting_url", "record"))
    named = canonical.where(F.col("record")[company_key].isNotNull()).withColumn(
        "company_key", F.lower(collapse_spaces(nfc(F.col("record")[company_key])))
    )
    return named.groupBy("company_key", "run_id").agg(F.count_distinct("posting_url").alias("n_postings"))


def merge_latest_postings(postings: DataFrame, new_rows: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Upsert sightings into a postings table keyed by posting_url; newest wins.

    ``postings`` has posting_url, run_id, ordinal, record; ``new_rows`` has
    run_id, ordinal, url, record. Merging the same rows twice, or in another
    order, gives the same table.
    """
    incoming = sightings(new_rows).select("posting_url", "run_id", "ordinal", "record")
    both = with_run_start(postings.select("posting_url", "run_id", "ordinal", "record").unionByName(incoming), crawl_runs)
    merged = both.groupBy("posting_url").agg(
        F.max_by(F.struct("run_id", "ordinal", "record"), F.struct("started_at", "run_id", "ordinal")).alias("n")
    )
    return merged.select("posting_url", "n.run_id", "n.ordinal", "n.record")


def run_order(crawl_runs: DataFrame) -> DataFrame:
    """Runs numbered 1.. by start time, then run id (one row per run: a small table)."""
    return crawl_runs.select(
        "run_id", "started_at", F.row_number().over(Window.orderBy("started_at", "run_id")).alias("run_number")
    )
