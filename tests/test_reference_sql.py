"""Queries against their DuckDB reference SQL over the same tables (sf0.01 and the odd copy)."""

import math
import os

import duckdb
import pytest
from jobsift.operators import store as store_ops
from jobsift.plans import crawl as C
from jobsift.plans import store as S

TABLES = ["crawl_runs", "listing_fetches", "detail_fetches", "stored_jobs", "export_files", "queue_messages"]


def _norm(value):
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, float):
        return round(value, 6) if not math.isnan(value) else "nan"
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return folder, con


def test_record_changes_on_built_runs(spark, tmp_path):
    """The given tables store no changed postings, so build runs that do."""
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    utc = dt.timezone.utc
    t = [dt.datetime(2024, 1, d, tzinfo=utc) for d in range(1, 6)]
    runs = pa.table(
        {
            "run_id": pa.array([10, 20, 30, 40], pa.int64()),
            "site": ["s"] * 4,
            "url_template": ["u"] * 4,
            "first_page": pa.array([1] * 4, pa.int64()),
            "end_page": pa.array([2] * 4, pa.int64()),
            # run 40 started before run 30; run 20 has no start and sorts first
            "started_at": pa.array([t[0], None, t[3], t[2]], pa.timestamp("us", tz="UTC")),
            "note": [None] * 4,
        }
    )
    rec = pa.map_(pa.string(), pa.string())
    rows = [
        # (run_id, ordinal, url, record, stored_at)
        (10, 1, "https://x/a?ref=1", [("Title", "A"), ("Pay", "1")], t[0]),
        (10, 2, "https://x/a#top", [("Title", "A2"), ("Pay", "1")], t[0]),
        (20, 1, "https://x/a", [("Title", "A0")], t[1]),
        (30, 1, "https://x/a", [("Title", "A2"), ("City", "B")], t[3]),
        (40, 1, "https://x/a", [("Title", "A2"), ("Pay", None)], t[2]),
        (40, 0, "https://x/a", [("Title", "earlier link")], t[1]),
        (10, 5, "https://x/b", [("Title", "B")], t[0]),
        (30, 5, "https://x/b", [("Title", "B")], t[3]),
        (30, 6, "https://x/c?\nq#f", [("Título", "C")], t[3]),
        (40, 6, "https://x/c", [("Título", "C")], t[2]),
    ]
    jobs = pa.table(
        {
            "run_id": pa.array([r[0] for r in rows], pa.int64()),
            "shard": pa.array([0] * len(rows), pa.int64()),
            "ordinal": pa.array([r[1] for r in rows], pa.int64()),
            "url": [r[2] for r in rows],
            "record": pa.array([r[3] for r in rows], rec),
            "stored_at": pa.array([r[4] for r in rows], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(runs, tmp_path / "crawl_runs.parquet")
    pq.write_table(jobs, tmp_path / "stored_jobs.parquet")

    got = [tuple(r) for r in S.record_changes_between_runs(spark, str(tmp_path)).collect()]
    duck = duckdb.connect()
    for name in ["crawl_runs", "stored_jobs"]:
        duck.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path / (name + '.parquet')}')")
    expected = duck.execute(store_ops.RECORD_CHANGES_SQL).fetchall()
    # Order of a: run 20 (no start), 10, 40, 30.
    assert _rows(got) == _rows(expected) == _rows(
        [
            ("https://x/a", 20, 10, "Title", "A0", "A2"),
            ("https://x/a", 40, 30, "Pay", None, None),  # the key is gone, though its value was null
            ("https://x/a", 20, 10, "Pay", None, "1"),
            ("https://x/a", 10, 40, "Pay", "1", None),
            ("https://x/a", 40, 30, "City", None, "B"),
        ]
    )
    history = [tuple(r) for r in S.posting_history_scd2(spark, str(tmp_path)).collect()]
    assert _rows(history) == _rows(duck.execute(store_ops.POSTING_HISTORY_SQL).fetchall())
    versions_of_a = sorted((r[1], r[5]) for r in history if r[0] == "https://x/a")
    # a: A0 (run 20), A, A2 (run 10), earlier link, A2 with Pay null (run 40), A2 with City (run 30)
    assert versions_of_a == [(1, False), (2, False), (3, False), (4, False), (5, False), (6, True)]


def test_canonical_keys_on_built_collisions(spark, tmp_path):
    """Headings that collide once in NFC without white space; the given tables have none."""
    import datetime as dt
    import unicodedata

    import pyarrow as pa
    import pyarrow.parquet as pq

    nfd = unicodedata.normalize("NFD", "Mô tả")
    nfc_key = unicodedata.normalize("NFC", "Mô tả")
    records = [
        [(" Title", "b"), ("Title　", "a")],  # no canonical spelling: greater value wins
        [("Title ", "z"), ("Title", "a")],  # the canonical spelling wins
        [(nfd, "x"), (nfc_key + "\t", "y")],
        [(nfd, None), (" " + nfd, "v")],
        [],
        None,
    ]
    n = len(records)
    jobs = pa.table(
        {
            "run_id": pa.array([1] * n, pa.int64()),
            "shard": pa.array([0] * n, pa.int64()),
            "ordinal": pa.array(range(n), pa.int64()),
            "url": [f"https://x/{i}" for i in range(n)],
            "record": pa.array(records, pa.map_(pa.string(), pa.string())),
            "stored_at": pa.array([dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)] * n, pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(jobs, tmp_path / "stored_jobs.parquet")
    got = [tuple(r) for r in S.canonical_heading_keys(spark, str(tmp_path)).collect()]
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW stored_jobs AS SELECT * FROM read_parquet('{tmp_path / 'stored_jobs.parquet'}')")
    expected = duck.execute(store_ops.CANONICAL_HEADING_KEYS_SQL).fetchall()
    assert _rows(got) == _rows(expected)
    by_ordinal = {r[1]: r[4] for r in got}
    assert by_ordinal[0] == {"Title": "b"}
    assert by_ordinal[1] == {"Title": "a"}
    assert by_ordinal[2] == {nfc_key: "y"}
    assert by_ordinal[3] == {nfc_key: "v"}
    assert by_ordinal[4] == {}
    assert by_ordinal[5] is None
