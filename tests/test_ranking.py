"""Skew-safe positions and running maxima against brute force, with a hot key."""

import random

from jobsift.operators.ranking import position_within, running_max_before, running_offset


def _rows(n=2000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(40)}"
        rows.append((key, rng.randrange(50), i, rng.randrange(1, 5)))
    return rows


def test_position_within_matches_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, t int, id int, w int").repartition(7)
    got = {r["id"]: r["pos"] for r in position_within(df, ["key"], ["t", "id"], "pos").collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        expected.update({r[2]: i for i, r in enumerate(ordered)})
    assert got == expected


def test_weighted_offsets_and_global_order(spark):
    rows = _rows(500)
    df = spark.createDataFrame(rows, "key string, t int, id int, w int")
    got = {r["id"]: r["off"] for r in running_offset(df, [], ["t", "id"], "off", weight="w").collect()}
    total, expected = 0, {}
    for r in sorted(rows, key=lambda r: (r[1], r[2])):
        expected[r[2]] = total
        total += r[3]
    assert got == expected


def test_running_max_before_sees_only_strictly_earlier(spark):
    rows = _rows(800, seed=5)
    df = spark.createDataFrame(rows, "key string, t int, id int, w int")
    got = {r["id"]: r["m"] for r in running_max_before(df, ["key"], "t", "id", "m").collect()}
    for key, t, i, _ in rows:
        earlier = [r[2] for r in rows if r[0] == key and r[1] < t]
        assert got[i] == (max(earlier) if earlier else None)


def test_positions_hold_when_partitions_coalesce_unevenly(spark):
    # Wide rows and a tiny advisory size make the planner coalesce a wide and a
    # narrow shuffle of the same rows differently; positions must not depend on it.
    rows = [(k, t, i, "x" * (500 if k == "hot" else 5)) for k, t, i, _ in _rows(3000, seed=9)]
    df = spark.createDataFrame(rows, "key string, t int, id int, payload string").repartition(11)
    conf = spark.conf
    saved = {k: conf.get(k) for k in ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]}
    try:
        conf.set("spark.sql.shuffle.partitions", "40")
        conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2048")
        got = {r["id"]: r["pos"] for r in position_within(df, ["key"], ["t", "id"], "pos").select("id", "pos").collect()}
    finally:
        for k, v in saved.items():
            conf.set(k, v)
    expected = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        expected.update({r[2]: i for i, r in enumerate(ordered)})
    assert got == expected
