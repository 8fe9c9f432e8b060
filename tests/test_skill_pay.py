"""Pay by skill against the same model solved with one column for every city."""

import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsift.operators.postings import SKILLS
from jobsift.operators.skill_pay import skill_pay
from jobsift.plans import tracking

COLUMNS = "city string, currency string, min_amount double, max_amount double, min_years int, description string, requirements string"


def exact(rows):
    rows = [r for r in rows if r["currency"] == "VND" and r["min_amount"] is not None and r["max_amount"] is not None]
    place = lambda r: None if r["city"] is None else unicodedata.normalize("NFC", r["city"]).strip()
    cities = sorted({place(r) for r in rows}, key=str)
    inputs = []
    for r in rows:
        text = "\n".join(r[c] for c in ("description", "requirements") if r[c] is not None)
        asked = [bool(re.search(r"(?<![^\W_])" + re.escape(s) + r"(?![^\W_])", text, re.I)) for s in SKILLS]
        inputs.append([1, *asked, *[place(r) == c for c in cities], r["min_years"] or 0, r["min_years"] is None])
    x = np.array(inputs, dtype=float)
    pay = np.array([(r["min_amount"] + r["max_amount"]) / 2 for r in rows])
    penalty = np.eye(x.shape[1])
    penalty[0, 0] = 0
    found = np.linalg.solve(x.T @ x + penalty, x.T @ pay)
    return {s: (int(x[:, i].sum()), found[i]) for i, s in enumerate(SKILLS, 1) if x[:, i].any()}


def agree(got, wanted):
    assert {r["skill"]: r["n_postings"] for r in got} == {s: n for s, (n, _) in wanted.items()}
    for r in got:
        assert r["extra_pay_vnd"] == pytest.approx(wanted[r["skill"]][1], rel=1e-6, abs=1e-3)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_current_postings(spark, data_root, table):
    flat = tracking.postings_table(spark, f"{data_root}/{table}")
    agree(skill_pay(flat).collect(), exact(flat.collect()))


def test_odd_rows_and_doubled_pay(spark):
    # Made-up postings: no city, one city in two normal forms, no text, no years, other currencies.
    rows = [
        ("Huế", "VND", 1e7, 2e7, 1, "Python và SQL", None),
        (unicodedata.normalize("NFD", " Huế"), "VND", 2e7, 3e7, 3, None, "python, C#"),
        (None, "VND", 1e7, 1e7, None, None, None),
        (None, "VND", 3e7, 5e7, 0, "C#", "Pythonic"),
        ("", "VND", 4e7, 5e7, 2, "SQL", "SQL"),
        ("Huế", "USD", 1e3, 2e3, 2, "Scala", None),
        ("Huế", "VND", None, 2e7, 2, "Scala", None),
    ]
    flat = spark.createDataFrame(rows, COLUMNS)
    got = skill_pay(flat).collect()
    agree(got, exact(flat.collect()))
    assert {r["skill"] for r in got} == {"Python", "SQL", "C#"}
    twice = skill_pay(flat.withColumn("min_amount", F.col("min_amount") * 2).withColumn("max_amount", F.col("max_amount") * 2))
    assert {r["skill"]: r["extra_pay_vnd"] for r in twice.collect()} == {r["skill"]: pytest.approx(2 * r["extra_pay_vnd"]) for r in got}
    assert skill_pay(flat.limit(0)).count() == 0
