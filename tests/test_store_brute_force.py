"""Jobs-store queries against plain pandas over the same stored tables."""

import os
import re
import unicodedata

import pandas as pd
import pytest

from jobsift.plans import store as S


def canon(key):
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", key).strip())


def canonical(record):
    """Keys in NFC without white space; an already canonical key wins, else the greatest value."""
    groups = {}
    for k, v in record:
        groups.setdefault(canon(k), []).append((k, v))
    out = {}
    for c, entries in groups.items():
        exact = [v for k, v in entries if k == c]
        out[c] = exact[0] if exact else max(v for _, v in entries)
    return out


def posting(url):
    return re.sub(r"[?#].*", "", url, flags=re.S)


def load(folder):
    runs = pd.read_parquet(os.path.join(folder, "crawl_runs.parquet"))
    jobs = pd.read_parquet(os.path.join(folder, "stored_jobs.parquet"))
    jobs["posting_url"] = jobs.url.map(posting)
    jobs = jobs.merge(runs[["run_id", "started_at"]], on="run_id", how="left")
    jobs["record"] = jobs.record.map(lambda r: list(r) if r is not None else [])
    return runs, jobs


def current(jobs):
    ordered = jobs.sort_values(["started_at", "run_id", "ordinal"])
    newest = ordered.groupby("posting_url").tail(1)
    return {r.posting_url: canonical(r.record) for r in newest.itertuples()}


def salary(text):
    if text is None:
        return (None, None, None, False)
    t = " ".join(text.split()).lower()
    num = r"(\d+(?:[.,]\d+)*)"

    def amount(s):
        return float(re.sub(r"[.,]", "", s))

    for cur, unit, scale in (("VND", "triệu", 1e6), ("USD", "usd", 1.0)):
        if m := re.fullmatch(rf"{num} ?- ?{num} {unit}", t):
            return (cur, amount(m[1]) * scale, amount(m[2]) * scale, False)
        if m := re.fullmatch(rf"trên {num} {unit}", t):
            return (cur, amount(m[1]) * scale, None, False)
        if m := re.fullmatch(rf"tới {num} {unit}", t):
            return (cur, None, amount(m[1]) * scale, False)
    return (None, None, None, t in ("thỏa thuận", "negotiable"))


def _plain(ts):
    return None if ts is None else (ts.tz_localize(None) if ts.tzinfo else ts)


def _naive(rows):
    return sorted((u, v, k, _plain(s), _plain(e), c) for u, v, k, s, e, c in rows)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_salary_normalize(spark, folder):
    _, jobs = load(folder)
    expected = {}
    for url, rec in current(jobs).items():
        text = rec.get("Mức lương", rec.get("Salary"))
        expected[url] = (text, *salary(text))
    got = {r["posting_url"]: tuple(r)[1:] for r in S.salary_normalize(spark, folder).collect()}
    assert got == expected


def test_experience_years(spark, folder):
    _, jobs = load(folder)
    expected = {}
    for url, rec in current(jobs).items():
        text = rec.get("Kinh nghiệm", rec.get("Experience"))
        t = None if text is None else " ".join(text.split()).lower()
        if t == "không yêu cầu kinh nghiệm":
            years = (0, 0)
        elif t == "dưới 1 năm":
            years = (0, 1)
        elif t and (m := re.fullmatch(r"(\d+) năm", t)):
            years = (int(m[1]), int(m[1]))
        elif t and (m := re.fullmatch(r"trên (\d+) năm", t)):
            years = (int(m[1]), None)
        else:
            years = (None, None)
        expected[url] = (text, *years)
    got = {r["posting_url"]: tuple(r)[1:] for r in S.experience_years(spark, folder).collect()}
    assert got == expected


def test_posting_history_and_changes(spark, folder):
    _, jobs = load(folder)
    jobs["key"] = jobs.record.map(lambda r: tuple(sorted(r)))
    distinct = jobs.drop_duplicates(["posting_url", "run_id", "ordinal", "url", "key"]).sort_values(
        ["posting_url", "started_at", "run_id", "ordinal", "url"]
    )
    expected = []
    for url, group in distinct.groupby("posting_url", sort=False):
        versions = []
        for r in group.itertuples():
            if not versions or versions[-1][1] != r.key:
                versions.append((r.started_at, r.key))
        for i, (start, key) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            expected.append((url, i + 1, key, start, end, end is None))
    got = []
    for r in S.posting_history_scd2(spark, folder).collect():
        got.append((r["posting_url"], r["version"], tuple(sorted(r["record"].items())),
                    pd.Timestamp(r["valid_from"]), None if r["valid_to"] is None else pd.Timestamp(r["valid_to"]),
                    r["is_current"]))
    assert _naive(got) == _naive(expected)

    per_run = jobs.sort_values(["ordinal", "stored_at"]).groupby(["posting_url", "run_id"]).tail(1)
    per_run = per_run.sort_values(["posting_url", "started_at", "run_id"])
    changes = set()
    for url, group in per_run.groupby("posting_url"):
        rows = list(group.itertuples())
        for a, b in zip(rows, rows[1:]):
            old, new = dict(a.record), dict(b.record)
            for k in set(old) | set(new):
                if old.get(k) != new.get(k):
                    changes.add((url, a.run_id, b.run_id, k, old.get(k), new.get(k)))
    got_changes = {tuple(r) for r in S.record_changes_between_runs(spark, folder).collect()}
    assert got_changes == changes


def test_coverage_and_company_counts(spark, folder):
    _, jobs = load(folder)
    jobs["key"] = jobs.record.map(lambda r: tuple(sorted(r)))
    distinct = jobs.drop_duplicates(["run_id", "ordinal", "url", "key"])
    counts = {}
    for r in distinct.itertuples():
        for k in canonical(r.record):
            counts[k] = counts.get(k, 0) + 1
    got = {r["key"]: (r["n_records"], round(r["share"], 12)) for r in S.field_coverage(spark, folder).collect()}
    assert got == {k: (n, round(n / len(distinct), 12)) for k, n in counts.items()}

    companies = {}
    for r in jobs.itertuples():
        name = canonical(r.record).get("Tên công ty")
        if name is not None:
            key = " ".join(unicodedata.normalize("NFC", name).split()).lower()
            companies.setdefault((key, r.run_id), set()).add(r.posting_url)
    got = {(r["company_key"], r["run_id"]): r["n_postings"] for r in S.company_posting_counts(spark, folder).collect()}
    assert got == {k: len(v) for k, v in companies.items()}


def test_history_by_merges_equals_one_pass(spark, folder):
    from pyspark.sql import functions as F

    from jobsift.operators.store import posting_history_scd2
    from jobsift.sources.tables import Tables

    t = Tables(spark, folder)
    batch = posting_history_scd2(t.stored_jobs, t.crawl_runs)
    merged = S.posting_history_scd2(spark, folder)

    def rows(df):
        return df.select("posting_url", "version", F.to_json(F.array_sort(F.map_entries("record"))).alias("r"),
                         "valid_from", "valid_to", "is_current")

    assert rows(merged).exceptAll(rows(batch)).count() == 0
    assert rows(batch).exceptAll(rows(merged)).count() == 0
