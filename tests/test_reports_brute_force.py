"""Reports over stored and crawled records against plain Python over the same rows."""

import json
import math
import re
import statistics
import unicodedata
import zlib
from collections import Counter, defaultdict

import pytest

from jobsift.operators import tracking
from jobsift.plans import crawl, exports, learn
from jobsift.plans import store as S
from jobsift.plans import tracking as K
from jobsift.sources.tables import Tables
from tests.test_store_brute_force import canonical, current, load, posting, salary

SKILLS = "Python, Java, SQL, Spark, Kafka, Docker, Kubernetes, ReactJS, Node.js, Go, AWS, GCP, Airflow, PostgreSQL, MongoDB, Redis, Linux, C#, .NET, Flutter, Scala, dbt"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark, data_root):
    """(folder, runs by id, stored rows, link outcomes): what every expected result is worked out from."""
    folder = f"{data_root}/{request.param}"
    runs = {r["run_id"]: r for r in Tables(spark, folder).crawl_runs.collect()}
    return folder, runs, Tables(spark, folder).stored_jobs.collect(), crawl.crawl_outcomes(spark, folder).collect()


def when(runs, run_id):
    return (runs[run_id]["started_at"], run_id)


def sightings(data):
    """(posting_url, run order, ordinal, 1 for crawled, stored_at, record) of every record."""
    _, runs, stored, outcomes = data
    rows = [(posting(r["url"]), when(runs, r["run_id"]), r["ordinal"], 0, r["stored_at"], r["record"]) for r in stored]
    return rows + [(posting(r["url"]), when(runs, r["run_id"]), r["ordinal"], 1, None, r["record"]) for r in outcomes if r["reason"] is None]


def newest(data):
    found = {}
    for row in sightings(data):
        if row[0] not in found or row[1:3] > found[row[0]][1:3]:
            found[row[0]] = row
    return found


def absolute(url, run):
    return f"https://{run['site']}{url}" if re.match("/(?!/)", url) else url


def test_upsert_latest_postings(spark, data):
    got = {r["posting_url"]: (r["run_id"], r["ordinal"], r["record"]) for r in exports.upsert_latest_postings(spark, data[0]).collect()}
    assert got == {url: (row[1][1], row[2], row[5]) for url, row in newest(data).items()}


def test_missed_postings(spark, data):
    folder, runs, stored, outcomes = data
    recorded = {posting(absolute(r["url"], runs[r["run_id"]])) for r in [*stored, *(o for o in outcomes if o["reason"] is None)]}
    links = defaultdict(list)
    for r in outcomes:
        links[posting(absolute(r["url"], runs[r["run_id"]]))].append((when(runs, r["run_id"]), r["ordinal"], r["reason"], r["status"]))
    wanted = {}
    for url in set(links) - recorded:
        last = max(links[url], key=lambda x: x[:2])
        wanted[url] = (len(links[url]), len({x[0] for x in links[url]}), last[0][1], last[2], last[3])
    assert wanted and {r[0]: tuple(r)[1:] for r in K.missed_postings(spark, folder).collect()} == wanted


def test_lifecycle_and_stale_postings(spark, data):
    folder, runs, stored, outcomes = data
    seen, shown = defaultdict(set), defaultdict(set)
    for r in stored:
        seen[posting(r["url"])].add(when(runs, r["run_id"]))
        shown[posting(r["url"])].add(when(runs, r["run_id"]))
    for r in outcomes:
        if r["url"].startswith("http"):
            seen[posting(r["url"])].add(when(runs, r["run_id"]))
        for url in (r["url"], absolute(r["url"], runs[r["run_id"]])):
            shown[posting(url)].add(when(runs, r["run_id"]))
    lives = {url: (min(x)[1], max(x)[1], min(x)[0], max(x)[0], len(x)) for url, x in seen.items()}
    assert {r[0]: tuple(r)[1:] for r in S.posting_lifecycle(spark, folder).collect()} == lives
    latest = max(when(runs, r["run_id"]) for r in outcomes)
    stale = {url: max(shown[url])[::-1] for url in newest(data) if max(shown[url]) < latest}
    assert {r[0]: tuple(r)[1:] for r in K.stale_postings(spark, folder).collect()} == stale


def test_salary_changes(spark, data):
    by_run = defaultdict(dict)
    for url, run, ordinal, fresh, stored_at, record in sightings(data):
        key = (ordinal, fresh, stored_at.timestamp() if stored_at else 0)
        if run not in by_run[url] or key > by_run[url][run][0]:
            by_run[url][run] = (key, record)
    wanted = {}
    for url, found in by_run.items():
        runs = sorted(found)
        parsed = []
        for run in runs:
            record = canonical(found[run][1].items())
            parsed.append(salary(record.get("Mức lương", record.get("Salary"))))
        wanted |= {(url, a[1], b[1]): (*x, *y) for a, b, x, y in zip(runs, runs[1:], parsed, parsed[1:]) if x != y}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in K.posting_salary_changes(spark, data[0]).collect()} == wanted


def test_salary_changes_on_built_rows(spark):
    # Made-up postings: another spelling, a change, a change to negotiable, and a later copy of a row.
    runs = spark.sql("SELECT id AS run_id, timestamp_seconds(1000 * id) AS started_at FROM range(1, 5)")
    columns = "run_id long, ordinal long, url string, record map<string,string>, stored_at timestamp"
    rows = [(1, 1, "a", "12 - 18 triệu"), (2, 1, "a?x", "12  -  18  Triệu"), (3, 1, "a", "Trên 20 triệu"), (3, 2, "a#y", "12 - 18 triệu"), (4, 1, "a", "Thỏa thuận"), (1, 3, "b", None), (4, 3, "b", "Tới 900 USD")]
    stored = spark.createDataFrame([(run, n, url, {"Salary": s} if s else {}, None) for run, n, url, s in rows[:5]], columns)
    crawled = spark.createDataFrame([(run, n, url, {"Mức lương": s} if s else {}, None) for run, n, url, s in rows[5:]], columns).drop("stored_at")
    got = sorted(tuple(r) for r in tracking.salary_changes(stored, crawled, runs).collect())
    assert got == [("a", 3, 4, "VND", 12e6, 18e6, False, None, None, None, True), ("b", 1, 4, None, None, None, False, "USD", None, 900.0, False)]


def test_postings_table(spark, data):
    table = {r["posting_url"]: r.asDict() for r in K.postings_table(spark, data[0]).collect()}
    rows = newest(data)
    assert set(table) == set(rows)
    for url, row in rows.items():
        record, flat = canonical(row[5].items()), table[url]
        for column, headings in tracking.TEXT_COLUMNS.items():
            found = next((h for h in headings if h in record), None)
            assert flat[column] == (record.pop(found) if found else None)
        assert flat["other"] == record
        assert (flat["currency"], flat["min_amount"], flat["max_amount"], flat["negotiable"]) == salary(flat["salary_text"])


def test_run_summary(spark, data):
    folder, runs, _, outcomes = data
    pages = Counter(r["run_id"] for r in crawl.links_per_page(spark, folder).collect())
    names = ["not_captured", "fetch_error", "http_status", "no_description", "bad_item"]
    for r in crawl.crawl_run_summary(spark, folder).collect():
        own = [o for o in outcomes if o["run_id"] == r["run_id"]]
        run, reasons = runs[r["run_id"]], Counter(o["reason"] for o in own)
        counts = (max(0, run["end_page"] - run["first_page"]), pages[r["run_id"]], len(own), len({o["url"] for o in own}), reasons[None])
        assert tuple(r)[1:] == (*counts, *(reasons[n] for n in names))


def midpoints(postings):
    """(city, VND midpoint or None) by posting."""
    out = {}
    for url, record in postings.items():
        currency, low, high, _ = salary(record.get("Mức lương", record.get("Salary")))
        city = record.get("Địa điểm", record.get("Location"))
        city = "unknown" if city is None else unicodedata.normalize("NFC", city).strip()
        out[url] = (city, (low + high) / 2 if currency == "VND" and low is not None and high is not None else None)
    return out


def test_salaries_and_their_prediction(spark, data):
    points = midpoints(current(load(data[0])[1]))
    cities = defaultdict(list)
    for city, middle in points.values():
        cities[city].append(middle)
    for r in S.salary_by_city(spark, data[0]).collect():
        known = [m for m in cities[r["city"]] if m is not None]
        assert (r["n_postings"], r["n_vnd_range"]) == (len(cities[r["city"]]), len(known))
        assert r["avg_mid_vnd"] == (pytest.approx(statistics.mean(known)) if known else None)
    quantiles = S.salary_quantiles_approx(spark, data[0]).collect()
    assert {r["city"] for r in quantiles} == {c for c, m in cities.items() if any(x is not None for x in m)}
    for r in quantiles:
        known = sorted(m for m in cities[r["city"]] if m is not None)
        for q, value in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            rank, off = math.ceil(q * len(known)), math.ceil(0.01 * len(known))
            assert value in known[max(0, rank - 1 - off) : rank + off]

    predicted = {r["posting_url"]: r for r in learn.salary_prediction(spark, data[0]).collect()}
    assert set(predicted) == set(points) and all(r["predicted_mid_vnd"] > 0 for r in predicted.values())
    kept = {url for url, (_, m) in points.items() if m is not None and zlib.crc32(url.encode()) % 5 == 0}
    assert {url for url, r in predicted.items() if r["holdout"]} == kept
    learned = defaultdict(list)
    for url, (city, m) in points.items():
        if m is not None and url not in kept:
            learned[city].append(m)
    overall = statistics.median(m for found in learned.values() for m in found)
    plain = [abs(points[u][1] - (statistics.median(learned[points[u][0]]) if learned[points[u][0]] else overall)) for u in kept]
    assert statistics.mean(abs(points[u][1] - predicted[u]["predicted_mid_vnd"]) for u in kept) <= 0.9 * statistics.mean(plain)


def test_skills_and_words(spark, data):
    postings = current(load(data[0])[1])
    skills, words = Counter(), Counter()
    for record in postings.values():
        text = "\n".join(record[k] for k in ("Mô tả công việc", "Yêu cầu ứng viên", "Job Description", "Requirements") if record.get(k) is not None)
        skills.update(s for s in SKILLS.split(", ") if re.search(r"(?<![^\W_])" + re.escape(s) + r"(?![^\W_])", text, re.I))
        description = record.get("Mô tả công việc", record.get("Job Description"))
        words.update(unicodedata.normalize("NFC", description or "").lower().split())
    assert {r["skill"]: r["n_postings"] for r in S.skill_counts(spark, data[0]).collect()} == skills
    top = {r["word"]: r["count_est"] for r in S.top_description_words(spark, data[0]).collect()}
    assert sorted(top.values()) == sorted(n for _, n in words.most_common(20)) and all(words[w] == n for w, n in top.items())


def test_end_to_end_restore(spark, data):
    # One folder holds all runs' files, so the last run that has a file of that name wins.
    runs = sorted(data[1], key=lambda r: when(data[1], r))
    written = {}
    for r in sorted(exports.crawl_to_shard_files(spark, data[0]).collect(), key=lambda r: runs.index(r["run_id"])):
        if r["filename"] != "jobs.json":
            written[r["filename"]] = (r["run_id"], json.loads(r["content"]))
    assert {r["filename"]: (r["run_id"], json.loads(r["content"])) for r in exports.end_to_end_restore(spark, data[0]).collect()} == written
