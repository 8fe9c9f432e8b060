"""The trial record and the rejects by listing page agree with the whole crawl."""

from collections import Counter

import pytest

from jobsift.plans import crawl, exports


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trial_record_and_rejects_by_page(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    outcomes = crawl.crawl_outcomes(spark, data).collect()
    links = crawl.crawl_listing_links(spark, data).collect()

    trial = {r["run_id"]: (r["url"], r["record"]) for r in exports.trial_job_record(spark, data).collect()}
    assert trial == {r["run_id"]: (r["url"], r["record"]) for r in outcomes if r["ordinal"] == 0 and r["reason"] is None}

    page = {(r["run_id"], r["ordinal"]): r["page"] for r in links}
    shown = Counter((r["run_id"], r["page"]) for r in links)
    failed = Counter((r["run_id"], page[r["run_id"], r["ordinal"]], r["reason"]) for r in outcomes if r["reason"])
    rows = crawl.crawl_rejects_by_page(spark, data).collect()
    pages = [(r["run_id"], r["page"]) for r in crawl.links_per_page(spark, data).collect()]
    assert sorted((r["run_id"], r["page"]) for r in rows) == sorted(pages)
    reasons = ("not_captured", "fetch_error", "http_status", "no_description", "bad_item")
    for r in rows:
        counts = [failed[r["run_id"], r["page"], reason] for reason in reasons]
        assert [r[f"n_{reason}"] for reason in reasons] == counts
        assert (r["n_links"], r["n_rejected"]) == (shown[r["run_id"], r["page"]], sum(counts))
