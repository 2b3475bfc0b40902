"""Losses against the reports they are drawn from, on the odd tables."""

from collections import Counter

from jobsift.plans import capture_jobs as cj


def test_every_loss_has_its_cause(spark, data_root):
    folder = f"{data_root}/odd"
    rows = lambda job: job(spark, folder).collect()
    got = rows(cj.lost_data_job)
    assert len(got) == len(set(map(tuple, got)))
    captured = {r.run_id for r in spark.read.parquet(f"{folder}/captures.parquet").select("run_id").distinct().collect()}
    searches = {(r.run_id, r.site): r for r in rows(cj.prepare_searches_job)
                if r.run_id in captured and r.severity != "error" and r.site != "indeed"}
    places = {r.run_id for r in rows(cj.join_search_locations_job) if r.warning}
    pages = rows(cj.cut_page_sequences_job)
    kept = {(r.run_id, r.site, r.page_no) for r in pages if r.kept}
    want = set()
    for run_id, site in searches:
        if site == "glassdoor" and (searches[run_id, site].offset >= 900 or run_id in places):
            want.add((run_id, site, "offset_too_large" if searches[run_id, site].offset >= 900 else "location_failed", None, None, None))
            continue
        want |= {(run_id, site, "page_failed", r.page_no, None, None) for r in pages
                 if (r.run_id, r.site) == (run_id, site) and r.stop_reason == "failed"}
    failed = {(r.run_id, r.site, r.job_key) for r in rows(cj.missing_detail_fetches_job) if r.reason == "failed"}
    shown = [(r.run_id, "linkedin", r.card_id, r.page_no) for r in rows(cj.scan_linkedin_cards_job)]
    shown += [(r.run_id, "glassdoor", r.listing_id, r.page_no) for r in rows(cj.scan_glassdoor_pages_job)]
    halted = {w[:2] for w in want if w[2] in ("offset_too_large", "location_failed")}
    open_sites = set(searches) - halted
    want |= {(run_id, site, "detail_failed", None, None, key) for run_id, site, key, page_no in shown
             if (run_id, site, key) in failed and (run_id, site, page_no) in kept and (run_id, site) in open_sites}
    want |= {(r.run_id, "naukri", "unreadable_job", r.page_no, r.pos, None) for r in rows(cj.scan_naukri_pages_job)
             if not r.readable and (r.run_id, "naukri", r.page_no) in kept and (r.run_id, "naukri") in open_sites}
    assert set(map(tuple, got)) == want
    assert len(Counter(r.cause for r in got)) >= 3
