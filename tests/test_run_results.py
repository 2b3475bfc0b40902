"""A complete, a partial and a strict failed run, built from made-up pages."""

import datetime as dt
import json

import pytest

from jobsift import schemas
from jobsift.plans import build
from jobsift.plans.run_results import RunFailed, run_result, run_results

START = dt.datetime(2026, 2, 3, 9, 0)
DAY = 86_400_000


def _indeed(*jobs):
    return json.dumps({"data": {"jobSearch": {"pageInfo": {"nextCursor": None}, "results": [
        {"job": {"key": key, "title": title, "datePublished": 1770076800000 + days * DAY if days is not None else None}}
        for key, title, days in jobs]}}})


NAUKRI = json.dumps({"totalJobs": 1, "jobDetails": [{"jobId": "71", "title": "Loom Fitter", "createdDate": 1770076800000}]})


def _rows(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schema)


@pytest.fixture(scope="module")
def tables(spark):
    page = {"kind": "search", "page_no": 1, "status": 200, "started_at": START, "fetched_at": START + dt.timedelta(seconds=4)}
    blocked = {"site": "indeed", "status": 403, "error_name": "HttpStatusError", "error_message": "no entry"}
    unread = {"site": "indeed", "body": "{cut off"}
    pages = [("whole", {"site": "indeed", "body": _indeed(("a", "Zebra keeper", 0), ("b", "Écuyer", 0), ("c", "eagle watcher", 0),
                                                          ("d", "Undated", None), ("e", "Newest", 1))}),
             ("whole", {"site": "naukri", "body": NAUKRI}),
             ("part", blocked), ("part", {"site": "naukri", "body": NAUKRI}),
             ("strict", unread), ("strict", {"site": "naukri", "body": NAUKRI})]
    captures = _rows(spark, schemas.CAPTURES, [page | more | {"run_id": run, "capture_id": n} for n, (run, more) in enumerate(pages)])
    search = {"sites": ["naukri", "indeed"], "search_term": "work", "results_wanted": 10, "as_of": START}
    searches = _rows(spark, schemas.SEARCHES, [
        search | {"run_id": "whole"}, search | {"run_id": "part"}, search | {"run_id": "strict", "strict": True},
        search | {"run_id": "never", "search_term": None, "sites": ["linkedin"]}, search | {"run_id": "nowhere", "sites": []}])
    return captures, searches


def test_results_of_all_runs(spark, tables):
    captures, searches = tables
    checked, outcomes, _ = build.build_postings(captures, searches)
    got = {r.run_id: r for r in run_results(captures, searches, checked.where("valid"), outcomes).collect()}
    assert {run: r.outcome for run, r in got.items() if run != "nowhere"} == {
        "whole": "complete", "part": "partial", "strict": "failed", "never": "partial"}
    url = "https://www.indeed.com/viewjob?jk="
    assert [(p.site, p.job_key.removeprefix(url)) for p in got["whole"].postings] == [
        ("indeed", "e"), ("indeed", "c"), ("indeed", "b"), ("indeed", "a"), ("indeed", "d"), ("naukri", "71")]
    assert got["whole"].errors == [] and got["whole"].sites_succeeded == ["naukri", "indeed"]
    assert [tuple(e) for e in got["part"].errors] == [("indeed", "BLOCKED", True, 403)]
    assert [tuple(e) for e in got["strict"].errors] == [("indeed", "PARSER_ERROR", False, 200)]
    assert [tuple(e) for e in got["never"].errors] == [("linkedin", "INVALID_INPUT", False, None)]
    for run in ("part", "strict"):
        assert (got[run].sites_requested, got[run].sites_failed) == (["naukri", "indeed"], ["indeed"])
        assert [tuple(p) for p in got[run].postings] == [("naukri", "71")]
    assert got["never"].postings == []


def test_a_strict_run_fails_with_its_partial_result(tables):
    captures, searches = tables
    whole = run_result(captures, searches, "whole")
    assert whole.result.outcome == "complete" and whole.postings.count() == 6 and not whole.summary.partial
    with pytest.raises(RunFailed, match="indeed: PARSER_ERROR") as failure:
        run_result(captures, searches, "strict")
    partial = failure.value.partial
    assert [p.id for p in partial.postings.collect()] == ["nk-71"] and partial.summary.sites_failed == ["indeed"]
    with pytest.raises(LookupError):
        run_result(captures, searches, "unknown")
