"""Hand-worked values: one small run through the build, exports, labels, URLs."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.functions import fields as E
from jobsift.functions.html import document_text
from jobsift.operators import failures as fail
from jobsift.plans import build
from jobsift.sinks import exports

START = dt.datetime(2026, 2, 3, 9, 0)

# Two made-up result pages.
INDEED_PAGE = {"data": {"jobSearch": {"pageInfo": {"nextCursor": None}, "results": [{"trackingKey": "t", "job": {
    "key": "k1", "title": "Night Baker", "description": {"html": "<p>Bread &amp; rolls, ask oven@bakery.example</p>"},
    "location": {"countryCode": "US", "admin1Code": "ME", "city": "Bath", "formatted": {"long": "Bath, ME"}},
    "attributes": [{"key": "a", "label": "Part-time"}, {"key": "b", "label": "Remote"}],
    "datePublished": 1770076800000, "employer": {"name": "Crust Co"}}}]}}}
NAUKRI_PAGE = {"totalJobs": 3, "jobDetails": [
    {"jobId": "71", "title": "Loom Fitter", "companyName": "Weft", "tagsAndSkills": "looms, oil,looms",
     "placeholders": [{"type": "location", "label": "Surat"}], "jobDescription": "Fit looms"},
    "not a job", {"jobId": "72", "companyName": "Weft", "jobDescription": "Sweep"}]}


def _rows(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schema)


@pytest.fixture(scope="module")
def run(spark):
    page = {"run_id": "r", "kind": "search", "page_no": 1, "status": 200, "started_at": START,
            "fetched_at": START + dt.timedelta(seconds=4)}
    captures = _rows(spark, schemas.CAPTURES, [
        page | {"capture_id": 1, "site": "indeed", "body": json.dumps(INDEED_PAGE)},
        page | {"capture_id": 2, "site": "naukri", "body": json.dumps(NAUKRI_PAGE)},
        page | {"capture_id": 2, "site": "naukri", "body": json.dumps(NAUKRI_PAGE)}])
    searches = _rows(spark, schemas.SEARCHES, [
        {"run_id": "r", "sites": ["naukri", "indeed"], "results_wanted": 10, "as_of": START}])
    checked, outcomes, failures = build.build_postings(captures, searches)
    sites = build.summarize_site_runs(outcomes, checked.where("valid"), failures, captures)
    runs = build.summarize_runs(sites, searches, captures)
    return {p.id: p for p in checked.collect()}, {s.site: s for s in sites.collect()}, runs.collect()


def test_postings_of_a_run(run):
    postings, _, _ = run
    assert set(postings) == {"in-k1", "nk-71", "nk-72"}
    baker, fitter = postings["in-k1"], postings["nk-71"]
    assert (baker.title, baker.company, baker.job_url) == (
        "Night Baker", "Crust Co", "https://www.indeed.com/viewjob?jk=k1")
    assert (baker.description, baker.emails) == ("Bread & rolls, ask oven@bakery.example", ["oven@bakery.example"])
    assert (baker.is_remote, baker.job_type, baker.location.city) == (True, ["parttime"], "Bath")
    assert baker.date_posted == dt.datetime(2026, 2, 3)
    assert (fitter.skills, fitter.location.country, fitter.work_from_home_type) == (
        ["looms", "oil"], "INDIA", "Work from office")
    assert postings["nk-72"].title == "Untitled role"


def test_an_unreadable_job_costs_one_warning(run):
    _, sites, runs = run
    assert (sites["indeed"].returned, sites["indeed"].warnings, sites["indeed"].duration_ms) == (1, [], 4000)
    assert (sites["naukri"].returned, sites["naukri"].warnings) == (2, ["UNREADABLE_JOB: job skipped"])
    assert len(runs) == 1 and not runs[0].partial
    assert runs[0].sites_succeeded == ["naukri", "indeed"]


@pytest.mark.parametrize("markup, text", [
    ("a<script>x", "ax"), ("a <b", "a"), ("x<!-- c --!>y", "xy"), ("<textarea><b>x</b></textarea>", "<b>x</b>"),
    ("1 < 2 &amp; 3", "1 < 2 & 3"), ("<!-->a", "a"), ("<p title='>'>q</p>", "q"), ("<style>p > b</style>c", "p > bc"),
    ("<title>&lt;t</title>", "<t"), ("<scripted>&amp;</scripted>", "&"), ("</>z<?php x?>", "z"), ("<i>" * 5000 + "deep", "deep")])
def test_text_of_markup(markup, text):
    assert document_text(markup) == text


def test_exports_read_back(spark, tmp_path):
    posting = {"id": "in-1", "site": "indeed", "title": 'Chef, "sous"\nnights', "is_remote": False,
               "job_type": ["fulltime", "contract"], "location": ("US", "Bath", "ME", "Bath, ME"),
               "date_posted": dt.datetime(2026, 1, 6, 7, 8, 9, 10_000), "skills": ["knives"]}
    posts = _rows(spark, schemas.POSTING, [posting, {"id": "in-2", "site": "indeed"}])
    exports.export_csv(posts, str(tmp_path / "csv"))
    exports.export_jsonl(posts, str(tmp_path / "jsonl"))
    flat = {r.id: r for r in exports.read_csv_export(spark, str(tmp_path / "csv")).collect()}
    assert (flat["in-1"].title, flat["in-1"].jobType, flat["in-1"].location, flat["in-1"].isRemote) == (
        'Chef, "sous"\nnights', "fulltime, contract", "Bath, ME", "false")
    assert flat["in-1"].datePosted == "2026-01-06T07:08:09.010Z" and flat["in-2"].title is None
    lines = {r["id"]: r for r in (json.loads(x.value) for x in spark.read.text(str(tmp_path / "jsonl")).collect())}
    assert lines["in-1"]["jobType"] == ["fulltime", "contract"] and lines["in-1"]["location"]["state"] == "ME"
    assert list(lines["in-2"]) == exports.EXPORT_FIELDS and lines["in-2"]["title"] is None


def test_links_and_labels(spark):
    one = spark.range(1)
    value = lambda column: one.select(column).first()[0]
    base = "https://jobs.example"
    links = {"/a?b": base + "/a?b", "//cdn.example/x": "https://cdn.example/x", "c": base + "/c", "http://d.example": "http://d.example", " ": None}
    assert {link: value(E.resolve_url(F.lit(link), base)) for link in links} == links
    assert value(E.strip_query(F.lit("https://e.example/f?g=1#h"))) == "https://e.example/f#h"
    kinds = {"Full-time": ["fulltime"], "Temporary": ["contract"], "Volunteer": None}
    assert {k: value(E.linkedin_job_types(F.lit(k))) for k in kinds} == kinds
    assert value(E.whole_count(F.lit("12.5"))) == 13 and value(E.whole_count(F.lit(""))) == 0
    assert value(E.split_comma_location(F.lit("Bath , ME, US, Earth")))["country"] == "US, Earth"


@pytest.mark.parametrize("job", [fail.classify_failures, fail.retry_candidates, fail.run_site_activity])
def test_bodies_are_not_shuffled(spark, data_root, job):
    plan = job(spark.read.parquet(f"{data_root}/odd/captures.parquet"))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffles = [node for node in plan.split("\n\n") if ") Exchange" in node]
    assert shuffles and not any("body#" in node for node in shuffles)
