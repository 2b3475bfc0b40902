"""The batch build publishes what the captures hold."""

import json

import pytest
from pyspark.sql import functions as F

from jobsift.plans import build
from jobsift.plans.capture_jobs import build_postings_job
from jobsift.schemas import CAPTURES
from jobsift.session import materialize
from jobsift.sources.captures import scan_naukri_pages
from jobsift.sources.tables import read_captures, read_searches


@pytest.fixture(scope="module")
def postings(spark, data_root):
    return build_postings_job(spark, f"{data_root}/sf0.001").toPandas()


def test_every_site_is_published(postings):
    assert set(postings["site"]) == {"indeed", "linkedin", "glassdoor", "naukri"}


def test_first_naukri_page_of_plain_runs(spark, data_root, postings):
    """Runs that ask for enough rows from the start get all jobs of a page,
    read here straight from its JSON."""
    folder = f"{data_root}/sf0.001"
    plain = (spark.read.parquet(f"{folder}/searches.parquet")
             .where((F.coalesce("offset", F.lit(0)) <= 0) & (F.coalesce("results_wanted", F.lit(15)) >= 15)))
    pages = (spark.read.parquet(f"{folder}/captures.parquet")
             .where("site = 'naukri' and kind = 'search' and page_no = 1 and status = 200 and error_name is null")
             .join(plain.select("run_id"), "run_id").select("run_id", "body").collect())
    checked = 0
    for page in pages:
        try:
            jobs = json.loads(page.body)["jobDetails"]
        except (ValueError, KeyError):
            continue
        first = next((j for j in jobs if isinstance(j, dict) and j.get("jobId")), None) if isinstance(jobs, list) else None
        if first:
            ids = set(postings[postings["run_id"] == page.run_id]["id"])
            assert f"nk-{str(first['jobId']).strip()}" in ids
            checked += 1
    assert checked


def test_whole_jobs_are_joined_before_their_fields_are_derived(spark, data_root, monkeypatch):
    """Rows with descriptions of all sites are not moved again once they are postings."""
    kept = []
    monkeypatch.setattr(build, "materialize", lambda df: kept.append(df) or materialize(df))
    build.build_postings(read_captures(spark, f"{data_root}/sf0.001"), read_searches(spark, f"{data_root}/sf0.001"))
    plan = kept[-1]._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan
    assert "Join" not in plan.split("Union")[0]


def test_elements_of_a_naukri_page_are_read_one_by_one(spark):
    """The page is made up for the test."""
    body = json.dumps({"jobDetails": [{"jobId": "7", "title": "Cook"}, None, "text", 3, {"title": "Baker"}]})
    page = {"capture_id": 1, "run_id": "r", "site": "naukri", "kind": "search", "page_no": 1, "status": 200, "body": body}
    jobs = scan_naukri_pages(spark.createDataFrame([page], CAPTURES)).orderBy("pos").collect()
    assert [(j.pos, j.readable, j.job_id, j.title) for j in jobs] == [
        (0, True, "7", "Cook"), (1, False, None, None), (2, False, None, None), (3, False, None, None), (4, True, None, "Baker")]
