"""Plan checks: column-only jobs keep all work in the JVM (no Python stage),
and no window runs without a partition key (which would put every row in
one task).  Global aggregates may finish in one partition: they only see
one partial row per partition."""

import contextlib
import io
import re

import pytest

from jobsift.plans import capture_jobs as cj
from jobsift.plans import posting_jobs as pj

NATIVE = {
    "dedupe_first_seen": pj.dedupe_first_seen_job,
    "slice_per_site": pj.slice_per_site_job,
    "filter_keyword": pj.filter_keyword_job,
    "filter_location": pj.filter_location_job,
    "filter_recency": pj.filter_recency_job,
    "filter_easy_apply": pj.filter_easy_apply_job,
    "filter_companies": pj.filter_companies_job,
    "annualize_pay": pj.annualize_pay_job,
    "extract_emails": pj.extract_emails_job,
    "pay_from_description": pj.pay_from_description_job,
    "new_postings_per_day": pj.new_postings_per_day_job,
    "expired_postings": pj.expired_postings_job,
    "company_posting_counts": pj.company_posting_counts_job,
    "pay_bands_by_title": pj.pay_bands_by_title_job,
    "postings_by_location": pj.postings_by_location_job,
    "remote_share_by_month": pj.remote_share_by_month_job,
    "pay_quality_report": pj.pay_quality_report_job,
    "cross_site_duplicates": pj.cross_site_duplicates_job,
    "search_postings": pj.search_postings_job,
    "scan_indeed_pages": cj.scan_indeed_pages_job,
    "scan_glassdoor_pages": cj.scan_glassdoor_pages_job,
    "scan_naukri_pages": cj.scan_naukri_pages_job,
    "classify_failures": cj.classify_failures_job,
    "retry_candidates": cj.retry_candidates_job,
    "run_site_activity": cj.run_site_activity_job,
    "prepare_searches": cj.prepare_searches_job,
    "join_country_domains": cj.join_country_domains_job,
}

PYTHON_STAGES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(NATIVE))
def test_native_jobs_stay_in_the_jvm(spark, data_root, name):
    plan = plan_text(NATIVE[name](spark, f"{data_root}/sf0.001"))
    assert not [s for s in PYTHON_STAGES if s in plan], plan
    windows = re.findall(r"\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)", plan)
    assert not [w for w in windows if re.search(r"\], \[\], \[", w)], plan
