"""Jobs over the capture log and saved searches (``captures``, ``searches``).

Each function takes a session and the folder holding the input tables and
returns the job's result as a DataFrame; jobs that keep a table (failures,
postings, rejects) write it under the session's store folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import fields as E
from jobsift.functions.pay import (pay_from_card_labels, pay_from_inr_labels, pay_from_percentiles,
                                   pay_from_ranges)
from jobsift.operators import conform as C
from jobsift.operators import failures as fail
from jobsift.operators import searches as srch
from jobsift.operators.details import join_glassdoor_details, join_linkedin_details, missing_details
from jobsift.operators.pages import cut_page_sequences
from jobsift.plans import build
from jobsift.plans.lost_data import lost_data
from jobsift.plans.run_results import run_results
from jobsift.schemas import POSTING_FIELDS
from jobsift.session import table_path
from jobsift.sinks.tables import overwrite
from jobsift.sources import captures as scans
from jobsift.sources.tables import read_captures, read_searches

ROW = ["capture_id", "pos"]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_captures(spark, data_dir), read_searches(spark, data_dir)


def scan_indeed_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = scans.scan_indeed_pages(read_captures(spark, data_dir))
    return jobs.select("capture_id", "run_id", "page_no", "pos", F.col("job.key").alias("job_key"),
                       F.col("job.title").alias("title"), F.col("job.datePublished").alias("date_published"),
                       "next_cursor")


def scan_glassdoor_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_glassdoor_pages(read_captures(spark, data_dir)).select(
        "capture_id", "run_id", "page_no", "pos", "listing_id", "title", "total_jobs", "next_cursor")


def scan_glassdoor_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_glassdoor_details(read_captures(spark, data_dir))


def scan_naukri_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_naukri_pages(read_captures(spark, data_dir)).select(
        "capture_id", "run_id", "page_no", "pos", "readable", "job_id", "title", "total_jobs")


def scan_linkedin_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_linkedin_cards(read_captures(spark, data_dir)).drop("site", "company_link")


def scan_linkedin_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_linkedin_details(read_captures(spark, data_dir))


def scan_page_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_page_status(read_captures(spark, data_dir))


def cut_page_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_page_sequences(scans.scan_page_status(read_captures(spark, data_dir)))


def classify_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify failed captures and write them as the failures table."""
    failures = fail.classify_failures(read_captures(spark, data_dir)).select(
        "capture_id", "run_id", "site", "kind", "page_no", "code", "retriable", "severity",
        "status_code", "message")
    return overwrite(failures, table_path(spark, data_dir, "failures"), ["site"])


def retry_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail.retry_candidates(read_captures(spark, data_dir))


def run_site_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail.run_site_activity(read_captures(spark, data_dir))


def prepare_searches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return srch.prepare_searches(read_searches(spark, data_dir)).drop("site_pos")


def join_country_domains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return srch.join_country_domains(read_searches(spark, data_dir))


def join_search_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    captures, searches = _inputs(spark, data_dir)
    return srch.join_search_locations(searches, scans.scan_glassdoor_locations(captures))


def join_linkedin_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    captures, searches = _inputs(spark, data_dir)
    joined = join_linkedin_details(scans.scan_linkedin_cards(captures), scans.scan_linkedin_details(captures),
                                   captures, searches)
    return joined.select("capture_id", "run_id", "pos", "card_id", "title", "description_html", "seniority",
                         "industry", "job_function", "employment_type", "logo", "apply_code", "warning")


def join_glassdoor_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    captures = read_captures(spark, data_dir)
    joined = join_glassdoor_details(scans.scan_glassdoor_pages(captures), scans.scan_glassdoor_details(captures))
    return joined.select("capture_id", "run_id", "pos", "listing_id", "full_description", "detail_used", "warning")


def pay_from_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = scans.scan_indeed_pages(read_captures(spark, data_dir))
    return jobs.select(*ROW, F.col("job.key").alias("job_key"),
                       pay_from_ranges(F.col("job.compensation")).alias("compensation"))


def pay_from_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = scans.scan_glassdoor_pages(read_captures(spark, data_dir))
    return listings.select(*ROW, "listing_id",
                           pay_from_percentiles(F.col("listing.jobview.header")).alias("compensation"))


def pay_from_card_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cards = scans.scan_linkedin_cards(read_captures(spark, data_dir))
    return cards.select(*ROW, "card_id", pay_from_card_labels(F.col("pay_text")).alias("compensation"))


def pay_from_inr_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = scans.scan_naukri_pages(read_captures(spark, data_dir)).where("readable")
    label = E.first_placeholder(F.col("job.placeholders"), "salary")
    return jobs.select(*ROW, "job_id", pay_from_inr_labels(label).alias("compensation"))


def extract_skills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = scans.scan_naukri_pages(read_captures(spark, data_dir)).where("readable")
    return jobs.select(*ROW, "job_id", E.split_skills(F.col("job.tagsAndSkills")).alias("skills"))


def classify_work_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = scans.scan_naukri_pages(read_captures(spark, data_dir)).where("readable")
    label = E.first_placeholder(F.col("job.placeholders"), "location")
    return jobs.select(*ROW, "job_id", E.naukri_work_mode(label, F.col("job.title"),
                                                        F.col("job.jobDescription")).alias("work_from_home_type"))


def _conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    captures, searches = _inputs(spark, data_dir)
    return C.conformed_rows(captures, searches)


def split_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conformed(spark, data_dir).select(*ROW, "site", "location")


def classify_job_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conformed(spark, data_dir).select(*ROW, "site", "job_type")


def classify_remote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conformed(spark, data_dir).select(*ROW, "site", "is_remote")


def resolve_posted_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conformed(spark, data_dir).select(*ROW, "site", "date_posted")


def resolve_apply_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conformed(spark, data_dir).select(*ROW, "site", "job_url_direct", "external_apply_url")


def canonicalize_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conformed(spark, data_dir).select(*ROW, "site", "job_url", "company_url", "company_logo")


def clean_company_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    site = F.col("site")
    return _conformed(spark, data_dir).select(
        *ROW, "site",
        F.when(site.isin("indeed", "naukri"), F.col("company_industry")).alias("company_industry"),
        F.when(site.isin("glassdoor", "naukri"), F.col("company_rating")).alias("company_rating"),
        "company_reviews_count", "vacancy_count")


def _site_postings(spark: SparkSession, data_dir: str, site: str) -> DataFrame:
    captures, searches = _inputs(spark, data_dir)
    rows = C.site_job_rows(captures, searches)[site]
    out = C.FIELDS_OF[site](rows)
    if site == "glassdoor":
        out = out.where(F.col("job_key").isNotNull() & (F.coalesce(F.col("title"), F.lit("")) != ""))
    return out.select("capture_id", "run_id", "page_no", "pos", *POSTING_FIELDS)


def conform_indeed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _site_postings(spark, data_dir, "indeed")


def conform_linkedin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _site_postings(spark, data_dir, "linkedin")


def conform_glassdoor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _site_postings(spark, data_dir, "glassdoor")


def conform_naukri_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _site_postings(spark, data_dir, "naukri")


def union_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four sites' conformed rows in one table, duplicates kept."""
    out = None
    for site in ("indeed", "linkedin", "glassdoor", "naukri"):
        part = _site_postings(spark, data_dir, site)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def missing_detail_fetches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    captures, searches = _inputs(spark, data_dir)
    return missing_details(scans.scan_linkedin_cards(captures), scans.scan_glassdoor_pages(captures), captures, searches)


def build_postings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build postings from all captured runs; write postings and rejects."""
    captures, searches = _inputs(spark, data_dir)
    checked = build.build_postings(captures, searches)[0].drop("job_key")
    valid = checked.where("valid").drop("valid", "reasons")
    rejects = checked.where(~F.col("valid")).drop("valid")
    postings = overwrite(valid, table_path(spark, data_dir, "postings"), ["site"])
    overwrite(rejects, table_path(spark, data_dir, "rejects"), ["site"])
    return postings


def summarize_site_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    captures, searches = _inputs(spark, data_dir)
    checked, outcomes, failures = build.build_postings(captures, searches)
    return build.summarize_site_runs(outcomes, checked.where("valid"), failures, captures).drop("failed", "site_pos")


def summarize_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    captures, searches = _inputs(spark, data_dir)
    checked, outcomes, failures = build.build_postings(captures, searches)
    site_runs = build.summarize_site_runs(outcomes, checked.where("valid"), failures, captures)
    return build.summarize_runs(site_runs, searches, captures)


def run_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole result of every run: outcome, errors and ordered postings."""
    captures, searches = _inputs(spark, data_dir)
    checked, outcomes, _ = build.build_postings(captures, searches)
    return run_results(captures, searches, checked.where("valid"), outcomes)


def lost_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything that runs lost on sites that still succeeded."""
    return lost_data(*_inputs(spark, data_dir))
