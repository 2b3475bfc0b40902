"""Jobs over the stored postings table (``job_posts``).

Each function takes a session and the folder holding the input tables and
returns the job's result as a DataFrame.  Jobs whose result is a table
(merged postings, history, validated postings, exports) write it under the
session's store folder and return what they wrote.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.descriptions import description_out, description_text
from jobsift.functions.emails import extract_emails
from jobsift.functions.pay import annualize_pay, with_description_pay
from jobsift.operators import current as cur
from jobsift.operators.clusters import duplicate_clusters
from jobsift.operators.consolidate import consolidate_jobs
from jobsift.operators.search_answers import answer_searches
from jobsift.operators import filters
from jobsift.operators.skill_tags import tag_skills
from jobsift.operators.normalize import normalize_postings
from jobsift.operators.sequence import dedupe_first_seen, job_key, slice_per_site, sort_postings
from jobsift.operators.validate import split_valid, validate_postings
from jobsift.plans import posting_reports as reports
from jobsift.session import table_path
from jobsift.sinks import exports
from jobsift.sinks.tables import overwrite
from jobsift.sources.tables import ARRIVAL_KEY, distinct_posts, read_job_posts, read_searches

KEPT = ["run_id", "site", "page_no", "pos", "id"]

# Search options the single-search filter jobs run with.
KEYWORD = "data engineer"
PLACE = "Austin, TX"
HOURS_OLD = 24
AS_OF = datetime(2026, 3, 1, tzinfo=timezone.utc)
JOB_TYPE = "fulltime"
WANT_REMOTE = True
WANTED_SITES = ["linkedin", "naukri"]


def annualize_pay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pay converted to yearly amounts."""
    posts = distinct_posts(read_job_posts(spark, data_dir))
    return posts.select(*ARRIVAL_KEY, annualize_pay("compensation").alias("compensation"))


def clean_descriptions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain text of every stored description, and the published form."""
    posts = distinct_posts(read_job_posts(spark, data_dir)).select(
        *ARRIVAL_KEY, "description", "description_format")
    text = posts.withColumn("description_text", description_text("description"))
    return text.select(*ARRIVAL_KEY, "description_text", description_out(
        "description", "description_format", F.col("description_text")).alias("description_out"))


def extract_emails_job(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = distinct_posts(read_job_posts(spark, data_dir))
    return posts.select(*ARRIVAL_KEY, extract_emails("description").alias("emails"))


def pay_from_description_job(spark: SparkSession, data_dir: str, annual: bool = False) -> DataFrame:
    posts = distinct_posts(read_job_posts(spark, data_dir)).select(*ARRIVAL_KEY, "description")
    return with_description_pay(posts, "description", "compensation", annual).select(*ARRIVAL_KEY, "compensation")


def normalize_postings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_job_posts(spark, data_dir)
    return normalize_postings(posts).select(
        *ARRIVAL_KEY, "title", "company", "description", "description_format", "location",
        "compensation", "emails", "metadata")


def validate_postings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every stored row; write valid rows and rejects as two tables."""
    checked = validate_postings(read_job_posts(spark, data_dir)).persist()
    valid, rejects = split_valid(checked)
    postings = overwrite(valid, table_path(spark, data_dir, "valid_postings"), ["site"])
    rejected = overwrite(rejects, table_path(spark, data_dir, "rejected_postings"), ["site"])
    checked.unpersist()
    return (postings.select(*ARRIVAL_KEY, F.lit(True).alias("valid"),
                            F.array().cast("array<string>").alias("reasons"))
            .unionByName(rejected.select(*ARRIVAL_KEY, F.lit(False).alias("valid"), "reasons")))


def dedupe_first_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_job_posts(spark, data_dir).withColumn("job_key", job_key())
    return dedupe_first_seen(posts).select(
        "run_id", "site", "job_key", "page_no", "pos", "id", "title", "job_url", "captured_at")


def slice_per_site_job(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_job_posts(spark, data_dir).withColumn("job_key", job_key())
    return slice_per_site(dedupe_first_seen(posts), read_searches(spark, data_dir))


def sort_postings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_job_posts(spark, data_dir).select(
        "run_id", "site", "page_no", "pos", "date_posted", "title")
    return sort_postings(posts)


def filter_keyword_job(spark: SparkSession, data_dir: str, term: str = KEYWORD) -> DataFrame:
    return filters.filter_keyword(read_job_posts(spark, data_dir), term).select(*KEPT)


def filter_location_job(spark: SparkSession, data_dir: str, place: str = PLACE) -> DataFrame:
    return filters.filter_location(read_job_posts(spark, data_dir), place).select(*KEPT)


def filter_recency_job(spark: SparkSession, data_dir: str, hours_old: int = HOURS_OLD,
                       as_of: datetime = AS_OF) -> DataFrame:
    return filters.filter_recency(read_job_posts(spark, data_dir), hours_old, as_of).select(*KEPT)


def filter_job_type_job(spark: SparkSession, data_dir: str, job_type: str = JOB_TYPE) -> DataFrame:
    return filters.filter_job_type(read_job_posts(spark, data_dir), job_type).select(*KEPT)


def filter_remote_job(spark: SparkSession, data_dir: str, is_remote: bool = WANT_REMOTE) -> DataFrame:
    return filters.filter_remote(read_job_posts(spark, data_dir), is_remote).select(*KEPT)


def filter_sites_job(spark: SparkSession, data_dir: str,
                     sites: list[str] | None = None) -> DataFrame:
    wanted = WANTED_SITES if sites is None else sites
    return filters.filter_sites(read_job_posts(spark, data_dir), wanted).select(*KEPT)


def filter_easy_apply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_easy_apply(read_job_posts(spark, data_dir),
                                     read_searches(spark, data_dir)).select(*KEPT)


def filter_companies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    companies = filters.company_list(read_searches(spark, data_dir))
    return filters.filter_companies(read_job_posts(spark, data_dir), companies).select(
        *KEPT, "company_url")


MERGED_COLUMNS = ["site", "posting_key", "id", "title", "company", "compensation", "job_url",
                  "description", "date_posted", "run_id", "page_no", "pos", "captured_at",
                  "first_seen_at", "times_seen"]


def merge_postings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored captures into this input set's current postings table."""
    merged = cur.merge_postings(spark, table_path(spark, data_dir, "postings_current"),
                                read_job_posts(spark, data_dir))
    return merged.select(*MERGED_COLUMNS)


def posting_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the version history of titles and pay for this input set."""
    return cur.merge_history(spark, table_path(spark, data_dir, "posting_history"),
                             read_job_posts(spark, data_dir)).select(
        "site", "posting_key", "version", "title", "compensation", "valid_from", "valid_to", "captures")


def current(spark: SparkSession, data_dir: str, fields: list[str] | None = None) -> DataFrame:
    """Current postings carrying only ``fields`` (all when None)."""
    return cur.current_postings(read_job_posts(spark, data_dir), fields)


SEARCHED_FIELDS = ["id", "title", "company", "company_url", "job_url", "location", "is_remote",
                   "description", "job_type", "skills", "compensation", "date_posted", "metadata"]


def new_postings_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_postings_per_day(read_job_posts(spark, data_dir))


def distinct_postings_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_postings_per_day(read_job_posts(spark, data_dir))


def expired_postings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expired_postings(read_job_posts(spark, data_dir))


def posting_lifetimes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.posting_lifetimes(read_job_posts(spark, data_dir))


def field_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.field_coverage(read_job_posts(spark, data_dir))


def company_posting_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.company_posting_counts(
        current(spark, data_dir, ["company", "is_remote", "compensation"]))


def cross_site_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of current postings that are the same job: shared apply or
    direct URLs, or equal company, title and city."""
    return duplicate_clusters(current(
        spark, data_dir, ["external_apply_url", "job_url_direct", "company", "title", "location"]))


MERGED_FIELDS = ["title", "company", "location", "description", "compensation", "date_posted", "job_url"]


def consolidate_jobs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per real job, with the best-known value of each field and
    all its links."""
    return consolidate_jobs(current(spark, data_dir, MERGED_FIELDS), cross_site_duplicates_job(spark, data_dir))


def tag_skills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known skills of every current posting, tagged or found in its text."""
    return tag_skills(current(spark, data_dir, ["title", "description", "skills"]), read_job_posts(spark, data_dir))


def search_postings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved search answered against the current postings: each
    search's requested page of postings per site, ranked newest first."""
    return answer_searches(current(spark, data_dir, SEARCHED_FIELDS), read_searches(spark, data_dir))


def pay_bands_by_title_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pay_bands_by_title(current(spark, data_dir, ["title", "compensation"]))


def skills_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.skills_demand(current(spark, data_dir, ["skills"]))


def postings_by_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.postings_by_location(current(spark, data_dir, ["location", "is_remote"]))


def remote_share_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.remote_share_by_month(read_job_posts(spark, data_dir))


def pay_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pay_quality_report(read_job_posts(spark, data_dir))


CSV_COLUMNS = ["id", "site", "title", "company", "location", "isRemote", "jobType", "skills",
               "compensation", "datePosted", "emails", "metadata", "description"]
JSONL_COLUMNS = ["id", "site", "title", "company", "location", "isRemote", "jobType",
                 "compensation", "datePosted", "emails", "skills", "metadata"]


def export_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stored postings as CSV and read the files back."""
    path = table_path(spark, data_dir, "export_csv")
    exports.export_csv(read_job_posts(spark, data_dir), path)
    return exports.read_csv_export(spark, path).select(*CSV_COLUMNS)


def export_jsonl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stored postings as JSON Lines and read the files back."""
    path = table_path(spark, data_dir, "export_jsonl")
    exports.export_jsonl(read_job_posts(spark, data_dir), path)
    return exports.read_jsonl_export(spark, path).select(*JSONL_COLUMNS)
