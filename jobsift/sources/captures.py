"""Scans of captured responses: one row per job on each search page, one
row per detail or location response, and one status row per search page.

JSON bodies are read with ``from_json`` against declared shapes; a body that
does not parse gives no rows rather than failing the job.  LinkedIn HTML is
read in Arrow-batched Python (see jobsift.functions.html).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift import schemas
from jobsift.functions.html import description_parts, linkedin_cards, linkedin_detail
from jobsift.functions.text import trimmed_or_null
from jobsift.sources.tables import distinct_captures


def succeeded() -> Column:
    """The request got a 2xx answer and raised no error; a missing status
    counts as a failure, so the flag is never null."""
    return F.coalesce(F.col("status").between(200, 299), F.lit(False)) & F.col("error_name").isNull()


def captures_of(captures: DataFrame, site: str, kind: str) -> DataFrame:
    """Distinct captures of one site and kind (filters reach the Parquet scan)."""
    return distinct_captures(slice_of(captures, site, kind))


def slice_of(captures: DataFrame, site: str, kind: str) -> DataFrame:
    """Captures of one site and kind, repeated deliveries included.

    Scans parse a slice first and drop repeated deliveries from the parsed
    rows: copies of a capture are equal, so their parses are equal too, and
    the shuffle then moves the parsed fields instead of whole bodies.
    """
    return captures.where((F.col("site") == site) & (F.col("kind") == kind))


# ---------------------------------------------------------------- Indeed

def indeed_pages(captures: DataFrame) -> DataFrame:
    """Indeed search captures with the parsed page and its non-null jobs."""
    pages = slice_of(captures, "indeed", "search").withColumn(
        "_page", F.from_json("body", schemas.INDEED_PAGE))
    search = F.col("_page.data.jobSearch")
    return pages.select(
        "capture_id", "run_id", "site", "page_no", "status", "error_name", "error_message",
        search.isNotNull().alias("parsed"),
        search["pageInfo"]["nextCursor"].alias("next_cursor"),
        F.filter(F.transform(search["results"], lambda r: r["job"]), lambda j: j.isNotNull()).alias("jobs")
    ).dropDuplicates(["capture_id"])


def scan_indeed_pages(captures: DataFrame) -> DataFrame:
    """One row per non-null job of a usable Indeed page, with its 0-based
    position among the page's non-null jobs and the page's next cursor."""
    return indeed_jobs(indeed_pages(captures))


def indeed_jobs(pages: DataFrame) -> DataFrame:
    """The job rows of parsed Indeed pages (see ``scan_indeed_pages``)."""
    pages = pages.where(succeeded() & F.col("parsed"))
    return pages.select("capture_id", "run_id", "site", "page_no", "next_cursor",
                        F.posexplode("jobs").alias("pos", "job"))


# ---------------------------------------------------------------- Glassdoor

def glassdoor_envelope(body: Column, shape: str) -> Column:
    return F.get(F.from_json(body, shape), 0)


def envelope_errors(env: Column) -> Column:
    """Messages of the envelope's errors joined with '; ', null when none."""
    messages = F.transform(F.coalesce(env["errors"], F.array()), lambda e: F.coalesce(e["message"], F.lit("")))
    return F.when(F.size(messages) > 0, F.array_join(messages, "; "))


def glassdoor_pages(captures: DataFrame) -> DataFrame:
    pages = slice_of(captures, "glassdoor", "search").withColumn(
        "_env", glassdoor_envelope(F.col("body"), schemas.GLASSDOOR_PAGE))
    listings = F.col("_env.data.jobListings")
    cursor = F.get(F.filter(listings["paginationCursors"],
                            lambda c: c["pageNumber"] == F.col("page_no") + 1), 0)["cursor"]
    return pages.select(
        "capture_id", "run_id", "site", "page_no", "status", "error_name", "error_message",
        F.col("_env").isNotNull().alias("parsed"),
        envelope_errors(F.col("_env")).alias("envelope_error"),
        listings["totalJobsCount"].alias("total_jobs"),
        cursor.alias("next_cursor"),
        F.filter(listings["jobListings"], lambda x: x.isNotNull()).alias("jobs")).dropDuplicates(["capture_id"])


def scan_glassdoor_pages(captures: DataFrame) -> DataFrame:
    """One row per non-null listing of a usable Glassdoor page.

    A page whose first envelope is missing or carries errors gives no rows.
    """
    return glassdoor_listings(glassdoor_pages(captures))


def glassdoor_listings(pages: DataFrame) -> DataFrame:
    """The listing rows of parsed Glassdoor pages (see ``scan_glassdoor_pages``)."""
    pages = pages.where(
        succeeded() & F.col("parsed") & F.col("envelope_error").isNull())
    rows = pages.select("capture_id", "run_id", "site", "page_no", "total_jobs", "next_cursor",
                        F.posexplode("jobs").alias("pos", "listing"))
    job = F.col("listing.jobview.job")
    header = F.col("listing.jobview.header")
    return rows.select(
        "capture_id", "run_id", "site", "page_no", "pos",
        trimmed_or_null(job["listingId"]).alias("listing_id"),
        F.coalesce(job["jobTitleText"], header["jobTitleText"]).alias("title"),
        "total_jobs", "next_cursor", "listing")


def scan_glassdoor_details(captures: DataFrame) -> DataFrame:
    """The trimmed full description of each Glassdoor detail capture, and a
    warning carrying the response's errors or the failed request."""
    details = slice_of(captures, "glassdoor", "detail").withColumn(
        "_env", glassdoor_envelope(F.col("body"), schemas.GLASSDOOR_DETAIL))
    ok = succeeded()
    text = trimmed_or_null(F.col("_env.data.jobview.job.description"))
    numeric = F.coalesce(F.col("job_key").rlike(r"^\d+$"), F.lit(False))
    return details.select(
        "capture_id", "run_id", "job_key",
        F.when(ok & numeric, text).alias("description"),
        F.when(~ok, F.lit("detail fetch failed")).otherwise(envelope_errors(F.col("_env"))).alias("warning")
    ).dropDuplicates(["capture_id"])


def scan_glassdoor_locations(captures: DataFrame) -> DataFrame:
    """The first candidate of each Glassdoor place lookup (lowest capture_id per run)."""
    looks = slice_of(captures, "glassdoor", "location")
    first = looks.groupBy("run_id").agg(F.min_by(F.struct(
        "capture_id", "status", "error_name", "body"), F.col("capture_id")).alias("_c"))
    cand = F.get(F.from_json(F.col("_c.body"), schemas.GLASSDOOR_LOCATION), 0)
    return first.select("run_id", F.col("_c.capture_id").alias("capture_id"),
                        F.col("_c.status").alias("status"), F.col("_c.error_name").alias("error_name"),
                        cand["locationId"].alias("location_id"), cand["locationType"].alias("location_type"))


# ---------------------------------------------------------------- Naukri

def naukri_pages(captures: DataFrame) -> DataFrame:
    """Naukri search captures with their elements, each read once.

    Elements are read one by one, so an unreadable element (null, text, a
    number or broken JSON) is flagged without touching its neighbours."""
    def read(element: Column) -> Column:
        readable = F.json_object_keys(element).isNotNull()
        return F.struct(readable.alias("readable"), F.when(readable, F.from_json(element, schemas.NAUKRI_JOB)).alias("job"))

    pages = slice_of(captures, "naukri", "search").withColumn(
        "_page", F.from_json("body", schemas.NAUKRI_PAGE))
    total = F.col("_page.totalJobs")
    return pages.select(
        "capture_id", "run_id", "site", "page_no", "status", "error_name", "error_message",
        (F.json_object_keys("body").isNotNull()).alias("parsed"),
        F.when(total.rlike(r"^\d+$"), total.try_cast("bigint")).alias("total_jobs"),
        F.transform("_page.jobDetails", read).alias("jobs")).dropDuplicates(["capture_id"])


def scan_naukri_pages(captures: DataFrame) -> DataFrame:
    """One row per ``jobDetails`` element of a usable Naukri page, unreadable
    ones included."""
    return naukri_jobs(naukri_pages(captures))


def naukri_jobs(pages: DataFrame) -> DataFrame:
    """The job element rows of parsed Naukri pages (see ``scan_naukri_pages``)."""
    pages = pages.where(succeeded() & F.col("parsed"))
    rows = pages.select("capture_id", "run_id", "site", "page_no", "total_jobs",
                        F.posexplode("jobs").alias("pos", "element"))
    return rows.select("capture_id", "run_id", "site", "page_no", "pos", "element.readable",
                       F.col("element.job.jobId").alias("job_id"), F.col("element.job.title").alias("title"), "total_jobs",
                       "element.job")


# ---------------------------------------------------------------- LinkedIn

CARD_SCHEMA = ("capture_id bigint, run_id string, site string, page_no int, pos int, card_id string, "
               "link string, title string, company string, location_text string, date_text string, "
               "pay_text string, company_link string")


def _cards_of_pages(batches):
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            for pos, card in enumerate(linkedin_cards(row.body)):
                out.append({"capture_id": row.capture_id, "run_id": row.run_id, "site": row.site,
                            "page_no": row.page_no, "pos": pos, **card})
        yield pd.DataFrame(out, columns=[c.split()[0] for c in CARD_SCHEMA.split(", ")])


def linkedin_card_pages(captures: DataFrame) -> DataFrame:
    """LinkedIn search captures with their bodies, repeated deliveries included."""
    return slice_of(captures, "linkedin", "search").select(
        "capture_id", "run_id", "site", "page_no", "status", "error_name", "error_message", "body")


def scan_linkedin_cards(captures: DataFrame) -> DataFrame:
    """One row per kept job card of a usable LinkedIn search page."""
    return linkedin_cards_of(linkedin_card_pages(captures))


def linkedin_cards_of(pages: DataFrame) -> DataFrame:
    """The card rows of LinkedIn search pages, read in Arrow batches."""
    pages = pages.where(succeeded()).select(
        "capture_id", "run_id", "site", "page_no", "body")
    return pages.mapInPandas(_cards_of_pages, CARD_SCHEMA).dropDuplicates(["capture_id", "pos"])


DETAIL_SCHEMA = ("capture_id bigint, run_id string, job_key string, description_html string, "
                 "seniority string, industry string, job_function string, employment_type string, "
                 "logo string, apply_code string")


def _details_of_pages(batches):
    cols = [c.split()[0] for c in DETAIL_SCHEMA.split(", ")]
    for pdf in batches:
        out = [{"capture_id": r.capture_id, "run_id": r.run_id, "job_key": r.job_key,
                **linkedin_detail(r.body)} for r in pdf.itertuples(index=False)]
        yield pd.DataFrame(out, columns=cols)


def linkedin_detail_ok() -> Column:
    return succeeded() & ~F.col("final_url").contains("/signup")


def scan_linkedin_details(captures: DataFrame) -> DataFrame:
    """Description markup, criteria, logo and apply code of each good
    LinkedIn detail page (sign-up redirects and failures excluded)."""
    pages = slice_of(captures, "linkedin", "detail").where(linkedin_detail_ok()).select(
        "capture_id", "run_id", "job_key", "body")
    return pages.mapInPandas(_details_of_pages, DETAIL_SCHEMA).dropDuplicates(["capture_id"])


# ---------------------------------------------------------------- HTML parts

@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("job_type_span", T.StringType()),
                            T.StructField("industry_span", T.StringType())]))
def html_description_parts(markup: pd.Series) -> pd.DataFrame:
    """Text, first span.job-type and first span.industry of descriptions."""
    return pd.DataFrame([description_parts(m if isinstance(m, str) else None) for m in markup],
                        columns=["text", "job_type_span", "industry_span"])


# ---------------------------------------------------------------- page status

def scan_page_status(captures: DataFrame) -> DataFrame:
    """One status row per search capture of every site: failed flag, number
    of jobs its scan emits, next cursor and error text."""
    return page_status_of(indeed_pages(captures), glassdoor_pages(captures), naukri_pages(captures),
                          linkedin_card_pages(captures), scan_linkedin_cards(captures))


def page_status_of(indeed: DataFrame, gd: DataFrame, nk: DataFrame, li_pages: DataFrame,
                   li_cards: DataFrame) -> DataFrame:
    """Page status from each site's parsed pages (and LinkedIn's cards)."""
    def status(pages: DataFrame, n_jobs: Column, parsed: Column, extra_error: Column | None,
               cursor: Column | None) -> DataFrame:
        bad_request = (F.col("status").isNull() | ~F.col("status").between(200, 299)
                       | F.col("error_name").isNotNull() | F.col("error_message").isNotNull())
        env_error = extra_error if extra_error is not None else F.lit(None).cast("string")
        failed = bad_request | env_error.isNotNull() | ~parsed
        error = F.when(failed, F.coalesce(F.col("error_message"), env_error,
                                          F.when(~parsed, F.lit("unreadable page")),
                                          F.lit("request failed")))
        return pages.select(
            "capture_id", "run_id", "site", "page_no", failed.alias("failed"),
            F.when(failed, F.lit(0)).otherwise(F.coalesce(n_jobs, F.lit(0))).cast("long").alias("n_jobs"),
            (cursor if cursor is not None else F.lit(None).cast("string")).alias("next_cursor"),
            error.alias("error"))

    indeed_status = status(indeed, F.size("jobs"), F.col("parsed"), None, F.col("next_cursor"))
    gd_status = status(gd, F.size("jobs"), F.col("parsed"), F.col("envelope_error"), F.col("next_cursor"))
    nk_status = status(nk, F.coalesce(F.size("jobs"), F.lit(0)), F.col("parsed"), None, None)
    li_counts = li_cards.groupBy("capture_id").agg(F.count(F.lit(1)).alias("_n"))
    li = li_pages.drop("body").dropDuplicates(["capture_id"]).join(li_counts, "capture_id", "left")
    li_status = status(li, F.col("_n"), F.lit(True), None, None)
    return indeed_status.unionByName(gd_status).unionByName(nk_status).unionByName(li_status)


# ---------------------------------------------------------------- parsed once

@dataclass(frozen=True)
class ScannedCaptures:
    """Each site's search pages parsed once, for jobs that use them several
    times (page status, keys, fields).  Bodies are not kept: page frames
    hold the parsed shapes only."""
    captures: DataFrame
    indeed_pages: DataFrame
    glassdoor_pages: DataFrame
    naukri_pages: DataFrame
    linkedin_pages: DataFrame
    linkedin_cards: DataFrame

    @property
    def indeed_jobs(self) -> DataFrame:
        return indeed_jobs(self.indeed_pages)

    @property
    def glassdoor_listings(self) -> DataFrame:
        return glassdoor_listings(self.glassdoor_pages)

    @property
    def naukri_jobs(self) -> DataFrame:
        return naukri_jobs(self.naukri_pages)

    @property
    def page_status(self) -> DataFrame:
        return page_status_of(self.indeed_pages, self.glassdoor_pages, self.naukri_pages,
                              self.linkedin_pages, self.linkedin_cards)


def scan_captures(captures: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> ScannedCaptures:
    """Parse every site's search pages once; ``keep`` stores each parsed
    frame (a checkpoint in batch builds) so later steps reuse it."""
    return ScannedCaptures(
        captures=captures,
        indeed_pages=keep(indeed_pages(captures)),
        glassdoor_pages=keep(glassdoor_pages(captures)),
        naukri_pages=keep(naukri_pages(captures)),
        linkedin_pages=linkedin_card_pages(captures),
        linkedin_cards=keep(scan_linkedin_cards(captures)))
