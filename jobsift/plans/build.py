"""The whole batch build: captured responses of all runs to one clean,
validated postings table with rejects, plus per-site and per-run reports.

Order of work (cheap before costly): scan keys, cut each run's page
sequence, drop rows without a title (Naukri's get one), keep the first occurrence of each job, apply
each run's offset and limit per site, and only then join details, derive
every field (including the Python HTML pass), normalize and validate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.text import trim_ws
from jobsift.operators import conform as C
from jobsift.operators.details import join_glassdoor_details, join_linkedin_details
from jobsift.operators.failures import classify_failures
from jobsift.operators.normalize import normalize_postings
from jobsift.operators.pages import cut_page_sequences
from jobsift.operators.searches import join_search_locations, prepare_searches
from jobsift.operators.sequence import dedupe_first_seen, slice_per_site
from jobsift.operators.validate import split_valid, validate_postings
from jobsift.schemas import POSTING_FIELDS
from jobsift.session import materialize
from jobsift.sources import captures as scans


#: Glassdoor serves nothing from this offset on.
GLASSDOOR_REACH = 900


def kept_pages(scanned: scans.ScannedCaptures) -> tuple[DataFrame, DataFrame]:
    """(capture_id) of the search pages each run used, and each run-site's stop."""
    status = materialize(scanned.page_status)
    cut = materialize(cut_page_sequences(status))
    first_capture = status.groupBy("run_id", "site", "page_no").agg(F.min("capture_id").alias("capture_id"))
    kept = cut.where("kept").join(first_capture, ["run_id", "site", "page_no"]).select("capture_id")
    stops = cut.where(~F.col("kept")).select("run_id", "site", "stop_reason", F.col("page_no").alias("stop_page"))
    captured = status.select("run_id", "site", F.lit(True).alias("captured")).distinct()
    return kept, captured.join(stops, ["run_id", "site"], "left")


def site_outcomes(searches: DataFrame, captures: DataFrame, stops: DataFrame) -> DataFrame:
    """Per run and requested site: whether it failed and its warnings.

    ``stops`` has a row for each run and site with captured search pages.  A
    site fails for Indeed when a search page failed before its sequence
    stopped, and on invalid input, or a conflict under strict mode, where
    nothing was captured: captured pages prove that the run took place, so
    their postings count and the issue is only reported.  Glassdoor serves
    nothing when its place lookup gave a warning.
    """
    prepared = prepare_searches(searches)
    places = join_search_locations(searches, scans.scan_glassdoor_locations(captures))
    rows = (prepared.join(stops, ["run_id", "site"], "left")
            .join(places.select("run_id", F.lit("glassdoor").alias("site"),
                                F.col("warning").alias("place_warning")), ["run_id", "site"], "left"))
    holds = lambda condition: F.coalesce(condition, F.lit(False))
    failed = (holds(F.col("severity") == "error") & F.col("captured").isNull()
              | holds((F.col("site") == "indeed") & (F.col("stop_reason") == "failed")))
    serves = ~failed & F.col("place_warning").isNull()
    too_far = (F.col("site") == "glassdoor") & (F.col("offset") >= GLASSDOOR_REACH)
    rows = rows.withColumn("place_warning", F.when(too_far, f"glassdoor lists no jobs from offset {GLASSDOOR_REACH} on")
                           .otherwise(F.col("place_warning")))
    return rows.select("run_id", "site", "site_pos", "results_wanted", "code", "severity", "stop_reason", "stop_page",
                       "place_warning", failed.alias("failed"), serves.alias("serves"))


def selected_rows(scanned: scans.ScannedCaptures, searches: DataFrame, kept: DataFrame,
                  outcomes: DataFrame) -> DataFrame:
    """(run_id, capture_id, pos) of the rows each run returns, with their rank."""
    keys = (C.indeed_keys(scanned.indeed_jobs)
            .unionByName(C.linkedin_keys(scanned.linkedin_cards))
            .unionByName(C.glassdoor_keys(scanned.glassdoor_listings))
            .unionByName(C.naukri_keys(scanned.naukri_jobs)))
    usable = (keys.join(kept, "capture_id", "left_semi")
              .where(F.coalesce(trim_ws("title"), F.lit("")) != "")
              .where((F.col("site") != "glassdoor") | F.col("id_key").isNotNull()))
    serving = outcomes.where("serves").select("run_id", "site")
    usable = usable.join(serving, ["run_id", "site"], "left_semi")
    first = dedupe_first_seen(usable.withColumnRenamed("id_key", "job_key"))
    return slice_per_site(first, searches, carry=("capture_id",)).select("run_id", "capture_id", "pos", "rank")


def build_postings(captures: DataFrame, searches: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(postings with valid/reasons columns, site outcomes, failures).

    Each site's search pages are parsed once and kept; page status, the
    selection of rows and the derived fields all read the parsed pages.
    """
    scanned = scans.scan_captures(captures, materialize)
    kept, stops = kept_pages(scanned)
    outcomes = materialize(site_outcomes(searches, captures, stops))
    # Whole jobs are joined once, to all that is known of their place: a join of
    # derived postings would move every description again.
    options = C.run_options(searches).drop("fetch_description")
    fetched = captures.select("capture_id", F.col("fetched_at").alias("captured_at")).dropDuplicates(["capture_id"])
    chosen = materialize(selected_rows(scanned, searches, kept, outcomes)
                         .join(options, "run_id", "left").drop("run_id").join(fetched, "capture_id", "left"))
    indeed = scanned.indeed_jobs.join(chosen, ["capture_id", "pos"])
    cards = scanned.linkedin_cards.join(chosen, ["capture_id", "pos"])
    listings = scanned.glassdoor_listings.join(chosen, ["capture_id", "pos"])
    naukri = scanned.naukri_jobs.join(chosen, ["capture_id", "pos"])
    cards = join_linkedin_details(cards, scans.scan_linkedin_details(captures), captures, searches)
    listings = join_glassdoor_details(listings, scans.scan_glassdoor_details(captures))
    carry = ("rank", "captured_at", "country_key", "fmt", "annual")
    postings = C.indeed_fields(indeed, carry)
    for part in (C.linkedin_fields(cards, carry), C.glassdoor_fields(listings, carry), C.naukri_fields(naukri, carry)):
        postings = postings.unionByName(part)
    normalized = normalize_postings(postings, F.col("country_key"), F.col("fmt"), F.col("annual"))
    checked = validate_postings(normalized.select(
        *POSTING_FIELDS, "run_id", "job_key", "page_no", "pos", "captured_at", "rank", "capture_id"))
    # Materialized before anyone filters on ``valid``: pushing that filter
    # through the per-site projections would copy every check into each
    # branch of the plan.
    failures = classify_failures(captures)
    for lost in (unreadable_elements(scanned.naukri_jobs), failed_details(cards, "linkedin"), failed_details(listings, "glassdoor")):
        failures = failures.unionByName(lost, allowMissingColumns=True)
    return materialize(checked), outcomes, failures


def unreadable_elements(naukri_jobs: DataFrame) -> DataFrame:
    """A warning for each Naukri job element that could not be read."""
    return naukri_jobs.where(~F.col("readable")).select(
        "capture_id", "run_id", "site", F.lit("search").alias("kind"), "page_no", F.lit("UNREADABLE_JOB").alias("code"),
        F.lit(False).alias("retriable"), F.lit("warning").alias("severity"), F.lit("job skipped").alias("message"))


def failed_details(jobs: DataFrame, site: str) -> DataFrame:
    """A warning for each returned job whose detail page gave nothing."""
    return jobs.where("warning is not null").select(
        "capture_id", "run_id", F.lit(site).alias("site"), F.lit("detail").alias("kind"), "page_no", F.lit("DETAIL_LOST").alias("code"),
        F.lit(False).alias("retriable"), F.lit("warning").alias("severity"), F.lit("job kept without its detail page").alias("message"))


def summarize_site_runs(outcomes: DataFrame, postings: DataFrame, failures: DataFrame,
                        captures: DataFrame) -> DataFrame:
    """Per run and requested site: requested and returned counts, duration
    (first start to last fetch, at least 0) and warnings, request warnings
    first.  A failed site reports 0 requested and 0 returned."""
    returned = postings.groupBy("run_id", "site").agg(F.count(F.lit(1)).alias("_returned"))
    timing = captures.groupBy("run_id", "site").agg(
        F.min("started_at").alias("_start"), F.max("fetched_at").alias("_end"))
    # One note for each code, however many requests failed with it.
    more = F.when(F.col("_n") > 1, F.format_string(" (%d times)", "_n")).otherwise("")
    notes = (failures.where(F.col("severity") == "warning").groupBy("run_id", "site", "code")
             .agg(F.min("message").alias("_message"), F.count("*").alias("_n"))
             .groupBy("run_id", "site")
             .agg(F.array_sort(F.collect_list(F.concat(F.concat_ws(": ", "code", "_message"), more))).alias("_notes")))
    rows = (outcomes.join(returned, ["run_id", "site"], "left").join(timing, ["run_id", "site"], "left")
            .join(notes, ["run_id", "site"], "left"))
    request_warning = F.when(F.col("severity") == "warning", F.concat_ws(": ", "code", F.lit("conflicting filters")))
    warnings = F.concat(F.array_compact(F.array(request_warning, F.col("place_warning"))),
                        F.coalesce(F.col("_notes"), F.array().cast("array<string>")))
    duration = F.greatest(F.coalesce(F.unix_millis("_end") - F.unix_millis("_start"), F.lit(0)), F.lit(0))
    return rows.select(
        "run_id", "site",
        F.when(F.col("failed"), 0).otherwise(F.col("results_wanted")).cast("long").alias("requested"),
        F.when(F.col("failed"), 0).otherwise(F.coalesce("_returned", F.lit(0))).cast("long").alias("returned"),
        duration.cast("long").alias("duration_ms"), warnings.alias("warnings"),
        "failed", "site_pos")


def summarize_runs(site_runs: DataFrame, searches: DataFrame, captures: DataFrame) -> DataFrame:
    """Per run: start, end, duration, partial flag, failed and succeeded
    sites in request order, and all warnings."""
    timing = captures.groupBy("run_id").agg(F.min("started_at").alias("started_at"),
                                            F.max("fetched_at").alias("ended_at"))
    ordered = F.array_sort(F.collect_list(F.struct("site_pos", "site", "failed", "warnings")))
    per_run = site_runs.groupBy("run_id").agg(ordered.alias("_sites"))
    rows = searches.select("run_id", "as_of").join(per_run, "run_id", "left").join(timing, "run_id", "left")
    sites = F.coalesce(F.col("_sites"), F.array())
    failed = F.transform(F.filter(sites, lambda s: s["failed"]), lambda s: s["site"])
    requested = F.transform(sites, lambda s: s["site"])
    start = F.coalesce(F.col("started_at"), F.col("as_of"))
    end = F.coalesce(F.col("ended_at"), start)
    return rows.select(
        "run_id", start.alias("started_at"), end.alias("ended_at"),
        F.greatest(F.unix_millis(end) - F.unix_millis(start), F.lit(0)).cast("long").alias("duration_ms"),
        (F.size(failed) > 0).alias("partial"),
        requested.alias("sites_requested"),
        F.array_except(requested, failed).alias("sites_succeeded"), failed.alias("sites_failed"),
        F.flatten(F.transform(sites, lambda s: s["warnings"])).alias("warnings"))
