"""The whole result of each run: its postings in order, its errors, its outcome.

A run that asked to be strict fails when one of its sites does; any other run
with failed sites is partial.  Either way what the other sites returned stays
part of the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from jobsift.operators.failures import capture_outcomes
from jobsift.plans import build

ERRORS = "array<struct<site:string,code:string,retriable:boolean,status_code:int>>"


def site_errors(outcomes: DataFrame, captures: DataFrame) -> DataFrame:
    """(run_id, site, error) of failed sites: why the page that stopped the site
    failed, or what is wrong with the search where no page was asked for."""
    failed = outcomes.where("failed").select("run_id", "site", F.col("stop_page").alias("page_no"), F.col("code").alias("_issue"))
    # Of a page captured twice, the first capture counts.
    pages = capture_outcomes(captures).where("kind = 'search'").groupBy("run_id", "site", "page_no").agg(
        F.min_by(F.struct("failed", "code", "retriable", "status_code"), "capture_id").alias("_page"))
    classified = F.coalesce(F.col("_page.failed"), F.lit(False))
    stopped = F.col("_page").isNotNull()
    error = F.struct(
        "site", F.when(classified, F.col("_page.code")).when(stopped, "PARSER_ERROR").otherwise(F.col("_issue")).alias("code"),
        (classified & F.coalesce(F.col("_page.retriable"), F.lit(False))).alias("retriable"),
        F.col("_page.status_code").alias("status_code"))
    return failed.join(pages, ["run_id", "site", "page_no"], "left").select("run_id", "site", error.alias("error"))


def ordered_postings(returned: DataFrame) -> DataFrame:
    """(run_id, postings) with each run's jobs in posting order: site, newest
    first, title as people sort it, then as they arrived."""
    undated = F.col("date_posted").isNull()
    order = F.struct("site", undated.alias("undated"), (-F.unix_micros("date_posted")).alias("newest"),
                     F.collate("title", "UNICODE").alias("title"), "page_no", "pos", "job_key")
    return returned.groupBy("run_id").agg(F.transform(
        F.sort_array(F.collect_list(order)), lambda p: F.struct(p["site"], p["job_key"])).alias("postings"))


def run_results(captures: DataFrame, searches: DataFrame, returned: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per run: outcome, sites in request order, errors and postings.

    ``returned`` and ``outcomes`` are the valid postings and site outcomes of
    ``build_postings``."""
    sites = (outcomes.select("run_id", "site", "site_pos", "failed").join(site_errors(outcomes, captures), ["run_id", "site"], "left")
             .groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("site_pos", "site", "failed", "error"))).alias("_sites")))
    rows = (searches.select("run_id", F.coalesce("strict", F.lit(False)).alias("_strict")).join(sites, "run_id")
            .join(ordered_postings(returned), "run_id", "left"))
    names = lambda found: F.transform(found, lambda s: s["site"])
    failed = F.filter("_sites", lambda s: s["failed"])
    outcome = F.when(F.size(failed) == 0, "complete").when(F.col("_strict"), "failed").otherwise("partial")
    return rows.select(
        "run_id", outcome.alias("outcome"), names(F.col("_sites")).alias("sites_requested"),
        names(F.filter("_sites", lambda s: ~s["failed"])).alias("sites_succeeded"), names(failed).alias("sites_failed"),
        F.transform(failed, lambda s: s["error"]).cast(ERRORS).alias("errors"),
        F.coalesce("postings", F.array().cast("array<struct<site:string,job_key:string>>")).alias("postings"))


@dataclass
class RunResult:
    """What one run gives: its row of ``run_results``, the row of its summary,
    full posting records and failed requests."""

    result: Row
    summary: Row
    postings: DataFrame
    failures: DataFrame


class RunFailed(Exception):
    """A strict run failed; ``partial`` is what it returned all the same."""

    def __init__(self, partial: RunResult):
        super().__init__("; ".join(f"{e.site}: {e.code}" for e in partial.result.errors))
        self.partial = partial


def run_result(captures: DataFrame, searches: DataFrame, run_id: str) -> RunResult:
    """Build one run from its captures and return everything about it.

    Raises ``RunFailed`` if the run asked to be strict and a site failed."""
    captures, searches = captures.where(F.col("run_id") == run_id), searches.where(F.col("run_id") == run_id)
    checked, outcomes, failures = build.build_postings(captures, searches)
    returned = checked.where("valid")
    sites = build.summarize_site_runs(outcomes, returned, failures, captures)
    row = run_results(captures, searches, returned, outcomes).first()
    if row is None:
        raise LookupError(f"no search has the run_id {run_id}")
    found = RunResult(row, build.summarize_runs(sites, searches, captures).first(), returned.drop("valid", "reasons"), failures)
    if row.outcome == "failed":
        raise RunFailed(found)
    return found
