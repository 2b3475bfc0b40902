"""What runs lost on sites that still succeeded.

A site can succeed and yet lack pages, job details or single jobs.  The report
lists each loss with its place, so that it can be fetched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.operators.details import missing_details
from jobsift.operators.searches import join_search_locations, prepare_searches
from jobsift.plans.build import GLASSDOOR_REACH, kept_pages
from jobsift.session import materialize
from jobsift.sources import captures as scans


def lost_data(captures: DataFrame, searches: DataFrame) -> DataFrame:
    """One row per loss: (run_id, site, cause, page_no, pos, job_key).

    Indeed is left out: there any failed page fails the site.  Glassdoor sites
    that could not start, by offset or place, have that cause alone."""
    scanned = scans.scan_captures(captures, materialize)
    kept, stops = kept_pages(scanned)
    kept = materialize(kept)
    places = join_search_locations(searches, scans.scan_glassdoor_locations(captures)).where("warning is not null")
    sites = (prepare_searches(searches).where((F.coalesce("severity", F.lit("")) != "error") & (F.col("site") != "indeed"))
             .join(captures.select("run_id").distinct(), "run_id", "left_semi")
             .join(places.select("run_id", F.lit("glassdoor").alias("site"), F.lit(True).alias("_no_place")), ["run_id", "site"], "left"))
    halted = F.when(F.col("site") == "glassdoor", F.when(F.col("offset") >= GLASSDOOR_REACH, "offset_too_large")
                    .when(F.col("_no_place"), "location_failed"))
    sites = materialize(sites.select("run_id", "site", halted.alias("cause")))

    on_kept = lambda rows: rows.join(kept, "capture_id", "left_semi")
    details = missing_details(on_kept(scanned.linkedin_cards), on_kept(scanned.glassdoor_listings), captures, searches)
    unreadable = on_kept(scanned.naukri_jobs).where(~F.col("readable"))
    losses = (stops.where("stop_reason = 'failed'").select("run_id", "site", F.lit("page_failed").alias("cause"), F.col("stop_page").alias("page_no"))
              .unionByName(details.where("reason = 'failed'").select("run_id", "site", F.lit("detail_failed").alias("cause"), "job_key"), True)
              .unionByName(unreadable.select("run_id", "site", F.lit("unreadable_job").alias("cause"), "page_no", "pos"), True))
    working = sites.where("cause is null").select("run_id", "site")
    return (losses.join(working, ["run_id", "site"], "left_semi").unionByName(sites.where("cause is not null"), True)
            .select("run_id", "site", "cause", "page_no", "pos", "job_key"))
