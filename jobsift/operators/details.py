"""Detail pages joined to the search rows that listed them.

Details are first reduced to one row per (run_id, job key), so a repeated
detail capture can never multiply postings; the joins are then one-to-one
left joins on (run_id, key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import trimmed_or_null
from jobsift.sources.captures import captures_of, linkedin_detail_ok, scan_glassdoor_details

LINKEDIN_DETAIL_FIELDS = ["description_html", "seniority", "industry", "job_function",
                          "employment_type", "logo", "apply_code"]


def join_linkedin_details(cards: DataFrame, details: DataFrame, captures: DataFrame,
                          searches: DataFrame) -> DataFrame:
    """Attach each card's good detail page when its run fetched details.

    Sign-up redirects and failed details are never attached; a card with
    only such captures gets a warning.  Cards are never dropped or repeated.
    """
    best = details.groupBy("run_id", "job_key").agg(
        F.min_by(F.struct(*LINKEDIN_DETAIL_FIELDS), F.col("capture_id")).alias("_d"))
    bad = (captures_of(captures, "linkedin", "detail").where(~linkedin_detail_ok())
           .select("run_id", "job_key").distinct().withColumn("_bad", F.lit(True)))
    fetch = searches.select("run_id", F.coalesce(F.col("fetch_description"), F.lit(False)).alias("_fetch"))
    rows = (cards.join(fetch, "run_id", "left")
            .join(best.withColumnRenamed("job_key", "card_id"), ["run_id", "card_id"], "left")
            .join(bad.withColumnRenamed("job_key", "card_id"), ["run_id", "card_id"], "left"))
    on = F.coalesce(F.col("_fetch"), F.lit(False))
    attached = [F.when(on, F.col(f"_d.{f}")).alias(f) for f in LINKEDIN_DETAIL_FIELDS]
    warning = F.when(on & F.col("_d").isNull() & F.coalesce(F.col("_bad"), F.lit(False)),
                     F.lit("detail failed"))
    return rows.select(*cards.columns, *attached, warning.alias("warning"))


def join_glassdoor_details(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Attach the full description of each listing's detail response,
    falling back to the search payload's own description."""
    best = details.groupBy("run_id", "job_key").agg(
        F.min_by(F.struct("description", "warning"),
                 F.struct(F.col("description").isNull(), F.col("capture_id"))).alias("_d"))
    rows = listings.join(best.withColumnRenamed("job_key", "listing_id"), ["run_id", "listing_id"], "left")
    own = trimmed_or_null(F.col("listing.jobview.job.description"))
    used = F.col("_d.description").isNotNull()
    return rows.select(*listings.columns,
                       F.when(used, F.col("_d.description")).otherwise(own).alias("full_description"),
                       used.alias("detail_used"), F.col("_d.warning").alias("warning"))


def missing_details(cards: DataFrame, listings: DataFrame, captures: DataFrame, searches: DataFrame) -> DataFrame:
    """LinkedIn cards of detail-fetching runs and numeric Glassdoor listings
    without a good detail capture; ``failed`` when some detail capture exists."""
    fetching = searches.where(F.coalesce(F.col("fetch_description"), F.lit(False))).select("run_id")
    cards = (cards.join(fetching, "run_id", "left_semi")
             .select("run_id", F.lit("linkedin").alias("site"), F.col("card_id").alias("job_key")))
    listings = (listings.where(F.col("listing_id").rlike(r"^\d+$"))
                .select("run_id", F.lit("glassdoor").alias("site"), F.col("listing_id").alias("job_key")))
    wanted = cards.unionByName(listings).distinct()
    good_li = (captures_of(captures, "linkedin", "detail").where(linkedin_detail_ok())
               .select("run_id", F.lit("linkedin").alias("site"), "job_key"))
    good_gd = (scan_glassdoor_details(captures).where(F.col("description").isNotNull())
               .select("run_id", F.lit("glassdoor").alias("site"), "job_key"))
    good = good_li.unionByName(good_gd)
    tried = (captures.where((F.col("kind") == "detail") & F.col("site").isin("linkedin", "glassdoor"))
             .select("run_id", "site", "job_key").distinct().withColumn("_tried", F.lit(True)))
    missing = wanted.join(good, ["run_id", "site", "job_key"], "left_anti")
    return missing.join(tried, ["run_id", "site", "job_key"], "left").select(
        "run_id", "site", "job_key",
        F.when(F.coalesce(F.col("_tried"), F.lit(False)), "failed").otherwise("never_fetched").alias("reason"))
