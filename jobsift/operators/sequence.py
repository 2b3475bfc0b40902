"""Arrival-order operators: first-seen dedupe, per-site slicing and sorting.

Arrival order is (page_no, pos) within a run and site.  A run can hold a
large share of all rows, so nothing here puts a whole run in one task:
dedupe is a hash aggregate, ranks are built from per-page counts plus a rank
within the page, and the global sort numbers rows from per-partition counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.text import trim_ws
from jobsift.session import checkpoint_dir


def job_key(site: Column | None = None) -> Column:
    """The key that identifies a job within a run and site.

    The job URL for Indeed, the card or listing id for LinkedIn and
    Glassdoor, and for Naukri the id, else the URL.
    """
    site = F.col("site") if site is None else site
    return (F.when(site == "indeed", F.col("job_url"))
            .when(site.isin("linkedin", "glassdoor"), F.col("id"))
            .otherwise(F.coalesce(F.col("id"), F.col("job_url"))))


def posting_key() -> Column:
    """The key of a posting across runs within a site: id, else job URL."""
    return F.coalesce(F.col("id"), F.col("job_url"))


def dedupe_first_seen(rows: DataFrame, key: str = "job_key") -> DataFrame:
    """Keep the first occurrence (least page_no, pos) of each key per run and site.

    Null keys form one group.  Keys are never compared across runs or sites.
    Implemented as a hash aggregate with map-side combining rather than a
    window, so a hot run is spread over its many keys.
    """
    others = [c for c in rows.columns if c not in ("run_id", "site", key)]
    picked = rows.groupBy("run_id", "site", key).agg(
        F.min_by(F.struct(*others), F.struct("page_no", "pos")).alias("_first"))
    return picked.select("run_id", "site", key, "_first.*")


def arrival_rank(rows: DataFrame, group: list[str], page: str = "page_no", pos: str = "pos",
                 name: str = "arrival") -> DataFrame:
    """Add the 0-based place of each row within ``group`` by (page, pos).

    The place is the number of rows on earlier pages of the group plus the
    place within the page.  Only the small per-page count table is ordered
    per group, so a group holding a third of all rows never lands in one task.
    (page, pos) must be unique within the group.
    """
    per_page = rows.groupBy(*group, page).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy(page).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_page.select(*group, page,
                              F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_page_offset"))
    in_page = Window.partitionBy(*group, page).orderBy(pos)
    return (rows.withColumn("_in_page", F.row_number().over(in_page) - 1)
            .join(offsets, [*group, page])
            .withColumn(name, (F.col("_page_offset") + F.col("_in_page")).cast("long"))
            .drop("_page_offset", "_in_page"))


def slice_per_site(deduped: DataFrame, searches: DataFrame, key: str = "job_key",
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Apply each run's offset and result limit per site, in arrival order.

    Rows with a blank title do not count.  ``skip`` is the offset less the
    results the collector already skipped (start_rank); a limit of 0 or less
    keeps nothing; Glassdoor serves no rows at an offset of 900 or more.
    Runs without a search row use offset 0 and limit 15.  Output rank is the
    0-based place after the skip.
    """
    options = searches.select("run_id", "offset", "start_rank", "results_wanted")
    rows = (deduped.where(F.coalesce(trim_ws("title"), F.lit("")) != "")
            .select("run_id", "site", key, "page_no", "pos", *carry)
            .join(options, "run_id", "left"))
    ranked = arrival_rank(rows, ["run_id", "site"])
    offset = F.coalesce(F.col("offset"), F.lit(0))
    skip = F.greatest(offset - F.coalesce(F.col("start_rank"), F.lit(0)), F.lit(0))
    limit = F.coalesce(F.col("results_wanted"), F.lit(15))
    keep = ((F.col("arrival") >= skip) & (F.col("arrival") < skip + limit) & (limit > 0)
            & ~((F.col("site") == "glassdoor") & (offset >= 900)))
    return ranked.where(keep).select("run_id", "site", key, "page_no", "pos", *carry,
                                     (F.col("arrival") - skip).cast("int").alias("rank"))


def sort_order(run_first: bool = True) -> list[Column]:
    """Posting order: site, newest date first (missing last), title in Unicode
    root collation, then arrival order; led by run_id when many runs mix."""
    order = [F.col("site").asc(), F.col("date_posted").desc_nulls_last(),
             F.collate(F.col("title"), "UNICODE").asc(), F.col("page_no").asc(), F.col("pos").asc()]
    return ([F.col("run_id").asc()] if run_first else []) + order


def sort_postings(postings: DataFrame, seq: str = "seq") -> DataFrame:
    """Number rows 1..n in posting order, across the whole table.

    A range-partitioned sort, frozen with a checkpoint so the partition
    bounds cannot change between passes; each row's number is the count of
    rows in earlier partitions plus its place in its own partition.  The
    per-partition count table has one row per partition.
    """
    checkpoint_dir(postings.sparkSession)
    ordered = postings.orderBy(*sort_order()).checkpoint(eager=True)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id())
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    in_part = F.col("_idx") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(seq, (F.col("_base") + in_part + 1).cast("long"))
            .drop("_part", "_idx", "_base"))
