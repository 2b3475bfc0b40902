"""Page sequences: which captured search pages a run actually used.

A run reads pages 1, 2, ... of a site until a stop: a failed or empty page,
a missing page number, Indeed's missing next cursor, Naukri's short page, or
a site's page cap.  Every stop is decided by one page (or one missing page)
on its own, so the first stop is a ``min`` per run and site: a hash
aggregate that a hot run only feeds partial minima.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Highest page a site's collector asks for (LinkedIn: start position
# 25 x (page - 1) below 1,000; Glassdoor 30 pages of 30; Naukri 50 of 20).
PAGE_CAPS = {"linkedin": 40, "glassdoor": 30, "naukri": 50}
NAUKRI_PAGE_SIZE = 20

# Order among stops that end the sequence at the same place: a page that
# ends it after itself wins over anything about the next page.
_AFTER, _CAP, _GAP, _AT, _END = 0, 1, 2, 3, 4


def _cap() -> Column:
    cap = None
    for site, n in PAGE_CAPS.items():
        cap = F.when(F.col("site") == site, F.lit(n)) if cap is None else cap.when(F.col("site") == site, F.lit(n))
    return cap


def _stop(stop_at: Column, rank: int, reason: str, page_no: Column) -> Column:
    return F.struct(stop_at.alias("stop_at"), F.lit(rank).alias("rank"), F.lit(reason).alias("reason"),
                    page_no.cast("int").alias("page_no"))


def cut_page_sequences(page_status: DataFrame) -> DataFrame:
    """Kept pages (kept true) and one stop row per run and site (kept false)."""
    key = ["run_id", "site"]
    pages = (page_status.where(F.col("page_no").isNotNull())
             .groupBy(*key, "page_no")
             .agg(F.min_by(F.struct("failed", "n_jobs", "next_cursor"), F.col("capture_id")).alias("_p"))
             .select(*key, "page_no", "_p.*"))
    p = F.col("page_no")
    at_stop = (F.when(F.col("failed"), _stop(p, _AT, "failed", p))
               .when(F.col("n_jobs") == 0, _stop(p, _AT, "empty", p)))
    after_stop = (F.when((F.col("site") == "indeed") & F.col("next_cursor").isNull(),
                         _stop(p + 1, _AFTER, "no_cursor", p))
                  .when((F.col("site") == "naukri") & (F.col("n_jobs") < NAUKRI_PAGE_SIZE),
                        _stop(p + 1, _AFTER, "short_page", p)))
    local = pages.select(*key, F.explode(F.array_compact(F.array(at_stop, after_stop))).alias("s"))

    bounds = pages.groupBy(*key).agg(F.max("page_no").alias("_max"))
    capped = bounds.where(_cap().isNotNull()).select(
        *key, F.explode(F.array(_stop(_cap() + 1, _CAP, "cap", _cap() + 1))).alias("s"))
    ends = bounds.select(*key, _stop(F.col("_max") + 1, _END, "end", F.lit(None)).alias("s"))
    # A gap is a missing page below the highest captured one: page m where
    # m - 1 is captured (or m = 1) and m itself is not.
    starts = pages.select(*key, (p + 1).alias("m")).unionByName(bounds.select(*key, F.lit(1).alias("m")))
    missing = (starts.join(pages.select(*key, F.col("page_no").alias("m")), [*key, "m"], "left_anti")
               .join(bounds, key).where(F.col("m") < F.col("_max")))
    gaps = missing.select(*key, _stop(F.col("m"), _GAP, "gap", F.col("m")).alias("s"))

    first = (local.unionByName(capped).unionByName(ends).unionByName(gaps)
             .groupBy(*key).agg(F.min("s").alias("s")))
    kept = (pages.join(first, key)
            .where(F.col("page_no") < F.col("s.stop_at"))
            .select(*key, "page_no", F.lit(True).alias("kept"), F.lit(None).cast("string").alias("stop_reason")))
    stops = first.select(*key, F.col("s.page_no").alias("page_no"), F.lit(False).alias("kept"),
                         F.col("s.reason").alias("stop_reason"))
    return kept.unionByName(stops)
