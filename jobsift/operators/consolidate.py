"""One record for each real job, merged from all postings of it.

Postings of the same job differ in what they tell: one site has the pay, another
the full description.  Each field is taken from the posting captured last among
those that fill it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import null_if_blank

#: Fields merged one by one; a struct is taken whole.
MERGED_TEXTS = ["title", "company", "description"]
MERGED_VALUES = ["location", "compensation", "date_posted"]


def consolidate_jobs(current: DataFrame, clusters: DataFrame) -> DataFrame:
    """Merge current postings by cluster; a posting in none is a job of its own.

    ``current`` holds one row per (site, posting_key), ``clusters`` those of
    ``duplicate_clusters``.  Equally late postings go by the least
    ``site:posting_key`` in byte order.  Every posting counts in exactly one
    job, so ``postings`` adds up to the rows of ``current``."""
    node = F.concat_ws(":", "site", "posting_key")
    member = clusters.select("site", "posting_key", "cluster_id")
    rows = (current.join(member, ["site", "posting_key"], "left")
            .withColumns({"job_id": F.coalesce("cluster_id", node), "_age": F.struct(-F.unix_micros("captured_at"), node)}))

    def latest(field: str, value: F.Column) -> F.Column:
        # Rows whose order is null take no part.
        return F.min_by(F.col(field), F.when(value.isNotNull(), F.col("_age"))).alias(field)

    fields = {f: latest(f, null_if_blank(f)) for f in MERGED_TEXTS} | {f: latest(f, F.col(f)) for f in MERGED_VALUES}
    order = ["title", "company", "location", "description", "compensation", "date_posted"]
    return rows.groupBy("job_id").agg(
        *(fields[f] for f in order), F.array_sort(F.collect_set("site")).alias("sites"),
        F.array_sort(F.collect_set("job_url")).alias("job_urls"), F.count("*").alias("postings"),
        F.min("first_seen_at").alias("first_seen_at"), F.max("captured_at").alias("last_seen_at"))
