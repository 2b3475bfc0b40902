"""Duplicate clusters: postings that are the same job, found by shared links.

Two postings are linked when they share a link value (an apply URL, a direct
job URL, or a normalized company/title/city text).  Clusters are the
connected components of these links.

The graph is kept bipartite, posting to link value, and never expanded into
posting pairs: a link value shared by a third of all postings stays one
group of an aggregate instead of a quadratic pair list.  A link value whose
postings hold no other is a whole component at once.  Only values that meet in
a posting go on to min-label propagation with pointer jumping, each round a few
aggregates and joins on a checkpointed label table, until no label changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import collapse_ws
from jobsift.session import materialize


def text_key(*cols: str) -> F.Column:
    """Normalized text of several columns for equality: each trimmed,
    lower-cased and with inner white space collapsed; null when any is null."""
    key = F.concat_ws("\u0000", *[F.lower(collapse_ws(c)) for c in cols])
    return F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]), key)


def posting_links(postings: DataFrame) -> DataFrame:
    """(node, link) memberships of each posting: its apply URL, its direct
    job URL and its company/title/city text, each tagged by kind."""
    node = F.concat_ws(":", "site", "posting_key")
    text = text_key("company", "title", "_city")
    links = F.array(
        F.when(F.col("external_apply_url").isNotNull(), F.concat(F.lit("apply\u0000"), "external_apply_url")),
        F.when(F.col("job_url_direct").isNotNull(), F.concat(F.lit("direct\u0000"), "job_url_direct")),
        F.when(text.isNotNull(), F.concat(F.lit("text\u0000"), text)))
    rows = postings.select(node.alias("node"), "external_apply_url", "job_url_direct", "company",
                           "title", F.col("location.city").alias("_city"))
    return rows.select("node", F.explode(links).alias("link")).where(F.col("link").isNotNull())


def shared_links(memberships: DataFrame) -> DataFrame:
    """Memberships of links held by two or more nodes; a link held by one
    node cannot join anything.  Each link is named by its least node, which is
    shorter than a URL and joins the same nodes."""
    least = memberships.groupBy("link").agg(F.min("node").alias("_least"), F.count(F.lit(1)).alias("_n"))
    return (memberships.join(least.where("_n > 1").select("link", "_least"), "link")
            .select("node", F.col("_least").alias("link")))


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each node of a (node, link) graph that shares a link with the least
    node of its component, in byte order: (node, component).

    A node with one link belongs to that link's component.  So links make up a
    smaller graph, joined by the nodes that hold several, and only that graph
    needs labels spread over it."""
    edges = materialize(shared_links(materialize(memberships.select("node", "link"))))
    nodes = materialize(edges.groupBy("node").agg(F.min("link").alias("component"), F.max("link").alias("_last")))
    several = nodes.where(F.col("component") != F.col("_last")).select("node")
    if several.isEmpty():
        return nodes.drop("_last")
    merged = spread_labels(edges.join(several, "node").select(F.col("link").alias("node"), F.col("node").alias("link")))
    return (nodes.join(merged.select(F.col("node").alias("component"), "label"), "component", "left")
            .select("node", F.coalesce("label", "component").alias("component")))


def spread_labels(memberships: DataFrame) -> DataFrame:
    """Label each node of a (node, link) graph with the least node that links
    lead to: (node, label).

    Each round: a link's label is the least label of its nodes (a hash
    aggregate, so a hot link only feeds partial aggregates); a node's label
    becomes the least label of its links; then each node takes its label's
    own label (pointer jumping), which halves chains.  Labels only decrease
    and always name a node of the same component, so the fixed point is the
    least node of each component.  Every round's labels are checkpointed.
    """
    edges = materialize(memberships.select("node", "link"))
    labels = materialize(edges.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        link_label = (edges.join(labels, "node").groupBy("link")
                      .agg(F.min("label").alias("link_label")))
        proposed = (edges.join(link_label, "link").groupBy("node")
                    .agg(F.min("link_label").alias("label")))
        target = proposed.select(F.col("node").alias("_target"), F.col("label").alias("_target_label"))
        jumped = (proposed.join(target, proposed["label"] == target["_target"], "left")
                  .select("node", F.least("label", F.coalesce("_target_label", "label")).alias("label")))
        new_labels = materialize(jumped)
        changed = (new_labels.join(labels.withColumnRenamed("label", "_old"), "node")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = new_labels
        if changed == 0:
            return labels


def duplicate_clusters(postings: DataFrame) -> DataFrame:
    """One row per posting in a cluster of two or more:
    (site, posting_key, cluster_id, cluster_size).

    ``postings`` holds one row per (site, posting_key) with external_apply_url,
    job_url_direct, company, title and location.  cluster_id is the least
    ``site:posting_key`` of the cluster in byte order.
    """
    components = connected_components(posting_links(postings))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    # Site names hold no ':', so the node splits back at its first ':'.
    site = F.substring_index("node", ":", 1)
    posting_key = F.col("node").substr(F.length(site) + 2, F.length("node"))
    return (components.join(sizes.where("cluster_size > 1"), "component")
            .select(site.alias("site"), posting_key.alias("posting_key"),
                    F.col("component").alias("cluster_id"), "cluster_size"))
