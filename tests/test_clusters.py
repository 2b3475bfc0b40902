"""Duplicate clusters against a brute-force union-find on hand-built rows."""

import random

from pyspark.sql import types as T

from jobsift.operators import clusters
from jobsift.operators.clusters import connected_components, duplicate_clusters

SCHEMA = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("posting_key", T.StringType()),
    T.StructField("external_apply_url", T.StringType()),
    T.StructField("job_url_direct", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("location", T.StructType([T.StructField("city", T.StringType())])),
])


def _norm(text):
    return " ".join(text.split()).lower()


def brute_force(rows):
    """Union-find over all posting pairs, the obvious way."""
    nodes = [f"{r[0]}:{r[1]}" for r in rows]
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    def linked(a, b):
        if a[2] is not None and a[2] == b[2]:
            return True
        if a[3] is not None and a[3] == b[3]:
            return True
        ta = (a[4], a[5], a[6][0])
        tb = (b[4], b[5], b[6][0])
        return None not in ta and None not in tb and tuple(map(_norm, ta)) == tuple(map(_norm, tb))

    for i in range(len(rows)):
        for j in range(i + 1, len(rows)):
            if linked(rows[i], rows[j]):
                parent[find(i)] = find(j)
    groups = {}
    for i in range(len(rows)):
        groups.setdefault(find(i), []).append(i)
    out = set()
    for members in groups.values():
        if len(members) > 1:
            cid = min((nodes[i] for i in members), key=lambda s: s.encode())
            out |= {(rows[i][0], rows[i][1], cid, len(members)) for i in members}
    return out


def test_chain_hot_link_and_odd_text(spark):
    rows = []
    # A chain of 40 postings, linked alternately by apply and direct URL:
    # many propagation rounds.
    for i in range(40):
        rows.append(("indeed", f"c{i:03d}", f"https://apply/{i // 2}", f"https://direct/{(i + 1) // 2}",
                     None, None, (None,)))
    # A hot direct URL shared by 60 postings across sites.
    for i in range(60):
        rows.append((["linkedin", "glassdoor", "naukri"][i % 3], f"h{i}", None, "https://direct/hot",
                     "Acme", f"Role {i}", ("Austin",)))
    # Text matches after trimming, lower-casing and collapsing white space,
    # including tabs and no-break spaces; a null city never links.
    rows += [
        ("indeed", "t1", None, None, "\u00a0Data\u00a0 Co ", "Data\tEngineer", ("Pune",)),
        ("naukri", "t2", None, None, "data co", "DATA ENGINEER", ("pune ",)),
        ("linkedin", "t3", None, None, "Data Co", "Data Engineer", (None,)),
        ("glassdoor", "t4", None, None, "Data Co", "Data Engineer", (None,)),
        ("indeed", "u1", "", None, None, None, (None,)),
        ("naukri", "u2", "", None, None, None, (None,)),
        ("indeed", "solo", "https://apply/solo", "https://direct/solo", "X", "Y", ("Z",)),
    ]
    # Random links among 200 postings.
    rng = random.Random(7)
    for i in range(200):
        rows.append(("glassdoor", f"r{i}", rng.choice([None, f"a{rng.randrange(60)}"]),
                     rng.choice([None, None, f"d{rng.randrange(80)}"]),
                     rng.choice([None, "Co", "co "]), rng.choice(["T", "t", " T"]),
                     (rng.choice([None, "Rome", "rome"]),)))
    got = {tuple(r) for r in duplicate_clusters(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows)
    assert ("indeed", "c000", "indeed:c000", 40) in got
    assert ("linkedin", "t3", "linkedin:t3", 2) not in got


def test_links_that_share_no_node_need_no_labels_spread(spark, monkeypatch):
    monkeypatch.setattr(clusters, "spread_labels", None)
    # One link is held once, one has a node that comes twice, one is null.
    rows = [(5, "a"), (3, "a"), (3, "a"), (7, "b"), (9, "b"), (8, "b"), (4, "lone"), (6, None), (2, None)]
    got = connected_components(spark.createDataFrame(rows, "node long, link string"))
    assert sorted(map(tuple, got.collect())) == [(3, 3), (5, 3), (7, 7), (8, 7), (9, 7)]


def test_links_that_meet_in_nodes_are_one_component(spark):
    # "c" joins "a" and "b"; "d" stands alone beside them.
    rows = [(5, "a"), (3, "a"), (7, "b"), (9, "b"), (5, "c"), (9, "c"), (8, "d"), (4, "d")]
    got = connected_components(spark.createDataFrame(rows, "node long, link string"))
    assert sorted(map(tuple, got.collect())) == [(3, 3), (4, 4), (5, 3), (7, 3), (8, 4), (9, 3)]
