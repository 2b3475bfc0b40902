"""Page cuts, arrival ranks and merges against brute-force Python."""

import random
from datetime import datetime
from jobsift.operators.pages import cut_page_sequences
from jobsift.operators.sequence import arrival_rank
from jobsift.schemas import JOB_POSTS

CAPS = {"linkedin": 40, "glassdoor": 30, "naukri": 50}


def brute_cut(pages):
    """Walk each run-site's pages in order, as a collector would."""
    out = []
    by_key = {}
    for p in sorted(pages, key=lambda p: (p["run_id"], p["site"], p["page_no"], p["capture_id"])):
        by_key.setdefault((p["run_id"], p["site"]), {}).setdefault(p["page_no"], p)
    for (run, site), seq in by_key.items():
        expected, reason, stop_page = 1, "end", None
        last = max(seq)
        while True:
            cap = CAPS.get(site)
            if cap is not None and expected > cap:
                reason, stop_page = "cap", expected
                break
            if expected not in seq:
                if expected < last:
                    reason, stop_page = "gap", expected
                break
            p = seq[expected]
            if p["failed"] or p["n_jobs"] == 0:
                reason, stop_page = ("failed" if p["failed"] else "empty"), expected
                break
            out.append((run, site, expected, True, None))
            if site == "indeed" and p["next_cursor"] is None:
                reason, stop_page = "no_cursor", expected
                break
            if site == "naukri" and p["n_jobs"] < 20:
                reason, stop_page = "short_page", expected
                break
            expected += 1
        out.append((run, site, stop_page, False, reason))
    return sorted(out, key=str)


def test_cut_page_sequences_matches_walk(spark):
    rng = random.Random(7)
    pages, cid = [], 0
    for run in range(40):
        site = rng.choice(["indeed", "linkedin", "glassdoor", "naukri"])
        n = rng.choice([1, 3, 8, 35, 45, 55])
        for page in range(1, n + 1):
            if rng.random() < 0.05:
                continue
            for _ in range(2 if rng.random() < 0.05 else 1):
                cid += 1
                pages.append({"capture_id": cid, "run_id": f"r{run}", "site": site, "page_no": page,
                              "failed": rng.random() < 0.03, "n_jobs": rng.choice([0] + [25] * 30 + [10] * 2),
                              "next_cursor": None if rng.random() < 0.03 else "c", "error": None})
    df = spark.createDataFrame(pages, "capture_id long, run_id string, site string, page_no int, "
                                      "failed boolean, n_jobs long, next_cursor string, error string")
    got = sorted((tuple(r) for r in cut_page_sequences(df).collect()), key=str)
    assert got == brute_cut(pages)


def test_arrival_rank_matches_sort(spark):
    rng = random.Random(3)
    rows = [(f"r{rng.randrange(3)}", "indeed", rng.randrange(1, 6), i) for i in range(300)]
    df = spark.createDataFrame(rows, "run_id string, site string, page_no int, pos int")
    got = {(r["run_id"], r["page_no"], r["pos"]): r["arrival"]
           for r in arrival_rank(df, ["run_id", "site"]).collect()}
    for run in {r[0] for r in rows}:
        ordered = sorted((p, q) for (x, _, p, q) in rows if x == run)
        assert [got[(run, p, q)] for p, q in ordered] == list(range(len(ordered)))
