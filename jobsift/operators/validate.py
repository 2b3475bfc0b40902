"""Posting validation: every failed check is listed, row by row.

One bad value never rejects other rows: rows with reasons go to a rejects
table and the rest to the postings table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.schemas import DESCRIPTION_FORMATS, JOB_TYPES, PAY_INTERVALS, SALARY_SOURCES, SITES

# Schemes whose URLs must name a host.
WEB_SCHEMES = ["http", "https", "ws", "wss", "ftp"]
SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
# Characters a host may not contain.
FORBIDDEN_HOST = r"[\s#%/:<>?@\[\\\]^|]"
IPV6_HOST = r"^\[[0-9A-Fa-f:.]*:[0-9A-Fa-f:.]*\]$"
# The start of a URL that needs no further check: a plain host, then a path or nothing.
PLAIN_URL = r"^https?://[A-Za-z0-9.\-]+(?:/|$)"
EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[A-Za-z]{2,}$"


def is_absolute_url(c: Column) -> Column:
    """Whether a standard (WHATWG-style) URL parser accepts ``c`` as absolute.

    A scheme is required; web schemes also need a non-empty host free of
    forbidden characters and an optional numeric port.  Other schemes
    (``mailto:``, ``htp:``) accept any remainder, as browsers do.  Most URLs
    have a plain host, which one look tells.
    """
    u = F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    scheme = F.lower(F.regexp_extract(u, SCHEME, 1))
    authority = F.regexp_extract(u, SCHEME + r"[/\\]*([^/\\?#]*)", 2)
    host_port = F.regexp_replace(authority, r"^.*@", "")
    host = F.regexp_replace(host_port, r":\d*$", "")
    port = F.regexp_extract(host_port, r":0*(\d*)$", 1)
    port_ok = (host == host_port) | (F.length(port) <= 5) & (F.coalesce(port.try_cast("int"), F.lit(0)) <= 65535)
    host_ok = (host != "") & ~host.rlike(FORBIDDEN_HOST) | host.rlike(IPV6_HOST)
    web_ok = host_ok & port_ok
    return c.rlike(PLAIN_URL) | u.rlike(SCHEME) & (~scheme.isin(*WEB_SCHEMES) | web_ok)


def _bad_url(c: Column, required: bool = False) -> Column:
    bad = c.isNotNull() & ~is_absolute_url(c)
    return (c.isNull() | bad) if required else bad


def _not_finite(c: Column) -> Column:
    return c.isNotNull() & (F.isnan(c) | (F.abs(c) == float("inf")))


def reject_reasons() -> Column:
    """Names of the failed checks, in a fixed order; empty when valid."""
    comp = F.col("compensation")
    checks = [
        ("site", ~F.coalesce(F.col("site").isin(*SITES), F.lit(False))),
        ("title", F.col("title").isNull()),
        ("job_url", _bad_url(F.col("job_url"), required=True)),
        ("company_url", _bad_url(F.col("company_url"))),
        ("company_logo", _bad_url(F.col("company_logo"))),
        ("job_url_direct", _bad_url(F.col("job_url_direct"))),
        ("external_apply_url", _bad_url(F.col("external_apply_url"))),
        ("description_format", F.col("description_format").isNotNull()
         & ~F.col("description_format").isin(*DESCRIPTION_FORMATS)),
        ("job_type", F.exists(F.coalesce(F.col("job_type"), F.array().cast("array<string>")),
                              lambda t: ~F.coalesce(t.isin(*JOB_TYPES), F.lit(False)))),
        ("interval", comp["interval"].isNotNull() & ~comp["interval"].isin(*PAY_INTERVALS)),
        ("salary_source", comp["salary_source"].isNotNull()
         & ~comp["salary_source"].isin(*SALARY_SOURCES)),
        ("numbers", _not_finite(F.col("company_rating")) | _not_finite(comp["min_amount"])
         | _not_finite(comp["max_amount"])),
        ("emails", F.exists(F.coalesce(F.col("emails"), F.array().cast("array<string>")),
                            lambda e: ~F.coalesce(e.rlike(EMAIL_PATTERN), F.lit(False)))),
    ]
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                     for name, cond in checks]))


def validate_postings(postings: DataFrame) -> DataFrame:
    """Add ``reasons`` and ``valid`` to every row."""
    return (postings.withColumn("reasons", reject_reasons())
            .withColumn("valid", F.size("reasons") == 0))


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the check columns, rejected rows with reasons)."""
    return (checked.where("valid").drop("valid", "reasons"),
            checked.where(~F.col("valid")).drop("valid"))
