"""Saved searches: cleaning, per-site constraints, Indeed country domains
and the place each Glassdoor run searched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import trim_ws, trimmed_or_null
from jobsift.schemas import DESCRIPTION_FORMATS, JOB_TYPES, SITES
from jobsift.sources.captures import succeeded


def requested_sites(sites: Column) -> Column:
    """Null means all four sites; otherwise distinct names in first order."""
    return F.when(sites.isNull(), F.array(*[F.lit(s) for s in SITES])).otherwise(F.array_distinct(sites))


def _bad_input() -> Column:
    sites = requested_sites(F.col("sites"))
    return (F.col("search_term").isNull() | (F.col("search_term") == "")
            | F.exists(sites, lambda s: ~F.coalesce(s.isin(*SITES), F.lit(False)))
            | (F.col("job_type").isNotNull() & ~F.col("job_type").isin(*JOB_TYPES))
            | (F.col("description_format").isNotNull() & ~F.col("description_format").isin(*DESCRIPTION_FORMATS))
            | (F.col("hours_old") < 0) | (F.col("offset") < 0) | (F.col("start_rank") < 0)
            | (F.col("results_wanted") < 1))


def _conflict() -> Column:
    recency = F.col("hours_old").isNotNull()
    type_or_remote = F.col("job_type").isNotNull() | F.coalesce(F.col("is_remote"), F.lit(False))
    easy = F.coalesce(F.col("easy_apply"), F.lit(False))
    groups = recency.cast("int") + type_or_remote.cast("int") + easy.cast("int")
    return (((F.col("site") == "indeed") & (groups > 1))
            | ((F.col("site") == "linkedin") & recency & easy))


def prepare_searches(searches: DataFrame) -> DataFrame:
    """One row per search and requested site, defaults applied, with the
    input issue (if any) as ``code`` and ``severity``."""
    rows = searches.select("*", F.posexplode(requested_sites(F.col("sites"))).alias("site_pos", "site"))
    bad = F.coalesce(_bad_input(), F.lit(False))
    strict = F.coalesce(F.col("strict"), F.lit(False))
    code = F.when(bad, F.lit("INVALID_INPUT")).when(_conflict(), F.lit("UNSUPPORTED_COMBINATION"))
    severity = (F.when(bad, F.lit("error"))
                .when(code.isNotNull(), F.when(strict, F.lit("error")).otherwise(F.lit("warning"))))
    return rows.select(
        "run_id", "site", "site_pos", "search_term",
        F.upper(F.coalesce(F.col("country"), F.lit("USA"))).alias("country"),
        F.coalesce(F.col("results_wanted"), F.lit(15)).alias("results_wanted"),
        F.coalesce(F.col("offset"), F.lit(0)).alias("offset"),
        F.coalesce(F.col("description_format"), F.lit("markdown")).alias("description_format"),
        F.coalesce(F.col("is_remote"), F.lit(False)).alias("is_remote"),
        F.coalesce(F.col("easy_apply"), F.lit(False)).alias("easy_apply"),
        strict.alias("strict"), code.alias("code"), severity.alias("severity"))


# Indeed country aliases: the subdomain and country code each one names.
INDEED_COUNTRIES = {
    "USA": ("www", "US"), "US": ("www", "US"), "UNITED STATES": ("www", "US"),
    "UK": ("uk", "GB"), "UNITED KINGDOM": ("uk", "GB"),
    "CANADA": ("ca", "CA"), "CA": ("ca", "CA"),
    "INDIA": ("in", "IN"), "IN": ("in", "IN"),
    "MEXICO": ("mx", "MX"), "MX": ("mx", "MX"),
    "GERMANY": ("de", "DE"), "DE": ("de", "DE"),
    "FRANCE": ("fr", "FR"), "FR": ("fr", "FR"),
}


def country_key(country: Column) -> Column:
    return F.upper(trim_ws(F.coalesce(country, F.lit("USA"))))


def country_domains(key: Column) -> tuple[Column, Column]:
    """(subdomain, country code) of an Indeed country key.  Unlisted names
    use their first two letters A-Z, or ``us`` when there are none."""
    pairs = F.create_map(*[F.lit(x) for k, (sub, code) in INDEED_COUNTRIES.items()
                           for x in (k, F.struct(F.lit(sub).alias("sub"), F.lit(code).alias("code")))])
    known = F.element_at(pairs, key)
    letters = F.substring(F.regexp_replace(key, "[^A-Z]", ""), 1, 2)
    fallback = F.when(letters != "", F.lower(letters)).otherwise(F.lit("us"))
    sub = F.coalesce(known["sub"], fallback)
    return sub, F.coalesce(known["code"], F.upper(fallback))


def join_country_domains(searches: DataFrame) -> DataFrame:
    key = country_key(F.col("country"))
    sub, code = country_domains(key)
    return searches.select("run_id", key.alias("country_key"), code.alias("country_code"),
                           F.concat(F.lit("https://"), sub, F.lit(".indeed.com")).alias("base_url"))


GLASSDOOR_REMOTE_PLACE = "11047"
PLACE_TYPES = {"C": "CITY", "S": "STATE", "N": "COUNTRY",
               "CITY": "CITY", "STATE": "STATE", "COUNTRY": "COUNTRY"}


def join_search_locations(searches: DataFrame, lookups: DataFrame) -> DataFrame:
    """Place id and type of each Glassdoor run, or a warning.

    ``lookups`` is the first place-lookup capture per run
    (jobsift.sources.captures.scan_glassdoor_locations).
    """
    wants = searches.where(F.coalesce(F.array_contains(requested_sites(F.col("sites")), "glassdoor"),
                                      F.lit(False)))
    rows = wants.select("run_id", "is_remote", "location").join(lookups, "run_id", "left")
    anywhere = F.coalesce(F.col("is_remote"), F.lit(False)) | (F.coalesce(trim_ws("location"), F.lit("")) == "")
    place_type = F.element_at(F.create_map(*[F.lit(x) for kv in PLACE_TYPES.items() for x in kv]),
                              F.upper(trim_ws("location_type")))
    place_id = trimmed_or_null(F.col("location_id"))
    good_id = F.coalesce(place_id.rlike(r"^\d+$"), F.lit(False))
    ok = F.col("status").between(200, 299) & F.col("error_name").isNull()
    warning = (F.when(F.col("capture_id").isNull(), F.lit("glassdoor location lookup missing"))
               .when(F.col("status") == 403, F.lit("glassdoor location lookup forbidden (HTTP 403)"))
               .when(~F.coalesce(ok, F.lit(False)), F.lit("glassdoor location lookup failed"))
               .when(F.col("location_type").isNull() & F.col("location_id").isNull(),
                     F.lit("glassdoor location not found"))
               .when(place_type.isNull(), F.lit("glassdoor location type not recognised"))
               .when(~good_id, F.lit("glassdoor location id not valid")))
    return rows.select(
        "run_id",
        F.when(anywhere, F.lit(GLASSDOOR_REMOTE_PLACE)).when(warning.isNull(), place_id).alias("location_id"),
        F.when(anywhere, F.lit("STATE")).when(warning.isNull(), place_type).alias("location_type"),
        F.when(~anywhere, warning).alias("warning"))
