"""Posting fields derived per site: places, dates, URLs, job types, remote
flags, work mode, skills and employer attributes.  All native Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.functions.pay import NOT_WORD, finite_number
from jobsift.functions.text import (WS_CLASS, col_of, empty_to_null, regex_group, round_half_up,
                                    trim_ws, trimmed_or_null)
from jobsift.schemas import JOB_TYPES

# ------------------------------------------------------------------ places


def _location(country: Column, city: Column, state: Column, display: Column) -> Column:
    return F.struct(country.alias("country"), city.alias("city"), state.alias("state"),
                    display.alias("display"))


def comma_parts(label: Column) -> Column:
    return F.filter(F.transform(F.split(label, ","), trim_ws), lambda p: p != "")


def split_comma_location(label: Column | str, remote_is_none: bool = False) -> Column:
    """City, state and the remaining parts as country; display is the
    trimmed label.  No parts (or ``Remote`` when asked) gives null."""
    label = col_of(label)
    parts = comma_parts(label)
    country = F.when(F.size(parts) > 2, F.array_join(F.slice(parts, F.lit(3), F.size(parts)), ", "))
    loc = _location(country, F.get(parts, 0), F.get(parts, 1), trimmed_or_null(label))
    empty = label.isNull() | (F.size(parts) == 0)
    if remote_is_none:
        empty = empty | (F.lower(trim_ws(label)) == "remote")
    return F.when(~empty, loc)


def naukri_location(label: Column | str) -> Column:
    """City is the first comma part cut at '/', state the second; the
    country is always INDIA, also without a label."""
    label = col_of(label)
    parts = comma_parts(label)
    city = trimmed_or_null(F.split(F.get(parts, 0), "/").getItem(0))
    return _location(F.lit("INDIA"), city, empty_to_null(F.get(parts, 1)), trimmed_or_null(label))


def indeed_location(loc: Column | str) -> Column:
    loc = col_of(loc)
    return F.when(loc.isNotNull(), _location(
        empty_to_null(loc["countryCode"]), empty_to_null(loc["city"]),
        empty_to_null(loc["admin1Code"]), empty_to_null(loc["formatted"]["long"])))


def first_placeholder(placeholders: Column, kind: str) -> Column:
    """Label of the first placeholder of a type (type compared ignoring case)."""
    return F.get(F.filter(placeholders, lambda p: F.lower(p["type"]) == kind), 0)["label"]


# ------------------------------------------------------------------ dates

DAY_MICROS = 86_400_000_000
MAX_MILLIS = 253_402_300_799_999   # 9999-12-31T23:59:59.999Z


def millis_to_ts(millis: Column) -> Column:
    return F.when(millis.between(-62_135_596_800_000, MAX_MILLIS), F.timestamp_millis(millis.cast("long")))


def to_millis_precision(ts: Column) -> Column:
    return F.timestamp_millis(F.unix_millis(ts))


def iso_date(text: Column | str) -> Column:
    """An ISO date or date-time; text without a zone is read as UTC."""
    text = trim_ws(text)
    zoned = text.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    naive = text.try_cast("timestamp_ntz").cast("string")
    return to_millis_precision(F.when(zoned, text.try_cast("timestamp")).otherwise(
        (F.concat(naive, F.lit("Z"))).try_cast("timestamp")))


def days_before(as_of: Column, days: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(as_of) - days.cast("long") * F.lit(DAY_MICROS))


def glassdoor_posted(age_days: Column, as_of: Column) -> Column:
    """``as_of`` minus the rounded age in days; null for a negative age."""
    days = round_half_up(age_days)
    return F.when(age_days.isNotNull() & (age_days >= 0) & (days < 3_000_000),
                  to_millis_precision(days_before(as_of, days)))


# Relative ages in Naukri footers: pattern and length of one unit in minutes.
NAUKRI_AGES = [
    (r"(\d+)" + WS_CLASS + r"*(minute|min)" + NOT_WORD, 1),
    (r"(\d+)" + WS_CLASS + r"*(hour|hr)" + NOT_WORD, 60),
    (r"(\d+)" + WS_CLASS + r"*days?" + NOT_WORD, 60 * 24),
    (r"(\d+)" + WS_CLASS + r"*weeks?" + NOT_WORD, 60 * 24 * 7),
    (r"(\d+)" + WS_CLASS + r"*months?" + NOT_WORD, 60 * 24 * 30),
]


def naukri_posted(footer: Column, created: Column, as_of: Column) -> Column:
    """Today-like labels give ``as_of``; else N units back by the first
    matching pattern; else ``createdDate`` (milliseconds above 1e12,
    seconds otherwise)."""
    label = F.lower(trim_ws(footer))
    now = label.contains("today") | label.contains("just now") | label.contains("few hours")
    expr = F.when(now, to_millis_precision(as_of))
    for pattern, minutes in NAUKRI_AGES:
        n = (F.regexp_extract(label, pattern, 1)).try_cast("long")
        back = F.timestamp_micros(F.unix_micros(as_of) - n * F.lit(minutes * 60_000_000))
        expr = expr.when(label.rlike(pattern) & (n < 10_000_000), to_millis_precision(back))
    number = finite_number(created)
    created_ts = millis_to_ts(F.when(number > 1e12, number).otherwise(number * 1000))
    return expr.otherwise(F.when(trim_ws(created) != "", to_millis_precision(created_ts)))


# ------------------------------------------------------------------ URLs

def join_url(base: Column | str, path: Column) -> Column:
    base = F.lit(base) if isinstance(base, str) else base
    return F.concat(base, path)


def strip_query(url: Column) -> Column:
    """The URL without its query; the fragment stays."""
    return F.regexp_replace(url, r"\?[^#]*", "")


def resolve_url(link: Column, base: str) -> Column:
    """Resolve a link against ``base`` (https://host): absolute links stay,
    ``//host/...`` takes https, ``/path`` and bare paths go under the base."""
    link = trim_ws(link)
    return (F.when(link.isNull() | (link == ""), F.lit(None).cast("string"))
            .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), link)
            .when(link.startswith("//"), F.concat(F.lit("https:"), link))
            .when(link.startswith("/"), F.concat(F.lit(base), link))
            .otherwise(F.concat(F.lit(base + "/"), link)))


def url_host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#:@]*@)?([^/?#:]*)", 2))


def decode_component(text: Column) -> Column:
    """Percent-decode like decodeURIComponent, keeping the raw text when
    decoding fails (bad escapes or invalid UTF-8); ``+`` stays ``+``."""
    decoded = F.try_url_decode(F.regexp_replace(text, r"\+", "%2B"))
    broken = decoded.isNull() | (decoded.contains("\ufffd") & ~text.contains("\ufffd"))
    return F.when(broken, text).otherwise(decoded)


def linkedin_apply_url(apply_code: Column | str) -> Column:
    code = col_of(apply_code)
    raw = regex_group(code, r'\?url=([^"]*)', 1)
    return decode_component(raw)


def glassdoor_apply_url(job_link: Column | str, base: str = "https://www.glassdoor.com") -> Column:
    resolved = resolve_url(col_of(job_link), base)
    host = url_host(resolved)
    return F.when((host != "") & ~host.contains("glassdoor."), resolved)


# ------------------------------------------------------------------ labels

REMOTE_WORDS = ["remote", "work from home", "wfh"]


def has_remote_word(text: Column) -> Column:
    low = F.lower(F.coalesce(text, F.lit("")))
    out = None
    for w in REMOTE_WORDS:
        out = low.contains(w) if out is None else out | low.contains(w)
    return out


def joined_text(*parts: Column) -> Column:
    return F.concat_ws(" ", *[F.coalesce(p, F.lit("")) for p in parts])


def normalize_label(label: Column, underscores: bool = False) -> Column:
    return F.regexp_replace(F.lower(label), "[ \\-_]" if underscores else "[ \\-]", "")


def indeed_job_types(attributes: Column) -> Column:
    labels = F.transform(F.coalesce(attributes, F.array()), lambda a: normalize_label(a["label"]))
    found = F.array_distinct(F.filter(labels, lambda x: x.isin(*JOB_TYPES)))
    return F.when(F.size(found) > 0, found)


def linkedin_job_types(employment_type: Column) -> Column:
    label = normalize_label(employment_type)
    mapped = F.when(label.isin(*JOB_TYPES), label).when(label == "temporary", F.lit("contract"))
    return F.when(mapped.isNotNull(), F.array(mapped))


def naukri_job_types(span_text: Column, description_text: Column) -> Column:
    source = F.when(trim_ws(span_text) != "", trim_ws(span_text)).otherwise(description_text)
    label = normalize_label(source, underscores=True)
    first = None
    for t in JOB_TYPES:
        first = F.when(label.contains(t), F.lit(t)) if first is None else first.when(label.contains(t), F.lit(t))
    return F.when(first.isNotNull(), F.array(first))


def naukri_work_mode(location: Column, title: Column, description: Column) -> Column:
    text = F.lower(joined_text(location, title, description))
    return (F.when(text.contains("hybrid"), F.lit("Hybrid"))
            .when(has_remote_word(text), F.lit("Remote"))
            .when(description.isNull() | (description == ""), F.lit(None).cast("string"))
            .otherwise(F.lit("Work from office")))


# ------------------------------------------------------------------ skills and employers

def split_skills(tags: Column | str) -> Column:
    """A JSON array of strings or a comma-separated string, as a clean list:
    trimmed, blanks dropped, repeats removed (case-sensitive), in order."""
    tags = col_of(tags)
    as_array = F.from_json(tags, "array<string>")
    items = F.when(as_array.isNotNull() & trim_ws(tags).startswith("["), as_array).otherwise(F.split(tags, ","))
    clean = F.array_distinct(F.filter(F.transform(items, trim_ws), lambda s: s.isNotNull() & (s != "")))
    return F.when(tags.isNotNull() & (F.size(clean) > 0), clean)


def indeed_industry(industry: Column) -> Column:
    cleaned = F.translate(F.regexp_replace(industry, r"(?s)^(.*?)Iv1", "$1"), "_", " ")
    return trimmed_or_null(cleaned)


def whole_count(text: Column) -> Column:
    """A count given as a number or numeric text, rounded half up; blank is 0."""
    return round_half_up(finite_number(text)).cast("long")
