"""Text helpers with JavaScript-like white space rules.

Spark's ``trim`` removes only the ASCII space and Java's ``\\s`` misses the
no-break space, so trimming, blank checks and collapsing use an explicit set
of white space characters: ASCII white space, the no-break and other Unicode
space separators, line and paragraph separators, and the byte-order mark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space characters of ECMAScript's trim and \s, as literal text.
WHITE_SPACE = ("\t\n\u000b\u000c\r \u00a0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000\ufeff")

# The same set as a Java regular-expression character class.
WS_CLASS = r"[\t\n\x0B\f\r \u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim white space (the full set above) from both ends."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def null_if_blank(c: Column | str) -> Column:
    """Null for null, empty or white-space-only text; the text otherwise."""
    c = col_of(c)
    return F.when(trim_ws(c) != "", c)


def trimmed_or_null(c: Column | str) -> Column:
    """Trimmed text, null when nothing remains."""
    t = trim_ws(c)
    return F.when(t != "", t)


def collapse_ws(c: Column | str) -> Column:
    """Replace every run of white space with one space and trim."""
    return trim_ws(F.regexp_replace(col_of(c), WS_CLASS + "+", " "))


def empty_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c != "", c)


def regex_group(c: Column | str, pattern: str, idx: int = 1) -> Column:
    """First match of ``pattern`` (group ``idx``), null when it does not match.

    ``regexp_extract`` returns an empty string both for no match and for an
    empty group, so the match is tested with ``rlike`` first.
    """
    c = col_of(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, idx))


def round_half_up(c: Column) -> Column:
    """Round to a whole number with halves toward positive infinity.

    Values beyond 2^53 (already whole) and non-finite values pass through;
    ``floor`` would saturate them at the long range.
    """
    return F.when(F.abs(c) < 9.0e15, F.floor(c + F.lit(0.5)).cast("double")).otherwise(c)


def truncate_toward_zero(c: Column) -> Column:
    return F.when(F.abs(c) < 9.0e15,
                  F.when(c < 0, F.ceil(c)).otherwise(F.floor(c)).cast("double")).otherwise(c)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def iso_utc_millis(ts: Column | str) -> Column:
    """ISO-8601 text in UTC with milliseconds and a ``Z`` suffix.

    Built from the epoch value so the session time zone plays no part.
    """
    ts = col_of(ts)
    millis = F.unix_millis(ts)
    day = F.date_from_unix_date(F.floor(millis / F.lit(86_400_000)).cast("int"))
    ms_of_day = F.pmod(millis, F.lit(86_400_000))
    hh = F.lpad((ms_of_day / 3_600_000).cast("long").cast("string"), 2, "0")
    mi = F.lpad(((ms_of_day % 3_600_000) / 60_000).cast("long").cast("string"), 2, "0")
    ss = F.lpad(((ms_of_day % 60_000) / 1000).cast("long").cast("string"), 2, "0")
    ms = F.lpad((ms_of_day % 1000).cast("string"), 3, "0")
    return F.when(ts.isNotNull(), F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), hh, F.lit(":"),
                                           mi, F.lit(":"), ss, F.lit("."), ms, F.lit("Z")))
