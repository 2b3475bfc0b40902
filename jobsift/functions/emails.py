"""E-mail address extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.functions.text import col_of

# Local part, @, a dotted domain ending in two or more letters, and no letter after.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}(?![a-zA-Z])"


def extract_emails(text: Column | str) -> Column:
    """All addresses in ``text``, left to right, first occurrence kept.

    Repeats compare case-sensitively.  Null text or no match gives an empty
    array.  Text without ``@`` skips the regular expression entirely.
    """
    text = col_of(text)
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(EMAIL_PATTERN), 0))
    return F.when(text.contains("@"), found).otherwise(F.array().cast("array<string>"))
