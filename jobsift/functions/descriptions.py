"""Description text: HTML to plain text as an Arrow-batched UDF."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.functions.html import document_text, readable_text
from jobsift.functions.text import col_of, collapse_ws


@F.pandas_udf(T.StringType())
def html_to_text(markup: pd.Series) -> pd.Series:
    """Text nodes in document order, entities decoded, white space collapsed."""
    return markup.map(lambda m: document_text(m) if isinstance(m, str) else None)


@F.pandas_udf(T.StringType())
def html_to_readable(markup: pd.Series) -> pd.Series:
    """What a reader sees, with text nodes kept apart."""
    return markup.map(lambda m: readable_text(m) if isinstance(m, str) else None)


def description_text(description: Column | str, to_text=html_to_text) -> Column:
    """Plain text of an HTML description; null for null or empty input.

    Text without ``<`` or ``&`` needs no parsing and is not sent to Python.
    """
    d = col_of(description)
    marked = d.contains("<") | d.contains("&")
    # Spark runs the function for every row, so other rows give it null.
    return F.when(marked, to_text(F.when(marked, d))).when(d != "", collapse_ws(d))


def description_out(description: Column | str, fmt: Column | str, text: Column) -> Column:
    """The description as published: markup for ``html`` format, else text."""
    return F.when(col_of(fmt) == "html", col_of(description)).otherwise(text)
