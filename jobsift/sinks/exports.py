"""CSV and JSON Lines exports of posting tables.

Both write part files in parallel; neither passes rows through the driver.
Exports always carry all 28 posting fields under their camelCase names.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import iso_utc_millis
from jobsift.schemas import POSTING_FIELDS


def camel(name: str) -> str:
    return re.sub(r"_([a-z])", lambda m: m.group(1).upper(), name)


EXPORT_FIELDS = [camel(f) for f in POSTING_FIELDS]

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_projection(postings: DataFrame) -> DataFrame:
    """Flat text columns: location display, lists joined with ', ', pay as a
    JSON object with every key, booleans as true/false, ISO dates."""
    flat = {
        "location": F.col("location.display"),
        "job_type": F.array_join("job_type", ", "),
        "skills": F.array_join("skills", ", "),
        "emails": F.array_join("emails", ", "),
        "compensation": F.to_json("compensation", {"ignoreNullFields": "false"}),
        "date_posted": iso_utc_millis("date_posted"),
        "is_remote": F.col("is_remote").cast("string"),
    }
    return postings.select(*[(flat.get(f, F.col(f))).cast("string").alias(camel(f))
                             for f in POSTING_FIELDS])


def export_csv(postings: DataFrame, path: str) -> None:
    """Write postings as CSV part files with a header line."""
    csv_projection(postings).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def jsonl_projection(postings: DataFrame) -> DataFrame:
    return postings.select(*[(iso_utc_millis(f) if f == "date_posted" else F.col(f)).alias(camel(f))
                             for f in POSTING_FIELDS])


def export_jsonl(postings: DataFrame, path: str) -> None:
    """Write postings as JSON Lines part files; null fields written as null."""
    jsonl_projection(postings).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_csv_export(spark, path: str) -> DataFrame:
    """Read a CSV export back, every field as text."""
    schema = ", ".join(f"`{f}` string" for f in EXPORT_FIELDS)
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def read_jsonl_export(spark, path: str) -> DataFrame:
    from jobsift.schemas import POSTING
    fields = []
    for f in POSTING.fields:
        dtype = "string" if f.name == "date_posted" else f.dataType.simpleString()
        fields.append(f"`{camel(f.name)}` {dtype}")
    return spark.read.schema(", ".join(fields)).json(path)
