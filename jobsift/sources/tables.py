"""Readers for the three input tables, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read Parquet table ``name`` from the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capture log: one row per finished request (repeats possible)."""
    return read_table(spark, data_dir, "captures").select(*schemas.CAPTURES.fieldNames())


def read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved searches and the options of each run, one row per run_id."""
    return read_table(spark, data_dir, "searches").select(*schemas.SEARCHES.fieldNames())


def read_job_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings conformed and stored by earlier runs."""
    return read_table(spark, data_dir, "job_posts").select(*schemas.JOB_POSTS.fieldNames())


def distinct_captures(captures: DataFrame) -> DataFrame:
    """Drop repeated deliveries: rows sharing a capture_id are copies.

    A hash aggregate on capture_id with map-side combining; copies of a
    delivery never spread beyond one key, so no key is hot.
    """
    return captures.dropDuplicates(["capture_id"])


ARRIVAL_KEY = ["run_id", "site", "page_no", "pos"]


def distinct_posts(job_posts: DataFrame) -> DataFrame:
    """Drop exact copies: stored rows sharing (run_id, site, page_no, pos)."""
    return job_posts.dropDuplicates(ARRIVAL_KEY)
