"""Failed captures: which requests failed, why, and whether to retry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.sources.captures import envelope_errors

BLOCK_WORDS = ["cloudflare", "just a moment", "enablejs", "blocked"]
RETRIABLE_CODES = ["RATE_LIMITED", "BLOCKED", "TIMEOUT"]


def _glassdoor_envelope_problem() -> tuple[Column, Column]:
    """(problem flag, joined messages) for Glassdoor search and detail bodies."""
    env = F.get(F.from_json(F.col("body"), schemas.GLASSDOOR_ENVELOPE), 0)
    is_gd = (F.col("site") == "glassdoor") & F.col("kind").isin("search", "detail")
    messages = envelope_errors(env)
    return is_gd & (env.isNull() | messages.isNotNull()), F.when(is_gd, messages)


def failure_code(status: Column, error_name: Column, message: Column) -> Column:
    """Error code by the first rule that matches."""
    low = F.lower(F.coalesce(message, F.lit("")))
    blocked = None
    for w in BLOCK_WORDS:
        blocked = low.contains(w) if blocked is None else blocked | low.contains(w)
    return (F.when(status == 429, "RATE_LIMITED")
            .when(status == 403, "BLOCKED")
            .when(~status.between(200, 299), "NETWORK_ERROR")
            .when(error_name == "AbortError", "TIMEOUT")
            .when(blocked, "BLOCKED")
            .when(low.contains("not implemented"), "UNKNOWN")
            .when(error_name.isNotNull() | message.isNotNull(), "PARSER_ERROR")
            .otherwise("UNKNOWN"))


def failure_columns() -> dict[str, Column]:
    """Per-capture failure fields: ``failed``, ``message``, ``code``,
    ``retriable`` and ``severity``.  Row-local, so they serve batch and
    streaming jobs alike."""
    env_bad, env_text = _glassdoor_envelope_problem()
    failed = (F.col("status").isNull() | ~F.col("status").between(200, 299)
              | F.col("error_name").isNotNull() | F.col("error_message").isNotNull() | env_bad)
    message = F.coalesce(F.col("error_message"), env_text)
    return {"failed": failed, "message": message}


def with_failure_code(rows: DataFrame) -> DataFrame:
    """Add failed, message, code, retriable and severity to capture rows."""
    marked = rows.withColumns(failure_columns())
    code = failure_code(F.col("status"), F.col("error_name"), F.col("message"))
    return marked.withColumn("code", F.when(F.col("failed"), code)).withColumns({
        "retriable": F.col("code").isin(*RETRIABLE_CODES) | F.coalesce(F.col("status") >= 500, F.lit(False)),
        "severity": F.when((F.col("site") == "indeed") & (F.col("kind") == "search"), "error")
        .otherwise("warning"),
    })


FAILURE_COLUMNS = ["capture_id", "run_id", "site", "kind", "page_no", "code", "retriable", "severity",
                   "status_code", "message"]


def capture_outcomes(captures: DataFrame) -> DataFrame:
    """Each capture once, with its failure fields and without its body.

    Copies of a delivery carry the same values, so flags are worked out where
    the body is read and only narrow rows are shuffled."""
    return (with_failure_code(captures)
            .select(*FAILURE_COLUMNS[:-2], F.col("status").alias("status_code"), "message",
                    "fetched_at", "started_at", "job_key", F.coalesce("failed", F.lit(False)).alias("failed"))
            .dropDuplicates(["capture_id"]))


def classify_failures(captures: DataFrame) -> DataFrame:
    """One row per failed capture with code, retriability and severity."""
    return capture_outcomes(captures).where("failed").drop("failed")


REQUEST = ["run_id", "site", "kind", "page_no", "job_key"]


def retry_candidates(captures: DataFrame) -> DataFrame:
    """Requests whose latest attempt failed with a retriable error.

    A request is (run_id, site, kind, page_no, job_key) with nulls equal;
    its latest attempt has the greatest fetched_at, then capture_id.
    """
    latest = capture_outcomes(captures).groupBy(*REQUEST).agg(
        F.max_by(F.struct("code", "retriable", "fetched_at"), F.struct("fetched_at", "capture_id")).alias("_l"),
        F.count(F.lit(1)).alias("attempts"))
    return latest.where(F.coalesce(F.col("_l.retriable"), F.lit(False))).select(
        *REQUEST, F.col("_l.code").alias("code"), "attempts", F.col("_l.fetched_at").alias("last_fetched_at"))


def run_site_activity(captures: DataFrame) -> DataFrame:
    """Per run and site: search pages, detail requests, failures, first and
    last fetch, and duration from the run's start."""
    agg = capture_outcomes(captures).groupBy("run_id", "site").agg(
        F.count_if(F.col("kind") == "search").alias("search_pages"),
        F.count_if(F.col("kind") == "detail").alias("detail_requests"),
        F.count_if("failed").alias("failed"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min("started_at").alias("_start"))
    duration = F.greatest(F.unix_millis("last_fetched_at") - F.unix_millis("_start"), F.lit(0))
    return agg.select("run_id", "site", "search_pages", "detail_requests", "failed", "first_fetched_at",
                      "last_fetched_at", duration.cast("long").alias("duration_ms"))
