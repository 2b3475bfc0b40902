"""Quality rules for documents, with a verdict from hashed n-grams.

Two multinomials over hashed words and word pairs are counted, one from
trusted documents and one from the whole corpus.  The mean log-likelihood
ratio of a document's n-grams says which of them it resembles, whatever its
length.  Counting and scoring are plain column expressions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets that n-grams are hashed into.
BUCKETS = 10_000
#: Trusted documents counted (on average), a sample that is sent everywhere.
TRUSTED_DOCUMENTS = 20_000
#: Documents whose mean ratio is lower resemble the raw corpus at its worst.
LEAST_RATIO = -0.3
#: Fewer words, or a larger share of repeated ones, fail a document outright.
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50

_WORD_GAP = r"[\x20\x09-\x0D]+"


def _words(text: str) -> Column:
    """The runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _WORD_GAP, -1))


def _tokens(text: str) -> Column:
    """Words in lower case, runs of ASCII marks, and line ends."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[^\s\p{Punct}]++|\p{Punct}++|\n"), F.lit(0))


def _bucket(*tokens: Column) -> Column:
    return F.pmod(F.xxhash64(*tokens), F.lit(BUCKETS)).cast("int")


def _pair_bucket(tokens: str, token: Column, i: Column) -> Column:
    return _bucket(token, F.get(tokens, i + 1))


def ngram_log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """log(share among trusted documents / share in all ``docs``) of each bucket.

    ``trusted`` lists the doc_id of trusted documents, of which a bounded sample
    is counted; the corpus is counted whole.  One is added to every count.
    """
    marked = trusted.select(F.col("doc_id").alias("_trusted_id")).where("_trusted_id is not null").distinct()
    share = min(1.0, TRUSTED_DOCUMENTS / max(1, marked.count()))
    sampled = marked.where(F.pmod(F.xxhash64("_trusted_id"), F.lit(1 << 20)) < share * (1 << 20))
    ids = docs.select("doc_id", "text").join(F.broadcast(sampled), F.col("doc_id") == F.col("_trusted_id"), "left")
    rows = ids.select(F.col("_trusted_id").isNotNull().cast("long").alias("is_trusted"), _tokens("text").alias("tokens"))
    # Hashed after the tokens are rows: generated code is faster than array lambdas.
    following = F.slice("tokens", F.lit(2), F.greatest(F.size("tokens"), F.lit(1)))
    pairs = rows.select("is_trusted", F.inline(F.arrays_zip("tokens", following)).alias("token", "next"))
    grams = F.array(_bucket(F.col("token")), _bucket(F.col("token"), F.col("next")))
    counts = (pairs.select("is_trusted", F.explode(grams).alias("bucket")).groupBy("bucket")
              .agg(F.count("*").alias("raw"), F.sum("is_trusted").alias("trusted")))
    buckets = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    filled = buckets.join(counts, "bucket", "left").select(
        "bucket", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("raw", "trusted"))).collect()
    raw, good = (sum(row[c] for row in filled) + BUCKETS for c in ("raw", "trusted"))
    ratio = docs.sparkSession.createDataFrame(filled).select(
        "bucket", F.round(F.log((F.col("trusted") + 1) / good) - F.log((F.col("raw") + 1) / raw), 4).alias("ratio"))
    return [row.ratio for row in ratio.orderBy("bucket").collect()]


def _repeated_words(ordered: str) -> Column:
    """Words inside 3-word windows that occur twice or more in the text."""
    alike = lambda w, i: w["window"].eqNullSafe(F.get(ordered, i)["window"])
    found = F.filter(ordered, lambda w, i: (i > 0) & alike(w, i - 1) | alike(w, i + 1))
    return F.size(F.array_distinct(F.flatten(F.transform(
        found, lambda w: F.array(w["place"], w["place"] + 1, w["place"] + 2))))).cast("long")


def quality_report(docs: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Base counts and verdict of every document.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, log_ratio, kept).  Null and empty texts have
    no words and fail.  Without trusted documents the ratios say nothing and
    should not be used.  Repeated rows are reported each.
    """
    ratios = F.from_json(F.lit(json.dumps(ngram_log_ratios(docs, trusted))), "array<double>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"), _words("text").alias("words"), _tokens("text").alias("tokens"))
    found = F.transform("tokens", lambda t, i: F.get(ratios, _bucket(t)) + F.get(ratios, _pair_bucket("tokens", t, i)))
    rows = rows.select(
        "doc_id", F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        (F.aggregate(found, F.lit(0.0), lambda total, ratio: total + ratio)
         / F.greatest(2 * F.size("tokens"), F.lit(1))).alias("log_ratio"),
        F.slice(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))),
                F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"))
    # Only texts in which some window recurs need their windows in order.
    recurs = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("ordered", F.when(recurs, F.array_sort(
        F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("place"))))))
    rows = rows.withColumn("n_repeat_words", F.when(F.col("ordered").isNull(), F.lit(0)).otherwise(
        _repeated_words("ordered")).cast("long"))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), "log_ratio", (~failed & (F.col("log_ratio") >= least_ratio)).alias("kept"))
