"""Exact duplicates among documents that arrive in batches.

Each batch leaves an immutable snapshot: one entry for each text it was the
first to bring, and binary fuse filters over their digests.  A new batch first
groups its own repeats.  What is left passes the filters of every snapshot, so
only texts that are very likely known meet the entries, and those are compared
byte by byte before a document counts as a copy.

Texts are equal if they are after every run of ASCII white space became one
space.  Snapshots hold digests and ids, not texts; a comparison reads the texts
of the two documents from the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.fuse_filter import build_filter, may_contain
from jobsift.session import materialize

#: Digests in one filter (on average), which fit a task's memory many times.
KEYS_PER_FILTER = 100_000


def normalized(text: bytes | None) -> bytes:
    """The text with one space for every run of ASCII white space."""
    text = text or b""
    body = b" ".join(text.split())
    if not body:
        return b" " if text else b""
    return b" " * text[:1].isspace() + body + b" " * text[-1:].isspace()


def _digested(docs: DataFrame, with_text: bool) -> DataFrame:
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [normalized(t.as_py()) for t in part["text"]]
                digests = [hashlib.sha256(t).digest() for t in texts]
                columns = [part["doc_id"], pa.array(digests, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(texts, pa.binary())] * with_text,
                                                 ["doc_id", "digest"] + ["content"] * with_text)

    schema = "doc_id long, digest binary" + ", content binary" * with_text
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(digest, schema)


def _bucket(buckets: int):
    """Digests are spread evenly, so some of their bits say where they belong."""
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def _keys(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in table["digest"].to_pylist()), "<u8")


def write_snapshot(entries: DataFrame, folder: str) -> None:
    """Store (digest, first) entries and their filters under ``folder``."""
    spark = entries.sparkSession
    entries.write.parquet(f"{folder}/entries")
    stored = spark.read.parquet(f"{folder}/entries")
    buckets = 1 + stored.count() // KEYS_PER_FILTER

    def build(group: pa.Table) -> pa.Table:
        return pa.table({"bucket": group["bucket"][:1], "buckets": pa.array([buckets], pa.int32()),
                         "filter": pa.array([build_filter(np.unique(_keys(group)))], pa.binary())})

    (stored.select("digest", _bucket(buckets).alias("bucket")).groupBy("bucket")
     .applyInArrow(build, "bucket int, buckets int, filter binary").write.parquet(f"{folder}/filters"))


def likely_known(groups: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """The (digest, first) rows that pass the snapshot's filters: all that the
    snapshot holds and one in 256 of the others."""
    filters = spark.read.parquet(f"{folder}/filters")
    if (one := filters.select("buckets").first()) is None:
        return groups.limit(0)
    # A batch much larger than the snapshot meets copies of each filter.
    pieces = 1 + groups.count() // (one.buckets * 4 * KEYS_PER_FILTER)
    piece = F.pmod(F.xxhash64("digest", F.lit(1)), F.lit(pieces)).cast("int").alias("piece")
    copies = filters.select("bucket", "filter", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("piece"))
    asked = groups.select("digest", "first", _bucket(one.buckets).alias("bucket"), piece)

    def passing(group: pa.Table, packed: pa.Table) -> pa.Table:
        found = may_contain(packed["filter"][0].as_py(), _keys(group)) if packed.num_rows and group.num_rows else [False] * group.num_rows
        return group.select(["digest", "first"]).filter(pa.array(found, pa.bool_()))

    key = ["bucket", "piece"]
    return asked.groupBy(*key).cogroup(copies.groupBy(*key)).applyInArrow(passing, groups.select("digest", "first").schema)


def known_texts(groups: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """(digest, known): the batch's texts that the snapshot holds, with the
    place of the document that brought them.

    ``docs`` holds the texts of both."""
    entries = docs.sparkSession.read.parquet(f"{folder}/entries")
    met = materialize(likely_known(groups, docs.sparkSession, folder)
                      .join(entries.withColumnRenamed("first", "known"), "digest"))
    ids = met.select(F.explode(F.array("first.doc_id", "known.doc_id")).alias("_id")).distinct()
    texts = _digested(docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi"), True)
    same = texts.groupBy("digest").agg((F.min("content") == F.max("content")).alias("same")).where("same")
    return met.join(same, "digest").select("digest", "known")


def deduplicate(docs: DataFrame, folder: str, batches: int = 2) -> DataFrame:
    """Tell for every document which one stays of those with its text.

    Documents are taken in ``batches`` of ascending doc_id, each leaving a
    snapshot under ``folder``.  Returns (doc_id, keep_id, group_size, kept,
    text_sha256), one row for each of ``docs``.  The smallest doc_id stays,
    null only where there is no other, and one row of those that repeat it.  A
    null text counts as empty."""
    spark = docs.sparkSession
    rows = materialize(_digested(docs, False).withColumn("row", F.monotonically_increasing_id()))
    shares = [n / batches for n in range(1, batches)]
    bounds = sorted(set(rows.approxQuantile("doc_id", shares, 0.01))) if shares else []
    # Batches are numbered by the bounds below an id; rows without one come last.
    number = F.coalesce(sum((F.col("doc_id") > b).cast("int") for b in bounds) + F.lit(0), F.lit(len(bounds)))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    own = materialize(rows.groupBy(number.alias("batch"), "digest").agg(F.min(place).alias("first"), F.count("*").alias("size")))
    settled = []
    for batch in range(len(bounds) + 1):
        groups = own.where(F.col("batch") == batch)
        known = [known_texts(groups, docs, f"{folder}/{earlier}") for earlier in range(batch)]
        for found in known:
            groups = groups.join(found.withColumnRenamed("known", f"known_{len(groups.columns)}"), "digest", "left")
        earlier = [c for c in groups.columns if c.startswith("known_")]
        groups = materialize(groups.select("batch", "digest", "size", "first", F.coalesce(*earlier, "first").alias("keep")))
        if batch < len(bounds):
            write_snapshot(groups.where("first = keep").select("digest", "first"), f"{folder}/{batch}")
        settled.append(groups)
    groups = settled[0]
    for more in settled[1:]:
        groups = groups.unionByName(more)
    sizes = groups.groupBy("keep").agg(F.sum("size").alias("group_size")).where("group_size > 1")
    # Most texts are alone; only the others are looked up.
    repeated = materialize(groups.join(sizes, "keep").select("batch", "digest", "keep", "group_size"))
    found = rows.withColumn("batch", number).join(repeated, ["batch", "digest"], "left")
    alone = F.col("keep").isNull()
    return found.select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        (alone | (F.col("row") == F.col("keep.row"))).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
