"""Near-duplicate documents by SimHash, found by meeting in the middle.

Two fingerprints that differ in at most k bits have a common variant that lies
within about k/2 flipped bits of both.  So every fingerprint emits its variants
and equal variants meet in a shuffle: no pairs are compared, and because equal
fingerprints are one row by then, a variant can only meet as many as its own
ball holds, however many documents are copies of each other.

Most documents have no near copy.  A first pass therefore looks at one half of
the bits at a time, where few variants are needed, and lets only fingerprints
that meet another there into the full search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.llm.fingerprints import majority_bits
from jobsift.operators.clusters import connected_components
from jobsift.session import materialize

_HALF = (1 << 32) - 1
_HASH_SEED = 42


def _shingle_hashes(text: bytes, words: int) -> list[int]:
    found = text.lower().split()  # of bytes: A-Z only, and ASCII white space
    parts = zip(*(found[i:] for i in range(words)), strict=False) if len(found) > words else [found] if found else []
    return [xxhash.xxh64_intdigest(s, _HASH_SEED) for s in map(b" ".join, parts)]


def document_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) of every document, over hashed word shingles.

    A text shorter than a shingle counts as one; a null text or one without
    words has fingerprint 0.
    """
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                hashes = [np.array(_shingle_hashes(t.as_py() or b"", shingle_words), np.uint64) for t in part.column(1)]
                sizes = np.array([len(h) for h in hashes])
                found = np.zeros(len(hashes), np.uint64)
                found[sizes > 0] = majority_bits(np.concatenate(hashes), sizes[sizes > 0])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))],
                                                 ["doc_id", "fingerprint"])

    return (docs.select(docs["doc_id"].cast("long"), F.col("text").cast("binary"))
            .mapInArrow(prints, "doc_id long, fingerprint long"))


def _flips(bits: range, size: int) -> list[int]:
    """Masks that flip ``size`` of ``bits``, as signed 64-bit integers."""
    masks = (sum(1 << b for b in chosen) for chosen in combinations(bits, size))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _variants(value: Column, masks: list[int]) -> Column:
    return F.transform(F.lit(masks), lambda mask: value.bitwiseXOR(mask))


def _with_neighbours(prints: DataFrame, distance: int) -> DataFrame:
    """The fingerprints that may have another within ``distance``.

    In one of the halves such a pair differs in at most half the bits.  Variants
    of that half meet in the middle, as in ``linked_fingerprints``: for an odd
    number of bits only the half with an even number of ones goes the longer way.
    """
    most = distance // 2
    near, far = most // 2, (most + 1) // 2

    def keys(half: Column, key: Callable[[Column], Column]) -> list[Column]:
        ball = _variants(half, [m for n in range(near + 1) for m in _flips(range(32), n)])
        found = [F.transform(ball, lambda v: F.struct(key(v).alias("key"), F.lit(True).alias("near")))]
        if far > near:
            shell = F.transform(_variants(half, _flips(range(32), far)), lambda v: F.struct(key(v).alias("key"), F.lit(False).alias("near")))
            found.append(F.when(F.bit_count(half) % 2 == 0, shell).otherwise(F.array().cast("array<struct<key: long, near: boolean>>")))
        return found

    # The sign tells the halves apart.
    low = keys(F.col("fingerprint").bitwiseAND(F.lit(_HALF)), lambda v: v)
    high = keys(F.shiftrightunsigned("fingerprint", 32), lambda v: -v - 1)
    rows = prints.select("fingerprint", F.inline(F.concat(*low, *high)))
    shared = rows.groupBy("key").agg(F.count("*").alias("n"), F.max("near").alias("near")).where("n > 1 and near").select("key")
    return rows.join(shared, "key", "left_semi").select("fingerprint").distinct()


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (node, link) that join all distinct ``prints`` within ``distance``
    bits of each other, directly or through others within it."""
    near, far = distance // 2, (distance + 1) // 2
    ball = _variants(F.col("fingerprint"), [m for n in range(near + 1) for m in _flips(range(64), n)])
    rows = prints.select("fingerprint", F.explode(ball).alias("variant"), F.lit(True).alias("near"))
    if far > near:
        # A pair at an odd distance has one fingerprint with an even number of
        # bits; most of the bits that differ lie in one half.  That one goes
        # the longer way, within that half.
        shell = _variants(F.col("fingerprint"), _flips(range(32), far) + _flips(range(32, 64), far))
        even = prints.where(F.bit_count("fingerprint") % 2 == 0)
        rows = rows.unionByName(even.select("fingerprint", F.explode(shell).alias("variant"), F.lit(False).alias("near")))
    # All that reach a variant lie within the distance of those near it.
    centre = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    pairs = (rows.select("fingerprint", centre.alias("centre"))
             .where("centre <> fingerprint").distinct())
    return (pairs.select(F.col("fingerprint").alias("node"), F.col("centre").alias("link"))
            .unionByName(pairs.select(F.col("centre").alias("node"), F.col("centre").alias("link")).distinct()))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits.

    Returns (doc_id, fingerprint, component_id): the fingerprint as 16 hex
    digits and the smallest doc_id that links lead to.  Every input row gives
    a row; null ids take part but name a group only where it has no other.
    """
    prints = materialize(document_fingerprints(docs, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = linked_fingerprints(materialize(_with_neighbours(distinct, distance)), distance)
    components = connected_components(links).withColumnRenamed("node", "fingerprint")
    rooted = (distinct.join(components, "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    named = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "component").select("fingerprint", "component_id")
    return (prints.join(groups, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
