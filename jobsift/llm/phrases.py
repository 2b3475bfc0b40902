"""Collocations from a weighted graph of overlapping word pairs.

Only the longest phrases are counted in the texts: each three words are an edge
from one word pair to the next.  A pair occurs as often as its edges leave it,
plus the times a piece of text ends there, and a word as often as the pairs
that begin with it, plus the pieces it ends.  So one shuffle of edges gives the
counts of all shorter phrases.

Chains of pairs with a single way in and out hold long repeated passages.  They
are folded into one path each, which settles at once that their pairs never
stand on their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.session import materialize

#: A phrase must occur this often, and stand on its own more than this share of times.
LEAST_COUNT, MOST_INSIDE_PERCENT = 10, 50
#: Phrases reported for each language.
REPORTED = 2000

#: Marks that end a piece of text, beside line breaks.
_PIECE_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
#: Different phrases that a task counts before it passes them on.
_HELD = 400_000


def edge_counts(docs: DataFrame) -> DataFrame:
    """(lang, phrase, n): occurrences of three words, with a tab before the
    third, and of the last two and the last word of each piece.  Phrases may
    repeat."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                found: list[bytes] = []
                for piece in (text.as_py() or b"").lower().translate(_PIECE_ENDS).split(b"\n"):
                    if words := piece.split():
                        found.append(words[-1])
                        pairs = list(map(b" ".join, zip(words, words[1:])))
                        found += map(b"\t".join, zip(pairs, words[2:]))
                        found += pairs[-1:]
                counters.setdefault(lang, Counter()).update(found)
                if sum(map(len, counters.values())) > _HELD:
                    yield from counted(counters)
                    counters = {}
        yield from counted(counters)

    def counted(counters: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counter in counters.items():
            phrases, counts = list(counter), list(counter.values())
            for start in range(0, len(phrases), 50_000):
                part = pa.array(phrases[start:start + 50_000], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part), pa.string()), part,
                                                  pa.array(counts[start:start + 50_000], pa.int64())], ["lang", "phrase", "n"])

    return (docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary"))
            .mapInArrow(count, "lang string, phrase string, n long"))


def _first(phrase: str, words: int) -> Column:
    return F.substring_index(phrase, " ", words)


def _last(phrase: str, words: int) -> Column:
    return F.substring_index(phrase, " ", -words)


def _flows(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Counts of a partition's phrases: those of three and two words that occur
    ``least`` times, and what its pairs add to each first word."""
    found = [batch for batch in batches if batch.num_rows]
    if not found:
        return
    total = lambda table, key: table.group_by(["lang", key], use_threads=False).aggregate([("n", "sum")]).rename_columns(["lang", key, "n"])
    begin = lambda text, mark: pc.list_element(pc.split_pattern(text, mark, max_splits=1), 0)
    edges = total(pa.Table.from_batches(found), "phrase")
    pairs = total(edges.append_column("pair", begin(edges["phrase"], "\t")), "pair")
    words = total(pairs.append_column("word", begin(pairs["pair"], " ")), "word")
    often = lambda table, key, mark: table.filter(pc.and_(pc.greater_equal(table["n"], least), pc.match_substring(table[key], mark)))
    edges, pairs = often(edges, "phrase", "\t"), often(pairs, "pair", " ")
    for size, table, phrases in ((3, edges, pc.replace_substring(edges["phrase"], "\t", " ")), (2, pairs, pairs["pair"]), (1, words, words["word"])):
        sizes = pa.array(np.full(len(table), size, np.int32))
        yield from pa.table([table["lang"], phrases, sizes, table["n"]], ["lang", "phrase", "words", "n"]).to_batches(50_000)


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, words, n) of all phrases of one to three words that occur
    ``least`` times, and each language's total as the phrase without words."""
    # Dealt out by pair, so a task sums its edges and their flow on its own.
    pair = F.substring_index("phrase", "\t", 1)
    common = materialize(edge_counts(docs).repartition("lang", pair)
                         .mapInArrow(lambda batches: _flows(batches, least), "lang string, phrase string, words int, n long")
                         .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")))
    totals = common.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    return (common.where(F.col("n") >= least)
            .unionByName(totals.select("lang", F.lit("").alias("phrase"), F.lit(0).alias("words"), "n")))


def folded_pairs(counts: DataFrame) -> DataFrame:
    """(lang, pair, head, step, before, after): word pairs that always stand
    between the same two words, with the first pair of their path.

    All occurrences of such a pair go on to the next one, so a path lies inside
    a piece of text and cannot run in a circle.  Heads are found by doubling
    steps, in as many rounds as the longest path has binary digits."""
    edges, pairs = counts.where("words = 3"), counts.where("words = 2")
    key = ["lang", "pair", "n"]
    into = edges.select("lang", _last("phrase", 2).alias("pair"), "n", _first("phrase", 1).alias("before"))
    out = edges.select("lang", _first("phrase", 2).alias("pair"), "n", _last("phrase", 1).alias("after"))
    single = materialize(pairs.withColumnRenamed("phrase", "pair").join(into, key).join(out, key)
                         .select("lang", "pair", "before", "after", F.concat_ws(" ", "before", _first("pair", 1)).alias("previous")))
    known = single.select("lang", F.col("pair").alias("previous"), F.lit(1).alias("step"))
    jumps = materialize(single.join(known, ["lang", "previous"], "left").select(
        "lang", "pair", "before", "after", F.when(F.col("step").isNull(), F.col("pair")).otherwise(F.col("previous")).alias("head"),
        F.coalesce("step", F.lit(0)).cast("long").alias("step")))
    gone = -1
    while (far := jumps.agg(F.sum("step")).first()[0] or 0) != gone:
        gone = far
        ahead = jumps.select("lang", F.col("pair").alias("head"), F.col("head").alias("_head"), F.col("step").alias("_step"))
        jumps = materialize(jumps.join(ahead, ["lang", "head"]).select(
            "lang", "pair", "before", "after", F.col("_head").alias("head"), (F.col("step") + F.col("_step")).alias("step")))
    return jumps


def repeated_passages(folded: DataFrame) -> DataFrame:
    """(lang, passage): the words of each path, from the word before its first
    pair to the word after its last.  No passage is longer than a piece of text."""
    return folded.groupBy("lang", "head").agg(
        F.min_by("before", "step").alias("before"), F.sort_array(F.collect_list(F.struct("step", "after"))).alias("on")).select(
        "lang", F.concat_ws(" ", "before", "head", F.array_join("on.after", " ")).alias("passage"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, inside_percent: int = MOST_INSIDE_PERCENT,
                 reported: int = REPORTED) -> DataFrame:
    """Each language's phrases of two or three words that occur together more
    than their parts suggest.

    Returns (lang, rank, phrase, a, l, r, n, score): occurrences of the phrase
    and of the parts of its weakest cut, words of the language, and a million
    times a * a / (l * r), rounded down.  Pairs that mostly stand inside one
    longer phrase are left out.  A null lang counts as ``und``; null and empty
    texts have no phrases; repeated rows count each."""
    counts = materialize(phrase_counts(docs, least))
    folded = folded_pairs(counts).select("lang", F.col("pair").alias("phrase"))
    edges = counts.where("words = 3")
    around = (edges.select("lang", F.explode(F.array(_first("phrase", 2), _last("phrase", 2))).alias("phrase"), F.col("n").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    free = (counts.where("words = 2").join(folded, ["lang", "phrase"], "left_anti").join(around, ["lang", "phrase"], "left")
            .where(100 * F.coalesce("longer", F.lit(0)) < inside_percent * F.col("n")).drop("longer"))
    cuts = free.unionByName(edges).select("lang", "phrase", F.col("n").alias("a"), F.explode(F.when(
        F.col("words") == 2, F.array(F.lit(1))).otherwise(F.array(F.lit(1), F.lit(2)))).alias("k"), "words")
    parts = cuts.select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
                        F.expr("substring_index(phrase, ' ', k - words)").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        parts = parts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Products pass 64 bits.
    score = F.expr("(1000000 * cast(a as decimal(19)) * cast(a as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    weakest = parts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
    totals = counts.where("words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
