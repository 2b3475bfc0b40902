"""Mix sources to target weights.

Each source gets a target number of words.  Whole epochs of a source come
first; the rest is a weighted sample without replacement: every document draws
an exponential key scaled by its quality weight, and documents are taken in
key order until their words reach the target.

The order is cut into ranges, so the words before a document are those of
earlier ranges, from a small table of sums, and those before it in its own
range.  A source with a third of all documents spans many ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.session import materialize

#: Weights that sources take in turn, in code point order of their names.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix for each word of the input, and the most epochs of a source.
MIX_SHARE, MOST_EPOCHS = 1.5, 2.0
#: A document is never drawn less eagerly than this.
LEAST_QUALITY = 0.05

_NOT_PROSE = "0123456789#*$%&|<>!=_{}[]\\/@^~+"


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: str) -> Column:
    """The share of a text that is neither digits nor symbols."""
    prose = F.length(F.translate(text, _NOT_PROSE, "")) / F.nullif(F.length(text), F.lit(0))
    return F.greatest(F.coalesce(prose, F.lit(0.0)), F.lit(LEAST_QUALITY))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   share: float = MIX_SHARE, most: float = MOST_EPOCHS) -> DataFrame:
    """Add each source's ``target`` to its (source_key, source_size).

    Targets are in proportion to the weights until one reaches ``most`` times
    its source; what is beyond goes to the others by weight.  Put in order of
    the size a source has for its weight, those that are full come first, so
    running sums tell the level at which the others stand: the highest found.
    """
    turn = (F.row_number().over(Window.orderBy("source_key")) - 1) % len(weights)
    full = F.col("source_size") * most
    order = Window.orderBy(F.col("full") / F.col("weight"), "source_key")
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("weight", F.element_at(F.lit(list(weights)), turn + 1)).withColumn("full", full)
            .withColumn("level", left / weight_left).withColumn("level", F.max("level").over(every))
            .select("source_key", "source_size",
                    F.least("full", F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = MIX_SHARE,
                most: float = MOST_EPOCHS, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns (doc_id, size, source_size, target, taken): words of the document
    and of its source, the source's target, and the words taken, repeats
    counted.  A null source is a source of its own, after all others.
    Documents without words take no part (taken 0).  Draws depend on doc_id
    and ``seed`` alone, so reruns agree; rows that share an id are ordered by
    size.
    """
    # A leading digit puts the null source last and keeps it apart from names.
    source_key = F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 1) / F.lit(float(1 << 53))
    scored = docs.select("doc_id", source_key.alias("source_key"), word_count("text").alias("size"),
                         (-F.log(uniform) / quality_weight("text")).alias("draw"))
    ranked = materialize(scored.repartitionByRange("source_key", "draw", "doc_id", "size")
                         .withColumn("range", F.spark_partition_id()))
    sums = ranked.groupBy("source_key", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source_key", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("before"))
    targets = source_targets(ranked.groupBy("source_key").agg(F.sum("size").alias("source_size")), weights, share, most)
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    within = (Window.partitionBy("source_key", "range").orderBy("draw", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
    chosen = (middle <= F.col("target") - epochs * F.col("source_size")).cast("long")
    return (ranked.join(sums, ["source_key", "range"]).join(targets, "source_key")
            .select("doc_id", "size", "source_size", "target", ((epochs + chosen) * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as the mix takes it."""
    taken = (mix_sources(docs, **options).where("taken > 0")
             .groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.max(F.expr("taken div size")).cast("int").alias("_copies")))
    return (docs.join(taken, docs["doc_id"].eqNullSafe(taken["_mixed_id"]))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), taken["_copies"])))
            .select(*(docs[c] for c in docs.columns)))
