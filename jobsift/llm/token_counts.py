"""Token counts of whole documents without shuffling a word.

Counting runs where the text is.  A broadcast table holds the counts of the
most frequent pieces; everything else is encoded once per Python worker and
remembered there.  The table is taken from a sample because it only decides
how fast a count is found, never what it is.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.tokenizing import PieceMemo

#: Size of the broadcast table: about 2 MB.
FREQUENT_PIECES = 65_536
#: Documents, on average, that frequent pieces are taken from.
SAMPLED_DOCUMENTS = 5_000


def frequent_lengths(docs: DataFrame, definition: str, pieces: int = FREQUENT_PIECES,
                     sampled: int = SAMPLED_DOCUMENTS) -> dict[str, int]:
    """Token counts of the most frequent words of a sample of ``docs``."""
    rows = docs.select("text").sample(min(1.0, sampled / max(1, docs.count())), seed=7)
    words = (rows.select(F.explode(F.split("text", "[ \n]")).alias("word"))
             .where("word <> ''").groupBy("word").count()
             .orderBy(F.desc("count"), "word").limit(pieces))
    memo = PieceMemo(definition, len)
    return {piece: memo[piece] for piece in (" " + row.word for row in words.collect())}


@lru_cache(maxsize=2)
def _count_memo(definition: Broadcast, known: Broadcast) -> PieceMemo:
    return PieceMemo(definition.value, len, known.value)


def count_tokens(docs: DataFrame, definition: str) -> Column:
    """A column with the number of tokens of ``docs.text``.

    The count is that of the whole text without begin, end or other added
    tokens.  Null and empty texts count 0.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(definition)
    known = context.broadcast(frequent_lengths(docs, definition))

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        memo = _count_memo(shared, known)
        return pa.array((sum(memo.values_of(t.as_py() or "")) for t in texts), pa.int64())

    return tokens(docs["text"])


def document_token_counts(docs: DataFrame, definition: str, limit: int) -> DataFrame:
    """Size of every document: (doc_id, n_bytes, n_tokens, over_limit).

    ``over_limit`` tells whether a document has more than ``limit`` tokens.
    Repeated rows are counted each; an empty table gives an empty result;
    other columns are ignored.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          count_tokens(docs, definition).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
