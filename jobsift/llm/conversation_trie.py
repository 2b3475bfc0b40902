"""A prefix trie over conversations: which openings they share, and how much
text those cost.

Conversations become sequences of turn ids, dealt out in ranges of their sorted
order, so a common opening spreads over as many ranges as it needs.  Each range
is sorted as padded matrices of turn ids.  How many turns a row shares with the
row before it marks where nodes of every depth start, and all figures of a node
are sums over its rows.  A node that crosses the end of a range is therefore
the sum of its pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.llm.mixing import word_count
from jobsift.session import materialize

#: Turns that a matrix holds; longer conversations continue in the next one.
WIDTH = 16
#: Conversation ids that a piece of a crossing node lists in one row.
LISTED_IDS = 20_000

_PAD = np.iinfo(np.int64).min
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends binary, node binary, parent binary, place long, ids string")


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) of a table with a row for each turn.

    ``turns`` holds (a, b, words): 128 bits that stand for role and text, and
    the text's words.  Turns are in order of ``turn``, null first; turns that
    share a number are ordered by content.  A null role or text counts as
    empty.  Rows without a conv_id belong to no conversation."""
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    ids = [F.greatest(F.xxhash64(F.lit(seed), *said), F.lit(_PAD + 1)) for seed in (1, 2)]
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct("turn", ids[0].alias("a"), ids[1].alias("b"), word_count("text").alias("words")).alias("turn"))
    ordered = F.sort_array(F.collect_list("turn"))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["a"], t["b"], t["words"])).alias("turns"))


class Sequences:
    """Rows of turn ids, sorted on demand."""

    def __init__(self, conv_ids: np.ndarray, sizes: np.ndarray, turns: np.ndarray, words: np.ndarray):
        self.conv_ids, self.sizes, self.turns = conv_ids, sizes, turns
        self.starts = np.cumsum(sizes) - sizes
        self.words = np.concatenate([[0], np.cumsum(words)])

    def matrix(self, rows: np.ndarray, start: int) -> np.ndarray:
        """The next turns of ``rows`` from ``start`` on, padded to one width."""
        places = start + np.arange(min(WIDTH, max(1, int(self.sizes[rows].max(initial=0)) - start)))
        inside = places < self.sizes[rows, None]
        found = np.full((*inside.shape, 2), _PAD)
        found[inside] = self.turns[(self.starts[rows, None] + places)[inside]]
        return found

    def sort(self) -> None:
        """Order rows by turns, then conv_id; a row comes before its continuations."""
        order = np.argsort(self.conv_ids, kind="stable")
        for start in reversed(range(0, int(self.sizes.max(initial=0)), WIDTH)):
            reach = self.sizes[order] > start
            rows = order[reach]
            keys = self.matrix(rows, start).reshape(len(rows), -1).T[::-1]
            order = np.concatenate([order[~reach], rows[np.lexsort(keys)]])
        self.conv_ids, self.sizes, self.starts = self.conv_ids[order], self.sizes[order], self.starts[order]

    def shared(self) -> np.ndarray:
        """For each row, how many first turns it shares with the row before it."""
        shared = np.zeros(len(self.sizes), np.int64)
        rows, start = np.arange(1, len(shared)), 0
        while len(rows):
            both = np.concatenate([rows - 1, rows])
            before, here = np.split(self.matrix(both, start), 2)
            changed = np.logical_or.accumulate(((before != here) | (here == _PAD)).any(2), axis=1)
            shared[rows] += (~changed).sum(1)
            rows, start = rows[~changed[:, -1]], start + changed.shape[1]
        return shared


def _prefix_keys(rows: Sequences, row: int, depth: int) -> list[bytes]:
    """What stands for the first 0, 1, ... ``depth`` turns of a row."""
    digest = xxhash.xxh3_128()
    keys = [digest.digest()]
    for turn in rows.turns[rows.starts[row]:rows.starts[row] + max(depth, 0)]:
        digest.update(turn.tobytes())
        keys.append(digest.digest())
    return keys


def range_nodes(rows: Sequences, before: int, after: int) -> Iterator[dict]:
    """Columns of all nodes of one range, depth by depth.

    ``before`` and ``after`` say how many turns the first row shares with the
    last row of the range before, and the last row with the next range; -1
    where there is none.  Nodes that go on there carry a ``node`` key and the
    conversations that end at them."""
    rows.sort()
    count = len(rows.sizes)
    shared = rows.shared()
    shared[0] = before
    ending = rows.sizes > np.append(shared[1:], after)
    crossing = (_prefix_keys(rows, 0, before) if before >= 0 else []), (_prefix_keys(rows, count - 1, after) if after >= 0 else [])
    alive, above = np.arange(count), None
    for depth in range(int(rows.sizes.max()) + 1):
        alive = alive[rows.sizes[alive] >= depth]
        first = shared[alive] < depth
        first[0] = True
        starts = np.flatnonzero(first)
        bounds = np.append(starts, len(alive))
        upto = rows.starts[alive] + np.maximum(shared[alive], max(depth - 1, 0))
        saved = rows.words[upto] - rows.words[rows.starts[alive] + max(depth - 1, 0)]
        child = (rows.sizes[alive] > depth) & (shared[alive] <= depth)
        smallest = np.minimum.reduceat(rows.conv_ids[alive], starts)
        keys: list[bytes | None] = [None] * len(starts)
        if after >= depth and alive[-1] == count - 1:
            keys[-1] = crossing[1][depth]
        if before >= depth and alive[0] == 0:
            keys[0] = crossing[0][depth]
        holder = np.cumsum(first) - 1
        over = [None] * len(starts) if above is None else above[0][alive[starts]].tolist()
        ended = np.add.reduceat((rows.sizes[alive] == depth).astype(np.int64), starts)
        yield {"depth": depth, "conv_id": smallest, "n_convs": np.diff(bounds),
               "n_children": np.add.reduceat(child.astype(np.int64), starts),
               "n_leaves": np.add.reduceat(ending[alive].astype(np.int64), starts),
               "saved_tokens": np.add.reduceat(saved, starts), "node": keys,
               "parent_conv_id": [None if o is None or above[2][o] is not None else int(above[1][o]) for o in over],
               "parent": [None if o is None else above[2][o] for o in over],
               "ends": [rows.conv_ids[alive[s]:alive[s] + n] for s, n in zip(starts, ended, strict=True)]}
        of_row = np.zeros(count, np.int64)
        of_row[alive] = holder
        above = of_row, smallest, keys


def _listed(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def _sha256(text: str) -> bytes:
    return hashlib.sha256(text.encode()).digest()


def _schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in _NODE.split(", "))])


def _node_batches(rows: Sequences, place: int, before: int, after: int) -> Iterator[pa.RecordBatch]:
    schema, none = _schema(), _sha256("")
    for level in range_nodes(rows, before, after):
        ended, crosses = level.pop("ends"), [key is not None for key in level["node"]]
        size = len(ended)
        level |= {"depth": np.full(size, level["depth"]), "place": np.full(size, place << 32), "ids": [None] * size,
                  "ends": [None if c else _sha256(_listed(e)) if len(e) else none for e, c in zip(ended, crosses, strict=True)]}
        yield pa.RecordBatch.from_arrays([pa.array(level[f.name], f.type) for f in schema], schema=schema)
        for i in np.flatnonzero(crosses):
            for part, start in enumerate(range(0, len(ended[i]), LISTED_IDS)):
                listed = {"place": (place << 32) + part + 1, "ids": _listed(ended[i][start:start + LISTED_IDS])}
                same = {name: level[name][i] for name in ("depth", "conv_id", "node", "parent")}
                yield pa.RecordBatch.from_pylist([dict.fromkeys(_SUMS, 0) | same | listed], schema=schema)


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the pieces of crossing nodes, which come sorted by node and place."""
    pieces = (row for batch in batches for row in batch.to_pylist())
    for _, same in groupby(pieces, itemgetter("node")):
        whole, digest, comma = {}, hashlib.sha256(), ""
        for row in same:
            whole = whole or row | dict.fromkeys(_SUMS, 0)
            whole["conv_id"] = min(whole["conv_id"], row["conv_id"])
            for name in _SUMS:
                whole[name] += row[name]
            if row["ids"]:
                digest.update((comma + row["ids"]).encode())
                comma = ","
        yield pa.RecordBatch.from_pylist([whole | {"ends": digest.digest(), "ids": None}], schema=_schema())


def _shared_with_neighbours(ranged: DataFrame) -> dict[int, tuple[int, int]]:
    """How many turns each range's ends share with the ranges beside it."""
    ends = ranged.groupBy("place").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))

    def shared(one: str, other: str):
        differs = F.array_position(F.zip_with(one, other, lambda x, y: x.eqNullSafe(y)), False)
        return F.when(F.col(other).isNull(), -1).when(differs > 0, differs - 1).otherwise(F.size(one)).cast("int")

    order = Window.orderBy("place")
    beside = (ends.withColumn("before", F.lag("last").over(order)).withColumn("after", F.lead("first").over(order))
              .select("place", shared("first", "before").alias("before"), shared("last", "after").alias("after")))
    return {row.place: (row.before, row.after) for row in beside.collect()}


def conversation_trie(sequences: DataFrame) -> DataFrame:
    """One row for each node: each different sequence of first turns.

    ``sequences`` holds (conv_id, turns) as ``turn_sequences`` gives them;
    conversations without turns belong to the root alone, and an empty table
    has no nodes.  Returns the smallest conv_id of a node and its parent's,
    depth, n_convs, n_children, n_leaves, saved_tokens (words that storing the
    subtree's turns once saves) and ends_sha256, a checksum over the
    conversations that end there.  Repeated rows count each."""
    ranged = materialize(sequences.select("conv_id", "turns").repartitionByRange("turns", "conv_id")
                         .withColumn("place", F.spark_partition_id()))
    beside = _shared_with_neighbours(ranged)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if batch.num_rows]
        if found:
            rows = pa.Table.from_batches(found).combine_chunks()
            turns = rows["turns"].combine_chunks()
            flat = turns.flatten()
            ids = np.stack([flat.field("a").to_numpy(), flat.field("b").to_numpy()], 1)
            place = rows["place"][0].as_py()
            yield from _node_batches(Sequences(rows["conv_id"].to_numpy(), np.diff(turns.offsets.to_numpy()), ids,
                                               flat.field("words").to_numpy()), place, *beside[place])

    nodes = materialize(ranged.mapInArrow(build, _NODE))
    crossing = materialize(nodes.where("node is not null").repartition("node").sortWithinPartitions("node", "place")
                           .mapInArrow(_whole_nodes, _NODE))
    parents = crossing.select(F.col("node").alias("_node"), F.col("conv_id").alias("_conv_id"))
    every = nodes.where("node is null").unionByName(crossing)
    return (every.join(parents, every["parent"] == parents["_node"], "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "_conv_id").alias("parent_conv_id"), *_SUMS,
                    F.lower(F.hex("ends")).alias("ends_sha256")))
