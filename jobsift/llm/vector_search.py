"""Nearest neighbours over balanced posting lists.

Centroids split a sample of the vectors into parts of equal size.  Every vector
is listed under the centroids nearest to it, so those between two lists are in
both.  A graph that links close centroids finds them without comparing all.  A
query visits the lists whose centroid is at most ``reach`` times as far as the
nearest one, and more if these hold too few vectors; it is compared exactly with
everything they hold.

Lists are dealt out in blocks of bounded size, so a list with a third of all
vectors is many blocks, each searched by its own task group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.session import materialize

#: Vectors in a list and in a block of a list, and the most lists.
LIST_VECTORS, BLOCK_VECTORS, MOST_LISTS = 1_000, 4_000, 4_096
#: Values in the sample that centroids come from (8 bytes each).
SAMPLED_VALUES = 2_000_000
#: A vector is listed again where a centroid is nearly as close as the nearest,
#: in at most so many lists.
CLOSURE, MOST_COPIES = 1.02, 3
#: How much farther than the nearest centroid a query looks.
REACH = 1.25
#: Values that one step of a search holds at once (8 bytes each).
STEP_VALUES = 1 << 17
#: What a query finds in one block.
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def usable(vector: str) -> Column:
    """Whether a vector has a direction and only finite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


class CentroidGraph:
    """Centroids, each linked to those closest to it."""

    def __init__(self, centroids: np.ndarray, links: int = 16):
        self.centroids = centroids
        self.links = np.argsort(_distances(centroids, centroids), axis=1)[:, 1:links + 1]
        # A ring reaches centroids that no other has among its closest.
        ring = (np.arange(len(centroids))[:, None] + 1) % len(centroids)
        self.links = np.concatenate([self.links, ring], axis=1)

    def search(self, vectors: np.ndarray, reach: float, most: int | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """For each vector, the centroids within ``reach`` times the distance
        of the nearest, nearest first.

        The walk goes on from every centroid that is within reach so far."""
        for start, part in _slices(vectors, len(self.centroids)):
            found = self._walk(part, max(reach, 1.1))
            # Row by row, nearest first; equally near ones by their number.
            rows, near = np.nonzero(found <= found.min(1, keepdims=True) * reach)
            order = np.lexsort((found[rows, near], rows))
            for row, chosen in enumerate(np.split(near[order], np.searchsorted(rows, np.arange(1, len(part))))):
                yield start + row, chosen[:most]

    def _walk(self, vectors: np.ndarray, reach: float) -> np.ndarray:
        """Distances of each vector to the centroids that its walk meets, and
        infinity for the others; all vectors take each step together."""
        found = np.full((len(vectors), len(self.centroids)), np.inf)
        seen, left = np.zeros(found.shape, bool), np.zeros(found.shape, bool)
        fresh = np.zeros(found.shape, bool)
        fresh[:, 0] = True
        while fresh.any():
            seen |= fresh
            rows, numbers = np.nonzero(fresh)
            for start, part in _slices(rows, vectors.shape[1]):
                at = numbers[start:start + len(part)]
                found[part, at] = np.sqrt(((self.centroids[at] - vectors[part]) ** 2).sum(1))
            # Looking a little farther leads out of local minima.
            near = (found <= found.min(1, keepdims=True) * reach) & ~left
            left |= near
            rows, numbers = np.nonzero(near)
            fresh[:] = False
            for links in self.links.T:
                fresh[rows, links[numbers]] = True
            fresh &= ~seen
        return found

    def top_up(self, vector: np.ndarray, chosen: np.ndarray, held: dict[int, list[int]], count: int) -> np.ndarray:
        """``chosen`` and the next nearest lists, until they hold more than
        ``count`` ids; ``held`` has some ids of each list, or all if few."""
        ids = {i for number in chosen for i in held.get(number, ())}
        if len(ids) > count:
            return chosen
        lists = list(chosen)
        for number in np.argsort(((self.centroids - vector) ** 2).sum(1), kind="stable"):
            if len(ids) > count:
                break
            if number not in chosen:
                lists.append(number)
                ids.update(held.get(number, ()))
        return np.array(lists)


def _slices(rows: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """``rows`` in parts whose results of ``width`` values each fit a step,
    with the place of each part's first row."""
    step = max(1, STEP_VALUES // width)
    for start in range(0, len(rows), step):
        yield start, rows[start:start + step]


def nearest_rows(matrix: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the ``count`` nearest rows of ``matrix`` with another id,
    and their distances; ties go to the smaller id.

    One matrix product tells about how far all rows are.  Only rows that may be
    among the nearest, given its rounding, are measured exactly."""
    norms = (matrix ** 2).sum(1)
    rounding = 32 * matrix.shape[1] * np.finfo(float).eps
    for start, part in _slices(queries, len(matrix)):
        squares = (part ** 2).sum(1)
        about = norms + squares[:, None] - 2 * part @ matrix.T
        about[query_ids[start:start + len(part), None] == ids] = np.inf
        for vector, own, square, row in zip(part, query_ids[start:], squares, about):
            last = np.partition(row, count - 1)[count - 1] if len(row) > count else np.inf
            # Not "<=": what overflows is no number, and may be near.
            maybe = np.flatnonzero(~(row > last + rounding * (norms.max() + square) + np.finfo(float).tiny))
            scores = np.sqrt(((matrix[maybe] - vector) ** 2).sum(1))
            scores[ids[maybe] == own] = np.inf
            near = np.lexsort((ids[maybe], scores))[:count]
            near = near[scores[near] < np.inf]
            yield maybe[near], scores[near]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0.0))


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Halve ``sample`` along its widest direction until there are ``lists``
    parts of about equal size; the centre of each."""
    parts = [sample]
    while len(parts) < lists:
        parts.sort(key=len)
        part = parts.pop()
        if len(part) < 2:
            parts.append(part)
            break
        centred = part - part.mean(0)
        direction = np.ones(part.shape[1])
        for _ in range(8):
            direction = centred.T @ (centred @ direction)
            direction /= np.linalg.norm(direction) or 1.0
        order = np.argsort(centred @ direction, kind="stable")
        parts += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
    return np.stack([p.mean(0) for p in parts])


def build_graph(vectors: DataFrame, seed: int = 5) -> CentroidGraph | None:
    """The graph for a table (vec_id, vector); None if the table is empty."""
    count = vectors.count()
    first = vectors.select(F.size("vector").alias("n")).first()
    if not first:
        return None
    rows = max(1, SAMPLED_VALUES // first.n)
    sampled = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 30)) < min(1.0, rows / count) * (1 << 30))
    sample = np.array([r.vector for r in sampled.select("vector").collect()] or [vectors.first().vector])
    return CentroidGraph(balanced_centroids(np.unique(sample, axis=0), min(MOST_LISTS, max(1, count // LIST_VECTORS))))


def _listed(vectors: DataFrame, graph: Broadcast, reach: float, most: int | None,
            held: Broadcast | None = None, count: int = 0) -> DataFrame:
    """Repeat each (vec_id, vector) for the lists it belongs to, or with
    ``held`` for those it searches to find ``count`` others."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                matrix = _matrix(batch)
                found = dict(graph.value.search(matrix, reach, most))
                if held:
                    found = {i: graph.value.top_up(matrix[i], chosen, held.value, count) for i, chosen in found.items()}
                lists = [found[i] for i in range(len(batch))]
                rows = batch.take(pa.array(np.repeat(np.arange(len(batch)), [len(x) for x in lists])))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(lists), pa.int32()), *rows.columns], ["list", *rows.schema.names])

    return vectors.mapInArrow(assign, f"list int, vec_id long, vector {vectors.schema['vector'].dataType.simpleString()}")


def _matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The vectors of ``rows`` in double precision."""
    return np.stack(rows["vector"].to_numpy(zero_copy_only=False)).astype(float)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 10, reach: float = REACH) -> DataFrame:
    """The ``count`` nearest ``vectors`` of each query, by Euclidean distance.

    Both tables hold (vec_id, embedding) of one dimension.  Returns (query_id,
    rank, vec_id, score); ties go to the smaller vec_id, and a query does not
    find its own id.  Vectors that are null, zero or not finite take no part;
    rows that share an id count as one candidate, the nearest."""
    def clean(rows: DataFrame) -> DataFrame:
        # Single-precision values travel as such, in half the space; distances are double.
        kind = "float" if rows.schema["embedding"].dataType.elementType.typeName() == "float" else "double"
        return (rows.where(usable("embedding") & F.col("vec_id").isNotNull())
                .select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{kind}>").alias("vector")))

    vectors, queries = clean(vectors), clean(queries)
    session = vectors.sparkSession
    graph = build_graph(vectors)
    if graph is None:
        return session.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared = session.sparkContext.broadcast(graph)

    lists = materialize(_listed(vectors, shared, CLOSURE, MOST_COPIES))
    # One row for each list.
    blocks = lists.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    listed = lists.join(F.broadcast(blocks), "list").select(
        "list", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), "vec_id", "vector")
    # A few ids of each list tell whether a query's lists hold enough.
    some = (lists.groupBy("list", F.pmod(F.xxhash64("vec_id"), F.lit(8 * count))).agg(F.min("vec_id").alias("vec_id"))
            .groupBy("list").agg(F.slice(F.collect_set("vec_id"), 1, count + 1).alias("ids")))
    held = session.sparkContext.broadcast({row.list: row.ids for row in some.collect()})
    asked = (_listed(queries, shared, reach, None, held, count).join(F.broadcast(blocks), "list")
             .select("list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "vec_id", "vector"))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        if not (len(block) and len(asked)):
            return FOUND.empty_table()
        ids, asking = block["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        near, scores = zip(*nearest_rows(_matrix(block), ids, _matrix(asked), asking, count), strict=True)
        return pa.table([np.repeat(asking, [len(x) for x in near]), ids[np.concatenate(near)], np.concatenate(scores)], FOUND)

    pairs = (listed.groupBy("list", "block").cogroup(asked.groupBy("list", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
