"""Token ids as flat files that training jobs map into memory.

A folder holds, for each part, in ascending order of doc_id:

* ``part-N.tokens``: the ids of all documents, one after another, each
  document closed by the end id, as little-endian unsigned integers of 16 bits
  (32 where the vocabulary needs them);
* ``part-N.offsets``: where each document starts, and the end, as 64-bit
  counts of ids;
* ``part-N.documents``: the doc_id of each document as 64-bit integers;
* ``parts``: a Parquet table with each part's base, the ids before it.

Tasks write and map the files themselves, so the folder must be one that all
machines mount.  A task writes under a name of its own and renames when done;
one that is repeated elsewhere puts the same file in place.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.tokenizing import id_memo, id_type

#: Stands for a null doc_id in the flat files.
NO_ID = np.iinfo(np.int64).min


def mounted(folder: str) -> str:
    """The path of a folder given as a path or a file: address."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"token files need a folder that every machine mounts, not {folder}")
    return unquote(url.path) if url.scheme else folder


class _Part:
    """Writes one part's three files."""

    def __init__(self, folder: str, part: int):
        self.names = [os.path.join(folder, f"part-{part:06d}.{kind}") for kind in ("tokens", "offsets", "documents")]
        self.own = [f"{name}.{uuid.uuid4().hex}" for name in self.names]
        self.files = [open(name, "wb") for name in self.own]
        self.ids = self.docs = 0

    def add(self, doc_ids: np.ndarray, texts: list[bytes], width: int) -> None:
        ends = self.ids + np.cumsum([len(t) // width for t in texts])
        starts = np.concatenate(([self.ids], ends[:-1]))
        self.files[0].write(b"".join(texts))
        self.files[1].write(starts.astype("<i8").tobytes())
        self.files[2].write(doc_ids.astype("<i8").tobytes())
        self.ids, self.docs = int(ends[-1]), self.docs + len(texts)

    def close(self) -> None:
        self.files[1].write(np.array([self.ids], "<i8").tobytes())
        for file, own, name in zip(self.files, self.own, self.names, strict=True):
            file.close()
            os.replace(own, name)


def write_token_files(docs: DataFrame, definition: str, end_id: int, folder: str) -> None:
    """Encode every text of ``docs`` into ``folder``, in ascending doc_id order.

    Null and empty texts become the end id alone.  Null ids come first, and
    documents that share an id are ordered by their text.
    """
    place = mounted(folder)
    os.makedirs(place, exist_ok=True)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, part = TaskContext.get().partitionId(), None
        memo, kind = id_memo(shared.value), id_type(shared.value)
        end = np.array([end_id], kind).tobytes()
        for batch in batches:
            if batch.num_rows:
                part = part or _Part(place, number)
                doc_ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
                texts = [b"".join(memo.values_of(t.as_py() or "")) + end for t in batch.column(1)]
                part.add(doc_ids, texts, kind.itemsize)
        if part:
            part.close()
            yield pa.RecordBatch.from_pydict({"part": [number], "n_docs": [part.docs], "n_tokens": [part.ids]})

    # A hash of the text deals out an id that many rows share.
    rows = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_tie"))
            .repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie", "text")
            .select("doc_id", "text"))
    parts = rows.mapInArrow(encode, "part long, n_docs long, n_tokens long")
    parts.write.mode("overwrite").parquet(f"{folder}/_written")
    # One row for each file, so a single ordered sum is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (docs.sparkSession.read.parquet(f"{folder}/_written")
     .withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
     .withColumn("id_bytes", F.lit(id_type(definition).itemsize))
     .write.mode("overwrite").parquet(f"{folder}/parts"))


def open_part(folder: str, part: int, id_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Map a part into memory: its ids, document offsets and doc_ids."""
    name = os.path.join(mounted(folder), f"part-{part:06d}")
    return (np.memmap(f"{name}.tokens", f"<u{id_bytes}", "r"), np.memmap(f"{name}.offsets", "<i8", "r"),
            np.memmap(f"{name}.documents", "<i8", "r"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """What the files hold for each document: (doc_id, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is
    the checksum of its ids as little-endian 32-bit integers.
    """
    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids, offsets, documents = open_part(folder, row.part, row.id_bytes)
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes())
                        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                yield pd.DataFrame({
                    "doc_id": pd.array(np.array(documents), "Int64").copy(), "start": row.base + offsets[:-1],
                    "n_tokens": np.diff(offsets), "ids_crc32": sums}).replace({"doc_id": {NO_ID: pd.NA}})

    parts = spark.read.parquet(f"{folder}/parts")
    return (parts.repartitionByRange(max(1, parts.count()), "part")
            .mapInPandas(describe, "doc_id long, start long, n_tokens long, ids_crc32 long"))
