"""Byte-pair encoding and decoding that reuses chunks shared by documents.

Texts are cut where a hash of the last bytes hits a fixed pattern, so equal
passages give equal chunks wherever they stand in a document.  Each Python
worker encodes a chunk once.  A cut may fall inside a word or a gap; there the
text around the join is encoded again, from the last place before it to the
first place after it where the encoding cannot depend on what lies beyond.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobsift.llm.tokenizing import cut_pieces, id_memo, id_type, load_tokenizer

#: Bytes that the hash looks at, and the mean chunk length as a power of two.
WINDOW, CHUNK_BITS = 8, 10
#: Characters of chunks that a worker remembers before it starts anew.
MEMO_CHARACTERS = 40_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def content_chunks(text: str, bits: int = CHUNK_BITS) -> list[str]:
    """Cut ``text`` where the hash of a sliding window of bytes has ``bits``
    leading zeros; the chunks joined are the text again."""
    data = text.encode("utf-8", "surrogatepass")
    if len(data) <= WINDOW:
        return [text] if text else []
    raw = np.frombuffer(data, np.uint8)
    windows = np.ndarray((len(data) - WINDOW,), "<u8", data, strides=(1,))
    places = np.flatnonzero(windows * _FACTOR >> np.uint64(64 - bits) == 0) + WINDOW
    places = places[raw[places] & 0xC0 != 0x80]  # never inside a character
    edges = [0, *places.tolist(), len(data)]
    return [data[a:b].decode("utf-8", "surrogatepass") for a, b in zip(edges, edges[1:], strict=False)]


class ChunkEncoder:
    """Encodes texts chunk by chunk, remembering chunks."""

    def __init__(self, definition: str, limit: int = MEMO_CHARACTERS):
        self.pieces, self.kind = id_memo(definition), id_type(definition)
        self.limit, self.size = limit, 0
        self.chunks: dict[str, tuple[str, bytes, str | None]] = {}

    def _chunk(self, chunk: str) -> tuple[str, bytes, str | None]:
        """A chunk's first piece, the ids between, and its last piece; None
        in place of the last where the chunk is a single piece."""
        if (known := self.chunks.get(chunk)) is None:
            first, *inner = cut_pieces(chunk)
            last = inner.pop() if inner else None
            known = first, b"".join(map(self.pieces.__getitem__, inner)), last
            if self.size > self.limit:
                self.chunks.clear()
                self.size = 0
            self.chunks[chunk] = known
            self.size += len(chunk)
        return known

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, as encoding it whole gives them."""
        found, open_text = [], ""
        for chunk in content_chunks(text):
            first, ids, last = self._chunk(chunk)
            open_text += first
            if last is not None:
                found += [*self.pieces.values_of(open_text), ids]
                open_text = last
        found += self.pieces.values_of(open_text)
        return np.frombuffer(b"".join(found), self.kind)


def decoder_of(definition: str) -> Callable[[list[int]], str]:
    """Decodes ids as the library does, special tokens included.

    Without a decoder of its own, a tokenizer's text is its tokens with spaces
    between them.
    """
    tokenizer = load_tokenizer(definition)
    if tokenizer.decoder is not None:
        return lambda ids: tokenizer.decode(ids, skip_special_tokens=False)
    tokens = {i: t for t, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    return lambda ids: " ".join(map(tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def chunk_encoder(definition: str) -> ChunkEncoder:
    """This worker's encoder."""
    return ChunkEncoder(definition)


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Ids of every document and the text they decode to: (doc_id, ids, decoded).

    Texts are encoded whole, without added tokens; null counts as empty.
    Repeated rows are encoded each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decode = chunk_encoder(shared.value), decoder_of(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [encoder.encode(t.as_py() or "") for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())),
                     pa.array([decode(i.tolist()) for i in ids], pa.string())],
                    ["doc_id", "ids", "decoded"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string")
