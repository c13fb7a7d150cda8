"""Packing documents into training sequences along a space-filling curve.

A document's tokens are counted in hashed buckets, and the count vector is
projected to three dimensions. The Hilbert curve through that space gives each
document a number, and documents with near numbers are alike. Sorted by that
number, their tokens fill sequence after sequence without a gap, so documents
share a sequence with their neighbours on the curve.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from costlens.llm.word_tokens import SPLIT, WordIds, read_ranks
from costlens.sources.tables import stored

BITS, DIMENSIONS, BUCKETS = 10, 3, 4096
END = b"\0\0"  # token id 0 ends every document


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on the Hilbert curve of each row of whole coordinates below
    ``2 ** bits``. Successive places are cells side by side."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns of the sub-cubes, largest first
        q, low = 1 << level, (1 << level) - 1
        for i in range(n):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


@lru_cache(maxsize=1)
def _projection() -> np.ndarray:
    return np.random.default_rng(11).standard_normal((BUCKETS, DIMENSIONS))


def curve_place(ids: np.ndarray) -> np.ndarray:
    """The coordinates of one document: its mean projected token, in whole cells."""
    mean = _projection()[(ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(20)].mean(axis=0)
    return ((np.tanh(4 * mean) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)


def _encoder(path: str) -> WordIds:
    """An encoder with a word cache; ids take 16 bits."""
    ranks = read_ranks(path)
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return WordIds(lambda text: array("H", encoding.encode_ordinary(text)).tobytes())


def _tokenize(path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of this task alone: workers live on, and would hold it while they do other work.
        encode = _encoder(path)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ids = [encode(t) + END for t in part["text"].to_pylist()]
                places = np.array([curve_place(np.frombuffer(x, "<u2")) for x in ids])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(hilbert_key(places)), pa.array(ids, pa.binary())], ["doc_id", "key", "ids"])
    return run


def _pack(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, offset = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            out: list[tuple] = []
            for doc_id, packed in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                ids, start = np.frombuffer(packed, "<u2").astype("<u4"), 0
                while start < len(ids):
                    piece = ids[start : start + length - offset]
                    out.append((doc_id, start, len(piece), piece.tobytes(), len(ids), sequence, offset))
                    start, offset = start + len(piece), offset + len(piece)
                    if offset == length:
                        sequence, offset = sequence + 1, 0
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _PIECE.types)], schema=_PIECE)
    return run


_PIECE = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


def pack_documents(documents: DataFrame, ranks_path: str, length: int = 1024) -> DataFrame:
    """Pack whole documents into sequences of ``length`` tokens.

    Returns one row for each piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, and
    its ``sequence_id`` and ``offset`` there. A document ends with token 0, which
    is all that a NULL or empty text has. Documents are cut only where a sequence
    is full, so at most the last sequence of each task needs padding. Equal
    documents each keep their own pieces; other columns are ignored, and an
    empty table gives no pieces. Vocabularies have at most 65,536 tokens.
    """
    tokens = stored(
        documents.select("doc_id", "text").mapInArrow(_tokenize(ranks_path), "doc_id long, key long, ids binary"), "packing-tokens"
    )
    # doc_id splits documents of one place, such as copies, over several tasks.
    along = tokens.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    return along.mapInArrow(_pack(length), "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
