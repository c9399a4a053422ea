"""Pack documents into training sequences along a space-filling curve.

Every document becomes a vector of hashed token counts, projected to three dimensions; its
place on a Hilbert curve through them is its key.  Documents are range-sorted by that key
and cut into sequences one after the other, so neighbours in a sequence are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from paymatch.llm.encoding import encoder
from paymatch.llm.storage import stored

BUCKETS, DIMENSIONS, BITS = 4096, 3, 10
SEQUENCES = """sequence_id long, ids binary, n_ids long,
  pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""
_PIECE = pa.struct([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "offset")])
_TOKENS = "doc_id long, curve_key long, n_ids long, width int, ids binary"


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of integer points (rows, each coordinate below ``2**bits``) on the Hilbert curve.

    Skilling's transform: undo the curve's rotations from the highest bit down, then
    interleave the Gray-coded bits.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        q, low = 1 << bit, (1 << bit) - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, 0) ^ swap
            x[i] ^= swap if i else 0
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def _projection() -> np.ndarray:
    return np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))


def _place(ids: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Where a document lies: its normalised bucket counts, projected."""
    buckets = (ids * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(52)).view(np.int64)
    counts = np.bincount(buckets, minlength=BUCKETS).astype(float)
    return counts @ projection / max(1.0, np.sqrt(counts @ counts))


def _points(places: list[np.ndarray]) -> np.ndarray:
    """Places squashed to the coordinates of the curve."""
    return ((np.tanh(np.array(places) / 2) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids and curve key of every document (doc_id, text); ids are 2 or 4 bytes wide each."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, projection = encoder(tokenizer), _projection()
        for batch in batches:
            ids, places, widths = [], [], []
            for text in batch.column(1):
                wide = np.append(np.frombuffer(ids_of(text.as_py()), "<u4"), np.uint32(end_id))
                places.append(_place(wide.astype(np.uint64), projection))
                widths.append(2 if wide.max() < 1 << 16 else 4)
                ids.append(wide.astype(f"<u{widths[-1]}").tobytes())
            keys = hilbert_key(_points(places)) if places else []
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.int64()),
                 pa.array([len(i) // w for i, w in zip(ids, widths, strict=True)], pa.int64()),
                 pa.array(widths, pa.int32()), pa.array(ids, pa.binary())],
                ["doc_id", "curve_key", "n_ids", "width", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, _TOKENS)


def pack_sequences(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of ``length`` ids.

    A document is its ids and ``end_id``; a null or empty text is that id alone.  Documents
    follow each other along the curve (ties by doc_id) and are cut where a sequence is full,
    so only the last sequence of each sorted range is padded, with ``pad_id`` after its
    ``n_ids``.  ``ids`` are little-endian unsigned 32-bit.  ``pieces`` says which ids of which
    document lie at which offset.  Sequence ids are unique and rise along the curve, with
    gaps between ranges.  Repeated rows are packed once for each row; no documents give no
    sequences; other columns are ignored.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        parts, pieces, filled, full = [], [], 0, []

        def close():
            nonlocal parts, pieces, filled, number
            ids = np.concatenate([*parts, np.full(length - filled, pad_id, "<u4")]).astype("<u4")
            full.append((number, ids.tobytes(), filled, pieces))
            parts, pieces, filled, number = [], [], 0, number + 1

        def flush():
            columns = [list(c) for c in zip(*full, strict=True)]
            full.clear()
            types = [pa.int64(), pa.binary(), pa.int64(), pa.list_(_PIECE)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                              ["sequence_id", "ids", "n_ids", "pieces"])

        for batch in batches:
            for doc_id, width, data in zip(*(batch.column(i).to_pylist() for i in (0, 1)), batch.column(2), strict=True):
                ids = np.frombuffer(data.as_buffer(), f"<u{width}")
                start = 0
                while start < len(ids):
                    take = min(len(ids) - start, length - filled)
                    parts.append(ids[start:start + take])
                    pieces.append({"doc_id": doc_id, "start": start, "length": take,
                                   "doc_tokens": len(ids), "offset": filled})
                    filled += take
                    start += take
                    if filled == length:
                        close()
                    if len(full) == 512:
                        yield flush()
        if filled:
            close()
        if full:
            yield flush()

    tokens = stored(tokenize(docs, tokenizer, end_id), "token-ids")
    return (tokens.repartitionByRange("curve_key", "doc_id").sortWithinPartitions("curve_key", "doc_id")
            .select("doc_id", "width", "ids").mapInArrow(pack, SEQUENCES))
