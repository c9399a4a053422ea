"""Token ids in length-delimited binary record files, with an offset index beside them.

A record file is a run of frames, one for each document:

    length of the payload     unsigned 64-bit
    masked checksum of those 8 bytes      unsigned 32-bit
    payload
    masked checksum of the payload        unsigned 32-bit

All numbers are little-endian.  A payload is the document id (signed 64-bit), the width of
an id in bytes (2 or 4, one byte; 128 more if the document id is missing) and the ids.  The checksum is CRC-32, masked as
``rotate_right(crc, 15) + 0xa282ead8`` so that frames inside payloads stay distinguishable.

The index is a Parquet table with one row for each record; it names only files of tasks
that ended well, so repeated or lost tasks leave no trace in what is read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from paymatch.llm.encoding import encoder
from paymatch.llm.storage import open_folder

INDEX = ("doc_id long, file_no int, file string, position long, size long, "
         "start_in_file long, n_tokens long")
#: Bytes read from a file, and given back to Spark, at a time.
CHUNK = 8 << 20
#: Layouts of a frame's head and of the start of a payload, and their sizes.
HEAD, HEAD_SIZE, PAYLOAD, PAYLOAD_SIZE = "<QI", 12, "<qB", 9
#: Added to the width where the document id is missing.
NO_ID = 128


def masked(crc: int) -> int:
    """The stored form of a checksum."""
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes) -> bytes:
    """One record; ``ids`` are little-endian unsigned 32-bit numbers."""
    wide = np.frombuffer(ids, "<u4")
    width = 2 if not len(wide) or wide.max() < 1 << 16 else 4
    start = struct.pack(PAYLOAD, 0, width | NO_ID) if doc_id is None else struct.pack(PAYLOAD, doc_id, width)
    payload = start + (wide.astype("<u2").tobytes() if width == 2 else ids)
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", masked(zlib.crc32(length))),
                     payload, struct.pack("<I", masked(zlib.crc32(payload)))])


def unframe(data: memoryview) -> tuple[int | None, bytes]:
    """Document id and ids of one record; raises if a checksum does not fit."""
    length, check = struct.unpack_from(HEAD, data)
    payload = data[HEAD_SIZE:HEAD_SIZE + length]
    if check != masked(zlib.crc32(data[:8])) or len(data) != HEAD_SIZE + length + 4:
        raise ValueError("damaged record: its length does not fit its checksum")
    if struct.unpack_from("<I", data, HEAD_SIZE + length)[0] != masked(zlib.crc32(payload)):
        raise ValueError("damaged record: its content does not fit its checksum")
    doc_id, width = struct.unpack_from(PAYLOAD, payload)
    if width & NO_ID:
        doc_id, width = None, width - NO_ID
    ids = payload[PAYLOAD_SIZE:]
    return doc_id, np.frombuffer(ids, "<u2").astype("<u4").tobytes() if width == 2 else bytes(ids)


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write them in ascending doc_id order.

    Each task writes one file of its range of ids into the shared ``folder``; the index goes
    to ``folder/index`` and is returned.  Every document ends with ``end_id``; a null or
    empty text is that id alone.  Rows with a null doc_id come first; they and repeated ids are
    written once for each row, in any order among themselves.  Other columns are ignored.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), struct.pack("<I", end_id)
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        number = TaskContext.get().partitionId()
        name = f"{number:06d}-{uuid.uuid4().hex}.rec"
        position = start = 0
        out = None
        try:
            for batch in batches:
                out = out or store.open_output_stream(f"{path}/{name}", buffer_size=CHUNK)
                rows = []
                for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                    ids = encode(text.as_py()) + end
                    record = frame(doc_id.as_py(), ids)
                    out.write(record)
                    rows.append((doc_id.as_py(), number, name, position, len(record), start, len(ids) // 4))
                    position += len(record)
                    start += len(ids) // 4
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(_INDEX_SCHEMA.names, r, strict=True)) for r in rows], _INDEX_SCHEMA)
        finally:
            if out:
                out.close()

    spark = docs.sparkSession
    rows = (docs.select(F.col("doc_id").cast("long"), "text")
            .repartitionByRange("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).sortWithinPartitions("doc_id"))
    rows.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


_INDEX_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("file_no", pa.int32()), ("file", pa.string()), ("position", pa.int64()),
    ("size", pa.int64()), ("start_in_file", pa.int64()), ("n_tokens", pa.int64())])


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of a folder of record files, with ``start``: ids of all records before."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    totals = index.groupBy("file_no").agg(F.sum("n_tokens").alias("total"))  # a row for each file
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file_no", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))
    return (index.join(starts, "file_no")
            .withColumn("start", F.col("file_start") + F.col("start_in_file")).drop("file_start"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that rows of an index name, in whatever order the rows come.

    Gives doc_id, start (ids of all records before) and ids (binary, little-endian unsigned
    32-bit).  Records that lie side by side are read together.  A damaged record raises.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        open_name, file = None, None
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in range(4)), strict=True))
            at = 0
            while at < len(rows):
                name, position, size, _ = rows[at]
                upto, end = at + 1, position + size
                while (upto < len(rows) and rows[upto][:2] == (name, end)
                       and end + rows[upto][2] - position <= CHUNK):
                    end += rows[upto][2]
                    upto += 1
                if name != open_name:
                    if file:
                        file.close()
                    open_name, file = name, store.open_input_file(f"{path}/{name}")
                data = memoryview(file.read_at(end - position, position))
                found = [unframe(data[p - position:p - position + s]) for _, p, s, _ in rows[at:upto]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d for d, _ in found], pa.int64()), pa.array([r[3] for r in rows[at:upto]], pa.int64()),
                     pa.array([i for _, i in found], pa.binary())], ["doc_id", "start", "ids"])
                at = upto
        if file:
            file.close()

    return index.select("file", "position", "size", "start").mapInArrow(read, "doc_id long, start long, ids binary")
