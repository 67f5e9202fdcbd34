"""Token sequences in files of length-delimited, checksummed records.

A record is the payload's length (8 bytes), the masked CRC-32 of those
bytes, the payload and its masked CRC-32, all little-endian.  The payload is
the document id (8 bytes), whether there is one and the width of a token id
(a byte each), then the token ids.  An index table beside the files holds
every record's offset, so records can be read in any order.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions
from .files import attempt_file, open_input, open_output
from .tokens import text_encoder

INDEX = "file string, part int, record long, doc_id long, offset long, n_tokens long"
_HEAD, _PAYLOAD = "<QI", "<q?B"


def masked(data: bytes) -> int:
    """CRC-32 rotated and shifted, so that a checksum of checksums stays useful."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked(length)) + payload + struct.pack("<I", masked(payload))


def read_frame(handle) -> bytes | None:
    """The payload at the handle's position; None at the end of the file."""
    head = handle.read(struct.calcsize(_HEAD))
    if not head:
        return None
    length, check = struct.unpack(_HEAD, head)
    if check != masked(head[:8]):
        raise ValueError("the record's length is damaged")
    payload = handle.read(length)
    if struct.unpack("<I", handle.read(4))[0] != masked(payload):
        raise ValueError("the record is damaged")
    return payload


def unpack(payload: bytes) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of a record."""
    doc_id, named, width = struct.unpack_from(_PAYLOAD, payload)
    return doc_id if named else None, np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_PAYLOAD))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, write the records in order of ``doc_id`` and index them.

    Every sequence ends with ``end_id``; a null or empty text is that id alone.
    Null ids come first; repeated rows are all written.  The index is written
    to ``folder``/index and returned.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    rows = rows.repartitionByRange(shuffle_partitions(docs.sparkSession), *order).sortWithinPartitions(*order)

    def run(batches):
        encoder, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.dtype).tobytes()
        path, out, offset, record = attempt_file(f"{folder}/records", ".tokens"), None, 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                ids, texts = (c.to_pylist() for c in batch.slice(at, 1000).columns)
                found = []
                for i, tokens in zip(ids, encoder.encode(texts), strict=True):
                    out = out or open_output(path)
                    head = struct.pack(_PAYLOAD, i or 0, i is not None, encoder.dtype.itemsize)
                    out.write(data := frame(head + tokens + end))
                    found.append((path, part, record, i, offset, len(tokens) // encoder.dtype.itemsize + 1))
                    offset, record = offset + len(data), record + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)
        if out:
            out.close()

    names = ["file", "part", "record", "doc_id", "offset", "n_tokens"]
    types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    rows.mapInArrow(run, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, chunk_bytes: int = 8 << 20) -> DataFrame:
    """Every record with its place in the whole token stream.

    Returns ``doc_id``, ``start`` (tokens of all records before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit).  Each task streams its files.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long").alias("start"))

    def run(batches):
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with open_input(path) as handle:
                    rows, size = [], 0
                    while (payload := read_frame(handle)) is not None:
                        doc_id, ids = unpack(payload)
                        rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                        start, size = start + len(ids), size + 4 * len(ids)
                        if size > chunk_bytes:
                            yield batch_of(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch_of(rows)

    def batch_of(rows):
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                          ["doc_id", "start", "n_tokens", "ids"])

    return files.repartition(shuffle_partitions(spark), "file").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")
