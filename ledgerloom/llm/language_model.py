"""Scoring texts by how predictable their words are from the rest of the corpus.

Stupid backoff over runs of up to three words: a run that other documents
hold scores its count over that of the run without its last word; any other
scores ``backoff`` times the run without its first word.  A document's own
words are taken out of every count, so no text vouches for itself.

Documents are dealt into blocks.  A block sends its distinct runs, counted and
packed, to a count table partitioned by their hash and gets the corpus counts
back, so a frequent word costs one entry a block rather than one a document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import shuffle_partitions
from .arrow import compress_texts, compressed, decompressed
from .similarity import mixed
from .words import space_words

_NEXT = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 8 << 20


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed byte planes, all lowest bytes first: takes little where they are small."""
    return compressed(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(decompressed(data), np.uint8).reshape(8, -1).T).view("<u8").ravel()


def word_runs(texts: list[str | None], order: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Each word's document and place in it, and for 1 to ``order`` words the hash of the run it ends.

    A run that would begin before its document is 0, as is the run of no words.
    """
    words = [space_words(t) for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    doc = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    one = np.fromiter((xxhash.xxh64_intdigest(w) for ws in words for w in ws), np.uint64, len(doc))
    runs, h = [], one
    for k in range(order):
        if k:
            h = mixed(np.concatenate([one[:1], h[:-1]]) * _NEXT + one)
        runs.append(np.where(place >= k, np.maximum(h, np.uint64(1)), np.uint64(0)))
    return doc, place, runs


def distinct_runs(runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs in order, the run of no words first, and how often each occurs."""
    every = np.concatenate(runs)
    found, counts = np.unique(every[every > 0], return_counts=True)
    return np.concatenate([[np.uint64(0)], found]), np.concatenate([[len(runs[0])], counts])


def readable(block: pa.Table) -> pa.Table:
    """A block whose texts came compressed."""
    texts = [None if t is None else decompressed(t).decode() for t in block["text"].to_pylist()]
    return block.set_column(block.schema.get_field_index("text"), "text", pa.array(texts, pa.large_string()))


def block_runs(block: pa.Table, order: int, bucket_bits: int) -> pa.Table:
    """A block's distinct runs, a row for each part of the count table."""
    return packed_runs(block["block"][0].as_py(), word_runs(block["text"].to_pylist(), order)[2], bucket_bits)


def packed_runs(block: int, every: list[np.ndarray], bucket_bits: int) -> pa.Table:
    """The distinct ones of a block's hashes, packed for ``add_up``."""
    found, counts = distinct_runs(every)
    buckets = found >> np.uint64(64 - bucket_bits)
    starts = np.flatnonzero(np.diff(buckets, prepend=buckets[:1] + np.uint64(1)))
    ends = [*starts[1:], len(found)]
    return pa.table({
        "block": pa.array([block] * len(starts), pa.int64()),
        "bucket": pa.array(buckets[starts].astype(np.int64)),
        "runs": pa.array([pack(np.diff(found[a:b], prepend=np.uint64(0))) for a, b in zip(starts, ends, strict=True)], pa.binary()),
        "counts": pa.array([pack(counts[a:b]) for a, b in zip(starts, ends, strict=True)], pa.binary())})


def add_up(bucket: pa.Table) -> pa.Table:
    """One part of the count table, told to every block for the runs it holds."""
    runs = [np.cumsum(unpack(r), dtype=np.uint64) for r in bucket["runs"].to_pylist()]
    counts = np.concatenate([unpack(c) for c in bucket["counts"].to_pylist()])
    _, at = np.unique(np.concatenate(runs), return_inverse=True)
    totals = np.bincount(at, counts).astype(np.uint64)[at]
    parts = np.split(totals, np.cumsum([len(r) for r in runs])[:-1])
    return pa.table({"block": bucket["block"], "bucket": bucket["bucket"],
                     "totals": pa.array([pack(p) for p in parts], pa.binary())})


def counts_elsewhere(runs: list[np.ndarray], doc: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How often other documents hold each run, a row for each length; ``totals`` belong to ``distinct_runs``.

    One sort brings equal runs together, in order of their documents, so none is searched for.
    """
    every = np.concatenate(runs)
    order = np.argsort(every, kind="stable")
    found, docs = every[order], np.tile(doc, len(runs))[order]
    another = np.diff(found, prepend=np.uint64(0)) != 0
    starts = np.flatnonzero(another | (np.diff(docs, prepend=-1) != 0))
    own = np.diff(starts, append=len(every))
    others = np.empty(len(every), np.int64)
    others[order] = totals[np.cumsum(another)] - np.repeat(own, own)
    return others.reshape(len(runs), -1)


def score_block(block: pa.Table, told: pa.Table, order: int, backoff: float) -> pa.Table:
    """The score of every document of a block from the corpus counts of its runs."""
    doc, place, runs = word_runs(block["text"].to_pylist(), order)
    totals = np.concatenate([unpack(t) for t in told.sort_by("bucket")["totals"].to_pylist()]).astype(np.int64)
    n_words = np.bincount(doc, minlength=block.num_rows)
    shorter = np.maximum(totals[0] - n_words[doc], 1)
    score, missed = np.zeros(len(doc)), np.zeros(len(doc), bool)
    for k, (run, others) in enumerate(zip(runs, counts_elsewhere(runs, doc, totals), strict=True)):
        whole = place >= k
        if k == 0:
            seen = others > 0
            score = np.log(np.maximum(others, 0.5) / shorter)
        else:
            held = np.concatenate([shorter[:1], shorter[:-1]])
            others[held == 0] = 0  # no text has a run without its beginning: another run shares its hash
            seen = others > 0
            share = np.log(np.where(whole & seen, others, 1) / np.where(whole & seen, held, 1))
            score = np.where(whole, np.where(seen, share, score + np.log(backoff)), score)
        missed = np.where(whole, ~seen, missed)
        shorter = others
    total = np.bincount(doc, score, block.num_rows)
    return pa.table({
        "doc_id": block["doc_id"], "n_words": pa.array(n_words, pa.int64()),
        "n_backed_off": pa.array(np.bincount(doc, missed, block.num_rows).astype(np.int64)),
        "score": pa.array(total / np.maximum(n_words, 1), pa.float64(), mask=n_words == 0)})


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", order: int = 3, backoff: float = 0.4,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_backed_off`` and ``score`` of every row.

    ``score`` is the mean natural logarithm over the words; a word that no
    other document has counts as half an occurrence.  ``n_backed_off`` counts
    the words whose longest run, of ``order`` words or back to the start, no
    other document has.  Texts without words have a null score.  Every row is a
    document of its own, so repeated rows vouch for each other.
    """
    body = F.col(text).cast("string")
    size = docs.agg(F.sum(F.octet_length(body))).first()[0] or 0
    blocks = max(shuffle_partitions(docs.sparkSession), size // block_bytes)
    bucket_bits = (blocks - 1).bit_length()
    rows = docs.select(F.col(doc_id).alias("doc_id"), body.alias("text"),
                       F.pmod(F.xxhash64(doc_id, body), F.lit(blocks)).cast("long").alias("block"))
    rows = compress_texts(rows, "text").select("doc_id", "text", "block")
    asked = rows.groupBy("block").applyInArrow(
        lambda block: block_runs(readable(block), order, bucket_bits),
        "block long, bucket long, runs binary, counts binary")
    told = asked.groupBy("bucket").applyInArrow(add_up, "block long, bucket long, totals binary")
    out = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL("n_words long, n_backed_off long, score double")])
    return rows.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        lambda block, told: score_block(readable(block), told, order, backoff), out)
