"""Removing long byte strings that a corpus repeats.

Every string of ``length`` bytes holds an anchor: the place of its smallest
hash of ``GRAM`` bytes, which is the same wherever the string stands.  Equal
surroundings of anchors are found by counting their hashes.  Where the same
anchor has different surroundings, the suffixes that start around it are
brought in order by polynomial prefix hashes, neighbours with equal hashes
are checked byte by byte, and their strings are marked.

Passages can also be measured in words: every run of so many words is then
counted by a 64-bit hash of its bytes, in packed blocks of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lineage import stored, stored_alone
from ..session import shuffle_partitions
from .arrow import append_columns, compress_texts, decompressed, quoted
from .language_model import BLOCK_BYTES, add_up, distinct_runs, packed_runs, unpack

GRAM = 64
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\f\v"))
_VALUES = np.random.Generator(np.random.PCG64(11)).integers(1, 2 ** 64, 256, np.uint64)


class Prefixes:
    """Polynomial hashes of any substring from prefix sums, modulo 2**64."""

    up = down = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data)
        if len(Prefixes.up) <= n:
            size = 2 * n + 1
            powers = lambda b: np.cumprod(np.append(np.uint64(1), np.full(size, b, np.uint64)))
            Prefixes.up, Prefixes.down = powers(_BASE), powers(pow(_BASE, -1, 2 ** 64))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[np.frombuffer(data, np.uint8)] * Prefixes.up[:n], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        h = (self.sums[stops] - self.sums[starts]) * Prefixes.down[starts]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, hash of the gram, hash of the surroundings) of every anchor.

    The surroundings are all strings of ``length`` bytes that hold the gram.
    """
    if len(data) < length:
        return (np.empty(0, np.int64), *2 * [np.empty(0, np.uint64)])
    prefixes, n = Prefixes(data), len(data)
    at = np.arange(n - GRAM + 1)
    grams = prefixes.hashes(at, at + GRAM)
    least, width, window = grams, 1, length - GRAM + 1
    while 2 * width <= window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < window:
        least = np.minimum(least[:width - window], least[window - width:])
    places = np.flatnonzero(np.isin(grams, least[np.flatnonzero(np.diff(least, prepend=~least[0]))]))
    left = np.maximum(places - (length - GRAM), 0)
    around = prefixes.hashes(left, np.minimum(places + length, n)) + (places - left).astype(np.uint64)
    return places, grams[places], around


def equal_strings(texts: list[bytes], length: int, groups: list[int], places: list[int]) -> list[list[tuple[int, int]]]:
    """For every text the ranges covered by strings that another text of its group has.

    Strings are compared where they stand equally far from the texts' anchors at
    ``places``, so one string seen from two anchors is no repeat of itself.
    """
    hashes, owner, start = [], [], []
    for i, data in enumerate(texts):
        if len(data) >= length:
            at = np.arange(len(data) - length + 1)
            seen_from = np.uint64(groups[i]) * np.uint64(_BASE) + (at - places[i]).astype(np.uint64)
            hashes.append(Prefixes(data).hashes(at, at + length) + seen_from * np.uint64(0xBF58476D1CE4E5B9))
            owner.append(np.full(len(at), i))
            start.append(at)
    out: list[list[tuple[int, int]]] = [[] for _ in texts]
    if not hashes:
        return out
    found, owners, starts = map(np.concatenate, (hashes, owner, start))
    order = np.argsort(found, kind="stable")
    same = np.flatnonzero(found[order[1:]] == found[order[:-1]])
    if not len(same):
        return out
    pairs = np.stack([order[same], order[same + 1]])
    pairs = pairs[:, np.argsort(pairs[0])]
    marked = np.zeros(len(found), bool)
    # Pairs that move on together, byte by byte, are compared as one longer string.
    steps = (np.diff(pairs, prepend=-2) != 1) | (np.diff(owners[pairs], prepend=-1) != 0)
    runs = np.flatnonzero(steps.any(axis=0))
    for at, end in zip(runs, [*runs[1:], pairs.shape[1]], strict=True):
        (a, b), n = pairs[:, at], end - at
        i, j, x, y = owners[a], owners[b], starts[a], starts[b]
        if groups[i] != groups[j] or x - places[i] != y - places[j]:
            continue
        if texts[i][x:x + n - 1 + length] == texts[j][y:y + n - 1 + length]:
            marked[a:a + n] = marked[b:b + n] = True
            continue
        for k in range(n):  # some hashes collide
            if texts[i][x + k:x + k + length] == texts[j][y + k:y + k + length]:
                marked[a + k] = marked[b + k] = True
    hits = np.flatnonzero(marked)
    first = np.flatnonzero((np.diff(hits, prepend=-2) != 1) | (np.diff(owners[hits], prepend=-1) != 0))
    for a, b in zip(first, [*first[1:], len(hits)], strict=True):
        out[owners[hits[a]]].append((int(starts[hits[a]]), int(starts[hits[b - 1]]) + length))
    return out


def mark_repeats(docs: DataFrame, text: str = "text", length: int = 400, group_rows: int = 4000,
                 words: int | None = None) -> DataFrame:
    """``docs`` with ``spans``, the byte ranges that strings of ``length`` repeated anywhere cover.

    Copies count as repeats of each other, the first included.  Null and short
    texts have no spans.  Documents are told apart by their text, so repeated
    rows and missing ids do no harm.  Anchors with over ``group_rows``
    different surroundings are refined by counts, so no task gathers them.
    With ``words``, the ranges of repeated runs of so many words are among the spans.
    """
    names = [c for c in docs.columns if c.lower() != "spans"]
    body = quoted(text).cast("string")
    rows = docs.select(*[quoted(c) for c in names], F.xxhash64(body, F.octet_length(body)).alias("_doc"))
    texts = docs.select(body.alias("data"), F.xxhash64(body, F.octet_length(body)).alias("_doc")).where("data is not null")
    spans = stored_alone(lambda: repeated_spans(texts, length, group_rows))
    if words:
        runs, none = stored_alone(lambda: repeated_passages(docs, text, words)), F.array().cast(spans.schema["spans"].dataType)
        spans = spans.join(runs, "_doc", "full").select(
            "_doc", F.array_sort(F.concat(F.coalesce("spans", none), F.coalesce("_runs", none))).alias("spans"))
    return rows.join(spans, "_doc", "left").drop("_doc")


def repeated_spans(texts: DataFrame, length: int, group_rows: int) -> DataFrame:
    """``_doc`` and ``spans`` of the texts (``_doc``, ``data``) that hold repeated strings."""
    def start():
        def one(data: str) -> tuple:
            places, grams, around = anchors(data.encode(), length)
            return ([{"at": a, "gram": g, "around": s} for a, g, s in zip(
                places.tolist(), grams.view(np.int64).tolist(), around.view(np.int64).tolist(), strict=True)],)

        return lambda data: [one(d) for d in data]

    found = stored(append_columns(texts, ["data"], "found array<struct<at:int,gram:long,around:long>>", start)
                   .select("_doc", F.inline("found")))
    kinds = found.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct("_doc", "at")).alias("one"))
    kinds = stored(kinds)
    settled = found.join(kinds.where("n > 1").select("gram", "around"), ["gram", "around"], "leftsemi").select(
        "_doc", F.greatest(F.col("at") - (length - GRAM), F.lit(0)).alias("start"), (F.col("at") + length).alias("stop"))
    spread = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    doubtful = kinds.join(spread, "gram").select("gram", "kinds", "one.*")
    near = stored(cut_surroundings(texts.dropDuplicates(["_doc"]), doubtful, length))
    few, many = near.where(F.col("kinds") <= group_rows), near.where(F.col("kinds") > group_rows)
    spans = settled.union(compare_surroundings(few, length)).union(count_surroundings(many, length, group_rows)).distinct()
    return spans.groupBy("_doc").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))


def cut_surroundings(texts: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes around one document's anchor for every kind of surroundings."""
    own = places.groupBy("_doc").agg(F.collect_list(F.struct("gram", "kinds", "at")).alias("places"))
    rows = texts.join(own, "_doc").select("_doc", F.col("data").cast("binary").alias("data"), F.inline("places"))
    left = F.greatest(F.col("at") - (length - GRAM), F.lit(0))
    return rows.select("_doc", "gram", "kinds", "at", left.alias("start"),
                       F.substring("data", left + 1, F.col("at") + length - left).alias("near"))


def compare_surroundings(near: DataFrame, length: int) -> DataFrame:
    """``_doc``, ``start`` and ``stop`` of what the surroundings of one anchor share."""
    dealt = (near.repartition(shuffle_partitions(near.sparkSession), "gram").sortWithinPartitions("gram")
             .select("gram", "_doc", "at", "start", "near"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if len(held) >= 2000 and row[0] != held[-1][0]:
                    yield compared(held)
                    held = []
                held.append(row)
        if held:
            yield compared(held)

    def compared(held: list[tuple]) -> pa.RecordBatch:
        spans = equal_strings([r[4] for r in held], length, [r[0] & (1 << 64) - 1 for r in held], [r[2] - r[3] for r in held])
        out = [(r[1], r[3] + a, r[3] + b) for r, own in zip(held, spans, strict=True) for a, b in own]
        columns = zip(*out, strict=True) if out else ([], [], [])
        types = (pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["_doc", "start", "stop"])

    return dealt.mapInArrow(run, "_doc long, start int, stop int")


def count_surroundings(near: DataFrame, length: int, group_rows: int) -> DataFrame:
    """What ``compare_surroundings`` returns, for anchors with too many surroundings to gather.

    The strings around an anchor are cut into blocks by their distance from it,
    first in two: most surroundings share too little on either side to go on.
    If a block's bytes occur twice, so do all its strings; if even the bytes
    that all its strings share occur once, none does.  What is left is compared
    where up to ``group_rows`` blocks share those bytes, else cut again, down to
    single strings.
    """
    spans = near.select("_doc", "start", F.col("start").alias("stop")).limit(0)
    open_ = near.select("_doc", "gram", "at", "start", "near", F.lit(0).alias("low"), F.lit(length - GRAM).alias("high"))
    for width in ((length - GRAM) // 2 + 1, length // 20, 1):
        first = F.col("at") - F.col("b")  # where the block's strings begin and end
        rows = (open_.withColumn("a", F.explode(F.sequence("low", "high", F.lit(width))))
                .withColumn("b", F.least(F.col("a") + width - 1, "high"))
                .withColumn("from", F.greatest(first, "start"))
                .withColumn("to", F.least(F.col("at") - F.col("a") + length, F.col("start") + F.length("near")))
                .where((F.col("to") - F.col("from") >= length) & (F.col("at") >= F.col("a"))))
        piece = lambda a, b: F.substring("near", a - F.col("start") + 1, b - a)
        rows = rows.select("_doc", "gram", "at", "a", "b", "from", "to", piece(F.col("from"), F.col("to")).alias("bytes"),
                           F.xxhash64(piece(F.col("at") - F.col("a"), first + length)).alias("core"))
        rows = stored(rows.withColumn("all", F.xxhash64("bytes", F.col("at") - F.col("from"))))
        kinds = rows.groupBy("gram", "a", "core", "all").agg(
            F.count("*").alias("n"), F.min(F.struct("_doc", "at", "from", "b", "bytes")).alias("one"))
        same = ["gram", "a", "core", "all"]
        spans = spans.union(rows.join(kinds.where("n > 1").select(*same), same, "leftsemi").select("_doc", "from", "to"))
        spread = kinds.groupBy("gram", "a", "core").agg(F.count("*").alias("kinds")).where("kinds > 1")
        left = kinds.join(spread, ["gram", "a", "core"]).select(
            "one._doc", "gram", "one.at", F.col("one.from").alias("start"), F.col("one.bytes").alias("near"),
            F.col("a").alias("low"), F.col("one.b").alias("high"), "core", "kinds")
        few = left.where(F.col("kinds") <= group_rows).withColumn("gram", F.xxhash64("gram", "low", "core"))
        spans = spans.union(compare_surroundings(few, length))
        open_ = left.where(F.col("kinds") > group_rows).drop("core", "kinds")
    return spans


def passages(data: bytes, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, stop, hash) of every run of ``words`` words between white space."""
    space = np.concatenate([[True], _SPACE[np.frombuffer(data, np.uint8)], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, stops = edges[::2], edges[1::2][words - 1:]
    starts = starts[:len(stops)]
    if not len(stops):
        return starts, stops, np.empty(0, np.uint64)
    return starts, stops, np.maximum(Prefixes(data).hashes(starts, stops), np.uint64(1))


def repeated_passages(docs: DataFrame, text: str, words: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``_doc``, the hash of a text, and ``_runs``, the byte ranges that repeated runs of ``words`` words cover."""
    body = quoted(text).cast("string")
    size = docs.agg(F.sum(F.octet_length(body))).first()[0] or 0
    blocks = max(shuffle_partitions(docs.sparkSession), size // block_bytes)
    bucket_bits = (blocks - 1).bit_length()
    # Equal texts are counted, not sent again.
    texts = docs.where(body.isNotNull()).select(F.xxhash64(body, F.octet_length(body)).alias("_doc"), body.alias("data"))
    texts = (compress_texts(texts, "data").groupBy("_doc").agg(F.first("data").alias("data"), F.count("*").alias("n"))
             .withColumn("block", F.pmod("_doc", F.lit(blocks)).cast("long")))

    def hashes(block: pa.Table) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        return [passages(decompressed(t), words) for t in block["data"].to_pylist()]

    def ask(block: pa.Table) -> pa.Table:
        found = [h for (_, _, h), n in zip(hashes(block), block["n"].to_pylist(), strict=True) for _ in range(min(n, 2))]
        return packed_runs(block["block"][0].as_py(), found, bucket_bits)

    def mark(block: pa.Table, told: pa.Table) -> pa.Table:
        every = hashes(block)
        found, _ = distinct_runs([h for _, _, h in every])
        totals = np.concatenate([unpack(t) for t in told.sort_by("bucket")["totals"].to_pylist()])
        out = []
        for starts, stops, h in every:
            runs: list[dict] = []
            for i in np.flatnonzero(totals[np.searchsorted(found, h)] > 1).tolist():
                if runs and starts[i] <= runs[-1]["stop"]:
                    runs[-1]["stop"] = int(stops[i])
                else:
                    runs.append({"start": int(starts[i]), "stop": int(stops[i])})
            out.append(runs)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        return pa.table({"_doc": block["_doc"], "_runs": pa.array(out, kind)})

    asked = texts.groupBy("block").applyInArrow(ask, "block long, bucket long, runs binary, counts binary")
    told = asked.groupBy("bucket").applyInArrow(add_up, "block long, bucket long, totals binary")
    return texts.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        mark, "_doc long, _runs array<struct<start:int,stop:int>>").where(F.size("_runs") > 0)


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 400,
                   group_rows: int = 4000, words: int | None = None) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept_text``.

    ``kept_text`` leaves out characters that a removed range cuts in two; the
    other columns count bytes.  Null texts count as empty.  With ``words``,
    repeated runs of so many words go too, however few bytes they take.
    """
    def start():
        def one(data: str | None, spans: list | None) -> tuple:
            raw, runs, kept, at = (data or "").encode(), [], [], 0
            for s in spans or []:
                a, b = s["start"], min(s["stop"], len(raw))
                if runs and a <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], b)
                elif b - a >= length or words:
                    runs.append([a, b])
            for a, b in runs:
                kept.append(raw[at:a])
                at = b
            kept.append(raw[at:])
            left = b"".join(kept)
            clean = "".join(k.decode("utf-8", "ignore") for k in kept)
            return len(raw), len(raw) - len(left), len(runs), hashlib.sha256(left).hexdigest(), clean

        return lambda texts, spans: [one(*r) for r in zip(texts, spans, strict=True)]

    marked = mark_repeats(docs, text, length, group_rows, words)
    return append_columns(marked, [text, "spans"],
                          "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string", start).drop("spans")
