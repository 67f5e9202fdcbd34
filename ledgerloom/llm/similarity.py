"""Groups of documents whose word shingles overlap: a size-aware set join.

Two sets that are alike share elements early in any fixed order of them.
Small sets are indexed under every pair of their early elements, large ones
under single elements; the boundary is where enumerating pairs starts to cost
more than scanning lists.  Elements that many documents hold come last in the
order, so a passage common to many documents rarely makes candidates.

Documents with equal sets are joined first.  Under every key one pivot is
then compared with the others, which links most of a dense group; in the end
all pairs under a key that are still in different groups are compared, so no
link that could join two groups is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.components import components
from ..functions.lineage import stored, stored_alone
from ..session import shuffle_partitions
from .arrow import append_columns, compressed, decompressed
from .words import space_words

_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)

SKETCH_WORDS = 8
KEY_BITS = 40


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * _MIX[1]
    h = (h ^ (h >> np.uint64(27))) * _MIX[2]
    return h ^ (h >> np.uint64(31))


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; of the whole text if it is shorter."""
    words = space_words(text)
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(h))
    total = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        total = mixed(total + h[k:len(h) - size + 1 + k] * _MIX[k % 5])
    return np.unique(total)


def bucket(held: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The counters of shingles in a table whose size is a power of two."""
    return (held & np.uint64(len(counts) - 1)).astype(np.int64)


def keys(held: np.ndarray, counts: np.ndarray, boundary: int, percent: int, hot: float) -> tuple[np.ndarray, ...]:
    """The index keys of a set with their rests; then those whose elements are all counted over ``hot`` times.

    Two sets that are alike share at least one key.  A key's rest is how many
    elements two sets can share if the key holds the first ones they share:
    its own and all that come later in the order.
    """
    n = len(held)
    least = -(-percent * n // 100)
    if least == n and 100 * n // percent == n:
        return (np.empty(0, np.uint64), np.empty(0, np.int64)) * 2  # only an equal set is like it
    count = counts[bucket(held, counts)]
    order = np.argsort(count, kind="stable")  # ties stay in order of their hashes
    order = order[:n - least + 2]
    early, often = held[order], count[order] > hot
    out, rests, hots = [], [], []
    if n <= boundary:
        i, j = np.triu_indices(len(early), 1)
        out.append(mixed(np.minimum(early[i], early[j]) * _MIX[0] + np.maximum(early[i], early[j])))
        rests.append(n + 1 - j)
        hots.append(often[i] & often[j])
    if 100 * n > percent * boundary:
        out.append(early[:n - least + 1])
        rests.append(n - np.arange(n - least + 1))
        hots.append(often[:n - least + 1])
    out, rests, hots = np.concatenate(out), np.concatenate(rests), np.concatenate(hots)
    return out[~hots], rests[~hots], out[hots], rests[hots]


def sketch(held: np.ndarray) -> np.ndarray:
    """How many elements fall on each of ``64 * SKETCH_WORDS`` bits, odd or even.

    An element that only one of two sets has changes one bit, so the sets
    differ in at least as many elements as their sketches do in bits.
    """
    bits = 64 * SKETCH_WORDS
    return np.packbits(np.bincount((held >> np.uint64(40)).astype(np.int64) % bits, minlength=bits) & 1).view(np.int64)


def shingle_counts(docs: DataFrame, text: str, counters: int) -> np.ndarray:
    """A table of ``counters`` sums, each of how many documents hold the shingles that fall there.

    Its size does not grow with the documents.  A shingle of many documents
    stands out from the others in its counter.
    """
    block = min(counters, 1 << 14)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(counters, np.int64)
        for batch in batches:
            for value in batch.column(0):
                np.add.at(table, bucket(shingles(value.as_py()), table), 1)
        yield blocks(enumerate(table.reshape(-1, block)))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[at] = sums.get(at, 0) + np.frombuffer(data, np.int64)
        yield blocks(sums.items())

    def blocks(rows) -> pa.RecordBatch:
        found = [(at, t.tobytes()) for at, t in rows if t.any()]
        return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int32()),
                                           pa.array([f[1] for f in found], pa.binary())], ["block", "counts"])

    ddl = "block int, counts binary"
    sums = docs.select(F.col(text).cast("string")).mapInArrow(count, ddl).repartition("block").mapInArrow(total, ddl)
    out = np.zeros((counters // block, block), np.int64)
    for at, data in sums.collect():  # ``counters`` numbers
        out[at] = np.frombuffer(data, np.int64)
    return out.reshape(-1)


def usual_list(counts: np.ndarray) -> float:
    """How many documents hold a shingle that is not common, from the second moment of its counters."""
    rest = counts[counts <= max(2, 2 * counts.mean())].astype(float)
    return max(1.0, (rest ** 2).sum() / max(rest.sum(), 1) - rest.mean())


def cheapest_boundary(list_length: float, percent: int) -> int:
    """The largest set for which pairs cost no more than scanning a list for each single element."""
    n = 2
    while True:
        early = n + 1 - -(-percent * (n + 1) // 100) + 1
        if early * (early + 1) / 2 > early * (1 + list_length):
            return n
        n += 1


def packed(rows: np.ndarray) -> bytes:
    """Rows of 64-bit integers, equal bytes side by side, so that Spark's compression finds them."""
    return rows.view(np.uint8).reshape(len(rows), -1, 8).transpose(0, 2, 1).tobytes()


def unpacked(data: bytes, rows: int = 4) -> np.ndarray:
    """What ``packed`` was given."""
    parts = np.frombuffer(data, np.uint8).reshape(rows, 8, -1).transpose(0, 2, 1)
    return np.ascontiguousarray(parts).view(np.int64)[..., 0]


def shared_keys(sets: DataFrame, total: int) -> DataFrame:
    """``key``, ``id``, ``n`` and ``rest`` of every key that several sets have; ``total`` keys at most.

    Keys travel packed, by the slice of hash space that they fall in, and only
    their first ``KEY_BITS`` bits: the few that become equal by this are compared
    for nothing.  Those in ``hot`` are shared for certain: they are dealt evenly
    and pass at once.
    """
    slices = max(shuffle_partitions(sets.sparkSession), math.ceil(total / 2_000_000))

    def flat(batch: pa.RecordBatch, column: int) -> np.ndarray:
        """``key``, ``id``, ``n`` and ``rest`` for every element of an array column and the one after it."""
        lists = batch.column(column)
        size = np.diff(lists.offsets.to_numpy())
        return np.stack([lists.flatten().to_numpy(zero_copy_only=False),
                         *[np.repeat(batch.column(i).to_numpy(), size) for i in (0, 1)],
                         batch.column(column + 1).flatten().to_numpy(zero_copy_only=False)])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare, often = flat(batch, 2), flat(batch, 4)
            rare[0] &= -1 << 64 - KEY_BITS
            for rows in (rare, often):
                rows[3] = rows[2] - rows[3]  # how many elements come before: smaller numbers than the rests
            rare = rare[:, np.argsort(rare[0].view(np.uint64))]
            part = ((rare[0].view(np.uint64) >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(int)
            edges = np.flatnonzero(np.diff(part, prepend=-1))
            out = [(int(part[a]), False, compressed(packed(np.ascontiguousarray(rare[:, a:b]))))
                   for a, b in zip(edges, [*edges[1:], len(part)], strict=True)]
            for at in range(0, often.shape[1], 20_000):
                own = np.ascontiguousarray(often[:, at:at + 20_000])
                out.append((int(own[1, 0]) % slices, True, compressed(packed(own))))
            if out:
                types = (pa.int32(), pa.bool_(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], ["slice", "common", "packed"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        names = ["key", "id", "n", "rest"]

        def received(data: bytes) -> np.ndarray:
            key, owner, n, before = unpacked(decompressed(data))
            return np.stack([key, owner, n, n - before])

        for batch in batches:
            for part, often, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if often:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in received(data)], names)
                else:
                    held.setdefault(part, []).append(received(data))
        for part in list(held):
            rows = np.concatenate(held.pop(part), axis=1)
            rows = rows[:, np.argsort(rows[0], kind="stable")]
            same = rows[0, 1:] == rows[0, :-1]
            shared = np.append(same, False) | np.append(False, same)
            yield pa.RecordBatch.from_arrays([pa.array(c[shared]) for c in rows], names)

    sent = sets.select("id", "n", "keys", "rests", "hot", "hot_rests").mapInArrow(spread, "slice int, common boolean, packed binary")
    return sent.repartition(slices, "slice").mapInArrow(repeated, "key long, id long, n long, rest long")


SET_COLUMNS = ("n_shingles long, mark binary, keys array<long>, rests array<long>, "
               "hot array<long>, hot_rests array<long>, sketch array<long>")


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75,
                   counters: int = 1 << 20) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their sets' intersection is at least ``percent`` of the
    union; a component is named by its smallest id.  Null and empty texts have
    no shingles and stay alone.  Repeated rows are returned each; a row without
    an id takes part in no group and is its own component (null).  ``counters``,
    a power of two, is the size of the table that tells common shingles.
    Ids should name one text each: of several texts under one id, only one is compared.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    counts = shingle_counts(rows, "text", counters)
    boundary, hot = cheapest_boundary(usual_list(counts), percent), 1000 + 2 * counts.mean()
    sent = docs.sparkSession.sparkContext.broadcast(counts)

    def start():
        def one(text: str | None) -> tuple:
            held = shingles(text)
            mark = xxhash.xxh3_128_digest(held.tobytes()) if len(held) else None
            return len(held), mark, *(k.view(np.int64) for k in keys(held, sent.value, boundary, percent, hot)), sketch(held)

        return lambda texts: [one(t) for t in texts]

    sets = stored(append_columns(rows, ["text"], SET_COLUMNS, start).drop("text"))
    equal = stored(sets.where("mark is not null").groupBy("mark").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")))
    firsts = first_sets(sets, equal).select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "keys", "rests", "hot", "hot_rests")
    total = sets.agg(F.sum(F.size("keys") + F.size("hot"))).first()[0] or 0
    lists = stored_alone(lambda: shared_keys(firsts, total))
    sketches = sets.select(F.col("doc_id").alias("id"), "sketch").dropDuplicates(["id"])
    found = stored_alone(lambda: link_lists(lists, rows, sketches, percent))
    named = equal.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        "mark", F.coalesce("component", "first").alias("component_id"))
    out = sets.select("doc_id", "n_shingles", "mark").join(named, "mark", "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def first_sets(sets: DataFrame, equal: DataFrame) -> DataFrame:
    """The ``sets`` whose ``doc_id`` is the ``first`` of some ``mark`` in ``equal``.

    Most sets have no equal one.  They pass where they are; only the others are
    looked up, since sets are too large to be shuffled all.
    """
    likely = likely_rows(sets, equal.where("rows > 1"), "mark")
    firsts = equal.select(F.col("first").alias("doc_id")).where("doc_id is not null").distinct()
    alone = likely_rows(sets, equal.where("rows > 1"), "mark", others=True).where("doc_id is not null and mark is not null")
    return alone.union(likely.join(firsts, "doc_id", "leftsemi"))


def likely_rows(rows: DataFrame, wanted: DataFrame, column: str = "doc_id", slots: int = 1 << 17, others: bool = False) -> DataFrame:
    """All ``rows`` whose ``column`` has a value that it has in ``wanted``, and few more; or else the ``others``.

    The values are told by ``slots`` times 64 bits at most, so the other rows need no shuffle.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(slots)).alias("_slot")
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({column}), 58) as int))").alias("_bit")
    told = wanted.select(slot, bit).groupBy("_slot").agg(F.bit_or("_bit").alias("_bits"))
    found = rows.select("*", slot, bit).join(F.broadcast(told), "_slot", "left")
    likely = F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.lit(False))
    return found.where(~likely if others else likely).select(*rows.columns)


def link_lists(lists: DataFrame, rows: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``component`` of the sets that link with another under some key.

    Two sets are compared only if what is left of both after the key's
    elements is enough for a link, and their sketches don't differ too much.
    So unlike documents with a common passage rarely meet.
    """
    enough = F.least("rest", "left") * (100 + percent) >= percent * (F.col("n") + F.col("m"))
    early = F.col("rest") * (100 + percent) >= 2 * percent * F.col("n")  # holds for the smaller set of a pair

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = lru_cache(16)(shingles)  # pairs come sorted by one side
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = held(x.as_py()), held(y.as_py())
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the pairs ``a``, ``b`` whose sets are alike.  Texts travel: they compress, hashes do not."""
        texts = likely_rows(rows, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
        texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"))  # the same one for an id in every turn
        both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a")
                .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("y")), "b"))
        return both.select("a", "b", "x", "y").mapInArrow(compared, "a long, b long")

    size = lists.count()
    links = lists.sparkSession.createDataFrame([], "a long, b long")
    held = lists.withColumn("component", F.col("id"))
    turn, before = 0, None
    while True:
        group = held.groupBy("key", "component").agg(F.count("*").alias("c"), F.count_if(early).alias("e")).groupBy("key").agg(
            (F.sum("c") * F.sum("e") - F.sum(F.col("c") * F.col("e"))).alias("pairs"))
        open_keys = stored(group.where("pairs > 0"))
        left = open_keys.agg(F.sum("pairs")).first()[0] or 0
        held = stored(held.join(open_keys.select("key"), "key", "leftsemi"))
        last = left <= (10 if turn else 2) * size or (turn > 0 and 2 * left > before)  # pivots join few of the rest
        if last:
            words = [F.col("sketch")[i].alias(f"x{i}") for i in range(SKETCH_WORDS)]
            held = held.join(sketches, "id").select("key", "id", "n", "rest", "component", *words)
            held = held.repartition(shuffle_partitions(held.sparkSession), "key")  # few rows can make many pairs
            differing = sum((F.bit_count(F.col(f"x{i}").bitwiseXOR(F.col(f"y{i}"))) for i in range(SKETCH_WORDS)), F.lit(0))
            near = differing * (100 + percent) <= (100 - percent) * (F.col("n") + F.col("m"))
            smaller = held.where(early).select(
                "key", F.col("id").alias("b"), F.col("n").alias("m"), F.col("rest").alias("left"), F.col("component").alias("other"),
                *[F.col(f"x{i}").alias(f"y{i}") for i in range(SKETCH_WORDS)])
            pairs = held.withColumnRenamed("id", "a").join(smaller, "key").where(
                (F.struct("m", "b") < F.struct("n", "a")) & (F.col("component") != F.col("other")) & enough & near)
        else:
            # The set with the fewest elements of its own before the key is likely to be in the middle of its group.
            pivot = held.groupBy("key").agg(F.min(F.struct(
                (F.col("n") - F.col("rest")).alias("own"), F.xxhash64("id", F.lit(turn)).alias("h"), F.col("id").alias("b"), F.col("n").alias("m"),
                F.col("rest").alias("left"), F.col("component").alias("other"))).alias("p")).select("key", "p.*").drop("own", "h")
            pairs = held.withColumnRenamed("id", "a").join(pivot, "key").where((F.col("component") != F.col("other")) & enough)
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        if turn:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs)
        tried = tried.union(pairs) if turn else pairs
        links = stored_alone(lambda: links.union(linked(pairs)))
        found = stored_alone(lambda: components(links))
        if last:
            return found
        named = held.drop("component").join(found, "id", "left")
        held = named.withColumn("component", F.coalesce("component", "id")).select("key", "id", "n", "rest", "component")
        turn, before = turn + 1, left
