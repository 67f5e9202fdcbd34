"""Packing token sequences into training sequences of a fixed length.

Best fit gives a first packing of each group of pieces.  A local search then
empties bins: it takes the least filled one and moves its pieces into others,
or swaps one or two of them for a smaller piece elsewhere.  Every step moves
tokens to a fuller bin, so the sum of squared fills grows until the bin is
empty or no step is left.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lineage import stored
from .arrow import append_columns
from .tokens import text_encoder


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of positions in ``lengths``, longest first, each in the fullest bin that takes it."""
    bins: list[list[int]] = []
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if a bin has r tokens left
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = open_rooms >> lengths[i]
        left = lengths[i] + (fits & -fits).bit_length() - 1 if fits else capacity
        if fits:
            at = room[left].pop()
            if not room[left]:
                open_rooms &= ~(1 << left)
        else:
            at = len(bins)
            bins.append([])
        bins[at].append(i)
        left -= lengths[i]
        if left:
            room[left].append(at)
            open_rooms |= 1 << left
    return bins


def empty_bins(lengths: list[int], bins: list[list[int]], capacity: int, patience: int = 16) -> list[list[int]]:
    """Fewer bins by moves and swaps; stops after ``patience`` bins that can't be emptied."""
    fill = [sum(lengths[i] for i in b) for b in bins]
    least = math.ceil(sum(fill) / capacity)
    loose = [b for b in range(len(bins)) if fill[b] < capacity]
    items = np.array([i for b in loose for i in bins[b]], np.int64)
    owner = np.array([b for b in loose for _ in bins[b]], np.int64)
    size = np.array([lengths[i] for i in items], np.int64)
    room = np.array([capacity - f for f in fill], np.int64)
    place = {int(i): k for k, i in enumerate(items)}
    count, stuck = len(bins), 0

    def put(i: int, to: int) -> None:
        k = place[i]
        room[owner[k]] += size[k]
        room[to] -= size[k]
        bins[owner[k]].remove(i)
        bins[to].append(i)
        owner[k] = to

    for b in sorted(loose, key=lambda b: fill[b]):
        if count <= least or stuck >= patience:
            break
        while bins[b]:
            step = None
            for taken in [[i] for i in bins[b]] + [[i, j] for i in bins[b] for j in bins[b] if i < j]:
                moved = sum(lengths[i] for i in taken)
                fits = np.flatnonzero((room >= moved) & (room < capacity)) if len(taken) == 1 else []
                fits = [x for x in fits if x != b]
                if fits:
                    step = (taken, None, min(fits, key=lambda x: room[x]))
                    break
                gain = moved - size
                free = room[owner]
                ok = np.flatnonzero((gain > 0) & (gain <= free) & (owner != b) & (free < capacity)
                                    & (capacity - free + gain > capacity - room[b]))
                if len(ok):
                    k = ok[np.argmax(gain[ok] * 4096 - free[ok])]
                    if step is None or gain[k] > step[3]:
                        step = (taken, int(items[k]), int(owner[k]), gain[k])
            if step is None:
                break
            taken, back, to = step[:3]
            for i in taken:
                put(i, to)
            if back is not None:
                put(back, b)
        count -= not bins[b]
        stuck = 0 if not bins[b] else stuck + 1
    return [b for b in bins if b]


def pack(pieces: DataFrame, length: str = "length", capacity: int = 2048,
         group_rows: int = 20_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, at most ``capacity`` tokens a sequence.

    Pieces are dealt by a hash of their columns into groups of about
    ``group_rows``, each packed in one task; a group wastes about one sequence.
    ``pieces`` must hold lengths from 1 to ``capacity``.
    """
    groups = max(1, math.ceil(pieces.count() / group_rows))
    names = pieces.columns
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*names), F.lit(groups)).cast("long"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows[length].tolist()
        sequence, offset = [0] * len(lengths), [0] * len(lengths)
        for at, held in enumerate(empty_bins(lengths, best_fit(lengths, capacity), capacity)):
            used = 0
            for i in held:
                sequence[i], offset[i] = (key[0] << 32) + at, used
                used += lengths[i]
        return rows[names].assign(sequence_id=sequence, offset=offset)

    return dealt.groupBy("_group").applyInPandas(run, f"{schema}, sequence_id long, offset long")


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents' token sequences, cut where they are longer than ``capacity``.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.
    Only the first piece of a cut sequence may be shorter than ``capacity``.  A
    null or empty text is the end id alone; repeated rows give pieces each.
    """
    def start():
        encoder = text_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype)

        def cut(texts: list[str | None]) -> list[tuple]:
            out = []
            for data in encoder.encode(texts):
                ids = np.concatenate([np.frombuffer(data, encoder.dtype), end]).astype("<u4")
                first = len(ids) % capacity or min(capacity, len(ids))
                edges = [0, *range(first, len(ids) + 1, capacity)]
                out.append(([{"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes())}
                             for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))],))
            return out

        return cut

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    ddl = "pieces array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
    found = append_columns(rows, ["text"], ddl, start)
    return found.select("doc_id", F.inline("pieces"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    return pack(stored(token_pieces(docs.select("doc_id", "text"), tokenizer, end_id, capacity)),
                capacity=capacity)
