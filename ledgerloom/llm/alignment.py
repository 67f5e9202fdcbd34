"""Aligning the tokens that two tokenizers make of one text.

Both token sequences cover the same bytes.  Where a token of each ends at the
same byte, the text can be cut, and the tokens between two such cuts form a
group.  Cuts are found by divide and conquer: the one nearest the middle is
looked up by bisection, and both halves are searched alike, until an interval
has no cut inside.  Tokens of a group are linked where their bytes overlap, and
links that recur over all texts show which entries of the vocabularies match.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.lineage import stored
from .arrow import append_columns
from .tokens import ByteEncoder, Memory, cut_pieces, per_worker

_BYTE = re.compile(r"<0x([0-9A-Fa-f]{2})>")


def common_end(a: list[int], b: list[int], span: tuple[int, int, int, int]) -> tuple[int, int] | None:
    """Positions of an end that ``a`` and ``b`` share inside ``span``, the nearest to the middle of ``a``."""
    a0, a1, b0, b1 = span
    if a1 - a0 < 2 or b1 - b0 < 2:
        return None
    middle = (a0 + a1 - 2) // 2
    for away in range(a1 - a0):
        for i in {middle - away, middle + away}:
            if a0 <= i < a1 - 1:
                j = bisect_left(b, a[i], b0, b1 - 1)
                if j < b1 - 1 and b[j] == a[i]:
                    return i, j
    return None


def cut_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Token ranges (of ``a``, then of ``b``) between all shared ends, in order; the last ends must be equal."""
    groups, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        span = todo.pop()
        cut = common_end(a, b, span)
        if cut is None:
            groups.append(span)
        else:
            a0, a1, b0, b1 = span
            i, j = cut[0] + 1, cut[1] + 1
            todo += [(i, a1, j, b1), (a0, i, b0, j)]
    return groups


def overlaps(a: list[int], b: list[int], span: tuple[int, int, int, int]) -> list[tuple[int, int]]:
    """Positions of the tokens of a group that share bytes; its inner ends all differ."""
    i, a1, j, b1 = span
    links = [(i, j)]
    while i < a1 - 1 or j < b1 - 1:
        if a[i] < b[j]:
            i += 1
        else:
            j += 1
        links.append((i, j))
    return links


class PieceAligner:
    """Aligns texts piece by piece and remembers the pieces.

    Neither vocabulary joins tokens over a single space between two other
    characters, so both have a cut before each such space.
    """

    def __init__(self, bytes_file: str, pieces_file: str, remembered: int = 300_000):
        import sentencepiece

        self.first = ByteEncoder(bytes_file)
        self.first_sizes = {i: len(data) for i, data in self.first.token_bytes.items()}
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(_BYTE.fullmatch(p)[1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(names)]
        self.memory = Memory(self.align_pieces, remembered)

    def align_pieces(self, pieces: list[str]) -> list[tuple | None]:
        """(tokens of each side, groups, their text, links) of every piece; None if a side loses bytes."""
        spaced = [" " + p for p in pieces]
        found = []
        for text, a, b in zip(spaced, self.first.ids(spaced), self.second.encode(pieces, num_threads=1),
                              strict=True):
            raw = text.encode("utf-8", "replace")
            names = [self.second_bytes[i] for i in b]
            a_ends = list(accumulate([self.first_sizes[i] for i in a]))
            if b"".join(names) != raw or a_ends[-1] != len(raw):  # byte-level tokens can't change bytes
                found.append(None)
                continue
            b_ends = list(accumulate(map(len, names)))
            groups = cut_groups(a_ends, b_ends)
            shown = ";".join([",".join(map(str, a[s[0]:s[1]])) + "|" + ",".join(map(str, b[s[2]:s[3]]))
                              for s in groups])
            links = [a[i] << 32 | b[j] for s in groups for i, j in overlaps(a_ends, b_ends, s)]
            found.append((len(a), len(b), len(groups), shown, np.array(links, np.int64).tobytes()))
        return found

    def align(self, texts: list[str | None]) -> list[tuple]:
        """``n_a, n_b, n_groups, groups, pairs, times`` of every text."""
        cut = [cut_pieces(t) if t else [] for t in texts]
        known = self.memory.recall({p for pieces in cut for p in pieces})
        out = []
        for pieces in cut:
            parts = [known[p] for p in pieces]
            if not parts or None in parts:
                out.append((0, 0, 0, "", [], []))
                continue
            n_a, n_b, n_groups, shown, links = zip(*parts, strict=True)
            pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
            out.append((sum(n_a), sum(n_b), sum(n_groups), ";".join(shown), pairs, times.astype(np.int32)))
        return out


def align_tokens(docs: DataFrame, bytes_file: str, pieces_file: str,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's aligned tokens: a byte-level vocabulary's (a) against a sentencepiece model's (b).

    The texts are read with a space in front, as the model adds one.  Columns:
    ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``), ``pairs`` (linked ids, ``a << 32 | b``) and
    ``times`` (how many links hold each).  A null or empty text has no tokens,
    nor has one whose bytes either side changes (such as one with U+2581).
    Repeated rows are aligned each; other columns are dropped.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    ddl = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"

    def start():
        return per_worker(("aligner", bytes_file, pieces_file), lambda: PieceAligner(bytes_file, pieces_file)).align

    return append_columns(rows, ["text"], ddl, start).drop("text")


def exploded(aligned: DataFrame) -> DataFrame:
    return aligned.select("_row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n`` (links over all documents) and ``best``: whether no other a-id is linked to its b-id oftener."""
    counts = exploded(aligned).groupBy("pair").agg(F.sum("times").alias("n"))
    same_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))  # at most one row for each a-id
    return counts.withColumn("best", F.col("n") == F.max("n").over(same_b))


def rate_links(aligned: DataFrame, broadcast_pairs: int = 1_000_000) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of its pairs.

    ``n_best`` counts the links to a b-id's most frequent partner and
    ``count_sum`` adds up how often each link occurs in all documents.  The
    counts of at most about ``broadcast_pairs`` pairs go to all tasks at a time,
    so links are never shuffled; more pairs take more passes over the links.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()))
    counts = stored(count_pairs(rows))
    passes = math.ceil(counts.count() / broadcast_pairs) or 1
    rated = [exploded(rows).join(F.broadcast(counts.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == k)), "pair")
             .groupBy("_row").agg(F.sum("times").alias("n_links"),
                                  F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                                  F.sum(F.col("times") * F.col("n")).alias("count_sum")) for k in range(passes)]
    added = ["n_links", "n_best", "count_sum"]
    rated = reduce(DataFrame.union, rated).groupBy("_row").agg(*[F.sum(c).alias(c) for c in added])
    return rows.drop("pairs", "times").join(rated, "_row", "left").drop("_row").withColumns(
        {c: F.coalesce(c, F.lit(0)) for c in added})
