"""Finding test-set passages in documents by Wu-Manber multi-pattern search.

The patterns are windows of consecutive test-item words.  A table of word
pairs says how far the search can jump without missing an occurrence; where
it cannot jump, the pair that ends there selects a bucket of windows, their
first word narrows it, and a direct comparison confirms the occurrence.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import append_columns
from .words import letter_words

FOUND = "n_words long, hit_spans array<struct<start:int,stop:int>>, item_ids array<string>"


class WindowSearch:
    """Wu-Manber tables for windows that all have ``length`` words."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list]] = defaultdict(dict)
        for words, items in windows.items():
            for end in range(self.block, length + 1):
                key = words[end - self.block:end]
                self.shift[key] = min(self.shift.get(key, self.jump), length - end)
            self.buckets[words[-self.block:]].setdefault(words[0], []).append((list(words), items))

    def occurrences(self, words: list[bytes]):
        """(start, items) of every window that occurs in ``words``."""
        end, n, length, jump = self.length, len(words), self.length, self.jump
        shift, block = self.shift, self.block
        while end <= n:
            key = (words[end - 2], words[end - 1]) if block == 2 else (words[end - 1],)
            step = shift.get(key, jump)
            if not step:
                start = end - length
                for window, items in self.buckets[key].get(words[start], ()):
                    if words[start:end] == window:
                        yield start, items
                step = 1
            end += step


def window_searches(items: list[tuple[str | None, str | None]], length: int) -> list[WindowSearch]:
    """One search per window length; an item shorter than ``length`` is one window."""
    windows: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = letter_words(text)
        size = min(length, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[size][tuple(words[i:i + size])].update([] if item_id is None else [item_id])
    return [WindowSearch(size, found) for size, found in windows.items()]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], stop))
        else:
            out.append((start, stop))
    return out


def find_test_passages(docs: DataFrame, tests: DataFrame, text: str = "text",
                       test_id: str = "item_id", test_text: str = "text",
                       window: int = 10, block_bytes: int = 1 << 20) -> DataFrame:
    """``docs`` with the test passages each text repeats.

    Adds ``n_words``, ``hit_spans`` (merged word ranges inside any occurrence)
    and ``item_ids`` (distinct tests that occur).  The tests are sent to the
    tasks in blocks of about ``block_bytes`` of text, and every document is
    searched for all blocks, one block's tables in memory at a time.

    Null and empty texts have no words and no hits; an item without words
    never occurs; one without an id marks words but is not listed.  Repeated
    documents are each searched; repeated items count once.
    """
    spark = docs.sparkSession
    items = tests.select(F.col(test_id).cast("string").alias("id"),
                         F.col(test_text).cast("string").alias("words")).distinct()
    total = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    part = F.pmod(F.xxhash64("id", "words"), F.lit(blocks))
    sent = [spark.sparkContext.broadcast([tuple(r) for r in items.where(part == b).collect()])
            for b in range(blocks)]

    def start():
        kept = window_searches(sent[0].value, window) if blocks == 1 else None

        def search(texts: list[str | None]) -> list[tuple]:
            docs_words = [letter_words(t) for t in texts]
            spans: list[list] = [[] for _ in texts]
            ids: list[set] = [set() for _ in texts]
            for block in sent:
                for table in kept if kept is not None else window_searches(block.value, window):
                    for i, words in enumerate(docs_words):
                        for at, found in table.occurrences(words):
                            spans[i].append((at, at + table.length))
                            ids[i] |= found
            return [(len(w), [{"start": a, "stop": b} for a, b in merged(s)], sorted(x))
                    for w, s, x in zip(docs_words, spans, ids, strict=True)]

        return search

    return append_columns(docs, [text], FOUND, start)


def hit_words():
    """Number of words inside ``hit_spans``."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
