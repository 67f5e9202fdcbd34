"""Finding licence notices by a positional index of their rarest words.

Each notice is indexed under its words of highest inverse document frequency
with their places in the notice.  Looking up a text's words gives, for every
notice, the place where it would have to start; places on which rare words
agree are compared word by word, and the notice's key phrase must be there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow import quoted, without
from .expressions import let, split_words

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence wherever they stand.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
#: (label, notice, key phrase that has to be in it word for word)
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files", "permission is hereby granted free of charge"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3", "gnu lesser general public license"),
    ("agpl-3", "licensed under the gnu affero general public license version 3", "gnu affero general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
]
FOUND = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def _strings(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def word_frequencies(texts: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many rows of ``_words`` each of the given words stands."""
    seen = texts.select(F.explode(F.array_intersect("_words", _strings(words))).alias("w"))
    return {r["w"]: r["count"] for r in seen.groupBy("w").count().collect()}


def _starts(hits: Column, index: dict[str, list[tuple[int, int]]]) -> Column:
    """(pattern, start) for every posting of every hit; ``hits`` has words and their places."""
    postings = F.create_map(*[x for word, places in index.items() for x in (
        F.lit(word), F.array(*[F.struct(F.lit(p).alias("pattern"), F.lit(at).alias("at")) for p, at in places]))])
    return F.flatten(F.transform(hits, lambda h: F.transform(
        F.coalesce(postings[h["word"]], F.array().cast("array<struct<pattern:int,at:int>>")),
        lambda p: F.struct(p["pattern"].alias("pattern"), (h["at"] - p["at"]).alias("start")))))


def find_licenses(docs: DataFrame, text: str = "text", rare_words: int = 3,
                  min_score: float = 0.8) -> DataFrame:
    """``docs`` with the licences their texts name.

    Adds ``n_words``; ``n_base``, ``first_word`` and ``last_word`` for the places
    of ``PHRASES``; ``base_labels``; ``labels``, which adds the notices of which at
    least ``min_score`` of the words stand in their places and the key phrase in
    full; and ``score``, the best share of a notice or phrase found (0 without).
    A notice is compared where at least two of its ``rare_words`` agree.  Null
    and empty texts name none.  Input columns named like an added one are replaced.
    """
    lowered = F.translate(F.coalesce(quoted(text).cast("string"), F.lit("")),
                          "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    kept = without(docs, list(FOUND)).columns
    rows = docs.withColumn("_words", split_words(lowered, WORD_BREAK))
    phrases = [(label, p.split()) for label, p in PHRASES.items()]
    notices = [(label, n.split(), key.split()) for label, n, key in NOTICES]
    known = sorted({w for _, p in phrases for w in p} | {w for _, n, _ in notices for w in n})
    seen = word_frequencies(rows, known)
    rarest = lambda words: sorted(dict.fromkeys(words), key=lambda w: (seen.get(w, 0), w))

    phrase_index: dict[str, list[tuple[int, int]]] = {}
    for k, (_, words) in enumerate(phrases):
        anchor = rarest(words)[0]
        phrase_index.setdefault(anchor, []).append((k, words.index(anchor)))
    notice_index: dict[str, list[tuple[int, int]]] = {}
    for k, (_, words, _) in enumerate(notices):
        for anchor in rarest(words)[:rare_words]:
            notice_index.setdefault(anchor, []).extend((k, at) for at, w in enumerate(words) if w == anchor)

    words = F.col("_words")
    anchors = _strings(sorted(phrase_index.keys() | notice_index.keys()))
    hits = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                    lambda h: F.array_contains(anchors, h["word"]))
    phrase_words = F.array(*[_strings(p) for _, p in phrases])
    stands = lambda x: (x["start"] >= 0) & (
        F.slice(words, F.greatest(x["start"], F.lit(0)) + 1, F.size(F.get(phrase_words, x["pattern"])))
        == F.get(phrase_words, x["pattern"]))
    notice_words = F.array(*[_strings(n) for _, n, _ in notices])
    keys = F.array(*[_strings(k) for _, _, k in notices])
    key_at = F.array(*[F.lit(next(i for i in range(len(n)) if n[i:i + len(k)] == k)) for _, n, k in notices])

    def compared(starts: Column) -> Column:
        agreed = F.filter(F.array_distinct(starts), lambda s: F.size(F.filter(starts, lambda o: o == s)) >= 2)
        share = lambda s: F.size(F.filter(
            F.transform(F.get(notice_words, s["pattern"]), lambda w, k: F.coalesce(
                F.when(s["start"] + k >= 0, F.get(words, s["start"] + k)) == w, F.lit(False))),
            lambda same: same)) / F.size(F.get(notice_words, s["pattern"]))
        key = lambda s: F.slice(
            words, F.greatest(s["start"] + F.get(key_at, s["pattern"]), F.lit(0)) + 1,
            F.size(F.get(keys, s["pattern"]))) == F.get(keys, s["pattern"])
        scored = F.transform(agreed, lambda s: F.struct(
            s["pattern"].alias("pattern"), share(s).alias("score"), key(s).alias("key")))
        return F.filter(scored, lambda s: s["key"] & (s["score"] >= min_score))

    rows = (rows.withColumn("_hits", F.when(F.arrays_overlap(words, anchors), hits))
            .withColumn("_base", F.filter(_starts(F.col("_hits"), phrase_index), stands))
            .withColumn("_notices", let(_starts(F.col("_hits"), notice_index), compared)))
    label = lambda found, names: F.transform(found, lambda x: F.get(_strings(names), x["pattern"]))
    base = F.coalesce(label(F.col("_base"), [n for n, _ in phrases]), F.array().cast("array<string>"))
    more = F.coalesce(label(F.col("_notices"), [n for n, _, _ in notices]), F.array().cast("array<string>"))
    places = F.transform("_base", lambda x: x["start"].cast("long"))
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return rows.select(
        *[quoted(c) for c in kept],
        F.size(words).cast("long").alias("n_words"),
        F.when(F.col("_base").isNull(), 0).otherwise(F.size("_base")).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, more)).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce(
            F.array_max(F.transform("_notices", lambda x: x["score"])), F.lit(0.0))).alias("score"))
