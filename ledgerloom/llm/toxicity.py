"""Scoring how toxic texts are with a factorization machine over hashed terms.

A text's terms are its words and the beginnings of its words, which inflected
forms share.  Each term has a weight and a short vector; the product of two
terms' vectors is added when both occur, so the machine learns pairs (an insult
beside the mention of a group, say) that single weights miss.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lineage import stored
from .arrow import append_columns
from .tokens import Memory
from .words import letter_words

# Lengths in bytes of the beginnings that count as terms of their own.
BEGINNINGS = (4, 5, 6)


def word_terms(word: bytes) -> list[int]:
    """Hashes of a word and of its beginnings."""
    return [crc32(word), *[crc32(word[:n] + b"*") for n in BEGINNINGS if len(word) >= n]]


@dataclass
class FactorizationMachine:
    """``terms`` are sorted hashes; ``weights`` and ``factors`` have a row for each."""
    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, present: list[int]) -> float:
        """The probability of label 1 for a text in which the terms at these positions occur."""
        held = self.factors[present]
        pairs = ((held.sum(0) ** 2).sum() - (held ** 2).sum()) / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[present].sum() + pairs, -30, 30))))

    def positions(self) -> Callable[[bytes], tuple[int, ...]]:
        """Where the terms of a word stand in ``terms``."""
        at = {int(t): i for i, t in enumerate(self.terms)}
        return lambda word: tuple(at[t] for t in word_terms(word) if t in at)


def fit(terms: np.ndarray, rows: list[np.ndarray], labels: np.ndarray, size: int = 4, epochs: int = 30,
        batch: int = 1000, rate: float = 0.05, decay: float = 1e-4, seed: int = 1) -> FactorizationMachine:
    """Fit a machine to the positions of the terms in each row, by Adam steps on log loss."""
    rnd = np.random.default_rng(seed)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    # One table: weight, then factors; the bias is apart.
    held = np.hstack([np.zeros((len(terms), 1)), rnd.normal(0, 0.05, (len(terms), size))])
    bias, moments, step = float(np.log(share / (1 - share))), [np.zeros_like(held), np.zeros_like(held)], 0
    for _ in range(epochs):
        order = rnd.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            x = np.zeros((len(chosen), len(terms)))
            for k, i in enumerate(chosen):
                x[k, rows[i]] = 1
            factors = held[:, 1:]
            sums = x @ factors
            raw = bias + x @ held[:, 0] + ((sums ** 2).sum(1) - x @ (factors ** 2).sum(1)) / 2
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) / len(chosen)
            single = x.T @ error
            slope = np.hstack([single[:, None], x.T @ (error[:, None] * sums) - factors * single[:, None]])
            slope += decay * held
            step += 1
            moments = [0.9 * moments[0] + 0.1 * slope, 0.999 * moments[1] + 0.001 * slope ** 2]
            held -= rate * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.999 ** step)) + 1e-8)
            bias -= rate * error.sum()
    return FactorizationMachine(terms, bias, held[:, 0], held[:, 1:])


def telling_terms(found: DataFrame, max_terms: int, least: float) -> DataFrame:
    """The terms whose presence says most about the label, by the likelihood-ratio test."""
    totals = found.agg(F.count_if("label").alias("n1"), F.count_if(~F.col("label")).alias("n0"))
    counts = found.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count_if("label").alias("k1"), F.count_if(~F.col("label")).alias("k0"))

    def part(seen: str, expected: str):
        return F.when(F.expr(seen) > 0, F.expr(f"({seen}) * ln(({seen}) / ({expected}))")).otherwise(0.0)

    told = 2 * (part("k1", "(k1 + k0) * n1 / (n1 + n0)") + part("k0", "(k1 + k0) * n0 / (n1 + n0)")
                + part("n1 - k1", "(n1 + n0 - k1 - k0) * n1 / (n1 + n0)")
                + part("n0 - k0", "(n1 + n0 - k1 - k0) * n0 / (n1 + n0)"))
    return (counts.where("k1 + k0 >= 5").crossJoin(F.broadcast(totals)).select("term", told.alias("told"))  # one row
            .where(F.col("told") >= least).orderBy(F.desc("told"), "term").limit(max_terms).select("term"))


def learn_toxicity(labelled: DataFrame, max_terms: int = 2000, least: float = 20.0) -> FactorizationMachine:
    """A machine fitted to rows of ``text`` and boolean ``label``.

    The driver fits it, so pass a bounded sample (``labelled_sample``).  It keeps
    at most ``max_terms`` terms, those with a test statistic of ``least`` or more.
    Null labels are left out and null texts have no terms.  Without rows of both
    labels no term is kept, and every score is the share of label 1.
    """
    def start():
        memory = Memory(lambda words: [word_terms(w) for w in words], 200_000)

        def terms(texts: list[str | None]) -> list[tuple]:
            words = [set(letter_words(t)) for t in texts]
            known = memory.recall(set().union(*words))
            return [(np.unique(np.array([t for w in held for t in known[w]], np.int64)),) for held in words]

        return terms

    rows = labelled.where("label is not null").select("label", F.col("text").cast("string").alias("text"))
    found = stored(append_columns(rows, ["text"], "terms array<long>", start).drop("text"))
    terms = np.sort(np.array([r["term"] for r in telling_terms(found, max_terms, least).collect()], np.int64))
    kept = F.array_intersect("terms", F.lit(terms.tolist()).cast("array<bigint>"))
    sample = found.select("label", kept.alias("terms")).toArrow()
    labels = np.array(sample["label"].to_pylist(), float)
    return fit(terms, [np.searchsorted(terms, t) for t in sample["terms"].to_pylist()], labels)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = 40_000) -> DataFrame:
    """``text`` and ``label`` of about ``rows`` labelled documents, or of all if there are fewer.

    ``labels`` holds ``doc_id`` and a 0/1 column called ``label``.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", (F.col(label) == 1).alias("label"))
    share = rows / max(rows, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")  # about ``rows``


def rate_toxicity(docs: DataFrame, machine: FactorizationMachine, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the machine's probability that a text is toxic.

    Whole texts count; a null or empty one has no terms and gets the machine's
    base score.  Repeated rows are scored each; a column ``score`` is replaced.
    """
    def start():
        positions = machine.positions()
        memory = Memory(lambda words: [positions(w) for w in words], 400_000)

        def score(texts: list[str | None]) -> list[tuple]:
            words = [set(letter_words(t)) for t in texts]
            known = memory.recall(set().union(*words))
            return [(machine.score(sorted({i for w in held for i in known[w]})),) for held in words]

        return score

    return append_columns(docs, [text], "score double", start)
