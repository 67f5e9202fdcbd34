import math
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa

from ledgerloom.llm.language_model import block_runs, distinct_runs, pack, score_block, score_texts, unpack, word_runs


def brute(texts, order=3, backoff=0.4):
    words = [(t or "").lower().split() for t in texts]
    runs = [Counter(tuple(w[i:i + k]) for k in range(1, order + 1) for i in range(len(w) - k + 1)) for w in words]
    for i, w in enumerate(words):
        others = sum((r for j, r in enumerate(runs) if j != i), Counter())
        rest = max(sum(map(len, words)) - len(w), 1)

        def share(run):
            if len(run) == 1:
                return max(others[run], 0.5) / rest
            return others[run] / others[run[:-1]] if others[run] else backoff * share(run[1:])

        longest = [tuple(w[max(0, n - order + 1):n + 1]) for n in range(len(w))]
        score = sum(math.log(share(run)) for run in longest)
        yield len(w), sum(not others[run] for run in longest), round(score / len(w), 6) if w else None


def test_scores_equal_a_plain_count(spark):
    rnd = random.Random(3)
    texts = [None, "", " \t", "one", "never seen before", "a b c", "a b c", "word " * 3000]
    texts += [" ".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 40))) for _ in range(30)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    for block_bytes in (8 << 20, 50):
        found = score_texts(df, block_bytes=block_bytes).collect()
        got = {r[0]: (r[1], r[2], None if r[3] is None else round(r[3], 6)) for r in found}
        assert len(found) == len(texts) and got == dict(enumerate(brute(texts)))


def test_tables_without_words(spark):
    df = spark.createDataFrame([(None, None), (1, "alone"), (1, None)], "doc_id long, text string")
    assert score_texts(df.limit(0)).count() == 0
    assert sorted((r.n_words, r.n_backed_off) for r in score_texts(df).collect()) == [(0, 0), (0, 0), (1, 1)]
    assert score_texts(df.where("text is null")).where("score is null").count() == 2


def test_runs_of_a_large_corpus_are_told_apart(spark):
    texts = [(i, " ".join(f"{w:x}" for w in range(3000 * i, 3000 * i + 3000))) for i in range(200)]
    found = score_texts(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.n_backed_off for r in found} == {3000} and len({round(r.score, 9) for r in found}) == 1


def test_small_counts_take_little_room():
    counts = np.where(np.arange(80_000) % 50, 1, 3)
    assert np.array_equal(unpack(pack(counts)), counts) and len(pack(counts)) < len(counts) / 8


def test_a_run_is_seen_only_if_its_beginning_is():
    _, _, (_, pairs) = word_runs(["a b"], 2)
    runs, _ = distinct_runs(word_runs(["a b"], 2)[2])
    totals = np.where(runs == pairs[1], 5, 1)
    totals[0] = 10
    told = pa.table({"bucket": [0], "totals": [pack(totals)]})
    got = score_block(pa.table({"doc_id": [1], "text": ["a b"]}), told, 2, 0.4).to_pylist()[0]
    assert got["n_backed_off"] == 2 and math.isclose(got["score"], math.log(0.5 / 8) + math.log(0.4) / 2)


def test_scoring_takes_less_time_than_searching_for_every_run():
    def seconds(work):
        start = time.process_time()
        return work(), time.process_time() - start

    numbers = np.random.default_rng(5).integers(0, 1 << 40, (2, 1_000_000))
    block = pa.table({"doc_id": [1, 2], "text": [" ".join(map(str, n)) for n in numbers.tolist()], "block": [0, 0]})
    told = block_runs(block, 3, 4).select(["bucket", "counts"]).rename_columns(["bucket", "totals"])
    (_, _, runs), hashing = seconds(lambda: word_runs(block["text"].to_pylist(), 3))
    found, _ = distinct_runs(runs)
    _, searching = seconds(lambda: [np.searchsorted(found, run) for run in runs])
    scores, scoring = seconds(lambda: score_block(block, told, 3, 0.4))
    assert scores["n_words"].to_pylist() == [1_000_000] * 2
    assert scoring < hashing + searching
