import hashlib
import random
from collections import Counter

from corpus_pipeline import drop_repeats
from ledgerloom.llm import repeats
from ledgerloom.llm.repeats import remove_repeats


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone.update(range(i, i + length))
        left = bytes(b for i, b in enumerate(d) if i not in gone)
        yield len(d), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(left).hexdigest()


def test_passages_and_strings_are_joined_to_the_texts_at_once(spark):
    text = " ".join(map(str, range(60)))
    df = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    found = remove_repeats(df, words=51)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 1
    assert {r["kept_text"] for r in found.collect()} == {""}


def test_removed_bytes_equal_comparing_every_string(spark):
    rnd = random.Random(9)
    text = lambda n: "".join(rnd.choice("abcdé \n") for _ in range(n))
    shared = [text(n) for n in (90, 99, 100, 101, 140, 700)]
    texts = [None, "", "short", "a" * 350, "ab" * 90, text(500), shared[5], shared[5], shared[5][:400], "x" + shared[5][60:300]]
    for _ in range(60):
        texts.append("".join(rnd.choice([text(rnd.randint(0, 150)), rnd.choice(shared), rnd.choice(shared)[rnd.randint(0, 20):]])
                             for _ in range(rnd.randint(1, 6))))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    want = dict(enumerate(brute(texts, 100)))
    for rows in (4000, 2):  # the second refines nearly all groups by counts
        found = remove_repeats(df, length=100, group_rows=rows).collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == want
    assert remove_repeats(df.limit(0)).count() == 0


def test_passages_of_short_words_are_removed_too(spark):
    run = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = [f"{run('p', 9)} {run('é', 51)} {run('q', 9)}", f"{run('r', 5)}\n{run('é', 51)}", f"{run('s', 50)} t", f"u {run('s', 50)}",
             run("v", 60), run("v", 60), None, "", "w" * 450 + " x", "y " + "w" * 450]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["kept_text"] for r in remove_repeats(df, words=51).collect()}
    assert got == dict(enumerate([f"{run('p', 9)}  {run('q', 9)}", f"{run('r', 5)}\n", texts[2], texts[3], "", "", "", "", " x", "y "]))
    assert remove_repeats(df.limit(0), words=51).count() == 0


def test_the_pipeline_cuts_passages_of_51_words(spark):
    shared = " ".join(f"a{i}" for i in range(51))
    df = spark.createDataFrame([(1, f"one {shared}", 0), (2, f"two {shared}", 0)], "doc_id long, text string, n_chars long")
    assert sorted(r["text"] for r in drop_repeats(spark, df, "").collect()) == ["one ", "two "]


def test_surroundings_that_share_little_are_cut_only_in_two(spark, monkeypatch):
    rnd, made = random.Random(4), []
    text = lambda n: "".join(rnd.choice("abcdefgh") for _ in range(n))
    near = [(i, 7, 336, 0, (text(336) + "g" * 64 + text(336)).encode()) for i in range(40)]
    df = spark.createDataFrame(near, "_doc long, gram long, at int, start int, near binary")
    stored = repeats.stored
    monkeypatch.setattr(repeats, "stored", lambda rows: made.append(stored(rows)) or made[-1])
    assert repeats.count_surroundings(df, 400, 4).count() == 0
    assert sum(rows.count() for rows in made) == 2 * len(near)


def test_surroundings_without_an_equal_string_have_no_ranges():
    assert repeats.equal_strings([b"a" * 9 + b"b", b"c" * 9 + b"d"], 10, [1, 1], [0, 0]) == [[], []]
