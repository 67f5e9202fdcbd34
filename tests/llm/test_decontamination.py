import random

from ledgerloom.llm.decontamination import find_test_passages, hit_words
from ledgerloom.llm.words import letter_words


def brute(text, items, length=10):
    words, hit, ids = letter_words(text), set(), set()
    for item_id, item in items:
        w = letter_words(item)
        size = min(length, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == w[i:i + size]:
                    hit.update(range(j, j + size))
                    ids |= {str(item_id)} if item_id is not None else set()
    return len(words), len(hit), sorted(ids)


def test_search_equals_comparing_every_position(spark):
    rnd = random.Random(3)
    word = lambda: rnd.choice(["a", "b", "c", "É", "d9"])
    text = lambda n: rnd.choice([" ", ", ", "\n"]).join(word() for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([1, 2, 3, 9, 10, 11, 25, 40])]
    items = items[3:] + [(7, items[7][1]), (8, None), (9, ""), (None, "only here")]
    docs = [(i, text(n)) for i, n in enumerate([0, 1, 5, 10, 50, 300, 3000])]
    docs += [(20, None), (20, None), (None, "x ONLY-here " + items[4][1].upper().replace("É", "É"))]
    docs += [(21, f"before {items[3][1]} after {items[4][1]}")]
    df = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, n_words string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 60):
        found = find_test_passages(df, tests, block_bytes=block_bytes)
        got = [tuple(r) for r in found.select("doc_id", "text", "n_words", hit_words(), "item_ids").collect()]
        want = [(d, t, *brute(t, items)) for d, t in docs]
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    tests = spark.createDataFrame([], "item_id long, text string")
    assert find_test_passages(none, tests).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_test_passages(one, tests).first()["item_ids"] == []
