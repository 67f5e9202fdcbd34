import random
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.functions.components import components
from ledgerloom.llm.similarity import first_sets, likely_rows, shared_keys, similar_groups, sketch


def brute(rows):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [a if g == b else g for g in group]
    return {(rows[i][0], len(sets[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]))
            for i in range(len(rows))}


def test_groups_equal_comparing_all_pairs(spark):
    rnd = random.Random(8)
    word = lambda: f"w{rnd.randrange(4000)}"
    passage, texts = " ".join(word() for _ in range(60)), [None, "", "a", "A", "a b", "a b c d", "a b c d e"]
    for n in (7, 8, 9, 12, 30, 120, 400):  # near copies, some close to the threshold
        base = [word() for _ in range(n)]
        texts.append(" ".join(base))
        for _ in range(14):
            copy = list(base)
            for _ in range(rnd.randint(0, 1 + n // 30)):
                copy[rnd.randrange(n)] = word()
            texts.append(" ".join(copy[rnd.randint(0, 1 + n // 20):]))
    texts += [f"{' '.join(word() for _ in range(rnd.randint(5, 90)))} {passage}" for _ in range(60)]
    rnd.shuffle(texts)
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component_id int")
    for counters in (1 << 20, 8):
        got = {tuple(r) for r in similar_groups(df, counters=counters).collect()}
        assert got == brute(rows)


def test_odd_rows_and_empty_tables(spark):
    long = " ".join(map(str, range(50)))
    df = spark.createDataFrame([(3, long), (3, long), (None, long), (2, long + " x"), (9, None)], "doc_id long, text string")
    got = sorted(map(tuple, similar_groups(df).collect()), key=repr)
    assert got == sorted([(3, 46, 2), (3, 46, 2), (None, 46, None), (2, 47, 2), (9, 0, 9)], key=repr)
    assert similar_groups(df.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(50, 60), (7, 7)], "a long, b long")
    got = {tuple(r) for r in components(chain).collect()}
    assert got == {(i, 0) for i in range(41)} | {(50, 50), (60, 50)}


def test_a_large_group_of_copies_far_from_each_other(spark):
    rnd = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(220):
        copy = list(base)
        for _ in range(rnd.randint(1, 8)):
            copy[rnd.randrange(150)] = f"x{rnd.randrange(10 ** 6)}"
        rows.append((i, " ".join(copy)))
    got = {tuple(r) for r in similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute(rows) and 1 < len({r[2] for r in got}) < 220


def test_sketches_differ_in_no_more_bits_than_the_sets_do_in_elements():
    rnd = np.random.default_rng(1)
    for shared, own in ((0, 0), (5, 1), (100, 40), (10, 3000)):
        common, x, y = (rnd.integers(0, 2 ** 63, n).astype(np.uint64) for n in (shared, own, own))
        changed = sketch(np.append(common, x)) ^ sketch(np.append(common, y))
        assert np.bitwise_count(changed.view(np.uint64)).sum() <= 2 * own


def test_texts_are_picked_for_pairs_before_they_are_shuffled(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "'t' AS text")
    got = {r["doc_id"] for r in likely_rows(rows, spark.range(0, 20_000, 100).toDF("doc_id")).collect()}
    assert got >= set(range(0, 20_000, 100)) and len(got) < 300
    assert likely_rows(rows, rows.limit(0)).count() == 0


def test_sets_without_an_equal_one_pass_without_being_looked_up(spark):
    sets = spark.range(5_000).selectExpr("id AS doc_id", "cast(cast(if(id % 50 = 7, 7, id) AS string) AS binary) AS mark")
    sets = sets.union(spark.createDataFrame([(None, b"none"), (9_000, None)], "doc_id long, mark binary"))
    equal = sets.where("mark is not null").groupBy("mark").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
    got = sorted(r["doc_id"] for r in first_sets(sets, equal).collect())
    assert got == [i for i in range(5_000) if i == 7 or i % 50 != 7]
    looked_up = likely_rows(sets, equal.where("rows > 1"), "mark")
    rest = likely_rows(sets, equal.where("rows > 1"), "mark", others=True)
    assert 100 <= looked_up.count() < 150 and looked_up.union(rest).count() == sets.count()


def test_keys_arrive_with_their_rests_however_few_travel_together(spark):
    far = [(k + 1) << 52 for k in range(400)]
    rows = [(1, 500, far, [500 - k for k in range(400)], [5], [90]), (2, 450, far[7:8], [450], [], []), (3, 9, [-1], [4], [5], [8])]
    sets = spark.createDataFrame(rows, "id long, n long, keys array<long>, rests array<long>, hot array<long>, hot_rests array<long>")
    got = {tuple(r) for r in shared_keys(sets.repartition(3, "id"), 404).collect()}
    assert got == {(far[7], 1, 500, 493), (far[7], 2, 450, 450), (5, 1, 500, 90), (5, 3, 9, 8)}
