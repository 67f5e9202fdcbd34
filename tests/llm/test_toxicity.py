import random

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm.toxicity import fit, labelled_sample, learn_toxicity, rate_toxicity

# Made-up words: "grumple" is an insult and "zorvians" a group; only both together are toxic, as is any form of "snarf".
PLAIN = ["river", "stone", "window", "garden", "letter", "morning", "paper", "market", "cloud", "bridge"]


def made_up(rnd, n):
    rows = []
    for i in range(n):
        words = rnd.choices(PLAIN, k=rnd.randint(3, 60))
        insult, group, form = rnd.random() < .4, rnd.random() < .4, rnd.random() < .1
        words += ["Grumple"] * insult + ["zorvians"] * group
        words += ["snarf" + "".join(rnd.choices("aeioulnr", k=3))] * form
        rnd.shuffle(words)
        rows.append((i, " ".join(words), int((insult and group) or form)))
    return rows


def test_pairs_and_inflected_forms_are_learned(spark):
    rnd = random.Random(11)
    known = spark.createDataFrame(made_up(rnd, 1500), "doc_id long, text string, toxic int")
    machine = learn_toxicity(labelled_sample(known.drop("toxic"), known.select("doc_id", "toxic"), "toxic"))
    fresh = spark.createDataFrame(made_up(rnd, 500), "doc_id long, text string, toxic int")
    right = [(r["score"] >= 0.5) == (r["toxic"] == 1) for r in rate_toxicity(fresh, machine).collect()]
    assert np.mean(right) > 0.98


def test_odd_rows_and_a_clashing_column(spark):
    known = spark.createDataFrame([(i, "snarf" if i % 2 else "river", i % 2) for i in range(60)] + [(60, None, None)],
                                  "doc_id long, text string, toxic int")
    machine = learn_toxicity(labelled_sample(known, known.select("doc_id", "toxic"), "toxic"))
    docs = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (None, "snarf " * 50_000, "c"), (2, "river", "d"),
                                  (2, "river", "d")], "doc_id long, text string, score string")
    got = sorted(((r["text"] or "")[:5], round(r["score"], 6)) for r in rate_toxicity(docs, machine).collect())
    assert [t for t, _ in got] == ["", "", "river", "river", "snarf"]
    assert got[0] == got[1] and got[2] == got[3] and got[2][1] < 0.3 < 0.7 < got[4][1]
    assert rate_toxicity(docs.limit(0), machine).count() == 0


def test_without_both_labels_scores_are_the_share(spark):
    known = spark.createDataFrame([("a b", False)] * 9, "text string, label boolean")
    score = rate_toxicity(known, learn_toxicity(known)).agg(F.max("score")).first()[0]
    assert 0 <= score < 0.1
    assert 0 <= rate_toxicity(known, learn_toxicity(known.limit(0))).agg(F.max("score")).first()[0] <= 1


def test_the_fit_lowers_the_loss_of_its_rows():
    rows = [np.array(r, int) for r in [[0, 1], [0], [1], []] * 50]
    labels = np.array([1, 0, 0, 0] * 50, float)
    machine = fit(np.arange(2), rows, labels, epochs=300, batch=50)
    assert [machine.score(list(r)) > 0.5 for r in rows[:4]] == [True, False, False, False]
