import re

import pytest

from ledgerloom.llm.licenses import PHRASES, find_licenses


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for label, p in PHRASES.items() for i in range(len(words))
              if words[i:i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({x for _, x in places})))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_phrases_and_notices(spark, ansi):
    usual = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        phrases_and_notices(spark)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", usual)


def phrases_and_notices(spark):
    texts = {
        None: None, 1: "", 2: "mit mit license", 3: "Under the MIT License. under the mit license!",
        4: "Apache License, Version 2.0 (or CC BY-NC) " * 3, 5: "cc by cc by nc", 6: "the apache license version",
        7: "word " * 500 + "This work is licensed under the GNU General Public License, version 3.",
        8: "licensed under a gnu General public LICENSE version 3", 9: "general public version of the license",
        10: "Subject to the terms of the Mozilla Public License, v. 2.0", 11: "ÉCOLE under the mit license",
        12: "under the mit license apache", 13: "nc by cc"}
    df = spark.createDataFrame([(k, t, 1) for k, t in texts.items()] * 2, "doc_id long, text string, labels int")
    found = find_licenses(df).collect()
    assert len(found) == 2 * len(texts)
    for r in found:
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == brute(r["text"])
        assert 0 <= r["score"] <= 1
    labels = {r["doc_id"]: r["labels"] for r in found}
    assert (labels[4], labels[7], labels[8], labels[9], labels[10]) == ("apache-2,cc-by-nc", "gpl-3", "gpl-3", "", "mpl-2")
    assert find_licenses(df.limit(0)).count() == 0
