import random
import re

from ledgerloom.llm.line_quality import judge_lines

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_equal_a_plain_count(spark):
    rnd = random.Random(5)
    texts = [None, "", " \n\t ", "é" * 50, "a b c d e f g h " * 3, "x\n\nx\n x\ny #*|"]
    texts += [rnd.choice([" ", "\n", "\x0b", "  \n"]).join(rnd.choice(["a", "b", "ñ&"]) for _ in range(n))
              for n in (7, 8, 9, 20, 60, 400)]
    texts += [" ".join(f"w{rnd.randrange(1000)}" for _ in range(300)) + " end of one. " * 5]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r["doc_id"]: tuple(r[c] for c in MEASURES) for r in judge_lines(df).collect()}
    assert got == {i: brute(t) for i, t in enumerate(texts)}


def test_bad_lines_go_and_documents_that_lose_too_much_are_rejected(spark):
    prose = ["The river was high that morning and nobody had crossed it since Friday night.",
             "She counted the boats twice, wrote the number down and walked back to the house."]
    menu = "Home | News | Sport | Weather | Contact | About | Shop | Help | Jobs | Maps | Login"
    shout = "BUY!! NOW!! CHEAP!! BEST!! PRICE!! EVER!! SEEN!! HERE!! TODAY!! ONLY!! FREE!! GIFT!!"
    texts = {"clean": "\n".join(prose), "menu": "\n".join([menu, *prose, "All rights reserved."]),
             "junk": "\n".join([menu, shout, menu[5:], prose[0]]), "symbols": "a### b%%% c&&& d*** " * 9}
    df = spark.createDataFrame([(k, v) for k, v in texts.items()], "doc_id string, text string")
    got = {r["doc_id"]: r for r in judge_lines(df).collect()}
    assert {k: r["kept"] for k, r in got.items()} == {"clean": True, "menu": True, "junk": False, "symbols": False}
    assert got["clean"]["clean_text"] == got["menu"]["clean_text"] == "\n".join(prose)
    assert judge_lines(df.limit(0)).count() == 0
