import hashlib
import random
import re
from itertools import groupby

from ledgerloom.llm.dialogues import Message, cheapest_edits, repair_dialogues


def every_repair(rows, at=0, cost=0, edits="", said=()):
    """All edits of up to two insertions in a row, one message at a time; made-up rows only."""
    roles = "".join(r[:1] for r, _ in said)
    if not re.fullmatch("s?(ua)*u?", roles):
        return
    if at == len(rows):
        if re.fullmatch("(s?(ua)+)?", roles):
            yield cost, edits, said
    if len(edits) - at < 3:
        for role in ("user", "assistant"):
            yield from every_repair(rows, at, cost + 5, edits + "I", (*said, (role, "")))
    if at < len(rows):
        role, text, gone, cut_off = rows[at]
        yield from every_repair(rows, at + 1, cost + 2, edits + "D", said)
        if not gone:
            if role:
                yield from every_repair(rows, at + 1, cost + 5 * cut_off, edits + "K", (*said, (role, text)))
            for other in ("user", "assistant"):
                yield from every_repair(rows, at + 1, cost + 1 + 5 * cut_off, edits + "R", (*said, (other, text)))


def judged(rows):
    """Rows with their faults, by the definitions."""
    out, seen, counts = [], set(), [0, 0, 0]
    for role, text in rows:
        visible = text.strip(" \t\n\v\f\r")
        fault = 0 if not visible else 1 if (role, text) in seen else 2 if visible[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        out.append((role, text, fault in (0, 1), fault == 2))
    return out, counts


def plain(turns, rows):
    faults, counts = judged(rows)
    cost, audit, said = min(every_repair(faults))
    known = {t for t in turns if t is not None}
    initials = [r[:1] for r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return (max(known) - min(known) + 1 - len(known) if known else 0, *counts, illegal, cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in said).encode()).hexdigest())


def dialogues(rnd, n):
    rows = []
    for conv_id in range(n):
        for _ in range(rnd.randint(1, 6)):
            rows.append((conv_id, rnd.choice([None, 0, 1, 2, 3, 4, 9]), rnd.choice(["user", "assistant", "system", None, "tool", ""]),
                         rnd.choice([None, "", " \n", "Yes.", "No!", "cut", "Why? ", "é"]), "extra"))
    return rows


def key(row):
    return row[0], row[1] is not None, row[1] or 0, row[2] or " ", " " if row[3] is None else row[3]


def test_repairs_equal_trying_every_edit(spark):
    rows = dialogues(random.Random(3), 150)
    want = {}
    for conv_id, held in groupby(sorted(rows, key=key), key=lambda r: r[0]):
        held = list(held)
        want[conv_id] = plain([r[1] for r in held], [tuple(" " if v is None else v for v in r[2:4]) for r in held])
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(4)
    for stretch in (500, 2):
        assert {r[0]: tuple(r[1:]) for r in repair_dialogues(df, stretch).collect()} == want


def test_the_two_searches_find_what_one_pass_finds():
    rnd = random.Random(4)
    for _ in range(200):
        messages = [Message(rnd.choice("suat"), rnd.random() < .2, rnd.random() < .3) for _ in range(rnd.randint(1, 60))]
        best = {0: (0, "")}
        for m in [*messages, None]:
            for _ in range(4):  # insertions
                for s, (c, e) in list(best.items()):
                    for r, to in ({"u": 2}, {"u": 2}, {"a": 3}, {"u": 2})[s].items():
                        best[to] = min(best.get(to, (c + 5, e + "I")), (c + 5, e + "I"))
            if m is None:
                break
            new = {}
            for s, (c, e) in best.items():
                steps = [(s, c + 2, e + "D")]
                if not m.gone:
                    for r, to in ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})[s].items():
                        if r == m.initial or r != "s":
                            steps.append((to, c + (r != m.initial) + 5 * m.cut_off, e + ("K" if r == m.initial else "R")))
                for to, c2, e2 in steps:
                    new[to] = min(new.get(to, (c2, e2)), (c2, e2))
            best = new
        assert cheapest_edits(messages, 0, (0, 3)) == min(best[s] for s in (0, 3) if s in best)


def test_a_long_dialogue_and_an_empty_table(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Message {i}.") for i in range(5001)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found, = repair_dialogues(df).collect()
    assert (found["cost"], found["audit"], found["illegal"], found["gaps"]) == (2, "K" * 5000 + "D", 0, 0)
    assert repair_dialogues(df.limit(0)).count() == 0
