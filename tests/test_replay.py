"""Replaying a journal against a plain walk over its rows, which are made up for the test."""

import random
from datetime import datetime

from ledgerloom.operators import replay
from ledgerloom.plans import back_office, publish
from ledgerloom.sources.tables import SCHEMAS

from .conftest import odd_dir, sf_dir

COLUMNS = [c.split()[0] for c in SCHEMAS["service_journal"].split(", ")]


def walked(rows):
    accounts, payments, out = {}, {}, {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        op, caller = r["op"], accounts.get(r["email"])
        outcome, entity, status = "ok", None, None
        if op == "REGISTER":
            if not r["email"]:
                outcome = "missing_field"
            elif caller:
                outcome = "duplicate_email"
            else:
                entity = len(accounts) + 1
                accounts[r["email"]] = (entity, r["role"] or "CLIENT", r["balance_cents"] or 0)
        elif op == "PAY":
            if not caller:
                outcome = "unauthenticated"
            elif not r["recipient_email"] or (r["amount_cents"] or 0) <= 0:
                outcome = "invalid_request"
            elif caller[2] < r["amount_cents"]:
                outcome = "insufficient_balance"
            elif r["recipient_email"] not in accounts:
                outcome = "unknown_recipient"
            else:
                entity, status = len(payments) + 1, "PENDING"
                payments[r["seq"]] = [entity, status]
        elif op in ("APPROVE", "REJECT", "SCORED"):
            payment = payments.get(r["payment_seq"])
            if op != "SCORED" and not caller:
                outcome = "unauthenticated"
            elif op != "SCORED" and caller[1] not in ("BANKER", "ADMIN"):
                outcome = "forbidden"
            elif not payment or payment[1] != "PENDING":
                outcome = "not_pending"
            else:
                status = {"APPROVE": "APPROVED", "REJECT": "REJECTED"}.get(op) or (
                    r["result"] if r["result"] in ("COMPLETED", "APPROVED", "REJECTED") else "PENDING")
                entity, payment[1] = payment[0], status
        else:
            outcome = "unknown_op"
        out[r["seq"]] = outcome, entity, status
    return out, accounts, payments


def journal(rnd, n):
    emails, rows = [None, "", "a@x", "A@x", "b@x", "c@x", "d@x", "e@x"], []
    for seq in range(1, n + 1):
        op = rnd.choice(["REGISTER", "PAY", "PAY", "PAY", "SCORED", "SCORED", "APPROVE", "REJECT", "OTHER", None])
        rows.append(dict(zip(COLUMNS, (
            seq, datetime(2025, 10, 1), op, rnd.choice(emails), rnd.choice([None, "", "CLIENT", "BANKER", "ADMIN", "admin"]),
            rnd.choice([None, 50, 1000, 10 ** 6]), rnd.choice([*emails, "nobody@x"]), rnd.choice([None, -1, 0, 50, 100, 900]),
            rnd.randint(max(1, seq - 12), seq + 2), rnd.choice([None, "COMPLETED", "PENDING", "REJECTED", "completed"])),
            strict=True)))
    return rows


def outcomes(df):
    return {r["seq"]: (r["outcome"], r["entity_id"], r["status"]) for r in df.collect()}


def test_random_journals_equal_a_plain_walk_in_one_run_or_two(spark, tmp_path):
    rnd = random.Random(21)
    rows = journal(rnd, 1500)
    want, accounts, payments = walked(rows)
    assert len({o for o, _, _ in want.values()}) == 10
    parts = [rows[:700], rows[700:]]
    base, out = str(tmp_path / "in"), str(tmp_path / "out")
    got = {}
    for part in parts:
        rnd.shuffle(part)
        df = spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in part], SCHEMAS["service_journal"])
        df.repartition(3).write.mode("append").parquet(f"{base}/service_journal.parquet")
        got |= outcomes(back_office.service_replay(spark, base, out))
    assert got == want
    left = publish.read_together(spark, out, {"accounts": replay.ACCOUNTS, "payments": replay.PAYMENTS})
    assert {(r["email"], r["id"]) for r in left["accounts"].collect()} == {(e, a[0]) for e, a in accounts.items()}
    assert {r["seq"]: [r["id"], r["status"]] for r in left["payments"].collect()} == payments
    assert back_office.service_replay(spark, base, out).count() == 0
    assert outcomes(back_office.service_replay(spark, base)) == want


def test_stored_journals(spark):
    for base in (sf_dir("sf0.01"), odd_dir()):
        rows = [r.asDict() for r in spark.read.parquet(f"{base}/service_journal.parquet").collect()]
        got = back_office.service_replay(spark, base)
        if len({r["seq"] for r in rows}) == len(rows):
            assert outcomes(got) == walked(rows)[0]
        else:
            assert got.count() >= len({r["seq"] for r in rows})


def test_tables_published_together_appear_together(spark, tmp_path):
    root, schema = str(tmp_path), {"a": "n bigint", "b": "n bigint"}
    one = spark.range(3).selectExpr("id AS n")
    publish.publish_together({"a": one, "b": one}, root)
    one.write.parquet(f"{root}/version={publish.new_version()}/a")  # a run that stopped before its second table
    assert [t.count() for t in publish.read_together(spark, root, schema).values()] == [3, 3]
