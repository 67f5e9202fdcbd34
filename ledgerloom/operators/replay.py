"""Replaying a service's journal of operations with joins instead of row by row.

Rows take effect in the order of ``seq``.  What a row sees of earlier ones comes
down to two questions: did an account with this email exist by then, and was
this payment still pending?  Accounts never change, so the first is a join on
the email that compares ``seq``.  A payment stays pending up to its first
decisive event, so the second is a minimum for each payment.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.lineage import materialize
from ..functions.ranking import rank_rows
from .vocabulary import PENDING, STAFF_ROLES

ACCOUNTS = "id bigint, seq bigint, email string, role string, balance_cents bigint"
PAYMENTS = "id bigint, seq bigint, sender_id bigint, recipient_id bigint, amount_cents bigint, status string"
OUTCOME_COLUMNS = ("seq", "outcome", "entity_id", "status")
DECISIONS = {"APPROVE": "APPROVED", "REJECT": "REJECTED"}
RESULTS = ("COMPLETED", "APPROVED", "REJECTED")


class Replayed(NamedTuple):
    outcomes: DataFrame
    accounts: DataFrame
    payments: DataFrame


def is_op(*names: str) -> Column:
    return F.coalesce(F.col("op").isin(*names), F.lit(False))


def numbered(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``rows`` with an ``id`` each, by ``seq``, after the greatest one known."""
    base = known.agg(F.coalesce(F.max("id"), F.lit(0)).alias("base"))
    return rank_rows(rows, [F.asc("seq")], rank_col="n").crossJoin(F.broadcast(base)).withColumn(  # one row
        "id", F.col("base") + F.col("n"))


def register(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """All accounts after the journal: the first registration of every email that had none."""
    first = journal.where(is_op("REGISTER") & (F.col("email") != "")).groupBy("email").agg(
        F.min(F.struct("seq", "role", "balance_cents")).alias("r"))
    new = first.join(accounts.select("email"), "email", "left_anti").select(
        "r.seq", "email", F.coalesce(F.nullif("r.role", F.lit("")), F.lit("CLIENT")).alias("role"),
        F.coalesce("r.balance_cents", F.lit(0)).alias("balance_cents"))
    columns = [c.split()[0] for c in ACCOUNTS.split(", ")]
    return accounts.select(*columns).unionByName(numbered(new, accounts).select(*columns))


def with_accounts(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every row with the accounts that hold its two emails and existed by then (``caller``, ``recipient``)."""
    rows = journal
    for name, email in (("caller", "email"), ("recipient", "recipient_email")):
        held = accounts.select(F.col("email").alias(f"{name}_key"),
                               F.struct("id", "seq", "role", "balance_cents").alias(name))
        rows = rows.join(held, F.col(email) == F.col(f"{name}_key"), "left")
    return rows


def replay(journal: DataFrame, accounts: DataFrame, payments: DataFrame) -> Replayed:
    """Outcome of every journal row, and the accounts and payments afterwards.

    ``accounts`` and ``payments`` are those that earlier journal rows left, or
    empty.  Rows of one ``seq`` have no order; ``seq`` should be unique.
    """
    accounts = materialize(register(journal, accounts))
    rows = with_accounts(journal, accounts)
    seq, caller, recipient = F.col("seq"), F.col("caller"), F.col("recipient")
    known = F.coalesce(caller["seq"] < seq, F.lit(False))
    created = F.coalesce(caller["seq"] == seq, F.lit(False))
    outcome = (
        F.when(is_op("REGISTER"), F.when(created, "ok").when(F.coalesce("email", F.lit("")) == "", "missing_field")
               .otherwise("duplicate_email"))
        .when(~is_op("PAY", "SCORED", *DECISIONS), "unknown_op")
        .when(is_op("SCORED"), "ok")
        .when(~known, "unauthenticated")
        .when(is_op("PAY"),
              F.when((F.coalesce("recipient_email", F.lit("")) == "") | (F.coalesce("amount_cents", F.lit(0)) <= 0),
                     "invalid_request")
              .when(caller["balance_cents"] < F.col("amount_cents"), "insufficient_balance")
              .when(recipient.isNull() | (recipient["seq"] > seq), "unknown_recipient").otherwise("ok"))
        .when(~caller["role"].isin(*STAFF_ROLES), "forbidden").otherwise("ok"))
    # Where the payment must be pending, "ok" still depends on that.
    new_status = (F.when(is_op("PAY"), PENDING)
                  .when(is_op("SCORED"), F.when(F.col("result").isin(*RESULTS), F.col("result")).otherwise(PENDING))
                  .when(is_op("APPROVE"), DECISIONS["APPROVE"]).when(is_op("REJECT"), DECISIONS["REJECT"]))
    rows = materialize(rows.select(
        "seq", "op", "payment_seq", "amount_cents", outcome.alias("outcome"), new_status.alias("new_status"),
        F.when(created & is_op("REGISTER"), caller["id"]).alias("account_id"), caller["id"].alias("sender_id"),
        recipient["id"].alias("recipient_id")))

    admitted = rows.where((F.col("op") == "PAY") & (F.col("outcome") == "ok"))
    columns = [c.split()[0] for c in PAYMENTS.split(", ")]
    payments = materialize(payments.select(*columns).unionByName(
        numbered(admitted.withColumn("status", F.lit(PENDING)), payments).select(*columns)))

    is_event = is_op("SCORED", *DECISIONS) & (F.col("outcome") == "ok")
    paid = payments.where(F.col("status") == PENDING).select(F.col("seq").alias("paid_seq"), F.col("id").alias("payment_id"))
    events = rows.where(is_event).join(paid, (F.col("payment_seq") == F.col("paid_seq"))
                                       & (F.col("paid_seq") < F.col("seq")))
    decisive = materialize(events.where(F.col("new_status") != PENDING).groupBy("payment_id").agg(
        F.min(F.struct("seq", "new_status")).alias("last")))
    applied = events.join(decisive, "payment_id", "left").where(
        F.col("last").isNull() | (F.col("seq") <= F.col("last.seq"))).select(F.col("seq").alias("e_seq"), "payment_id")
    entities = applied.unionByName(payments.select(F.col("seq").alias("e_seq"), F.col("id").alias("payment_id")))

    judged = rows.join(entities, F.col("seq") == F.col("e_seq"), "left")
    ok = F.when(is_event & F.col("payment_id").isNull(), "not_pending").otherwise(F.col("outcome"))
    outcomes = judged.select("seq", ok.alias("outcome"), F.coalesce("account_id", "payment_id").alias("entity_id"),
                             F.when(F.col("payment_id").isNotNull(), F.col("new_status")).alias("status"))
    settled = payments.join(decisive.withColumnRenamed("payment_id", "id"), "id", "left").withColumn(
        "status", F.coalesce("last.new_status", "status")).select(*columns)
    return Replayed(outcomes, accounts, settled)
