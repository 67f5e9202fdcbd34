"""Keyed streaming settlement on Spark's state store.

Processor replies and staff decisions arrive as streams and are joined to
the stored payment they name.  A streaming aggregation keyed by payment
keeps each payment's events in the state store (``collect_list``); in
update mode every micro-batch emits the payments it touched with all of
their events, and the fold is evaluated on those rows with higher-order
functions: sort by (ts, seq), take the first terminal event, and the last
pending result before it.  Only the touched payments are read and folded;
nothing is evicted, so a terminal payment stays terminal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import empty_as_null
from ..operators.lifecycle import staff_ids
from ..operators.processor import classify_responses
from ..operators.vocabulary import PENDING
from ..sources.decode import decode_rejection_body

EVENT_FIELDS = ("ts", "seq", "is_result", "status", "fraud_score", "reason", "banker_id", "is_staff")
STORED_FIELDS = ("p_id", "p_status", "p_fraud_score", "p_approved_by", "p_rejection_reason", "p_processed_at")

STATE_ROWS = ("payment_id bigint, status string, fraud_score int, approved_by bigint, rejection_reason string, "
              "processed_at timestamp, changed boolean")
DECISION_ROWS = ("seq bigint, ts timestamp, payment_id bigint, banker_id bigint, decision string, "
                 "outcome string, reason string")


def stream_events(decisions: DataFrame, replies: DataFrame, users: DataFrame, payments: DataFrame) -> DataFrame:
    """Fold events of both streams with the stored payment fields attached.

    Retry replies are not events.  Decisions by non-staff are kept with
    ``is_staff`` false: they are judged forbidden and never apply.
    """
    res = classify_responses(replies).where(F.col("kind") == "result").select(
        "payment_id", "ts", "seq", F.lit(True).alias("is_result"), "status", "fraud_score", "reason",
        F.lit(None).cast("bigint").alias("banker_id"), F.lit(True).alias("is_staff"))
    dec = decisions.join(staff_ids(users), F.col("banker_id") == F.col("staff_id"), "left")
    reason = F.when(F.col("decision") == "REJECTED",
                    empty_as_null(decode_rejection_body(F.col("body")).getField("reason")))
    dec = dec.select("payment_id", "ts", "seq", F.lit(False).alias("is_result"), F.col("decision").alias("status"),
                     F.lit(None).cast("int").alias("fraud_score"), reason.alias("reason"), "banker_id",
                     F.col("staff_id").isNotNull().alias("is_staff"))
    stored = payments.select(
        F.col("id").alias("p_id"), F.col("status").alias("p_status"), F.col("fraud_score").alias("p_fraud_score"),
        F.col("approved_by").alias("p_approved_by"), F.col("rejection_reason").alias("p_rejection_reason"),
        F.col("processed_at").alias("p_processed_at"))
    return res.unionByName(dec).join(stored, F.col("payment_id") == F.col("p_id"), "left")


def collect_events(events: DataFrame) -> DataFrame:
    """Streaming aggregation: every event of a payment, and its stored fields."""
    return events.groupBy("payment_id").agg(
        F.collect_list(F.struct(*EVENT_FIELDS)).alias("evs"),
        F.max(F.struct(*STORED_FIELDS)).alias("stored"))


def _before(e: Column, t: Column) -> Column:
    return t.isNull() | (e["ts"] < t["ts"]) | ((e["ts"] == t["ts"]) & (e["seq"] < t["seq"]))


def fold_collected(collected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(payment states, decision outcomes) of the payments in a micro-batch."""
    stored = F.col("stored")
    pending = F.coalesce(stored["p_status"] == F.lit(PENDING), F.lit(False))
    ordered = F.array_sort(F.filter("evs", lambda e: e["is_staff"]))
    terms = F.filter(ordered, lambda e: e["status"] != F.lit(PENDING))
    f = collected.select("payment_id", "evs", stored.alias("stored"), pending.alias("pending"),
                         ordered.alias("ordered"),
                         F.when(pending, F.try_element_at(terms, F.lit(1))).alias("t"))
    t = F.col("t")
    before = F.filter("ordered", lambda e: e["is_result"] & (e["status"] == F.lit(PENDING)) & _before(e, t))
    f = f.withColumn("p", F.when(F.col("pending"), F.try_element_at(before, F.lit(-1))))
    p = F.col("p")
    changed = t.isNotNull() | p.isNotNull()
    states = f.where(F.col("stored.p_id").isNotNull()).select(
        "payment_id",
        F.when(t.isNotNull(), t["status"]).when(p.isNotNull(), F.lit(PENDING))
         .otherwise(F.col("stored.p_status")).alias("status"),
        F.when(t.isNotNull() & t["is_result"], t["fraud_score"]).when(p.isNotNull(), p["fraud_score"])
         .otherwise(F.col("stored.p_fraud_score")).alias("fraud_score"),
        F.when(t.isNotNull() & ~t["is_result"], t["banker_id"]).otherwise(F.col("stored.p_approved_by")).alias("approved_by"),
        F.when(t.isNotNull(), t["reason"]).when(p.isNotNull(), p["reason"])
         .otherwise(F.col("stored.p_rejection_reason")).alias("rejection_reason"),
        F.when(t.isNotNull(), t["ts"]).when(p.isNotNull(), p["ts"])
         .otherwise(F.col("stored.p_processed_at")).alias("processed_at"),
        changed.alias("changed"))
    d = f.select("payment_id", "t", F.explode(F.filter("evs", lambda e: ~e["is_result"])).alias("e"))
    e = F.col("e")
    applied = t.isNotNull() & ~t["is_result"] & (t["seq"] == e["seq"])
    decisions = d.select(
        e["seq"].alias("seq"), e["ts"].alias("ts"), "payment_id", e["banker_id"].alias("banker_id"),
        e["status"].alias("decision"),
        F.when(~e["is_staff"], F.lit("forbidden")).when(F.coalesce(applied, F.lit(False)), F.lit("applied"))
         .otherwise(F.lit("not_pending")).alias("outcome"),
        e["reason"].alias("reason"))
    return states, decisions
