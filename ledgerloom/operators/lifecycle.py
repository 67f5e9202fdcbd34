"""Settlement: folding processor results and staff decisions onto payments.

Only a PENDING payment can change; every other status is terminal.  Events
of a payment (classified processor results and staff decisions) are taken
in arrival order ``(ts, seq)``.  An event applies while no earlier event
had a terminal status, so the last applied event is the first terminal one
if there is any, else the last result.  That makes the fold two
computations per payment -- the first terminal event, then the last
non-terminal result before it -- on one shuffle by payment, instead of a
sequential replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import empty_as_null, utc_day
from ..functions.lineage import materialize
from ..sources.decode import decode_rejection_body
from .processor import classify_responses
from .vocabulary import PENDING, PAYMENT_ENTITY, STAFF_ROLES

EVENT_COLUMNS = ("payment_id", "ts", "seq", "is_result", "status", "fraud_score", "reason",
                 "banker_id")
STATE_COLUMNS = ("id", "status", "fraud_score", "approved_by", "rejection_reason", "processed_at",
                 "changed")


def result_events(processor_responses: DataFrame) -> DataFrame:
    """Processor replies that classify as results; retries are not events."""
    return result_events_from(classify_responses(processor_responses))


def result_events_from(classified: DataFrame) -> DataFrame:
    """Fold events from already classified replies."""
    c = classified.where(F.col("kind") == "result")
    return c.select("payment_id", "ts", "seq", F.lit(True).alias("is_result"), "status",
                    "fraud_score", "reason", F.lit(None).cast("bigint").alias("banker_id"))


def staff_ids(users: DataFrame) -> DataFrame:
    return users.where(F.col("role").isin(*STAFF_ROLES)).select(F.col("id").alias("staff_id")).distinct()


def decoded_decisions(staff_decisions: DataFrame, users: DataFrame) -> DataFrame:
    """Every decision with ``is_staff`` and the decoded rejection reason."""
    d = staff_decisions.join(staff_ids(users), F.col("banker_id") == F.col("staff_id"), "left")
    reason = F.when(F.col("decision") == "REJECTED",
                    empty_as_null(decode_rejection_body(F.col("body")).getField("reason")))
    return d.select("seq", "ts", "payment_id", "banker_id", "decision",
                    F.col("staff_id").isNotNull().alias("is_staff"), reason.alias("reason"))


def decision_events(decisions: DataFrame) -> DataFrame:
    """Decisions by stored staff as fold events."""
    return decisions.where("is_staff").select(
        "payment_id", "ts", "seq", F.lit(False).alias("is_result"), F.col("decision").alias("status"),
        F.lit(None).cast("int").alias("fraud_score"), "reason", "banker_id")


def _pending_only(events: DataFrame, payments: DataFrame) -> DataFrame:
    pending = payments.where(F.col("status") == PENDING).select(F.col("id").alias("pending_id"))
    return events.join(pending, F.col("payment_id") == F.col("pending_id"), "left_semi")


def fold_changes(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Per changed payment: the fields its applied events set.

    ``events`` must have ``EVENT_COLUMNS``.  Events of payments not stored as
    PENDING are ignored.  The events are shuffled once by payment; the
    first terminal event (a whole-payment window) and the last pending
    result before it (an aggregate) are both computed on that partitioning,
    so replies are classified once and no second exchange is needed.
    """
    ev = _pending_only(events.select(*EVENT_COLUMNS), payments).repartition("payment_id")
    fields = ("ts", "seq", "is_result", "status", "fraud_score", "reason", "banker_id")
    terminal = F.when(F.col("status") != PENDING, F.struct(*fields))
    ev = ev.withColumn("t", F.min(terminal).over(Window.partitionBy("payment_id")))
    before_t = (F.col("is_result") & (F.col("status") == PENDING)
                & (F.col("t").isNull() | (F.struct("ts", "seq") < F.struct(F.col("t.ts"), F.col("t.seq")))))
    j = ev.groupBy("payment_id").agg(
        F.max("t").alias("t"),
        F.max(F.when(before_t, F.struct("ts", "seq", "fraud_score", "reason"))).alias("p"))
    j = j.where(F.col("t").isNotNull() | F.col("p").isNotNull())
    t, p = F.col("t"), F.col("p")
    return j.select(
        "payment_id",
        F.when(t.isNotNull(), t["status"]).otherwise(F.lit(PENDING)).alias("new_status"),
        F.when(t.isNotNull(), t["ts"]).otherwise(p["ts"]).alias("new_processed_at"),
        F.when(t.isNotNull(), t["reason"]).otherwise(p["reason"]).alias("new_reason"),
        F.when(t.isNotNull() & ~t["is_result"], t["banker_id"]).alias("new_approved_by"),
        F.when(t.isNotNull() & t["is_result"], t["fraud_score"])
         .when(p.isNotNull(), p["fraud_score"]).alias("new_fraud_score"),
        F.when(t.isNotNull() & ~t["is_result"], t["seq"]).alias("applied_decision_seq"))


def apply_changes(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Payments with the folded changes written on; unchanged rows keep their values."""
    j = payments.join(changes, F.col("id") == F.col("payment_id"), "left")
    changed = F.col("payment_id").isNotNull()
    return j.select(
        *[c for c in payments.columns if c not in ("status", "fraud_score", "approved_by",
                                                   "rejection_reason", "processed_at")],
        F.when(changed, F.col("new_status")).otherwise(F.col("status")).alias("status"),
        F.coalesce(F.col("new_fraud_score"), F.col("fraud_score")).alias("fraud_score"),
        F.coalesce(F.col("new_approved_by"), F.col("approved_by")).alias("approved_by"),
        F.when(changed, F.col("new_reason")).otherwise(F.col("rejection_reason")).alias("rejection_reason"),
        F.when(changed, F.col("new_processed_at")).otherwise(F.col("processed_at")).alias("processed_at"),
        changed.alias("changed"))


def settled_payments(payments: DataFrame, processor_responses: DataFrame,
                     staff_decisions: DataFrame, users: DataFrame) -> DataFrame:
    """Full payment rows after folding results and decisions (with ``changed``)."""
    events = result_events(processor_responses).unionByName(
        decision_events(decoded_decisions(staff_decisions, users)))
    return apply_changes(payments, fold_changes(events, payments))


def settlement_batch(payments: DataFrame, processor_responses: DataFrame,
                     staff_decisions: DataFrame, users: DataFrame) -> DataFrame:
    """Final state of every payment after results and decisions, in arrival order."""
    return settled_payments(payments, processor_responses, staff_decisions, users).select(*STATE_COLUMNS)


def apply_processor_results(payments: DataFrame, processor_responses: DataFrame) -> DataFrame:
    """Processor results written onto still-pending payments; the rest are ignored."""
    changes = fold_changes(result_events(processor_responses), payments)
    return apply_changes(payments, changes).select(*STATE_COLUMNS)


def decision_outcomes(staff_decisions: DataFrame, payments: DataFrame,
                      processor_responses: DataFrame, users: DataFrame) -> DataFrame:
    """Every staff decision judged: applied, not_pending or forbidden.

    A decision applies exactly when it is the first terminal event of a
    stored PENDING payment; processor results race it in ``(ts, seq)`` order.
    """
    # Decoded once; the fold and the final join both read it.
    decisions = materialize(decoded_decisions(staff_decisions, users))
    events = result_events(processor_responses).unionByName(decision_events(decisions))
    return outcomes_from(decisions, fold_changes(events, payments))


def outcomes_from(decisions: DataFrame, changes: DataFrame) -> DataFrame:
    """Decision outcomes from decoded decisions and the fold that included them."""
    applied_seq = changes.select(F.col("payment_id").alias("c_payment"), "applied_decision_seq")
    j = decisions.join(applied_seq, F.col("payment_id") == F.col("c_payment"), "left")
    applied = F.coalesce(F.col("applied_decision_seq") == F.col("seq"), F.lit(False))
    outcome = (F.when(~F.col("is_staff"), F.lit("forbidden"))
               .when(applied, F.lit("applied"))
               .otherwise(F.lit("not_pending")))
    return j.select("seq", "ts", "payment_id", "banker_id", "decision", outcome.alias("outcome"), "reason")


def decision_audit_rows(outcomes: DataFrame) -> DataFrame:
    """The audit row of every applied decision."""
    return outcomes.where(F.col("outcome") == "applied").select(
        F.col("banker_id").alias("user_id"), F.concat(F.lit("BANKER_"), F.col("decision")).alias("action"),
        F.lit(PAYMENT_ENTITY).alias("entity_type"), F.col("payment_id").alias("entity_id"),
        F.col("reason").alias("details"), F.lit(None).cast("string").alias("ip_address"),
        F.col("ts").alias("created_at"), "seq")


def banker_daily_decisions(outcomes: DataFrame) -> DataFrame:
    """Per staff member and UTC day: decisions, applied approvals and rejections, refusals."""
    o, d = F.col("outcome"), F.col("decision")
    return outcomes.groupBy("banker_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((o == "applied") & (d == "APPROVED")).alias("applied_approved"),
        F.count_if((o == "applied") & (d == "REJECTED")).alias("applied_rejected"),
        F.count_if(o == "not_pending").alias("not_pending"),
        F.count_if(o == "forbidden").alias("forbidden"))


def settlement_paths(payments: DataFrame, processor_responses: DataFrame, staff_decisions: DataFrame,
                     users: DataFrame) -> DataFrame:
    """How payments were settled: per UTC day of settlement, path and final status.

    Covers payments whose settlement this run decided (a terminal status
    from a processor result or a staff decision).  ``path`` is ``processor``
    or ``staff``; waits run from creation to settlement, in seconds.
    """
    events = result_events(processor_responses).unionByName(
        decision_events(decoded_decisions(staff_decisions, users)))
    changes = fold_changes(events, payments).where(F.col("new_status") != PENDING)
    j = changes.join(payments.select(F.col("id").alias("pid"), "created_at"),
                     F.col("payment_id") == F.col("pid"))
    wait_s = (F.unix_micros("new_processed_at") - F.unix_micros("created_at")) / F.lit(1e6)
    path = F.when(F.col("applied_decision_seq").isNotNull(), F.lit("staff")).otherwise(F.lit("processor"))
    return j.groupBy(utc_day("new_processed_at").alias("day"), path.alias("path"),
                     F.col("new_status").alias("status")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(wait_s).alias("avg_wait_s"), F.max(wait_s).alias("max_wait_s"))


def staff_review_latency(outcomes: DataFrame, payments: DataFrame) -> DataFrame:
    """Per staff member and UTC day of decision: applied decisions and how long payments waited.

    Waits run from the payment's creation to the applied decision, in
    seconds; ``p95_wait_s`` is approximate (rank error 1/10,000), the rest
    exact.
    """
    applied = outcomes.where(F.col("outcome") == "applied")
    created = payments.select(F.col("id").alias("pid"), "created_at")
    j = applied.join(created, F.col("payment_id") == F.col("pid"))
    wait_s = (F.unix_micros("ts") - F.unix_micros("created_at")) / F.lit(1e6)
    return j.groupBy("banker_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("applied"),
        F.count_if(F.col("decision") == "APPROVED").alias("approved"),
        F.avg(wait_s).alias("avg_wait_s"),
        F.percentile_approx(wait_s, 0.95, 10_000).alias("p95_wait_s"),
        F.max(wait_s).alias("max_wait_s"))
