"""Account and payment statistics: the staff and admin reports.

Every report is one aggregation pass: map-side partial aggregation first,
so that a very active account (a payroll sender) is pre-summed in every
task before the shuffle, then a join to the much smaller per-key result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utc_day
from ..functions.ranking import rank_rows
from .vocabulary import KNOWN_ROLES, STAFF_ROLES, STATUSES


def users_by_role(users: DataFrame) -> DataFrame:
    """Accounts per role; the three known roles always appear, with 0 if unused."""
    counts = users.groupBy("role").agg(F.count(F.lit(1)).alias("n"))
    known = users.sparkSession.createDataFrame([(r,) for r in KNOWN_ROLES], "role string")
    return known.join(counts, "role", "full").select(
        "role", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


USERS_BY_ROLE_SQL = """
WITH known(role) AS (VALUES ('CLIENT'), ('BANKER'), ('ADMIN')),
counts AS (SELECT role, count(*) AS n FROM users GROUP BY role)
SELECT coalesce(k.role, c.role) AS role, coalesce(c.n, 0) AS n
FROM known k FULL JOIN counts c ON k.role = c.role
"""


def payment_status_totals(payments: DataFrame) -> DataFrame:
    """One row: all payments and one count per documented status (exact spelling)."""
    return payments.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("status") == s).alias(s.lower()) for s in STATUSES])


PAYMENT_STATUS_TOTALS_SQL = """
SELECT count(*) AS total,
  count(*) FILTER (WHERE status = 'PENDING') AS pending,
  count(*) FILTER (WHERE status = 'APPROVED') AS approved,
  count(*) FILTER (WHERE status = 'REJECTED') AS rejected,
  count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
  count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled
FROM payments
"""

CLIENT_STAT_COLUMNS = ("sent_count", "received_count", "sent_amount",
                       "received_amount", "pending", "approved", "rejected")


def party_sides(payments: DataFrame) -> DataFrame:
    """One row per (payment, party): the sender side and the recipient side.

    A self-payment gives both sides, but only its sender side carries the
    status, so that it counts once in status counts.
    """
    sender = F.struct(
        F.col("sender_id").alias("user_id"), F.lit(True).alias("is_sender"),
        F.lit(False).alias("is_recipient"), F.lit(True).alias("owns_status"))
    recipient = F.struct(
        F.col("recipient_id").alias("user_id"), F.lit(False).alias("is_sender"),
        F.lit(True).alias("is_recipient"),
        (~F.col("recipient_id").eqNullSafe(F.col("sender_id"))).alias("owns_status"))
    return payments.select(F.inline(F.array(sender, recipient)), "*")


def client_stats(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Seven payment measures per account; accounts without payments get zeros."""
    sides = party_sides(payments.select("sender_id", "recipient_id", "amount_cents", "status"))
    status = F.col("status")
    per_user = sides.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_if("is_sender").alias("sent_count"),
        F.count_if("is_recipient").alias("received_count"),
        F.sum(F.when(F.col("is_sender"), F.col("amount_cents"))).alias("sent_amount"),
        F.sum(F.when(F.col("is_recipient"), F.col("amount_cents"))).alias("received_amount"),
        F.count_if(F.col("owns_status") & (status == "PENDING")).alias("pending"),
        F.count_if(F.col("owns_status") & (status == "APPROVED")).alias("approved"),
        F.count_if(F.col("owns_status") & (status == "REJECTED")).alias("rejected"))
    return users.select(F.col("id").alias("user_id")).join(per_user, "user_id", "left").select(
        "user_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in CLIENT_STAT_COLUMNS])


CLIENT_STATS_SQL = """
WITH sides AS (
  SELECT sender_id AS user_id, TRUE AS s, FALSE AS r, TRUE AS own, amount_cents, status FROM payments
  UNION ALL
  SELECT recipient_id, FALSE, TRUE, recipient_id IS DISTINCT FROM sender_id, amount_cents, status FROM payments),
agg AS (
  SELECT user_id, count(*) FILTER (WHERE s) AS sent_count, count(*) FILTER (WHERE r) AS received_count,
    sum(amount_cents) FILTER (WHERE s) AS sent_amount, sum(amount_cents) FILTER (WHERE r) AS received_amount,
    count(*) FILTER (WHERE own AND status = 'PENDING') AS pending,
    count(*) FILTER (WHERE own AND status = 'APPROVED') AS approved,
    count(*) FILTER (WHERE own AND status = 'REJECTED') AS rejected
  FROM sides GROUP BY user_id)
SELECT u.id AS user_id, coalesce(sent_count, 0) AS sent_count, coalesce(received_count, 0) AS received_count,
  coalesce(sent_amount, 0)::BIGINT AS sent_amount, coalesce(received_amount, 0)::BIGINT AS received_amount,
  coalesce(pending, 0) AS pending, coalesce(approved, 0) AS approved, coalesce(rejected, 0) AS rejected
FROM users u LEFT JOIN agg ON agg.user_id = u.id
"""


def decisions_by_decider(payments: DataFrame) -> DataFrame:
    """Per non-null ``approved_by``: decision counts and the latest decision time."""
    status = F.col("status")
    return payments.where(F.col("approved_by").isNotNull()).groupBy(
        F.col("approved_by").alias("banker_id")).agg(
        F.count_if(status == "APPROVED").alias("approved"),
        F.count_if(status == "REJECTED").alias("rejected"),
        F.count(F.lit(1)).alias("total"),
        F.max("processed_at").alias("last_decision"))


def _zero_counts(df: DataFrame) -> list:
    return [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("approved", "rejected", "total")]


def decision_stats(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Decision statistics for every staff member and anyone named as decider."""
    staff = users.where(F.col("role").isin(*STAFF_ROLES)).select(F.col("id").alias("banker_id"))
    dec = decisions_by_decider(payments)
    return staff.join(dec, "banker_id", "full").select(
        "banker_id", *_zero_counts(dec), "last_decision")


DECISION_STATS_SQL = """
WITH d AS (
  SELECT approved_by AS banker_id, count(*) FILTER (WHERE status = 'APPROVED') AS approved,
    count(*) FILTER (WHERE status = 'REJECTED') AS rejected, count(*) AS total,
    max(processed_at) AS last_decision
  FROM payments WHERE approved_by IS NOT NULL GROUP BY approved_by),
s AS (SELECT id AS banker_id FROM users WHERE role IN ('BANKER', 'ADMIN'))
SELECT coalesce(s.banker_id, d.banker_id) AS banker_id, coalesce(approved, 0) AS approved,
  coalesce(rejected, 0) AS rejected, coalesce(total, 0) AS total, last_decision
FROM s FULL JOIN d ON s.banker_id = d.banker_id
"""


def banker_leaderboard(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Every BANKER, idle ones included, ranked by decided payments.

    Ties go to the newer account, then the larger id.  Admins are left out
    although they can decide.
    """
    bankers = users.where(F.col("role") == "BANKER").select(
        F.col("id").alias("banker_id"), "email", "full_name", "created_at")
    board = bankers.join(decisions_by_decider(payments), "banker_id", "left").select(
        "banker_id", "email", "full_name", *_zero_counts(bankers), "last_decision", "created_at")
    ranked = rank_rows(board, [F.desc("total"), F.desc("created_at"), F.desc("banker_id")],
                       rank_type="int")
    return ranked.select("rank", "banker_id", "email", "full_name", "approved", "rejected",
                         "total", "last_decision")


BANKER_LEADERBOARD_SQL = """
WITH d AS (
  SELECT approved_by, count(*) FILTER (WHERE status = 'APPROVED') AS approved,
    count(*) FILTER (WHERE status = 'REJECTED') AS rejected, count(*) AS total,
    max(processed_at) AS last_decision
  FROM payments WHERE approved_by IS NOT NULL GROUP BY approved_by)
SELECT CAST(row_number() OVER (ORDER BY coalesce(d.total, 0) DESC, u.created_at DESC, u.id DESC) AS INTEGER) AS rank,
  u.id AS banker_id, u.email, u.full_name, coalesce(d.approved, 0) AS approved,
  coalesce(d.rejected, 0) AS rejected, coalesce(d.total, 0) AS total, d.last_decision
FROM users u LEFT JOIN d ON d.approved_by = u.id
WHERE u.role = 'BANKER'
"""

LEADER_FIELDS = ("banker_id", "email", "full_name", "approved", "rejected", "total",
                 "last_decision")


def admin_overview(users: DataFrame, payments: DataFrame) -> DataFrame:
    """The admin statistics document: status totals plus the ordered leaderboard."""
    totals = payment_status_totals(payments).withColumnRenamed("total", "payments_total")
    board = banker_leaderboard(users, payments)
    entries = board.agg(F.sort_array(F.collect_list(
        F.struct("rank", *LEADER_FIELDS))).alias("entries"))
    bankers = F.transform(F.coalesce("entries", F.array()),
                          lambda e: F.struct(*[e[f].alias(f) for f in LEADER_FIELDS]))
    # Both sides are single-row aggregates.
    return totals.crossJoin(entries).select(
        "payments_total", "pending", "approved", "rejected", "completed", "cancelled",
        bankers.alias("bankers"))


# Age after which a PENDING payment counts as stale, in seconds.
STALE_AFTER_S = 86_400


def stale_pending_payments(payments: DataFrame, older_than_s: int = STALE_AFTER_S, as_of=None) -> DataFrame:
    """Per sender: PENDING payments older than ``older_than_s`` at ``as_of``.

    ``as_of`` defaults to the newest ``created_at`` in the table (a one-row
    aggregate broadcast to the payments), so the report is reproducible
    for a snapshot.  Shows the backlog that the 100-row review queue never
    reaches: count, amount and the oldest creation time.
    """
    if as_of is None:
        bound = payments.agg(F.max("created_at").alias("as_of"))
    else:
        bound = payments.sparkSession.range(1).select(F.lit(as_of).cast("timestamp").alias("as_of"))
    pending = payments.where(F.col("status") == "PENDING").select("sender_id", "amount_cents", "created_at")
    aged = pending.crossJoin(F.broadcast(bound)).where(
        F.unix_micros("as_of") - F.unix_micros("created_at") > F.lit(older_than_s * 1_000_000))
    return aged.groupBy("sender_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_cents").alias("total_cents"),
        F.min("created_at").alias("oldest_created_at"))


STALE_PENDING_PAYMENTS_SQL = """
WITH b AS (SELECT max(created_at) AS as_of FROM payments)
SELECT sender_id, count(*) AS n, sum(amount_cents)::BIGINT AS total_cents, min(created_at) AS oldest_created_at
FROM payments, b
WHERE status = 'PENDING' AND epoch_us(b.as_of) - epoch_us(created_at) > 86400000000
GROUP BY sender_id
"""


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Per UTC day of creation, upper-cased payment type ('' as SINGLE) and status:
    number of payments and their amount."""
    ptype = F.upper(F.when(F.col("payment_type") == "", F.lit("SINGLE")).otherwise(F.col("payment_type")))
    return payments.groupBy(utc_day("created_at").alias("day"), ptype.alias("payment_type"), "status").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_cents").alias("total_cents"))


PAYMENT_TYPE_MIX_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, upper(CASE WHEN payment_type = '' THEN 'SINGLE' ELSE payment_type END) AS payment_type,
  status, count(*) AS n, sum(amount_cents)::BIGINT AS total_cents
FROM payments GROUP BY ALL
"""
