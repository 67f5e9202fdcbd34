"""Data-quality checks over exported snapshots.

The stored tables may break the schema's rules (an export does not enforce
them).  These jobs find every breaking row, rebuild the audit trail the
payments imply and compare it with the logged one, and find senders above
their stored spending limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import empty_as_null, utc_day, utc_month_start
from .vocabulary import BANKER_APPROVED, BANKER_REJECTED, CREATE_PAYMENT, PAYMENT_ENTITY


def _rules(df: DataFrame, table: str, rules: dict) -> DataFrame:
    """Rows breaking any of ``rules`` (name -> condition), one row per broken rule."""
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    return df.select(F.lit(table).alias("table_name"), "id", F.explode(names).alias("rule"))


def _any_null(*cols):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _longer(limits: dict):
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | F.coalesce(F.char_length(c) > n, F.lit(False))
    return cond


def _unknown_refs(df: DataFrame, table: str, refs: dict, user_ids: DataFrame) -> DataFrame:
    """Rows whose non-null reference (rule -> column) names no stored user."""
    sides = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(c).alias("ref")) for rule, c in refs.items()])
    refs_df = df.select("id", F.inline(sides)).where(F.col("ref").isNotNull())
    missing = refs_df.join(user_ids, F.col("ref") == F.col("uid"), "left_anti")
    return missing.select(F.lit(table).alias("table_name"), "id", "rule")


def _duplicate_ids(df: DataFrame, table: str) -> DataFrame:
    return (df.groupBy("id").agg(F.count(F.lit(1)).alias("c")).where("c > 1")
            .select(F.lit(table).alias("table_name"), "id", F.lit("duplicate_id").alias("rule")))


def constraint_violations(users: DataFrame, payments: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Every (table, id, rule) where a snapshot row breaks a key, unique, not-null,
    length, positive-amount or reference rule."""
    user_ids = users.select(F.col("id").alias("uid")).where(F.col("uid").isNotNull())
    user_rows = _rules(users, "users", {
        "not_null": _any_null("email", "password_hash", "full_name", "role", "balance_cents",
                              "daily_limit_cents", "monthly_limit_cents", "is_blocked",
                              "created_at", "updated_at"),
        "too_long": _longer({"email": 255, "password_hash": 255, "full_name": 255,
                             "phone": 20, "role": 20}),
    })
    dup_email = users.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.count(F.lit(1)).alias("c")).where("c > 1").select("email")
    dup_email_rows = users.join(dup_email, "email", "left_semi").select(
        F.lit("users").alias("table_name"), "id", F.lit("duplicate_email").alias("rule"))
    payment_rows = _rules(payments, "payments", {
        "not_null": _any_null("sender_id", "recipient_id", "amount_cents", "commission_cents",
                              "status", "payment_type", "fraud_score", "created_at"),
        "non_positive_amount": F.coalesce(F.col("amount_cents") <= 0, F.lit(False)),
        "too_long": _longer({"status": 20, "payment_type": 30}),
        # No payment template exists, so any template id points nowhere.
        "unknown_template": F.col("template_id").isNotNull(),
    })
    payment_refs = _unknown_refs(payments, "payments", {
        "unknown_sender": "sender_id", "unknown_recipient": "recipient_id",
        "unknown_approver": "approved_by"}, user_ids)
    audit_rows = _rules(audit_log, "audit_log", {
        "not_null": _any_null("action", "entity_type", "created_at"),
        "too_long": _longer({"action": 100, "entity_type": 50, "ip_address": 45}),
    })
    audit_refs = _unknown_refs(audit_log, "audit_log", {"unknown_user": "user_id"}, user_ids)
    parts = [user_rows, dup_email_rows, payment_rows, payment_refs, audit_rows, audit_refs,
             _duplicate_ids(users, "users"), _duplicate_ids(payments, "payments"),
             _duplicate_ids(audit_log, "audit_log")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


CONSTRAINT_VIOLATIONS_SQL = """
WITH v AS (
  SELECT 'users' AS table_name, id, 'not_null' AS rule FROM users WHERE email IS NULL OR password_hash IS NULL
    OR full_name IS NULL OR role IS NULL OR balance_cents IS NULL OR daily_limit_cents IS NULL
    OR monthly_limit_cents IS NULL OR is_blocked IS NULL OR created_at IS NULL OR updated_at IS NULL
  UNION ALL SELECT 'users', id, 'too_long' FROM users WHERE length(email) > 255 OR length(password_hash) > 255
    OR length(full_name) > 255 OR length(phone) > 20 OR length(role) > 20
  UNION ALL SELECT 'users', id, 'duplicate_email' FROM users WHERE email IN (
    SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
  UNION ALL SELECT 'payments', id, 'not_null' FROM payments WHERE sender_id IS NULL OR recipient_id IS NULL
    OR amount_cents IS NULL OR commission_cents IS NULL OR status IS NULL OR payment_type IS NULL
    OR fraud_score IS NULL OR created_at IS NULL
  UNION ALL SELECT 'payments', id, 'non_positive_amount' FROM payments WHERE amount_cents <= 0
  UNION ALL SELECT 'payments', id, 'too_long' FROM payments WHERE length(status) > 20 OR length(payment_type) > 30
  UNION ALL SELECT 'payments', id, 'unknown_template' FROM payments WHERE template_id IS NOT NULL
  UNION ALL SELECT 'payments', id, 'unknown_sender' FROM payments WHERE sender_id IS NOT NULL AND sender_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'payments', id, 'unknown_recipient' FROM payments WHERE recipient_id IS NOT NULL AND recipient_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'payments', id, 'unknown_approver' FROM payments WHERE approved_by IS NOT NULL AND approved_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'audit_log', id, 'not_null' FROM audit_log WHERE action IS NULL OR entity_type IS NULL OR created_at IS NULL
  UNION ALL SELECT 'audit_log', id, 'too_long' FROM audit_log WHERE length(action) > 100 OR length(entity_type) > 50 OR length(ip_address) > 45
  UNION ALL SELECT 'audit_log', id, 'unknown_user' FROM audit_log WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'users', id, 'duplicate_id' FROM users GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'payments', id, 'duplicate_id' FROM payments GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'audit_log', id, 'duplicate_id' FROM audit_log GROUP BY id HAVING count(*) > 1)
SELECT DISTINCT * FROM v
"""

AUDITED_ACTIONS = (CREATE_PAYMENT, BANKER_APPROVED, BANKER_REJECTED)


def expected_audit(payments: DataFrame) -> DataFrame:
    """The audit rows each payment implies: its creation and, if decided, the decision."""
    created = payments.select(
        F.lit(CREATE_PAYMENT).alias("action"), F.col("id").alias("entity_id"),
        F.col("sender_id").alias("exp_user"),
        F.concat(F.lit("amount="), F.col("amount_cents").cast("string")).alias("exp_details"))
    decided = payments.where(F.col("approved_by").isNotNull()
                             & F.col("status").isin("APPROVED", "REJECTED")).select(
        F.concat(F.lit("BANKER_"), F.col("status")).alias("action"), F.col("id").alias("entity_id"),
        F.col("approved_by").alias("exp_user"),
        F.when(F.col("status") == "REJECTED", F.col("rejection_reason")).alias("exp_details"))
    return created.unionByName(decided)


def audit_reconciliation(payments: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Where the audit log misses, repeats, contradicts or adds to the implied rows.

    Logged rows are left-joined to the (at most one) implied row of their
    (action, entity) and aggregated on the join's own partitioning; implied
    rows nothing was logged for come from an anti join reading the same two
    shuffles.
    """
    keys = ["action", "entity_id"]
    exp = expected_audit(payments)
    logged = audit_log.where((F.col("entity_type") == PAYMENT_ENTITY)
                             & F.col("action").isin(*AUDITED_ACTIONS)).select(*keys, "user_id", "details")
    j = logged.join(exp.withColumn("_exp", F.lit(True)), keys, "left")
    same = (F.col("user_id").eqNullSafe(F.col("exp_user"))
            & empty_as_null("details").eqNullSafe(empty_as_null("exp_details")))
    g = j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_logged"),
        F.max(F.coalesce("_exp", F.lit(False))).alias("has_exp"),
        F.max(F.coalesce(F.col("_exp") & same, F.lit(False))).alias("any_match"))
    issues = F.array_compact(F.array(
        F.when(~F.col("has_exp"), F.lit("unexpected")),
        F.when(F.col("n_logged") > 1, F.lit("repeated")),
        F.when(F.col("has_exp") & ~F.col("any_match"), F.lit("mismatch"))))
    found = g.select(*keys, F.explode(issues).alias("issue"), "n_logged")
    missing = exp.join(logged.select(*keys), keys, "left_anti").select(
        *keys, F.lit("missing").alias("issue"), F.lit(0).cast("long").alias("n_logged"))
    return found.unionByName(missing)


AUDIT_RECONCILIATION_SQL = """
WITH exp AS (
  SELECT 'CREATE_PAYMENT' AS action, id AS entity_id, sender_id AS eu, 'amount=' || CAST(amount_cents AS VARCHAR) AS ed FROM payments
  UNION ALL
  SELECT 'BANKER_' || status, id, approved_by, CASE WHEN status = 'REJECTED' THEN rejection_reason END
  FROM payments WHERE approved_by IS NOT NULL AND status IN ('APPROVED', 'REJECTED')),
lg AS (
  SELECT action, entity_id, user_id, details FROM audit_log
  WHERE entity_type = 'payment' AND action IN ('CREATE_PAYMENT', 'BANKER_APPROVED', 'BANKER_REJECTED')),
k AS (SELECT action, entity_id FROM exp UNION SELECT action, entity_id FROM lg),
g AS (
  SELECT k.action, k.entity_id,
    (SELECT count(*) FROM lg WHERE lg.action = k.action AND lg.entity_id IS NOT DISTINCT FROM k.entity_id) AS n_logged,
    EXISTS (SELECT 1 FROM exp WHERE exp.action = k.action AND exp.entity_id IS NOT DISTINCT FROM k.entity_id) AS has_exp,
    EXISTS (SELECT 1 FROM exp JOIN lg ON lg.action = exp.action AND lg.entity_id IS NOT DISTINCT FROM exp.entity_id
      WHERE exp.action = k.action AND exp.entity_id IS NOT DISTINCT FROM k.entity_id
        AND lg.user_id IS NOT DISTINCT FROM exp.eu AND nullif(lg.details, '') IS NOT DISTINCT FROM nullif(exp.ed, '')) AS any_match
  FROM k)
SELECT action, entity_id, 'missing' AS issue, n_logged FROM g WHERE has_exp AND n_logged = 0
UNION ALL SELECT action, entity_id, 'unexpected', n_logged FROM g WHERE NOT has_exp AND n_logged > 0
UNION ALL SELECT action, entity_id, 'repeated', n_logged FROM g WHERE n_logged > 1
UNION ALL SELECT action, entity_id, 'mismatch', n_logged FROM g WHERE has_exp AND n_logged > 0 AND NOT any_match
"""


def limit_breaches(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Senders whose payments in a UTC day or calendar month exceed their stored limit.

    Sums are taken per (sender, period) before the join to the accounts,
    so a very active sender is pre-summed in every task.
    """
    pos = payments.where(F.col("amount_cents") > 0).select("sender_id", "amount_cents", "created_at")
    limits = users.select(F.col("id").alias("sender_id"), "daily_limit_cents", "monthly_limit_cents")

    def period(name, start, limit_col):
        sums = pos.groupBy("sender_id", start.alias("period_start")).agg(
            F.sum("amount_cents").alias("total_cents"), F.count(F.lit(1)).alias("n"))
        j = sums.join(limits, "sender_id")
        return j.where(F.col("total_cents") > F.col(limit_col)).select(
            "sender_id", F.lit(name).alias("period"), "period_start", "total_cents",
            F.col(limit_col).alias("limit_cents"), "n")

    return period("day", utc_day("created_at"), "daily_limit_cents").unionByName(
        period("month", utc_month_start("created_at"), "monthly_limit_cents"))


LIMIT_BREACHES_SQL = """
WITH pos AS (SELECT * FROM payments WHERE amount_cents > 0),
d AS (SELECT sender_id, CAST(timezone('UTC', created_at) AS DATE) AS period_start, sum(amount_cents)::BIGINT AS total_cents, count(*) AS n
  FROM pos GROUP BY ALL),
m AS (SELECT sender_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS period_start, sum(amount_cents)::BIGINT AS total_cents,
  count(*) AS n FROM pos GROUP BY ALL)
SELECT d.sender_id, 'day' AS period, period_start, total_cents, u.daily_limit_cents AS limit_cents, n
FROM d JOIN users u ON u.id = d.sender_id WHERE total_cents > u.daily_limit_cents
UNION ALL
SELECT m.sender_id, 'month', period_start, total_cents, u.monthly_limit_cents, n
FROM m JOIN users u ON u.id = m.sender_id WHERE total_cents > u.monthly_limit_cents
"""
