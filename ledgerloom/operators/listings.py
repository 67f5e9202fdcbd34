"""Lists, queues and histories: the API's per-id lookups, answered for every id.

Per-key "newest N" lists use ``row_number() <= N`` over a key window, which
Spark plans with a partial per-key limit before the shuffle: a hot account
sends at most N rows per map task.  Global "first N" lists plan as a
partial top-k per partition and a merge of at most N rows per partition.
Lists without a cap use the range-partitioned ranking of
``functions.ranking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import request_limit
from ..functions.ranking import rank_rows, top_k, top_k_per_key
from .reports import CLIENT_STAT_COLUMNS, client_stats
from .vocabulary import PENDING, STAFF_ROLES

def newest_first():
    """Newest rows first; the larger id wins a tie."""
    return [F.desc("created_at"), F.desc("id")]


def oldest_first():
    return [F.asc("created_at"), F.asc("id")]


def newest_decisions_first():
    return [F.desc_nulls_last("processed_at"), F.desc("created_at"), F.desc("id")]


def payment_parties(payments: DataFrame) -> DataFrame:
    """One row per (party, payment): the sender, and the recipient unless it is the sender."""
    parties = F.array_distinct(F.array("sender_id", "recipient_id"))
    return payments.select(F.explode(parties).alias("user_id"), "*").where(
        F.col("user_id").isNotNull())


def is_staff(role_col="role"):
    return F.coalesce(F.col(role_col).isin(*STAFF_ROLES), F.lit(False))


RECENT_PAYMENT_COLUMNS = ("id", "sender_id", "recipient_id", "amount_cents", "status",
                          "payment_type", "created_at", "processed_at")


def user_recent_payments(payments: DataFrame, limit=None) -> DataFrame:
    """For every party, its newest payments sent or received (a self-payment once)."""
    k = request_limit(limit)
    parties = payment_parties(payments.select(*RECENT_PAYMENT_COLUMNS))
    return top_k_per_key(parties, ["user_id"], newest_first(), k).select(
        "user_id", "rank", *RECENT_PAYMENT_COLUMNS)


USER_RECENT_PAYMENTS_SQL = """
WITH parties AS (
  SELECT sender_id AS user_id, * FROM payments
  UNION ALL
  SELECT recipient_id AS user_id, * FROM payments WHERE recipient_id IS DISTINCT FROM sender_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS rank
  FROM parties WHERE user_id IS NOT NULL)
SELECT user_id, CAST(rank AS INTEGER) AS rank, id, sender_id, recipient_id, amount_cents, status,
  payment_type, created_at, processed_at
FROM ranked WHERE rank <= 100
"""

LISTING_COLUMNS = ("id", "sender_id", "recipient_id", "amount_cents", "status", "created_at")
STAFF_LIST_SIZE = 200
OWN_LIST_SIZE = 100


def payment_listings(users: DataFrame, payments: DataFrame) -> DataFrame:
    """The payment list each account sees.

    Staff see the newest 200 payments overall, everyone else their own
    newest 100.  The staff list is one row of at most 200 entries,
    broadcast to the staff accounts.
    """
    pay = payments.select(*LISTING_COLUMNS)
    viewers = users.select(F.col("id").alias("viewer_id"), is_staff().alias("staff"))
    own = top_k_per_key(payment_parties(pay), ["user_id"], newest_first(), OWN_LIST_SIZE)
    own = own.withColumnRenamed("user_id", "viewer_id").join(
        viewers.where(~F.col("staff")).select("viewer_id"), "viewer_id", "left_semi")
    newest = top_k(pay, newest_first(), STAFF_LIST_SIZE)
    # One row holding the (at most 200) newest payments, attached to every
    # staff account and unpacked there.
    staff_list = newest.agg(F.sort_array(F.collect_list(F.struct("rank", *LISTING_COLUMNS))).alias("entries"))
    staff = viewers.where(F.col("staff")).select("viewer_id")
    staff_rows = staff.crossJoin(F.broadcast(staff_list)).select("viewer_id", F.inline("entries"))
    cols = ["viewer_id", "rank", *LISTING_COLUMNS]
    return own.select(*cols).unionByName(staff_rows.select(*cols))


PAYMENT_LISTINGS_SQL = """
WITH parties AS (
  SELECT sender_id AS user_id, * FROM payments
  UNION ALL
  SELECT recipient_id AS user_id, * FROM payments WHERE recipient_id IS DISTINCT FROM sender_id),
own AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS rank FROM parties),
newest AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS rank FROM payments)
SELECT u.id AS viewer_id, CAST(o.rank AS INTEGER) AS rank, o.id, o.sender_id, o.recipient_id, o.amount_cents, o.status, o.created_at
FROM users u JOIN own o ON o.user_id = u.id
WHERE coalesce(u.role IN ('BANKER', 'ADMIN'), FALSE) = FALSE AND o.rank <= 100
UNION ALL
SELECT u.id, CAST(n.rank AS INTEGER), n.id, n.sender_id, n.recipient_id, n.amount_cents, n.status, n.created_at
FROM users u CROSS JOIN newest n
WHERE u.role IN ('BANKER', 'ADMIN') AND n.rank <= 200
"""

REVIEW_COLUMNS = ("id", "sender_id", "recipient_id", "amount_cents", "payment_type",
                  "fraud_score", "created_at")
REVIEW_QUEUE_SIZE = 100


def review_queue(payments: DataFrame) -> DataFrame:
    """The 100 oldest PENDING payments, whatever their amount."""
    pending = payments.where(F.col("status") == PENDING).select(*REVIEW_COLUMNS)
    return top_k(pending, oldest_first(), REVIEW_QUEUE_SIZE).select("rank", *REVIEW_COLUMNS)


REVIEW_QUEUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at, id) AS INTEGER) AS rank, id, sender_id, recipient_id,
  amount_cents, payment_type, fraud_score, created_at
FROM payments WHERE status = 'PENDING'
ORDER BY created_at, id LIMIT 100
"""

LARGE_PAYMENT_COLUMNS = ("id", "sender_id", "recipient_id", "amount_cents", "fraud_score",
                         "created_at")
# Amount above which a payment needs manual review, in cents.
MANUAL_REVIEW_THRESHOLD_CENTS = 100_000


def large_payment_review(payments: DataFrame,
                         threshold_cents: int = MANUAL_REVIEW_THRESHOLD_CENTS) -> DataFrame:
    """Every PENDING payment above the manual-review threshold, oldest first, uncapped."""
    big = payments.where((F.col("status") == PENDING)
                         & (F.col("amount_cents") > F.lit(threshold_cents)))
    ranked = rank_rows(big.select(*LARGE_PAYMENT_COLUMNS), oldest_first(), rank_type="long")
    return ranked.select("rank", *LARGE_PAYMENT_COLUMNS)


LARGE_PAYMENT_REVIEW_SQL = """
SELECT row_number() OVER (ORDER BY created_at, id) AS rank, id, sender_id, recipient_id, amount_cents,
  fraud_score, created_at
FROM payments WHERE status = 'PENDING' AND amount_cents > 100000
"""

DECISION_COLUMNS = ("id", "status", "amount_cents", "rejection_reason", "created_at",
                    "processed_at")


def decision_history(payments: DataFrame, limit=None) -> DataFrame:
    """For every decider, the payments they decided, newest decision first."""
    k = request_limit(limit)
    decided = payments.where(F.col("approved_by").isNotNull()).select(
        F.col("approved_by").alias("banker_id"), *DECISION_COLUMNS)
    return top_k_per_key(decided, ["banker_id"], newest_decisions_first(), k).select(
        "banker_id", "rank", *DECISION_COLUMNS)


DECISION_HISTORY_SQL = """
SELECT * FROM (
  SELECT approved_by AS banker_id,
    CAST(row_number() OVER (PARTITION BY approved_by ORDER BY processed_at DESC NULLS LAST, created_at DESC, id DESC) AS INTEGER) AS rank,
    id, status, amount_cents, rejection_reason, created_at, processed_at
  FROM payments WHERE approved_by IS NOT NULL) WHERE rank <= 100
"""

USER_AUDIT_COLUMNS = ("id", "action", "entity_type", "entity_id", "details", "ip_address",
                      "created_at")


def user_audit(audit_log: DataFrame, limit=None) -> DataFrame:
    """For every acting user, their newest audit entries; system rows are left out."""
    k = request_limit(limit)
    acted = audit_log.where(F.col("user_id").isNotNull()).select("user_id", *USER_AUDIT_COLUMNS)
    return top_k_per_key(acted, ["user_id"], newest_first(), k).select(
        "user_id", "rank", *USER_AUDIT_COLUMNS)


USER_AUDIT_SQL = """
SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank,
    id, action, entity_type, entity_id, details, ip_address, created_at
  FROM audit_log WHERE user_id IS NOT NULL) WHERE rank <= 100
"""

RECENT_AUDIT_COLUMNS = ("id", "user_id", "action", "entity_type", "entity_id", "details",
                        "created_at")


def recent_audit(audit_log: DataFrame, limit=None) -> DataFrame:
    """The newest audit entries overall, system rows included (default 200, at most 500)."""
    k = request_limit(limit, default=200, reset_above=None)
    return top_k(audit_log.select(*RECENT_AUDIT_COLUMNS), newest_first(), k).select(
        "rank", *RECENT_AUDIT_COLUMNS)


RECENT_AUDIT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank, id, user_id, action,
  entity_type, entity_id, details, created_at
FROM audit_log ORDER BY created_at DESC, id DESC LIMIT 200
"""

SEARCH_COLUMNS = ("id", "email", "full_name", "phone", "role", "is_blocked", "created_at")


def like_pattern(q: str) -> str:
    """Turn search text into an ``ilike`` pattern matching it anywhere.

    ``%`` and ``_`` stay wildcards.  A backslash escapes the next
    character, as in PostgreSQL; escaping an ordinary character gives that
    character, and a trailing backslash is a literal backslash.
    """
    out = []
    i = 0
    while i < len(q):
        c = q[i]
        if c == "\\":
            if i + 1 < len(q):
                nxt = q[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(c)
        i += 1
    return "%" + "".join(out) + "%"


def user_search(users: DataFrame, q: str = "", role: str = "", limit=None) -> DataFrame:
    """Staff and admin account search, newest accounts first.

    Matches a case-insensitive substring of email, name or phone, or the
    exact id text (``007`` does not find id 7); an empty ``q`` matches all.
    """
    k = request_limit(limit)
    phone = F.coalesce(F.col("phone"), F.lit(""))
    rows = users.select("id", "email", "full_name", phone.alias("phone"), "role", "is_blocked",
                        "created_at")
    if role:
        rows = rows.where(F.col("role") == F.lit(role))
    if q:
        pattern = like_pattern(q)
        text_match = (F.col("email").ilike(pattern) | F.col("full_name").ilike(pattern)
                      | F.col("phone").ilike(pattern))
        rows = rows.where(F.coalesce(text_match, F.lit(False))
                          | (F.col("id").cast("string") == F.lit(q.strip("%"))))
    return top_k(rows, newest_first(), k).select("rank", *SEARCH_COLUMNS)


USER_SEARCH_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank, id, email, full_name,
  coalesce(phone, '') AS phone, role, is_blocked, created_at
FROM users ORDER BY created_at DESC, id DESC LIMIT 100
"""

HISTORY_PAYMENTS = 100
HISTORY_PAYMENT_FIELDS = ("id", "amount_cents", "status", "created_at")
HISTORY_AUDIT_FIELDS = ("id", "action", "entity_id", "details", "created_at")


def _ranked_array(df: DataFrame, key: str, fields, name: str) -> DataFrame:
    """Gather ranked rows (at most N per key) into one ordered array per key."""
    entries = F.sort_array(F.collect_list(F.struct("rank", *fields)))
    return df.groupBy(key).agg(
        F.transform(entries, lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias(name))


def client_histories(users: DataFrame, payments: DataFrame, audit_log: DataFrame,
                     limit=None, carry=()) -> DataFrame:
    """For every account: its statistics, newest 100 payments and newest audit entries.

    ``carry`` are extra account columns passed through to the result.
    """
    k = request_limit(limit)
    stats = client_stats(users, payments)
    pays = top_k_per_key(payment_parties(payments.select(*HISTORY_PAYMENT_FIELDS, "sender_id", "recipient_id")),
                         ["user_id"], newest_first(), HISTORY_PAYMENTS)
    pays = _ranked_array(pays, "user_id", HISTORY_PAYMENT_FIELDS, "payments")
    audit = top_k_per_key(audit_log.where(F.col("user_id").isNotNull()).select(
        "user_id", *HISTORY_AUDIT_FIELDS), ["user_id"], newest_first(), k)
    audit = _ranked_array(audit, "user_id", HISTORY_AUDIT_FIELDS, "audit")
    base = users.select(F.col("id").alias("user_id"), "role", *carry)
    out = base.join(stats, "user_id", "left").join(pays, "user_id", "left").join(audit, "user_id", "left")
    return out.select(
        "user_id", "role",
        F.struct(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in CLIENT_STAT_COLUMNS]).alias("stats"),
        F.coalesce("payments", F.array().cast(pays.schema["payments"].dataType)).alias("payments"),
        F.coalesce("audit", F.array().cast(audit.schema["audit"].dataType)).alias("audit"),
        *[c for c in out.columns if c not in ("user_id", "role", *CLIENT_STAT_COLUMNS, "payments", "audit")])
