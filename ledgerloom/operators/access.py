"""Who may call what: route access rules, caller lookups and payment visibility.

The API checks every request against the caller's stored role (not the
role in its token).  Here those checks run over the whole access log: one
join of the log to the accounts on the caller id, with no per-request
lookups.  A very active caller is handled by adaptive execution, which
broadcasts the accounts side once it is measured small or splits the hot
join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utc_day
from .vocabulary import STAFF_ROLES

# Paths anyone may call.
OPEN_PATHS = ("/health", "/metrics", "/api/auth/register", "/api/auth/login")


def route_class(path="path"):
    """Access class of a raw path: open, user, staff or admin."""
    p = F.col(path)
    return (F.when(p.isin(*OPEN_PATHS) | ~p.startswith("/api/"), F.lit("open"))
            .when((p == "/api/auth/me") | p.startswith("/api/payments"), F.lit("user"))
            .when(p.startswith("/api/banker/"), F.lit("staff"))
            .when(p.startswith("/api/admin/"), F.lit("admin"))
            .otherwise(F.lit("open")))


def _callers(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("caller_id"), F.col("role").alias("caller_role"))


def request_authorization(request_log: DataFrame, users: DataFrame) -> DataFrame:
    """Label every logged request ``ok``, ``unauthenticated`` or ``forbidden``."""
    log = request_log.select("seq", "ts", "user_id", route_class().alias("route_class"))
    j = log.join(_callers(users), F.col("user_id") == F.col("caller_id"), "left")
    role = F.col("caller_role")
    cls = F.col("route_class")
    outcome = (F.when(cls == "open", F.lit("ok"))
               .when(F.col("caller_id").isNull(), F.lit("unauthenticated"))
               .when((cls == "staff") & ~F.coalesce(role.isin(*STAFF_ROLES), F.lit(False)), F.lit("forbidden"))
               .when((cls == "admin") & ~F.coalesce(role == "ADMIN", F.lit(False)), F.lit("forbidden"))
               .otherwise(F.lit("ok")))
    return j.select("seq", "ts", "user_id", "route_class", outcome.alias("outcome"))


_SQL_CLASS = """CASE WHEN path IN ('/health', '/metrics', '/api/auth/register', '/api/auth/login') OR NOT starts_with(path, '/api/') THEN 'open'
  WHEN path = '/api/auth/me' OR starts_with(path, '/api/payments') THEN 'user'
  WHEN starts_with(path, '/api/banker/') THEN 'staff'
  WHEN starts_with(path, '/api/admin/') THEN 'admin' ELSE 'open' END"""

_SQL_AUTH = f"""
SELECT l.seq, l.ts, l.user_id, c.cls AS route_class,
  CASE WHEN c.cls = 'open' THEN 'ok'
    WHEN u.id IS NULL THEN 'unauthenticated'
    WHEN c.cls = 'staff' AND coalesce(u.role IN ('BANKER', 'ADMIN'), FALSE) = FALSE THEN 'forbidden'
    WHEN c.cls = 'admin' AND coalesce(u.role = 'ADMIN', FALSE) = FALSE THEN 'forbidden'
    ELSE 'ok' END AS outcome
FROM request_log l CROSS JOIN LATERAL (SELECT {_SQL_CLASS} AS cls) c
LEFT JOIN users u ON u.id = l.user_id
"""

REQUEST_AUTHORIZATION_SQL = f"SELECT seq, route_class, outcome FROM ({_SQL_AUTH})"


def request_authorization_report(request_log: DataFrame, users: DataFrame) -> DataFrame:
    return request_authorization(request_log, users).select("seq", "route_class", "outcome")


def access_denials_by_caller(request_log: DataFrame, users: DataFrame) -> DataFrame:
    """Per caller and UTC day with a refusal: requests, and refusals by kind."""
    auth = request_authorization(request_log, users)
    out = auth.groupBy("user_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("outcome") == "unauthenticated").alias("unauthenticated"),
        F.count_if(F.col("outcome") == "forbidden").alias("forbidden"))
    return out.where((F.col("unauthenticated") + F.col("forbidden")) > 0)


ACCESS_DENIALS_BY_CALLER_SQL = f"""
SELECT user_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n,
  count(*) FILTER (WHERE outcome = 'unauthenticated') AS unauthenticated,
  count(*) FILTER (WHERE outcome = 'forbidden') AS forbidden
FROM ({_SQL_AUTH}) GROUP BY ALL
HAVING count(*) FILTER (WHERE outcome <> 'ok') > 0
"""


def caller_lookup(request_log: DataFrame, users: DataFrame) -> DataFrame:
    """Every caller id seen in the log, resolved to its stored account (phone null as '')."""
    ids = request_log.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    acc = users.select(F.col("id").alias("user_id"), "email", "full_name", "phone", "role",
                       "is_blocked", F.lit(True).alias("found"))
    j = ids.join(acc, "user_id", "left")
    found = F.coalesce("found", F.lit(False))
    return j.select("user_id", found.alias("found"), "email", "full_name",
                    F.when(found, F.coalesce("phone", F.lit(""))).alias("phone"), "role",
                    "is_blocked")


CALLER_LOOKUP_SQL = """
SELECT l.user_id, u.id IS NOT NULL AS found, u.email, u.full_name,
  CASE WHEN u.id IS NOT NULL THEN coalesce(u.phone, '') END AS phone, u.role, u.is_blocked
FROM (SELECT DISTINCT user_id FROM request_log WHERE user_id IS NOT NULL) l
LEFT JOIN users u ON u.id = l.user_id
"""

PAYMENT_READ = r"\A/api/payments/[^/]+\z"


def payment_visibility(request_log: DataFrame, users: DataFrame, payments: DataFrame) -> DataFrame:
    """For each logged single-payment read: ok, invalid_id, not_found or forbidden.

    A CLIENT sees only payments it sent or received; staff see all.
    """
    reads = request_log.where((F.col("method") == "GET") & F.col("path").rlike(PAYMENT_READ))
    seg = F.substring(F.col("path"), len("/api/payments/") + 1, 1 << 30)
    parsed = F.when(seg.rlike(r"\A[+-]?[0-9]+\z"), seg.try_cast("bigint"))
    reads = reads.select("seq", "user_id", parsed.alias("payment_id"))
    pay = payments.select(F.col("id").alias("pid"), F.col("sender_id").alias("p_sender"),
                          F.col("recipient_id").alias("p_recipient"))
    j = (reads.join(_callers(users), F.col("user_id") == F.col("caller_id"), "left")
         .join(pay, F.col("payment_id") == F.col("pid"), "left"))
    is_party = (F.col("user_id") == F.col("p_sender")) | (F.col("user_id") == F.col("p_recipient"))
    outcome = (F.when(F.col("caller_id").isNull(), F.lit("unauthenticated"))
               .when(F.col("payment_id").isNull() | (F.col("payment_id") <= 0), F.lit("invalid_id"))
               .when(F.col("pid").isNull(), F.lit("not_found"))
               .when((F.col("caller_role") == "CLIENT") & ~F.coalesce(is_party, F.lit(False)), F.lit("forbidden"))
               .otherwise(F.lit("ok")))
    ok = outcome == "ok"
    return j.select("seq", "user_id", "payment_id", outcome.alias("outcome"),
                    F.when(ok, F.col("p_sender")).alias("sender_id"),
                    F.when(ok, F.col("p_recipient")).alias("recipient_id"))


PAYMENT_VISIBILITY_SQL = r"""
WITH r AS (
  SELECT seq, user_id, substr(path, 15) AS seg FROM request_log
  WHERE method = 'GET' AND regexp_full_match(path, '/api/payments/[^/]+')),
p AS (SELECT seq, user_id, CASE WHEN regexp_full_match(seg, '[+-]?[0-9]+') THEN TRY_CAST(seg AS BIGINT) END AS payment_id FROM r),
j AS (
  SELECT p.*, u.id AS caller, u.role, q.id AS pid, q.sender_id AS s, q.recipient_id AS rc,
    CASE WHEN u.id IS NULL THEN 'unauthenticated'
      WHEN p.payment_id IS NULL OR p.payment_id <= 0 THEN 'invalid_id'
      WHEN q.id IS NULL THEN 'not_found'
      WHEN u.role = 'CLIENT' AND NOT coalesce(p.user_id = q.sender_id OR p.user_id = q.recipient_id, FALSE) THEN 'forbidden'
      ELSE 'ok' END AS outcome
  FROM p LEFT JOIN users u ON u.id = p.user_id LEFT JOIN payments q ON q.id = p.payment_id)
SELECT seq, user_id, payment_id, outcome, CASE WHEN outcome = 'ok' THEN s END AS sender_id,
  CASE WHEN outcome = 'ok' THEN rc END AS recipient_id
FROM j
"""
