"""Public JSON documents of accounts, payments, audit entries and reports.

The public shape drops the ``_cents`` suffix, never shows password hashes,
update times or template ids, and leaves out null fields and empty
optional strings.  Times are RFC 3339 in UTC.  Documents are built with
``to_json`` on the JVM side, one per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import empty_as_null, rfc3339
from .listings import client_histories
from .reports import admin_overview


def user_fields(prefix: str = "") -> list[Column]:
    c = lambda n: F.col(prefix + n)
    return [c("id").alias("id"), c("email").alias("email"), c("full_name").alias("full_name"),
            empty_as_null(c("phone")).alias("phone"), c("role").alias("role"),
            c("balance_cents").alias("balance"), c("daily_limit_cents").alias("daily_limit"),
            c("monthly_limit_cents").alias("monthly_limit"), c("is_blocked").alias("is_blocked"),
            rfc3339(c("created_at")).alias("created_at")]


def user_documents(users: DataFrame) -> DataFrame:
    """``user_id, doc``: the public document of every account."""
    return users.select(F.col("id").alias("user_id"), F.to_json(F.struct(*user_fields())).alias("doc"))


def payment_fields() -> list[Column]:
    return [F.col("id"), F.col("sender_id"), F.col("recipient_id"), F.col("amount_cents").alias("amount"),
            F.col("commission_cents").alias("commission"), F.col("status"), F.col("payment_type"),
            empty_as_null("description").alias("description"), F.col("fraud_score"), F.col("approved_by"),
            empty_as_null("rejection_reason").alias("rejection_reason"),
            rfc3339("created_at").alias("created_at"), rfc3339("processed_at").alias("processed_at")]


def payment_documents(payments: DataFrame) -> DataFrame:
    """``payment_id, doc``: the public document of every payment."""
    return payments.select(F.col("id").alias("payment_id"), F.to_json(F.struct(*payment_fields())).alias("doc"))


def audit_documents(audit_log: DataFrame) -> DataFrame:
    """``audit_id, doc``: the public document of every audit entry."""
    doc = F.struct(F.col("id"), F.col("user_id"), F.col("action"), F.col("entity_type"), F.col("entity_id"),
                   empty_as_null("details").alias("details"), empty_as_null("ip_address").alias("ip_address"),
                   rfc3339("created_at").alias("created_at"))
    return audit_log.select(F.col("id").alias("audit_id"), F.to_json(doc).alias("doc"))


def client_history_documents(users: DataFrame, payments: DataFrame, audit_log: DataFrame,
                             limit=None) -> DataFrame:
    """``user_id, doc``: profile, statistics, newest 100 payments and newest audit entries."""
    j = client_histories(users, payments, audit_log, limit, carry=[F.struct(*user_fields()).alias("user")])
    pays = F.transform("payments", lambda p: F.struct(
        p["id"].alias("id"), p["amount_cents"].alias("amount"), p["status"].alias("status"),
        rfc3339(p["created_at"]).alias("created_at")))
    audit = F.transform("audit", lambda a: F.struct(
        a["id"].alias("id"), a["action"].alias("action"), a["entity_id"].alias("entity_id"),
        F.nullif(a["details"], F.lit("")).alias("details"), rfc3339(a["created_at"]).alias("created_at")))
    doc = F.struct(F.col("user"), F.col("stats"), pays.alias("payments"), audit.alias("audit"))
    return j.select("user_id", F.to_json(doc).alias("doc"))


def admin_overview_document(users: DataFrame, payments: DataFrame) -> DataFrame:
    """``doc``: the admin statistics document as one JSON object."""
    return overview_document(admin_overview(users, payments))


def overview_document(o: DataFrame) -> DataFrame:
    bankers = F.transform("bankers", lambda b: b.withField("last_decision", rfc3339(b["last_decision"])))
    doc = F.struct(F.struct(*[F.col(c) for c in ("payments_total", "pending", "approved", "rejected",
                                                   "completed", "cancelled")]).alias("payments"),
                   bankers.alias("bankers"))
    return o.select(F.to_json(doc).alias("doc"))
