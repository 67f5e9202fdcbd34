"""Intake: judging raw sign-up and payment requests in arrival order.

The API judges requests one at a time.  Here a whole batch is judged at
once.  Payment admission checks every request against the stored accounts
as they are (balances never move), so it is a pair of joins.  Registration
has two sequential effects -- an accepted request claims its email, and the
first accepted ADMIN closes public ADMIN sign-up -- which are restated as
per-email minima and a few one-row aggregates, so the batch gives the same
outcomes as the one-by-one walk.  New ids continue the stored maximum in
arrival order, via the range-partitioned ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lineage import materialize
from ..functions.ranking import rank_rows
from ..sources.decode import MAX_BODY_BYTES, decode_payment_body, decode_signup_body
from .vocabulary import (CREATE_PAYMENT, DEFAULT_DAILY_LIMIT_CENTS, DEFAULT_MONTHLY_LIMIT_CENTS,
                         MAX_EMAIL_CHARS, MAX_NAME_CHARS, MAX_PAYMENT_TYPE_CHARS, MAX_PHONE_CHARS,
                         PAYMENT_ENTITY)

# Roles each sign-up channel may create.
PUBLIC_ROLES = ("CLIENT", "ADMIN")
ADMIN_CHANNEL_ROLES = ("CLIENT", "BANKER", "ADMIN")
DEFAULT_PAYMENT_TYPE = "SINGLE"


def decode_signups(signup_requests: DataFrame) -> DataFrame:
    """Sign-up rows with decoded fields; ``malformed`` rows have null fields."""
    d = signup_requests.select("*", decode_signup_body(F.col("body"), MAX_BODY_BYTES).alias("d"))
    return d.select("seq", "ts", "channel", "caller_id", "body", (~F.col("d.ok")).alias("malformed"),
                    "d.email", "d.password", "d.full_name", "d.phone", "d.role", "d.balance")


def signup_request_decode(signup_requests: DataFrame) -> DataFrame:
    d = decode_signups(signup_requests)
    return d.select("seq", "channel", "malformed", "email",
                    F.when(~F.col("malformed"), F.col("password") != "").alias("has_password"),
                    "full_name", "phone", "role", "balance")


def decode_payment_requests(payment_requests: DataFrame) -> DataFrame:
    d = payment_requests.select("*", decode_payment_body(F.col("body"), MAX_BODY_BYTES).alias("d"))
    return d.select("seq", "ts", "caller_id", "body", (~F.col("d.ok")).alias("malformed"),
                    "d.recipient_id", "d.amount", "d.description", "d.payment_type")


def payment_request_decode(payment_requests: DataFrame) -> DataFrame:
    return decode_payment_requests(payment_requests).select(
        "seq", "caller_id", "malformed", "recipient_id", "amount", "description", "payment_type")


def _one_row(df: DataFrame) -> DataFrame:
    """A one-row aggregate, broadcast to every row it is joined to."""
    return F.broadcast(df)


def judge_signups(signup_requests: DataFrame, users: DataFrame,
                  prior_accepted: DataFrame | None = None) -> DataFrame:
    """Outcome of every sign-up request, with the decoded fields and new user ids.

    ``prior_accepted`` (columns ``user_id, email, role``) holds accounts
    accepted by earlier runs over earlier requests; they count as stored.
    """
    d = decode_signups(signup_requests)
    d = d.withColumn("role", F.when(F.col("role") == "", F.lit("CLIENT")).otherwise(F.col("role")))
    stored = users.select("id", "email", "role")
    if prior_accepted is not None:
        stored = stored.unionByName(prior_accepted.select(F.col("user_id").alias("id"), "email", "role"))
    admins = users.where(F.col("role") == "ADMIN").select(F.col("id").alias("admin_id")).distinct()
    emails = stored.where(F.col("email").isNotNull()).select(F.col("email").alias("stored_email")).distinct()
    scalars = stored.agg(
        F.max("id").alias("base_id"),
        F.coalesce(F.max(F.col("role") == "ADMIN"), F.lit(False)).alias("admin_stored"))

    is_admin_channel = F.col("channel") == "admin"
    d = (d.join(admins, F.col("caller_id") == F.col("admin_id"), "left")
         .join(emails, F.col("email") == F.col("stored_email"), "left"))
    pre = (F.when(is_admin_channel & F.col("admin_id").isNull(), F.lit("forbidden"))
           .when(F.col("malformed"), F.lit("invalid_json"))
           .when((F.col("email") == "") | (F.col("password") == "") | (F.col("full_name") == ""),
                 F.lit("missing_field"))
           .when(is_admin_channel & ~F.col("role").isin(*ADMIN_CHANNEL_ROLES), F.lit("invalid_role"))
           .when(~is_admin_channel & ~F.col("role").isin(*PUBLIC_ROLES), F.lit("invalid_role")))
    too_long = ((F.char_length("email") > MAX_EMAIL_CHARS) | (F.char_length("full_name") > MAX_NAME_CHARS)
                | (F.char_length("phone") > MAX_PHONE_CHARS))
    d = d.select("*", pre.alias("pre"), too_long.alias("too_long"),
                 (~is_admin_channel & (F.col("role") == "ADMIN")).alias("public_admin"),
                 F.col("stored_email").isNotNull().alias("email_stored"))
    # The password itself is never written; the request's number salts its hash, so reruns agree.
    salted = F.concat(F.lit("ledgerloom:"), F.col("seq").cast("string"), F.lit(":"), F.col("password"))
    d = d.withColumn("password_hash", F.sha2(salted, 256))
    # Decoded once; the branches below (per-email minima, admin scalars, ids) reuse it.
    d = materialize(d.drop("body", "password"))
    valid = F.col("pre").isNull()
    candidate = valid & ~F.col("too_long") & ~F.col("email_stored")
    # First valid, storable request per email among everything but public ADMIN requests.
    first_regular = d.where(candidate & ~F.col("public_admin")).groupBy(
        F.col("email").alias("fr_email")).agg(F.min("seq").alias("first_regular_seq"))
    d = d.join(first_regular, F.col("email") == F.col("fr_email"), "left")
    regular_wins = candidate & ~F.col("public_admin") & (F.col("seq") == F.col("first_regular_seq"))
    first_channel_admin = d.where(regular_wins & (F.col("role") == "ADMIN")).agg(
        F.min("seq").alias("channel_admin_seq"))
    d = d.crossJoin(_one_row(scalars)).crossJoin(_one_row(first_channel_admin))
    public_admin_wins = (candidate & F.col("public_admin") & ~F.col("admin_stored")
                         & (F.col("first_regular_seq").isNull() | (F.col("first_regular_seq") > F.col("seq")))
                         & (F.col("channel_admin_seq").isNull() | (F.col("seq") < F.col("channel_admin_seq"))))
    first_public_admin = d.where(public_admin_wins).agg(
        F.min(F.struct("seq", "email")).alias("pa"))
    d = d.crossJoin(_one_row(first_public_admin))
    pa_seq, pa_email = F.col("pa.seq"), F.col("pa.email")
    first_admin = F.coalesce(pa_seq, F.col("channel_admin_seq"))
    admin_outcome = (F.when(F.col("admin_stored"), F.lit("admin_exists"))
                     .when(first_admin.isNotNull() & (F.col("seq") > first_admin), F.lit("admin_exists"))
                     .when(F.col("seq") == pa_seq, F.lit("accepted"))
                     .when(F.col("too_long"), F.lit("too_long"))
                     .otherwise(F.lit("duplicate_email")))
    claimed_by_admin = pa_seq.isNotNull() & (F.col("email") == pa_email) & (pa_seq < F.col("seq"))
    regular_outcome = (F.when(F.col("too_long"), F.lit("too_long"))
                       .when(F.col("email_stored") | ~F.coalesce(F.col("seq") == F.col("first_regular_seq"), F.lit(False))
                             | F.coalesce(claimed_by_admin, F.lit(False)), F.lit("duplicate_email"))
                       .otherwise(F.lit("accepted")))
    outcome = (F.when(~valid, F.col("pre"))
               .when(F.col("public_admin"), admin_outcome)
               .otherwise(regular_outcome))
    d = d.withColumn("outcome", outcome)
    accepted = rank_rows(d.where(F.col("outcome") == "accepted").select("seq", "base_id"),
                         [F.asc("seq")], rank_col="n_new")
    accepted = accepted.select(F.col("seq").alias("a_seq"),
                               (F.coalesce(F.col("base_id"), F.lit(0)) + F.col("n_new")).alias("user_id"))
    out = d.join(accepted, F.col("seq") == F.col("a_seq"), "left")
    return out.select("seq", "ts", "channel", "outcome", "user_id", "email", "role", "full_name",
                      "phone", "password_hash", "balance", "malformed")


def registration_intake(signup_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Outcome and new user id of every sign-up request, judged in arrival order."""
    return judge_signups(signup_requests, users).select("seq", "outcome", "user_id", "email", "role")


def accepted_users(judged: DataFrame) -> DataFrame:
    """New account rows for accepted sign-ups (password hash is opaque, never the password)."""
    acc = judged.where(F.col("outcome") == "accepted")
    return acc.select(
        F.col("user_id").alias("id"), "email",
        "password_hash",
        "full_name", F.nullif(F.col("phone"), F.lit("")).alias("phone"), "role",
        F.col("balance").alias("balance_cents"),
        F.lit(DEFAULT_DAILY_LIMIT_CENTS).cast("long").alias("daily_limit_cents"),
        F.lit(DEFAULT_MONTHLY_LIMIT_CENTS).cast("long").alias("monthly_limit_cents"),
        F.lit(False).alias("is_blocked"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))


def judge_payments(payment_requests: DataFrame, users: DataFrame, payments: DataFrame,
                   prior_max_id: DataFrame | None = None) -> DataFrame:
    """Outcome of every payment request against the stored accounts, with new payment ids.

    ``prior_max_id`` (one row, column ``max_id``) raises the id base when
    earlier runs already appended payments.
    """
    d = decode_payment_requests(payment_requests)
    ptype = F.when(F.col("payment_type") == "", F.lit(DEFAULT_PAYMENT_TYPE)).otherwise(F.col("payment_type"))
    d = d.withColumn("payment_type", ptype)
    senders = users.select(F.col("id").alias("s_id"), F.col("balance_cents").alias("s_balance"),
                           F.col("is_blocked").alias("s_blocked")).dropDuplicates(["s_id"])
    recipients = users.select(F.col("id").alias("r_id")).distinct()
    d = (d.join(senders, F.col("caller_id") == F.col("s_id"), "left")
         .join(recipients, F.col("recipient_id") == F.col("r_id"), "left"))
    outcome = (F.when(F.col("s_id").isNull(), F.lit("unknown_sender"))
               .when(F.col("malformed"), F.lit("invalid_json"))
               .when((F.col("recipient_id") == 0) | (F.col("amount") <= 0), F.lit("invalid_request"))
               .when(F.coalesce(F.col("s_blocked"), F.lit(False)), F.lit("sender_blocked"))
               .when(F.coalesce(F.col("s_balance") < F.col("amount"), F.lit(False)), F.lit("insufficient_balance"))
               .when(F.char_length("payment_type") > MAX_PAYMENT_TYPE_CHARS, F.lit("too_long"))
               .when(F.col("r_id").isNull(), F.lit("unknown_recipient"))
               .otherwise(F.lit("accepted")))
    # Decoded and judged once; the id ranking and the final join reuse it.
    d = materialize(d.withColumn("outcome", outcome).drop("body"))
    base = payments.agg(F.max("id").alias("base_id"))
    if prior_max_id is not None:
        base = base.crossJoin(prior_max_id).select(F.greatest("base_id", "max_id").alias("base_id"))
    accepted = rank_rows(d.where(F.col("outcome") == "accepted").select("seq"), [F.asc("seq")],
                         rank_col="n_new").crossJoin(F.broadcast(base))
    accepted = accepted.select(F.col("seq").alias("a_seq"),
                               (F.coalesce("base_id", F.lit(0)) + F.col("n_new")).alias("payment_id"))
    out = d.join(accepted, F.col("seq") == F.col("a_seq"), "left")
    return out.select("seq", "ts", "outcome", "payment_id", F.col("caller_id").alias("sender_id"),
                      "recipient_id", F.col("amount").alias("amount_cents"), "payment_type", "description",
                      "malformed")


def payment_intake(payment_requests: DataFrame, users: DataFrame, payments: DataFrame) -> DataFrame:
    """Outcome and new payment id of every payment request."""
    return judge_payments(payment_requests, users, payments).select(
        "seq", "outcome", "payment_id", "sender_id", "recipient_id", "amount_cents", "payment_type")


def new_payments(judged: DataFrame) -> DataFrame:
    """PENDING payment rows for accepted requests, in the payments schema."""
    acc = judged.where(F.col("outcome") == "accepted")
    return acc.select(
        F.col("payment_id").alias("id"), "sender_id", "recipient_id", "amount_cents",
        F.lit(0).cast("long").alias("commission_cents"), F.lit("PENDING").alias("status"), "payment_type",
        F.nullif(F.col("description"), F.lit("")).alias("description"),
        F.lit(None).cast("long").alias("template_id"), F.lit(0).alias("fraud_score"),
        F.lit(None).cast("long").alias("approved_by"), F.lit(None).cast("string").alias("rejection_reason"),
        F.col("ts").alias("created_at"), F.lit(None).cast("timestamp").alias("processed_at"))


def creation_audit_rows(judged: DataFrame) -> DataFrame:
    """One CREATE_PAYMENT audit row per accepted payment, by its sender."""
    acc = judged.where(F.col("outcome") == "accepted")
    return acc.select(
        F.col("sender_id").alias("user_id"), F.lit(CREATE_PAYMENT).alias("action"),
        F.lit(PAYMENT_ENTITY).alias("entity_type"), F.col("payment_id").alias("entity_id"),
        F.concat(F.lit("amount="), F.col("amount_cents").cast("string")).alias("details"),
        F.lit(None).cast("string").alias("ip_address"), F.col("ts").alias("created_at"), "seq")
