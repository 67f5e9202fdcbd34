"""The back office's writing jobs: snapshot refreshes, exports, scoring and the full refresh.

``back_office_refresh`` runs, over one set of input tables: registration
intake, payment intake, settlement of processor replies and staff
decisions, the next ``users``, ``payments`` and ``audit_log`` snapshots,
the new processing jobs, and the public JSON exports.  Each output is
published as a new complete version, so a rerun over the same inputs
produces the same tables and a stop at any point leaves no half-written
version visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lineage import materialize
from ..functions.ranking import rank_rows
from ..operators import documents, intake, lifecycle, processor, queue, replay, reports
from ..session import run_folder
from ..sources.tables import SCHEMAS, Tables
from .publish import publish_and_read, publish_json_lines, publish_parquet, publish_together, read_together

PAYMENT_COLUMNS = [c.split()[0] for c in SCHEMAS["payments"].split(", ")]
USER_COLUMNS = [c.split()[0] for c in SCHEMAS["users"].split(", ")]
AUDIT_COLUMNS = [c.split()[0] for c in SCHEMAS["audit_log"].split(", ")]


def users_snapshot(users: DataFrame, signup_requests: DataFrame) -> DataFrame:
    """Stored accounts plus the accounts accepted by registration intake."""
    judged = intake.judge_signups(signup_requests, users)
    return users.select(*USER_COLUMNS).unionByName(intake.accepted_users(judged).select(*USER_COLUMNS))


def payments_snapshot(payments: DataFrame, payment_requests: DataFrame, users: DataFrame,
                      processor_responses: DataFrame, staff_decisions: DataFrame) -> DataFrame:
    """Stored payments with settled changes, plus the newly admitted payments."""
    settled = lifecycle.settled_payments(payments, processor_responses, staff_decisions, users)
    judged = intake.judge_payments(payment_requests, users, payments)
    return settled.select(*PAYMENT_COLUMNS).unionByName(intake.new_payments(judged).select(*PAYMENT_COLUMNS))


def users_snapshot_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the next ``users`` table and return it."""
    t = Tables(spark, base_dir)
    out = out_dir or run_folder(spark, "snapshots")
    return publish_and_read(users_snapshot(t.users, t.signup_requests), f"{out}/users")


def payments_snapshot_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the next ``payments`` table and return it."""
    t = Tables(spark, base_dir)
    out = out_dir or run_folder(spark, "snapshots")
    return publish_and_read(payments_snapshot(
        t.payments, t.payment_requests, t.users, t.processor_responses, t.staff_decisions), f"{out}/payments")


def _exported(docs: DataFrame, out_dir: str | None) -> DataFrame:
    """Write documents once, as rows and as JSON lines (``<out_dir>/documents``), and return the rows."""
    out = out_dir or run_folder(docs.sparkSession, "exports")
    rows = publish_and_read(docs, f"{out}/rows")
    publish_json_lines(rows, f"{out}/documents")
    return rows


def user_documents_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return _exported(documents.user_documents(Tables(spark, base_dir).users), out_dir)


def payment_documents_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return _exported(documents.payment_documents(Tables(spark, base_dir).payments), out_dir)


def audit_documents_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return _exported(documents.audit_documents(Tables(spark, base_dir).audit_log), out_dir)


def client_history_export(spark: SparkSession, base_dir: str, limit=None, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return _exported(documents.client_history_documents(t.users, t.payments, t.audit_log, limit), out_dir)


def admin_overview_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the admin statistics as one JSON document and return them as a row."""
    t = Tables(spark, base_dir)
    out = out_dir or run_folder(spark, "exports")
    overview = publish_and_read(reports.admin_overview(t.users, t.payments), f"{out}/rows")
    publish_json_lines(documents.overview_document(overview), f"{out}/documents")
    return overview


def _set_aside(requests: DataFrame, decoded: DataFrame, key: str, out_dir: str | None) -> DataFrame:
    """Publish decoded rows and, under ``quarantine``, the raw rows that cannot be decoded."""
    out = out_dir or run_folder(requests.sparkSession, "decoded")
    rows = publish_and_read(decoded, f"{out}/decoded")
    publish_parquet(requests.join(rows.where("malformed").select(key), key, "left_semi"), f"{out}/quarantine")
    return rows


def signup_request_decode(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    requests = Tables(spark, base_dir).signup_requests
    return _set_aside(requests, intake.signup_request_decode(requests), "seq", out_dir)


def payment_request_decode(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    requests = Tables(spark, base_dir).payment_requests
    return _set_aside(requests, intake.payment_request_decode(requests), "seq", out_dir)


def job_decode(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    messages = Tables(spark, base_dir).job_messages
    return _set_aside(messages, queue.job_decode(messages), "delivery_id", out_dir)


def payment_scoring(spark: SparkSession, base_dir: str, scorer_factory=None,
                    requests_dir: str | None = None) -> DataFrame:
    """Score every payment's outbound request with a caller-supplied scorer.

    The requests are written once before any scoring, so a retried task
    or a replayed run sends exactly the same requests.
    """
    requests = processor.processor_requests(Tables(spark, base_dir).payments)
    target = requests_dir or run_folder(spark, "scoring_requests")
    path = publish_parquet(requests, target)
    written = spark.read.parquet(path)
    return processor.score_payments(written, scorer_factory or processor.threshold_scorer())


def new_audit_rows(audit_log: DataFrame, rows: DataFrame) -> DataFrame:
    """Give new audit rows ids after the stored maximum, in (created_at, seq) order."""
    base = audit_log.agg(F.coalesce(F.max("id"), F.lit(0)).alias("base_id"))
    ranked = rank_rows(rows, [F.asc("created_at"), F.asc("seq"), F.asc("action")], rank_col="n_new")
    ranked = ranked.crossJoin(F.broadcast(base))
    return ranked.select((F.col("base_id") + F.col("n_new")).alias("id"),
                         *[c for c in AUDIT_COLUMNS if c != "id"])


def service_replay(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the journal rows that no earlier run into ``out_dir`` has replayed; their outcomes.

    Outcomes, accounts and payments are published together.  The next run
    starts from them, so its rows see earlier accounts and ids go on.
    """
    out = out_dir or run_folder(spark, "service")
    before = read_together(spark, out, {"accounts": replay.ACCOUNTS, "payments": replay.PAYMENTS,
                                        "progress": "last_seq bigint"})
    journal = Tables(spark, base_dir).service_journal
    last = before["progress"].first()
    if last and last["last_seq"] is not None:
        journal = journal.where(F.col("seq") > last["last_seq"])
    done = replay.replay(journal, before["accounts"], before["payments"])
    reached = journal.agg(F.greatest(F.max("seq"), F.lit(last and last["last_seq"]).cast("long")).alias("last_seq"))
    path = publish_together({"outcomes": done.outcomes, "accounts": done.accounts, "payments": done.payments,
                             "progress": reached}, out)
    return spark.read.schema(done.outcomes.schema).parquet(f"{path}/outcomes")


def back_office_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run intake, settlement, snapshot refresh and exports over one set of inputs.

    Steps run in order: registration intake, then payment intake against
    the refreshed accounts (so a payment may name an account registered in
    the same run), settlement of the stored payments, the next snapshots,
    new jobs (admitted payments and pending payments no delivery names),
    dead letters (undecodable deliveries, payments out of scoring
    attempts), retries as due deliveries, and the JSON exports of the new
    snapshots.  Returns one row per published output with its path and row
    count.
    """
    t = Tables(spark, base_dir)
    out = (out_dir or run_folder(spark, "back_office")).rstrip("/")
    published = []

    def put(name, df, kind="parquet"):
        path = publish_parquet(df, f"{out}/{name}") if kind == "parquet" else \
            publish_json_lines(df, f"{out}/{name}")
        published.append((name, path))
        return path

    signup_path = put("registration_outcomes", intake.judge_signups(t.signup_requests, t.users))
    signups = spark.read.parquet(signup_path)
    users_path = put("users", t.users.select(*USER_COLUMNS).unionByName(
        intake.accepted_users(signups).select(*USER_COLUMNS)))
    users_next = spark.read.parquet(users_path)
    put("signup_quarantine", intake.decode_signups(t.signup_requests).where("malformed").select(
        "seq", "ts", "channel", "caller_id", "body"))

    judged = intake.judge_payments(t.payment_requests, users_next, t.payments)
    pay_path = put("payment_outcomes", judged)
    judged = spark.read.parquet(pay_path)
    put("payment_quarantine", intake.decode_payment_requests(t.payment_requests).where("malformed").select(
        "seq", "ts", "caller_id", "body"))

    # Replies are classified, decisions and deliveries decoded, and settlement folded once;
    # every output below reads these.
    classified = materialize(processor.classify_responses(t.processor_responses))
    decisions = materialize(lifecycle.decoded_decisions(t.staff_decisions, users_next))
    jobs_decoded = materialize(queue.decode_jobs(t.job_messages))
    events = lifecycle.result_events_from(classified).unionByName(lifecycle.decision_events(decisions))
    changes = materialize(lifecycle.fold_changes(events, t.payments))
    settled = lifecycle.apply_changes(t.payments, changes)
    payments_next = settled.select(*PAYMENT_COLUMNS).unionByName(intake.new_payments(judged).select(*PAYMENT_COLUMNS))
    payments_path = put("payments", payments_next)
    outcomes_path = put("decision_outcomes", lifecycle.outcomes_from(decisions, changes))
    outcomes = spark.read.parquet(outcomes_path)

    audit_new = intake.creation_audit_rows(judged).unionByName(lifecycle.decision_audit_rows(outcomes))
    audit_next = t.audit_log.select(*AUDIT_COLUMNS).unionByName(new_audit_rows(t.audit_log, audit_new))
    audit_path = put("audit_log", audit_next)

    # New jobs: every admitted payment, plus stored PENDING payments no delivery names yet.
    jobs_new = judged.where(F.col("outcome") == "accepted").select(
        "payment_id", queue.job_body("payment_id").alias("body")).unionByName(
        queue.job_enqueue(t.payments, t.job_messages, jobs_decoded))
    put("job_messages_new", jobs_new)
    put("job_dead_letter", jobs_decoded.where("malformed").select("delivery_id", "ts", "body"))
    # Retries go back to the job source as deliveries due at their retry time.
    retry = queue.job_retry_split(t.job_messages, t.payments, jobs_decoded.drop("body")).where(
        F.col("outcome") == "retry")
    put("job_retry", retry.select("delivery_id", F.col("not_before").alias("ts"),
                                  queue.job_body("payment_id").alias("body"),
                                  F.lit(True).alias("redelivered"), "attempt"))
    rounds = queue.settlement_rounds(t.job_messages, t.payments, t.processor_responses,
                                     decoded=jobs_decoded, classified=classified)
    put("scoring_dead_letter", rounds.where(F.col("final") == "dead"))

    users_df = spark.read.parquet(users_path)
    payments_df = spark.read.parquet(payments_path)
    audit_df = spark.read.parquet(audit_path)
    put("user_documents", documents.user_documents(users_df), "json")
    put("payment_documents", documents.payment_documents(payments_df), "json")
    put("audit_documents", documents.audit_documents(audit_df), "json")
    put("client_history_documents", documents.client_history_documents(users_df, payments_df, audit_df), "json")
    put("admin_overview_document", documents.admin_overview_document(users_df, payments_df), "json")

    counts = None
    for name, path in published:
        reader = spark.read.text(path) if name.endswith("documents") or name.endswith("document") \
            else spark.read.parquet(path)
        c = reader.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), F.lit(path).alias("path"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
