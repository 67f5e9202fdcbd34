"""The continuous jobs: each reads its inputs as file streams and runs to completion.

Every job takes ``(spark, base_dir, run_dir=None, max_files_per_trigger=None)``.
``run_dir`` holds the checkpoint and the written micro-batches; rerunning
with the same ``run_dir`` resumes from the checkpoint without losing or
repeating a batch.  Without one, a fresh folder under the session's
checkpoint root is used.  Each job returns its final result, read back
from what the stream wrote.

Decisions and settlement race processor replies in ``(ts, seq)`` order
across batches; they keep each payment's events in Spark's state store
(``streaming.settlement``), so a batch only touches the payments it
names.  The error-rate stream keeps per-series state bounded by event time
(``streaming.rates``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import counted_request, effective_status, sanitize_path
from ..operators import intake, lifecycle, queue, timeseries
from ..session import run_folder
from ..sources.tables import load_table
from . import rates, settlement
from .io import (batch_written, latest_batch, read_batch, read_batches, run_available, stream_table,
                 write_batch_once)


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the newest micro-batch."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    g = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
    return g.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


# request_metrics_stream -------------------------------------------------------

COUNTS_SCHEMA = "method string, path string, status int, n bigint"


def request_metrics_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running request counters per method, sanitised path and status.

    A stateful streaming count in update mode; every batch writes the
    counters it changed, and the final counters are the newest values.
    """
    run = run_dir or run_folder(spark, "request_metrics_stream")
    src = stream_table(spark, base_dir, "request_log", max_files_per_trigger)
    counts = src.where(counted_request("method", "path")).groupBy(
        "method", sanitize_path("path").alias("path"), effective_status("status").alias("status")).agg(
        F.count(F.lit(1)).alias("n"))
    sink = f"{run}/counters"
    run_available(counts, lambda df, bid: write_batch_once(df, sink, bid), f"{run}/checkpoint", "update")
    return _latest(read_batches(spark, sink, COUNTS_SCHEMA), ["method", "path", "status"])


# error_rate_stream -------------------------------------------------------------

RATE_ROWS = rates.RATE_OUTPUT
# How long after newer samples a sample may still arrive.
SAMPLE_LATENESS_S = 600


def error_rate_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                      max_files_per_trigger: int | None = None,
                      step_s: int = timeseries.DEFAULT_STEP_S,
                      lateness_s: int = SAMPLE_LATENESS_S) -> DataFrame:
    """The five-minute HTTP error rate, kept current as samples arrive in any order.

    Rates are taken per series in keyed state (``streaming.rates``); a late
    sample within ``lateness_s`` re-emits the steps it falls in, and a
    repeated sample counts once.  The summed rate per step is taken over
    the newest emission of every (series, step).
    """
    run = run_dir or run_folder(spark, "error_rate_stream")
    sink = f"{run}/series_rates"
    src = stream_table(spark, base_dir, "metric_samples", max_files_per_trigger)
    per_series = rates.stream_counter_rates(src, timeseries.HTTP_REQUESTS, timeseries.ERROR_STATUS, step_s,
                                            timeseries.ERROR_RANGE_S, lateness_s)
    run_available(per_series, lambda df, bid: write_batch_once(df, sink, bid), f"{run}/checkpoint", "update")
    latest = _latest(read_batches(spark, sink, RATE_ROWS), ["metric", "series", "t_us"])
    return latest.groupBy(F.timestamp_micros("t_us").alias("t")).agg(F.sum("rate").alias("value"))


# registration_stream and payment_intake_stream -----------------------------------

SIGNUP_OUT = ("seq bigint, ts timestamp, channel string, outcome string, user_id bigint, email string, "
              "role string, full_name string, phone string, password_hash string, balance bigint, "
              "malformed boolean, quarantined_body string")


def registration_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Registration intake over sign-up requests arriving in seq order.

    Each batch is judged against the stored accounts plus every account
    accepted by earlier batches, so emails, the first admin and new ids
    carry across batch boundaries.  The batch's judged rows are one write,
    so accepted accounts (derived from them) are appended exactly once.
    """
    run = run_dir or run_folder(spark, "registration_stream")
    sink = f"{run}/judged"
    users = load_table(spark, base_dir, "users")
    src = stream_table(spark, base_dir, "signup_requests", max_files_per_trigger)

    def process(df: DataFrame, batch_id: int) -> None:
        if batch_written(spark, sink, batch_id):
            return
        prior = read_batches(spark, sink, SIGNUP_OUT).where(F.col("outcome") == "accepted").select(
            "user_id", "email", "role")
        judged = intake.judge_signups(df, users, prior).join(
            df.select(F.col("seq").alias("b_seq"), "body"), F.col("seq") == F.col("b_seq"))
        write_batch_once(judged.select(
            *[c.split()[0] for c in SIGNUP_OUT.split(", ") if c.split()[0] != "quarantined_body"],
            F.when(F.col("malformed"), F.col("body")).alias("quarantined_body")), sink, batch_id)

    run_available(src, process, f"{run}/checkpoint")
    return read_batches(spark, sink, SIGNUP_OUT).select("seq", "outcome", "user_id", "email", "role")


def registration_stream_users(spark: SparkSession, run_dir: str) -> DataFrame:
    """Accounts appended by a registration stream run."""
    judged = read_batches(spark, f"{run_dir}/judged", SIGNUP_OUT)
    return intake.accepted_users(judged)


PAYMENT_OUT = ("seq bigint, ts timestamp, outcome string, payment_id bigint, sender_id bigint, "
               "recipient_id bigint, amount_cents bigint, payment_type string, description string, "
               "malformed boolean, quarantined_body string")


MARK_SCHEMA = "max_id bigint"


def payment_intake_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Payment intake over submissions arriving in seq order.

    Balances never move, so batches only share the payment id sequence:
    each batch continues from the high-water mark the previous batch left
    (one row per batch, so no batch rereads earlier output).  Payments,
    their CREATE_PAYMENT audit rows and job messages are derived from the
    single write of the batch's judged rows.
    """
    run = run_dir or run_folder(spark, "payment_intake_stream")
    sink, marks = f"{run}/judged", f"{run}/id_marks"
    users = load_table(spark, base_dir, "users")
    payments = load_table(spark, base_dir, "payments")
    src = stream_table(spark, base_dir, "payment_requests", max_files_per_trigger)

    def process(df: DataFrame, batch_id: int) -> None:
        if batch_written(spark, marks, batch_id):
            return
        prior = latest_batch(spark, marks, MARK_SCHEMA, before=batch_id)
        prior = None if prior is None else prior.select("max_id")
        if not batch_written(spark, sink, batch_id):
            judged = intake.judge_payments(df, users, payments, prior).join(
                df.select(F.col("seq").alias("b_seq"), "body"), F.col("seq") == F.col("b_seq"))
            write_batch_once(judged.select(
                *[c.split()[0] for c in PAYMENT_OUT.split(", ") if c.split()[0] != "quarantined_body"],
                F.when(F.col("malformed"), F.col("body")).alias("quarantined_body")), sink, batch_id)
        written = read_batch(spark, sink, batch_id, PAYMENT_OUT).agg(F.max("payment_id").alias("batch_max"))
        if prior is not None:
            written = written.crossJoin(prior)
            mark = F.greatest("batch_max", "max_id")
        else:
            mark = F.col("batch_max")
        write_batch_once(written.select(mark.alias("max_id")), marks, batch_id)

    run_available(src, process, f"{run}/checkpoint")
    return read_batches(spark, sink, PAYMENT_OUT).select(
        "seq", "outcome", "payment_id", "sender_id", "recipient_id", "amount_cents", "payment_type")


def payment_intake_stream_outputs(spark: SparkSession, run_dir: str) -> dict[str, DataFrame]:
    """New payments, their audit rows and job messages from a payment intake stream run."""
    judged = read_batches(spark, f"{run_dir}/judged", PAYMENT_OUT)
    acc = judged.where(F.col("outcome") == "accepted")
    return {"payments": intake.new_payments(judged),
            "audit": intake.creation_audit_rows(judged),
            "jobs": acc.select("payment_id", queue.job_body("payment_id").alias("body"))}


# decision_stream and settlement_stream ------------------------------------------


def _fold_run(spark: SparkSession, base_dir: str, run: str, max_files_per_trigger) -> tuple[str, str]:
    """Run the keyed settlement fold over both event streams; returns its two sink folders."""
    users = load_table(spark, base_dir, "users")
    payments = load_table(spark, base_dir, "payments")
    decisions = stream_table(spark, base_dir, "staff_decisions", max_files_per_trigger)
    replies = stream_table(spark, base_dir, "processor_responses", max_files_per_trigger)
    collected = settlement.collect_events(settlement.stream_events(decisions, replies, users, payments))
    states_sink, decisions_sink = f"{run}/states", f"{run}/decisions"

    def process(df: DataFrame, batch_id: int) -> None:
        states, outcomes = settlement.fold_collected(df)
        write_batch_once(states, states_sink, batch_id)
        write_batch_once(outcomes, decisions_sink, batch_id)

    run_available(collected, process, f"{run}/checkpoint", "update")
    return states_sink, decisions_sink


OUTCOME_COLUMNS = ("seq", "payment_id", "banker_id", "decision", "outcome", "reason")


def _final_outcomes(spark: SparkSession, decisions_sink: str) -> DataFrame:
    return _latest(read_batches(spark, decisions_sink, settlement.DECISION_ROWS), ["seq"])


def decision_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Staff decisions judged as they arrive, racing processor replies in (ts, seq) order."""
    run = run_dir or run_folder(spark, "decision_stream")
    _, decisions_sink = _fold_run(spark, base_dir, run, max_files_per_trigger)
    return _final_outcomes(spark, decisions_sink).select(*OUTCOME_COLUMNS)


def decision_stream_audit(spark: SparkSession, run_dir: str) -> DataFrame:
    """Audit rows of the decisions a stream run applied, one per decision."""
    return lifecycle.decision_audit_rows(_final_outcomes(spark, f"{run_dir}/decisions"))


STATE_COLUMNS = ("status", "fraud_score", "approved_by", "rejection_reason", "processed_at", "changed")
JOB_OUT = "delivery_id bigint, ts timestamp, payment_id bigint, outcome string, body string"


def settlement_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Settlement over processor replies, staff decisions and job deliveries as streams.

    Replies and decisions are folded per payment from keyed state, so a late
    event takes its (ts, seq) place and an event after a terminal one never
    applies.  Job deliveries run as a second stream: undecodable ones go to
    the dead-letter output, jobs naming no payment to the retry output.
    """
    run = run_dir or run_folder(spark, "settlement_stream")
    payments = load_table(spark, base_dir, "payments")
    states_sink, _ = _fold_run(spark, base_dir, run, max_files_per_trigger)
    jobs = queue.decode_jobs(stream_table(spark, base_dir, "job_messages", max_files_per_trigger))
    known = payments.select(F.col("id").alias("known_id")).distinct()
    routed = jobs.join(known, F.col("payment_id") == F.col("known_id"), "left").select(
        "delivery_id", "ts", "payment_id",
        F.when(F.col("malformed"), F.lit("dead")).when(F.col("known_id").isNull(), F.lit("retry"))
         .otherwise(F.lit("done")).alias("outcome"),
        F.when(F.col("malformed"), F.col("body")).alias("body"))
    job_sink = f"{run}/jobs"
    run_available(routed, lambda df, bid: write_batch_once(df, job_sink, bid), f"{run}/jobs_checkpoint")
    latest = _latest(read_batches(spark, states_sink, settlement.STATE_ROWS), ["payment_id"])
    latest = latest.select(F.col("payment_id").alias("s_id"), *[F.col(c).alias(f"s_{c}") for c in STATE_COLUMNS])
    j = payments.join(latest, F.col("id") == F.col("s_id"), "left")
    has = F.col("s_id").isNotNull()
    return j.select("id", *[F.when(has, F.col(f"s_{c}")).otherwise(
        F.col(c) if c != "changed" else F.lit(False)).alias(c) for c in STATE_COLUMNS])


def settlement_stream_side_outputs(spark: SparkSession, run_dir: str) -> dict[str, DataFrame]:
    """Dead-lettered and retryable deliveries, and the audit rows of applied decisions."""
    jobs = read_batches(spark, f"{run_dir}/jobs", JOB_OUT)
    return {"dead_letter": jobs.where(F.col("outcome") == "dead").select("delivery_id", "ts", "body"),
            "retry": jobs.where(F.col("outcome") == "retry").select("delivery_id", "ts", "payment_id"),
            "audit": decision_stream_audit(spark, run_dir)}
