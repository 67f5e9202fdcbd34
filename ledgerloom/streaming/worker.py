"""The queue worker as a stream: load each queued payment, have it scored, retry, settle.

Every delivery is attempted when it is due.  A failed attempt is due again two
seconds later; until then it waits in Spark's state store, keyed by payment,
with a timer that wakes it.  Every attempt is written once.  Which result
settled a payment follows from the attempts' own times, not from the batch they
ran in, so late deliveries and restarts change nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ..operators.processor import Scorer, classify_reply, classify_responses, processor_requests
from ..operators.queue import RETRY_DELAY_S, decode_jobs, first_answers
from ..operators.vocabulary import PENDING
from ..plans.publish import publish_and_read, publish_parquet, read_latest
from ..session import run_folder
from ..sources.tables import load_table
from .io import read_batches, run_available, stream_table, write_batch_once

ATTEMPTS = ("delivery_id bigint, attempt int, payment_id bigint, due_at timestamp, outcome string, status string, "
            "fraud_score int, reason string, pending boolean")
ATTEMPT_COLUMNS = [c.split()[0] for c in ATTEMPTS.split(", ")]
# What the worker knows of a payment: its request, whether it is pending, and the replies on record.
JOB = ("request string, pending boolean, failures bigint, answered boolean, status string, fraud_score int, "
       "reason string")
JOB_COLUMNS = [c.split()[0] for c in JOB.split(", ")]
Attempt = Row(*ATTEMPT_COLUMNS)
Job = Row(*JOB_COLUMNS)
ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def recorded_reply(job: Row, attempt: int) -> tuple | None:
    """The payment's reply number ``attempt``, as (kind, status, fraud_score, reason); None if there is none yet."""
    if attempt <= job.failures:
        return "retry", None, None, None
    return ("result", job.status, job.fraud_score, job.reason) if job.answered else None


def asked_reply(scorer: Scorer, job: Row) -> tuple:
    """What the outside processor answers to the payment's request now."""
    try:
        return classify_reply(*scorer(json.loads(job.request)))
    except Exception:  # any failed call is tried again
        return "retry", None, None, None


class ScoringWorker(StatefulProcessor):
    """Runs the due attempts of one payment's deliveries and keeps the others until their time.

    Recorded replies are replayed at once up to the present.  With a scorer of
    the caller, an attempt never runs sooner than the delay after a failed one.
    """

    def __init__(self, scorer_factory: Callable[[], Scorer] | None):
        self.scorer_factory, self.scorer = scorer_factory, None

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.job = handle.getValueState("job", JOB)
        self.waiting = handle.getMapState("waiting", "delivery_id bigint", "attempt int, due_us bigint, wake_ms bigint")
        self.scorer = self.scorer_factory and self.scorer_factory()

    def attempts(self, job: Row, payment_id: int, delivery_id: int, attempt: int, due_us: int,
                 now_ms: int) -> Iterator[Row]:
        wake_ms = due_us // 1000
        while wake_ms <= now_ms:
            reply = asked_reply(self.scorer, job) if self.scorer else recorded_reply(job, attempt)
            due_at = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=due_us)
            kind, *result = reply or ("waiting", None, None, None)
            yield Attempt(delivery_id, attempt, payment_id, due_at, kind, *result, job.pending)
            if kind != "retry":
                return
            attempt, due_us = attempt + 1, due_us + RETRY_DELAY_S * 1_000_000
            wake_ms = max(due_us // 1000, now_ms + RETRY_DELAY_S * 1000 if self.scorer else 0)
        self.job.update(tuple(job))
        self.waiting.updateValue((delivery_id,), (attempt, due_us, wake_ms))
        self.handle.registerTimer(wake_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        for row in rows:
            job = Job(*[row[c] for c in JOB_COLUMNS])
            yield from self.attempts(job, key[0], row.delivery_id, 1, row.due_us,
                                     timerValues.getCurrentProcessingTimeInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now_ms = timerValues.getCurrentProcessingTimeInMs()
        due = [(k[0], v) for k, v in self.waiting.iterator() if v[2] <= now_ms]
        job = Job(*self.job.get()) if due else None
        for delivery_id, (attempt, due_us, _) in due:
            self.waiting.removeKey((delivery_id,))
            yield from self.attempts(job, key[0], delivery_id, attempt, due_us, now_ms)


def scoring_jobs(payments: DataFrame, processor_responses: DataFrame) -> DataFrame:
    """Every payment's outbound request, whether it is still pending, and the replies on record."""
    requests = processor_requests(payments)
    requests = requests.select("payment_id", F.to_json(F.struct(*requests.columns)).alias("request"))
    answers = first_answers(classify_responses(processor_responses)).select(
        F.col("payment_id").alias("a_id"), "before", F.col("fr").isNotNull().alias("answered"),
        "fr.status", "fr.fraud_score", "fr.reason")
    pending = payments.select(F.col("id").alias("p_id"), (F.col("status") == PENDING).alias("pending"))
    return (requests.join(pending, F.col("payment_id") == F.col("p_id"))
            .join(answers, F.col("payment_id") == F.col("a_id"), "left")
            .withColumns({"pending": F.coalesce("pending", F.lit(False)), "answered": F.coalesce("answered", F.lit(False)),
                          "failures": F.coalesce("before", F.lit(0)).cast("long")})
            .select("payment_id", *JOB_COLUMNS))


def judged_attempts(attempts: DataFrame) -> DataFrame:
    """Attempts with ``applied``: whether a result reached its payment while that was still pending."""
    order = F.struct("due_at", "delivery_id", "attempt")
    counts = F.col("pending") & (F.col("outcome") == "result")
    settled = attempts.where(counts & (F.col("status") != PENDING)).groupBy(F.col("payment_id").alias("s_id")).agg(
        F.min(order).alias("settled"))
    judged = attempts.join(settled, F.col("payment_id") == F.col("s_id"), "left")
    applied = counts & (F.col("settled").isNull() | (order <= F.col("settled")))
    return judged.select(*[c for c in ATTEMPT_COLUMNS if c != "pending"],
                         F.coalesce(applied, F.lit(False)).alias("applied"))


def scoring_worker_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                          max_files_per_trigger: int | None = None,
                          scorer_factory: Callable[[], Scorer] | None = None, listen_s: float = 0) -> DataFrame:
    """Every scoring attempt of every queue delivery, with its outcome.

    Without ``scorer_factory`` a delivery's n-th attempt gets the payment's n-th
    recorded reply.  ``run_dir`` holds the requests, written before any is
    scored, the checkpoint and the attempts; a run with the same folder goes on
    where the last one stopped, and wakes waiting retries after the next delivery.
    It ends with the input, or listens for ``listen_s`` seconds, in which retries
    come due.  Afterwards
    ``dead_letter`` holds undecodable deliveries, ``queued`` those whose payment
    or reply is missing, and ``payment_results`` what was applied.
    """
    run = run_dir or run_folder(spark, "scoring_worker_stream")
    streams = spark.newSession()  # the state store is this stream's own choice
    streams.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKS)
    for setting in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        streams.conf.set(setting, spark.conf.get(setting))
    jobs = read_latest(streams, f"{run}/requests")
    if jobs is None:
        jobs = publish_and_read(scoring_jobs(load_table(streams, base_dir, "payments"),
                                             load_table(streams, base_dir, "processor_responses")), f"{run}/requests")
    messages = stream_table(streams, base_dir, "job_messages", max_files_per_trigger)
    loaded = decode_jobs(messages).select("delivery_id", "payment_id", "malformed", "ts").join(
        jobs.withColumnRenamed("payment_id", "j_id"), F.col("payment_id") == F.col("j_id"), "left")

    # One payment id ({} gives 0) can stand in a large share of deliveries; those without a payment need no state.
    known = loaded.where("j_id is not null").select(
        "payment_id", "delivery_id", F.unix_micros("ts").alias("due_us"), *JOB_COLUMNS)
    scored = known.groupBy("payment_id").transformWithState(
        ScoringWorker(scorer_factory), outputStructType=ATTEMPTS, outputMode="Append", timeMode="ProcessingTime")
    rest = loaded.where("j_id is null").select(  # nothing to score
        "delivery_id", F.lit(1).alias("attempt"), "payment_id", F.col("ts").alias("due_at"),
        F.when(F.col("malformed"), "dead").otherwise("missing").alias("outcome"),
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("int").alias("fraud_score"),
        F.lit(None).cast("string").alias("reason"), F.lit(False).alias("pending"))
    sink = f"{run}/attempts"
    # Timers alone call for batches without end, so only a worker that listens runs these.
    streams.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", str(listen_s > 0).lower())
    run_available(scored.unionByName(rest), lambda df, bid: write_batch_once(df, sink, bid), f"{run}/checkpoint",
                  listen_s=listen_s)

    attempts = publish_and_read(judged_attempts(read_batches(spark, sink, ATTEMPTS)), f"{run}/judged")
    stored = load_table(spark, base_dir, "job_messages")
    for name, outcomes in (("dead_letter", ["dead"]), ("queued", ["missing", "waiting"])):
        publish_parquet(stored.join(attempts.where(F.col("outcome").isin(outcomes)).select("delivery_id"),
                                    "delivery_id", "left_semi"), f"{run}/{name}")
    last = F.max_by(F.struct("status", "fraud_score", "reason", "due_at"), F.struct("due_at", "delivery_id", "attempt"))
    publish_parquet(attempts.where("applied").groupBy("payment_id").agg(last.alias("r")).select(
        "payment_id", "r.status", "r.fraud_score", "r.reason", F.col("r.due_at").alias("processed_at")),
        f"{run}/payment_results")
    return attempts
