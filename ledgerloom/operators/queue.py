"""The processing queue: decoding deliveries, retry bookkeeping and enqueueing.

Delivery is at least once, so the same payment id arrives many times and
the ``{}`` body (payment id 0) can be very frequent; attempt numbers are
therefore computed with the range-partitioned ranking rather than a
per-id window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lineage import materialize
from ..functions.ranking import rank_rows
from ..sources.decode import decode_job_body
from .processor import classify_responses
from .vocabulary import PENDING

# Seconds a failed job waits before it is delivered again.
RETRY_DELAY_S = 2
# Scoring attempts a payment gets before it is dead-lettered.
DEFAULT_MAX_ATTEMPTS = 5


def decode_jobs(job_messages: DataFrame) -> DataFrame:
    """Every delivery with its payment id, or ``malformed`` (never retried)."""
    d = job_messages.select("delivery_id", "ts", "body", "redelivered",
                            decode_job_body(F.col("body")).alias("d"))
    return d.select("delivery_id", "ts", "body", "redelivered",
                    F.col("d.payment_id").alias("payment_id"), (~F.col("d.ok")).alias("malformed"))


def job_decode(job_messages: DataFrame) -> DataFrame:
    return decode_jobs(job_messages).select("delivery_id", "payment_id", "malformed")


def _known_ids(payments: DataFrame) -> DataFrame:
    return payments.select(F.col("id").alias("known_id")).distinct()


def job_retry_split(job_messages: DataFrame, payments: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """Split deliveries into done, retry and dead, with attempt numbers and retry times.

    ``decoded`` may pass deliveries already decoded (and materialized) by the caller.
    """
    jobs = decoded if decoded is not None else materialize(decode_jobs(job_messages).drop("body"))
    good = jobs.where(~F.col("malformed"))
    ranked = rank_rows(good.select("delivery_id", "ts", "payment_id"),
                       [F.asc("ts"), F.asc("delivery_id")], keys=["payment_id"],
                       rank_col="attempt", rank_type="int")
    ranked = ranked.join(_known_ids(payments), F.col("payment_id") == F.col("known_id"), "left")
    alive = ranked.select(
        "delivery_id", "payment_id",
        F.when(F.col("known_id").isNull(), F.lit("retry")).otherwise(F.lit("done")).alias("outcome"),
        "attempt",
        F.when(F.col("known_id").isNull(),
               F.col("ts") + F.expr(f"INTERVAL {RETRY_DELAY_S} SECONDS")).alias("not_before"))
    dead = jobs.where(F.col("malformed")).select(
        "delivery_id", F.lit(None).cast("bigint").alias("payment_id"), F.lit("dead").alias("outcome"),
        F.lit(None).cast("int").alias("attempt"), F.lit(None).cast("timestamp").alias("not_before"))
    return alive.unionByName(dead)


def job_body(payment_id) -> F.Column:
    return F.concat(F.lit('{"payment_id":'), F.col(payment_id).cast("string"), F.lit("}"))


def job_enqueue(payments: DataFrame, job_messages: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """One job for every PENDING payment that no decodable delivery names yet."""
    named = (decoded if decoded is not None else decode_jobs(job_messages)).where(~F.col("malformed")).select(
        F.col("payment_id").alias("named_id")).distinct()  # one id can hold most deliveries
    pending = payments.where(F.col("status") == PENDING).select(F.col("id").alias("payment_id"))
    todo = pending.join(named, F.col("payment_id") == F.col("named_id"), "left_anti")
    return todo.select("payment_id", job_body("payment_id").alias("body"))


def first_answers(replies: DataFrame) -> DataFrame:
    """Per payment, its first result reply ``fr`` and how many replies came before it (``n`` in all)."""
    first = replies.where(F.col("kind") == "result").groupBy("payment_id").agg(
        F.min(F.struct("ts", "seq", "status", "fraud_score", "reason")).alias("fr"))
    return replies.join(first, "payment_id", "left").groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("fr").isNull()
                   | (F.struct("ts", "seq") < F.struct(F.col("fr.ts"), F.col("fr.seq")))).alias("before"),
        F.first("fr", ignorenulls=True).alias("fr"))


def settlement_rounds(job_messages: DataFrame, payments: DataFrame, processor_responses: DataFrame,
                      max_attempts: int = DEFAULT_MAX_ATTEMPTS, decoded: DataFrame | None = None,
                      classified: DataFrame | None = None) -> DataFrame:
    """Scoring attempts in rounds per queued payment until a result or the attempt cap.

    Round k consumes each unfinished payment's k-th reply (by ts, seq).  The
    outcome only depends on the position of the first result reply and on
    the number of replies, so it is computed with two aggregations instead
    of iterating rounds.
    """
    queued = (decoded if decoded is not None else decode_jobs(job_messages)).where(~F.col("malformed")).select(
        F.col("payment_id").alias("pid")).distinct()
    part = queued.join(_known_ids(payments), F.col("pid") == F.col("known_id"), "left_semi")
    replies = (classified if classified is not None else classify_responses(processor_responses)).join(
        part, F.col("payment_id") == F.col("pid"), "left_semi")
    counted = first_answers(replies)
    j = part.join(counted, F.col("pid") == F.col("payment_id"), "left")
    n = F.coalesce("n", F.lit(0))
    before = F.coalesce("before", F.lit(0))
    has_result = F.col("fr").isNotNull() & (before + 1 <= max_attempts)
    final = (F.when(has_result, F.lit("result"))
             .when(before >= max_attempts, F.lit("dead"))
             .otherwise(F.lit("waiting")))
    attempts = (F.when(has_result, before + 1)
                .when(before >= max_attempts, F.lit(max_attempts))
                .otherwise(n))
    return j.select(
        F.col("pid").alias("payment_id"), attempts.cast("int").alias("attempts"), final.alias("final"),
        F.when(has_result, F.col("fr.status")).alias("status"),
        F.when(has_result, F.col("fr.fraud_score")).alias("fraud_score"),
        F.when(has_result, F.col("fr.reason")).alias("reason"))
