"""The scoring worker against a plain walk over due attempts.  All rows are made up for the test."""

import json
import random
from datetime import datetime, timedelta
from ledgerloom.plans.publish import read_latest
from ledgerloom.sources.tables import SCHEMAS
from ledgerloom.streaming.worker import scoring_worker_stream

T0 = datetime(2025, 10, 1)
REPLIES = [(200, '{"status":"COMPLETED","fraudScore":7}'), (200, '{"status":"pending"}'), (429, " slow down "),
           (500, "<html>"), (None, None), (200, "{}"), (200, '{"status":"FAILED","message":"no"}')]


def payment(i, status):
    return (i, 1, 2, 100 * i, 0, status, "SINGLE", None, None, 0, None, None, T0, None)


def write(spark, base, name, rows, files=1):
    for k in range(files):
        spark.createDataFrame(rows[k::files], SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")


def found(attempts):
    return {(r[0], r[1]): tuple(r[2:]) for r in attempts.collect()}


def failing_scorer():
    """Fails the first time it is asked in a process, then approves."""
    asked = []

    def score(request):
        asked.append(request["idempotency_key"])
        if len(asked) < 2:
            raise ConnectionError("made up")
        return 200, '{"status":"APPROVED","fraudScore":1}'

    return score


def test_a_failed_call_waits_for_its_time(spark, tmp_path):
    base = str(tmp_path)
    write(spark, base, "payments", [payment(5, "PENDING")])
    write(spark, base, "processor_responses", [(1, T0, 9, None, None, None)])
    write(spark, base, "job_messages", [(1, T0, '{"payment_id":5}', False)])
    run = f"{base}/run"
    first = scoring_worker_stream(spark, base, run, scorer_factory=failing_scorer)
    assert [(r["attempt"], r["outcome"]) for r in first.collect()] == [(1, "retry")]
    # The waiting attempt is kept in the checkpoint; a worker that listens wakes it after the next delivery.
    write(spark, base, "job_messages", [(2, T0 + timedelta(seconds=9), '{"payment_id":5}', False)])
    later = scoring_worker_stream(spark, base, run, scorer_factory=lambda: lambda r: (200, '{"status":"APPROVED"}'),
                                  listen_s=20)
    got = found(later)
    assert {k: v[2:4] for k, v in got.items()} == {
        (1, 1): ("retry", None), (1, 2): ("result", "APPROVED"), (2, 1): ("result", "APPROVED")}
    # The earlier attempt settles the payment, although it ran later.
    assert (got[1, 2][1], got[1, 2][-1], got[2, 1][-1]) == (T0 + timedelta(seconds=2), True, False)
