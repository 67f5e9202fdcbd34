import pytest
from .conftest import odd_dir, sf_dir


def rows(spark, base, name):
    return [r.asDict() for r in spark.read.parquet(f"{base}/{name}.parquet").collect()]


BASES = [("sf", lambda: sf_dir()), ("odd", odd_dir)]


def _state(r):
    return (r.status, r.fraud_score, r.approved_by, r.rejection_reason, r.processed_at, r.changed)


def test_lifecycle_edge_cases(spark):
    from ledgerloom.operators import lifecycle
    # Payments, processor replies and staff decisions made up for the test.
    payments = spark.createDataFrame(
        [(1, "PENDING", 0, None, None), (2, "PENDING", 0, None, None), (3, "APPROVED", 5, 9, None)],
        "id bigint, status string, fraud_score int, approved_by bigint, rejection_reason string") \
        .selectExpr("*", "CAST(NULL AS timestamp) AS processed_at")
    users = spark.createDataFrame([(9, "BANKER"), (8, "CLIENT")], "id bigint, role string")
    # Payment 1: pending result (score 40), approval, completed result: approved, score 40.
    # Payment 2: completed result with message ok, then a rejection: completed, reason ok.
    responses = spark.createDataFrame(
        [(1, "2025-10-01 00:00:01", 1, 200, '{"status":"pending","fraudScore":40}', None),
         (3, "2025-10-01 00:00:03", 1, 200, '{"status":"COMPLETED","fraudScore":7}', None),
         (4, "2025-10-01 00:00:01", 2, 200, '{"status":"completed","message":"ok"}', None),
         (6, "2025-10-01 00:00:01", 3, 200, '{"status":"COMPLETED"}', None)],
        "seq bigint, ts string, payment_id bigint, http_status int, body string, error string") \
        .selectExpr("seq", "CAST(ts AS timestamp) AS ts", "payment_id", "http_status", "body", "error")
    decisions = spark.createDataFrame(
        [(2, "2025-10-01 00:00:02", 1, 9, "APPROVED", None),
         (5, "2025-10-01 00:00:02", 2, 9, "REJECTED", '{"Reason":"late"}'),
         (7, "2025-10-01 00:00:02", 1, 8, "REJECTED", "")],
        "seq bigint, ts string, payment_id bigint, banker_id bigint, decision string, body string") \
        .selectExpr("seq", "CAST(ts AS timestamp) AS ts", "payment_id", "banker_id", "decision", "body")
    state = {r.id: r for r in lifecycle.settlement_batch(payments, responses, decisions, users).collect()}
    assert (state[1].status, state[1].fraud_score, state[1].approved_by) == ("APPROVED", 40, 9)
    assert (state[2].status, state[2].rejection_reason) == ("COMPLETED", "ok")
    assert (state[3].status, state[3].changed) == ("APPROVED", False)
    out = {r.seq: (r.outcome, r.reason) for r in
           lifecycle.decision_outcomes(decisions, payments, responses, users).collect()}
    assert out == {2: ("applied", None), 5: ("not_pending", "late"), 7: ("forbidden", None)}
