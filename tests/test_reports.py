import pytest

from ledgerloom.operators import reports
from ledgerloom.plans import jobs

from .compare import assert_same
from .conftest import odd_dir, sf_dir

CASES = [
    (jobs.users_by_role, reports.USERS_BY_ROLE_SQL),
    (jobs.payment_status_totals, reports.PAYMENT_STATUS_TOTALS_SQL),
    (jobs.client_stats, reports.CLIENT_STATS_SQL),
    (jobs.decision_stats, reports.DECISION_STATS_SQL),
    (jobs.banker_leaderboard, reports.BANKER_LEADERBOARD_SQL),
    (jobs.stale_pending_payments, reports.STALE_PENDING_PAYMENTS_SQL),
    (jobs.payment_type_mix, reports.PAYMENT_TYPE_MIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf", "odd"])
def test_report_matches_sql(spark, job, sql, where):
    base = sf_dir() if where == "sf" else odd_dir()
    assert_same(job(spark, base), sql, base)


def test_self_payment_counts_once(spark):
    users = spark.createDataFrame([(1,), (2,)], "id bigint")
    payments = spark.createDataFrame(
        [(10, 1, 1, 500, "REJECTED"), (11, 1, 2, 7, "PENDING")],
        "id bigint, sender_id bigint, recipient_id bigint, amount_cents bigint, status string")
    got = {r.user_id: r for r in reports.client_stats(users, payments).collect()}
    assert (got[1].sent_count, got[1].received_count, got[1].sent_amount,
            got[1].received_amount, got[1].rejected, got[1].pending) == (2, 1, 507, 500, 1, 1)
    assert (got[2].received_count, got[2].pending, got[2].sent_count) == (1, 1, 0)


def test_idle_banker_and_deciding_admin(spark):
    # Accounts and payments made up for the test.
    users = spark.createDataFrame(
        [(1, "BANKER", "b@x", "B"), (2, "ADMIN", "a@x", "A")],
        "id bigint, role string, email string, full_name string") \
        .selectExpr("*", "timestamp'2025-01-01 00:00:00' AS created_at")
    payments = spark.createDataFrame(
        [(5, 2, "APPROVED")], "id bigint, approved_by bigint, status string") \
        .selectExpr("*", "timestamp'2025-02-01 00:00:00' AS processed_at")
    board = reports.banker_leaderboard(users, payments).collect()
    assert [(r.banker_id, r.total, r.last_decision) for r in board] == [(1, 0, None)]
    stats = {r.banker_id: r.total for r in reports.decision_stats(users, payments).collect()}
    assert stats == {1: 0, 2: 1}
    overview = reports.admin_overview(users, payments).collect()[0]
    assert overview.payments_total == 1 and overview.approved == 1
    assert [b.banker_id for b in overview.bankers] == [1]
