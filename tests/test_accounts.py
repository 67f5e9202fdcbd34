import pytest

from ledgerloom.functions.ranking import rank_rows, running_sums
from ledgerloom.operators import accounts
from ledgerloom.plans import jobs

from .compare import assert_same
from .conftest import odd_dir, sf_dir

CASES = [
    (jobs.account_statements, accounts.ACCOUNT_STATEMENTS_SQL),
    (jobs.duplicate_accounts, accounts.DUPLICATE_ACCOUNTS_SQL),
    (jobs.transfer_rings, accounts.TRANSFER_RINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf", "odd"])
def test_matches_sql(spark, job, sql, where):
    base = sf_dir() if where == "sf" else odd_dir()
    assert_same(job(spark, base), sql, base)


def test_running_sums_cross_chunks(spark):
    rows = rank_rows(spark.range(100).selectExpr("id % 3 AS k", "id AS v"), ["v"], ["k"], "n")
    got = running_sums(rows, ["k"], "n", "v", "total", chunk=7).collect()
    assert len(got) == 100
    assert all(r.total == sum(range(r.k, r.v + 1, 3)) for r in got)


def test_accounts_linked_through_others(spark):
    # Contact details made up for the test.
    users = spark.createDataFrame([
        (5, "Ann@x.org ", None), (3, " ann@X.org", "+7 (912) 345-67-89"), (9, "b@x.org", "79123456789"),
        (1, "c@x.org", "89123456789"), (2, "", "123"), (4, " ", "12 3")], "id long, email string, phone string")
    got = {tuple(r) for r in accounts.duplicate_accounts(users).collect()}
    assert got == {(5, 3, 3), (3, 3, 3), (9, 3, 3)}
    chain = spark.range(40).selectExpr("id", "concat('m', id div 2) AS email",
                                       "concat('555000', 1000 + (id + 1) div 2) AS phone")
    assert {tuple(r)[1:] for r in accounts.duplicate_accounts(chain).collect()} == {(0, 40)}


def test_rings_in_time_order_within_days(spark):
    day = 86_400
    rows = [(1, 1, 2, 0), (2, 2, 3, 0), (3, 3, 1, 30 * day), (4, 3, 1, 30 * day + 1), (5, 1, 2, 30 * day), (6, 4, 4, 0)]
    payments = spark.createDataFrame(rows, "id long, sender_id long, recipient_id long, s long").selectExpr(
        "*", "timestamp_seconds(s) AS created_at", "id AS amount_cents")
    got = {tuple(r) for r in accounts.transfer_rings(payments).collect()}
    assert got == {(1, 2, 3, 1, 2, 3, 6), (2, 3, 5, 2, 3, 1, 10)}
    assert accounts.transfer_rings(payments, days=0).count() == 0
