import pytest

from ledgerloom.functions.columns import request_limit
from ledgerloom.operators import listings
from ledgerloom.plans import jobs

from .compare import assert_same
from .conftest import odd_dir, sf_dir

CASES = [
    (jobs.user_recent_payments, listings.USER_RECENT_PAYMENTS_SQL),
    (jobs.payment_listings, listings.PAYMENT_LISTINGS_SQL),
    (jobs.review_queue, listings.REVIEW_QUEUE_SQL),
    (jobs.large_payment_review, listings.LARGE_PAYMENT_REVIEW_SQL),
    (jobs.decision_history, listings.DECISION_HISTORY_SQL),
    (jobs.user_audit, listings.USER_AUDIT_SQL),
    (jobs.recent_audit, listings.RECENT_AUDIT_SQL),
    (jobs.user_search, listings.USER_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf", "odd"])
def test_listing_matches_sql(spark, job, sql, where):
    base = sf_dir() if where == "sf" else odd_dir()
    assert_same(job(spark, base), sql, base)


def test_request_limits():
    assert [request_limit(x) for x in (None, "x", 0, 200, 201, 999)] == [100, 100, 100, 200, 100, 100]
    assert [request_limit(x, default=200, reset_above=None) for x in (0, 200, 201, 999)] == [200, 200, 201, 500]


def test_search_patterns(spark):
    # Accounts, names and phones made up for the test.
    users = spark.createDataFrame(
        [(7, "abc@x", "Иван", None, "CLIENT"), (8, "zz@x", "Petr", "+7 900", "CLIENT"),
         (9, "a%b@x", "Anna", "", "BANKER")],
        "id bigint, email string, full_name string, phone string, role string") \
        .selectExpr("*", "false AS is_blocked", "timestamp'2025-01-01 00:00:00' + make_interval(0,0,0,0,0,0,id) AS created_at")
    ids = lambda **kw: [r.id for r in listings.user_search(users, **kw).collect()]
    assert ids(q="a_c") == [7]
    assert ids(q="иВАН") == [7]
    assert ids(q="007") == []
    assert ids(q="%7%") == [8, 7]
    assert ids(q="a\\%b") == [9]
    assert ids(role="BANKER") == [9]
    assert ids() == [9, 8, 7]


def test_client_histories_shape(spark):
    base = sf_dir("sf0.001")
    out = jobs.client_histories(spark, base)
    rows = out.collect()
    users = spark.read.parquet(f"{base}/users.parquet").count()
    assert len(rows) == users
    for r in rows[:50]:
        assert r.payments is not None and r.audit is not None
        assert len(r.payments) <= 100
        times = [p.created_at for p in r.payments]
        assert times == sorted(times, reverse=True)
