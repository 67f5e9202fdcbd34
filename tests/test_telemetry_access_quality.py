import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.columns import sanitize_path
from ledgerloom.operators import access, quality, telemetry
from ledgerloom.plans import jobs

from .compare import assert_same
from .conftest import odd_dir, sf_dir

CASES = [
    (jobs.request_counts, telemetry.REQUEST_COUNTS_SQL),
    (jobs.request_rates_by_route, telemetry.REQUEST_RATES_BY_ROUTE_SQL),
    (jobs.load_test_report, telemetry.LOAD_TEST_REPORT_SQL),
    (jobs.processing_wait, telemetry.PROCESSING_WAIT_SQL),
    (jobs.request_authorization, access.REQUEST_AUTHORIZATION_SQL),
    (jobs.access_denials_by_caller, access.ACCESS_DENIALS_BY_CALLER_SQL),
    (jobs.caller_lookup, access.CALLER_LOOKUP_SQL),
    (jobs.payment_visibility, access.PAYMENT_VISIBILITY_SQL),
    (jobs.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL),
    (jobs.audit_reconciliation, quality.AUDIT_RECONCILIATION_SQL),
    (jobs.limit_breaches, quality.LIMIT_BREACHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf", "odd"])
def test_job_matches_sql(spark, job, sql, where):
    base = sf_dir() if where == "sf" else odd_dir()
    assert_same(job(spark, base), sql, base)


def test_path_sanitising(spark):
    paths = ["/a/1/2/", "/v1/12x", "/a/-1", "", "/api/payments/42", "//7//"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [r[0] for r in df.select(sanitize_path("path")).collect()]
    assert got == ["/a/{id}/{id}/", "/v1/12x", "/a/-1", "", "/api/payments/{id}", "//{id}//"]


def test_nearest_rank_twenty_values(spark):
    rows = spark.createDataFrame([(i, 0, "p", 200, i * 1_000_000, None) for i in range(1, 21)],
                                 "result_id bigint, run_id bigint, phase string, status_code int, "
                                 "duration_ns bigint, error string")
    r = telemetry.load_test_report(rows).collect()[0]
    assert (r.min_ms, r.p50_ms, r.p95_ms, r.max_ms, r.failed, r.run_passed) == (1, 10, 19, 20, 0, True)


def _exact_rank_ok(values, got, p):
    values = sorted(values)
    n = len(values)
    want = max(1, min(n, (n * p + 99) // 100))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - want) <= 0.01 * n for r in ranks)


def test_approx_latency_within_rank_bound(spark):
    base = sf_dir()
    got = jobs.approx_latency_percentiles(spark, base).collect()
    raw = spark.read.parquet(f"{base}/load_results.parquet").collect()
    for g in got:
        vals = [r.duration_ns / 1e6 for r in raw if r.run_id == g.run_id and r.phase == g.phase]
        assert len(vals) == g.total
        for p, v in ((50, g.p50_ms), (95, g.p95_ms), (99, g.p99_ms)):
            assert _exact_rank_ok(vals, v, p), (g.run_id, g.phase, p)


def test_approx_wait_within_rank_bound(spark):
    base = sf_dir()
    got = {r.day: r for r in jobs.approx_processing_wait(spark, base).collect()}
    pay = spark.read.parquet(f"{base}/payments.parquet").select(
        telemetry.utc_day("created_at").alias("day"),
        ((F.unix_micros("processed_at") - F.unix_micros("created_at")) / 1e6).alias("w")).collect()
    by_day = {}
    for r in pay:
        by_day.setdefault(r.day, []).append(r.w)
    assert set(by_day) == set(got)
    for day, ws in by_day.items():
        waits = [w for w in ws if w is not None]
        assert got[day].n == len(ws)
        if not waits:
            assert got[day].p50_s is None
            continue
        assert _exact_rank_ok(waits, got[day].p50_s, 50)
        assert _exact_rank_ok(waits, got[day].p95_s, 95)


def test_payment_visibility_rules(spark):
    # Accounts, payments and logged requests made up for the test.
    users = spark.createDataFrame([(1, "CLIENT"), (2, "BANKER")], "id bigint, role string")
    payments = spark.createDataFrame([(10, 1, 3), (11, 3, 4)], "id bigint, sender_id bigint, recipient_id bigint")
    log = spark.createDataFrame(
        [(1, 1, "GET", "/api/payments/10"), (2, 1, "GET", "/api/payments/11"), (3, 2, "GET", "/api/payments/11"),
         (4, 1, "GET", "/api/payments/0"), (5, 1, "GET", "/api/payments/x1"), (6, None, "GET", "/api/payments/10"),
         (7, 1, "GET", "/api/payments/99"), (8, 1, "GET", "/api/payments/10/"), (9, 1, "GET", "/api/payments/+10"),
         (10, 1, "GET", "/api/payments/99999999999999999999")],
        "seq bigint, user_id bigint, method string, path string")
    got = {r.seq: (r.outcome, r.payment_id, r.sender_id)
           for r in access.payment_visibility(log, users, payments).collect()}
    assert got == {1: ("ok", 10, 1), 2: ("forbidden", 11, None), 3: ("ok", 11, 3),
                   4: ("invalid_id", 0, None), 5: ("invalid_id", None, None),
                   6: ("unauthenticated", 10, None), 7: ("not_found", 99, None),
                   9: ("ok", 10, 1), 10: ("invalid_id", None, None)}


def test_approx_percentiles_on_a_large_group(spark):
    # A made-up load test: 200,000 results with skewed, repeating durations in one group.
    n = 200_000
    df = spark.range(n).select(
        F.col("id").alias("result_id"), F.lit(1).cast("bigint").alias("run_id"), F.lit("p").alias("phase"),
        F.lit(200).alias("status_code"),
        ((F.col("id") * 2654435761 % 1000) * (F.col("id") % 7 + 1) * 1000).alias("duration_ns"),
        F.lit(None).cast("string").alias("error"))
    got = telemetry.approx_latency_percentiles(df).collect()[0]
    values = sorted(r.duration_ns / 1e6 for r in df.select("duration_ns").collect())
    for p, v in ((50, got.p50_ms), (95, got.p95_ms), (99, got.p99_ms)):
        want = max(1, min(n, (n * p + 99) // 100))
        lo = values.index(v) + 1
        hi = len(values) - values[::-1].index(v)
        assert lo - 0.01 * n <= want <= hi + 0.01 * n, p
