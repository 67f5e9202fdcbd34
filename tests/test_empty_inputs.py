"""Empty inputs: no rows where the job has nothing to say, zero rows where it must report."""

from ledgerloom.functions.ranking import rank_rows
from ledgerloom.operators import intake, lifecycle, listings, reports, telemetry
from ledgerloom.sources.tables import SCHEMAS


def empty(spark, name):
    return spark.createDataFrame([], SCHEMAS[name])


def test_empty_tables(spark):
    from pyspark.sql import functions as F
    users, payments = empty(spark, "users"), empty(spark, "payments")
    assert telemetry.processing_wait(payments).count() == 0
    assert telemetry.load_test_report(empty(spark, "load_results")).count() == 0
    assert sorted((r.role, r.n) for r in reports.users_by_role(users).collect()) == [
        ("ADMIN", 0), ("BANKER", 0), ("CLIENT", 0)]
    overview = reports.admin_overview(users, payments).collect()
    assert len(overview) == 1 and overview[0].bankers == [] and overview[0].payments_total == 0
    assert listings.review_queue(payments).count() == 0
    assert listings.large_payment_review(payments).count() == 0
    assert rank_rows(payments.select("id", "created_at"), [F.asc("created_at"), F.asc("id")]).count() == 0
    assert lifecycle.settlement_batch(payments, empty(spark, "processor_responses"),
                                      empty(spark, "staff_decisions"), users).count() == 0
    judged = intake.registration_intake(empty(spark, "signup_requests"), users)
    assert judged.count() == 0
    # One made-up request against no stored accounts gets id 1.
    req = spark.createDataFrame(
        [(1, None, "public", None, '{"email":"a@x","password":"p","full_name":"A"}')],
        "seq bigint, ts string, channel string, caller_id bigint, body string").selectExpr(
        "seq", "CAST(ts AS timestamp) AS ts", "channel", "caller_id", "body")
    assert [(r.outcome, r.user_id) for r in intake.registration_intake(req, users).collect()] == [("accepted", 1)]
