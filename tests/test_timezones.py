"""Results must not depend on the session time zone: days, minutes and steps are UTC."""

from ledgerloom.plans import jobs
from ledgerloom.streaming import jobs as streams

from .compare import spark_rows
from .conftest import sf_dir

JOBS = [jobs.access_denials_by_caller, jobs.request_rates_by_route, jobs.limit_breaches,
        jobs.banker_daily_decisions, jobs.series_at_step, streams.error_rate_stream, streams.settlement_stream]


def test_same_results_in_another_session_time_zone(spark):
    base = sf_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [spark_rows(j(spark, base)) for j in JOBS]
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = [spark_rows(j(spark, base)) for j in JOBS]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for job, a, b in zip(JOBS, utc, other):
        assert a == b, job.__name__
