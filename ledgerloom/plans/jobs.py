"""One function per job: ``job(spark, base_dir, **params) -> DataFrame``.

``base_dir`` is a folder holding one parquet table per name (``users``,
``payments``, ``audit_log``, the raw request tables, the access log, load
results and monitoring samples).  Each function loads only the tables it
needs, with their fixed schemas, and returns the job's lazy result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import (access, accounts, lifecycle, listings, processor, quality, reports,
                         telemetry, timeseries)
from ..session import run_folder
from ..sources.tables import Tables
from .publish import publish_and_read


def users_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.users_by_role(Tables(spark, base_dir).users)


def payment_status_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.payment_status_totals(Tables(spark, base_dir).payments)


def client_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.client_stats(t.users, t.payments)


def decision_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.decision_stats(t.users, t.payments)


def banker_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.banker_leaderboard(t.users, t.payments)


def admin_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.admin_overview(t.users, t.payments)


def user_recent_payments(spark: SparkSession, base_dir: str, limit=None) -> DataFrame:
    return listings.user_recent_payments(Tables(spark, base_dir).payments, limit)


def payment_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return listings.payment_listings(t.users, t.payments)


def review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    return listings.review_queue(Tables(spark, base_dir).payments)


def large_payment_review(spark: SparkSession, base_dir: str,
                         threshold_cents: int = listings.MANUAL_REVIEW_THRESHOLD_CENTS) -> DataFrame:
    return listings.large_payment_review(Tables(spark, base_dir).payments, threshold_cents)


def decision_history(spark: SparkSession, base_dir: str, limit=None) -> DataFrame:
    return listings.decision_history(Tables(spark, base_dir).payments, limit)


def user_audit(spark: SparkSession, base_dir: str, limit=None) -> DataFrame:
    return listings.user_audit(Tables(spark, base_dir).audit_log, limit)


def recent_audit(spark: SparkSession, base_dir: str, limit=None) -> DataFrame:
    return listings.recent_audit(Tables(spark, base_dir).audit_log, limit)


def user_search(spark: SparkSession, base_dir: str, q: str = "", role: str = "",
                limit=None) -> DataFrame:
    return listings.user_search(Tables(spark, base_dir).users, q, role, limit)


def client_histories(spark: SparkSession, base_dir: str, limit=None) -> DataFrame:
    t = Tables(spark, base_dir)
    return listings.client_histories(t.users, t.payments, t.audit_log, limit)


def request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.request_counts(Tables(spark, base_dir).request_log)


def request_rates_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.request_rates_by_route(Tables(spark, base_dir).request_log)


def load_test_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.load_test_report(Tables(spark, base_dir).load_results)


def processing_wait(spark: SparkSession, base_dir: str,
                    timeout_s: int = telemetry.DEFAULT_WAIT_TIMEOUT_S) -> DataFrame:
    return telemetry.processing_wait(Tables(spark, base_dir).payments, timeout_s)


def approx_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.approx_latency_percentiles(Tables(spark, base_dir).load_results)


def approx_processing_wait(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.approx_processing_wait(Tables(spark, base_dir).payments)


def request_authorization(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return access.request_authorization_report(t.request_log, t.users)


def access_denials_by_caller(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return access.access_denials_by_caller(t.request_log, t.users)


def caller_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return access.caller_lookup(t.request_log, t.users)


def payment_visibility(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return access.payment_visibility(t.request_log, t.users, t.payments)


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.constraint_violations(t.users, t.payments, t.audit_log)


def audit_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.audit_reconciliation(t.payments, t.audit_log)


def limit_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.limit_breaches(t.payments, t.users)


def response_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    return processor.response_classification(Tables(spark, base_dir).processor_responses)


def apply_processor_results(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return lifecycle.apply_processor_results(t.payments, t.processor_responses)


def banker_daily_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return lifecycle.banker_daily_decisions(
        lifecycle.decision_outcomes(t.staff_decisions, t.payments, t.processor_responses, t.users))


def series_at_step(spark: SparkSession, base_dir: str, metric: str = timeseries.HTTP_REQUESTS,
                   matchers=(), step_s: int = timeseries.DEFAULT_STEP_S) -> DataFrame:
    return timeseries.series_at_step(Tables(spark, base_dir).metric_samples, metric, matchers, step_s)


def gauge_sums(spark: SparkSession, base_dir: str, metric: str = "up", matchers=(),
               by=("job",), step_s: int = timeseries.DEFAULT_STEP_S) -> DataFrame:
    return timeseries.gauge_sums(Tables(spark, base_dir).metric_samples, metric, matchers, by, step_s)


def counter_rates(spark: SparkSession, base_dir: str, metric: str = timeseries.HTTP_REQUESTS,
                  matchers=(), step_s: int = timeseries.DEFAULT_STEP_S,
                  range_s: int = timeseries.DEFAULT_RANGE_S) -> DataFrame:
    return timeseries.counter_rates(Tables(spark, base_dir).metric_samples, metric, matchers, step_s, range_s)


def rate_sums(spark: SparkSession, base_dir: str, metric: str = timeseries.HTTP_REQUESTS, matchers=(),
              by=("path", "status"), step_s: int = timeseries.DEFAULT_STEP_S,
              range_s: int = timeseries.DEFAULT_RANGE_S) -> DataFrame:
    return timeseries.rate_sums(Tables(spark, base_dir).metric_samples, metric, matchers, by, step_s, range_s)


def http_error_rate(spark: SparkSession, base_dir: str, step_s: int = timeseries.DEFAULT_STEP_S) -> DataFrame:
    return timeseries.http_error_rate(Tables(spark, base_dir).metric_samples, step_s)


def cpu_utilisation(spark: SparkSession, base_dir: str, step_s: int = timeseries.DEFAULT_STEP_S) -> DataFrame:
    return timeseries.cpu_utilisation(Tables(spark, base_dir).metric_samples, step_s)


def memory_in_use(spark: SparkSession, base_dir: str, step_s: int = timeseries.DEFAULT_STEP_S) -> DataFrame:
    return timeseries.memory_in_use(Tables(spark, base_dir).metric_samples, step_s)


def latest_values(spark: SparkSession, base_dir: str, range_end=None, range_start=None) -> DataFrame:
    return timeseries.latest_values(Tables(spark, base_dir).metric_samples, range_end, range_start)


def metric_threshold_alerts(spark: SparkSession, base_dir: str,
                            step_s: int = timeseries.DEFAULT_STEP_S) -> DataFrame:
    return timeseries.metric_threshold_alerts(Tables(spark, base_dir).metric_samples, step_s)


def dashboard_refresh(spark: SparkSession, base_dir: str, range_start=None, range_end=None,
                      step_s: int = timeseries.DEFAULT_STEP_S, out_dir: str | None = None) -> DataFrame:
    """Write the series of all dashboard panels over a time range and return them."""
    found = timeseries.dashboard_refresh(Tables(spark, base_dir).metric_samples, range_start, range_end, step_s)
    return publish_and_read(found, out_dir or run_folder(spark, "dashboard"))


def stale_pending_payments(spark: SparkSession, base_dir: str,
                           older_than_s: int = reports.STALE_AFTER_S) -> DataFrame:
    return reports.stale_pending_payments(Tables(spark, base_dir).payments, older_than_s)


def payment_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.payment_type_mix(Tables(spark, base_dir).payments)


def settlement_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return lifecycle.settlement_paths(t.payments, t.processor_responses, t.staff_decisions, t.users)


def staff_review_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    outcomes = lifecycle.decision_outcomes(t.staff_decisions, t.payments, t.processor_responses, t.users)
    return lifecycle.staff_review_latency(outcomes, t.payments)


def account_statements(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every account's statement lines and return them."""
    t = Tables(spark, base_dir)
    return publish_and_read(accounts.account_statements(t.users, t.payments),
                            out_dir or run_folder(spark, "account_statements"))


def duplicate_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounts.duplicate_accounts(Tables(spark, base_dir).users)


def transfer_rings(spark: SparkSession, base_dir: str, days: int = accounts.RING_DAYS) -> DataFrame:
    return accounts.transfer_rings(Tables(spark, base_dir).payments, days)


def platform_panels(spark: SparkSession, base_dir: str, range_start=None, range_end=None,
                    out_dir: str | None = None) -> DataFrame:
    """Write the platform panels' series over a time range and return them."""
    found = timeseries.platform_panels(Tables(spark, base_dir).exporter_samples, range_start, range_end)
    return publish_and_read(found, out_dir or run_folder(spark, "platform_panels"))
