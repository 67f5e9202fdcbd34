"""Request counters, load-test summaries and processing-wait figures.

Exact percentiles use nearest rank: the value at 1-based rank
``(n * p + 99) div 100`` of the sorted values.  They are computed by
ranking rows with the range-partitioned ranking (no group is gathered into
one task) and picking the rows at the wanted ranks.  Approximate
percentiles use Spark's mergeable quantile summaries with a relative rank
error of 1/10,000, so a hot group is pre-summarised in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (MICROS_PER_SECOND, counted_request, div_round_half_away,
                                 effective_status, nearest_rank, sanitize_path, utc_day,
                                 utc_minute)
from ..functions.ranking import rank_rows
from .vocabulary import PENDING

# Relative rank accuracy of the approximate percentile summaries.
APPROX_ACCURACY = 10_000


def request_counts(request_log: DataFrame) -> DataFrame:
    """Requests per method, sanitised path and status, as the API's counter keeps them."""
    counted = request_log.where(counted_request("method", "path"))
    return counted.groupBy(
        "method", sanitize_path("path").alias("path"),
        effective_status("status").alias("status")).agg(F.count(F.lit(1)).alias("n"))


_SQL_PATH = ("array_to_string(list_transform(string_split(path, '/'), lambda s: "
             "CASE WHEN regexp_full_match(s, '[0-9]+') THEN '{id}' ELSE s END), '/')")

REQUEST_COUNTS_SQL = f"""
SELECT method, {_SQL_PATH} AS path, CASE WHEN status = 0 THEN 200 ELSE status END AS status, count(*) AS n
FROM request_log WHERE method <> 'OPTIONS' AND path <> '/metrics'
GROUP BY ALL
"""


def request_rates_by_route(request_log: DataFrame) -> DataFrame:
    """Per-minute request counts and per-second rates by method, path and status."""
    counted = request_log.where(counted_request("method", "path"))
    return counted.groupBy(
        utc_minute("ts").alias("minute"), "method", sanitize_path("path").alias("path"),
        effective_status("status").alias("status")).agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("rate", F.col("n") / F.lit(60.0))


REQUEST_RATES_BY_ROUTE_SQL = f"""
SELECT timezone('UTC', date_trunc('minute', timezone('UTC', ts))) AS minute, method, {_SQL_PATH} AS path,
  CASE WHEN status = 0 THEN 200 ELSE status END AS status, count(*) AS n, count(*) / 60.0 AS rate
FROM request_log WHERE method <> 'OPTIONS' AND path <> '/metrics'
GROUP BY ALL
"""


def is_failed(error_col="error", code_col="status_code"):
    return F.col(error_col).isNotNull() | (F.col(code_col) >= 400)


def _exact_percentiles(ranked: DataFrame, n_col: str, value_col: str, keys, ps) -> DataFrame:
    """From rows ranked 1..n per key, the values at the nearest ranks of ``ps``."""
    picks = [F.max(F.when(F.col("rank") == nearest_rank(n_col, p), F.col(value_col))).alias(f"p{p}")
             for p in ps]
    wanted = F.lit(False)
    for p in ps:
        wanted = wanted | (F.col("rank") == nearest_rank(n_col, p))
    return ranked.where(wanted).groupBy(*keys).agg(*picks)


def load_test_report(load_results: DataFrame) -> DataFrame:
    """Per load-test run and phase: counts, failures, exact latency figures and statuses."""
    keys = ["run_id", "phase"]
    rows = load_results.select(*keys, "result_id", "status_code", "duration_ns",
                               is_failed().alias("failed"))
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"), F.count_if("failed").alias("failed"),
        F.min("duration_ns").alias("min_ns"), F.max("duration_ns").alias("max_ns"))
    ranked = rank_rows(rows.select(*keys, "result_id", "duration_ns"),
                       [F.asc("duration_ns"), F.asc("result_id")], keys=keys)
    ranked = ranked.join(stats.select(*keys, F.col("total").alias("n")), keys)
    pct = _exact_percentiles(ranked, "n", "duration_ns", keys, (50, 95))
    codes = rows.groupBy(*keys, "status_code").agg(F.count(F.lit(1)).alias("c")).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("status_code", "c"))).alias("statuses"))
    out = stats.join(pct, keys).join(codes, keys)
    run = Window.partitionBy("run_id")
    ms = lambda c: div_round_half_away(c, 1_000_000)
    return out.select(
        *keys, "total", "failed", ms("min_ns").alias("min_ms"), ms("p50").alias("p50_ms"),
        ms("p95").alias("p95_ms"), ms("max_ns").alias("max_ms"), "statuses",
        F.sum("failed").over(run).cast("long").alias("run_failed"),
        (F.sum("failed").over(run) == 0).alias("run_passed"))


_SQL_MS = "CASE WHEN {c} >= 0 THEN ({c} + 500000) // 1000000 ELSE -((-{c} + 500000) // 1000000) END"

LOAD_TEST_REPORT_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, phase ORDER BY duration_ns, result_id) AS rk,
    count(*) OVER (PARTITION BY run_id, phase) AS n,
    (error IS NOT NULL OR status_code >= 400) AS bad
  FROM load_results),
g AS (
  SELECT run_id, phase, count(*) AS total, count(*) FILTER (WHERE bad) AS failed,
    min(duration_ns) AS mn, max(duration_ns) AS mx,
    max(duration_ns) FILTER (WHERE rk = greatest(1, least(n, (n * 50 + 99) // 100))) AS p50,
    max(duration_ns) FILTER (WHERE rk = greatest(1, least(n, (n * 95 + 99) // 100))) AS p95
  FROM r GROUP BY run_id, phase),
c AS (
  SELECT run_id, phase, map(list(status_code ORDER BY status_code), list(k ORDER BY status_code)) AS statuses
  FROM (SELECT run_id, phase, status_code, count(*) AS k FROM load_results GROUP BY ALL) GROUP BY run_id, phase)
SELECT g.run_id, g.phase, total, failed, {_SQL_MS.format(c='mn')} AS min_ms, {_SQL_MS.format(c='p50')} AS p50_ms,
  {_SQL_MS.format(c='p95')} AS p95_ms, {_SQL_MS.format(c='mx')} AS max_ms, statuses,
  sum(failed) OVER (PARTITION BY g.run_id) AS run_failed, sum(failed) OVER (PARTITION BY g.run_id) = 0 AS run_passed
FROM g JOIN c ON g.run_id = c.run_id AND g.phase = c.phase
"""

# Seconds the load test waits for a payment to be processed.
DEFAULT_WAIT_TIMEOUT_S = 120


def is_processed():
    return (F.col("status") != PENDING) | F.col("processed_at").isNotNull()


def processing_wait(payments: DataFrame, timeout_s: int = DEFAULT_WAIT_TIMEOUT_S) -> DataFrame:
    """Exact summary of how long payments took to be processed, against a timeout.

    A payment processed within the timeout counts with its wait and code
    200; any other counts as a failure (code 408) lasting the timeout.
    """
    timeout_us = timeout_s * MICROS_PER_SECOND
    wait = F.unix_micros("processed_at") - F.unix_micros("created_at")
    in_time = is_processed() & F.col("processed_at").isNotNull() & (wait <= F.lit(timeout_us))
    rows = payments.select("id", F.coalesce(in_time, F.lit(False)).alias("in_time"),
                           F.when(in_time, wait).otherwise(F.lit(timeout_us)).alias("us"))
    stats = rows.agg(F.count(F.lit(1)).alias("total"), F.count_if(~F.col("in_time")).alias("failed"),
                     F.min("us").alias("min_us"), F.max("us").alias("max_us")).where("total > 0")
    ranked = rank_rows(rows.select("id", "us"), [F.asc("us"), F.asc("id")])
    # The one-row summary is broadcast to the ranked rows.
    ranked = ranked.crossJoin(F.broadcast(stats.select(F.col("total").alias("n"))))
    pct = _exact_percentiles(ranked, "n", "us", [], (50, 95))
    ms = lambda c: div_round_half_away(c, 1000)
    return stats.crossJoin(pct).select(
        "total", "failed", ms("min_us").alias("min_ms"), ms("p50").alias("p50_ms"),
        ms("p95").alias("p95_ms"), ms("max_us").alias("max_ms"))


PROCESSING_WAIT_SQL = """
WITH w AS (
  SELECT id, (status <> 'PENDING' OR processed_at IS NOT NULL) AND processed_at IS NOT NULL
      AND epoch_us(processed_at) - epoch_us(created_at) <= 120000000 AS ok,
    epoch_us(processed_at) - epoch_us(created_at) AS d
  FROM payments),
v AS (SELECT id, coalesce(ok, FALSE) AS ok, CASE WHEN ok THEN d ELSE 120000000 END AS us FROM w),
r AS (SELECT *, row_number() OVER (ORDER BY us, id) AS rk, count(*) OVER () AS n FROM v)
SELECT count(*) AS total, count(*) FILTER (WHERE NOT ok) AS failed,
  CASE WHEN min(us) >= 0 THEN (min(us) + 500) // 1000 ELSE -((-min(us) + 500) // 1000) END AS min_ms,
  CASE WHEN max(us) FILTER (WHERE rk = greatest(1, least(n, (n * 50 + 99) // 100))) >= 0
    THEN (max(us) FILTER (WHERE rk = greatest(1, least(n, (n * 50 + 99) // 100))) + 500) // 1000
    ELSE -((-max(us) FILTER (WHERE rk = greatest(1, least(n, (n * 50 + 99) // 100))) + 500) // 1000) END AS p50_ms,
  CASE WHEN max(us) FILTER (WHERE rk = greatest(1, least(n, (n * 95 + 99) // 100))) >= 0
    THEN (max(us) FILTER (WHERE rk = greatest(1, least(n, (n * 95 + 99) // 100))) + 500) // 1000
    ELSE -((-max(us) FILTER (WHERE rk = greatest(1, least(n, (n * 95 + 99) // 100))) + 500) // 1000) END AS p95_ms,
  CASE WHEN max(us) >= 0 THEN (max(us) + 500) // 1000 ELSE -((-max(us) + 500) // 1000) END AS max_ms
FROM r HAVING count(*) > 0
"""


def approx_latency_percentiles(load_results: DataFrame) -> DataFrame:
    """Per run and phase: exact counts and approximate p50, p95 and p99 in milliseconds."""
    q = F.percentile_approx("duration_ns", [0.5, 0.95, 0.99], APPROX_ACCURACY)
    out = load_results.groupBy("run_id", "phase").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(is_failed()).alias("failed"), q.alias("q"))
    return out.select("run_id", "phase", "total", "failed",
                      *[(F.col("q")[i] / F.lit(1e6)).alias(name)
                        for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))])


def approx_processing_wait(payments: DataFrame) -> DataFrame:
    """Per UTC day of creation: payments, processed payments and approximate wait percentiles."""
    wait_s = (F.unix_micros("processed_at") - F.unix_micros("created_at")) / F.lit(1e6)
    q = F.percentile_approx(wait_s, [0.5, 0.95], APPROX_ACCURACY)
    out = payments.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_processed()).alias("processed"), q.alias("q"))
    return out.select("day", "n", "processed", F.col("q")[0].alias("p50_s"),
                      F.col("q")[1].alias("p95_s"))
