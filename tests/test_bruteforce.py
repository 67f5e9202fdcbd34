"""Brute-force checks for jobs without reference SQL, and for hot keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.ranking import rank_rows, top_k_per_key
from ledgerloom.operators import timeseries
from ledgerloom.plans import jobs

from .conftest import odd_dir, sf_dir


def test_ranking_with_a_key_holding_a_third_of_rows(spark):
    n = 30_000
    # One key holds a third of the rows; values repeat, ids break ties.
    df = spark.range(n).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 97).alias("k"),
        (F.col("id") * 7919 % 1000).alias("v"))
    got = {r.id: r.rank for r in rank_rows(df, [F.asc("v"), F.asc("id")], keys=["k"], num_partitions=16).collect()}
    rows = sorted(((r.k, r.v, r.id) for r in df.collect()))
    want, prev, pos = {}, None, 0
    for k, v, i in rows:
        pos = pos + 1 if k == prev else 1
        prev = k
        want[i] = pos
    assert got == want
    top = top_k_per_key(df, ["k"], [F.desc("v"), F.desc("id")], 5).where("k = 0").orderBy("rank").collect()
    hot = sorted(((v, i) for k, v, i in rows if k == 0), reverse=True)[:5]
    assert [(r.v, r.id) for r in top] == hot


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_client_histories_by_brute_force(spark, where):
    base = sf_dir() if where == "sf" else odd_dir()
    pays = [r.asDict() for r in spark.read.parquet(f"{base}/payments.parquet").collect()]
    audit = [r.asDict() for r in spark.read.parquet(f"{base}/audit_log.parquet").collect()]
    hist = {r.user_id: r for r in jobs.client_histories(spark, base).collect()}
    users = spark.read.parquet(f"{base}/users.parquet").select("id").collect()
    assert len(hist) == len({u.id for u in users})
    for uid, h in list(hist.items())[:300]:
        mine = [p for p in pays if uid in (p["sender_id"], p["recipient_id"])]
        mine.sort(key=lambda p: (p["created_at"], p["id"]), reverse=True)
        assert [p.id for p in h.payments] == [p["id"] for p in mine[:100]]
        acts = sorted((a for a in audit if a["user_id"] == uid), key=lambda a: (a["created_at"], a["id"]),
                      reverse=True)
        assert [a.id for a in h.audit] == [a["id"] for a in acts[:100]]
        sent = [p for p in mine if p["sender_id"] == uid]
        assert (h.stats.sent_count, h.stats.sent_amount) == (len(sent), sum(p["amount_cents"] for p in sent))


def _runs(steps, step_us=10_000_000):
    runs, start, last = [], None, None
    for t in sorted(steps):
        if last is not None and t - last == step_us:
            last = t
            continue
        if start is not None:
            runs.append((start, last))
        start = last = t
    if start is not None:
        runs.append((start, last))
    return runs


def test_alert_runs_by_brute_force(spark):
    base = sf_dir("sf0.1")
    samples = spark.read.parquet(f"{base}/metric_samples.parquet")
    us = lambda t: int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    cpu = [us(r.t) for r in timeseries.cpu_utilisation(samples).collect() if r.value > 0.80]
    conn = [us(r.t) for r in timeseries.gauge_sums(samples, "pg_stat_activity_count").collect() if r.value > 50]
    errors = {us(r.t): r.value for r in timeseries.http_error_rate(samples).collect()}
    total = {}
    for r in timeseries.counter_rates(samples, timeseries.HTTP_REQUESTS, range_s=300).collect():
        total[us(r.t)] = total.get(us(r.t), 0.0) + r.rate
    ratio = [t for t, e in errors.items() if total.get(t) and e / total[t] > 0.01]
    want = {("cpu", a, b) for a, b in _runs(cpu) if b - a >= 300_000_000}
    want |= {("connections", a, b) for a, b in _runs(conn)}
    want |= {("error_rate", a, b) for a, b in _runs(ratio)}
    got = {(r.alert, us(r.first_t), us(r.last_t))
           for r in timeseries.metric_threshold_alerts(samples).collect() if r.alert != "memory"}
    assert want and got == want
