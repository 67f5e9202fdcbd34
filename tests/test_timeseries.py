import bisect
import datetime as dt
import math

import pytest

from ledgerloom.operators import timeseries
from ledgerloom.plans import jobs

from .conftest import odd_dir, sf_dir

UTC = dt.timezone.utc


def us(ts):
    return int((ts - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds() * 1_000_000) if ts.tzinfo else \
        int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def load_series(spark, base, metric, keep=lambda labels: True, table="metric_samples"):
    raw = spark.read.parquet(f"{base}/{table}.parquet").where(f"metric = '{metric}'").collect()
    series = {}
    for r in raw:
        labels = dict(r.labels)
        if not keep(labels) or r.value is None or math.isnan(r.value):
            continue
        key = tuple(sorted(labels.items()))
        s = series.setdefault(key, {})
        t = us(r.ts)
        s[t] = max(s.get(t, -math.inf), r.value)
    return {k: sorted(v.items()) for k, v in series.items()}


def model_at_step(series, step=10_000_000, lookback=300_000_000):
    out = {}
    for key, pts in series.items():
        times = [t for t, _ in pts]
        cands = set()
        for t, _ in pts:
            first = -(-t // step) * step
            cands.update(range(first, t + lookback, step))
        for t in cands:
            i = bisect.bisect_right(times, t) - 1
            if i >= 0 and times[i] > t - lookback:
                out[(key, t)] = pts[i][1]
    return out


def model_rates(series, step=10_000_000, rng=60_000_000):
    out = {}
    for key, pts in series.items():
        times = [t for t, _ in pts]
        cands = set()
        for t, _ in pts:
            first = -(-t // step) * step
            cands.update(range(first, t + rng, step))
        for t in cands:
            lo = bisect.bisect_right(times, t - rng)
            hi = bisect.bisect_right(times, t)
            win = pts[lo:hi]
            if len(win) < 2:
                continue
            inc = sum((b - a) if b >= a else b for (_, a), (_, b) in zip(win, win[1:]))
            out[(key, t)] = (inc, inc / ((win[-1][0] - win[0][0]) / 1e6))
    return out


def labels_key(labels):
    return tuple((e.name, e.value) for e in labels)


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_series_at_step_matches_model(spark, where):
    base = sf_dir() if where == "sf" else odd_dir()
    want = model_at_step(load_series(spark, base, "up"))
    got = {(labels_key(r.labels), us(r.t)): r.value for r in jobs.series_at_step(spark, base, "up").collect()}
    assert got == want


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_counter_rates_match_model(spark, where):
    base = sf_dir() if where == "sf" else odd_dir()
    metric = timeseries.HTTP_REQUESTS
    want = model_rates(load_series(spark, base, metric))
    got = {(labels_key(r.labels), us(r.t)): (r.increase, r.rate)
           for r in jobs.counter_rates(spark, base, metric).collect()}
    assert set(got) == set(want)
    for k, (inc, rate) in want.items():
        assert got[k][0] == pytest.approx(inc) and got[k][1] == pytest.approx(rate)


def test_counter_reset_example(spark):
    rows = [("c", {"a": "1"}, dt.datetime(1970, 1, 1, 0, 0, s, tzinfo=UTC), v)
            for s, v in ((10, 10.0), (20, 30.0), (30, 5.0), (40, 15.0))]
    df = spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")
    got = {us(r.t): (r.increase, r.rate) for r in timeseries.counter_rates(df, "c", range_s=60).collect()}
    assert got[40_000_000] == (35.0, pytest.approx(35 / 30))


def test_error_rate_and_cpu_compose_rates(spark):
    base = sf_dir()
    errors = load_series(spark, base, timeseries.HTTP_REQUESTS,
                         keep=lambda l: l.get("status", "")[:1] in ("4", "5") and len(l.get("status", "")) == 3)
    want = {}
    for (key, t), (_, rate) in model_rates(errors, rng=300_000_000).items():
        want[t] = want.get(t, 0.0) + rate
    got = {us(r.t): r.value for r in jobs.http_error_rate(spark, base).collect()}
    assert set(got) == set(want)
    for t, v in want.items():
        assert got[t] == pytest.approx(v)
    idle = load_series(spark, base, "node_cpu_seconds_total",
                       keep=lambda l: l.get("job") == "node" and l.get("mode") == "idle")
    per_t = {}
    for (key, t), (_, rate) in model_rates(idle).items():
        per_t.setdefault(t, []).append(rate)
    got = {us(r.t): r.value for r in jobs.cpu_utilisation(spark, base).collect()}
    assert set(got) == set(per_t)
    for t, rates in per_t.items():
        assert got[t] == pytest.approx(1 - sum(rates) / len(rates))


def test_gauge_sums_and_memory(spark):
    base = sf_dir()
    series = load_series(spark, base, "up")
    want = {}
    for (key, t), v in model_at_step(series).items():
        g = (("job", dict(key).get("job", "")),)
        want[(g, t)] = want.get((g, t), 0.0) + v
    got = {(labels_key(r.group), us(r.t)): r.value for r in jobs.gauge_sums(spark, base, "up", by=("job",)).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v)
    total = model_at_step(load_series(spark, base, timeseries.MEM_TOTAL, keep=lambda l: l.get("job") == "node"))
    avail = model_at_step(load_series(spark, base, timeseries.MEM_AVAILABLE, keep=lambda l: l.get("job") == "node"))
    want = {k: total[k] - avail[k] for k in total.keys() & avail.keys()}
    got = {(labels_key(r.labels), us(r.t)): r.value for r in jobs.memory_in_use(spark, base).collect()}
    assert got == pytest.approx(want)


def test_latest_values_and_alerts_run(spark):
    base = sf_dir()
    raw = spark.read.parquet(f"{base}/metric_samples.parquet").collect()
    end = max(us(r.ts) for r in raw)
    start = end - 30 * 60 * 1_000_000
    want = {}
    for r in raw:
        t = us(r.ts)
        if not start <= t <= end:
            continue
        key = (r.metric, tuple(sorted(dict(r.labels).items())))
        want.setdefault(key, []).append((t, r.value))
    got = {(r.metric, labels_key(r.labels)): r for r in jobs.latest_values(spark, base).collect()}
    assert set(got) == set(want)
    for key, pts in want.items():
        last_t = max(t for t, _ in pts)
        at_last = [v for t, v in pts if t == last_t]
        value = float("nan") if any(math.isnan(v) for v in at_last) else max(at_last)
        ok = [(t, v) for t, v in pts if not math.isnan(v)]
        assert us(got[key].last_ts) == last_t
        assert got[key].last_value == (None if math.isnan(value) else value)
        if ok:
            t_ok = max(t for t, _ in ok)
            assert got[key].last_non_null == max(v for t, v in ok if t == t_ok)
        else:
            assert got[key].last_non_null is None
    alerts = jobs.metric_threshold_alerts(spark, base).collect()
    for a in alerts:
        assert a.first_t <= a.last_t
        if a.alert in ("cpu", "memory"):
            assert (a.last_t - a.first_t).total_seconds() >= 300
    panels = {r.panel for r in jobs.dashboard_refresh(spark, base).select("panel").distinct().collect()}
    assert {"targets_up", "api_request_rate", "api_errors", "host_cpu"} <= panels


def test_dashboard_panels_equal_standalone_jobs(spark):
    from pyspark.sql import functions as F
    base = sf_dir()
    samples = spark.read.parquet(f"{base}/metric_samples.parquet")
    dash = timeseries.dashboard_refresh(samples).cache()

    def rows(df):
        return {(labels_key(r.series), us(r.t)): r.value for r in df.collect()}

    for panel, kind, metric, matchers, by, range_s in timeseries.DASHBOARD_PANELS:
        got = rows(dash.where(F.col("panel") == panel).select("series", "t", "value"))
        if kind == "gauge_sum":
            want = timeseries.gauge_sums(samples, metric, matchers, by).withColumnRenamed("group", "series")
        elif kind == "rate_sum":
            want = timeseries.rate_sums(samples, metric, matchers, by, range_s=range_s).withColumnRenamed("group", "series")
        elif kind == "rate":
            want = timeseries.counter_rates(samples, metric, matchers, range_s=range_s).select(
                F.col("labels").alias("series"), "t", F.col("rate").alias("value"))
        else:
            want = timeseries.series_at_step(samples, metric, matchers).select(
                F.col("labels").alias("series"), "t", "value")
        want = rows(want.select("series", "t", "value"))
        assert got.keys() == want.keys(), panel
        for k, v in want.items():
            assert got[k] == pytest.approx(v), panel
    cpu = {us(r.t): r.value for r in dash.where("panel = 'host_cpu'").collect()}
    assert cpu == pytest.approx({us(r.t): r.value for r in timeseries.cpu_utilisation(samples).collect()})
    errors = {us(r.t): r.value for r in dash.where("panel = 'api_errors'").collect()}
    assert errors == pytest.approx({us(r.t): r.value for r in timeseries.http_error_rate(samples).collect()})
    dash.unpersist()


def test_alerts_on_made_up_samples(spark):
    # Samples made up for the test: 12 minutes of a busy host with a memory spike.
    t0 = dt.datetime(2025, 10, 1, tzinfo=UTC)
    rows = []
    for i in range(0, 73):
        ts = t0 + dt.timedelta(seconds=10 * i)
        rows.append(("node_cpu_seconds_total", {"job": "node", "cpu": "0", "mode": "idle"}, ts, 0.05 * i))
        rows.append(("node_memory_MemTotal_bytes", {"job": "node"}, ts, 100.0))
        avail = 10.0 if 12 <= i < 24 or 40 <= i < 72 else 50.0
        rows.append(("node_memory_MemAvailable_bytes", {"job": "node"}, ts, avail))
        rows.append(("pg_stat_activity_count", {"state": "idle"}, ts, 60.0 if i < 30 else 5.0))
    df = spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")
    got = {(r.alert, us(r.first_t), us(r.last_t)) for r in timeseries.metric_threshold_alerts(df).collect()}
    base = us(t0)
    # CPU: idle rate 0.005/s, utilisation 0.995 from the first step with two samples in its
    # one-minute range (10 s) to the last one (760 s: samples at 710 s and 720 s).
    assert ("cpu", base + 10_000_000, base + 760_000_000) in got
    # Memory at 90 % for 12 steps lasts 110 s: too short to count; 400 s to 710 s counts.
    memory = [r for r in timeseries.metric_threshold_alerts(df).collect() if r.alert == "memory"]
    assert [(us(r.first_t), us(r.last_t), [(e.name, e.value) for e in r.labels]) for r in memory] == [
        (base + 400_000_000, base + 710_000_000, [("job", "node")])]
    # 60 sessions until the sample at 300 s (value 5) supersedes them.
    assert ("connections", base, base + 290_000_000) in got
    assert len(got) == 3


def platform_model(spark, base):
    def job(name):
        return lambda labels: labels.get("job") == name

    def ledger_db(labels):
        return job("postgres")(labels) and labels.get("datname", "").startswith("ledger")

    def container(labels):
        return any(f"ledger-{n}" in labels.get("name", "") for n in ("api", "worker", "postgres", "rabbitmq", "redis"))

    def series(metric, keep=lambda labels: True):
        return load_series(spark, base, metric, keep, "exporter_samples")

    want = {}
    for metric, keep in [("api_uptime_seconds", lambda labels: True), ("pg_up", job("postgres")),
                         ("pg_database_size_bytes", ledger_db), ("up", job("rabbitmq")),
                         ("rabbitmq_connections", lambda labels: True), ("rabbitmq_channels", lambda labels: True),
                         ("redis_up", job("redis")), ("redis_connected_clients", job("redis")),
                         ("redis_memory_max_bytes", job("redis"))]:
        want |= {(metric, k, t): v for (k, t), v in model_at_step(series(metric, keep)).items()}
    for metric, keep in [("pg_stat_database_xact_rollback", ledger_db), ("redis_commands_processed_total", job("redis"))]:
        want |= {(metric, k, t): v for (k, t), (_, v) in model_rates(series(metric, keep)).items()}
    sent = "container_network_transmit_bytes_total"
    for (k, t), (_, v) in model_rates(series(sent, container)).items():
        key = (sent, (("name", dict(k)["name"]),), t)
        want[key] = want.get(key, 0) + v
    return want


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_platform_panels_match_model(spark, where):
    base = sf_dir() if where == "sf" else odd_dir()
    times = spark.read.parquet(f"{base}/exporter_samples.parquet").selectExpr("min(ts)", "max(ts)").first()
    every = platform_model(spark, base)
    middle = times[0] + (times[1] - times[0]) / 2
    for chosen in ({}, {"range_start": middle}, {"range_end": middle}):
        start, end = us(chosen.get("range_start", times[0])), us(chosen.get("range_end", times[1]))
        want = {k: v for k, v in every.items() if start <= k[2] <= end}
        rows = jobs.platform_panels(spark, base, **chosen).collect()
        got = {(r.metric, labels_key(r.labels), us(r.t)): r.value for r in rows}
        assert len(rows) == len(got) and set(got) == set(want) and want
        assert all(got[k] == pytest.approx(v) for k, v in want.items())
