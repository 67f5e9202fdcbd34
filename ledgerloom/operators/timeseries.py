"""Monitoring time series: the dashboard's queries over a samples table.

A series is a metric plus its whole label map.  Samples are cleaned once
(NaN dropped, a repeated (series, ts) kept once with its largest value),
then each query maps samples onto epoch-aligned evaluation steps:

* the value of a series at step t is its newest sample in (t - 5 min, t];
  every sample covers the steps from its own time up to the next sample of
  the series, so each step is produced once;
* the rate at step t uses the samples in (t - range, t]; a sample belongs
  to the range/step windows after it (Spark's sliding-window expansion) and
  the increase is summed from per-sample deltas, where a drop in value is a
  counter reset.

Neighbouring samples of a series are found with windows over (series,
hour), so one very long or very dense series is split across many tasks;
the first and last sample of each hour are stitched to the adjacent hours
through a small per-(series, hour) summary.  Rates are taken per series
before any sum, or resets would be hidden.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_SECOND
from ..functions.lineage import stored

Matcher = tuple[str, str, str]

DEFAULT_STEP_S = 10
LOOKBACK_S = 300
DEFAULT_RANGE_S = 60
CHUNK_US = 3_600 * MICROS_PER_SECOND
SERIES = ["metric", "labels"]


def sorted_labels(labels="labels") -> Column:
    """A label map as (name, value) pairs sorted by name: the series identity."""
    entries = F.array_sort(F.map_entries(F.col(labels)))
    return F.transform(entries, lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value")))


def label_value(name: str, labels="lmap") -> Column:
    """A label's value; a missing label reads as ''."""
    return F.coalesce(F.try_element_at(F.col(labels), F.lit(name)), F.lit(""))


def full_match(c: Column, regex: str) -> Column:
    return c.rlike(f"\\A(?:{regex})\\z")


def matcher_condition(matchers: Sequence[Matcher]) -> Column:
    cond = F.lit(True)
    for name, op, text in matchers:
        v = label_value(name)
        if op == "=":
            cond = cond & (v == F.lit(text))
        elif op == "!=":
            cond = cond & (v != F.lit(text))
        elif op == "=~":
            cond = cond & full_match(v, text)
        elif op == "!~":
            cond = cond & ~full_match(v, text)
        else:
            raise ValueError(f"unknown matcher operator {op!r}")
    return cond


def select_series(samples: DataFrame, metric: str | None, matchers: Sequence[Matcher] = ()) -> DataFrame:
    """Samples of the matching series with ``metric, labels, lmap, ts, value``."""
    s = samples if metric is None else samples.where(F.col("metric") == F.lit(metric))
    s = s.select("metric", F.col("labels").alias("lmap"), "ts", "value")
    if matchers:
        s = s.where(matcher_condition(matchers))
    return s.select("metric", sorted_labels("lmap").alias("labels"), "lmap", "ts", "value")


def clean(selected: DataFrame) -> DataFrame:
    """Drop NaN samples and keep one sample per (series, ts): the largest value."""
    s = selected.where(~F.isnan("value"))
    return s.groupBy(*SERIES, "ts").agg(F.max("value").alias("value"), F.first("lmap").alias("lmap"))


def with_neighbours(samples: DataFrame, chunk_us: int = CHUNK_US) -> DataFrame:
    """Add ``prev_ts, prev_value, next_ts`` of each sample within its series."""
    us = F.unix_micros("ts")
    s = samples.withColumn("chunk", F.floor(us / F.lit(chunk_us)))
    w = Window.partitionBy(*SERIES, "chunk").orderBy("ts")
    s = s.select("*", F.lag("ts").over(w).alias("p_ts"), F.lag("value").over(w).alias("p_value"),
                 F.lead("ts").over(w).alias("n_ts"))
    ends = samples.withColumn("chunk", F.floor(us / F.lit(chunk_us))).groupBy(*SERIES, "chunk").agg(
        F.min(F.struct("ts", "value")).alias("first"), F.max(F.struct("ts", "value")).alias("last"))
    wc = Window.partitionBy(*SERIES).orderBy("chunk")
    ends = ends.select(*SERIES, "chunk", F.lag("last").over(wc).alias("chunk_prev"),
                       F.lead("first").over(wc).alias("chunk_next"))
    j = s.join(ends, [*SERIES, "chunk"])
    return j.select(
        *[c for c in samples.columns],
        F.coalesce("p_ts", F.col("chunk_prev.ts")).alias("prev_ts"),
        F.when(F.col("p_ts").isNotNull(), F.col("p_value")).otherwise(F.col("chunk_prev.value")).alias("prev_value"),
        F.coalesce("n_ts", F.col("chunk_next.ts")).alias("next_ts"))


def _steps(first_us: Column, last_us: Column, step_us: int) -> Column:
    """Epoch-aligned steps in [first_us, last_us] (empty if none)."""
    lo = (F.ceil(first_us / F.lit(step_us)) * F.lit(step_us)).cast("long")
    hi = (F.floor(last_us / F.lit(step_us)) * F.lit(step_us)).cast("long")
    return F.when(lo <= hi, F.sequence(lo, hi, F.lit(step_us).cast("long"))).otherwise(
        F.array().cast("array<bigint>"))


def prepare(samples: DataFrame, metric: str | None = None, matchers: Sequence[Matcher] = ()) -> DataFrame:
    """Cleaned samples of the selected series, each with its neighbours.

    Jobs that evaluate many panels prepare all series once and filter the
    prepared rows per panel; the filters keep whole series, so neighbours
    stay valid.
    """
    return with_neighbours(clean(select_series(samples, metric, matchers)))


def pick(prepared: DataFrame, metric: str, matchers: Sequence[Matcher] = ()) -> DataFrame:
    p = prepared.where(F.col("metric") == F.lit(metric))
    return p.where(matcher_condition(matchers)) if matchers else p


def values_at_steps(prepared: DataFrame, step_s: int = DEFAULT_STEP_S,
                    lookback_s: int = LOOKBACK_S) -> DataFrame:
    """Each prepared series' latest value at every step, keeping ``lmap``."""
    step_us = step_s * MICROS_PER_SECOND
    us = F.unix_micros("ts")
    end = F.least(us + F.lit(lookback_s * MICROS_PER_SECOND),
                  F.coalesce(F.unix_micros("next_ts"), F.lit(2 ** 62))) - F.lit(1)
    out = prepared.select(*SERIES, "lmap", "value", F.explode(_steps(us, end, step_us)).alias("t_us"))
    return out.select(*SERIES, "lmap", F.timestamp_micros("t_us").alias("t"), "value")


def rates_at_steps(prepared: DataFrame, step_s: int = DEFAULT_STEP_S,
                   range_s: int = DEFAULT_RANGE_S) -> DataFrame:
    """Per-second rate and increase of each prepared counter series at every step."""
    step_us, range_us = step_s * MICROS_PER_SECOND, range_s * MICROS_PER_SECOND
    us = F.unix_micros("ts")
    delta = F.when(F.col("value") >= F.col("prev_value"), F.col("value") - F.col("prev_value")).otherwise(F.col("value"))
    s = prepared.select(*SERIES, "lmap", us.alias("us"), F.unix_micros("prev_ts").alias("prev_us"),
                        F.when(F.col("prev_ts").isNotNull(), delta).alias("delta"),
                        F.explode(_steps(us, us + F.lit(range_us - 1), step_us)).alias("t_us"))
    pair_inside = F.col("prev_us") > (F.col("t_us") - F.lit(range_us))
    g = s.groupBy(*SERIES, "t_us").agg(
        F.first("lmap").alias("lmap"), F.count(F.lit(1)).alias("n"),
        F.min("us").alias("first_us"), F.max("us").alias("last_us"),
        F.sum(F.when(pair_inside, F.col("delta")).otherwise(F.lit(0.0))).alias("increase"))
    g = g.where(F.col("n") >= 2)
    return g.select(*SERIES, "lmap", F.timestamp_micros("t_us").alias("t"),
                    F.col("increase").cast("double").alias("increase"),
                    (F.col("increase") / ((F.col("last_us") - F.col("first_us")) / F.lit(1e6))).alias("rate"))


def series_at_step_rows(samples: DataFrame, metric: str | None, matchers: Sequence[Matcher] = (),
                        step_s: int = DEFAULT_STEP_S, lookback_s: int = LOOKBACK_S) -> DataFrame:
    """Latest value of each selected series at every step, keeping ``lmap``."""
    return values_at_steps(prepare(samples, metric, matchers), step_s, lookback_s)


def series_at_step(samples: DataFrame, metric: str, matchers: Sequence[Matcher] = (),
                   step_s: int = DEFAULT_STEP_S) -> DataFrame:
    """Each selected series' latest value at every evaluation step."""
    return series_at_step_rows(samples, metric, matchers, step_s).drop("lmap")


def counter_rate_rows(samples: DataFrame, metric: str | None, matchers: Sequence[Matcher] = (),
                      step_s: int = DEFAULT_STEP_S, range_s: int = DEFAULT_RANGE_S) -> DataFrame:
    """Per-second rate and increase of each counter series at every step, keeping ``lmap``."""
    return rates_at_steps(prepare(samples, metric, matchers), step_s, range_s)


def counter_rates(samples: DataFrame, metric: str, matchers: Sequence[Matcher] = (),
                  step_s: int = DEFAULT_STEP_S, range_s: int = DEFAULT_RANGE_S) -> DataFrame:
    return counter_rate_rows(samples, metric, matchers, step_s, range_s).drop("lmap")


def label_group(by: Sequence[str]) -> Column:
    """The ``by`` labels as (name, value) pairs sorted by name ('' when missing)."""
    return F.array(*[F.struct(F.lit(n).alias("name"), label_value(n).alias("value")) for n in sorted(by)]) \
        if by else F.array().cast("array<struct<name:string,value:string>>")


def sum_values(rows: DataFrame, by: Sequence[str], column: str = "value") -> DataFrame:
    return rows.groupBy(label_group(by).alias("group"), "t").agg(F.sum(column).alias("value"))


def gauge_sums(samples: DataFrame, metric: str, matchers: Sequence[Matcher] = (),
               by: Sequence[str] = (), step_s: int = DEFAULT_STEP_S) -> DataFrame:
    """Series values summed per step, grouped by the ``by`` labels or overall."""
    return sum_values(series_at_step_rows(samples, metric, matchers, step_s), by)


def rate_sums(samples: DataFrame, metric: str, matchers: Sequence[Matcher] = (),
              by: Sequence[str] = (), step_s: int = DEFAULT_STEP_S,
              range_s: int = DEFAULT_RANGE_S) -> DataFrame:
    """Per-series counter rates summed per step by the ``by`` labels."""
    return sum_values(counter_rate_rows(samples, metric, matchers, step_s, range_s), by, "rate")


HTTP_REQUESTS = "api_http_requests_total"
ERROR_STATUS = [("status", "=~", "5..|4..")]
ERROR_RANGE_S = 300


def error_rate_from(prepared: DataFrame, step_s: int) -> DataFrame:
    rows = rates_at_steps(pick(prepared, HTTP_REQUESTS, ERROR_STATUS), step_s, ERROR_RANGE_S)
    return rows.groupBy("t").agg(F.sum("rate").alias("value"))


def http_error_rate(samples: DataFrame, step_s: int = DEFAULT_STEP_S) -> DataFrame:
    """Summed per-second rate of 4xx and 5xx responses over five-minute ranges."""
    return error_rate_from(prepare(samples, HTTP_REQUESTS, ERROR_STATUS), step_s)


CPU_SECONDS = "node_cpu_seconds_total"
IDLE_CPU = [("job", "=", "node"), ("mode", "=", "idle")]


def cpu_from(prepared: DataFrame, step_s: int) -> DataFrame:
    rows = rates_at_steps(pick(prepared, CPU_SECONDS, IDLE_CPU), step_s, DEFAULT_RANGE_S)
    return rows.groupBy("t").agg((F.lit(1.0) - F.avg("rate")).alias("value"))


def cpu_utilisation(samples: DataFrame, step_s: int = DEFAULT_STEP_S) -> DataFrame:
    """One minus the mean one-minute idle rate over all CPUs, per step."""
    return cpu_from(prepare(samples, CPU_SECONDS, IDLE_CPU), step_s)


MEM_TOTAL = "node_memory_MemTotal_bytes"
MEM_AVAILABLE = "node_memory_MemAvailable_bytes"
NODE_JOB = [("job", "=", "node")]


def _memory_pairs(prepared: DataFrame, step_s: int) -> DataFrame:
    total = values_at_steps(pick(prepared, MEM_TOTAL, NODE_JOB), step_s).select(
        "labels", "t", F.col("value").alias("total"))
    avail = values_at_steps(pick(prepared, MEM_AVAILABLE, NODE_JOB), step_s).select(
        "labels", "t", F.col("value").alias("available"))
    return total.join(avail, ["labels", "t"])


def memory_from(prepared: DataFrame, step_s: int) -> DataFrame:
    return _memory_pairs(prepared, step_s).select(
        "labels", "t", (F.col("total") - F.col("available")).alias("value"))


def memory_in_use(samples: DataFrame, step_s: int = DEFAULT_STEP_S) -> DataFrame:
    """Total minus available memory for series with equal labels, per step."""
    mem = select_series(samples, None).where(F.col("metric").isin(MEM_TOTAL, MEM_AVAILABLE))
    return memory_from(with_neighbours(clean(mem)), step_s)


LATEST_RANGE_S = 30 * 60


def time_or_bound(samples: DataFrame, given, bound) -> Column:
    """The given time, or the least or greatest sample time, as a constant."""
    if given is not None:
        return F.lit(given).cast("timestamp")
    return F.timestamp_micros(F.lit(samples.agg(F.unix_micros(bound("ts"))).first()[0]).cast("long"))


def latest_values(samples: DataFrame, range_end=None, range_start=None) -> DataFrame:
    """Latest value of every series in a time range (default: the last 30 minutes of data).

    The default range end is the newest sample of the table, looked up first so
    that the scan skips everything outside the range.
    """
    end = time_or_bound(samples, range_end, F.max)
    start = (end - F.expr(f"INTERVAL {LATEST_RANGE_S} SECONDS") if range_start is None
             else F.lit(range_start).cast("timestamp"))
    s = samples.where((F.col("ts") >= start) & (F.col("ts") <= end)).select(
        "metric", sorted_labels().alias("labels"), "ts", "value")
    g = s.groupBy(*SERIES).agg(
        F.max(F.struct("ts", "value")).alias("last"),
        F.max(F.when(~F.isnan("value"), F.struct("ts", "value"))).alias("last_ok"))
    return g.select(*SERIES, F.col("last.ts").alias("last_ts"),
                    F.when(~F.isnan("last.value"), F.col("last.value")).alias("last_value"),
                    F.col("last_ok.value").alias("last_non_null"))


# Advised alert conditions.
CPU_ALERT = 0.80
MEMORY_ALERT = 0.85
CONNECTIONS_ALERT = 50
ERROR_RATIO_ALERT = 0.01
SUSTAINED_S = 300
PG_SESSIONS = "pg_stat_activity_count"
NO_LABELS = "array<struct<name:string,value:string>>"


def metric_threshold_alerts(samples: DataFrame, step_s: int = DEFAULT_STEP_S) -> DataFrame:
    """Runs of consecutive steps in which an advised alert condition held.

    CPU and memory runs count only when they last at least five minutes.
    """
    empty = F.array().cast(NO_LABELS)
    needed = (CPU_SECONDS, MEM_TOTAL, MEM_AVAILABLE, PG_SESSIONS, HTTP_REQUESTS)
    prepared = with_neighbours(clean(select_series(samples, None).where(F.col("metric").isin(*needed))))
    cpu = cpu_from(prepared, step_s).where(F.col("value") > CPU_ALERT).select(
        F.lit("cpu").alias("alert"), empty.alias("labels"), "t")
    mem = _memory_pairs(prepared, step_s).where(
        (F.col("total") - F.col("available")) / F.col("total") > MEMORY_ALERT).select(
        F.lit("memory").alias("alert"), "labels", "t")
    conn = sum_values(values_at_steps(pick(prepared, PG_SESSIONS), step_s), ()).where(
        F.col("value") > CONNECTIONS_ALERT).select(F.lit("connections").alias("alert"), empty.alias("labels"), "t")
    errors = error_rate_from(prepared, step_s).withColumnRenamed("value", "errors")
    total = rates_at_steps(pick(prepared, HTTP_REQUESTS), step_s, ERROR_RANGE_S).groupBy("t").agg(
        F.sum("rate").alias("all"))
    ratio = errors.join(total, "t").where(F.col("all") != 0).where(
        F.col("errors") / F.col("all") > ERROR_RATIO_ALERT).select(
        F.lit("error_rate").alias("alert"), empty.alias("labels"), "t")
    held = cpu.unionByName(mem).unionByName(conn).unionByName(ratio)
    step_us = step_s * MICROS_PER_SECOND
    # Consecutive steps share (step index - position); bounded by the number of steps.
    w = Window.partitionBy("alert", "labels").orderBy("t")
    held = held.withColumn("grp", (F.unix_micros("t") / F.lit(step_us)).cast("long") - F.row_number().over(w))
    runs = held.groupBy("alert", "labels", "grp").agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    lasting = (F.unix_micros("last_t") - F.unix_micros("first_t")) >= F.lit(SUSTAINED_S * MICROS_PER_SECOND)
    return runs.where(~F.col("alert").isin("cpu", "memory") | lasting).select(
        "alert", "labels", "first_t", "last_t")


# The dashboard's panels: (panel, kind, metric, matchers, by, range seconds).
DASHBOARD_PANELS = (
    ("targets_up", "gauge_sum", "up", (), ("job",), None),
    ("api_request_rate", "rate_sum", HTTP_REQUESTS, (), ("path", "status"), 60),
    ("postgres_connections", "gauge_sum", PG_SESSIONS, (), ("datname", "state"), None),
    ("postgres_commits", "rate", "pg_stat_database_xact_commit", (), (), 60),
    ("queue_ready", "gauge_sum", "rabbitmq_queue_messages_ready", (), ("queue",), None),
    ("queue_unacked", "gauge_sum", "rabbitmq_queue_messages_unacked", (), ("queue",), None),
    ("queue_consumers", "gauge_sum", "rabbitmq_queue_consumers", (), (), None),
    ("redis_memory", "series", "redis_memory_used_bytes", (("job", "=", "redis"),), (), None),
    ("container_cpu", "rate_sum", "container_cpu_usage_seconds_total", (), ("name",), 60),
    ("container_memory", "series", "container_memory_working_set_bytes", (), (), None),
    ("container_network_rx", "rate_sum", "container_network_receive_bytes_total", (), ("name",), 60),
    ("host_memory_available", "series", MEM_AVAILABLE, NODE_JOB, (), None),
    ("host_disk_free", "series", "node_filesystem_avail_bytes",
     (("job", "=", "node"), ("fstype", "!~", "tmpfs|overlay|squashfs"), ("mountpoint", "=", "/")), (), None),
)


def _panel_tags(panels) -> Column:
    """For a row of a prepared series, the (panel, series) pairs it contributes to."""
    tags = []
    for panel, kind, metric, matchers, by, _ in panels:
        cond = (F.col("metric") == F.lit(metric)) & matcher_condition(matchers)
        group = label_group(by) if kind in ("gauge_sum", "rate_sum") else F.col("labels")
        tags.append(F.when(cond, F.struct(F.lit(panel).alias("panel"), group.alias("series"))))
    return F.array_compact(F.array(*tags))


def dashboard_refresh(samples: DataFrame, range_start=None, range_end=None,
                      step_s: int = DEFAULT_STEP_S) -> DataFrame:
    """Every dashboard panel's series over a time range, as ``panel, series, t, value``.

    Without a range the whole table is evaluated.  Samples are cut to the
    range (plus the longest look-back) before any panel runs, so the scan
    prunes by time.  All series are cleaned and linked to their neighbours
    once; the value panels then share one expansion onto steps and one
    aggregation (each row tagged with the panels it belongs to), and so do
    the one-minute rate panels.
    """
    s = samples
    if range_start is not None:
        s = s.where(F.col("ts") > F.lit(range_start).cast("timestamp") - F.expr(f"INTERVAL {LOOKBACK_S} SECONDS"))
    if range_end is not None:
        s = s.where(F.col("ts") <= F.lit(range_end).cast("timestamp"))
    prepared = prepare(s)
    value_panels = [p for p in DASHBOARD_PANELS if p[1] in ("gauge_sum", "series")]
    rate_panels = [p for p in DASHBOARD_PANELS if p[1] in ("rate_sum", "rate")]
    value_metrics = sorted({p[2] for p in value_panels} | {MEM_TOTAL, MEM_AVAILABLE})
    rate_metrics = sorted({p[2] for p in rate_panels} | {CPU_SECONDS})
    values = values_at_steps(prepared.where(F.col("metric").isin(*value_metrics)), step_s)
    rates = rates_at_steps(prepared.where(F.col("metric").isin(*rate_metrics)), step_s, DEFAULT_RANGE_S)
    value_out = values.select(F.explode(_panel_tags(value_panels)).alias("tag"), "t", "value").groupBy(
        F.col("tag.panel").alias("panel"), F.col("tag.series").alias("series"), "t").agg(
        F.sum("value").alias("value"))
    rate_out = rates.select(F.explode(_panel_tags(rate_panels)).alias("tag"), "t", "rate").groupBy(
        F.col("tag.panel").alias("panel"), F.col("tag.series").alias("series"), "t").agg(
        F.sum("rate").alias("value"))
    empty = F.array().cast(NO_LABELS)
    cpu = rates.where((F.col("metric") == CPU_SECONDS) & matcher_condition(IDLE_CPU)).groupBy("t").agg(
        (F.lit(1.0) - F.avg("rate")).alias("value"))
    total = values.where((F.col("metric") == MEM_TOTAL) & matcher_condition(NODE_JOB)).select(
        "labels", "t", F.col("value").alias("total"))
    avail = values.where((F.col("metric") == MEM_AVAILABLE) & matcher_condition(NODE_JOB)).select(
        "labels", "t", F.col("value").alias("available"))
    memory = total.join(avail, ["labels", "t"]).select("labels", "t", (F.col("total") - F.col("available")).alias("value"))
    out = value_out.unionByName(rate_out).unionByName(
        error_rate_from(prepared, step_s).select(F.lit("api_errors").alias("panel"), empty.alias("series"), "t", "value"))
    out = out.unionByName(cpu.select(F.lit("host_cpu").alias("panel"), empty.alias("series"), "t", "value"))
    out = out.unionByName(memory.select(F.lit("host_memory_used").alias("panel"), F.col("labels").alias("series"),
                                        "t", "value"))
    if range_start is not None:
        out = out.where(F.col("t") >= F.lit(range_start).cast("timestamp"))
    if range_end is not None:
        out = out.where(F.col("t") <= F.lit(range_end).cast("timestamp"))
    return out


LEDGER_DATABASE = (("job", "=", "postgres"), ("datname", "=~", "ledger.*"))
REDIS_JOB = (("job", "=", "redis"),)
# The platform panels: latest values, rates of each series, and rates summed by container name.
PLATFORM_VALUES = (
    ("api_uptime_seconds", ()),
    ("pg_up", (("job", "=", "postgres"),)),
    ("pg_database_size_bytes", LEDGER_DATABASE),
    ("up", (("job", "=", "rabbitmq"),)),
    ("rabbitmq_connections", ()),
    ("rabbitmq_channels", ()),
    ("redis_up", REDIS_JOB),
    ("redis_connected_clients", REDIS_JOB),
    ("redis_memory_max_bytes", REDIS_JOB),
)
PLATFORM_RATES = (
    ("pg_stat_database_xact_rollback", LEDGER_DATABASE),
    ("redis_commands_processed_total", REDIS_JOB),
)
PLATFORM_SUMMED = (
    ("container_network_transmit_bytes_total", (("name", "=~", ".*ledger-(api|worker|postgres|rabbitmq|redis).*"),)),
)


def _any_panel(panels) -> Column:
    cond = F.lit(False)
    for metric, matchers in panels:
        cond = cond | ((F.col("metric") == F.lit(metric)) & matcher_condition(matchers))
    return cond


def platform_panels(samples: DataFrame, range_start=None, range_end=None,
                    step_s: int = DEFAULT_STEP_S) -> DataFrame:
    """API uptime, database, broker, cache and sent traffic over a time range.

    The range, both ends included, defaults to the samples' own.  The needed
    series are cleaned and linked once and written, and all panels read them.
    """
    start, end = time_or_bound(samples, range_start, F.min), time_or_bound(samples, range_end, F.max)
    panels = (*PLATFORM_VALUES, *PLATFORM_RATES, *PLATFORM_SUMMED)
    near = samples.where((F.col("ts") > start - F.expr(f"INTERVAL {LOOKBACK_S} SECONDS")) & (F.col("ts") <= end)
                         & F.col("metric").isin(*[m for m, _ in panels]))
    prepared = stored(with_neighbours(clean(select_series(near, None).where(_any_panel(panels)))))
    values = values_at_steps(prepared.where(_any_panel(PLATFORM_VALUES)), step_s).select(*SERIES, "t", "value")
    rates = rates_at_steps(prepared.where(_any_panel((*PLATFORM_RATES, *PLATFORM_SUMMED))), step_s)
    shown = F.when(_any_panel(PLATFORM_SUMMED), label_group(["name"])).otherwise(F.col("labels"))
    rates = rates.groupBy("metric", shown.alias("labels"), "t").agg(F.sum("rate").alias("value"))
    return values.unionByName(rates).where((F.col("t") >= start) & (F.col("t") <= end))
