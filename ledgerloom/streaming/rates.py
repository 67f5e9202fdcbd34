"""Keyed streaming counter rates: per-series state bounded by event time.

Samples are grouped by series in ``applyInPandasWithState``.  A series'
state keeps its samples newer than (its newest sample - lateness - range):
a sample may arrive up to ``lateness`` after newer ones (later ones are
ignored), and a rate at step t only reads samples in (t - range, t].  Each batch recomputes the rates of
the steps its samples can affect -- from its oldest sample to one range
after its newest -- and emits them; the newest emission of a (series, step)
wins.  Rates are per series; sums across series are taken afterwards.
"""

from __future__ import annotations

import bisect
import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions.columns import MICROS_PER_SECOND
from ..operators.timeseries import Matcher, select_series

RATE_OUTPUT = "metric string, series string, t_us bigint, increase double, rate double"
RATE_STATE = "samples string"


def window_rate(times: list[int], values: list[float], t: int, range_us: int):
    """(increase, rate) over samples in (t - range, t], or None with fewer than two."""
    lo = bisect.bisect_right(times, t - range_us)
    hi = bisect.bisect_right(times, t)
    if hi - lo < 2:
        return None
    inc = 0.0
    for a, b in zip(values[lo:hi - 1], values[lo + 1:hi]):
        inc += (b - a) if b >= a else b
    return inc, inc / ((times[hi - 1] - times[lo]) / 1e6)


def _rate_fn(step_us: int, range_us: int, lateness_us: int):
    def fold(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        metric, series = key
        kept = json.loads(state.get[0]) if state.exists else {}
        samples = {int(k): v for k, v in kept.items()}
        oldest = max(samples) - lateness_us if samples else None
        new = []
        for pdf in batches:
            for t, v in zip(pdf["us"].tolist(), pdf["value"].tolist()):
                if oldest is not None and t < oldest:
                    continue  # its steps' other samples may be gone already
                samples[t] = max(samples.get(t, v), v)
                new.append(t)
        out = []
        if new:
            times = sorted(samples)
            values = [samples[t] for t in times]
            first = -(-min(new) // step_us) * step_us
            for t in range(first, max(new) + range_us, step_us):
                r = window_rate(times, values, t, range_us)
                if r is not None:
                    out.append((metric, series, t, r[0], r[1]))
            horizon = times[-1] - lateness_us - range_us
            samples = {t: v for t, v in samples.items() if t > horizon}
        state.update((json.dumps({str(k): v for k, v in samples.items()}),))
        yield pd.DataFrame(out, columns=["metric", "series", "t_us", "increase", "rate"])

    return fold


def stream_counter_rates(samples: DataFrame, metric: str, matchers: Sequence[Matcher], step_s: int,
                         range_s: int, lateness_s: int) -> DataFrame:
    """Per-series counter rates at every affected step of a sample stream."""
    sel = select_series(samples, metric, matchers).where(~F.isnan("value"))
    # Epoch microseconds from the JVM: no time-zone conversion on the way to pandas.
    sel = sel.select("metric", F.to_json("labels").alias("series"), F.unix_micros("ts").alias("us"), "value")
    fn = _rate_fn(step_s * MICROS_PER_SECOND, range_s * MICROS_PER_SECOND, lateness_s * MICROS_PER_SECOND)
    return sel.groupBy("metric", "series").applyInPandasWithState(
        fn, RATE_OUTPUT, RATE_STATE, "update", GroupStateTimeout.NoTimeout)
