"""Random small inputs: the set-based jobs must agree with the sequential models."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

T0 = dt.datetime(2025, 10, 1)
EMAILS = ["a@x", "b@x", "c@x", "", "A@x", "x" * 256 + "@x"]
ROLES = ["", "CLIENT", "ADMIN", "BANKER", "admin"]
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def signup_body(draw):
    if draw(st.integers(0, 9)) == 0:
        # A made-up undecodable body.
        return draw(st.sampled_from(["{", "not json", '{"email": 5}', '{"balance": "7"}', ""]))
    body = {"email": draw(st.sampled_from(EMAILS)), "password": draw(st.sampled_from(["", "pw"])),
            "full_name": draw(st.sampled_from(["", "Ann", "n" * 300])),
            "role": draw(st.sampled_from(ROLES)), "balance": draw(st.integers(-5, 5))}
    if draw(st.booleans()):
        body["phone"] = draw(st.sampled_from(["", "+7", "9" * 25]))
    return json.dumps(body)


@st.composite
def signups(draw):
    n_users = draw(st.integers(0, 3))
    users = [(i + 1, draw(st.sampled_from(EMAILS[:3])), draw(st.sampled_from(["CLIENT", "ADMIN", "BANKER"])))
             for i in range(n_users)]
    reqs = []
    for seq in range(1, draw(st.integers(1, 12)) + 1):
        channel = draw(st.sampled_from(["public", "public", "admin"]))
        caller = draw(st.sampled_from([None, 1, 2, 3])) if channel == "admin" else None
        reqs.append((seq, T0 + dt.timedelta(seconds=seq), channel, caller, signup_body(draw)))
    return users, reqs


REPLIES = ['{"status":"PENDING","fraudScore":40}', '{"status":"COMPLETED","fraudScore":7}',
           '{"status":"failed","message":"no"}', '{"status":""}', "{", '{"status":"APPROVED"}']


@st.composite
def lifecycles(draw):
    payments = [(i, draw(st.sampled_from(["PENDING", "PENDING", "APPROVED", "pending"])), 0, None, None)
                for i in range(1, 5)]
    users = [(9, "BANKER"), (8, "CLIENT"), (7, "ADMIN")]
    seqs = iter(range(1, 100))
    replies, decisions = [], []
    for _ in range(draw(st.integers(0, 8))):
        code = draw(st.sampled_from([200, 200, 200, 429, 503, None]))
        replies.append((next(seqs), T0 + dt.timedelta(seconds=draw(st.integers(0, 4))), draw(st.integers(1, 5)),
                        code, draw(st.sampled_from(REPLIES)), None))
    for _ in range(draw(st.integers(0, 5))):
        decisions.append((next(seqs), T0 + dt.timedelta(seconds=draw(st.integers(0, 4))), draw(st.integers(1, 5)),
                          draw(st.sampled_from([9, 8, 7])), draw(st.sampled_from(["APPROVED", "REJECTED"])),
                          draw(st.sampled_from([None, "", '{"reason":"r"}', '{"REASON":"s"} x', "oops"]))))
    return payments, users, replies, decisions


@st.composite
def payment_requests(draw):
    users = [(i, draw(st.integers(0, 300)), draw(st.booleans())) for i in range(1, 4)]
    reqs = []
    for seq in range(1, draw(st.integers(1, 10)) + 1):
        if draw(st.integers(0, 7)) == 0:
            # A made-up undecodable body.
            body = draw(st.sampled_from(["", "{", '{"amount":1.5}', '{"amount":"7"}']))
        else:
            body = json.dumps({"recipient_id": draw(st.sampled_from([0, 1, 2, 3, 9])),
                               "amount": draw(st.sampled_from([-1, 0, 1, 100, 300, 301])),
                               "payment_type": draw(st.sampled_from(["", "SINGLE", "x" * 31]))})
        reqs.append((seq, T0 + dt.timedelta(seconds=seq), draw(st.sampled_from([None, 1, 2, 3, 7])), body))
    return users, reqs


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 40), st.sampled_from([0.0, 1.0, 5.0, 9.0, 2.0, float("nan")]),
                          st.sampled_from(["a", "b"])), min_size=1, max_size=25))
def test_counter_rates_property(spark, points):
    import bisect
    import math

    from ledgerloom.operators import timeseries

    rows = [("c", {"s": s}, T0 + dt.timedelta(seconds=t * 5), v) for t, v, s in points]
    df = spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")
    series = {}
    for t, v, s in points:
        if math.isnan(v):
            continue
        pts = series.setdefault(s, {})
        us = int((T0 + dt.timedelta(seconds=t * 5) - dt.datetime(1970, 1, 1)).total_seconds() * 1e6)
        pts[us] = max(pts.get(us, v), v)
    step, rng = 10_000_000, 60_000_000
    want = {}
    for s, pts in series.items():
        times = sorted(pts)
        vals = [pts[t] for t in times]
        for t0 in times:
            for t in range(-(-t0 // step) * step, t0 + rng, step):
                lo, hi = bisect.bisect_right(times, t - rng), bisect.bisect_right(times, t)
                if hi - lo >= 2:
                    inc = sum((b - a) if b >= a else b for a, b in zip(vals[lo:hi - 1], vals[lo + 1:hi]))
                    want[(s, t)] = inc
    got = {(r.labels[0].value, int((r.t - dt.datetime(1970, 1, 1)).total_seconds() * 1e6)): r.increase
           for r in timeseries.counter_rates(df, "c").collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9
