"""Jobs without reference SQL checked against plain-Python versions over the test tables."""

import math
import os

import pandas as pd
import pytest

from strata.plans import clickstream, logins, sensors


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_login_fail_burst(spark, request, which):
    d = request.getfixturevalue(which)
    df = pd.read_parquet(os.path.join(d, "login_log.parquet"))
    df["k"] = df.event_type.str.strip().str.lower()
    df = df[df.k.isin(["fail", "success"])].assign(r=lambda x: (x.k != "fail").astype(int))
    want = []
    for u, g in df.sort_values(["user_id", "ts", "r"]).groupby("user_id"):
        st = None
        for ts, r in zip(g.ts, g.r):
            if st and ts >= st[0]:
                if st[3] >= 2:
                    want.append((u, st[1], st[2], st[3]))
                st = None
            if r == 0:
                st = (st[0], st[1], ts, st[3] + 1) if st else (ts + 2, ts, ts, 1)
            else:
                st = None
        if st and st[3] >= 2:
            want.append((u, st[1], st[2], st[3]))
    got = [(r.user_id, int(r.first_fail.timestamp()), int(r.last_fail.timestamp()), r.fails)
           for r in logins.login_fail_burst(spark, d).collect()]
    assert sorted(got) == sorted(want)


def _readings(d):
    e = pd.read_parquet(os.path.join(d, "events.parquet"))
    e = e[e.value.notna() & e.user_id.notna() & e.ts.notna()]
    return e.sort_values(["user_id", "ts", "event_id"])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sensor_timers(spark, request, which):
    d = request.getfixturevalue(which)
    span = pd.Timedelta(seconds=10)
    buf, rise = [], []
    for u, g in _readings(d).groupby("user_id"):
        st, prev, tm = None, None, None
        for ts, v in zip(g.ts, g.value):
            if st and ts >= st[1]:
                buf.append((u, st[0], st[2]))
                st = None
            st = (st[0], st[1], st[2] + 1) if st else (ts, ts + span, 1)
            if tm and ts >= tm[1]:
                rise.append((u, tm[0]))
                tm = None
            if prev is not None:
                if v > prev and tm is None:
                    tm = (ts, ts + span)
                elif v < prev and tm is not None:
                    tm = None
            prev = v
        if st:
            buf.append((u, st[0], st[2]))
        if tm:
            rise.append((u, tm[0]))
    got_buf = [(r.user_id, pd.Timestamp(r.opened), r.readings) for r in sensors.timed_reading_buffer(spark, d).collect()]
    got_rise = [(r.user_id, pd.Timestamp(r.started)) for r in sensors.rising_reading_alert(spark, d).collect()]
    assert sorted(got_buf) == sorted((int(u), pd.Timestamp(t), n) for u, t, n in buf)
    assert sorted(got_rise) == sorted((int(u), pd.Timestamp(t)) for u, t in rise)


def test_unique_visitors_approx_bounds(spark, small):
    exact = {r.window_end: r.visitors for r in clickstream.unique_visitors(spark, small).collect()}
    approx = {r.window_end: r.visitors for r in clickstream.unique_visitors_approx(spark, small).collect()}
    assert exact.keys() == approx.keys()
    assert all(0.999 * exact[k] <= approx[k] <= exact[k] for k in exact)


def test_behavior_sample_bounds(spark, small):
    n = spark.read.parquet(os.path.join(small, "behavior_log.parquet")).count()
    k = clickstream.behavior_sample(spark, small).count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)
