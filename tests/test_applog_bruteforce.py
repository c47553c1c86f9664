"""App-log parsing and the jobs on it against a plain-Python parser."""

import collections
import json
import os
import re

import pandas as pd
import pytest

from strata.plans import applog


def _ms(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"\s*-?\d+\s*", v):
        return int(v)
    return None


def parse_lines(lines):
    recs = []
    for raw in lines:
        if raw is None:
            continue
        t = raw.strip()
        try:
            j = json.loads(t)
        except ValueError:
            j = None
        if isinstance(j, dict):
            ts = _ms(j.get("ts"))
            if j.get("logType") in ("startup", "event") and j.get("mid") and ts is not None:
                recs.append((j["logType"], j["mid"], j.get("uid"), j.get("eventId") if j["logType"] == "event" else None, ts))
            continue
        m = re.match(r"^(\d+)\|(.*)$", t, re.S)
        if not m:
            continue
        try:
            b = json.loads(m.group(2))
        except ValueError:
            continue
        if not isinstance(b, dict) or not isinstance(b.get("et"), list):
            continue
        for e in b["et"]:
            ts = _ms(e.get("ett")) if isinstance(e, dict) else None
            if b.get("mid") and ts is not None:
                recs.append(("event", b["mid"], b.get("uid"), e.get("en"), ts))
    return recs


@pytest.mark.parametrize("which", ["small", "odd"])
def test_ingest_and_daily_actives(spark, request, which):
    d = request.getfixturevalue(which)
    recs = parse_lines(pd.read_parquet(os.path.join(d, "app_log.parquet")).line)
    got = collections.Counter((r.log_type, r.mid, r.uid, r.event_id, int(r.ts.timestamp() * 1000 + 0.5))
                              for r in applog.app_log_ingest(spark, d).collect())
    assert got == collections.Counter(recs)
    first = {}
    for kind, mid, uid, _, ts in recs:
        if kind != "startup":
            continue
        day = pd.Timestamp(ts, unit="ms").date()
        key = (ts, uid is None, uid or "")
        if (mid, day) not in first or key < first[(mid, day)]:
            first[(mid, day)] = key
    dau = {(r.mid, r.day): (int(r.ts.timestamp() * 1000 + 0.5), r.uid is None, r.uid or "")
           for r in applog.daily_active_devices(spark, d).collect()}
    assert dau == first


def test_marketing_totals(spark, small):
    cnt = collections.Counter()
    for raw in pd.read_parquet(os.path.join(small, "app_log.parquet")).line:
        try:
            j = json.loads(raw.strip())
        except (ValueError, AttributeError):
            continue
        if isinstance(j, dict) and j.get("logType") == "event" and j.get("eventId") in ("download", "install", "update"):
            ts = _ms(j.get("ts"))
            if ts is None:
                continue
            t = ts // 1000
            for e in range((t // 5) * 5 + 5, t + 3601, 5):
                cnt[e] += 1
    got = {int(r.window_end.timestamp()): r.events for r in applog.app_market_total(spark, small).collect()}
    assert got == dict(cnt)


def test_device_reports(spark, small):
    import datetime as dt
    day = dt.date(2024, 5, 26)
    recs = parse_lines(pd.read_parquet(os.path.join(small, "app_log.parquet")).line)
    active = collections.defaultdict(set)
    for kind, mid, _, _, ts in recs:
        if kind == "startup":
            active[mid].add(pd.Timestamp(ts, unit="ms").date())
    upto = {m: {x for x in ds if x <= day} for m, ds in active.items()}
    upto = {m: ds for m, ds in upto.items() if ds}
    first = {m: min(ds) for m, ds in upto.items()}
    last = {m: max(ds) for m, ds in upto.items()}
    mon = day - dt.timedelta(days=day.weekday())
    week = {mon + dt.timedelta(days=i) for i in range(7)}
    prev_week = {x - dt.timedelta(days=7) for x in week}
    r = applog.active_devices(spark, small, day.isoformat()).first()
    assert r.day_count == sum(day in ds for ds in active.values())
    assert r.wk_count == sum(bool(ds & week) for ds in active.values())
    assert r.mon_count == sum(any(x.month == 5 and x.year == 2024 for x in ds) for ds in active.values())
    assert applog.new_devices(spark, small, day.isoformat()).first().new_devices == sum(f == day for f in first.values())
    week_ago = day - dt.timedelta(days=7)
    assert applog.silent_devices(spark, small, day.isoformat()).first().silent_count == sum(
        first[m] == last[m] and last[m] < week_ago for m in upto)
    assert applog.churned_devices(spark, small, day.isoformat()).first().churned_count == sum(
        last[m] < week_ago for m in upto)
    assert applog.returning_devices(spark, small, day.isoformat()).first().returning_count == sum(
        bool(ds & week) and min(ds) < mon and not ds & prev_week for ds in active.values())
    ret = {x.retention_day: (x.new_count, x.retained) for x in applog.device_retention(spark, small, day.isoformat()).collect()}
    for k in (1, 2, 3):
        cohort = [m for m in upto if first[m] == day - dt.timedelta(days=k)]
        assert ret[k] == (len(cohort), sum(day in upto[m] for m in cohort))
    weeks = [week, prev_week, {x - dt.timedelta(days=14) for x in week}]
    assert applog.three_week_actives(spark, small, day.isoformat()).first().continuity_count == sum(
        all(ds & w for w in weeks) for ds in active.values())
    last7 = [day - dt.timedelta(days=i) for i in range(7)]
    def streak(ds):
        return any(all(x - dt.timedelta(days=j) in ds for j in range(3)) for x in last7[:5])
    assert applog.three_day_streaks(spark, small, day.isoformat()).first().continuity_count == sum(
        streak(ds) for ds in active.values())


def test_coupon_abuse_alert(spark, small):
    events = []
    for raw in pd.read_parquet(os.path.join(small, "app_log.parquet")).line:
        t = (raw or "").strip()
        try:
            j = json.loads(t)
        except ValueError:
            j = None
        batch = []
        if isinstance(j, dict):
            if j.get("logType") == "event":
                batch = [(j.get("mid"), j.get("uid"), j.get("eventId"), j.get("itemId"), _ms(j.get("ts")))]
        else:
            m = re.match(r"^(\d+)\|(.*)$", t, re.S)
            try:
                b = json.loads(m.group(2)) if m else None
            except ValueError:
                b = None
            if isinstance(b, dict) and isinstance(b.get("et"), list):
                batch = [(b.get("mid"), b.get("uid"), e.get("en"), (e.get("kv") or {}).get("itemId"), _ms(e.get("ett")))
                         for e in b["et"] if isinstance(e, dict)]
        for mid, uid, en, item, ts in batch:
            if mid and ts is not None:
                events.append((mid, uid, en, int(item) if str(item).isdigit() else None, ts // 1000))
    windows = collections.defaultdict(lambda: [set(), set(), set(), False])
    for mid, uid, en, item, t in events:
        for e in range((t // 6) * 6 + 6, t + 301, 6):
            w = windows[(mid, e)]
            w[2].add(en)
            if en == "coupon":
                w[0].update([uid] if uid is not None else [])
                w[1].update([item] if item is not None else [])
            w[3] = w[3] or en == "clickItem"
    want = {}
    for (mid, e), (uids, items, evs, clicked) in windows.items():
        key = (mid, e // 60 * 60)
        if len(uids) >= 3 and not clicked and (key not in want or e < want[key][0]):
            want[key] = (e, tuple(sorted(uids)), tuple(sorted(items)), tuple(sorted(evs)))
    got = {(r.mid, int(r.alert_minute.timestamp())): (int(r.window_end.timestamp()), tuple(r.uids), tuple(r.item_ids),
                                                      tuple(r.events))
           for r in applog.coupon_abuse_alert(spark, small).collect()}
    assert got == want
