"""Daily warehouse summaries against plain-Python rebuilds from the change log."""

import collections
import datetime as dt
import decimal
import os

import pandas as pd
import pytest

from strata.plans import warehouse

D = decimal.Decimal


class Log:
    def __init__(self, data_dir):
        log = pd.read_parquet(os.path.join(data_dir, "db_binlog.parquet")).drop_duplicates("seq")
        log["data"] = log.data.map(dict)
        self.log = log.sort_values("seq")

    def first_inserts(self, tbl):
        out = {}
        for _, r in self.log[(self.log.tbl == tbl) & (self.log.op == "insert")].iterrows():
            out.setdefault(int(r.data["id"]), r.data)
        return out

    def latest(self, tbl, before=None):
        x = self.log[self.log.tbl == tbl]
        if before is not None:
            x = x[x.commit_ts < pd.Timestamp(before, tz="UTC")]
        out = {}
        for _, r in x.iterrows():
            out[int(r.data["id"])] = (r.op, r.data)
        return {k: v[1] for k, v in out.items() if v[0] != "delete"}


def _date(s):
    return None if s is None else dt.date.fromisoformat(s[:10])


@pytest.mark.parametrize("day", ["2024-05-20", "2024-05-06"])
def test_sku_daily(spark, small, day):
    log = Log(small)
    dday = dt.date.fromisoformat(day)
    orders, lines, pays = log.first_inserts("order_info"), log.first_inserts("order_detail"), log.latest("payment_info")
    m = collections.defaultdict(collections.Counter)
    for line in lines.values():
        if _date(line["create_time"]) == dday:
            c = m[int(line["sku_id"])]
            c["order_count"] += 1
            c["order_num"] += int(line["sku_num"])
            c["order_amount"] += D(line["order_price"]) * int(line["sku_num"])
    paid = {int(p["order_id"]) for p in pays.values() if _date(p["payment_time"]) == dday}
    ok = {o for o in paid if o in orders and _date(orders[o]["create_time"]) in (dday, dday - dt.timedelta(days=1))}
    for line in lines.values():
        if int(line["order_id"]) in ok:
            c = m[int(line["sku_id"])]
            c["payment_count"] += 1
            c["payment_num"] += int(line["sku_num"])
            c["payment_amount"] += D(line["order_price"]) * int(line["sku_num"])
    for r in log.first_inserts("order_refund_info").values():
        if _date(r["create_time"]) == dday:
            c = m[int(r["sku_id"])]
            c["refund_count"] += 1
            c["refund_num"] += int(r["refund_num"])
            c["refund_amount"] += D(r["refund_amount"])
    end = (dday + dt.timedelta(days=1)).isoformat()
    for c in log.latest("cart_info", end).values():
        if int(c["sku_num"]) > 0:
            m[int(c["sku_id"])]["cart_count"] += 1
    for f in log.latest("favor_info", end).values():
        if f["is_cancel"] == "0":
            m[int(f["sku_id"])]["favor_count"] += 1
    grades = {"1201": "appraise_good", "1202": "appraise_mid", "1203": "appraise_bad", "1204": "appraise_default"}
    for c in log.first_inserts("comment_info").values():
        if _date(c["create_time"]) == dday and c["appraise"] in grades:
            m[int(c["sku_id"])][grades[c["appraise"]]] += 1
    want = {k: v for k, v in m.items() if any(v.values())}
    got = {r.sku_id: r.asDict() for r in warehouse.sku_daily(spark, small, day).collect()}
    assert set(got) == set(want)
    for sku, measures in want.items():
        for name in warehouse.SKU_MEASURES:
            assert D(str(got[sku][name])) == D(str(measures.get(name, 0))), (sku, name)


def test_user_daily(spark, small):
    day = "2024-05-20"
    dday = dt.date.fromisoformat(day)
    log = Log(small)
    from strata.plans import applog
    logins = collections.Counter()
    for r in applog.startups(spark, small).where(f"day = DATE'{day}'").collect():
        if r.uid is not None and r.uid.strip().lstrip("-").isdigit():
            logins[int(r.uid)] += 1
    carts = collections.Counter(int(c["user_id"]) for c in log.first_inserts("cart_info").values()
                                if _date(c["create_time"]) == dday)
    orders = collections.defaultdict(lambda: [0, D(0)])
    for o in log.first_inserts("order_info").values():
        if _date(o["create_time"]) == dday:
            orders[int(o["user_id"])][0] += 1
            orders[int(o["user_id"])][1] += D(o["total_amount"])
    pays = collections.defaultdict(lambda: [0, D(0)])
    for p in log.latest("payment_info").values():
        if _date(p["payment_time"]) == dday:
            pays[int(p["user_id"])][0] += 1
            pays[int(p["user_id"])][1] += D(p["total_amount"])
    want = {u: (n, carts[u], orders[u][0], orders[u][1], pays[u][0], pays[u][1]) for u, n in logins.items()}
    got = {r.user_id: (r.login_count, r.cart_count, r.order_count, r.order_amount, r.payment_count, r.payment_amount)
           for r in warehouse.user_daily(spark, small, day).collect()}
    assert got == want


def test_coupons_promotions_trade_and_lifecycle(spark, small):
    import decimal as _decimal
    from strata.plans import reports
    day = "2024-05-20"
    dday = dt.date.fromisoformat(day)
    log = Log(small)
    entries = log.log
    cutoff = pd.Timestamp("2024-05-21", tz="UTC")
    uses = {}
    for _, r in entries[(entries.tbl == "coupon_use") & (entries.commit_ts < cutoff)].iterrows():
        cur = uses.setdefault(int(r.data["id"]), {})
        cur.update({k: v for k, v in r.data.items() if v is not None})
    got = {r.id: r for r in warehouse.fact_coupon_use(spark, small).collect()}
    assert set(got) == set(uses)
    for i, v in uses.items():
        assert got[i].coupon_status == v.get("coupon_status")
        assert (str(got[i].used_time) if got[i].used_time else None) == v.get("used_time")
    coupons = {i for i, c in log.latest("coupon_info", "2024-05-21").items() if _date(c["expire_time"]) >= dday}
    daily = {i: [0, 0, 0] for i in coupons}
    for v in uses.values():
        c = int(v["coupon_id"])
        if c in daily:
            for j, k in enumerate(["get_time", "using_time", "used_time"]):
                daily[c][j] += _date(v.get(k)) == dday
    assert {r.coupon_id: [r.get_count, r.using_count, r.used_count]
            for r in warehouse.coupon_daily(spark, small, day).collect()} == daily
    orders, lines, pays = log.first_inserts("order_info"), log.first_inserts("order_detail"), log.latest("payment_info")
    acts = {a: [0, D(0), 0, D(0)] for a in log.latest("activity_info")}
    for o, a in {(int(x["order_id"]), int(x["activity_id"])) for x in log.first_inserts("activity_order").values()}:
        if a not in acts:
            continue
        if o in orders and _date(orders[o]["create_time"]) == dday:
            acts[a][0] += 1
            acts[a][1] += D(orders[o]["total_amount"])
        for p in pays.values():
            if int(p["order_id"]) == o and _date(p["payment_time"]) == dday:
                acts[a][2] += 1
                acts[a][3] += D(p["total_amount"])
    assert {r.activity_id: [r.order_count, r.order_amount, r.payment_count, r.payment_amount]
            for r in warehouse.activity_daily(spark, small, day).collect()} == acts
    today = [x for x in lines.values() if _date(x["create_time"]) == dday]
    paid = {}
    for p in pays.values():
        if _date(p["payment_time"]) == dday:
            o = int(p["order_id"])
            paid[o] = min(paid.get(o, p["payment_time"]), p["payment_time"])
    minutes = [(pd.Timestamp(t) - pd.Timestamp(orders[o]["create_time"])).total_seconds() / 60
               for o, t in paid.items() if o in orders]
    mean = (D(sum(minutes) / len(minutes)).quantize(D("0.01"), rounding=_decimal.ROUND_HALF_UP) if minutes else None)
    r = reports.trade_summary(spark, small, day).first()
    assert r.order_lines == len(today)
    assert r.order_amount == sum(D(x["order_price"]) * int(x["sku_num"]) for x in today)
    assert r.paid_units == sum(int(x["sku_num"]) for x in lines.values() if int(x["order_id"]) in paid)
    assert r.mean_pay_minutes == mean
