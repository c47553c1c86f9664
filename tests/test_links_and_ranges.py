"""Operators that link rows or look along a key's time, against plain Python, with blocks small enough to be crossed."""

import json
import os
import random
from itertools import combinations

from pyspark.sql import functions as F

from strata.operators import components
from strata.operators.components import connected_components
from strata.operators.joins import pairs_within
from strata.operators.patterns import next_row
from strata.operators.sequence import latest_before, trailing_range
from strata.plans import applog
from strata.session import materialize


def test_components_of_texts(spark):
    links = [("b", "a"), ("c", "b"), ("é", "z"), ("z", "y"), ("x", "x")] + [(f"n{i}", f"n{i + 1}") for i in range(10, 40)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "y": "y", "z": "y", "é": "y"} | {f"n{i}": "n10" for i in range(10, 41)}


def chain_and_star():
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(200 - i, 200 + i) for i in range(9)] + [(205, 203)]
    want = {i: 0 for i in range(61)} | {i: 100 for i in range(100, 130)} | {200 + s * i: 200 - i for i in range(1, 9) for s in (1, -1)}
    return links, want | {195: 195, 205: 195, 203: 195, 197: 195}


def test_few_links_need_one_pass(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "materialize", lambda df, name: written.append(name) or materialize(df, name))
    links, want = chain_and_star()
    assert {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()} == want
    assert len(written) == 2


def test_components_of_more_links_than_a_task_holds(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS", 7)
    links, want = chain_and_star()
    assert {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()} == want


def test_account_groups(spark, tmp_path):
    # Made-up records: accounts 1-2-3 are linked through devices, 4 shares its name with a device, 5 is alone.
    uses = [("1", "m1"), ("2", "m1"), ("2", "m2"), ("3", "m2"), ("3", "m2"), ("4", "m4"), ("5", "4"), ("", "m1"), ("", "m4")]
    lines = [json.dumps({"mid": m, "uid": u, "logType": "startup", "ts": 1714550400000}) for u, m in uses]
    lines += ['1714550400000|{"mid":"m9","uid":"3","et":[{"en":"coupon","ett":"1714550400000","kv":{}}]}', "{", "x"]
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(os.path.join(tmp_path, "app_log.parquet"))
    got = sorted(tuple(r) for r in applog.account_groups(spark, str(tmp_path)).collect())
    assert got == [("1", "1", 3, 3), ("2", "1", 3, 3), ("3", "1", 3, 3), ("4", "4", 1, 1), ("5", "5", 1, 1)]


def test_pairs_within_a_large_group(spark):
    held = {1: range(40), 2: [5], 3: [7, 3]}
    got = sorted(tuple(r) for r in pairs_within(spark.createDataFrame([(g, i) for g, items in held.items() for i in items], "g int, i int"), "g", "i", cell=6).collect())
    assert got == sorted((g, *pair) for g, items in held.items() for pair in combinations(sorted(items), 2))


def series(seed, count=400):
    rng = random.Random(seed)
    return [(rng.choice([1, 1, 2]), rng.randrange(1200), rng.randrange(50)) for _ in range(count)]


def test_next_row_and_trailing_range_cross_blocks(spark):
    rows = sorted(set(series(1)))
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = {(r.k, r.t, r.v): r.next and (r.next.t, r.next.v) for r in next_row(df, ["k"], "t", ["v"], ["t", "v"], 5, block=10).collect()}
    for a, b in zip(rows, rows[1:] + [(0, 0, 0)]):
        assert got[a] == ((b[1], b[2]) if a[0] == b[0] and b[1] - a[1] < 5 else None)
    got = {(r.k, r.t, r.v): (r.n, r.least) for r in trailing_range(df, ["k"], "t", 30, {"n": F.count("v"), "least": F.min("v")}, block=40).collect()}
    for k, t, v in rows:
        near = [x for key, at, x in rows if key == k and t - 30 <= at <= t]
        assert got[k, t, v] == (len(near), min(near))


def test_latest_before(spark):
    rows, events = series(2), series(3, 90)
    got = latest_before(spark.createDataFrame(rows, "k int, t int, v int"), spark.createDataFrame(events, "k int, t int, ad int"), ["k"], "t", "ad", 20, "ad", block=50)
    want = []
    for k, t, v in rows:
        before = [(-at, ad) for key, at, ad in events if key == k and t - 20 <= at <= t]
        want.append((k, t, v, min(before)[1] if before else -1))
    assert sorted((r.k, r.t, r.v, -1 if r.ad is None else r.ad) for r in got.collect()) == sorted(want)
