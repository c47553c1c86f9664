"""Operators against brute-force versions on small hand-built rows, including odd ones
(duplicates, ties, NULLs, block boundaries)."""

import random
from collections import Counter

from pyspark.sql import functions as F
from strata.operators.intervals import merge_intervals
from strata.operators.joins import ip_range_join, ip_to_number, salted_join
from strata.operators.ordering import running_max_before
from strata.operators.patterns import match_consecutive
from strata.operators.sequence import gap_sessions, previous_value, row_numbers
from strata.operators.topk import top_counts_per_window, top_k_per_group


def test_top_counts_per_window_drop_rows_before_they_are_sorted(spark):
    rng = random.Random(11)
    rows = [(rng.randint(0, 30), rng.choice([None, *range(60)]), rng.randint(1, 4)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "window_end int, item long, n long").coalesce(2)
    want = Counter()
    for window in range(31):
        best = sorted((-n, item is not None, item or 0) for e, item, n in rows if e == window)[:5]
        want.update((window, item if known else None, -n, rank) for rank, (n, known, item) in enumerate(best, 1))
    for held in (100, 1000, 1 << 19):  # fewer than all windows' best rows, several rounds, one round
        top = top_counts_per_window(df, "item", "n", 5, held=held)
        assert Counter(map(tuple, top.collect())) == want
    plan = top_counts_per_window(df, "item", "n", 5)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Sort") < plan.index("MapInArrow")  # the plan's first step is its last line


def test_top_k_per_group_ties(spark):
    df = spark.createDataFrame([("g", 1, 5), ("g", 2, 5), ("g", 3, 4), ("g", 4, 3), ("h", 1, 1)], "g string, id int, v int")
    dense = top_k_per_group(df, ["g"], [F.col("v").desc()], 2, ties="dense_rank").collect()
    assert sorted((r.g, r.id) for r in dense) == [("g", 1), ("g", 2), ("g", 3), ("h", 1)]
    rows = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 2).collect()
    assert sorted((r.g, r.id, r.rank) for r in rows) == [("g", 1, 1), ("g", 2, 2), ("h", 1, 1)]


def test_previous_value_across_blocks(spark):
    rows = [(1, 5), (1, 3599), (1, 3600), (1, 9000), (2, 7200), (1, 5)]
    df = spark.createDataFrame(rows, "k int, t long")
    got = sorted((r.k, r.t, -1 if r.p is None else r.p) for r in previous_value(df, ["k"], "t", "p", block=3600).collect())
    assert got == [(1, 5, -1), (1, 5, 5), (1, 3599, 5), (1, 3600, 3599), (1, 9000, 3600), (2, 7200, -1)]


def test_gap_sessions_brute_force(spark):
    rng = random.Random(3)
    rows = sorted({(rng.randint(1, 3), rng.randint(0, 20000)) for _ in range(400)})
    df = spark.createDataFrame(rows, "u int, t long")
    got = {(r.u, r.t): r.session_start for r in gap_sessions(df, ["u"], "t", 60, block=1000).collect()}
    want, last, start = {}, {}, {}
    for u, t in rows:
        if u not in last or t - last[u] >= 60:
            start[u] = t
        want[(u, t)] = start[u]
        last[u] = t
    assert got == want


def test_row_numbers_across_blocks(spark):
    rows = [(1, t, i) for i, t in enumerate([5, 5, 100, 3700, 3700, 9000, 1])]
    df = spark.createDataFrame(rows, "k int, t long, id int")
    got = sorted((r.t, r.id, r.n) for r in row_numbers(df, ["k"], "t", ["id"], "n", block=3600).collect())
    assert [x[2] for x in got] == list(range(1, 8))


def test_running_max_before(spark):
    vals = [5, 3, 9, 1, 9, 2, 12, 0]
    # The first five rows are in file a, known as 9, the others in file b, known as 4.
    rows = [(i, v, *(("a", 9, i) if i < 5 else ("b", 4, i - 5))) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "pos long, v long, _name string, _file long, _row long")
    got = {r.pos: r.m for r in running_max_before(df, "v", "m", block=3).collect()}
    assert got == {0: None, 1: 5, 2: 5, 3: 9, 4: 9, 5: 9, 6: 9, 7: 12}


def test_match_consecutive_with_block_margin(spark):
    rows = [(1, 3598, True), (1, 3599, True), (1, 3601, True), (1, 3602, False), (1, 3603, True),
            (1, 3604, True), (1, 3605, True), (1, 3605, True)]
    df = spark.createDataFrame(rows, "u int, t long, ok boolean")
    got = sorted((r.first_t, r.last_t) for r in
                 match_consecutive(df, ["u"], "t", F.col("ok"), 3, 4, block=3600).collect())
    assert got == [(3598, 3601), (3603, 3605), (3604, 3605)]


def test_merge_intervals_touching_and_nested(spark):
    rows = [(1, 0, 10), (1, 10, 20), (1, 5, 8), (1, 30, 30), (1, 30, 40), (2, 0, 0)]
    df = spark.createDataFrame(rows, "k int, s int, e int")
    tagged = merge_intervals(df, ["k"], "s", "e")
    runs = tagged.groupBy("k", "_run").agg(F.min("s").alias("a"), F.max("e").alias("b"), F.sum("_new").alias("n"))
    assert sorted((r.k, r.a, r.b, r.n) for r in runs.collect()) == [(1, 0, 20, 20), (1, 30, 40, 10), (2, 0, 0, 0)]


def test_salted_join_equals_plain(spark):
    big = spark.createDataFrame([(i % 3 if i % 5 else 0, i) for i in range(200)] + [(9, 1), (0, 1), (0, 1)], "k int, v int")
    small = spark.createDataFrame([(0, "a"), (1, "b"), (7, "z")], "k int, name string")
    for how in ("inner", "left"):
        plain = Counter(tuple(r) for r in big.join(small, "k", how).select("k", "v", "name").collect())
        salted = Counter(tuple(r) for r in salted_join(big, small, ["k"], 7, how).select("k", "v", "name").collect())
        assert plain == salted


def test_ip_range_join(spark):
    ranges = spark.createDataFrame([(0, 65536 * 3, "wide"), (200000, 200010, "narrow")], "range_start long, range_end long, p string")
    ips = spark.createDataFrame([("0.0.0.1",), ("0.3.13.64",), ("0.2.255.255",), ("1.2.3",), ("300.1.1.1",), (None,)], "ip string")
    located = ip_range_join(ips.withColumn("n", ip_to_number(F.col("ip"))).where(F.col("n").isNotNull()), "n", ranges)
    assert sorted((r.ip, r.p) for r in located.collect()) == [("0.0.0.1", "wide"), ("0.2.255.255", "wide"),
                                                              ("0.3.13.64", "narrow")]


def test_not_followed_by(spark):
    from strata.operators.patterns import not_followed_by
    rows = [(1, 10, "s"), (1, 12, "e"), (1, 20, "s"), (1, 21, "x"), (1, 22, "e"), (1, 3598, "s"), (1, 3601, "e"),
            (2, 0, "s"), (2, 100, "e")]
    df = spark.createDataFrame(rows, "u int, t long, k string")
    got = sorted((r.u, r.t, r.end_t) for r in not_followed_by(
        df, ["u"], "t", F.col("k") == "s", F.col("k") == "x", F.col("k") == "e", within=30, block=3600).collect())
    assert got == [(1, 10, 12), (1, 3598, 3601)]
