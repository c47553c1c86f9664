"""The keyed store rewrites only what a batch touches, and keeps its promises on replays."""

import os
import tempfile

from pyspark.sql import functions as F

from strata.streaming.store import KeyedStore, add_measures, latest_wins, replaced


def frame(spark, rows):
    return spark.createDataFrame(rows, "day int, item int, n long")


def rows(df):
    return sorted(tuple(r) for r in df.select("day", "item", "n").collect())


def parts(path):
    return {(v, p) for v in os.listdir(path) for p in os.listdir(os.path.join(path, v)) if p.startswith("_part=")}


def test_batches_rewrite_only_their_parts_and_old_ones_go(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-test-"), "t")
    store = KeyedStore(spark, path, add_measures(["day", "item"], ["n"]), part=F.col("day"))
    assert store.current() is None
    store.upsert(frame(spark, [(1, 1, 1), (2, 1, 1)]), 0)
    store.upsert(frame(spark, [(2, 1, 5), (3, 7, 1)]), 1)
    assert ("v=1", "_part=1") not in parts(path) and rows(store.current()) == [(1, 1, 1), (2, 1, 6), (3, 7, 1)]
    before = store.current()
    store.upsert(frame(spark, [(2, 1, 5), (3, 7, 1)]), 1)  # a replay
    store.upsert(frame(spark, [(2, 2, 2)]), 2)
    assert rows(before) == [(1, 1, 1), (2, 1, 6), (3, 7, 1)]
    store.upsert(frame(spark, []), 3)
    assert rows(store.current()) == [(1, 1, 1), (2, 1, 6), (2, 2, 2), (3, 7, 1)]
    assert parts(path) == {("v=0", "_part=1"), ("v=1", "_part=3"), ("v=2", "_part=2")}
    assert rows(store.current(parts=[2])) == [(2, 1, 6), (2, 2, 2)] and store.current(parts=[9]) is None
    again = KeyedStore(spark, path, add_measures(["day", "item"], ["n"]), part=F.col("day"))
    again.upsert(frame(spark, [(1, 1, 1)]), 4)
    assert rows(again.current(parts=[1])) == [(1, 1, 2)]


def test_rules(spark):
    folder = tempfile.mkdtemp(prefix="store-test-")
    newest = KeyedStore(spark, f"{folder}/a", latest_wins(["day"], "n"))
    whole = KeyedStore(spark, f"{folder}/b", replaced(["day"]))
    for i, batch in enumerate([[(1, 1, 5), (1, 2, 4), (2, 1, 1)], [(1, 3, 2)], []]):
        newest.upsert(frame(spark, batch), i)
        whole.upsert(frame(spark, batch), i)
    assert rows(newest.current()) == [(1, 1, 5), (2, 1, 1)]
    assert rows(whole.current()) == [(1, 3, 2), (2, 1, 1)]
    empty = KeyedStore(spark, f"{folder}/c", replaced(["day"]))
    empty.upsert(frame(spark, []), 0)
    assert rows(empty.current()) == []
