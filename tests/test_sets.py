"""Positional and multiset operators against Python."""

from pyspark.sql import functions as F

from strata.operators.sets import subtract_keep_duplicates, two_level_aggregate, with_index, zip_rows


def test_with_index_is_dense_and_ordered(spark):
    df = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("v"))
    rows = sorted((r["index"], r["v"]) for r in with_index(df, ["v"], parts=7).collect())
    assert [i for i, _ in rows] == list(range(1000))
    assert [v for _, v in rows] == sorted(v for _, v in rows)


def test_zip_rows_with_and_without_padding(spark):
    a = spark.createDataFrame([(3,), (1,), (2,)], "x int")
    b = spark.createDataFrame([("b",), ("a",)], "y string")
    assert [tuple(r) for r in zip_rows(a, b, ["x"], ["y"]).collect()] == [(1, "a"), (2, "b")]
    assert [tuple(r) for r in zip_rows(a, b, ["x"], ["y"], pad=True).collect()] == [(1, "a"), (2, "b"), (3, None)]


def test_subtract_keeps_left_duplicates_and_matches_nulls(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    right = spark.createDataFrame([(2, None), (3, "x")], "k int, v string")
    assert sorted(tuple(r) for r in subtract_keep_duplicates(left, right).collect()) == [(1, "a"), (1, "a"), (3, "c")]


def test_two_level_aggregate(spark):
    df = spark.createDataFrame([("k", 0, 5), ("k", 0, 7), ("k", 1, 2), ("j", 0, 1)], "key string, shard int, v int")
    assert sorted(tuple(r) for r in two_level_aggregate(df, "key", "shard", "v").collect()) == [("j", 1), ("k", 9)]
