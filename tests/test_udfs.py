"""The user-defined function surface equals built-ins or plain Python."""

import pandas as pd
from pyspark.sql import functions as F

from strata.functions import udfs


def test_string_hash_matches_java(spark):
    df = spark.createDataFrame([("sensor_1",), ("",), (None,), ("é",)], "s string")
    got = [r[0] for r in df.select(udfs.string_hash("s", 10)).collect()]
    def java(s):
        h = udfs.java_string_hash(s) * 10
        return ((h + 2**31) % 2**32) - 2**31
    assert got == [java("sensor_1"), 0, None, java("é")]
    assert udfs.java_string_hash("hello") == 99162322


def test_table_function_and_sql(spark):
    udfs.register(spark)
    spark.createDataFrame([(1, "ab  cde"), (2, None)], "id int, t string").createOrReplaceTempView("lines_for_udtf")
    rows = spark.sql("SELECT id, word, length FROM lines_for_udtf, LATERAL split_words(t, ' ')").collect()
    assert sorted(tuple(r) for r in rows) == [(1, "ab", 2), (1, "cde", 3)]


def test_map_partitions_with_setup(spark):
    df = spark.range(10).repartition(3)
    out = udfs.map_partitions(df, lambda b, state: pd.DataFrame({"id": b["id"] * state}), "id long",
                              setup=lambda: 2)
    assert sorted(r.id for r in out.collect()) == [2 * i for i in range(10)]
