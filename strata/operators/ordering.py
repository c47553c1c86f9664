"""Arrival order and ordered scans over a whole table without funnelling it through one task.

Rows arrive in the order of their files' names and of their places in the file, both known from Parquet metadata.
``running_max_before`` computes, for every row, the greatest value among all earlier rows with a two-level scan:
a maximum per block of a file, a prefix over the (small) block table, then a prefix inside each block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_in_arrival_order(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files keeping ``_row`` (row index inside the file), the file's name ``_name``, and ``_file``, a number
    made from the name that stands for it in joins."""
    from strata.session import use_utc
    use_utc(spark)
    name = F.col("_metadata.file_path")
    return spark.read.parquet(path).select("*", name.alias("_name"), F.xxhash64(name).alias("_file"), F.col("_metadata.row_index").alias("_row"))


def _earlier(keys: list[str]) -> Window:
    return Window.orderBy("_name", *keys).rowsBetween(Window.unboundedPreceding, -1)


def with_position(df: DataFrame, files: DataFrame, out: str = "position") -> DataFrame:
    """0-based position of each row in arrival order. ``files`` has all rows as they were read, of which ``df`` may hold
    a few: a file's offset is the number of rows of the files before it."""
    offsets = (files.groupBy("_file").agg(F.min("_name").alias("_name"), (F.max("_row") + 1).alias("_n"))
               .select("_file", F.coalesce(F.sum("_n").over(_earlier([])), F.lit(0)).alias("_off")))
    return df.join(offsets, "_file").withColumn(out, (F.col("_off") + F.col("_row")).cast("bigint")).drop("_off")


def running_max_before(df: DataFrame, value: str, out: str, block: int = 1 << 20) -> DataFrame:
    """Greatest ``value`` over rows that arrived earlier (NULL for the first row)."""
    blocked = df.withColumn("_blk", F.floor(F.col("_row") / block).cast("bigint"))
    blocks = (blocked.groupBy("_file", "_blk").agg(F.min("_name").alias("_name"), F.max(value).alias("_bmax"))
              .select("_file", "_blk", F.max("_bmax").over(_earlier(["_blk"])).alias("_prev")))
    inside = Window.partitionBy("_file", "_blk").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (blocked.drop("_name").join(blocks, ["_file", "_blk"])
            .withColumn(out, F.greatest(F.col("_prev"), F.max(value).over(inside)))
            .drop("_blk", "_prev"))
