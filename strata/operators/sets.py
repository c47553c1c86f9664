"""Positional and multiset operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import join_on_keys
from strata.session import materialize


def with_index(df: DataFrame, order: Sequence[str | Column], out: str = "index", parts: int | None = None) -> DataFrame:
    """Dense 0-based global index in ``order``: rows are range-partitioned and sorted, each
    partition's row count gives its offset (a table with one row per partition), and the index
    is the offset plus the position inside the partition. No step sees all rows at once. The ranges are
    written once: worked out again, they might lie elsewhere."""
    n = parts or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    local = materialize(ranged.withColumn("_pos", inside), "ranges")
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_off") + F.col("_pos")).cast("bigint")).drop("_part", "_pos", "_off"))


def zip_rows(left: DataFrame, right: DataFrame, left_order: Sequence[str], right_order: Sequence[str],
             pad: bool = False) -> DataFrame:
    """Pair rows by position in their own orders; with ``pad`` the shorter side is padded with
    NULLs (a full join on the position), otherwise extra rows are dropped."""
    li = with_index(left, left_order, "_i")
    ri = with_index(right, right_order, "_i")
    return li.join(ri, "_i", "full" if pad else "inner").orderBy("_i").drop("_i")


def subtract_keep_duplicates(left: DataFrame, right: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Left rows with no equal row on the right, NULLs comparing equal, left duplicates kept
    (unlike ``subtract``, which removes them, and ``exceptAll``, which cancels them one by one).
    ``on`` names the columns that are compared, all of them by default."""
    on = list(on or left.columns)
    return join_on_keys(left, right.select(*on).distinct(), on, "left_anti")


def two_level_aggregate(df: DataFrame, key: str, shard: str, value: str) -> DataFrame:
    """Greatest ``value`` within each (key, shard), summed over the shards of a key."""
    per_shard = df.groupBy(key, shard).agg(F.max(value).alias("_m"))
    return per_shard.groupBy(key).agg(F.sum("_m").alias(value))
