"""Rank of every row within its group, also for groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPREAD = 512  # parts of each group that are ranked on their own


def with_rank(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "rank") -> DataFrame:
    """Add the row's place (from 0) among the rows with equal, non-null ``keys``. The places follow a hash of
    ``order``, so they are as good as random but the same again in every run; rows equal in
    ``order`` should be equal in all that matters. Each group is ranked in parts, and the parts' sizes
    give where each begins."""
    part = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(SPREAD)).cast("int"))
    within = Window.partitionBy(*keys, "_part")
    sizes = part.groupBy(*keys, "_part").count()
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(*keys, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin"))
    placed = part.withColumn("_place", F.row_number().over(within.orderBy(*order)) - 1)
    return (placed.join(begins, [*keys, "_part"])
            .withColumn(name, F.col("_begin") + F.col("_place")).drop("_part", "_place", "_begin"))
