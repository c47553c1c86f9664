"""Merging overlapping ranges per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(df: DataFrame, keys: Sequence[str], start: str, end: str,
                    order: Sequence[str] | None = None) -> DataFrame:
    """Tag each range with ``_run`` (the merged range it belongs to; ranges that overlap or touch
    merge) and ``_new``, the length of its part not covered by earlier ranges in ``order``
    (default: start, end). A key's ranges are scanned in one window, which holds only that
    key's ranges (one user's plays of one video)."""
    keys = list(keys)
    order = list(order or [start, end])
    w = Window.partitionBy(*keys).orderBy(*order)
    prev_max = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    tagged = (df.withColumn("_reach", prev_max)
              .withColumn("_starts", F.when(F.col("_reach").isNull() | (F.col(start) > F.col("_reach")), 1).otherwise(0))
              .withColumn("_run", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    covered_to = F.coalesce(F.col("_reach"), F.col(start))
    new = F.greatest(F.lit(0), F.col(end) - F.greatest(F.col(start), covered_to))
    return tagged.withColumn("_new", F.when(F.col("_reach").isNull(), F.col(end) - F.col(start)).otherwise(new)) \
        .drop("_reach", "_starts")
