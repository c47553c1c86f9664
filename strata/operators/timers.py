"""Keyed timer logic (open on an event, expire after a span, cancel or reset on another event)
evaluated in batch.

Rows of a key are cut into segments wherever two rows are at least ``span`` apart: no timer
survives such a gap, so every segment starts from an empty state and segments run in
parallel. Inside a segment the rows are folded in order by Spark's ``aggregate`` higher-order
function, which keeps the state machine in the JVM. Times are epoch microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.sequence import gap_sessions


def fold_segments(df: DataFrame, keys: Sequence[str], t_us: str, span_us: int, item: Column,
                  init: str, step: str, finish: str, block_us: int = 3_600_000_000) -> DataFrame:
    """Cut each key's rows into segments at gaps ``>= span_us`` and fold ``item`` structs,
    sorted ascending, with ``aggregate(items, init, step, finish)`` (SQL lambda bodies over
    ``acc`` and ``x``). The finish expression must return an array of output structs; the
    result has one row per output struct: ``keys`` plus the struct's fields."""
    keys = list(keys)
    tagged = gap_sessions(df, keys, t_us, span_us, out="_seg", block=block_us)
    grouped = tagged.groupBy(*keys, "_seg").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    folded = grouped.select(*keys, F.expr(
        f"aggregate(_items, {init}, (acc, x) -> {step}, acc -> {finish})").alias("_out"))
    return folded.select(*keys, F.explode("_out").alias("_o")).select(*keys, "_o.*")
