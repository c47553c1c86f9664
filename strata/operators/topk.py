"""Ranking operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANKERS = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}
HELD = 1 << 19          # rows that a task holds before it drops those that can't be among the best


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    ties: str = "row_number", rank_col: str = "rank") -> DataFrame:
    """Best ``k`` rows per group. ``ties`` picks ``row_number`` (exactly k), ``rank`` or
    ``dense_rank`` (keep ties). The filter on a ranking function lets Spark plan a
    ``WindowGroupLimit`` that keeps only k candidates per group before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(rank_col, _RANKERS[ties]().over(w)).where(F.col(rank_col) <= k)


def top_counts_per_window(counts: DataFrame, key: str, count: str, k: int, window: str = "window_end", held: int = HELD) -> DataFrame:
    """The ``k`` highest counts of every window, ties to the smaller key, with their ``rank``.

    A key's count is repeated in each window that it holds for, so a task may make many times the rows that it reads.
    It drops those behind ``k`` better ones of their window as it goes, and never sorts them all."""
    columns = [window, key, count]

    def best(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches).combine_chunks()
        # Nulls come first, as in Spark's ascending order; windows and counts have none.
        order = pc.sort_indices(rows, sort_keys=[(window, "ascending"), (count, "descending"), (key, "ascending")], null_placement="at_start")
        ends = np.asarray(rows[window].cast(pa.int64()).take(order))
        begins = np.flatnonzero(np.append(True, ends[1:] != ends[:-1]))
        place = np.arange(len(ends)) - np.repeat(begins, np.diff(np.append(begins, len(ends))))
        return rows.take(order.filter(pa.array(place < k))).combine_chunks().to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= held:
                kept = best(waiting)
                waiting, rows = [kept], kept.num_rows
                if rows > held // 2:  # very many windows: these rows are left to the final ranking
                    yield kept
                    waiting, rows = [], 0
        if waiting:
            yield best(waiting)

    counts = counts.select(*columns)
    return top_k_per_group(counts.mapInArrow(run, counts.schema), [window], [F.col(count).desc(), F.col(key)], k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``k`` rows with their 1-based position (``TakeOrderedAndProject``: each task
    keeps k rows, so only k rows per task reach the final merge)."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def paginate(df: DataFrame, order: Sequence[Column], page: int, size: int) -> DataFrame:
    """Rows ``(page - 1) * size + 1 .. page * size`` in the given order."""
    return df.orderBy(*order).offset((page - 1) * size).limit(size)
