"""Per-key ordered scans split into time blocks.

A window partitioned only by key sends a key's whole history to one task, which a hot key
(a click farm, a busy user) turns into the straggler of the job. These helpers partition by
key *and* time block; the value crossing a block boundary comes from a small per-block table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import join_on_keys

DEFAULT_BLOCK = 3600


def _blocked(df: DataFrame, t: str, block: int) -> DataFrame:
    return df.withColumn("_blk", F.floor(F.col(t) / block).cast("bigint"))


def previous_value(df: DataFrame, keys: Sequence[str], t: str, out: str,
                   block: int = DEFAULT_BLOCK, tiebreak: Sequence[str] = ()) -> DataFrame:
    """``out`` = the ``t`` of the previous row of the same key in ``(t, *tiebreak)`` order."""
    keys = list(keys)
    b = _blocked(df, t, block)
    inside = Window.partitionBy(*keys, "_blk").orderBy(t, *tiebreak)
    blocks = (b.groupBy(*keys, "_blk").agg(F.max(t).alias("_bmax"))
              .withColumn("_carry", F.lag("_bmax").over(Window.partitionBy(*keys).orderBy("_blk")))
              .drop("_bmax"))
    return (join_on_keys(b, blocks, [*keys, "_blk"])
            .withColumn(out, F.coalesce(F.lag(t).over(inside), F.col("_carry")))
            .drop("_blk", "_carry"))


def carry_forward_max(df: DataFrame, keys: Sequence[str], t: str, value: str, out: str,
                      block: int = DEFAULT_BLOCK) -> DataFrame:
    """``out`` = greatest non-null ``value`` over rows of the key with time ``<= t``."""
    keys = list(keys)
    b = _blocked(df, t, block)
    blocks = (b.groupBy(*keys, "_blk").agg(F.max(value).alias("_bmax"))
              .withColumn("_carry", F.max("_bmax").over(
                  Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)))
              .drop("_bmax"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(t).rangeBetween(Window.unboundedPreceding, 0)
    return (join_on_keys(b, blocks, [*keys, "_blk"])
            .withColumn(out, F.greatest(F.max(value).over(inside), F.col("_carry")))
            .drop("_blk", "_carry"))


def gap_sessions(df: DataFrame, keys: Sequence[str], t: str, gap: int, out: str = "session_start",
                 block: int = DEFAULT_BLOCK) -> DataFrame:
    """Tag rows with the start of their gap session: a row starts a session when the key's
    previous row is ``gap`` or more seconds earlier (or absent)."""
    prev = previous_value(df, keys, t, "_gprev", block)
    flagged = prev.withColumn("_gstart", F.when(
        F.col("_gprev").isNull() | (F.col(t) - F.col("_gprev") >= gap), F.col(t)))
    return carry_forward_max(flagged, keys, t, "_gstart", out, block).drop("_gprev", "_gstart")


def previous_row(df: DataFrame, keys: Sequence[str], t: str, order: Sequence[str],
                 cols: Sequence[str], out: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``out`` = struct of ``cols`` from the previous row of the key in ``(t, *order)`` order;
    ``t`` is in epoch seconds and drives the blocking."""
    keys = list(keys)
    b = _blocked(df, t, block)
    packed = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(F.col(t), *[F.col(c) for c in order])
    blocks = (b.groupBy(*keys, "_blk").agg(F.max_by(packed, rank).alias("_blast"))
              .withColumn("_carry", F.lag("_blast").over(Window.partitionBy(*keys).orderBy("_blk")))
              .drop("_blast"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(t, *order)
    return (join_on_keys(b, blocks, [*keys, "_blk"])
            .withColumn(out, F.coalesce(F.lag(packed).over(inside), F.col("_carry")))
            .drop("_blk", "_carry"))


def row_numbers(df: DataFrame, keys: Sequence[str], t: str, order: Sequence[str], out: str,
                block: int = DEFAULT_BLOCK) -> DataFrame:
    """1-based position of each row within its key in ``(t, *order)`` order: a row count per
    key and block gives each block's offset, positions inside a block come from a window."""
    keys = list(keys)
    b = _blocked(df, t, block)
    blocks = (b.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_bn"))
              .withColumn("_off", F.coalesce(F.sum("_bn").over(
                  Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)))
              .drop("_bn"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(t, *order)
    return (join_on_keys(b, blocks, [*keys, "_blk"])
            .withColumn(out, (F.col("_off") + F.row_number().over(inside)).cast("bigint"))
            .drop("_blk", "_off"))


def trailing_range(df: DataFrame, keys: Sequence[str], t: str, span: int, figures: dict[str, Column], block: int) -> DataFrame:
    """Add aggregates over the rows of the same key whose ``t`` lies from ``span`` before a row's up to the row's own, both included.

    Rows near the end of a block are copied into the next one, so that no range is cut and no key is in one task;
    ``span`` must be below ``block``."""
    assert span < block, "a range must not reach over a whole block"
    own = F.floor(F.col(t) / block).cast("bigint")
    needed_next = F.col(t) + span >= (own + 1) * block
    frame = Window.partitionBy(*keys, "_blk").orderBy(t).rangeBetween(-span, 0)
    copied = df.withColumn("_own", own).withColumn("_blk", F.explode(F.when(needed_next, F.array(own, own + 1)).otherwise(F.array(own))))
    return (copied.withColumns({name: figure.over(frame) for name, figure in figures.items()})
            .where(F.col("_own") == F.col("_blk")).drop("_own", "_blk"))


def as_of(df: DataFrame, events: DataFrame, keys: Sequence[str], t: str, cols: Sequence[str | Column], out: str, block: int) -> DataFrame:
    """``out`` = struct of ``t`` and ``cols`` from the key's latest row in ``events`` at or before a row's own ``t``; of rows that share
    that time the one with the greatest ``cols``, NULL without one. Both tables have ``keys`` and ``t``.

    The tables are put one after the other and the latest event is carried along, so no row meets more than one event,
    however many its key has."""
    found = F.struct(t, *cols)
    rows = df.withColumn("_event", F.lit(None).cast(events.select(found).schema[0].dataType))
    both = rows.unionByName(events.select(*keys, t, found.alias("_event")), allowMissingColumns=True).withColumn("_is_row", F.col("_event").isNull())
    return carry_forward_max(both, keys, t, "_event", out, block).where("_is_row").drop("_event", "_is_row")


def latest_before(df: DataFrame, events: DataFrame, keys: Sequence[str], t: str, value: str, within: int, out: str,
                  block: int = 86400) -> DataFrame:
    """``out`` = the ``value`` of the key's latest row in ``events`` from ``within`` before a row's ``t`` up to ``t``; the smallest
    number where several share that time, NULL without one."""
    last = as_of(df, events, keys, t, [(-F.col(value)).alias("_v")], "_last", block)
    return last.withColumn(out, F.when(F.col(t) - F.col(f"_last.{t}") <= within, -F.col("_last._v"))).drop("_last")
