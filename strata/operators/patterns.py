"""Event patterns over per-key ordered rows.

Patterns with a time limit are evaluated on overlapping time blocks instead of whole keys:
a match of rows spanning less than ``within`` seconds that starts in block ``b`` is fully
visible in block ``b`` plus the first ``within`` seconds of block ``b + 1``, so each row is
copied into its own block and, when it lies in that leading margin, the previous one. Each
match is reported by the block holding its first row only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 3600


def _overlapping_blocks(df: DataFrame, t: str, within: int, block: int) -> DataFrame:
    assert within < block, "the pattern's time limit must be shorter than a block"
    own = F.floor(F.col(t) / block).cast("bigint")
    in_margin = (F.col(t) - own * block) < within
    return (df.withColumn("_own", own)
              .withColumn("_blk", F.explode(F.when(in_margin, F.array(own, own - 1)).otherwise(F.array(own)))))


def match_consecutive(df: DataFrame, keys: Sequence[str], t: str, step: Column, n: int,
                      within: int, order: Sequence[Column] = (), block: int = DEFAULT_BLOCK) -> DataFrame:
    """Runs of ``n`` adjacent rows (in ``t`` then ``order``) that all satisfy ``step`` and whose
    last time minus first time is below ``within``. Matches overlap. Returns ``keys,
    first_t, last_t``. To ignore non-matching rows between matches, filter them out first."""
    keys = list(keys)
    b = _overlapping_blocks(df.withColumn("_ok", step), t, within, block)
    w = Window.partitionBy(*keys, "_blk").orderBy(t, *order)
    ahead = [F.lead(F.col("_ok"), i).over(w) for i in range(1, n)]
    last_t = F.lead(F.col(t), n - 1).over(w)
    m = (b.withColumn("_all", F.col("_ok") & F.coalesce(
            F.lit(True) if not ahead else _all_true(ahead), F.lit(False)))
          .withColumn("last_t", last_t)
          .where((F.col("_own") == F.col("_blk")) & F.col("_all") & F.col("last_t").isNotNull()
                 & ((F.col("last_t") - F.col(t)) < within)))
    return m.select(*keys, F.col(t).alias("first_t"), "last_t")


def _all_true(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def not_followed_by(df: DataFrame, keys: Sequence[str], t: str, start: Column, forbidden: Column, end: Column,
                    within: int, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Start rows that reach an end row of the same key within ``within`` seconds with no
    forbidden row strictly between them. Returns the start rows with ``end_t``, the time of that
    end row. Evaluated on overlapping time blocks, like :func:`match_consecutive`."""
    keys = list(keys)
    b = _overlapping_blocks(df.withColumn("_is_start", start).withColumn("_is_bad", forbidden)
                            .withColumn("_is_end", end), t, within, block)
    after = Window.partitionBy(*keys, "_blk").orderBy(t).rowsBetween(1, Window.unboundedFollowing)
    m = (b.withColumn("end_t", F.min(F.when(F.col("_is_end"), F.col(t))).over(after))
          .withColumn("_bad_t", F.min(F.when(F.col("_is_bad"), F.col(t))).over(after))
          .where((F.col("_own") == F.col("_blk")) & F.col("_is_start") & F.col("end_t").isNotNull()
                 & (F.col("end_t") - F.col(t) <= within)
                 & (F.col("_bad_t").isNull() | (F.col("_bad_t") > F.col("end_t")))))
    return m.drop("_own", "_blk", "_is_start", "_is_bad", "_is_end", "_bad_t")


def next_row(df: DataFrame, keys: Sequence[str], t: str, order: Sequence[str | Column], cols: Sequence[str], within: int, out: str = "next",
             block: int = DEFAULT_BLOCK) -> DataFrame:
    """``out`` = struct of ``cols`` from the row that follows at once in ``(t, *order)`` order within the same key, whatever
    it is; NULL when nothing follows in less than ``within`` seconds. For patterns that allow nothing in between."""
    keys = list(keys)
    after = Window.partitionBy(*keys, "_blk").orderBy(t, *order)
    follows = F.lead(F.struct(F.col(t).alias("_t"), *cols)).over(after)
    return (_overlapping_blocks(df, t, within, block).withColumn("_next", follows)
            .where(F.col("_own") == F.col("_blk"))
            .withColumn(out, F.when(F.col("_next._t") - F.col(t) < within, F.struct(*[F.col(f"_next.{c}").alias(c) for c in cols])))
            .drop("_own", "_blk", "_next"))
