"""Join strategies for skewed keys and range lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(big: DataFrame, small: DataFrame, on: Sequence[str], salts: int = 100,
                how: str = "inner") -> DataFrame:
    """Equi-join that spreads every key of ``big`` over ``salts`` tasks: each big row gets a salt
    from a hash of its content, and the small side is copied once per salt. Equal to the plain
    join; only the big side may be outer-preserved (``inner`` or ``left``)."""
    assert how in ("inner", "left"), "only the salted side can be preserved"
    on = list(on)
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(salts)).cast("int"))
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [*on, "_salt"], how).drop("_salt")


def ip_to_number(ip) -> "F.Column":
    """Dotted IPv4 text to its 32-bit number; NULL unless four integers 0..255."""
    parts = F.split(F.trim(ip), r"\.")
    nums = [parts.getItem(i).try_cast("bigint") for i in range(4)]
    ok = (F.size(parts) == 4) & F.trim(ip).rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$")
    for n in nums:
        ok = ok & n.between(0, 255)
    value = nums[0] * (1 << 24) + nums[1] * (1 << 16) + nums[2] * (1 << 8) + nums[3]
    return F.when(ok, value)


def ip_range_join(df: DataFrame, ip_num: str, ranges: DataFrame, start: str = "range_start",
                  end: str = "range_end", bucket_bits: int = 16) -> DataFrame:
    """Attach the range row holding each address (ranges must not overlap). The equi-key is the
    address's top ``32 - bucket_bits`` bits: each range is copied into the blocks it spans, so the
    join is a hash join on the block plus a ``between`` check, never a cross product."""
    shift = 1 << bucket_bits
    r = ranges.withColumn("_b", F.explode(F.sequence(F.floor(F.col(start) / shift).cast("bigint"),
                                                     F.floor(F.col(end) / shift).cast("bigint"))))
    d = df.withColumn("_b", F.floor(F.col(ip_num) / shift).cast("bigint"))
    return (d.join(r, "_b").where(F.col(ip_num).between(F.col(start), F.col(end))).drop("_b"))


def pairs_within(df: DataFrame, group: str, item: str, cell: int = 200) -> DataFrame:
    """All pairs of different items that share a group, once per group: ``group, a, b`` with ``a < b``. ``df`` has each
    item of a group once.

    A group's items are dealt into heaps of about ``cell``, and every pair of heaps meets in a join cell of its own. So the pairs
    of one very large group are worked out by many tasks."""
    heaps = df.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / cell).alias("_heaps"))
    dealt = df.join(heaps, group).select(group, item, "_heaps", F.pmod(F.xxhash64(item), "_heaps").alias("_heap"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_heaps") - 1)).alias("_other")
    met = dealt.select(group, item, "_heap", other)
    left = met.select(group, F.col(item).alias("a"), F.col("_heap").alias("_i"), F.col("_other").alias("_k"))
    right = met.select(group, F.col(item).alias("b"), F.col("_other").alias("_i"), F.col("_heap").alias("_k"))
    return left.join(right, [group, "_i", "_k"]).where("a < b").select(group, "a", "b")
