"""Database change log (one row per committed change with the full row image in ``data``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Day parameter boundaries are UTC; images carry ``yyyy-MM-dd HH:mm:ss`` text times.


def unique_changes(log: DataFrame) -> DataFrame:
    """One row per ``seq``: a change delivered twice repeats the whole row, so any copy will do."""
    return log.dropDuplicates(["seq"])


def delivered(log: DataFrame, tbl: str | None = None, ops: tuple[str, ...] | None = None, before=None,
              fields: tuple[str, ...] | None = None) -> DataFrame:
    """Changes as they were delivered, repeats included, with their ``id``: for results that a repeat can't change.

    ``tbl``, ``ops`` and ``before`` (commits strictly before a time) restrict them. ``fields`` narrows ``data`` to those
    values, so that a later shuffle doesn't move whole row images."""
    df = log if tbl is None else log.where(F.col("tbl") == tbl)
    if ops:
        df = df.where(F.col("op").isin(*ops))
    if before is not None:
        df = df.where(F.col("commit_ts") < F.lit(before).cast("timestamp"))
    data = F.struct(*[F.col("data")[f].alias(f) for f in fields]) if fields else F.col("data")
    return df.select("seq", "tbl", "op", "commit_ts", F.col("data")["id"].try_cast("bigint").alias("id"), data.alias("data"))


def changes(log: DataFrame, tbl: str, ops: tuple[str, ...] | None = None, before=None,
            fields: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct changes of one table, with the restrictions of :func:`delivered`."""
    return unique_changes(delivered(log, tbl, ops, before, fields))


def first_inserts(log: DataFrame, tbl: str, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Insert image per ``data.id``; when a key was inserted more than once, the lowest seq."""
    return (delivered(log, tbl, ("insert",), fields=fields)
            .groupBy("id").agg(F.min_by(F.struct("seq", "op", "commit_ts", "data"), "seq").alias("c"))
            .select("id", "c.*"))


def latest(log: DataFrame, tbl: str | None = None, as_of=None, before=None, keep_deletes: bool = False,
           fields: tuple[str, ...] | None = None) -> DataFrame:
    """Latest image per (table, id) by highest seq, as of a commit time (inclusive) or before a
    time (exclusive). Keys whose latest change is a delete are absent unless ``keep_deletes``."""
    if as_of is not None:
        log = log.where(F.col("commit_ts") <= F.lit(as_of).cast("timestamp"))
    win = (delivered(log, tbl, before=before, fields=fields).groupBy("tbl", "id")
           .agg(F.max_by(F.struct("seq", "op", "commit_ts", "data"), "seq").alias("c"))
           .select("tbl", "id", "c.*"))
    return win if keep_deletes else win.where(F.col("op") != "delete")


def field(name: str, type_: str | None = None):
    """A value of the row image, optionally cast (invalid text becomes NULL)."""
    c = F.col("data")[name]
    return c.try_cast(type_).alias(name) if type_ else c.alias(name)


def text_time(name: str):
    """A ``yyyy-MM-dd HH:mm:ss`` image time as a timestamp."""
    return F.try_to_timestamp(F.col("data")[name], F.lit("yyyy-MM-dd HH:mm:ss")).alias(name)


def money(name: str, precision: int = 16, scale: int = 2):
    return F.col("data")[name].try_cast(f"decimal({precision},{scale})").alias(name)


def versions(log: DataFrame, tbl: str, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Every change of a table that held for a while as a version of its key, valid from its commit time
    until the next one (``valid_to`` NULL for the current version). Commits may arrive out of
    order: a change that comes after one with a higher seq, or with it, never held. Of a change
    delivered twice the same rule leaves one copy."""
    later = Window.partitionBy("id").orderBy("seq").rowsBetween(1, Window.unboundedFollowing)
    held = delivered(log, tbl, fields=fields).withColumn("valid_to", F.min("commit_ts").over(later))
    return (held.where(F.col("valid_to").isNull() | (F.col("commit_ts") < F.col("valid_to")))
            .withColumn("valid_from", F.col("commit_ts")))
