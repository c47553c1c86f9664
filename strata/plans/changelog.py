"""Table maintenance from the change log: snapshots, incremental reads, history dimensions and
daily raw-layer extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import checkpointed, load_table
from strata.sources import binlog

OPEN_END = dt.date(9999, 12, 31)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "db_binlog")


def table_snapshot(spark: SparkSession, data_dir: str, as_of: str = "2024-05-20 23:59:59") -> DataFrame:
    """State of every source table at ``as_of``: the highest-seq change per key wins, deletes
    remove the key. Replaying a change leaves the result unchanged."""
    return binlog.latest(_log(spark, data_dir), as_of=as_of).select("tbl", "id", "seq", "op", "data")


def upsert(base: DataFrame, changes: DataFrame, keys: list[str], version: str,
           delete_col: str | None = None) -> DataFrame:
    """Merge ``changes`` into ``base`` by key: the greatest version wins, rows whose winning change
    is a delete (``delete_col`` true) are removed. Idempotent: re-applying changes is a no-op."""
    both = base.unionByName(changes, allowMissingColumns=True)
    cols = [c for c in both.columns if c not in keys]
    best = both.groupBy(*keys).agg(F.max_by(F.struct(*cols), version).alias("_w")).select(*keys, "_w.*")
    return best if delete_col is None else best.where(~F.col(delete_col)).drop(delete_col)


def changes_between(spark: SparkSession, data_dir: str, begin: str = "2024-05-19 00:00:00",
                    end: str | None = "2024-05-20 00:00:00") -> DataFrame:
    """Latest change per key committed in ``(begin, end]``; deletes are kept with op ``delete``."""
    log = _log(spark, data_dir).where(F.col("commit_ts") > F.lit(begin).cast("timestamp"))
    return (binlog.latest(log, as_of=end, keep_deletes=True)
            .select("tbl", "id", "seq", "op", "commit_ts", "data"))


HISTORY_COLUMNS = ["name", "user_level", "email", "gender", "birthday"]


def _day_images(log: DataFrame, tbl: str) -> DataFrame:
    return (binlog.delivered(log, tbl, fields=tuple(HISTORY_COLUMNS)).groupBy("id", F.to_date("commit_ts").alias("day"))
            .agg(F.max_by(F.struct("op", "data"), "seq").alias("c"))
            .select("id", "day", "c.op", "c.data"))


def user_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowly changing user dimension: one version per user and commit date, each ending the day
    before the next change; a delete ends the open version without starting a new one."""
    days = _day_images(_log(spark, data_dir), "user_info")
    nxt = F.lead("day").over(Window.partitionBy("id").orderBy("day"))
    return (days.withColumn("_next", nxt).where(F.col("op") != "delete")
            .select("id", *[F.col("data")[c].alias(c) for c in HISTORY_COLUMNS],
                    F.col("day").alias("start_date"),
                    F.coalesce(F.date_sub("_next", 1), F.lit(OPEN_END)).alias("end_date")))


def scd2_merge(history: DataFrame, day_changes: DataFrame, day: str) -> DataFrame:
    """Apply one day's final images ``(id, op, <columns>)`` to a history table: close each changed
    key's open version on the day before and append the new open version (none for deletes).
    Rerunning a day is a no-op because versions already starting that day are replaced."""
    d = F.lit(day).cast("date")
    touched = day_changes.select("id").distinct()
    kept = history.where(F.col("start_date") < d)
    reopened = (kept.join(touched.withColumn("_hit", F.lit(True)), "id", "left")
                .withColumn("end_date", F.when(F.col("_hit") & (F.col("end_date") >= d), F.date_sub(d, 1))
                            .otherwise(F.col("end_date"))).drop("_hit"))
    new = (day_changes.where(F.col("op") != "delete").drop("op")
           .withColumn("start_date", d).withColumn("end_date", F.lit(OPEN_END)))
    return reopened.unionByName(new)


def user_history_by_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user history built one day at a time with :func:`scd2_merge` (equal to the full build).
    The loop is over dates only; every step is a distributed join, and the lineage is cut each
    day by a checkpoint so it does not grow with the number of days."""
    days = _day_images(_log(spark, data_dir), "user_info")
    flat = days.select("id", "day", "op", *[F.col("data")[c].alias(c) for c in HISTORY_COLUMNS])
    dates = [r[0] for r in flat.select("day").distinct().orderBy("day").collect()]
    history = spark.createDataFrame([], "id bigint, " + ", ".join(f"{c} string" for c in HISTORY_COLUMNS)
                                    + ", start_date date, end_date date")
    for d in dates:
        history = scd2_merge(history, flat.where(F.col("day") == F.lit(d)).drop("day"), d.isoformat())
        history = checkpointed(history)
    return history


NEW_ONLY = ("order_detail", "payment_info", "order_status_log", "comment_info", "order_refund_info",
            "activity_order")
NEW_AND_CHANGED = ("order_info", "user_info", "coupon_use")
FULL = ("sku_info", "cart_info", "favor_info", "coupon_info", "activity_info", "activity_rule")


def daily_extract(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Raw-layer load of one day for every source table: new rows, new and changed rows, or the
    full table, depending on the table."""
    log = binlog.delivered(_log(spark, data_dir))
    d = F.lit(day).cast("date")
    end = F.date_add(d, 1).cast("timestamp")
    upto = log.where(F.col("commit_ts") < end)
    latest = (upto.groupBy("tbl", "id").agg(F.max_by(F.struct("op", "data"), "seq").alias("c"))
              .select("tbl", "id", "c.op", "c.data"))
    today = upto.where(F.to_date("commit_ts") == d)
    new_keys = today.where(F.col("tbl").isin(*NEW_ONLY) & (F.col("op") == "insert")).select("tbl", "id")
    changed_keys = today.where(F.col("tbl").isin(*NEW_AND_CHANGED)).select("tbl", "id")
    full_keys = latest.where(F.col("tbl").isin(*FULL)).select("tbl", "id")
    keys = new_keys.unionByName(changed_keys).unionByName(full_keys).distinct()
    return (latest.join(keys, ["tbl", "id"], "left_semi").where(F.col("op") != "delete")
            .select("tbl", "id", "data", F.lit(day).alias("dt")))


TABLE_SNAPSHOT_SQL = """
SELECT tbl, id, seq, op, data FROM (
  SELECT tbl, (data['id'])::BIGINT AS id, arg_max(seq, seq) AS seq, arg_max(op, seq) AS op, arg_max(data, seq) AS data
  FROM db_binlog WHERE commit_ts <= TIMESTAMPTZ '2024-05-20 23:59:59+00' GROUP BY 1, 2)
WHERE op <> 'delete'
"""

CHANGES_BETWEEN_SQL = """
SELECT tbl, (data['id'])::BIGINT AS id, max(seq), arg_max(op, seq), arg_max(commit_ts, seq), arg_max(data, seq)
FROM db_binlog WHERE commit_ts > TIMESTAMPTZ '2024-05-19 00:00:00+00' AND commit_ts <= TIMESTAMPTZ '2024-05-20 00:00:00+00'
GROUP BY 1, 2
"""

USER_HISTORY_SCD2_SQL = """
WITH d AS (SELECT (data['id'])::BIGINT AS id, (commit_ts AT TIME ZONE 'UTC')::DATE AS day,
                  arg_max(op, seq) AS op, arg_max(data, seq) AS data
           FROM db_binlog WHERE tbl = 'user_info' GROUP BY 1, 2),
n AS (SELECT *, lead(day) OVER (PARTITION BY id ORDER BY day) AS nxt FROM d)
SELECT id, data['name'], data['user_level'], data['email'], data['gender'], data['birthday'], day AS start_date,
       coalesce(nxt - 1, DATE '9999-12-31') AS end_date
FROM n WHERE op <> 'delete'
"""
