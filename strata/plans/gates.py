"""Early window results and keyed gates over the behaviour log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.windows import floor_to
from strata.plans.clickstream import views
from strata.session import load_table
from strata.sources import logs


def early_window_results(spark: SparkSession, data_dir: str, size: int = 3600, every_seconds: int | None = 1,
                         every_rows: int | None = None) -> DataFrame:
    """Page views per tumbling window as an early-firing stream would publish them: a partial
    count after every ``every_seconds`` of event time that has views (or after every
    ``every_rows`` views), then the final count when the window closes.

    Returns ``window_end, firing ('early' or 'final'), fired_at, views`` where ``views`` is the
    running count at that firing. Per-second counts are pre-aggregated first, so a window's
    running sum scans at most size / every_seconds rows however many views it holds."""
    v = views(spark, data_dir).select(F.col("ts"))
    win = floor_to(F.col("ts"), size) + size
    if every_rows is not None:
        totals = v.groupBy(win.alias("e")).agg(F.count(F.lit(1)).alias("total"))
        marks = F.when(F.col("total") >= every_rows, F.sequence(F.lit(every_rows).cast("bigint"), F.col("total"),
                                                              F.lit(every_rows).cast("bigint")))
        early = totals.select("e", F.explode(marks).alias("views"))
        early = early.select("e", F.lit("early").alias("firing"), F.lit(None).cast("bigint").alias("at"), "views")
    else:
        per = (v.groupBy(win.alias("e"), (floor_to(F.col("ts"), every_seconds) + every_seconds).alias("at"))
               .agg(F.count(F.lit(1)).alias("n")))
        running = F.sum("n").over(Window.partitionBy("e").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
        early = per.select("e", F.lit("early").alias("firing"), "at", running.alias("views"))
        totals = per.groupBy("e").agg(F.sum("n").alias("total"))
    final = totals.select("e", F.lit("final").alias("firing"), F.col("e").alias("at"), F.col("total").alias("views"))
    out = early.unionByName(final)
    return out.select(F.timestamp_seconds("e").alias("window_end"), "firing",
                      F.timestamp_seconds("at").alias("fired_at"), "views")


def control_gate(spark: SparkSession, data_dir: str, control: str = "cart", data: str = "pv",
                 duration: int = 600) -> DataFrame:
    """Let a user's ``data`` rows through for ``duration`` seconds after each ``control`` row of
    that user (a cart addition opens the gate for the user's next page views).

    A range semi join: the equi-key is (user, time bucket of ``duration`` seconds) and each
    control row is copied into the two buckets its open period can touch, so the join never
    pairs a user's rows across the whole history; each passing data row appears once."""
    b = logs.behavior(load_table(spark, data_dir, "behavior_log"))
    ctl = (b.where(F.col("action") == control).select("user_id", F.col("ts").alias("opened"))
           .withColumn("_bk", F.explode(F.array(F.floor(F.col("opened") / duration).cast("bigint"),
                                                F.floor(F.col("opened") / duration).cast("bigint") + 1))))
    rows = (b.where(F.col("action") == data).select("user_id", "item_id", "category_id", "behavior", "ts")
            .withColumn("_bk", F.floor(F.col("ts") / duration).cast("bigint")))
    cond = ((rows.user_id == ctl.user_id) & (rows._bk == ctl._bk) & (rows.ts >= ctl.opened)
            & (rows.ts < ctl.opened + duration))
    return rows.join(ctl, cond, "left_semi").drop("_bk")
