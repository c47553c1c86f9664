"""Loading steps of the warehouse: writing routed and cleaned detail tables, daily partitions,
and accumulating facts that rewrite only the partitions a day touches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import app_log
from strata.sources.edu import FEEDS, feed
from strata.session import checkpointed, load_table
from strata.streaming.store import _exists, write_partition

EXAM_FEEDS = tuple(name for name in FEEDS if name.startswith("Qz"))


def write_app_log_tables(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Ingest the app log once and write startup records, event records and quarantined raw lines
    to their own tables (each stamped with the same ingestion time)."""
    parsed = checkpointed(app_log.parse(load_table(spark, data_dir, "app_log")))
    recs = app_log.records(parsed)
    base = out_dir.rstrip("/")
    recs.where(F.col("log_type") == "startup").write.mode("append").parquet(f"{base}/startup")
    recs.where(F.col("log_type") == "event").write.mode("append").parquet(f"{base}/event")
    app_log.quarantine(parsed).write.mode("append").parquet(f"{base}/bad_lines")


def write_exam_detail(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Clean the seventeen exam feeds into detail tables partitioned by dt and dn."""
    ods = load_table(spark, data_dir, "edu_ods")
    for name in EXAM_FEEDS:
        write_partition(feed(ods, name), f"{out_dir.rstrip('/')}/{name}", ["dt", "dn"])


def merge_accumulating(spark: SparkSession, fact_path: str, changed: DataFrame, keys: Sequence[str],
                       partition_col: str) -> None:
    """Merge rebuilt rows of changed keys into an accumulating fact stored partitioned by
    ``partition_col``: only partitions that hold a changed key (before or after the change)
    are rewritten, each with its untouched rows plus the new versions."""
    keys = list(keys)
    changed = checkpointed(changed)
    if not _exists(spark, fact_path):
        changed.write.mode("overwrite").partitionBy(partition_col).parquet(fact_path)
        return
    old = spark.read.parquet(fact_path).select(*changed.columns)
    touched_old = old.join(changed.select(*keys), keys, "left_semi").select(partition_col)
    touched = touched_old.union(changed.select(partition_col)).distinct()
    kept = (old.join(F.broadcast(touched), partition_col, "left_semi")
            .join(changed.select(*keys), keys, "left_anti"))
    rewritten = checkpointed(kept.unionByName(changed))
    (rewritten.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(fact_path))


def publish_cdc(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Publish the order tables' insert images as JSON messages under one folder per topic."""
    from strata.plans.commerce import cdc_inserts
    from strata.streaming.store import write_topics
    write_topics(cdc_inserts(spark, data_dir), out_dir)


def write_daily(df: DataFrame, path: str, partition_col: str = "dt") -> None:
    """Write a daily table into its date partition; rerunning the day replaces only that day."""
    write_partition(df, path, [partition_col])


def write_course_sales(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Clean the course, cart and payment feeds into detail tables (cart and payment bucketed by
    order id into 10 buckets) and write the wide course-sales table partitioned by dt and dn."""
    from strata.plans.members import course_sales_bucketed
    wide = course_sales_bucketed(spark, data_dir, f"{out_dir.rstrip('/')}/detail")
    write_partition(feed(load_table(spark, data_dir, "edu_ods"), "salecourse"), f"{out_dir.rstrip('/')}/detail/salecourse",
                    ["dt", "dn"])
    write_partition(wide, f"{out_dir.rstrip('/')}/wide", ["dt", "dn"])
