"""Incremental maintenance equals a full rebuild."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from strata.plans import applog, changelog, warehouse


def _hashable(v):
    return tuple(sorted(v.items())) if isinstance(v, dict) else v


def _rows(df):
    return Counter(tuple(_hashable(v) for v in r) for r in df.collect())


def test_device_topic_roll_forward_equals_full_build(spark, small):
    day = "2024-05-20"
    prev_day = (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()
    previous = applog.device_topic(spark, small, prev_day)
    today = applog.device_days(spark, small, day).where(F.col("dt") == F.lit(day).cast("date")).select("mid", "startups")
    rolled = applog.roll_device_topic(previous, today, day)
    assert _rows(rolled) == _rows(applog.device_topic(spark, small, day))


def test_user_history_day_by_day_equals_full_build(spark, tiny):
    assert _rows(changelog.user_history_by_days(spark, tiny)) == _rows(changelog.user_history_scd2(spark, tiny))


def test_snapshot_upsert_is_idempotent(spark, tiny):
    log = spark.read.parquet(f"{tiny}/db_binlog.parquet").withColumn("id", F.col("data")["id"].try_cast("bigint"))
    changes = log.select("tbl", "id", "seq", "op", "data", (F.col("op") == "delete").alias("gone"))
    once = changelog.upsert(changes.limit(0).drop("gone"), changes, ["tbl", "id"], "seq", "gone")
    twice = changelog.upsert(once, changes, ["tbl", "id"], "seq", "gone")
    assert _rows(once) == _rows(twice)
    full = changelog.table_snapshot(spark, tiny, as_of="2030-01-01 00:00:00")
    assert _rows(once.select("tbl", "id", "seq", "op", "data")) == _rows(full)


def test_sku_topic_is_the_sum_of_all_days(spark, small):
    daily = warehouse.sku_daily_all(spark, small, until="2024-05-20").toPandas()
    recent = daily[daily.dt >= dt.date(2024, 4, 21)]
    topic = warehouse.sku_topic(spark, small, "2024-05-20").toPandas().set_index("sku_id")
    assert set(topic.index) == set(daily.sku_id) and len(topic)
    for name in warehouse.SKU_TOPIC_MEASURES:
        assert topic[f"{name}_total"].to_dict() == daily.groupby("sku_id")[name].sum().to_dict()
        sums = recent.groupby("sku_id")[name].sum()
        assert all(value == sums.get(sku, 0) for sku, value in topic[f"{name}_30"].items())


def test_accumulating_coupon_fact_day_by_day(spark, small):
    import tempfile
    from strata.plans import loads
    path = tempfile.mkdtemp(prefix="fact-") + "/coupon_use"
    log = spark.read.parquet(f"{small}/db_binlog.parquet")
    days = ["2024-05-05", "2024-05-12", "2024-05-20"]
    prev = None
    for day in days:
        full = warehouse.fact_coupon_use(spark, small, day)
        end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp")
        lo = F.lit(prev).cast("date").cast("timestamp") if prev else F.lit("1970-01-01").cast("timestamp")
        ids = (log.where((F.col("tbl") == "coupon_use") & (F.col("commit_ts") < end)
                         & (F.col("commit_ts") >= F.date_add(lo, 1 if prev else 0).cast("timestamp")))
               .select(F.col("data")["id"].try_cast("bigint").alias("id")).distinct())
        loads.merge_accumulating(spark, path, full.join(ids, "id", "left_semi"), ["id"], "get_date")
        prev = day
    stored = spark.read.parquet(path)
    assert _rows(stored.select(*full.columns)) == _rows(full)


def test_routed_app_log_tables(spark, small):
    import tempfile
    from strata.plans import loads
    out = tempfile.mkdtemp(prefix="applog-")
    loads.write_app_log_tables(spark, small, out)
    recs = applog.app_log_ingest(spark, small)
    assert spark.read.parquet(f"{out}/startup").count() == recs.where("log_type = 'startup'").count()
    assert spark.read.parquet(f"{out}/event").count() == recs.where("log_type = 'event'").count()
    assert spark.read.parquet(f"{out}/bad_lines").count() == applog.app_log_bad_lines(spark, small).count()
    stamps = spark.read.parquet(f"{out}/startup", f"{out}/event").select("ingest_ts").distinct().count()
    assert stamps == 1


def test_user_topic_roll_forward_equals_full_build(spark, small):
    day, prev = "2024-05-20", "2024-05-19"
    daily = warehouse.user_daily_all(spark, small)
    rolled = warehouse.roll_user_topic(warehouse.user_topic(spark, small, prev), daily, day)
    full = warehouse.user_topic(spark, small, day)
    assert _rows(rolled.select(*full.columns)) == _rows(full)
