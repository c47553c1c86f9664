"""Streaming runs equal their batch jobs, across a restart and a replayed batch."""

import glob
import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.plans import payments, streams
from strata.streaming.store import replay_as_files


def _staged(spark, data_dir, table, order, files=4):
    work = tempfile.mkdtemp(prefix="stream-test-")
    staging = replay_as_files(spark.read.parquet(os.path.join(data_dir, f"{table}.parquet")),
                              os.path.join(work, "staging"), files, order)
    parts = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))
    source = os.path.join(work, "source")
    os.makedirs(source)
    return work, parts, source


def _copy(parts, source):
    """Copy staged files in arrival order with increasing modification times (the file source
    takes files oldest first)."""
    import time
    base = int(time.time()) - 10_000
    for p in parts:
        dst = shutil.copy(p, source)
        base += 1
        os.utime(dst, (base, base))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_order_status_stream_survives_restart(spark, small):
    work, parts, source = _staged(spark, small, "order_events", ["ts", "order_id"])
    _copy(parts[:2], source)
    store_dir, ckpt = os.path.join(work, "store"), os.path.join(work, "ckpt")
    streams.order_status_stream(spark, source, store_dir, ckpt)
    _copy(parts[2:], source)
    store = streams.order_status_stream(spark, source, store_dir, ckpt)
    versions = store._versions()
    streams.order_status_stream(spark, source, store_dir, ckpt)
    assert store._versions() == versions
    assert _rows(streams.classify_orders(store.current())) == _rows(payments.order_pay_status(spark, small))


def test_daily_active_devices_stream_survives_restart(spark, small):
    from strata.plans import applog
    work, parts, source = _staged(spark, small, "app_log", ["line"])
    store_dir, ckpt = os.path.join(work, "store"), os.path.join(work, "ckpt")
    _copy(parts[:2], source)
    streams.daily_active_devices_stream(spark, source, store_dir, ckpt)
    _copy(parts[2:], source)
    store = streams.daily_active_devices_stream(spark, source, store_dir, ckpt)
    cols = ["mid", "day", "uid", "ts", "area", "os", "channel", "version"]
    assert _rows(store.current().select(*cols)) == _rows(applog.daily_active_devices(spark, small).select(*cols))


def test_sale_detail_stream_equals_batch(spark, small):
    from strata.plans import commerce
    work, parts, source = _staged(spark, small, "db_binlog", ["commit_ts", "seq"])
    _copy(parts, source)
    store = streams.sale_detail_stream(spark, source, os.path.join(small, "db_binlog.parquet"),
                                       os.path.join(work, "store"), os.path.join(work, "ckpt"))
    got = store.current().drop("_version")
    assert _rows(got) == _rows(commerce.sale_detail(spark, small).select(*got.columns))


def test_order_feed_and_daily_top_ads_streams(spark, small):
    from strata.plans import advertising, commerce
    work, parts, source = _staged(spark, small, "db_binlog", ["commit_ts", "seq"])
    _copy(parts, source)
    store = streams.order_feed_stream(spark, source, os.path.join(work, "store"), os.path.join(work, "ckpt"))
    got = store.current().drop("_version")
    assert _rows(got) == _rows(commerce.order_feed(spark, small).select(*got.columns))
    work, parts, source = _staged(spark, small, "ad_click_log", ["ts", "user_id"])
    _copy(parts[:2], source)
    streams.daily_top_ads_stream(spark, source, small, os.path.join(work, "store"), os.path.join(work, "ckpt"))
    _copy(parts[2:], source)
    docs = streams.daily_top_ads_stream(spark, source, small, os.path.join(work, "store"), os.path.join(work, "ckpt"))
    assert _rows(docs.current().drop("_version")) == _rows(advertising.daily_top_ads_by_area(spark, small))


def test_click_blacklist_stream_counts_match_batch(spark, small):
    from strata.plans import advertising
    work, parts, source = _staged(spark, small, "ad_click_log", ["ts", "user_id"])
    _copy(parts, source)
    out = streams.click_blacklist_stream(spark, source, os.path.join(work, "out"), os.path.join(work, "ckpt"))
    passed = _rows(out.where("kind = 'pass'").groupBy("user_id", "ad_id", "day").count())
    clicks = spark.read.parquet(os.path.join(small, "ad_click_log.parquet")).withColumn(
        "day", F.to_date(F.timestamp_seconds("ts")))
    want = _rows(clicks.groupBy("user_id", "ad_id", "day").agg(F.least(F.count(F.lit(1)), F.lit(100)).alias("count")))
    assert passed == want
    warned = {(r.user_id, r.ad_id, r.day) for r in out.where("kind = 'warning'").collect()}
    assert warned == {(r.user_id, r.ad_id, r.day) for r in advertising.ad_click_blacklist(spark, small).collect()}


def test_click_days_late_still_counts(spark, tmp_path):
    schema = "user_id bigint, ad_id bigint, province string, city string, ts bigint"
    first = 1714521600  # made-up clicks: two on one day, one two days later, then two more of the first day
    for times in ([0, 1], [172800], [2, 3]):
        part = spark.createDataFrame([(1, 2, "p", None, first + t) for t in times], schema).coalesce(1)
        part.write.mode("append").parquet(str(tmp_path / "source"))
    out = streams.click_blacklist_stream(spark, str(tmp_path / "source"), str(tmp_path / "out"), str(tmp_path / "ckpt"), limit=3)
    assert sorted((r.kind, str(r.day)) for r in out.collect()) == [
        ("pass", "2024-05-01")] * 3 + [("pass", "2024-05-03"), ("warning", "2024-05-01")]


# In arrival order, and shuffled inside each micro-batch (rows of a file sorted by user, not time).
@pytest.mark.parametrize("order", [["ts", "user_id"], ["_day", "user_id"]])
def test_login_burst_stream_equals_batch(spark, small, order):
    from strata.plans import logins
    logs_df = spark.read.parquet(os.path.join(small, "login_log.parquet"))
    top = logs_df.agg(F.max("ts")).first()[0]
    # A made-up closing row far in the future moves the watermark past every open timer.
    closing = spark.createDataFrame([(-1, None, "success", top + 86400)], logs_df.schema)
    work = tempfile.mkdtemp(prefix="stream-test-")
    rows = logs_df.unionByName(closing).withColumn("_day", F.floor(F.col("ts") / 86400))
    staged = replay_as_files(rows, os.path.join(work, "staging"), 4, order)
    parts = sorted(glob.glob(os.path.join(staged, "part-*.parquet")))
    source = os.path.join(work, "source")
    os.makedirs(source)
    _copy(parts, source)
    got = streams.login_burst_stream(spark, source, os.path.join(work, "out"), os.path.join(work, "ckpt"))
    assert _rows(got) == _rows(logins.login_fail_burst(spark, small))
