"""Mobile app jobs: log ingestion, daily actives, marketing counts, coupon abuse, device reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.windows import sliding_counts, floor_to, epoch_seconds
from strata.functions.text import percent
from strata.operators.components import connected_components
from strata.session import load_table
from strata.sources import app_log

STARTUP_EXTRA = ("model", "brand", "lang", "network")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "app_log")


def app_log_ingest(spark: SparkSession, data_dir: str, route: str | None = None) -> DataFrame:
    """Parsed app records stamped with the ingestion time. ``route`` selects ``startup`` or
    ``event`` records (their own tables) or ``bad`` (quarantined raw text)."""
    parsed = app_log.parse(_lines(spark, data_dir))
    if route == "bad":
        return app_log.quarantine(parsed)
    recs = app_log.records(parsed)
    return recs if route is None else recs.where(F.col("log_type") == route)


def startups(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return app_log.startups(_lines(spark, data_dir), extra)


def daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest startup record of each device per UTC day (ties: smallest uid, NULL last)."""
    s = startups(spark, data_dir)
    first = F.min(F.struct("ts", F.col("uid").isNull().alias("_nouid"), "uid", "area", "os", "channel",
                           "version"))
    return (s.groupBy("mid", "day").agg(first.alias("r"))
            .select("mid", "day", "r.uid", "r.ts", "r.area", "r.os", "r.channel", "r.version"))


MARKETING_EVENTS = ("download", "install", "update")


def _marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    c = app_log.classify(_lines(spark, data_dir)).where(F.col("shape") == "record")
    rec = F.from_json("text", app_log.RECORD_SCHEMA)
    return (c.select(rec.alias("r"))
            .where((F.col("r.logType") == "event") & F.col("r.eventId").isin(*MARKETING_EVENTS))
            .select(F.col("r.channel").alias("channel"), F.col("r.eventId").alias("behavior"),
                    app_log.epoch_millis(F.col("r.ts")).alias("ts"))
            .where(F.col("ts").isNotNull()))


def app_market_by_channel(spark: SparkSession, data_dir: str, size: int = 3600, slide: int = 5) -> DataFrame:
    """Marketing actions (downloads, installs, updates) per channel and action in sliding windows."""
    m = _marketing(spark, data_dir).where(F.col("channel").isNotNull())
    return sliding_counts(m, ["channel", "behavior"], "ts", size, slide, out="events").select(
        "window_end", "channel", "behavior", "events")


def app_market_total(spark: SparkSession, data_dir: str, size: int = 3600, slide: int = 5) -> DataFrame:
    """All marketing actions across channels in sliding windows."""
    return sliding_counts(_marketing(spark, data_dir), [], "ts", size, slide, out="events")


def coupon_abuse_alert(spark: SparkSession, data_dir: str, size: int = 300, slide: int = 6,
                       users: int = 3) -> DataFrame:
    """Devices where ``users`` or more accounts took coupons within a window and no item was
    clicked there; one alert per device and minute (the earliest qualifying window)."""
    ev = app_log.events(_lines(spark, data_dir)).withColumn("t", epoch_seconds("ts"))
    first = floor_to(F.col("t"), slide) + slide
    ends = F.sequence(first, floor_to(F.col("t") + size, slide), F.lit(slide).cast("bigint"))
    coupons = ev.where(F.col("event_id") == "coupon")
    # Candidate windows come from coupon events alone; all other events are only expanded for
    # devices that have a candidate.
    cand = (coupons.select("mid", "uid", "item_id", F.explode(ends).alias("e"))
            .groupBy("mid", "e")
            .agg(F.array_sort(F.collect_set("uid")).alias("uids"),
                 F.array_sort(F.collect_set("item_id")).alias("item_ids"))
            .where(F.size("uids") >= users))
    activity = (ev.join(cand.select("mid").distinct(), "mid", "left_semi")
                .select("mid", "event_id", F.explode(ends).alias("e"))
                .join(cand.select("mid", "e"), ["mid", "e"], "left_semi")
                .groupBy("mid", "e")
                .agg(F.array_sort(F.collect_set("event_id")).alias("events"),
                     F.max((F.col("event_id") == "clickItem").cast("int")).alias("_clicked")))
    alerts = cand.join(activity, ["mid", "e"]).where(F.col("_clicked") == 0)
    alerts = alerts.withColumn("window_end", F.timestamp_seconds("e")).withColumn(
        "alert_minute", F.date_trunc("minute", "window_end"))
    best = alerts.groupBy("mid", "alert_minute").agg(
        F.min_by(F.struct("window_end", "uids", "item_ids", "events"), "e").alias("a"))
    return best.select("mid", "alert_minute", "a.window_end", "a.uids", "a.item_ids", "a.events")


def _day(day: str) -> Column:
    return F.lit(day).cast("date")


def device_daily(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Per device: startups that day and the sorted distinct values of each attribute."""
    s = startups(spark, data_dir, STARTUP_EXTRA).where(F.col("day") == _day(day))
    attrs = [("uid", "uids"), ("area", "areas"), ("os", "oses"), ("channel", "channels"),
             ("version", "versions"), ("model", "models"), ("brand", "brands"), ("lang", "langs"),
             ("network", "networks")]
    return (s.groupBy("mid").agg(F.count(F.lit(1)).alias("startups"),
                                 *[F.array_sort(F.collect_set(c)).alias(a) for c, a in attrs])
            .withColumn("dt", _day(day)))


def device_days(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Distinct (device, UTC date) activity with that day's startup count, up to ``day``."""
    s = startups(spark, data_dir)
    if day is not None:
        s = s.where(F.col("day") <= _day(day))
    return s.groupBy("mid", F.col("day").alias("dt")).agg(F.count(F.lit(1)).alias("startups"))


def device_topic(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Cumulative device table as of ``day``: first and last active dates, the day's startups and
    the number of active days, built from the full history."""
    d = device_days(spark, data_dir, day)
    return d.groupBy("mid").agg(
        F.min("dt").alias("first_date"), F.max("dt").alias("last_date"),
        F.coalesce(F.sum(F.when(F.col("dt") == _day(day), F.col("startups"))), F.lit(0)).cast("bigint")
        .alias("today_startups"),
        F.count(F.lit(1)).alias("active_days"))


def roll_device_topic(previous: DataFrame, today: DataFrame, day: str) -> DataFrame:
    """Roll the device table forward one day: ``previous`` is the table as of the day before,
    ``today`` the day's ``(mid, startups)``. Equals :func:`device_topic` built in full."""
    t = today.select("mid", F.col("startups").alias("_today"))
    joined = previous.join(t, "mid", "full")
    return joined.select(
        "mid",
        F.coalesce("first_date", _day(day)).alias("first_date"),
        F.when(F.col("_today").isNotNull(), _day(day)).otherwise(F.col("last_date")).alias("last_date"),
        F.coalesce("_today", F.lit(0)).cast("bigint").alias("today_startups"),
        (F.coalesce("active_days", F.lit(0)) + F.when(F.col("_today").isNotNull(), 1).otherwise(0))
        .cast("bigint").alias("active_days"))


def _monday(day: str) -> dt.date:
    d = dt.date.fromisoformat(day)
    return d - dt.timedelta(days=d.weekday())


def active_devices(spark: SparkSession, data_dir: str, day: str = "2024-05-26") -> DataFrame:
    """Devices active on the day, in its Monday-based week and in its month, with flags."""
    d = dt.date.fromisoformat(day)
    mon = _monday(day)
    month_start = d.replace(day=1)
    month_end = (month_start + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    dd = device_days(spark, data_dir).where(F.col("dt").between(F.lit(min(mon, month_start)),
                                                                F.lit(max(mon + dt.timedelta(days=6), month_end))))
    agg = dd.agg(
        F.count_distinct(F.when(F.col("dt") == F.lit(d), F.col("mid"))).alias("day_count"),
        F.count_distinct(F.when(F.col("dt").between(F.lit(mon), F.lit(mon + dt.timedelta(days=6))),
                                F.col("mid"))).alias("wk_count"),
        F.count_distinct(F.when(F.col("dt").between(F.lit(month_start), F.lit(month_end)),
                                F.col("mid"))).alias("mon_count"))
    return agg.select(F.lit(d).alias("dt"), "day_count", "wk_count", "mon_count",
                      F.lit("Y" if d.weekday() == 6 else "N").alias("is_weekend"),
                      F.lit("Y" if d == month_end else "N").alias("is_monthend"))


def new_devices(spark: SparkSession, data_dir: str, day: str = "2024-05-26") -> DataFrame:
    """Number of devices first active on the day."""
    t = device_topic(spark, data_dir, day)
    return t.agg(F.count_if(F.col("first_date") == _day(day)).alias("new_devices")).select(
        _day(day).alias("create_date"), "new_devices")


def silent_devices(spark: SparkSession, data_dir: str, day: str = "2024-05-26") -> DataFrame:
    """Devices active on a single day that lies more than seven days before the report day."""
    t = device_topic(spark, data_dir, day)
    return t.agg(F.count_if((F.col("first_date") == F.col("last_date"))
                            & (F.col("last_date") < F.date_sub(_day(day), 7))).alias("silent_count")).select(
        _day(day).alias("dt"), "silent_count")


def churned_devices(spark: SparkSession, data_dir: str, day: str = "2024-05-26") -> DataFrame:
    """Devices whose last activity is more than seven days before the report day."""
    t = device_topic(spark, data_dir, day)
    return t.agg(F.count_if(F.col("last_date") < F.date_sub(_day(day), 7)).alias("churned_count")).select(
        _day(day).alias("dt"), "churned_count")


def returning_devices(spark: SparkSession, data_dir: str, day: str = "2024-05-26") -> DataFrame:
    """Devices active this week, first seen before this week, and absent last week."""
    mon = _monday(day)
    sun = mon + dt.timedelta(days=6)
    dd = device_days(spark, data_dir, sun.isoformat())
    per = dd.groupBy("mid").agg(
        F.min("dt").alias("first"),
        F.max(F.col("dt").between(F.lit(mon), F.lit(sun)).cast("int")).alias("this_wk"),
        F.max(F.col("dt").between(F.lit(mon - dt.timedelta(days=7)), F.lit(mon - dt.timedelta(days=1)))
              .cast("int")).alias("last_wk"))
    n = per.agg(F.count_if((F.col("this_wk") == 1) & (F.col("last_wk") == 0)
                           & (F.col("first") < F.lit(mon))).alias("returning_count"))
    return n.select(_day(day).alias("dt"), F.lit(f"{mon}_{sun}").alias("wk_dt"), "returning_count")


def device_retention(spark: SparkSession, data_dir: str, day: str = "2024-05-26",
                     lags: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Share of each new-device cohort (first active ``k`` days before) active on the day."""
    t = device_topic(spark, data_dir, day)
    active = F.col("last_date") == _day(day)
    rows = []
    for k in lags:
        cohort = F.col("first_date") == F.date_sub(_day(day), k)
        rows.append(F.struct(F.lit(k).alias("k"), F.count_if(cohort).alias("n"),
                             F.count_if(cohort & active).alias("r")))
    agg = t.agg(F.array(*rows).alias("a")).select(F.explode("a").alias("x"))
    ratio = percent("x.r", "x.n")
    return agg.select(F.date_sub(_day(day), F.col("x.k")).alias("create_date"),
                      F.col("x.k").cast("int").alias("retention_day"), F.col("x.n").alias("new_count"),
                      F.col("x.r").alias("retained"), ratio.alias("ratio"))


def three_week_actives(spark: SparkSession, data_dir: str, day: str = "2024-05-26") -> DataFrame:
    """Devices active in the day's week and in each of the two weeks before."""
    mon = _monday(day)
    start = mon - dt.timedelta(days=14)
    sun = mon + dt.timedelta(days=6)
    dd = device_days(spark, data_dir).where(F.col("dt").between(F.lit(start), F.lit(sun)))
    weeks = dd.groupBy("mid").agg(F.count_distinct(F.date_trunc("week", "dt")).alias("w"))
    n = weeks.agg(F.count_if(F.col("w") == 3).alias("continuity_count"))
    return n.select(_day(day).alias("dt"), F.lit(f"{start}_{sun}").alias("wk_dt"), "continuity_count")


def three_day_streaks(spark: SparkSession, data_dir: str, day: str = "2024-05-26", run: int = 3) -> DataFrame:
    """Devices active on ``run`` consecutive dates within the last seven days."""
    d = dt.date.fromisoformat(day)
    start = d - dt.timedelta(days=6)
    dd = device_days(spark, data_dir).where(F.col("dt").between(F.lit(start), F.lit(d)))
    # Consecutive dates share ``date - position``; the window is per device over at most 7 rows.
    grp = F.date_sub("dt", F.row_number().over(Window.partitionBy("mid").orderBy("dt")).cast("int"))
    runs = dd.withColumn("g", grp).groupBy("mid", "g").agg(F.count(F.lit(1)).alias("len"))
    n = runs.where(F.col("len") >= run).agg(F.count_distinct("mid").alias("continuity_count"))
    return n.select(F.lit(d).alias("dt"), F.lit(f"{start}_{d}").alias("wk_dt"), "continuity_count")


def app_log_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the app-log ingestion: raw text of lines that gave no usable record."""
    return app_log_ingest(spark, data_dir, route="bad")


def device_topic_rolled(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """The device table as of ``day`` produced the way the daily job does it: yesterday's table
    rolled forward with today's startups."""
    prev = (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()
    today = device_days(spark, data_dir, day).where(F.col("dt") == _day(day)).select("mid", "startups")
    return roll_device_topic(device_topic(spark, data_dir, prev), today, day)


_MARKETING = """(SELECT json_extract_string(t, '$.channel') AS channel, json_extract_string(t, '$.eventId') AS behavior,
         TRY_CAST(trim(json_extract_string(t, '$.ts')) AS BIGINT) AS ts
  FROM (SELECT trim(line) AS t FROM app_log WHERE json_valid(trim(line)) AND starts_with(trim(line), '{'))
  WHERE json_extract_string(t, '$.logType') = 'event'
    AND json_extract_string(t, '$.eventId') IN ('download', 'install', 'update'))"""

APP_MARKET_TOTAL_SQL = f"""
WITH m AS (SELECT floor(ts / 1000)::BIGINT AS t FROM {_MARKETING} WHERE ts IS NOT NULL),
w AS (SELECT (floor(t / 5) * 5 + 5 * i)::BIGINT AS e FROM m, range(1, 721) r(i))
SELECT make_timestamp(e * 1000000) AS window_end, count(*) AS events FROM w GROUP BY 1
"""

APP_MARKET_BY_CHANNEL_SQL = f"""
WITH m AS (SELECT channel, behavior, floor(ts / 1000)::BIGINT AS t FROM {_MARKETING}
           WHERE ts IS NOT NULL AND channel IS NOT NULL),
w AS (SELECT channel, behavior, (floor(t / 5) * 5 + 5 * i)::BIGINT AS e FROM m, range(1, 721) r(i))
SELECT make_timestamp(e * 1000000) AS window_end, channel, behavior, count(*) AS events FROM w GROUP BY ALL
"""


def account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that belong together because they share devices, directly or through other accounts.

    One row per account: its group, named after the smallest account in it, and the group's accounts and devices.
    Coupons taken by many accounts of one group point to one person behind them."""
    records = app_log.records(app_log.parse(_lines(spark, data_dir), include_bad=False))
    # An account and a device of the same name stay apart, and accounts come first, so that one names the group.
    uses = (records.where("uid is not null and uid != ''")
            .select(F.concat(F.lit("a"), "uid").alias("a"), F.concat(F.lit("d"), "mid").alias("b")).distinct())
    nodes = connected_components(uses).withColumn("is_account", F.col("node").startswith("a"))
    sizes = nodes.groupBy("component").agg(F.count_if("is_account").alias("accounts"), F.count_if(~F.col("is_account")).alias("devices"))
    return (nodes.where("is_account").join(sizes, "component")
            .select(F.substr("node", F.lit(2)).alias("uid"), F.substr("component", F.lit(2)).alias("group_id"), "accounts", "devices"))
