"""Clickstream jobs over the shop's user-behaviour log and web access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ordering import read_in_arrival_order, running_max_before, with_position
from strata.operators.sequence import gap_sessions
from strata.operators.sets import two_level_aggregate, with_index
from strata.operators.topk import top_counts_per_window
from strata.operators.windows import epoch_seconds, floor_to, range_counts, sliding_counts, tumbling_end
from strata.session import load_table, materialize
from strata.sources import logs

HOUR = 3600


def _behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.behavior(load_table(spark, data_dir, "behavior_log"))


def views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view rows: behaviour trimmed and lower-cased equal to ``pv``."""
    return _behavior(spark, data_dir).where(F.col("action") == "pv")


def hot_items(spark: SparkSession, data_dir: str, size: int = HOUR, slide: int = 300,
              n: int = 5) -> DataFrame:
    """Top ``n`` most viewed items in every ``size`` window sliding by ``slide`` seconds."""
    counts = sliding_counts(views(spark, data_dir), ["item_id"], "event_time", size, slide, out="views")
    ranked = top_counts_per_window(counts, "item_id", "views", n)
    return ranked.select("window_end", "item_id", "views", F.col("rank").cast("int"))


def page_views(spark: SparkSession, data_dir: str, size: int = HOUR) -> DataFrame:
    """Page views per tumbling window."""
    return (views(spark, data_dir).groupBy(tumbling_end("event_time", size).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("views")))


def unique_visitors(spark: SparkSession, data_dir: str, size: int = HOUR) -> DataFrame:
    """Exact distinct users with a page view per tumbling window."""
    return (views(spark, data_dir).groupBy(tumbling_end("event_time", size).alias("window_end"))
            .agg(F.count_distinct("user_id").alias("visitors")))


BITMAP_BITS = 1 << 30


def unique_visitors_approx(spark: SparkSession, data_dir: str, size: int = HOUR,
                           bits: int = BITMAP_BITS, bitmaps: bool = False) -> DataFrame:
    """Visitors per window estimated with a single-hash bitmap of ``bits`` positions.

    Each user marks position ``hash(user) mod bits``; the estimate is the number of marked
    positions, so hash collisions can only lower it. By default the marked positions are counted
    as a grouped distinct count of positions (shuffle size bounded by ``bits`` per window, not by
    the number of users); ``bitmaps=True`` builds the bitmap itself with Spark's bitmap
    aggregates in 32768-bit buckets, which pays off when windows mark most positions."""
    pos = F.pmod(F.xxhash64("user_id"), F.lit(bits)) + F.lit(1)
    marked = views(spark, data_dir).select(tumbling_end("event_time", size).alias("window_end"),
                                           pos.alias("pos"))
    if not bitmaps:
        return marked.groupBy("window_end").agg(F.count_distinct("pos").alias("visitors"))
    per_bucket = (marked.groupBy("window_end", F.bitmap_bucket_number("pos").alias("bucket"))
                  .agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("pos"))).alias("n")))
    return per_bucket.groupBy("window_end").agg(F.sum("n").cast("bigint").alias("visitors"))


def user_sessions(spark: SparkSession, data_dir: str, gap: int = 60) -> DataFrame:
    """Sessions of user behaviour closed by ``gap`` seconds of inactivity."""
    rows = _behavior(spark, data_dir).select("user_id", "item_id", "ts")
    # Identical (user, second) rows share their session, so sessionise distinct seconds only.
    seconds = rows.groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    tagged = gap_sessions(seconds, ["user_id"], "ts", gap)
    sessions = (rows.join(tagged.select("user_id", "ts", "session_start"), ["user_id", "ts"])
                .groupBy("user_id", "session_start")
                .agg(F.max("ts").alias("last"), F.count(F.lit(1)).alias("actions"),
                     F.count_distinct("item_id").alias("items")))
    return sessions.select("user_id", F.timestamp_seconds("session_start").alias("session_start"),
                           F.timestamp_seconds(F.col("last") + gap).alias("session_end"),
                           "actions", "items")


def late_row_split(spark: SparkSession, data_dir: str, delay: int = 3,
                   late_only: bool = True) -> DataFrame:
    """Rows whose time is below the watermark at their arrival (greatest earlier time minus
    ``delay``), in file order. With ``late_only=False`` every row is returned with an
    ``is_late`` flag, the main output being the rows where it is false."""
    raw = read_in_arrival_order(spark, f"{data_dir.rstrip('/')}/behavior_log.parquet")
    marked = (running_max_before(raw, "ts", "_max_before")
              .withColumn("_wm", F.col("_max_before") - delay)
              .withColumn("is_late", F.coalesce(F.col("ts") < F.col("_wm"), F.lit(False))))
    if not late_only:
        return with_position(marked, raw).select("position", "user_id", "item_id", "ts", "category_id", "behavior", "_wm", "is_late")
    return with_position(marked.where("is_late"), raw).select("position", "user_id", "item_id",
                                          F.timestamp_seconds("ts").alias("ts"),
                                          F.timestamp_seconds("_wm").alias("watermark"))


def behavior_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                    seed: int = 42) -> DataFrame:
    """Bernoulli sample of behaviour rows without replacement."""
    return (load_table(spark, data_dir, "behavior_log")
            .sample(withReplacement=False, fraction=fraction, seed=seed))


def viewers_without_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with page views and no purchase, with their view counts."""
    b = _behavior(spark, data_dir)
    viewers = b.where(F.col("action") == "pv").groupBy("user_id").agg(F.count(F.lit(1)).alias("views"))
    buyers = b.where(F.col("action") == "buy").select("user_id")
    return viewers.join(buyers, "user_id", "left_anti")


def views_before_buy(spark: SparkSession, data_dir: str, span: int = 600) -> DataFrame:
    """Interval join: every purchase with the same user's page views in the ``span`` seconds
    before it (inclusive). The equi-key is (user, time bucket) so a busy user's rows spread
    over many join tasks; each view is copied into the buckets its interval can reach."""
    b = _behavior(spark, data_dir)
    buys = (b.where(F.col("action") == "buy")
            .select("user_id", F.col("item_id").alias("buy_item"), F.col("ts").alias("buy_ts"))
            .withColumn("_bk", F.floor(F.col("buy_ts") / span).cast("bigint")))
    pvs = (b.where(F.col("action") == "pv")
           .select("user_id", F.col("item_id").alias("view_item"), F.col("ts").alias("view_ts"))
           .withColumn("_bk", F.explode(F.sequence(F.floor(F.col("view_ts") / span).cast("bigint"),
                                                   F.floor((F.col("view_ts") + span) / span).cast("bigint")))))
    pairs = buys.join(pvs, ["user_id", "_bk"]).where(
        (F.col("view_ts") >= F.col("buy_ts") - span) & (F.col("view_ts") <= F.col("buy_ts")))
    return pairs.select("user_id", "buy_item", F.timestamp_seconds("buy_ts").alias("buy_ts"),
                        "view_item", F.timestamp_seconds("view_ts").alias("view_ts"))


def user_minute_views(spark: SparkSession, data_dir: str, user_id: int = 1000000,
                      start: str = "2024-05-01 00:00:00", end: str = "2024-05-01 23:59:00") -> DataFrame:
    """A user's page views for every minute of an inclusive range, zeros included."""
    lo = F.unix_seconds(F.lit(start).cast("timestamp"))
    hi = F.unix_seconds(F.lit(end).cast("timestamp"))
    v = (views(spark, data_dir).where(F.col("user_id") == user_id)
         .where((F.col("ts") >= lo) & (F.col("ts") < hi + 60))
         .groupBy(floor_to(F.col("ts"), 60).alias("m")).agg(F.count(F.lit(1)).alias("views")))
    minutes = spark.range(1).select(F.explode(F.sequence(lo, hi, F.lit(60).cast("bigint"))).alias("m"))
    return (minutes.join(v, "m", "left")
            .select(F.timestamp_seconds("m").alias("minute"), F.coalesce("views", F.lit(0)).alias("views")))


def hot_pages(spark: SparkSession, data_dir: str, size: int = 600, slide: int = 5, delay: int = 300,
              lateness: int = 60, n: int = 3, late_output: bool = False) -> DataFrame:
    """Top ``n`` URLs per window with a watermark ``delay`` and ``lateness`` of late revisions.

    Lines are processed in file order; the watermark before a line is the greatest earlier
    event time minus ``delay``. A line still counts for windows ending after
    ``watermark - lateness``; windows that closed before it arrived miss it. With
    ``late_output=True`` the side output of lines too late for at least one window is returned.
    """
    raw = read_in_arrival_order(spark, f"{data_dir.rstrip('/')}/access_log.parquet")
    parsed = logs.access_log(raw).withColumn("t", epoch_seconds("event_time"))
    # The lines feed several scans (block maxima, change points); writing them once, with no more than
    # these need, keeps the raw log from being parsed again by each branch.
    kept = materialize(parsed.select("_name", "_file", "_row", "url", "t", *["ip", "event_time"] * late_output), "access-lines")
    marked = (running_max_before(kept, "t", "_max_before")
              .withColumn("_wm", F.col("_max_before") - delay))
    first = floor_to(F.greatest(F.col("t"), F.coalesce(F.col("_wm") - lateness, F.col("t"))), slide) + slide
    last = floor_to(F.col("t") + size, slide)
    ranged = marked.withColumn("_first", first).withColumn("_last", last)
    if late_output:
        return with_position(ranged.where(F.col("_first") > floor_to(F.col("t"), slide) + slide), raw).select(
            "position", "ip", "url", "event_time", F.timestamp_seconds("_wm").alias("watermark"),
            F.timestamp_seconds("_first").alias("first_open_window_end"))
    counts = range_counts(ranged, ["url"], "_first", "_last", slide, out="views")
    ranked = top_counts_per_window(counts, "url", "views", n)
    return ranked.select("window_end", "url", "views", F.col("rank").cast("int"))


# Reference SQL (DuckDB dialect) stating what each job returns, over tables registered as views.

HOT_ITEMS_SQL = """
WITH v AS (SELECT item_id, ts FROM behavior_log WHERE lower(trim(behavior)) = 'pv'),
w AS (SELECT item_id, (floor(ts / 300) * 300 + 300 * i)::BIGINT AS e
      FROM v, range(1, 13) r(i)),
c AS (SELECT e, item_id, count(*) AS views FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY views DESC, item_id) AS rk FROM c)
SELECT make_timestamp(e * 1000000) AS window_end, item_id, views, rk::INT AS rank FROM r WHERE rk <= 5
"""

PAGE_VIEWS_SQL = """
SELECT make_timestamp((floor(ts / 3600) * 3600 + 3600)::BIGINT * 1000000) AS window_end, count(*) AS views
FROM behavior_log WHERE lower(trim(behavior)) = 'pv' GROUP BY 1
"""

UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((floor(ts / 3600) * 3600 + 3600)::BIGINT * 1000000) AS window_end,
       count(DISTINCT user_id) AS visitors
FROM behavior_log WHERE lower(trim(behavior)) = 'pv' GROUP BY 1
"""

USER_SESSIONS_SQL = """
WITH o AS (SELECT user_id, item_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev
           FROM behavior_log),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev >= 60 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp((max(ts) + 60) * 1000000) AS session_end, count(*) AS actions,
       count(DISTINCT item_id) AS items
FROM s GROUP BY user_id, sid
"""

LATE_ROW_SPLIT_SQL = """
WITH p AS (SELECT row_number() OVER () - 1 AS position, * FROM behavior_log),
m AS (SELECT *, max(ts) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm
      FROM p)
SELECT position, user_id, item_id, make_timestamp(ts * 1000000) AS ts, make_timestamp(wm * 1000000) AS watermark
FROM m WHERE ts < wm
"""

VIEWERS_WITHOUT_PURCHASE_SQL = """
SELECT user_id, count(*) AS views FROM behavior_log WHERE lower(trim(behavior)) = 'pv'
  AND user_id NOT IN (SELECT user_id FROM behavior_log WHERE lower(trim(behavior)) = 'buy')
GROUP BY user_id
"""

VIEWS_BEFORE_BUY_SQL = """
SELECT b.user_id, b.item_id AS buy_item, make_timestamp(b.ts * 1000000) AS buy_ts,
       v.item_id AS view_item, make_timestamp(v.ts * 1000000) AS view_ts
FROM behavior_log b JOIN behavior_log v ON b.user_id = v.user_id AND v.ts BETWEEN b.ts - 600 AND b.ts
WHERE lower(trim(b.behavior)) = 'buy' AND lower(trim(v.behavior)) = 'pv'
"""

USER_MINUTE_VIEWS_SQL = """
WITH m AS (SELECT unnest(generate_series(TIMESTAMP '2024-05-01 00:00:00', TIMESTAMP '2024-05-01 23:59:00',
                                         INTERVAL 1 MINUTE)) AS minute),
v AS (SELECT make_timestamp((floor(ts / 60) * 60)::BIGINT * 1000000) AS minute, count(*) AS views
      FROM behavior_log WHERE user_id = 1000000 AND lower(trim(behavior)) = 'pv' GROUP BY 1)
SELECT m.minute, coalesce(v.views, 0) AS views FROM m LEFT JOIN v USING (minute)
"""

HOT_PAGES_SQL = """
WITH s AS (SELECT row_number() OVER () AS rn, string_split(line, ' ') AS f FROM access_log),
p AS (SELECT rn, f[7] AS url, epoch(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S'))::BIGINT AS t
      FROM s WHERE len(f) >= 7),
q AS (SELECT * FROM p WHERE t IS NOT NULL),
m AS (SELECT *, max(t) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 300 AS wm FROM q),
w AS (SELECT url, (floor(t / 5) * 5 + 5 * i)::BIGINT AS e, wm FROM m, range(1, 121) r(i)),
c AS (SELECT e, url, count(*) AS views FROM w WHERE wm IS NULL OR wm < e + 60 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY views DESC, url) AS rk FROM c)
SELECT make_timestamp(e * 1000000) AS window_end, url, views, rk::INT AS rank FROM r WHERE rk <= 3
"""


def hot_pages_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of :func:`hot_pages`: access-log lines that arrived too late for at least one
    of their windows, with the watermark at their arrival."""
    return hot_pages(spark, data_dir, late_output=True)


def access_line_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw access-log lines per routing kind (first character a letter, a digit, or other)."""
    tagged = logs.classify_lines(load_table(spark, data_dir, "access_log"))
    return tagged.groupBy("kind").agg(F.count(F.lit(1)).alias("lines"))


ACCESS_LINE_KINDS_SQL = """
SELECT CASE WHEN regexp_matches(substr(line, 1, 1), '^[a-zA-Z]$') THEN 'letter'
            WHEN regexp_matches(substr(line, 1, 1), '^[0-9]$') THEN 'number' ELSE 'other' END AS kind,
       count(*) AS lines
FROM access_log GROUP BY 1
"""


def item_weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """All viewed items of each week by views, with each item's position the week before and the item that held its position then.

    Positions come from one index over all weeks, less where the week begins, so no task has to see a whole week."""
    week = F.to_date(F.date_trunc("week", "event_time"))
    counts = views(spark, data_dir).groupBy(week.alias("week_start"), "item_id").agg(F.count(F.lit(1)).alias("views"))
    indexed = with_index(counts, ["week_start", F.col("views").desc(), "item_id"])
    begins = indexed.groupBy("week_start").agg(F.min("index").alias("begin"))
    chart = materialize(indexed.join(begins, "week_start").select("week_start", (F.col("index") - F.col("begin") + 1).alias("position"), "item_id", "views"), "weekly-chart")
    earlier = chart.select(F.date_add("week_start", 7).alias("week_start"), "position", "item_id")
    return (chart.join(earlier.withColumnRenamed("position", "previous_position"), ["week_start", "item_id"], "left")
            .join(earlier.withColumnRenamed("item_id", "previous_item"), ["week_start", "position"], "left")
            .select("week_start", "position", "item_id", "views", "previous_position", "previous_item"))


ITEM_WEEKLY_CHART_SQL = r"""
WITH v AS (SELECT CAST(date_trunc('week', to_timestamp(ts)) AS DATE) AS w, item_id, count(*) AS views FROM behavior_log WHERE lower(trim(behavior)) = 'pv' GROUP BY ALL),
     c AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY views DESC, item_id) AS position FROM v)
SELECT c.w, c.position, c.item_id, c.views, i.position, p.item_id FROM c
LEFT JOIN c i ON i.w = c.w - 7 AND i.item_id = c.item_id LEFT JOIN c p ON p.w = c.w - 7 AND p.position = c.position
"""


def daily_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per day, in the site's busiest hour, and summed over each URL's own busiest hour: what one shared server and what
    a server per URL would have to carry."""
    lines = logs.access_log(load_table(spark, data_dir, "access_log"))
    hourly = lines.groupBy("url", F.date_trunc("hour", "event_time").alias("hour")).agg(F.count(F.lit(1)).alias("n")).withColumn("day", F.to_date("hour"))
    site = hourly.groupBy("day", "hour").agg(F.sum("n").alias("n")).groupBy("day").agg(F.sum("n").alias("requests"), F.max("n").alias("site_peak"))
    return site.join(two_level_aggregate(hourly, "day", "url", "n").withColumnRenamed("n", "separate_peak"), "day")


DAILY_PEAK_LOAD_SQL = r"""
WITH l AS (SELECT string_split(line, ' ') AS f FROM access_log),
     h AS (SELECT date_trunc('hour', try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')) AS h, f[7] AS url, count(*) AS n FROM l
           WHERE len(f) >= 7 AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL GROUP BY ALL),
     u AS (SELECT day, CAST(sum(n) AS BIGINT) AS separate FROM (SELECT CAST(h AS DATE) AS day, url, max(n) AS n FROM h GROUP BY ALL) GROUP BY day),
     s AS (SELECT CAST(h AS DATE) AS day, h, sum(n) AS n FROM h GROUP BY ALL)
SELECT s.day, CAST(sum(n) AS BIGINT), CAST(max(n) AS BIGINT), any_value(separate) FROM s JOIN u USING (day) GROUP BY s.day
"""
