"""Advertising jobs: click-farm blacklist, clicks per province and area, recent clicks per ad."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.sequence import latest_before
from strata.operators.topk import top_k_per_group
from strata.operators.windows import sliding_counts
from strata.session import load_table
from strata.sources import logs

DAILY_LIMIT = 100


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.ad_clicks(load_table(spark, data_dir, "ad_click_log"))


def _limit_order():
    return [F.col("ts"), F.col("province").asc_nulls_last(), F.col("city").asc_nulls_last()]


def ad_click_blacklist(spark: SparkSession, data_dir: str, limit: int = DAILY_LIMIT) -> DataFrame:
    """User and ad pairs with more than ``limit`` clicks in a UTC day: clicks, passed and blocked
    counts and the time of the click that raised the single warning."""
    clicks = _clicks(spark, data_dir)
    keys = ["user_id", "ad_id", "day"]
    counts = clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias("clicks")).where(F.col("clicks") > limit)
    # Ranked before any join, so every task drops clicks beyond the limit before the shuffle.
    warned = (clicks.withColumn("_n", F.row_number().over(Window.partitionBy(*keys).orderBy(*_limit_order())))
              .where(F.col("_n") == limit + 1)
              .select(*keys, F.timestamp_seconds("ts").alias("warned_at")))
    return (counts.join(warned, keys)
            .select(*keys, "clicks", F.lit(limit).cast("bigint").alias("passed"),
                    (F.col("clicks") - limit).alias("blocked"), "warned_at"))


def passed_clicks(spark: SparkSession, data_dir: str, limit: int = DAILY_LIMIT) -> DataFrame:
    """Clicks left after the daily blacklist: the first ``limit`` clicks of each user, ad and day."""
    ranked = F.row_number().over(Window.partitionBy("user_id", "ad_id", "day").orderBy(*_limit_order()))
    return _clicks(spark, data_dir).withColumn("_n", ranked).where(F.col("_n") <= limit).drop("_n")


def ad_clicks_by_province(spark: SparkSession, data_dir: str, size: int = 3600, slide: int = 5,
                          limit: int = DAILY_LIMIT) -> DataFrame:
    """Clicks per province in sliding windows after removing clicks beyond the daily limit."""
    kept = passed_clicks(spark, data_dir, limit).where(F.col("province_norm").isNotNull())
    counts = sliding_counts(kept.withColumnRenamed("province_norm", "province_key"), ["province_key"],
                            "event_time", size, slide, out="clicks")
    return counts.select("window_end", F.col("province_key").alias("province"), "clicks")


def top_ads_by_province(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most clicked ads of each province over all clicks."""
    counts = (_clicks(spark, data_dir).where(F.col("province_norm").isNotNull())
              .groupBy(F.col("province_norm").alias("province"), "ad_id").agg(F.count(F.lit(1)).alias("clicks")))
    ranked = top_k_per_group(counts, ["province"], [F.col("clicks").desc(), F.col("ad_id")], n)
    return ranked.select("province", "ad_id", "clicks", F.col("rank").cast("int"))


def province_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased province to area, from the fixed geography table."""
    return (load_table(spark, data_dir, "city_geo")
            .groupBy(F.lower("province").alias("province_key")).agg(F.min("area").alias("area")))


def daily_top_ads_by_area(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` ads per UTC day and area, as one JSON object per day and area."""
    clicks = _clicks(spark, data_dir).where(F.col("province_norm").isNotNull())
    # The geography table is fixed-size (it does not grow with the click volume): broadcast it.
    areas = F.broadcast(province_areas(spark, data_dir))
    counts = (clicks.join(areas, clicks.province_norm == areas.province_key)
              .groupBy("day", "area", "ad_id").agg(F.count(F.lit(1)).alias("clicks")))
    best = top_k_per_group(counts, ["day", "area"], [F.col("clicks").desc(), F.col("ad_id")], n)
    doc = F.concat(F.lit("{"), F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "ad_id", "clicks"))),
        lambda x: F.concat(F.lit('"'), x["ad_id"].cast("string"), F.lit('":'), x["clicks"].cast("string"))),
        ","), F.lit("}"))
    return best.groupBy("day", "area").agg(doc.alias("ads"))


def ad_clicks_last_hour(spark: SparkSession, data_dir: str, as_of: str = "2024-05-10 12:00:00") -> DataFrame:
    """Clicks per ad and ``HH:mm`` minute during the hour before ``as_of``."""
    end = F.unix_seconds(F.lit(as_of).cast("timestamp"))
    clicks = _clicks(spark, data_dir).where((F.col("ts") >= end - 3600) & (F.col("ts") < end))
    return (clicks.groupBy("ad_id", F.date_format("event_time", "HH:mm").alias("minute"))
            .agg(F.count(F.lit(1)).alias("clicks")))


TOP_ADS_BY_PROVINCE_SQL = """
WITH c AS (SELECT lower(trim(province)) AS province, ad_id, count(*) AS clicks FROM ad_click_log
           WHERE province IS NOT NULL AND lower(trim(province)) <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad_id) AS rk FROM c)
SELECT province, ad_id, clicks, rk::INT AS rank FROM r WHERE rk <= 3
"""

AD_CLICK_BLACKLIST_SQL = """
WITH c AS (SELECT *, to_timestamp(ts)::DATE AS day,
                  row_number() OVER (PARTITION BY user_id, ad_id, to_timestamp(ts)::DATE
                                     ORDER BY ts, province NULLS LAST, city NULLS LAST) AS n,
                  count(*) OVER (PARTITION BY user_id, ad_id, to_timestamp(ts)::DATE) AS clicks
           FROM ad_click_log)
SELECT user_id, ad_id, day, clicks, 100::BIGINT AS passed, clicks - 100 AS blocked,
       make_timestamp(ts * 1000000) AS warned_at
FROM c WHERE clicks > 100 AND n = 101
"""

AD_CLICKS_BY_PROVINCE_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, to_timestamp(ts)::DATE
                                        ORDER BY ts, province NULLS LAST, city NULLS LAST) AS n
           FROM ad_click_log),
k AS (SELECT lower(trim(province)) AS province, ts FROM c
      WHERE n <= 100 AND province IS NOT NULL AND lower(trim(province)) <> ''),
w AS (SELECT province, (floor(ts / 5) * 5 + 5 * i)::BIGINT AS e FROM k, range(1, 721) r(i))
SELECT make_timestamp(e * 1000000) AS window_end, province, count(*) AS clicks FROM w GROUP BY ALL
"""

DAILY_TOP_ADS_BY_AREA_SQL = """
WITH g AS (SELECT lower(province) AS p, min(area) AS area FROM city_geo GROUP BY 1),
c AS (SELECT to_timestamp(ts)::DATE AS day, g.area, ad_id, count(*) AS clicks
      FROM ad_click_log a JOIN g ON lower(trim(a.province)) = g.p GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day, area ORDER BY clicks DESC, ad_id) AS rk FROM c)
SELECT day, area, '{' || string_agg('"' || ad_id || '":' || clicks, ',' ORDER BY rk) || '}' AS ads
FROM r WHERE rk <= 3 GROUP BY day, area
"""

AD_CLICKS_LAST_HOUR_SQL = """
SELECT ad_id, strftime(to_timestamp(ts), '%H:%M') AS minute, count(*) AS clicks FROM ad_click_log
WHERE ts >= epoch(TIMESTAMP '2024-05-10 12:00:00') - 3600 AND ts < epoch(TIMESTAMP '2024-05-10 12:00:00')
GROUP BY ALL
"""


def ad_purchase_attribution(spark: SparkSession, data_dir: str, within: int = 86400) -> DataFrame:
    """Clicks of every ad, and the purchases credited to it: those whose buyer clicked it last, at most ``within`` seconds before."""
    clicks = load_table(spark, data_dir, "ad_click_log").select("user_id", "ad_id", "ts")
    bought = load_table(spark, data_dir, "behavior_log").where(logs.norm("behavior") == "buy").select("user_id", "ts")
    credited = latest_before(bought, clicks, ["user_id"], "ts", "ad_id", within, "ad_id").where("ad_id is not null")
    sales = credited.groupBy("ad_id").agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers"))
    return (clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks")).join(sales, "ad_id", "left")
            .select("ad_id", "clicks", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("purchases", "buyers")]))


AD_PURCHASE_ATTRIBUTION_SQL = r"""
WITH buys AS (SELECT row_number() OVER () AS id, user_id, ts FROM behavior_log WHERE lower(trim(behavior)) = 'buy'),
     credited AS (SELECT b.id, b.user_id, c.ad_id FROM buys b JOIN ad_click_log c ON c.user_id = b.user_id AND c.ts BETWEEN b.ts - 86400 AND b.ts
                  QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY c.ts DESC, c.ad_id) = 1)
SELECT c.ad_id, c.clicks, coalesce(purchases, 0), coalesce(buyers, 0) FROM (SELECT ad_id, count(*) AS clicks FROM ad_click_log GROUP BY ad_id) c
LEFT JOIN (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM credited GROUP BY ad_id) s USING (ad_id)
"""
