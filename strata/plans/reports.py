"""Commerce reports built on the warehouse's daily and cumulative tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import percent
from strata.operators.topk import top_k
from strata.plans import warehouse as wh
from strata.plans.applog import startups
from strata.session import load_table, materialize
from strata.sources import shop_db


def _d(day: str):
    return F.lit(day).cast("date")


def member_summary(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Active, new, newly paying, paying and total members with their shares."""
    daily = wh.user_daily_all(spark, data_dir).where(F.col("dt") <= _d(day))
    topic = wh.user_topic(spark, data_dir, day)
    first_pay = (daily.where(F.col("payment_count") > 0).groupBy("user_id").agg(F.min("dt").alias("fp"))
                 .agg(F.count_if(F.col("fp") == _d(day)).alias("new_paying")))
    t = topic.agg(F.count_if(F.col("last_login_date") == _d(day)).alias("active"),
                  F.count_if(F.col("first_login_date") == _d(day)).alias("new"),
                  F.count_if(F.col("payment_count") > 0).alias("paying"),
                  F.count(F.lit(1)).alias("total_members"))
    return t.crossJoin(first_pay).select(
        _d(day).alias("dt"), "active", "new", "new_paying", "paying", "total_members",
        percent("active", "total_members").alias("active_ratio"),
        percent("paying", "total_members").alias("pay_ratio"), percent("new", "active").alias("new_ratio"))


def purchase_funnel(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Visitors, cart users, ordering users and paying users of a day with step ratios; steps are
    counted independently, so a ratio can exceed 100."""
    visitors = (startups(spark, data_dir).where(F.col("day") == _d(day))
                .agg(F.count_distinct("mid").alias("visitors")))
    d = wh.user_daily(spark, data_dir, day).agg(
        F.count_if(F.col("cart_count") > 0).alias("cart_users"),
        F.count_if(F.col("order_count") > 0).alias("order_users"),
        F.count_if(F.col("payment_count") > 0).alias("payment_users"))
    return visitors.crossJoin(d).select(
        _d(day).alias("dt"), "visitors", "cart_users", "order_users", "payment_users",
        percent("cart_users", "visitors").alias("visitor_to_cart"),
        percent("order_users", "cart_users").alias("cart_to_order"),
        percent("payment_users", "order_users").alias("order_to_payment"))


def sku_top_lists(spark: SparkSession, data_dir: str, day: str = "2024-05-20", n: int = 10) -> DataFrame:
    """Top SKUs by sales, favourites, carts, refund rate and bad-review rate, plus SKU and product
    counts of the product dimension."""
    graded = F.col("appraise_good") + F.col("appraise_mid") + F.col("appraise_bad") + F.col("appraise_default")
    per = materialize(wh.sku_totals(spark, data_dir, day).select(
        "sku_id", "payment_num", "favor_count", "cart_count", F.col("refund_count_30").alias("refund_30"),
        F.col("payment_num_30").alias("payment_30"), F.col("appraise_bad").alias("bad"), graded.alias("graded")), "sku-totals")
    lists = {
        "top_selling": F.col("payment_num").cast("double"),
        "top_favourited": F.col("favor_count").cast("double"),
        "top_carted": F.col("cart_count").cast("double"),
        "top_refund_rate": F.try_divide(F.col("refund_30").cast("double"), F.col("payment_30")),
        "top_bad_review": F.try_divide(F.col("bad").cast("double"), F.col("graded")),
    }
    out = None
    for name, value in lists.items():
        best = top_k(per.select("sku_id", value.alias("value")).where(F.col("value") > 0),
                     [F.col("value").desc(), F.col("sku_id")], n)
        part = best.select(F.lit(name).alias("list"), F.col("rank").cast("int"), "sku_id", "value",
                           F.lit(None).cast("bigint").alias("value2"))
        out = part if out is None else out.unionByName(part)
    dims = wh.dim_sku(spark, data_dir, day).agg(F.count(F.lit(1)).cast("double").alias("value"),
                                                F.count_distinct("spu_id").alias("value2"))
    counts = dims.select(F.lit("counts").alias("list"), F.lit(0).alias("rank"),
                         F.lit(None).cast("bigint").alias("sku_id"), "value", "value2")
    return out.unionByName(counts)


def trade_summary(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Daily order and payment summary: lines, amounts, buyers, payers, units and the mean
    minutes from order to payment."""
    log = load_table(spark, data_dir, "db_binlog")
    lines = shop_db.order_lines(log)
    orders = shop_db.orders(log).select(F.col("id").alias("order_id"), "user_id", "create_time")
    today_lines = lines.where(F.to_date("create_time") == _d(day)).join(orders.drop("create_time"), "order_id")
    o = today_lines.agg(F.count(F.lit(1)).alias("order_lines"),
                        F.coalesce(F.sum(F.col("order_price") * F.col("sku_num")), F.lit(0)).cast(wh.AMOUNT)
                        .alias("order_amount"),
                        F.count_distinct("user_id").alias("order_users"))
    pays = shop_db.payments(log).where(F.to_date("payment_time") == _d(day))
    p = pays.agg(F.count(F.lit(1)).alias("payments"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast(wh.AMOUNT).alias("payment_amount"),
                 F.count_distinct("user_id").alias("payers"))
    paid_orders = pays.groupBy("order_id").agg(F.min("payment_time").alias("payment_time"))
    units = (lines.join(paid_orders.select("order_id"), "order_id")
             .agg(F.coalesce(F.sum("sku_num"), F.lit(0)).cast("bigint").alias("paid_units")))
    minutes = (paid_orders.join(orders, "order_id")
               .agg(F.round(F.avg((F.unix_seconds("payment_time") - F.unix_seconds("create_time"))
                                  .cast("decimal(20,0)") / 60), 2).cast("decimal(10,2)").alias("mean_pay_minutes")))
    return (o.crossJoin(p).crossJoin(units).crossJoin(minutes)
            .select(_d(day).alias("dt"), "order_lines", "order_amount", "order_users", "payments",
                    "payment_amount", "payers", "paid_units", "mean_pay_minutes"))


def brand_repurchase(spark: SparkSession, data_dir: str, month: str = "2024-05") -> DataFrame:
    """Per brand and top category in a month: buyers with one, two and three or more orders and
    the repeat ratios."""
    p = wh.purchase_daily_all(spark, data_dir).where(F.date_format("dt", "yyyy-MM") == month)
    per_user = p.groupBy("user_id", "tm_id", "category1_id").agg(F.sum("order_count").alias("orders"))
    agg = per_user.groupBy("tm_id", "category1_id").agg(
        F.count_if(F.col("orders") >= 1).alias("buy_once"), F.count_if(F.col("orders") >= 2).alias("buy_twice"),
        F.count_if(F.col("orders") >= 3).alias("buy_thrice"))
    return agg.select(F.lit(month).alias("stat_mn"), "tm_id", "category1_id", "buy_once", "buy_twice",
                      "buy_thrice", percent("buy_twice", "buy_once").alias("twice_ratio"),
                      percent("buy_thrice", "buy_once").alias("thrice_ratio"))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers by the week of their first payment: how many pay again in each later week, and how much. Weeks without
    a payment have a row too, up to the last week with any."""
    paid = shop_db.payments(load_table(spark, data_dir, "db_binlog")).where("user_id is not null and payment_time is not null")
    weekly = materialize(paid.groupBy("user_id", F.to_date(F.date_trunc("week", "payment_time")).alias("week")).agg(
        F.sum(F.coalesce("total_amount", F.lit(0))).alias("amount")), "weekly-payments")
    first = weekly.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active = weekly.join(first, "user_id").groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("payers"), F.sum("amount").alias("amount"))
    # As many rows as there are weeks, each with the weeks after it.
    last = weekly.agg(F.max("week")).first()[0]
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("cohort_week", "cohort_size", F.explode(F.sequence(F.lit(0), (F.datediff(F.lit(last).cast("date"), "cohort_week") / 7).cast("int"))).alias("weeks_later"))
    return grid.join(active, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week", "weeks_later", "cohort_size", F.coalesce("payers", F.lit(0)).alias("payers"), F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"))


COHORT_REVENUE_SQL = r"""
WITH c AS (SELECT * FROM db_binlog WHERE tbl = 'payment_info' QUALIFY row_number() OVER (PARTITION BY data['id'] ORDER BY seq DESC) = 1),
     p AS (SELECT TRY_CAST(data['user_id'] AS BIGINT) AS u, CAST(date_trunc('week', try_strptime(data['payment_time'], '%Y-%m-%d %H:%M:%S')) AS DATE) AS w,
                  coalesce(TRY_CAST(data['total_amount'] AS DECIMAL(16, 2)), 0) AS a FROM c WHERE op <> 'delete'),
     v AS (SELECT * FROM p WHERE u IS NOT NULL AND w IS NOT NULL), f AS (SELECT u, min(w) AS c FROM v GROUP BY u),
     s AS (SELECT c, count(*) AS n FROM f GROUP BY c), k AS (SELECT c, n, unnest(range(0, (SELECT max(w) FROM v) - c + 1, 7)) // 7 AS k FROM s)
SELECT k.c, CAST(k.k AS INT), k.n, count(DISTINCT v.u), coalesce(sum(a), 0) FROM k LEFT JOIN (v JOIN f USING (u)) v ON v.c = k.c AND v.w = k.c + CAST(k.k * 7 AS INT) GROUP BY ALL
"""
