"""Commerce warehouse: dimensions, transaction and accumulating facts, daily summaries per
subject (user, SKU, coupon, promotion, purchase) and cumulative topic tables.

Daily summaries are computed for all dates in one pass (grouped by date) so cumulative tables
over many days need no loop; the single-day jobs select one date of them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.sequence import as_of
from strata.plans.applog import startups
from strata.session import load_table
from strata.sources import binlog, shop_db
from strata.sources.binlog import field, money, text_time

AMOUNT = "decimal(18,2)"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "db_binlog")


def _d(day: str) -> Column:
    return F.lit(day).cast("date")


def _next_day(day: str) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()


# ---------------------------------------------------------------- dimensions

def dim_sku(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Product dimension: each SKU with product, brand and three category levels, as of the day."""
    return shop_db.skus(_log(spark, data_dir), before=_next_day(day))


def dim_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion dimension: each promotion with its rules, one row per rule."""
    log = _log(spark, data_dir)
    info = binlog.latest(log, "activity_info").select(
        F.col("id").alias("activity_id"), field("activity_name"), field("activity_type"),
        text_time("start_time"), text_time("end_time"))
    rules = binlog.latest(log, "activity_rule").select(
        F.col("id").alias("rule_id"), field("activity_id", "bigint"), money("condition_amount"),
        field("condition_num", "bigint"), money("benefit_amount"), field("benefit_level", "bigint"))
    return info.join(rules, "activity_id").select(
        "activity_id", "activity_name", "activity_type", "start_time", "end_time", "rule_id",
        "condition_amount", "condition_num", "benefit_amount", "benefit_level")


def dim_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province dimension with region names; provinces of an unknown region are kept."""
    p = load_table(spark, data_dir, "nation").select(
        F.col("n_nationkey").cast("int").alias("province_id"), F.col("n_name").alias("province_name"),
        F.col("n_regionkey").cast("int").alias("region_id"))
    r = load_table(spark, data_dir, "region").select(F.col("r_regionkey").cast("int").alias("region_id"),
                                                     F.col("r_name").alias("region_name"))
    return p.join(r, "region_id", "left").select("province_id", "province_name", "region_id", "region_name")


# ---------------------------------------------------------------- facts

def fact_order_detail(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Order lines created on the day with the order's user and province and the line amount."""
    log = _log(spark, data_dir)
    lines = shop_db.order_lines(log).where(F.to_date("create_time") == _d(day))
    orders = shop_db.orders(log).select(F.col("id").alias("order_id"), "user_id", "province_id")
    return lines.join(orders, "order_id").select(
        "id", "order_id", "user_id", "sku_id", "sku_name", "order_price", "sku_num",
        (F.col("order_price") * F.col("sku_num")).cast(AMOUNT).alias("amount"), "province_id",
        "create_time", _d(day).alias("dt"))


def fact_payment(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Payments made on the day with the paid order's province."""
    log = _log(spark, data_dir)
    pays = shop_db.payments(log).where(F.to_date("payment_time") == _d(day))
    orders = shop_db.orders(log).select(F.col("id").alias("order_id"), "province_id")
    return pays.join(orders, "order_id", "left").select(
        "id", "out_trade_no", "order_id", "user_id", "total_amount", "payment_type", "payment_time",
        "province_id", _d(day).alias("dt"))


STATUS_TIMES = {"1002": "payment_time", "1003": "cancel_time", "1004": "finish_time",
                "1005": "refund_time", "1006": "refund_finish_time"}


def fact_order_lifecycle(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Accumulating order fact: latest order attributes and the first time each status was
    reached, with the order's promotion."""
    log = _log(spark, data_dir)
    before = _next_day(day)
    o = binlog.latest(log, "order_info", before=before, fields=("order_status", "user_id", "province_id", "total_amount", "create_time")).select(
        "id", field("order_status"), field("user_id", "bigint"), field("province_id", "int"),
        money("total_amount"), text_time("create_time"))
    st = (binlog.delivered(log, "order_status_log", before=before)
          .select(F.col("data")["order_id"].try_cast("bigint").alias("id"),
                  F.col("data")["order_status"].alias("s"), text_time("operate_time"))
          .where(F.col("s").isin(*STATUS_TIMES))
          .groupBy("id").pivot("s", list(STATUS_TIMES)).agg(F.min("operate_time")))
    for code, name in STATUS_TIMES.items():
        st = st.withColumnRenamed(code, name)
    act = (binlog.delivered(log, "activity_order", before=before)
           .groupBy(F.col("data")["order_id"].try_cast("bigint").alias("id"))
           .agg(F.min(F.col("data")["activity_id"].try_cast("bigint")).alias("activity_id")))
    return o.join(st, "id", "left").join(act, "id", "left").select(
        "id", "order_status", "user_id", "province_id", "total_amount", "create_time", *STATUS_TIMES.values(),
        "activity_id")


COUPON_USE_FIELDS = [("coupon_id", "bigint"), ("user_id", "bigint"), ("order_id", "bigint"),
                     ("coupon_status", None), ("get_time", "ts"), ("using_time", "ts"), ("used_time", "ts")]


def coupon_uses(log: DataFrame, before: str) -> DataFrame:
    """Coupon uses merged per id: each field takes its value from the newest change that set it."""
    ch = binlog.delivered(log, "coupon_use", before=before)
    aggs = [F.max_by(F.col("data")[c], F.when(F.col("data")[c].isNotNull(), F.col("seq"))).alias(c)
            for c, _ in COUPON_USE_FIELDS]
    merged = ch.groupBy("id").agg(*aggs)
    cols = []
    for c, t in COUPON_USE_FIELDS:
        if t == "ts":
            cols.append(F.try_to_timestamp(F.col(c), F.lit("yyyy-MM-dd HH:mm:ss")).alias(c))
        elif t:
            cols.append(F.col(c).try_cast(t).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select("id", *cols)


def fact_coupon_use(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Accumulating coupon-use fact: claim, use and payment times, newest non-null value winning."""
    return coupon_uses(_log(spark, data_dir), _next_day(day)).withColumn("get_date", F.to_date("get_time"))


# ---------------------------------------------------------------- daily summaries (all dates)

def _login_days(spark: SparkSession, data_dir: str) -> DataFrame:
    s = startups(spark, data_dir)
    return (s.select(F.col("uid").try_cast("bigint").alias("user_id"), F.col("day").alias("dt"))
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id", "dt").agg(F.count(F.lit(1)).alias("login_count")))


def user_daily_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and date with logins: logins, cart additions, orders and payments with amounts."""
    log = _log(spark, data_dir)
    logins = _login_days(spark, data_dir)
    carts = (shop_db.inserted(log, "cart_info", "user_id", "create_time")
             .select(F.col("data")["user_id"].try_cast("bigint").alias("user_id"),
                     F.to_date(text_time("create_time")).alias("dt"))
             .groupBy("user_id", "dt").agg(F.count(F.lit(1)).alias("cart_count")))
    orders = (shop_db.orders(log).groupBy("user_id", F.to_date("create_time").alias("dt"))
              .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("order_amount")))
    pays = (shop_db.payments(log).groupBy("user_id", F.to_date("payment_time").alias("dt"))
            .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("total_amount").alias("payment_amount")))
    j = (logins.join(carts, ["user_id", "dt"], "left").join(orders, ["user_id", "dt"], "left")
         .join(pays, ["user_id", "dt"], "left"))
    z = F.lit(0)
    return j.select("user_id", "login_count", F.coalesce("cart_count", z).alias("cart_count"),
                    F.coalesce("order_count", z).alias("order_count"),
                    F.coalesce("order_amount", z).cast(AMOUNT).alias("order_amount"),
                    F.coalesce("payment_count", z).alias("payment_count"),
                    F.coalesce("payment_amount", z).cast(AMOUNT).alias("payment_amount"), "dt")


def user_daily(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Daily user summary for users who logged in on the day."""
    return user_daily_all(spark, data_dir).where(F.col("dt") == _d(day))


def _days_of(log: DataFrame, until: str) -> DataFrame:
    """Every date from the change log's first commit date to ``until`` (one small row per day)."""
    first = log.agg(F.min(F.to_date("commit_ts")).alias("a"))
    return first.select(F.explode(F.when(F.col("a") <= _d(until), F.sequence("a", _d(until)))).alias("dt"))


# Rows that count as being in a cart or among the favourites: table, its fields, condition, measure.
SNAPSHOTS = [("cart_info", ("sku_id", "sku_num"), "try_cast(data.sku_num AS bigint) > 0", "cart_count"),
             ("favor_info", ("sku_id", "is_cancel"), "data.is_cancel = '0'", "favor_count")]


def _held_days(log: DataFrame, tbl: str, fields: tuple[str, ...], keep: str, until: str) -> DataFrame:
    """Versions that satisfy ``keep`` with the first and the last date at whose end they were current."""
    v = binlog.versions(log, tbl, fields).where(F.col("op") != "delete").where(keep)
    # A version is current at the end of date d when valid_from < d + 1 <= valid_to.
    last = F.least(F.coalesce(F.date_sub(F.to_date("valid_to"), 1), _d(until)), _d(until))
    return (v.select(F.col("data")["sku_id"].try_cast("bigint").alias("sku_id"), F.to_date("valid_from").alias("first"), last.alias("last"))
            .where("first <= last"))


SKU_MEASURES = ["order_count", "order_num", "order_amount", "payment_count", "payment_num", "payment_amount",
                "refund_count", "refund_num", "refund_amount", "cart_count", "favor_count", "appraise_good",
                "appraise_mid", "appraise_bad", "appraise_default"]


def _sku_events(log: DataFrame) -> list[DataFrame]:
    """Per date and SKU: orders, payments, refunds and review grades."""
    lines = shop_db.order_lines(log)
    orders = shop_db.orders(log).select(F.col("id").alias("order_id"), F.to_date("create_time").alias("odt"))
    amount = F.col("order_price") * F.col("sku_num")
    ordered = (lines.groupBy(F.to_date("create_time").alias("dt"), "sku_id")
               .agg(F.count(F.lit(1)).alias("order_count"), F.sum("sku_num").alias("order_num"),
                    F.sum(amount).alias("order_amount")))
    paid_orders = (shop_db.payments(log).select("order_id", F.to_date("payment_time").alias("dt")).distinct()
                   .join(orders, "order_id")
                   .where((F.col("odt") == F.col("dt")) | (F.col("odt") == F.date_sub("dt", 1))))
    paid = (lines.join(paid_orders, "order_id").groupBy("dt", "sku_id")
            .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("sku_num").alias("payment_num"),
                 F.sum(amount).alias("payment_amount")))
    refunds = (shop_db.inserted(log, "order_refund_info", "sku_id", "refund_num", "refund_amount", "create_time")
               .groupBy(F.to_date(text_time("create_time")).alias("dt"),
                        F.col("data")["sku_id"].try_cast("bigint").alias("sku_id"))
               .agg(F.count(F.lit(1)).alias("refund_count"),
                    F.sum(F.col("data")["refund_num"].try_cast("bigint")).alias("refund_num"),
                    F.sum(F.col("data")["refund_amount"].try_cast("decimal(16,2)")).alias("refund_amount")))
    appraise = F.col("data")["appraise"]
    comments = (shop_db.inserted(log, "comment_info", "sku_id", "appraise", "create_time")
                .groupBy(F.to_date(text_time("create_time")).alias("dt"),
                         F.col("data")["sku_id"].try_cast("bigint").alias("sku_id"))
                .agg(*[F.count_if(appraise == code).alias(name) for code, name in
                       [("1201", "appraise_good"), ("1202", "appraise_mid"), ("1203", "appraise_bad"),
                        ("1204", "appraise_default")]]))
    return [ordered, paid, refunds, comments]


def _sku_sums(parts: list[DataFrame], keys: list[str], measures: list[str]) -> DataFrame:
    """Sum the measures that the parts hold, 0 where there are none; rows without any are left out."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    summed = rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in measures])
    out = summed.select(*keys, *[F.coalesce(c, F.lit(0)).cast(AMOUNT if "amount" in c else "bigint").alias(c) for c in measures])
    return out.where(reduce(lambda a, b: a | b, [F.col(c) != 0 for c in measures]))


def sku_daily_all(spark: SparkSession, data_dir: str, until: str = "2024-05-26") -> DataFrame:
    """Per date and SKU: orders, payments, refunds, cart and favourite snapshots and review grades."""
    log = _log(spark, data_dir)
    held = [_held_days(log, tbl, fields, keep, until).select("sku_id", F.explode(F.sequence("first", "last")).alias("dt"))
            .groupBy("dt", "sku_id").agg(F.count(F.lit(1)).alias(name)) for tbl, fields, keep, name in SNAPSHOTS]
    return _sku_sums(_sku_events(log) + held, ["dt", "sku_id"], SKU_MEASURES).where(F.col("dt") <= _d(until))


def sku_daily(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Daily product summary of one day; carts and favourites are those at the day's end."""
    log = _log(spark, data_dir)
    today = [binlog.latest(log, tbl, before=_next_day(day), fields=fields).where(keep)
             .groupBy(F.col("data")["sku_id"].try_cast("bigint").alias("sku_id")).agg(F.count(F.lit(1)).alias(name))
             .withColumn("dt", _d(day)) for tbl, fields, keep, name in SNAPSHOTS]
    events = [part.where(F.col("dt") == _d(day)) for part in _sku_events(log)]
    return _sku_sums(events + today, ["dt", "sku_id"], SKU_MEASURES).drop("dt")


def sku_totals(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """Per SKU, the sum of each daily measure up to the day, and over its last 30 days (``_30``). A row that stays in a cart
    or among the favourites counts once for each day."""
    log = _log(spark, data_dir)
    start = F.date_sub(_d(day), 29)
    events = [part.where(F.col("dt") <= _d(day)).select(
        "sku_id", *[x for c in part.columns if c in SKU_MEASURES for x in (F.col(c), F.when(F.col("dt") >= start, F.col(c)).alias(f"{c}_30"))])
        for part in _sku_events(log)]
    held = [_held_days(log, tbl, fields, keep, day).select(
        "sku_id", (F.datediff("last", "first") + 1).alias(name),
        F.greatest(F.datediff("last", F.greatest("first", start)) + 1, F.lit(0)).alias(f"{name}_30")) for tbl, fields, keep, name in SNAPSHOTS]
    return _sku_sums(events + held, ["sku_id"], [x for c in SKU_MEASURES for x in (c, f"{c}_30")])


def coupon_daily_all(spark: SparkSession, data_dir: str, until: str = "2024-05-26") -> DataFrame:
    """Per date and unexpired coupon: uses claimed, used on an order and paid that date."""
    log = _log(spark, data_dir)
    coupons = binlog.latest(log, "coupon_info", before=_next_day(until)).select(
        F.col("id").alias("coupon_id"), F.to_date(text_time("expire_time")).alias("expire_date"))
    uses = coupon_uses(log, _next_day(until))
    days = _days_of(log, until)
    live = coupons.crossJoin(F.broadcast(days)).where(F.col("expire_date") >= F.col("dt"))

    def per(col: str, name: str) -> DataFrame:
        return (uses.where(F.col(col).isNotNull()).groupBy("coupon_id", F.to_date(col).alias("dt"))
                .agg(F.count(F.lit(1)).alias(name)))

    j = (live.join(per("get_time", "get_count"), ["coupon_id", "dt"], "left")
         .join(per("using_time", "using_count"), ["coupon_id", "dt"], "left")
         .join(per("used_time", "used_count"), ["coupon_id", "dt"], "left"))
    return j.select("coupon_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ["get_count", "using_count", "used_count"]],
                    "dt")


def coupon_daily(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Daily claimed, used-on-order and paid counts per unexpired coupon."""
    return coupon_daily_all(spark, data_dir, until=day).where(F.col("dt") == _d(day))


def _activity_sums(log: DataFrame) -> DataFrame:
    """Per promotion and date with any: linked orders created and payments made."""
    links = (binlog.delivered(log, "activity_order")
             .select(F.col("data")["order_id"].try_cast("bigint").alias("order_id"),
                     F.col("data")["activity_id"].try_cast("bigint").alias("activity_id")).distinct())
    orders = shop_db.orders(log).select("id", F.to_date("create_time").alias("dt"), F.lit("order").alias("kind"), "total_amount")
    paid = shop_db.payments(log).select("order_id", F.to_date("payment_time"), F.lit("payment"), "total_amount")
    of = lambda kind, value: F.when(F.col("kind") == kind, value)
    return (links.join(orders.withColumnRenamed("id", "order_id").union(paid), "order_id").groupBy("activity_id", "dt").agg(
        *[x for kind in ("order", "payment") for x in (F.count(of(kind, F.lit(1))).alias(f"{kind}_count"),
                                                       F.coalesce(F.sum(of(kind, F.col("total_amount"))), F.lit(0)).cast(AMOUNT).alias(f"{kind}_amount"))]))


ACTIVITY_MEASURES = [("order_count", "bigint"), ("order_amount", AMOUNT), ("payment_count", "bigint"), ("payment_amount", AMOUNT)]


def activity_daily_all(spark: SparkSession, data_dir: str, until: str = "2024-05-26") -> DataFrame:
    """Per date and promotion: linked orders created and payments made that date."""
    log = _log(spark, data_dir)
    acts = binlog.latest(log, "activity_info").select(F.col("id").alias("activity_id"))
    grid = acts.crossJoin(F.broadcast(_days_of(log, until)))
    return grid.join(_activity_sums(log), ["activity_id", "dt"], "left").select(
        "activity_id", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in ACTIVITY_MEASURES], "dt")


def activity_daily(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Daily orders and payments per promotion."""
    return activity_daily_all(spark, data_dir, until=day).where(F.col("dt") == _d(day))


def purchase_daily_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, user and SKU: order lines, units, amount and units paid that date, with the user
    and product attributes current at the end of that date."""
    log = _log(spark, data_dir)
    lines = shop_db.order_lines(log).withColumn("dt", F.to_date("create_time"))
    orders = shop_db.orders(log).select(F.col("id").alias("order_id"), "user_id")
    paid = shop_db.payments(log).select("order_id", F.to_date("payment_time").alias("dt"),
                                        F.lit(True).alias("_paid")).distinct()
    j = lines.join(orders, "order_id").join(paid, ["order_id", "dt"], "left")
    agg = j.groupBy("dt", "user_id", "sku_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("sku_num").cast("bigint").alias("order_num"),
        F.sum(F.col("order_price") * F.col("sku_num")).cast(AMOUNT).alias("order_amount"),
        F.coalesce(F.sum(F.when(F.col("_paid"), F.col("sku_num"))), F.lit(0)).cast("bigint").alias("paid_num"))
    uv = binlog.versions(log, "user_info", ("gender", "user_level")).select(
        F.col("id").alias("user_id"), "valid_from", "valid_to", "op",
        F.col("data")["gender"].alias("user_gender"), F.col("data")["user_level"].alias("user_level"))
    sv = binlog.versions(log, "sku_info", ("sku_name", "tm_id", "category1_id")).select(
        F.col("id").alias("sku_id"), "valid_from", "valid_to", F.col("op").alias("sop"),
        F.col("data")["sku_name"].alias("sku_name"), F.col("data")["tm_id"].try_cast("bigint").alias("tm_id"),
        F.col("data")["category1_id"].try_cast("bigint").alias("category1_id"))
    users = _attributes_at(agg, uv, "user_id", "op", ["user_gender", "user_level"])
    skus = _attributes_at(agg, sv, "sku_id", "sop", ["sku_name", "tm_id", "category1_id"])
    return (agg.join(users, ["dt", "user_id"], "left").join(skus, ["dt", "sku_id"], "left")
            .select("user_id", "sku_id", "order_count", "order_num", "order_amount", "paid_num",
                    "user_gender", "user_level", "sku_name", "tm_id", "category1_id", "dt"))


def _attributes_at(rows: DataFrame, versions: DataFrame, key: str, op: str, cols: list[str]) -> DataFrame:
    """Attributes of each key as they stood at the end of each of its days in ``rows``; none where it was deleted. Each day of
    a key meets only the version valid then."""
    days = rows.select(key, "dt", (F.unix_micros(F.date_add("dt", 1).cast("timestamp")) - 1).alias("t")).where(F.col(key).isNotNull() & F.col("dt").isNotNull()).distinct()
    held = as_of(days, versions.withColumn("t", F.unix_micros("valid_from")), [key], "t", [op, *cols], "held", block=30 * 86_400_000_000)
    return held.where(F.col(f"held.{op}") != "delete").select(key, "dt", *[F.col(f"held.{c}") for c in cols])


def purchase_daily(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Daily purchases per user and SKU with current user and product attributes."""
    return purchase_daily_all(spark, data_dir).where(F.col("dt") == _d(day)).drop("dt")


# ---------------------------------------------------------------- cumulative topics

def _in_30(day: str) -> Column:
    return F.col("dt").between(F.date_sub(_d(day), 29), _d(day))


def user_topic(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Cumulative user table: first and last login, lifetime and 30-day logins, orders, payments."""
    d = user_daily_all(spark, data_dir).where(F.col("dt") <= _d(day))
    logged = F.col("login_count") > 0
    r30 = _in_30(day)

    def both(c: str, amount: bool = False):
        t = AMOUNT if amount else "bigint"
        return [F.sum(c).cast(t).alias(c), F.coalesce(F.sum(F.when(r30, F.col(c))), F.lit(0)).cast(t).alias(c + "_30")]

    return d.groupBy("user_id").agg(
        F.min(F.when(logged, F.col("dt"))).alias("first_login_date"),
        F.max(F.when(logged, F.col("dt"))).alias("last_login_date"),
        F.count_if(logged).alias("login_days"), F.count_if(logged & r30).alias("login_days_30"),
        *both("order_count"), *both("order_amount", True), *both("payment_count"), *both("payment_amount", True))


SKU_TOPIC_MEASURES = ["order_count", "order_num", "payment_num", "payment_amount", "refund_count", "cart_count",
                      "favor_count", "appraise_good", "appraise_bad"]


def sku_topic(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Cumulative product table: lifetime and 30-day totals of the daily SKU measures."""
    return sku_totals(spark, data_dir, day).select(
        "sku_id", *[x for c in SKU_TOPIC_MEASURES for x in (F.col(c).alias(f"{c}_total"), F.col(f"{c}_30"))])


def _day_and_total(sums: DataFrame, key: str, day: str, names: list[tuple[str, str, str, str]]) -> DataFrame:
    """Sums of a key's daily measures on one day and over all days; ``names`` has measure, type, and both results' names."""
    today = F.col("dt") == _d(day)
    return sums.groupBy(key).agg(*[F.sum(F.when(today, F.col(c))).cast(t).alias(n) for c, t, n, _ in names], *[F.sum(c).cast(t).alias(n) for c, t, _, n in names])


def coupon_topic(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Cumulative coupon table: the day's and lifetime claimed, used and paid counts, of the days on which a coupon
    was valid. Only days on which something happened are summed."""
    log = _log(spark, data_dir)
    start = log.agg(F.min(F.to_date("commit_ts")).alias("start"))
    coupons = (binlog.latest(log, "coupon_info", before=_next_day(day)).select(F.col("id").alias("coupon_id"), F.to_date(text_time("expire_time")).alias("expire_date"))
               .crossJoin(F.broadcast(start)).where((F.col("expire_date") >= F.col("start")) & (F.col("start") <= _d(day))))
    names = [(f"{c}_count", "bigint", f"day_{c}", f"total_{c}") for c in ("get", "using", "used")]
    happened = F.array(*[F.struct(F.to_date(f"{c}_time").alias("dt"), *[F.lit(int(c == other)).alias(f"{other}_count") for other in ("get", "using", "used")])
                         for c in ("get", "using", "used")])
    daily = coupon_uses(log, _next_day(day)).select("coupon_id", F.inline(happened)).groupBy("coupon_id", "dt").agg(*[F.sum(c).alias(c) for c, *_ in names])
    sums = _day_and_total(daily.join(coupons, "coupon_id").where((F.col("dt") >= F.col("start")) & (F.col("dt") <= F.least("expire_date", _d(day)))), "coupon_id", day, names)
    return coupons.join(sums, "coupon_id", "left").select("coupon_id", *[F.coalesce(n, F.lit(0)).alias(n) for i in (2, 3) for n in [x[i] for x in names]])


def activity_topic(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Cumulative promotion table: the day's and lifetime orders and payments. Only days on which something happened are summed."""
    log = _log(spark, data_dir)
    start = log.agg(F.min(F.to_date("commit_ts")).alias("start")).where(F.col("start") <= _d(day))
    acts = binlog.latest(log, "activity_info").select(F.col("id").alias("activity_id")).crossJoin(F.broadcast(start))
    names = [(c, t, f"day_{c}", f"total_{c}") for c, t in ACTIVITY_MEASURES]
    held = _activity_sums(log).crossJoin(F.broadcast(start)).where(F.col("dt").between(F.col("start"), _d(day)))
    return acts.join(_day_and_total(held, "activity_id", day, names), "activity_id", "left").select(
        "activity_id", *[F.coalesce(x[i], F.lit(0)).cast(x[1]).alias(x[i]) for i in (2, 3) for x in names])



def roll_user_topic(previous: DataFrame, daily: DataFrame, day: str) -> DataFrame:
    """Roll the user table forward one day. Lifetime measures come from yesterday's table plus
    today's ``user_daily`` rows; the 30-day measures are re-aggregated from the daily rows of
    ``[day - 29, day]`` (``daily`` must hold at least those dates)."""
    today = daily.where(F.col("dt") == _d(day))
    last30 = daily.where(_in_30(day)).groupBy("user_id").agg(
        F.count_if(F.col("login_count") > 0).alias("login_days_30"),
        *[F.sum(c).cast(AMOUNT if c.endswith("amount") else "bigint").alias(c + "_30")
          for c in ("order_count", "order_amount", "payment_count", "payment_amount")])
    t = today.select("user_id", F.col("login_count").alias("_l"), F.col("order_count").alias("_oc"),
                     F.col("order_amount").alias("_oa"), F.col("payment_count").alias("_pc"),
                     F.col("payment_amount").alias("_pa"))
    j = previous.drop(*[c for c in previous.columns if c.endswith("_30")]).join(t, "user_id", "full")
    logged = F.coalesce(F.col("_l"), F.lit(0)) > 0
    z = F.lit(0)
    rolled = j.select(
        "user_id",
        F.coalesce("first_login_date", F.when(logged, _d(day))).alias("first_login_date"),
        F.when(logged, _d(day)).otherwise(F.col("last_login_date")).alias("last_login_date"),
        (F.coalesce("login_days", z) + logged.cast("int")).cast("bigint").alias("login_days"),
        (F.coalesce("order_count", z) + F.coalesce("_oc", z)).cast("bigint").alias("order_count"),
        (F.coalesce("order_amount", z) + F.coalesce("_oa", z)).cast(AMOUNT).alias("order_amount"),
        (F.coalesce("payment_count", z) + F.coalesce("_pc", z)).cast("bigint").alias("payment_count"),
        (F.coalesce("payment_amount", z) + F.coalesce("_pa", z)).cast(AMOUNT).alias("payment_amount"))
    out = rolled.join(last30, "user_id", "left")
    cols = ["user_id", "first_login_date", "last_login_date", "login_days", "login_days_30"]
    for c in ("order_count", "order_amount", "payment_count", "payment_amount"):
        cols += [c, c + "_30"]
    fill = {c: 0 for c in ("login_days_30", "order_count_30", "payment_count_30")}
    return (out.fillna(fill).withColumn("order_amount_30", F.coalesce("order_amount_30", F.lit(0).cast(AMOUNT)))
            .withColumn("payment_amount_30", F.coalesce("payment_amount_30", F.lit(0).cast(AMOUNT))).select(*cols))


DIM_PROVINCE_SQL = """
SELECT n_nationkey::INT AS province_id, n_name AS province_name, n_regionkey::INT AS region_id, r_name AS region_name
FROM nation LEFT JOIN region ON n_regionkey = r_regionkey
"""

_FIRST_INSERT = """(SELECT (data['id'])::BIGINT AS id, arg_min(data, seq) AS data
  FROM (SELECT DISTINCT ON (seq) * FROM db_binlog WHERE tbl = '{tbl}' AND op = 'insert') GROUP BY 1)"""

FACT_ORDER_DETAIL_SQL = f"""
SELECT d.id, (d.data['order_id'])::BIGINT, (o.data['user_id'])::BIGINT, (d.data['sku_id'])::BIGINT, d.data['sku_name'],
       (d.data['order_price'])::DECIMAL(16,2), (d.data['sku_num'])::INT,
       ((d.data['order_price'])::DECIMAL(16,2) * (d.data['sku_num'])::INT)::DECIMAL(18,2),
       (o.data['province_id'])::INT, (d.data['create_time'])::TIMESTAMP, DATE '2024-05-20'
FROM {_FIRST_INSERT.format(tbl='order_detail')} d JOIN {_FIRST_INSERT.format(tbl='order_info')} o
  ON (d.data['order_id'])::BIGINT = o.id
WHERE (d.data['create_time'])::TIMESTAMP::DATE = DATE '2024-05-20'
"""

DIM_SKU_SQL = """
SELECT id AS sku_id, (data['spu_id'])::BIGINT, (data['price'])::DECIMAL(16,2), data['sku_name'], (data['tm_id'])::BIGINT,
       (data['category3_id'])::BIGINT, (data['category2_id'])::BIGINT, (data['category1_id'])::BIGINT,
       (data['create_time'])::TIMESTAMP
FROM (SELECT (data['id'])::BIGINT AS id, arg_max(data, seq) AS data, arg_max(op, seq) AS op FROM db_binlog
      WHERE tbl = 'sku_info' AND commit_ts < TIMESTAMPTZ '2024-05-21 00:00:00+00' GROUP BY 1)
WHERE op <> 'delete'
"""

FACT_PAYMENT_SQL = f"""
WITH p AS (SELECT (data['id'])::BIGINT AS id, arg_max(data, seq) AS data, arg_max(op, seq) AS op FROM db_binlog
           WHERE tbl = 'payment_info' GROUP BY 1)
SELECT p.id, p.data['out_trade_no'], (p.data['order_id'])::BIGINT, (p.data['user_id'])::BIGINT,
       (p.data['total_amount'])::DECIMAL(16,2), p.data['payment_type'], (p.data['payment_time'])::TIMESTAMP,
       (o.data['province_id'])::INT, DATE '2024-05-20'
FROM p LEFT JOIN {_FIRST_INSERT.format(tbl='order_info')} o ON (p.data['order_id'])::BIGINT = o.id
WHERE p.op <> 'delete' AND (p.data['payment_time'])::TIMESTAMP::DATE = DATE '2024-05-20'
"""

DIM_ACTIVITY_SQL = """
WITH l AS (SELECT tbl, (data['id'])::BIGINT AS id, arg_max(data, seq) AS data, arg_max(op, seq) AS op FROM db_binlog
           WHERE tbl IN ('activity_info', 'activity_rule') GROUP BY 1, 2)
SELECT a.id, a.data['activity_name'], a.data['activity_type'], (a.data['start_time'])::TIMESTAMP,
       (a.data['end_time'])::TIMESTAMP, r.id, (r.data['condition_amount'])::DECIMAL(16,2),
       (r.data['condition_num'])::BIGINT, (r.data['benefit_amount'])::DECIMAL(16,2), (r.data['benefit_level'])::BIGINT
FROM l a JOIN l r ON a.tbl = 'activity_info' AND r.tbl = 'activity_rule' AND (r.data['activity_id'])::BIGINT = a.id
WHERE a.op <> 'delete' AND r.op <> 'delete'
"""

COUPON_TOPIC_SQL = """
WITH s AS (SELECT min(CAST(commit_ts AS DATE)) AS d FROM db_binlog),
c AS (SELECT TRY_CAST(data['id'] AS BIGINT) AS id, CAST(try_strptime(data['expire_time'], '%Y-%m-%d %H:%M:%S') AS DATE) AS expires FROM (
      SELECT * FROM db_binlog WHERE tbl = 'coupon_info' AND commit_ts < TIMESTAMP '2024-05-21' QUALIFY row_number() OVER (PARTITION BY data['id'] ORDER BY seq DESC) = 1)
      WHERE op <> 'delete'),
u AS (SELECT TRY_CAST(arg_max(data['coupon_id'], seq) AS BIGINT) AS id, arg_max(data['get_time'], seq) AS a, arg_max(data['using_time'], seq) AS b, arg_max(data['used_time'], seq) AS c
      FROM db_binlog WHERE tbl = 'coupon_use' AND commit_ts < TIMESTAMP '2024-05-21' GROUP BY data['id']),
e AS (SELECT id, unnest([1, 2, 3]) AS k, CAST(try_strptime(unnest([a, b, c]), '%Y-%m-%d %H:%M:%S') AS DATE) AS d FROM u),
v AS (SELECT c.id, e.k, e.d = DATE '2024-05-20' AS today FROM c, s LEFT JOIN e ON e.id = c.id AND e.d BETWEEN s.d AND least(c.expires, DATE '2024-05-20') WHERE c.expires >= s.d)
SELECT id, count(*) FILTER (k = 1 AND today), count(*) FILTER (k = 2 AND today), count(*) FILTER (k = 3 AND today), count(*) FILTER (k = 1), count(*) FILTER (k = 2), count(*) FILTER (k = 3) FROM v GROUP BY id
"""

ACTIVITY_TOPIC_SQL = """
WITH a AS (SELECT TRY_CAST(data['id'] AS BIGINT) AS id FROM (
           SELECT * FROM db_binlog WHERE tbl = 'activity_info' QUALIFY row_number() OVER (PARTITION BY data['id'] ORDER BY seq DESC) = 1) WHERE op <> 'delete'),
l AS (SELECT DISTINCT TRY_CAST(data['activity_id'] AS BIGINT) AS id, TRY_CAST(data['order_id'] AS BIGINT) AS o FROM db_binlog WHERE tbl = 'activity_order'),
o AS (SELECT TRY_CAST(data['id'] AS BIGINT) AS o, 'order' AS k, data['create_time'] AS t, TRY_CAST(data['total_amount'] AS DECIMAL(16, 2)) AS m FROM (
      SELECT * FROM db_binlog WHERE tbl = 'order_info' AND op = 'insert' QUALIFY row_number() OVER (PARTITION BY data['id'] ORDER BY seq) = 1)
      UNION ALL SELECT TRY_CAST(data['order_id'] AS BIGINT), 'pay', data['payment_time'], TRY_CAST(data['total_amount'] AS DECIMAL(16, 2)) FROM (
      SELECT * FROM db_binlog WHERE tbl = 'payment_info' QUALIFY row_number() OVER (PARTITION BY data['id'] ORDER BY seq DESC) = 1) WHERE op <> 'delete'),
d AS (SELECT l.id, k, m, CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS DATE) AS d FROM l JOIN o USING (o)),
v AS (SELECT a.id, k, m, d = DATE '2024-05-20' AS today FROM a LEFT JOIN d ON d.id = a.id AND d BETWEEN (SELECT min(CAST(commit_ts AS DATE)) FROM db_binlog) AND DATE '2024-05-20')
SELECT id, count(*) FILTER (k = 'order' AND today), coalesce(sum(m) FILTER (k = 'order' AND today), 0), count(*) FILTER (k = 'pay' AND today), coalesce(sum(m) FILTER (k = 'pay' AND today), 0),
       count(*) FILTER (k = 'order'), coalesce(sum(m) FILTER (k = 'order'), 0), count(*) FILTER (k = 'pay'), coalesce(sum(m) FILTER (k = 'pay'), 0) FROM v GROUP BY id
"""

PURCHASE_DAILY_SQL = """
WITH f AS (SELECT * FROM db_binlog WHERE op = 'insert' AND tbl IN ('order_info', 'order_detail') QUALIFY row_number() OVER (PARTITION BY tbl, data['id'] ORDER BY seq) = 1),
p AS (SELECT DISTINCT TRY_CAST(data['order_id'] AS BIGINT) AS o, CAST(try_strptime(data['payment_time'], '%Y-%m-%d %H:%M:%S') AS DATE) AS d FROM (
      SELECT * FROM db_binlog WHERE tbl = 'payment_info' QUALIFY row_number() OVER (PARTITION BY data['id'] ORDER BY seq DESC) = 1) WHERE op <> 'delete'),
l AS (SELECT TRY_CAST(data['order_id'] AS BIGINT) AS o, TRY_CAST(data['sku_id'] AS BIGINT) AS sku, TRY_CAST(data['sku_num'] AS INT) AS n, TRY_CAST(data['order_price'] AS DECIMAL(16, 2)) AS price
      FROM f WHERE tbl = 'order_detail' AND CAST(try_strptime(data['create_time'], '%Y-%m-%d %H:%M:%S') AS DATE) = DATE '2024-05-20'),
g AS (SELECT TRY_CAST(i.data['user_id'] AS BIGINT) AS u, sku, count(*) AS lines, sum(n) AS units, sum(price * n) AS amount, coalesce(sum(n) FILTER (p.o IS NOT NULL), 0) AS paid
      FROM l JOIN f i ON i.tbl = 'order_info' AND TRY_CAST(i.data['id'] AS BIGINT) = l.o LEFT JOIN p ON p.o = l.o AND p.d = DATE '2024-05-20' GROUP BY ALL),
n AS (SELECT * FROM (SELECT * FROM db_binlog WHERE tbl IN ('user_info', 'sku_info') AND commit_ts < TIMESTAMP '2024-05-21'
                     QUALIFY row_number() OVER (PARTITION BY tbl, data['id'] ORDER BY seq DESC) = 1) WHERE op <> 'delete')
SELECT u, sku, lines, CAST(units AS BIGINT), amount, CAST(paid AS BIGINT), a.data['gender'], a.data['user_level'], b.data['sku_name'], TRY_CAST(b.data['tm_id'] AS BIGINT),
       TRY_CAST(b.data['category1_id'] AS BIGINT)
FROM g LEFT JOIN n a ON a.tbl = 'user_info' AND TRY_CAST(a.data['id'] AS BIGINT) = u LEFT JOIN n b ON b.tbl = 'sku_info' AND TRY_CAST(b.data['id'] AS BIGINT) = sku
"""
