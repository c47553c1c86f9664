"""Real-time commerce jobs over the shop database change log and the app log: order feed,
sale details, dashboard totals, product search and facets, change forwarding, stream joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import mask_name, mask_phone, sorted_json_object
from strata.operators.joins import pairs_within
from strata.operators.topk import paginate
from strata.plans.applog import startups
from strata.session import load_table, materialize
from strata.sources import binlog, shop_db


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "db_binlog")


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """New orders with the consignee's name and phone masked and the create date and hour."""
    o = shop_db.orders(_log(spark, data_dir))
    return o.select("id", "user_id", "province_id",
                    mask_name("consignee", "**").alias("consignee"),
                    mask_phone("consignee_tel", 3, 4, tail_from=8, tail_len=4).alias("consignee_tel"),
                    "order_status", "total_amount", "create_time",
                    F.substring("create_time_text", 1, 10).alias("create_date"),
                    F.substring("create_time_text", 12, 2).alias("create_hour"))


def sale_detail(spark: SparkSession, data_dir: str, as_of: str = "2024-05-26") -> DataFrame:
    """One row per order line with its order's fields and the buyer's gender, age and level."""
    log = _log(spark, data_dir)
    lines = shop_db.order_lines(log)
    orders = shop_db.orders(log).select(F.col("id").alias("order_id"), "user_id", "order_status", "province_id",
                                        F.substring("create_time_text", 1, 10).alias("create_date"))
    users = shop_db.users(log).select(F.col("id").alias("user_id"), F.col("gender").alias("user_gender"),
                                      "birthday", "user_level")
    age = F.floor(F.datediff(F.lit(as_of).cast("date"), F.col("birthday").try_cast("date")) / 365).cast("int")
    return (lines.join(orders, "order_id").join(users, "user_id", "left")
            .select(F.col("id").alias("detail_id"), "order_id", "user_id", "sku_id", "sku_name", "order_price",
                    "sku_num", "order_status", "province_id", "create_date", "user_gender",
                    age.alias("user_age"), "user_level"))


def _order_amount_on(orders: DataFrame, day: str) -> DataFrame:
    return orders.where(F.col("create_time_text").startswith(day))


def daily_totals(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Active devices and order amount of one day (0 when there are no orders)."""
    active = (startups(spark, data_dir).where(F.col("day") == F.lit(day).cast("date"))
              .agg(F.count_distinct("mid").alias("active_devices")))
    amount = (_order_amount_on(shop_db.orders(_log(spark, data_dir)), day)
              .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(18,2)").alias("order_amount")))
    return active.crossJoin(amount).select(F.lit(day).cast("date").alias("day"), "active_devices", "order_amount")


def hourly_vs_yesterday(spark: SparkSession, data_dir: str, day: str = "2024-05-20") -> DataFrame:
    """Per hour of the day and the day before: devices first active in that hour and order amount."""
    d = dt.date.fromisoformat(day)
    days = [d - dt.timedelta(days=1), d]
    s = startups(spark, data_dir).where(F.col("day").isin(*days))
    first = s.groupBy("mid", "day").agg(F.min("ts").alias("ts"))
    devices = first.groupBy("day", F.hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("new_devices"))
    o = shop_db.orders(_log(spark, data_dir)).where(
        F.substring("create_time_text", 1, 10).isin(*[x.isoformat() for x in days]))
    amounts = o.groupBy(F.substring("create_time_text", 1, 10).cast("date").alias("day"),
                        F.substring("create_time_text", 12, 2).cast("int").alias("hour")).agg(
        F.sum("total_amount").alias("order_amount"))
    grid = (spark.range(24).select(F.col("id").cast("int").alias("hour"))
            .crossJoin(spark.createDataFrame([(x,) for x in days], "day date")))
    return (grid.join(devices, ["day", "hour"], "left").join(amounts, ["day", "hour"], "left")
            .select("day", "hour", F.coalesce("new_devices", F.lit(0)).alias("new_devices"),
                    F.coalesce("order_amount", F.lit(0)).cast("decimal(18,2)").alias("order_amount")))


TOKEN = r"[\p{L}\p{N}]+"


def tokens(col) -> "F.Column":
    """Lower-cased maximal runs of Unicode letters or digits."""
    return F.regexp_extract_all(F.lower(col), F.lit(TOKEN), 0)


def search_matches(spark: SparkSession, data_dir: str, day: str, keyword: str) -> DataFrame:
    """Sale details of a day whose product name holds every keyword token."""
    sales = sale_detail(spark, data_dir).where(F.col("create_date") == day)
    wanted = tokens(F.lit(keyword))
    return sales.where(F.size(F.array_except(wanted, tokens(F.col("sku_name")))) == 0)


def search_sales(spark: SparkSession, data_dir: str, day: str = "2024-05-20",
                 keyword: str = "LIMITÉE édition", page: int = 1, size: int = 20) -> DataFrame:
    """Keyword search over a day's sale details: one page of matches with the total count."""
    m = search_matches(spark, data_dir, day, keyword)
    total = m.agg(F.count(F.lit(1)).alias("total"))
    rows = paginate(m.select("detail_id", "order_id", "sku_name", "user_id"), [F.col("detail_id")], page, size)
    return rows.crossJoin(total)


def sales_facets(spark: SparkSession, data_dir: str, day: str = "2024-05-20",
                 keyword: str = "LIMITÉE édition") -> DataFrame:
    """Counts of gender, age band and buyer level over all search matches."""
    m = search_matches(spark, data_dir, day, keyword)
    band = (F.when(F.col("user_age").isNull(), "unknown").when(F.col("user_age") < 20, "<20")
            .when(F.col("user_age") < 30, "20-29").otherwise(">=30"))
    facets = F.array(
        F.struct(F.lit("gender").alias("facet"), F.coalesce("user_gender", F.lit("unknown")).alias("value")),
        F.struct(F.lit("age_band").alias("facet"), band.alias("value")),
        F.struct(F.lit("user_level").alias("facet"), F.coalesce("user_level", F.lit("unknown")).alias("value")))
    return (m.select(F.explode(facets).alias("f")).groupBy("f.facet", "f.value")
            .agg(F.count(F.lit(1)).alias("hits")))


def cdc_inserts(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = ("order_info", "order_detail")) -> DataFrame:
    """Insert images of the order tables as JSON messages, one topic per table."""
    log = binlog.unique_changes(_log(spark, data_dir).where(
        (F.col("op") == "insert") & F.col("tbl").isin(*tables)))
    return log.select("seq", F.col("tbl").alias("topic"), sorted_json_object("data").alias("value"))


def order_detail_window_join(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Order and order-line inserts sharing an order id and a tumbling commit-time window."""
    log = _log(spark, data_dir)
    win = (F.floor(F.unix_micros("commit_ts") / (size * 1_000_000)).cast("bigint"))
    o = (binlog.changes(log, "order_info", ("insert",), fields=("id",))
         .select(F.col("data")["id"].try_cast("bigint").alias("order_id"), F.col("seq").alias("order_seq"),
                 win.alias("w")))
    d = (binlog.changes(log, "order_detail", ("insert",), fields=("id", "order_id"))
         .select(F.col("data")["order_id"].try_cast("bigint").alias("order_id"),
                 F.col("data")["id"].try_cast("bigint").alias("detail_id"), F.col("seq").alias("detail_seq"),
                 win.alias("w")))
    return o.join(d, ["order_id", "w"]).select(
        "order_id", "detail_id", F.timestamp_seconds((F.col("w") + 1) * size).alias("window_end"),
        "order_seq", "detail_seq")


def order_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every order id on either side, its status-log entries and its order lines, in seq order."""
    log = _log(spark, data_dir)
    key = F.col("data")["order_id"].try_cast("bigint").alias("order_id")

    def side(tbl: str, source: str, value, name: str) -> DataFrame:
        rows = binlog.changes(log, tbl, ("insert",), fields=("order_id", source)).select(key, F.struct("seq", value.alias("v")).alias("x"))
        return (rows.where(F.col("order_id").isNotNull()).groupBy("order_id")
                .agg(F.transform(F.array_sort(F.collect_list("x")), lambda e: e["v"]).alias(name)))

    left = side("order_status_log", "order_status", F.col("data")["order_status"], "statuses")
    right = side("order_detail", "id", F.col("data")["id"].try_cast("bigint"), "line_ids")
    return left.join(right, "order_id", "full").select(
        "order_id", F.coalesce("statuses", F.array().cast("array<string>")).alias("statuses"),
        F.coalesce("line_ids", F.array().cast("array<bigint>")).alias("line_ids"))


_ORDERS = """(SELECT (data['id'])::BIGINT AS id, arg_min(data, seq) AS data FROM
  (SELECT DISTINCT ON (seq) * FROM db_binlog WHERE tbl = 'order_info' AND op = 'insert') GROUP BY 1)"""

ORDER_FEED_SQL = f"""
SELECT id, (data['user_id'])::BIGINT, (data['province_id'])::INT,
       CASE WHEN data['consignee'] IS NOT NULL THEN substr(data['consignee'], 1, 1) || '**' END,
       CASE WHEN data['consignee_tel'] IS NOT NULL THEN substr(data['consignee_tel'], 1, 3) || '****' || substr(data['consignee_tel'], 8, 4) END,
       data['order_status'], (data['total_amount'])::DECIMAL(16,2), (data['create_time'])::TIMESTAMP,
       substr(data['create_time'], 1, 10), substr(data['create_time'], 12, 2)
FROM {_ORDERS}
"""

CDC_INSERTS_SQL = """
SELECT seq, tbl AS topic,
       '{' || string_agg('"' || k || '":"' || v || '"', ',' ORDER BY k) || '}' AS value
FROM (SELECT seq, tbl, unnest(map_keys(data)) AS k, unnest(map_values(data)) AS v
      FROM (SELECT DISTINCT ON (seq) * FROM db_binlog WHERE op = 'insert' AND tbl IN ('order_info', 'order_detail')))
WHERE v IS NOT NULL GROUP BY seq, tbl
"""

ORDER_DETAIL_WINDOW_JOIN_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM db_binlog WHERE op = 'insert'),
o AS (SELECT (data['id'])::BIGINT AS order_id, seq, floor(epoch_us(commit_ts) / 5000000)::BIGINT AS w FROM c WHERE tbl = 'order_info'),
d AS (SELECT (data['order_id'])::BIGINT AS order_id, (data['id'])::BIGINT AS detail_id, seq, floor(epoch_us(commit_ts) / 5000000)::BIGINT AS w
      FROM c WHERE tbl = 'order_detail')
SELECT o.order_id, d.detail_id, make_timestamp((o.w + 1) * 5000000) AS window_end, o.seq, d.seq
FROM o JOIN d ON o.order_id = d.order_id AND o.w = d.w
"""

ORDER_COGROUP_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM db_binlog WHERE op = 'insert'),
l AS (SELECT TRY_CAST(data['order_id'] AS BIGINT) AS order_id, list(data['order_status'] ORDER BY seq) AS statuses
      FROM c WHERE tbl = 'order_status_log' AND TRY_CAST(data['order_id'] AS BIGINT) IS NOT NULL GROUP BY 1),
r AS (SELECT TRY_CAST(data['order_id'] AS BIGINT) AS order_id, list((data['id'])::BIGINT ORDER BY seq) AS line_ids
      FROM c WHERE tbl = 'order_detail' AND TRY_CAST(data['order_id'] AS BIGINT) IS NOT NULL GROUP BY 1)
SELECT order_id, coalesce(statuses, []::VARCHAR[]), coalesce(line_ids, []::BIGINT[]) FROM l FULL JOIN r USING (order_id)
"""

SALE_DETAIL_SQL = f"""
WITH d AS {_ORDERS.replace("order_info", "order_detail")},
u AS (SELECT id, data FROM (SELECT (data['id'])::BIGINT AS id, arg_max(data, seq) AS data, arg_max(op, seq) AS op
                            FROM db_binlog WHERE tbl = 'user_info' GROUP BY 1) WHERE op <> 'delete')
SELECT d.id, (d.data['order_id'])::BIGINT, (o.data['user_id'])::BIGINT, (d.data['sku_id'])::BIGINT, d.data['sku_name'],
       (d.data['order_price'])::DECIMAL(16,2), (d.data['sku_num'])::INT, o.data['order_status'],
       (o.data['province_id'])::INT, substr(o.data['create_time'], 1, 10), u.data['gender'],
       floor((DATE '2024-05-26' - TRY_CAST(u.data['birthday'] AS DATE)) / 365)::INT, u.data['user_level']
FROM d JOIN {_ORDERS} o ON (d.data['order_id'])::BIGINT = o.id
LEFT JOIN u ON (o.data['user_id'])::BIGINT = u.id
"""

DAILY_TOTALS_SQL = f"""
WITH s AS (SELECT trim(line) AS t FROM app_log WHERE json_valid(trim(line)) AND starts_with(trim(line), '{{')),
st AS (SELECT json_extract_string(t, '$.mid') AS mid,
              TRY_CAST(trim(json_extract_string(t, '$.ts')) AS BIGINT) AS ts FROM s
       WHERE json_extract_string(t, '$.logType') = 'startup'),
a AS (SELECT count(DISTINCT mid) AS n FROM st
      WHERE mid IS NOT NULL AND mid <> '' AND ts IS NOT NULL AND (make_timestamp(ts * 1000))::DATE = DATE '2024-05-20'),
o AS (SELECT coalesce(sum((data['total_amount'])::DECIMAL(16,2)), 0)::DECIMAL(18,2) AS amount FROM {_ORDERS}
      WHERE data['create_time'] LIKE '2024-05-20%')
SELECT DATE '2024-05-20', a.n, o.amount FROM a, o
"""

HOURLY_VS_YESTERDAY_SQL = f"""
WITH s AS (SELECT trim(line) AS t FROM app_log WHERE json_valid(trim(line)) AND starts_with(trim(line), '{{')),
st AS (SELECT json_extract_string(t, '$.mid') AS mid,
              make_timestamp(TRY_CAST(trim(json_extract_string(t, '$.ts')) AS BIGINT) * 1000) AS ts FROM s
       WHERE json_extract_string(t, '$.logType') = 'startup'),
f AS (SELECT mid, ts::DATE AS day, min(ts) AS ts FROM st WHERE mid IS NOT NULL AND mid <> '' AND ts IS NOT NULL
      GROUP BY 1, 2),
dev AS (SELECT day, hour(ts) AS hour, count(*) AS n FROM f GROUP BY 1, 2),
o AS (SELECT substr(data['create_time'], 1, 10)::DATE AS day, substr(data['create_time'], 12, 2)::INT AS hour,
             sum((data['total_amount'])::DECIMAL(16,2)) AS amount FROM {_ORDERS} GROUP BY 1, 2),
g AS (SELECT d::DATE AS day, h::INT AS hour FROM (VALUES (DATE '2024-05-19'), (DATE '2024-05-20')) v(d), range(24) r(h))
SELECT g.day, g.hour, coalesce(dev.n, 0), coalesce(o.amount, 0)::DECIMAL(18,2)
FROM g LEFT JOIN dev USING (day, hour) LEFT JOIN o USING (day, hour)
"""


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that orders hold together, and how many times more often than if they were bought independently."""
    lines = binlog.latest(load_table(spark, data_dir, "db_binlog"), "order_detail", fields=("order_id", "sku_id"))
    held = materialize(lines.select(binlog.field("order_id", "bigint"), binlog.field("sku_id", "bigint")).dropna().distinct(), "order-products")
    total = held.select("order_id").distinct().count()
    each = held.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders"))
    pairs = pairs_within(held, "order_id", "sku_id").groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))
    return (pairs.join(each.select(F.col("sku_id").alias("a"), F.col("orders").alias("orders_a")), "a")
            .join(each.select(F.col("sku_id").alias("b"), F.col("orders").alias("orders_b")), "b")
            .select(F.col("a").alias("sku_a"), F.col("b").alias("sku_b"), "orders", "orders_a", "orders_b",
                    (F.col("orders") * float(total) / (F.col("orders_a") * F.col("orders_b"))).alias("lift")))


BOUGHT_TOGETHER_SQL = r"""
WITH l AS (SELECT TRY_CAST(data['order_id'] AS BIGINT) AS o, TRY_CAST(data['sku_id'] AS BIGINT) AS s, op FROM db_binlog WHERE tbl = 'order_detail'
           QUALIFY row_number() OVER (PARTITION BY data['id'] ORDER BY seq DESC) = 1),
     h AS (SELECT DISTINCT o, s FROM l WHERE op <> 'delete' AND o IS NOT NULL AND s IS NOT NULL),
     e AS (SELECT s, count(*) AS n FROM h GROUP BY s),
     p AS (SELECT a.s AS a, b.s AS b, count(*) AS n FROM h a JOIN h b ON a.o = b.o AND a.s < b.s GROUP BY ALL)
SELECT a, b, p.n, x.n, y.n, p.n * CAST((SELECT count(DISTINCT o) FROM h) AS DOUBLE) / (x.n * y.n) FROM p JOIN e x ON x.s = a JOIN e y ON y.s = b
"""
