"""Shop session-action reports: top categories, their top sessions, page conversion and top
products per area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.topk import top_k, top_k_per_group
from strata.session import load_table
from strata.sources import binlog, logs


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.visit_actions(load_table(spark, data_dir, "visit_action"))


def category_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category in one pass: each action contributes one
    (category, kind) row per click or list element, then a single grouped count."""
    clicks = F.when(F.col("click_category_id").isNotNull(),
                    F.array(F.struct(F.col("click_category_id").alias("c"), F.lit(0).alias("k"))))
    orders = F.transform(F.coalesce("order_category_ids", F.array().cast("array<string>")),
                         lambda x: F.struct(x.try_cast("bigint").alias("c"), F.lit(1).alias("k")))
    pays = F.transform(F.coalesce("pay_category_ids", F.array().cast("array<string>")),
                       lambda x: F.struct(x.try_cast("bigint").alias("c"), F.lit(2).alias("k")))
    items = F.concat(F.coalesce(clicks, F.array().cast("array<struct<c:bigint,k:int>>")), orders, pays)
    return (actions.select(F.explode(items).alias("x")).where(F.col("x.c").isNotNull())
            .groupBy(F.col("x.c").alias("category_id"))
            .agg(F.count_if(F.col("x.k") == 0).alias("clicks"), F.count_if(F.col("x.k") == 1).alias("orders"),
                 F.count_if(F.col("x.k") == 2).alias("pays")))


def top_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` categories ranked by clicks, then orders, then payments."""
    counts = category_counts(_actions(spark, data_dir))
    best = top_k(counts, [F.col("clicks").desc(), F.col("orders").desc(), F.col("pays").desc(),
                          F.col("category_id")], n)
    return best.select("category_id", "clicks", "orders", "pays", F.col("rank").cast("int"))


def top_sessions_per_category(spark: SparkSession, data_dir: str, n: int = 10, categories: int = 10) -> DataFrame:
    """For each top category, the ``n`` sessions with most clicks on it."""
    actions = _actions(spark, data_dir)
    top = top_categories(spark, data_dir, categories).select("category_id")
    clicks = (actions.where(F.col("click_category_id").isNotNull())
              .join(F.broadcast(top), actions.click_category_id == top.category_id)
              .groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("clicks")))
    best = top_k_per_group(clicks, ["category_id"], [F.col("clicks").desc(), F.col("session_id")], n)
    return best.select("category_id", "session_id", "clicks", F.col("rank").cast("int"))


def page_conversion(spark: SparkSession, data_dir: str, path: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7)) -> DataFrame:
    """Single-step conversion rates along ``path``: adjacent a->b moves within sessions divided by
    all views of a."""
    a = _actions(spark, data_dir).select("session_id", "page_id", "action_time")
    w = Window.partitionBy("session_id").orderBy("action_time", "page_id")
    moves = (a.withColumn("next_page", F.lead("page_id").over(w)).where(F.col("next_page").isNotNull())
             .groupBy("page_id", "next_page").agg(F.count(F.lit(1)).alias("moves")))
    views = a.groupBy("page_id").agg(F.count(F.lit(1)).alias("views"))
    steps = a.sparkSession.createDataFrame([(x, y) for x, y in zip(path, path[1:])], "page_id bigint, next_page bigint")
    j = steps.join(moves, ["page_id", "next_page"], "left").join(views, "page_id", "left")
    return j.select(F.concat_ws("-", F.col("page_id").cast("string"), F.col("next_page").cast("string")).alias("step"),
                    F.coalesce("moves", F.lit(0)).alias("moves"), F.coalesce("views", F.lit(0)).alias("views"),
                    F.coalesce(F.try_divide(F.col("moves").cast("double"), F.col("views")), F.lit(0.0)).alias("rate"))


def share_remark(df: DataFrame, keys: list[str], label: str, count: str, k: int = 2,
                 other: str = "other") -> DataFrame:
    """Text such as ``A:21.20%,B:13.20%,other:65.60%``: the ``k`` labels with most of ``count``
    in each group (ties: label ascending) and the rest; half-up rounding, the rest always shown."""
    total = F.sum(count).over(Window.partitionBy(*keys))
    ranked = top_k_per_group(df.withColumn("_total", total), keys, [F.col(count).desc(), F.col(label)], k,
                             rank_col="_r")

    def pct(part, whole):
        return F.round(part.cast("decimal(38,10)") * 100 / whole, 2).cast("decimal(10,2)")

    parts = ranked.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_r", F.col(label).alias("l"), F.col(count).alias("c")))).alias("_top"),
        F.first("_total").alias("_total"))
    top_text = F.transform("_top", lambda x: F.concat(x["l"], F.lit(":"), pct(x["c"], F.col("_total")).cast("string"),
                                                      F.lit("%")))
    rest = F.col("_total") - F.aggregate("_top", F.lit(0).cast("bigint"), lambda acc, x: acc + x["c"])
    text = F.array_join(F.concat(top_text, F.array(F.concat(F.lit(other + ":"), pct(rest, F.col("_total")).cast("string"),
                                                            F.lit("%")))), ",")
    return parts.select(*keys, text.alias("remark"))


def top_products_by_area(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top clicked products per area (ties kept) with the top two cities' share of the clicks."""
    a = _actions(spark, data_dir).where(F.col("click_product_id").isNotNull())
    geo = (load_table(spark, data_dir, "city_geo").groupBy("city_id")
           .agg(F.min("city_name").alias("city_name"), F.min("area").alias("area")))
    names = (binlog.latest(load_table(spark, data_dir, "db_binlog"), "sku_info", keep_deletes=True, fields=("sku_name",))
             .select(F.col("id").alias("click_product_id"), F.col("data")["sku_name"].alias("product_name"))
             .where(F.col("product_name").isNotNull()))
    clicks = (a.select(F.col("city_id").cast("int").alias("city_id"), "click_product_id")
              .join(geo, "city_id").join(names, "click_product_id"))
    per_city = clicks.groupBy("area", "product_name", "city_name").agg(F.count(F.lit(1)).alias("c"))
    per_product = per_city.groupBy("area", "product_name").agg(F.sum("c").alias("clicks"))
    best = top_k_per_group(per_product, ["area"], [F.col("clicks").desc()], n, ties="dense_rank")
    remark = share_remark(per_city.join(best.select("area", "product_name"), ["area", "product_name"], "left_semi"),
                          ["area", "product_name"], "city_name", "c")
    return best.join(remark, ["area", "product_name"]).select("area", "product_name", "clicks",
                                                              F.col("rank").cast("int"), "remark")


_VALID = """(SELECT string_split(line, '_') AS f FROM visit_action WHERE len(string_split(line, '_')) = 13)"""

TOP_CATEGORIES_SQL = f"""
WITH e AS (SELECT f[7]::BIGINT AS c, 0 AS k FROM {_VALID} WHERE f[7] <> '-1'
           UNION ALL SELECT unnest(string_split(f[9], ','))::BIGINT, 1 FROM {_VALID} WHERE f[9] <> 'null'
           UNION ALL SELECT unnest(string_split(f[11], ','))::BIGINT, 2 FROM {_VALID} WHERE f[11] <> 'null'),
c AS (SELECT c AS category_id, count(*) FILTER (WHERE k = 0) AS clicks, count(*) FILTER (WHERE k = 1) AS orders,
             count(*) FILTER (WHERE k = 2) AS pays FROM e GROUP BY c)
SELECT *, row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, category_id)::INT AS rank
FROM c ORDER BY rank LIMIT 10
"""

PAGE_CONVERSION_SQL = f"""
WITH a AS (SELECT f[3] AS s, f[4]::BIGINT AS p, f[5] AS t FROM {_VALID}),
m AS (SELECT p, lead(p) OVER (PARTITION BY s ORDER BY t, p) AS q FROM a),
steps AS (SELECT i AS p, i + 1 AS q FROM range(1, 7) r(i))
SELECT steps.p || '-' || steps.q AS step,
       (SELECT count(*) FROM m WHERE m.p = steps.p AND m.q = steps.q) AS moves,
       (SELECT count(*) FROM a WHERE a.p = steps.p) AS views,
       coalesce((SELECT count(*) FROM m WHERE m.p = steps.p AND m.q = steps.q)::DOUBLE
                / nullif((SELECT count(*) FROM a WHERE a.p = steps.p), 0), 0) AS rate
FROM steps
"""

TOP_SESSIONS_PER_CATEGORY_SQL = f"""
WITH top AS (SELECT category_id FROM ({TOP_CATEGORIES_SQL})),
c AS (SELECT f[7]::BIGINT AS category_id, f[3] AS session_id, count(*) AS clicks FROM {_VALID}
      WHERE f[7] <> '-1' AND f[7]::BIGINT IN (SELECT category_id FROM top) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id) AS rk FROM c)
SELECT category_id, session_id, clicks, rk::INT AS rank FROM r WHERE rk <= 10
"""
