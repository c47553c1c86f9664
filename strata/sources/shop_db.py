"""Typed views of the shop database tables rebuilt from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.binlog import field, first_inserts, latest, money, text_time


def orders(log: DataFrame) -> DataFrame:
    """Order insert images, one per order id (lowest seq)."""
    o = first_inserts(log, "order_info", ("user_id", "province_id", "consignee", "consignee_tel", "order_status", "payment_way",
                                          "total_amount", "create_time"))
    return o.select(F.col("id"), field("user_id", "bigint"), field("province_id", "int"),
                    field("consignee"), field("consignee_tel"), field("order_status"),
                    field("payment_way"), money("total_amount"), text_time("create_time"),
                    F.col("data")["create_time"].alias("create_time_text"), "seq", "commit_ts")


def order_lines(log: DataFrame) -> DataFrame:
    """Order line insert images, one per line id."""
    d = first_inserts(log, "order_detail", ("order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time"))
    return d.select(F.col("id"), field("order_id", "bigint"), field("sku_id", "bigint"), field("sku_name"),
                    money("order_price"), field("sku_num", "int"), text_time("create_time"), "seq", "commit_ts")


def payments(log: DataFrame) -> DataFrame:
    """Payment rows, one per payment id (latest image)."""
    p = latest(log, "payment_info", fields=("out_trade_no", "order_id", "user_id", "total_amount", "payment_type", "payment_time"))
    return p.select("id", field("out_trade_no"), field("order_id", "bigint"), field("user_id", "bigint"),
                    money("total_amount"), field("payment_type"), text_time("payment_time"), "seq")


def users(log: DataFrame, as_of=None, before=None) -> DataFrame:
    """Current user rows (deleted users absent)."""
    u = latest(log, "user_info", as_of=as_of, before=before, fields=(
        "login_name", "name", "phone_num", "email", "user_level", "birthday", "gender", "create_time"))
    return u.select("id", field("login_name"), field("name"), field("phone_num"), field("email"),
                    field("user_level"), field("birthday"), field("gender"), text_time("create_time"))


def skus(log: DataFrame, before=None) -> DataFrame:
    s = latest(log, "sku_info", before=before, fields=(
        "spu_id", "price", "sku_name", "tm_id", "category3_id", "category2_id", "category1_id", "create_time"))
    return s.select(F.col("id").alias("sku_id"), field("spu_id", "bigint"), money("price"), field("sku_name"),
                    field("tm_id", "bigint"), field("category3_id", "bigint"), field("category2_id", "bigint"),
                    field("category1_id", "bigint"), text_time("create_time"))


def inserted(log: DataFrame, tbl: str, *fields: str) -> DataFrame:
    """Insert images of a table, one per id (lowest seq), with ``id`` and these fields in ``data``."""
    return first_inserts(log, tbl, fields)
