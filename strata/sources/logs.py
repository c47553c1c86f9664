"""Shop logs: user behaviour, web access, ad clicks, logins, order events, receipts, visit actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def norm(col: str | Column) -> Column:
    """Trimmed, lower-cased text; the normal form of every enum-like field in the logs."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def behavior(df: DataFrame) -> DataFrame:
    """User behaviour rows with the action normalised and an event-time column ``event_time``."""
    return df.withColumn("action", norm("behavior")).withColumn("event_time", F.timestamp_seconds("ts"))


def access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``ip user - dd/MM/yyyy:HH:mm:ss +0000 METHOD url`` lines split on single spaces.

    Lines with fewer than seven fields or an unparsable time are dropped.
    """
    parts = F.split(F.col(line_col), " ")
    ts = F.try_to_timestamp(parts.getItem(3), F.lit("dd/MM/yyyy:HH:mm:ss"))
    return (lines
            .where(F.size(parts) >= 7)
            .select(parts.getItem(0).alias("ip"), parts.getItem(1).alias("user"),
                    ts.alias("event_time"), parts.getItem(5).alias("method"),
                    parts.getItem(6).alias("url"), *[c for c in lines.columns if c != line_col])
            .where(F.col("event_time").isNotNull()))


def login_log(df: DataFrame) -> DataFrame:
    return df.withColumn("kind", norm("event_type")).withColumn("event_time", F.timestamp_seconds("ts"))


def ad_clicks(df: DataFrame) -> DataFrame:
    """Ad clicks with a normalised province (NULL when empty) and the UTC day."""
    p = norm("province")
    return (df.withColumn("province_norm", F.when(p != "", p))
              .withColumn("event_time", F.timestamp_seconds("ts"))
              .withColumn("day", F.to_date(F.timestamp_seconds("ts"))))


# Field names of one underscore-separated session action line, in order.
VISIT_FIELDS = ["date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
                "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
                "pay_category_ids", "pay_product_ids", "city_id"]


def visit_actions(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid 13-field session action lines, typed; ``-1`` and ``null`` sentinels become NULL."""
    parts = F.split(F.col(line_col), "_")
    cols = {name: parts.getItem(i) for i, name in enumerate(VISIT_FIELDS)}

    def id_list(c: Column) -> Column:
        return F.when(c != "null", F.split(c, ","))

    return (lines.where(F.size(parts) == len(VISIT_FIELDS))
            .select(cols["date"].alias("date"),
                    cols["user_id"].try_cast("bigint").alias("user_id"),
                    cols["session_id"].alias("session_id"),
                    cols["page_id"].try_cast("bigint").alias("page_id"),
                    cols["action_time"].alias("action_time"),
                    F.when(cols["search_keyword"] != "null", cols["search_keyword"]).alias("search_keyword"),
                    F.when(cols["click_category_id"].try_cast("bigint") != -1,
                           cols["click_category_id"].try_cast("bigint")).alias("click_category_id"),
                    F.when(cols["click_product_id"].try_cast("bigint") != -1,
                           cols["click_product_id"].try_cast("bigint")).alias("click_product_id"),
                    id_list(cols["order_category_ids"]).alias("order_category_ids"),
                    id_list(cols["order_product_ids"]).alias("order_product_ids"),
                    id_list(cols["pay_category_ids"]).alias("pay_category_ids"),
                    id_list(cols["pay_product_ids"]).alias("pay_product_ids"),
                    cols["city_id"].try_cast("bigint").alias("city_id")))


def classify_lines(lines: DataFrame, line_col: str = "line", out: str = "kind") -> DataFrame:
    """Tag raw lines by their first character: ``letter`` (a-z, A-Z), ``number`` (0-9) or
    ``other``, the way the log collector routes lines to its channels."""
    first = F.substring(F.col(line_col), 1, 1)
    kind = F.when(first.rlike("^[a-zA-Z]$"), "letter").when(first.rlike("^[0-9]$"), "number").otherwise("other")
    return lines.withColumn(out, kind)
