"""Text jobs over the document corpus and product names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.sets import subtract_keep_duplicates
from strata.session import load_table
from strata.sources import binlog

# Runs of white space: ASCII and Unicode spaces, line and paragraph separators and the
# information separators U+001C..U+001F.
WHITESPACE = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]+"


def word_count(spark: SparkSession, data_dir: str, pattern: str = WHITESPACE) -> DataFrame:
    """Token counts over all lines of all documents; tokens keep their case and characters.
    Counting is a grouped aggregate with map-side partial counts, so frequent words do not
    concentrate rows in one task."""
    docs = load_table(spark, data_dir, "documents").select("text")
    words = docs.select(F.explode(F.split("text", pattern)).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_split_to_array(text, '\s+')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""


def product_word_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per word of the product name, in lower case, without the order lines that were refunded."""
    log = load_table(spark, data_dir, "db_binlog")
    pair = [F.col("data")[c].try_cast("bigint").alias(c) for c in ("order_id", "sku_id")]
    lines = binlog.latest(log, "order_detail", fields=("order_id", "sku_id", "sku_name", "sku_num")).select(
        *pair, F.lower(F.col("data")["sku_name"]).alias("name"), F.coalesce(F.col("data")["sku_num"].try_cast("bigint"), F.lit(0)).alias("units"))
    refunds = binlog.latest(log, "order_refund_info", fields=("order_id", "sku_id")).select(*pair).dropna()
    sold = subtract_keep_duplicates(lines, refunds, ["order_id", "sku_id"])
    words = sold.select(F.explode(F.split("name", r"[ \t\n\x0B\f\r]+")).alias("word"), "units").where("word != ''")
    return words.groupBy("word").agg(F.sum("units").alias("units"))


PRODUCT_WORD_SALES_SQL = r"""
WITH c AS (SELECT * FROM db_binlog WHERE tbl IN ('order_detail', 'order_refund_info')
           QUALIFY row_number() OVER (PARTITION BY tbl, data['id'] ORDER BY seq DESC) = 1),
     l AS (SELECT TRY_CAST(data['order_id'] AS BIGINT) AS o, TRY_CAST(data['sku_id'] AS BIGINT) AS s, tbl, lower(data['sku_name']) AS name,
                  coalesce(TRY_CAST(data['sku_num'] AS BIGINT), 0) AS units FROM c WHERE op <> 'delete')
SELECT word, CAST(sum(units) AS BIGINT) FROM (
    SELECT unnest(regexp_split_to_array(name, '[ \t\n\x0B\f\r]+')) AS word, units FROM l
    WHERE tbl = 'order_detail' AND NOT EXISTS (SELECT 1 FROM l r WHERE r.tbl = 'order_refund_info' AND r.o = l.o AND r.s = l.s))
WHERE word <> '' GROUP BY word
"""
