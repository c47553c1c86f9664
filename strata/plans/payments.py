"""Order payment jobs: payment status per order and reconciliation with provider receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.patterns import next_row
from strata.session import load_table
from strata.sources import logs


def order_pay_status(spark: SparkSession, data_dir: str, limit: int = 900,
                     status: str | None = None) -> DataFrame:
    """Classify every order as paid, paid_late, timeout or pay_no_create with a ``limit``-second
    payment window. ``status`` selects one outcome (``timeout`` is the side output)."""
    ev = load_table(spark, data_dir, "order_events").withColumn("kind", logs.norm("event_type"))
    per_order = (ev.where(F.col("kind").isin("create", "pay")).groupBy("order_id").agg(
        F.min(F.when(F.col("kind") == "create", F.col("ts"))).alias("created"),
        # Of payments at the same time, one with a transaction id comes first.
        F.min(F.when(F.col("kind") == "pay", F.struct("ts", F.col("tx_id").isNull().alias("no_id"), "tx_id"))).alias("pay")))
    st = (F.when(F.col("created").isNull(), "pay_no_create")
          .when(F.col("pay").isNull(), "timeout")
          .when(F.col("pay.ts") < F.col("created") + limit, "paid")
          .otherwise("paid_late"))
    out = per_order.select("order_id", st.alias("status"),
                           F.timestamp_seconds("created").alias("created_at"),
                           F.timestamp_seconds("pay.ts").alias("paid_at"), F.col("pay.tx_id").alias("tx_id"))
    return out if status is None else out.where(F.col("status") == status)


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = load_table(spark, data_dir, "order_events")
    return ev.where((logs.norm("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))


def tx_reconcile(spark: SparkSession, data_dir: str, before: int = 3, after: int = 5) -> DataFrame:
    """Match payments with receipts of the same transaction id within ``before`` seconds before
    and ``after`` seconds after the payment; list unmatched payments and receipts too."""
    p = _payments(spark, data_dir).select("tx_id", "order_id", F.col("ts").alias("pay_ts"))
    r = load_table(spark, data_dir, "receipts").select("tx_id", "channel", F.col("ts").alias("receipt_ts"))
    # Rows meet by transaction id and time bucket, so one id with very many rows is spread over many tasks.
    # One side lies in the bucket of its time, the other in each bucket that a match may have.
    bucket = lambda ts: F.floor(ts / (before + after + 1))
    pay_at, receipt_at = p.withColumn("bucket", bucket(F.col("pay_ts"))), r.withColumn("bucket", bucket(F.col("receipt_ts")))
    pay_near = p.withColumn("bucket", F.explode(F.sequence(
        bucket(F.col("pay_ts") - before), bucket(F.col("pay_ts") + after))))
    receipt_near = r.withColumn("bucket", F.explode(F.sequence(
        bucket(F.col("receipt_ts") - after), bucket(F.col("receipt_ts") + before))))
    cond = F.expr(f"p.tx_id = r.tx_id and p.bucket = r.bucket and receipt_ts between pay_ts - {before} and pay_ts + {after}")
    matched = pay_near.alias("p").join(receipt_at.alias("r"), cond).select(
        F.lit("matched").alias("kind"), "p.tx_id", "order_id", "pay_ts", "channel", "receipt_ts")
    lonely_pay = pay_at.alias("p").join(receipt_near.alias("r"), cond, "left_anti").select(
        F.lit("unmatched_pay").alias("kind"), "tx_id", "order_id", "pay_ts",
        F.lit(None).cast("string").alias("channel"), F.lit(None).cast("bigint").alias("receipt_ts"))
    lonely_receipt = receipt_at.alias("r").join(pay_near.alias("p"), cond, "left_anti").select(
        F.lit("unmatched_receipt").alias("kind"), "tx_id", F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("bigint").alias("pay_ts"), "channel", "receipt_ts")
    return (matched.unionByName(lonely_pay).unionByName(lonely_receipt)
            .withColumn("pay_ts", F.timestamp_seconds("pay_ts"))
            .withColumn("receipt_ts", F.timestamp_seconds("receipt_ts")))


ORDER_PAY_STATUS_SQL = """
WITH e AS (SELECT *, lower(trim(event_type)) AS k FROM order_events WHERE lower(trim(event_type)) IN ('create', 'pay')),
o AS (SELECT order_id, min(ts) FILTER (WHERE k = 'create') AS c, min(ts) FILTER (WHERE k = 'pay') AS p,
             arg_min(tx_id, (ts, tx_id)) FILTER (WHERE k = 'pay') AS tx
      FROM e GROUP BY order_id)
SELECT order_id, CASE WHEN c IS NULL THEN 'pay_no_create' WHEN p IS NULL THEN 'timeout'
                      WHEN p < c + 900 THEN 'paid' ELSE 'paid_late' END AS status,
       make_timestamp(c * 1000000) AS created_at, make_timestamp(p * 1000000) AS paid_at, tx AS tx_id
FROM o
"""

TX_RECONCILE_SQL = """
WITH p AS (SELECT row_number() OVER () AS pid, tx_id, order_id, ts FROM order_events
           WHERE lower(trim(event_type)) = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''),
r AS (SELECT row_number() OVER () AS rid, * FROM receipts),
m AS (SELECT p.*, r.rid, r.channel, r.ts AS rts FROM p JOIN r ON p.tx_id = r.tx_id AND r.ts BETWEEN p.ts - 3 AND p.ts + 5)
SELECT 'matched' AS kind, tx_id, order_id, make_timestamp(ts * 1000000), channel, make_timestamp(rts * 1000000) FROM m
UNION ALL
SELECT 'unmatched_pay', tx_id, order_id, make_timestamp(ts * 1000000), NULL, NULL FROM p WHERE pid NOT IN (SELECT pid FROM m)
UNION ALL
SELECT 'unmatched_receipt', tx_id, NULL, NULL, channel, make_timestamp(ts * 1000000) FROM r WHERE rid NOT IN (SELECT rid FROM m)
"""


def order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of :func:`order_pay_status`: orders created and never paid."""
    return order_pay_status(spark, data_dir, status="timeout")


def order_paid_next(spark: SparkSession, data_dir: str, limit: int = 5, status: str | None = None) -> DataFrame:
    """Orders whose creation is followed at once by their payment, in less than ``limit`` seconds, and as ``timeout`` those
    creations that nothing follows in that time. Where another event comes first, neither holds and there is no row.
    ``status`` selects one outcome (``timeout`` is the side output)."""
    events = load_table(spark, data_dir, "order_events").select("order_id", logs.norm("event_type").alias("kind"), "ts")
    judged = next_row(events, ["order_id"], "ts", ["kind"], ["kind", "ts"], limit).where("kind = 'create' and (next is null or next.kind = 'pay')")
    out = judged.select("order_id", F.timestamp_seconds("ts").alias("created_at"),
                        F.when(F.col("next").isNull(), "timeout").otherwise("paid").alias("status"), F.timestamp_seconds("next.ts").alias("paid_at"))
    return out if status is None else out.where(F.col("status") == status)


ORDER_PAID_NEXT_SQL = r"""
WITH e AS (SELECT order_id, lower(trim(event_type)) AS kind, ts FROM order_events),
     n AS (SELECT *, lead(kind) OVER w AS next_kind, lead(ts) OVER w AS next_ts FROM e WINDOW w AS (PARTITION BY order_id ORDER BY ts, kind))
SELECT order_id, to_timestamp(ts), CASE WHEN next_ts < ts + 5 THEN 'paid' ELSE 'timeout' END, CASE WHEN next_ts < ts + 5 THEN to_timestamp(next_ts) END
FROM n WHERE kind = 'create' AND (next_ts IS NULL OR next_ts >= ts + 5 OR next_kind = 'pay')
"""
