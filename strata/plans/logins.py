"""Login-failure detection: timer-based bursts and two pattern matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.patterns import match_consecutive
from strata.operators.timers import fold_segments
from strata.session import load_table
from strata.sources import logs


def _logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.login_log(load_table(spark, data_dir, "login_log"))


def login_fail_burst(spark: SparkSession, data_dir: str, span: int = 2, n: int = 2) -> DataFrame:
    """The first failure opens a ``span``-second timer collecting further failures; a success
    before expiry discards it; at expiry ``n`` or more failures are reported."""
    rows = (_logins(spark, data_dir).where(F.col("kind").isin("fail", "success"))
            .withColumn("t_us", F.col("ts") * 1_000_000))
    span_us = span * 1_000_000
    item = F.struct(F.col("t_us").alias("t"), F.when(F.col("kind") == "fail", 0).otherwise(1).alias("k"))
    init = ("named_struct('open', false, 'exp', 0L, 'first', 0L, 'last', 0L, 'cnt', 0L, "
            "'out', cast(array() as array<struct<first:bigint,last:bigint,cnt:bigint>>))")
    fired = "(acc.open AND x.t >= acc.exp)"
    out1 = (f"if({fired} AND acc.cnt >= {n}, array_append(acc.out, named_struct('first', acc.first, "
            "'last', acc.last, 'cnt', acc.cnt)), acc.out)")
    open1 = f"(acc.open AND NOT {fired})"
    step = (f"if(x.k = 0, if({open1}, named_struct('open', true, 'exp', acc.exp, 'first', acc.first, "
            f"'last', x.t, 'cnt', acc.cnt + 1, 'out', {out1}), named_struct('open', true, 'exp', x.t + {span_us}L, "
            f"'first', x.t, 'last', x.t, 'cnt', 1L, 'out', {out1})), named_struct('open', false, 'exp', 0L, "
            f"'first', 0L, 'last', 0L, 'cnt', 0L, 'out', {out1}))")
    finish = (f"if(acc.open AND acc.cnt >= {n}, array_append(acc.out, named_struct('first', acc.first, "
              "'last', acc.last, 'cnt', acc.cnt)), acc.out)")
    bursts = fold_segments(rows, ["user_id"], "t_us", span_us, item, init, step, finish)
    return bursts.select("user_id", F.timestamp_micros("first").alias("first_fail"),
                         F.timestamp_micros("last").alias("last_fail"), F.col("cnt").alias("fails"))


def login_fail_repeated(spark: SparkSession, data_dir: str, n: int = 3, within: int = 4) -> DataFrame:
    """``n`` failures of a user (other events may come between) spanning less than ``within``
    seconds; matches overlap."""
    fails = (load_table(spark, data_dir, "login_log").distinct()
             .where(F.lower(F.trim("event_type")) == "fail"))
    m = match_consecutive(fails, ["user_id"], "ts", F.lit(True), n, within)
    return m.select("user_id", F.timestamp_seconds("first_t").alias("first_fail"),
                    F.timestamp_seconds("last_t").alias("last_fail"))


def login_fail_consecutive(spark: SparkSession, data_dir: str, n: int = 3, within: int = 10) -> DataFrame:
    """``n`` adjacent failures of a user with no other attempt between them, spanning less than
    ``within`` seconds; failures sort before other attempts of the same second."""
    rows = logs.login_log(load_table(spark, data_dir, "login_log").distinct())
    is_fail = F.col("kind") == "fail"
    m = match_consecutive(rows.withColumn("_other", F.when(is_fail, 0).otherwise(1)), ["user_id"], "ts",
                          is_fail, n, within, order=[F.col("_other")])
    return m.select("user_id", F.timestamp_seconds("first_t").alias("first_fail"),
                    F.timestamp_seconds("last_t").alias("last_fail"))


LOGIN_FAIL_REPEATED_SQL = """
WITH f AS (SELECT DISTINCT * FROM login_log WHERE lower(trim(event_type)) = 'fail'),
o AS (SELECT user_id, ts, lead(ts, 2) OVER (PARTITION BY user_id ORDER BY ts) AS t2 FROM f)
SELECT user_id, make_timestamp(ts * 1000000) AS first_fail, make_timestamp(t2 * 1000000) AS last_fail
FROM o WHERE t2 IS NOT NULL AND t2 - ts < 4
"""

LOGIN_FAIL_CONSECUTIVE_SQL = """
WITH f AS (SELECT DISTINCT * FROM login_log),
o AS (SELECT user_id, ts, lower(trim(event_type)) = 'fail' AS ok,
             lead(lower(trim(event_type)) = 'fail', 1) OVER w AS ok1,
             lead(lower(trim(event_type)) = 'fail', 2) OVER w AS ok2,
             lead(ts, 2) OVER w AS t2
      FROM f WINDOW w AS (PARTITION BY user_id ORDER BY ts,
                          CASE WHEN lower(trim(event_type)) = 'fail' THEN 0 ELSE 1 END))
SELECT user_id, make_timestamp(ts * 1000000) AS first_fail, make_timestamp(t2 * 1000000) AS last_fail
FROM o WHERE ok AND ok1 AND ok2 AND t2 - ts < 10
"""
