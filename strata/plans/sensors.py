"""Time-series jobs over sensor readings (sensor = ``user_id``, reading = ``value`` of events)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.sequence import carry_forward_max, previous_row, row_numbers, trailing_range
from strata.operators.timers import fold_segments
from strata.operators.topk import top_k_per_group
from strata.operators.windows import tumbling_end
from strata.session import load_table
from strata.sources.readings import readings

MICROS = 1_000_000


def _readings(spark: SparkSession, data_dir: str, keep_null_values: bool = False, timed: bool = True) -> DataFrame:
    return (readings(load_table(spark, data_dir, "events"), keep_null_values, timed)
            .withColumn("t", F.unix_seconds("ts")).withColumn("t_us", F.unix_micros("ts")))


def _with_previous(df: DataFrame) -> DataFrame:
    return previous_row(df, ["user_id"], "t", ["t_us", "event_id"], ["value"], "_prev")


def reading_jump_alert(spark: SparkSession, data_dir: str, threshold: float = 1.7) -> DataFrame:
    """Readings that differ from the same sensor's previous reading by more than ``threshold``;
    the first reading of a sensor never alerts."""
    r = _with_previous(_readings(spark, data_dir))
    return (r.where(F.abs(F.col("value") - F.col("_prev.value")) > threshold)
            .select("user_id", "event_id", "ts", F.col("_prev.value").alias("prev_value"), "value"))


def reading_window_stats(spark: SparkSession, data_dir: str, size: int = 3600) -> DataFrame:
    """Count, mean, floored mean, minimum and maximum reading per sensor and tumbling window."""
    return (_readings(spark, data_dir)
            .groupBy("user_id", tumbling_end("ts", size).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean_value"),
                 F.floor(F.avg("value")).cast("bigint").alias("floor_mean"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value")))


def reading_count_windows(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 2) -> DataFrame:
    """Every ``slide``-th reading of a sensor, aggregate its last ``size`` readings. Each reading
    is copied into the (at most size/slide) count windows it belongs to, so no sensor's
    readings have to sit in one task."""
    numbered = row_numbers(_readings(spark, data_dir), ["user_id"], "t", ["t_us", "event_id"], "m")
    # Windows end at every multiple of ``slide`` from m to m + size - 1.
    first = ((F.col("m") + slide - 1) / slide).cast("bigint") * slide
    ends = F.sequence(first, F.col("m") + size - 1, F.lit(slide).cast("bigint"))
    copies = numbered.select("user_id", "value", "m", F.explode(ends).alias("n"))
    # A window is only emitted once its end reading exists.
    last = numbered.select("user_id", F.col("m").alias("n"))
    agg = (copies.groupBy("user_id", "n")
           .agg(F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_value"),
                F.max("value").alias("max_value"), F.sum("value").alias("sum_value")))
    return agg.join(last, ["user_id", "n"], "left_semi").select(
        "user_id", "n", "readings", "min_value", "max_value", "sum_value")


def top_two_readings(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` greatest readings of each sensor with ranks 1..n (ties take consecutive ranks)."""
    ranked = top_k_per_group(_readings(spark, data_dir, timed=False), ["user_id"],
                             [F.col("value").desc(), F.col("t_us"), F.col("event_id")], n)
    return ranked.select("user_id", F.col("rank").cast("int"), "value")


def timed_reading_buffer(spark: SparkSession, data_dir: str, span: int = 10) -> DataFrame:
    """The first reading opens a ``span``-second buffer; at its due time the buffer's size is
    emitted and the next reading opens a new one."""
    span_us = span * MICROS
    item = F.struct(F.col("t_us").alias("t"), F.col("event_id").alias("id"))
    init = ("named_struct('open', false, 'opened', 0L, 'due', 0L, 'cnt', 0L, "
            "'out', cast(array() as array<struct<opened:bigint,due:bigint,cnt:bigint>>))")
    fired = "(acc.open AND x.t >= acc.due)"
    out1 = (f"if({fired}, array_append(acc.out, named_struct('opened', acc.opened, 'due', acc.due, "
            "'cnt', acc.cnt)), acc.out)")
    step = (f"if(acc.open AND NOT {fired}, named_struct('open', true, 'opened', acc.opened, 'due', acc.due, "
            f"'cnt', acc.cnt + 1, 'out', acc.out), named_struct('open', true, 'opened', x.t, "
            f"'due', x.t + {span_us}L, 'cnt', 1L, 'out', {out1}))")
    finish = ("if(acc.open, array_append(acc.out, named_struct('opened', acc.opened, 'due', acc.due, "
              "'cnt', acc.cnt)), acc.out)")
    out = fold_segments(_readings(spark, data_dir), ["user_id"], "t_us", span_us, item, init, step, finish,
                        block_us=3600 * MICROS)
    return out.select("user_id", F.timestamp_micros("opened").alias("opened"),
                      F.timestamp_micros("due").alias("due"), F.col("cnt").alias("readings"))


def rising_reading_alert(spark: SparkSession, data_dir: str, span: int = 10) -> DataFrame:
    """A rise over the previous reading starts a ``span``-second timer, a fall before it is due
    cancels it, an equal reading does nothing; a timer that is not cancelled fires."""
    span_us = span * MICROS
    r = _with_previous(_readings(spark, data_dir))
    item = F.struct(F.col("t_us").alias("t"), F.col("event_id").alias("id"),
                    F.signum(F.col("value") - F.col("_prev.value")).cast("int").alias("d"))
    init = ("named_struct('open', false, 'started', 0L, 'due', 0L, "
            "'out', cast(array() as array<struct<started:bigint,due:bigint>>))")
    fired = "(acc.open AND x.t >= acc.due)"
    out1 = f"if({fired}, array_append(acc.out, named_struct('started', acc.started, 'due', acc.due)), acc.out)"
    open1 = f"(acc.open AND NOT {fired})"
    step = (f"if(x.d = 1 AND NOT {open1}, named_struct('open', true, 'started', x.t, 'due', x.t + {span_us}L, "
            f"'out', {out1}), if(x.d = -1 AND {open1}, named_struct('open', false, 'started', 0L, 'due', 0L, "
            f"'out', {out1}), named_struct('open', {open1}, 'started', acc.started, 'due', acc.due, "
            f"'out', {out1})))")
    finish = "if(acc.open, array_append(acc.out, named_struct('started', acc.started, 'due', acc.due)), acc.out)"
    out = fold_segments(r, ["user_id"], "t_us", span_us, item, init, step, finish, block_us=3600 * MICROS)
    return out.select("user_id", F.timestamp_micros("started").alias("started"),
                      F.timestamp_micros("due").alias("due"))


def reading_timer_fires(spark: SparkSession, data_dir: str, delay: int = 10) -> DataFrame:
    """Each reading sets a timer ``delay`` seconds after its time; timers of a sensor at the same
    instant merge. One row per sensor and fire time with the readings that set it."""
    r = _readings(spark, data_dir, keep_null_values=True)
    return (r.groupBy("user_id", (F.col("ts") + F.expr(f"INTERVAL {delay} SECONDS")).alias("fire_at"))
            .agg(F.count(F.lit(1)).alias("readings")))


_READINGS = ("(SELECT user_id, event_id, ts, value FROM events "
             "WHERE value IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL)")

READING_JUMP_ALERT_SQL = f"""
WITH o AS (SELECT *, lag(value) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev FROM {_READINGS})
SELECT user_id, event_id, ts, prev AS prev_value, value FROM o WHERE abs(value - prev) > 1.7
"""

READING_WINDOW_STATS_SQL = f"""
SELECT user_id, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
       avg(value) AS mean_value, floor(avg(value))::BIGINT AS floor_mean, min(value) AS min_value,
       max(value) AS max_value
FROM {_READINGS} GROUP BY ALL
"""

READING_COUNT_WINDOWS_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS n FROM {_READINGS}),
w AS (SELECT user_id, n, count(*) OVER f AS readings, min(value) OVER f AS min_value,
             max(value) OVER f AS max_value, sum(value) OVER f AS sum_value
      FROM o WINDOW f AS (PARTITION BY user_id ORDER BY n ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT * FROM w WHERE n % 2 = 0
"""

TOP_TWO_READINGS_SQL = """
WITH o AS (SELECT user_id, value, row_number() OVER (PARTITION BY user_id ORDER BY value DESC) AS rk FROM events
           WHERE value IS NOT NULL AND user_id IS NOT NULL)
SELECT user_id, rk::INT AS rank, value FROM o WHERE rk <= 2
"""

READING_TIMER_FIRES_SQL = """
SELECT user_id, ts + INTERVAL 10 SECOND AS fire_at, count(*) AS readings FROM events
WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""


def reading_alarms(spark: SparkSession, data_dir: str, threshold: float = 32.0) -> DataFrame:
    """Tap on the reading stream: every reading passes on, and readings below ``threshold`` are
    also copied to this alarm output."""
    return _readings(spark, data_dir).where(F.col("value") < threshold).select("user_id", "event_id", "ts", "value")


READING_ALARMS_SQL = f"""
SELECT user_id, event_id, ts, value FROM {_READINGS} WHERE value < 32.0
"""


def sensor_live_feed(spark: SparkSession, data_dir: str, delay_ms: int = 1000, span_ms: int = 60_000, heartbeat: int = 1,
                     late: bool | None = None) -> DataFrame:
    """Every reading with figures over the ``span_ms`` milliseconds up to it, or marked as late.

    Only heartbeats, the readings of sensor ``heartbeat``, advance a gateway's watermark: to the greatest time among
    those that came before, less ``delay_ms``. So a sensor with a wrong clock can't make the others late. Late readings
    have no figures and count in none. ``late`` selects one kind (late readings are the side output).
    """
    log = load_table(spark, data_dir, "sensor_log").withColumn("beat", F.when(F.col("sensor_id") == heartbeat, F.col("ts")))
    marked = carry_forward_max(log, ["gateway_id"], "reading_id", "beat", "newest_beat", block=100_000).where(F.col("sensor_id") != heartbeat)
    marked = marked.withColumn("late", F.coalesce(F.col("ts") < F.col("newest_beat") - delay_ms, F.lit(False)))
    value = F.when(~F.col("late"), F.col("temperature"))
    figures = {"readings": F.count(value), "mean_temperature": F.avg(value), "min_temperature": F.min(value), "max_temperature": F.max(value)}
    found = trailing_range(marked, ["gateway_id", "sensor_id", "late"], "ts", span_ms, figures, block=3_600_000)
    out = found.select("reading_id", "gateway_id", "sensor_id", F.timestamp_millis("ts").alias("ts"), "late",
                       *[F.when(~F.col("late"), F.col(name)).alias(name) for name in figures])
    return out if late is None else out.where(F.col("late") == late)


SENSOR_LIVE_FEED_SQL = r"""
WITH m AS (SELECT *, coalesce(ts < max(CASE WHEN sensor_id = 1 THEN ts END) OVER (PARTITION BY gateway_id ORDER BY reading_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000, false) AS late FROM sensor_log)
SELECT reading_id, gateway_id, sensor_id, make_timestamp(ts * 1000), late, CASE WHEN NOT late THEN count(temperature) OVER w END,
       CASE WHEN NOT late THEN avg(temperature) OVER w END, CASE WHEN NOT late THEN min(temperature) OVER w END, CASE WHEN NOT late THEN max(temperature) OVER w END
FROM m WHERE sensor_id <> 1
WINDOW w AS (PARTITION BY gateway_id, sensor_id, late ORDER BY ts RANGE BETWEEN 60000 PRECEDING AND CURRENT ROW)
"""
