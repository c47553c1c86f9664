"""Sensor readings derived from the generic ``events`` table: sensor = user_id, time = ts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def readings(events: DataFrame, keep_null_values: bool = False, timed: bool = True) -> DataFrame:
    """``(user_id, event_id, ts, value)`` with ``ts`` as a UTC timestamp. A reading needs a sensor, and a
    time wherever time plays a part (``timed``)."""
    df = (events.select("user_id", "event_id", F.col("ts").cast("timestamp").alias("ts"), "value")
          .where(F.col("user_id").isNotNull() & (F.col("ts").isNotNull() | F.lit(not timed))))
    return df if keep_null_values else df.where(F.col("value").isNotNull())
