"""Mobile app log lines: single JSON records and ``epochMillis|{...,"et":[...]}`` batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields of a single startup or event record, all read as text and typed afterwards
# (``ts`` may arrive as a number or as a numeric string).
RECORD_SCHEMA = ("mid string, uid string, appId string, area string, os string, channel string, "
                 "logType string, ts string, version string, model string, brand string, lang string, "
                 "network string, eventId string, pageId string, nextPageId string, itemId string")

# Outer object of a batched event line; each element of ``et`` is one event.
BATCH_SCHEMA = ("mid string, uid string, os string, area string, "
                "et array<struct<en string, ett string, kv map<string, string>>>")

OUTPUT_COLUMNS = ["log_type", "mid", "uid", "event_id", "item_id", "ts", "area", "os", "channel",
                  "version", "ingest_ts"]


def epoch_millis(text: Column) -> Column:
    """Epoch milliseconds given as an integer number or a numeric string, as a timestamp."""
    t = F.trim(text)
    return F.timestamp_millis(F.coalesce(t.try_cast("bigint"), t.try_cast("decimal(20,0)").cast("bigint")))


def classify(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Tag each raw line as ``record``, ``batch`` or ``bad`` and keep the trimmed text."""
    t = F.trim(F.col(line_col))
    is_object = F.json_object_keys(t).isNotNull()
    is_batch = t.rlike(r"^[0-9]+\|")
    return lines.withColumn("text", t).withColumn(
        "shape", F.when(is_object, "record").when(is_batch, "batch").otherwise("bad"))


def parse(lines: DataFrame, ingest_ts: Column | None = None, line_col: str = "line",
          extra: tuple[str, ...] = (), include_bad: bool = True, include_batches: bool = True) -> DataFrame:
    """Parse raw lines into records: one row per startup, event or batched event.

    ``extra`` names further record fields (e.g. ``model``) to carry for startup summaries.
    Rows that are not usable records get ``log_type`` NULL and keep the raw ``text``;
    :func:`records` and :func:`quarantine` split the two.
    """
    stamped = classify(lines, line_col).withColumn(
        "ingest_ts", ingest_ts if ingest_ts is not None else F.current_timestamp())
    # A batch gives several rows; where bad lines are kept, its number finds them together again.
    origin = ([F.col(line_col).alias("raw"), F.monotonically_increasing_id().alias("line_no")] if include_bad else [])
    stamped = stamped.select("text", "ingest_ts", "shape", *origin)
    origin = ["raw", "line_no"] if include_bad else []
    rec = F.from_json(F.col("text"), RECORD_SCHEMA)
    singles = stamped.where(F.col("shape") == "record").select(
        F.col("text"), F.col("ingest_ts"),
        F.when(rec.logType.isin("startup", "event"), rec.logType).alias("log_type"),
        rec.mid.alias("mid"), rec.uid.alias("uid"),
        F.when(rec.logType == "event", rec.eventId).alias("event_id"),
        rec.itemId.try_cast("bigint").alias("item_id"), epoch_millis(rec.ts).alias("ts"),
        rec.area.alias("area"), rec.os.alias("os"), rec.channel.alias("channel"),
        rec.version.alias("version"), *[rec[c].alias(c) for c in extra], *origin)
    bat = F.from_json(F.expr("substring(text, instr(text, '|') + 1)"), BATCH_SCHEMA)
    batches = (stamped.where(F.col("shape") == "batch")
               .select("text", "ingest_ts", *origin, bat.alias("b"),
                       F.json_object_keys(F.expr("substring(text, instr(text, '|') + 1)")).alias("keys"))
               .select("text", "ingest_ts", *origin, "b", F.explode_outer(
                   F.when(F.col("keys").isNotNull(), F.col("b.et"))).alias("e"))
               .select(F.col("text"), F.col("ingest_ts"),
                       F.when(F.col("e").isNotNull(), F.lit("event")).alias("log_type"),
                       F.col("b.mid").alias("mid"), F.col("b.uid").alias("uid"),
                       F.col("e.en").alias("event_id"),
                       F.col("e.kv").getItem("itemId").try_cast("bigint").alias("item_id"),
                       epoch_millis(F.col("e.ett")).alias("ts"),
                       F.col("b.area").alias("area"), F.col("b.os").alias("os"),
                       F.lit(None).cast("string").alias("channel"),
                       F.lit(None).cast("string").alias("version"),
                       *[F.lit(None).cast("string").alias(c) for c in extra], *origin))
    bad = stamped.where(F.col("shape") == "bad").select(
        "text", "ingest_ts", *[F.lit(None).cast("string").alias(c) for c in
                               ["log_type", "mid", "uid", "event_id"]],
        F.lit(None).cast("bigint").alias("item_id"), F.lit(None).cast("timestamp").alias("ts"),
        *[F.lit(None).cast("string").alias(c) for c in ["area", "os", "channel", "version", *extra]], *origin)
    parsed = singles.unionByName(batches) if include_batches else singles
    if include_bad:
        parsed = parsed.unionByName(bad)
    usable = (F.col("log_type").isNotNull() & F.col("mid").isNotNull() & (F.col("mid") != "")
              & F.col("ts").isNotNull())
    return parsed.withColumn("log_type", F.when(usable, F.col("log_type")))


def records(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Usable records only, in the published column order."""
    return parsed.where(F.col("log_type").isNotNull()).select(*OUTPUT_COLUMNS, *extra)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines with an unusable record, each as it arrived: one row per line, also where lines are equal."""
    bad = parsed.where(F.col("log_type").isNull()).dropDuplicates(["line_no"])
    return bad.select(F.col("raw").alias("text"), "ingest_ts")


def startups(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Startup records with their UTC day."""
    return (records(parse(lines, extra=extra, include_bad=False, include_batches=False), extra).where(F.col("log_type") == "startup")
            .withColumn("day", F.to_date("ts")))


def events(lines: DataFrame) -> DataFrame:
    """Event records, batched events included."""
    return records(parse(lines, include_bad=False)).where(F.col("log_type") == "event")
