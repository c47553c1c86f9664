"""Tables kept current by streams, whatever the order in which their input arrives.

Each run reads what is new in a folder of files, merges it into keyed stores under ``store_dir`` and returns the table as it
now stands. A restart goes on from the checkpoint; late rows correct what was stored before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.topk import top_counts_per_window
from strata.operators.windows import floor_to, range_counts
from strata.session import load_table, scratch_dir
from strata.sources import logs
from strata.sources.edu import parse_json_lines
from strata.streaming.store import KeyedStore, add_measures, latest_wins, replaced, replay_as_files, run_to_end

BEHAVIOR = "user_id bigint, item_id bigint, category_id int, behavior string, ts bigint"
MESSAGES = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
HOUR, DAY = 3600, 86400


def _ranked_items(panes: DataFrame, due: DataFrame, size: int, slide: int, n: int) -> DataFrame:
    """Top ``n`` items of the windows in ``due`` (``window_end``), from views per item and pane of ``slide`` seconds."""
    needed = due.select(F.explode(F.sequence(F.unix_seconds("window_end") - size, F.unix_seconds("window_end") - slide, F.lit(slide))).alias("pane")).distinct()
    held = panes.join(needed, "pane", "left_semi").select("item_id", "views", (F.col("pane") + slide).alias("low"), (F.col("pane") + size).alias("high"))
    counts = range_counts(held, ["item_id"], "low", "high", slide, weight="views", out="views").join(due, "window_end", "left_semi")
    ranked = top_counts_per_window(counts, "item_id", "views", n)
    return ranked.select("window_end", "item_id", "views", F.col("rank").cast("int"))


def follow_hot_items(spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str, size: int = HOUR, slide: int = 300, n: int = 5,
                     delay: int = 60, span: int = DAY) -> DataFrame:
    """Most viewed items of every sliding window, published as time goes on.

    The watermark is ``delay`` seconds behind the newest row. A window is published by the batch in which the watermark passes
    its end, and again by each later batch that brings views of it. Only views per item and pane are added up, in
    parts of ``span`` seconds; those that a batch doesn't touch are neither read nor written. The result also has the windows that are still open,
    ranked by the views so far. ``size`` must be a multiple of ``slide``.
    """
    assert size % slide == 0, "a window must be made of whole panes"
    panes = KeyedStore(spark, f"{store_dir}/panes", add_measures(["pane", "item_id"], ["views"]), part=F.floor(F.col("pane") / span))
    clock = KeyedStore(spark, f"{store_dir}/clock", lambda now, batch: (now.unionByName(batch) if now else batch).groupBy("clock").agg(F.max("ts").alias("ts")))
    tops = KeyedStore(spark, f"{store_dir}/tops", replaced(["window_end"]), part=F.floor(F.unix_seconds("window_end") / span))
    ends = lambda pane: F.explode(F.transform(F.sequence(pane + slide, pane + size, F.lit(slide)), F.timestamp_seconds))

    def watermark(before: int | None = None) -> int | None:
        now = clock.current(before=before)
        newest = now.agg(F.max("ts")).first()[0] if now else None
        return None if newest is None else newest - delay

    def parts_of(due: DataFrame) -> list[int]:
        """Parts with panes of the windows; a list as long as the time that the windows span."""
        end = F.unix_seconds("window_end")
        return [row[0] for row in due.select(F.explode(F.sequence(F.floor((end - size) / span), F.floor((end - slide) / span)))).distinct().collect()]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        viewed = (batch.where(logs.norm("behavior") == "pv").groupBy(floor_to(F.col("ts"), slide).alias("pane"), "item_id")
                  .agg(F.count("*").alias("views"))).persist()
        panes.upsert(viewed, batch_id)
        clock.upsert(batch.groupBy(F.lit(0).alias("clock")).agg(F.max("ts").alias("ts")), batch_id)
        passed, now = watermark(batch_id), watermark()
        touched = viewed.select("pane").distinct().select(ends(F.col("pane")).alias("window_end")).distinct()
        due = touched.where(F.unix_seconds("window_end") <= F.lit(now))
        if passed is not None:
            # Windows that earlier batches filled and that close now.
            closing = spark.range(passed // slide * slide + slide, now + 1, slide).select(F.timestamp_seconds("id").alias("window_end"))
            due = due.union(closing).distinct()
        due = due.persist()
        held = panes.current(parts_of(due))
        if held is not None:
            tops.upsert(_ranked_items(held, due, size, slide, n), batch_id)
        due.unpersist()
        viewed.unpersist()

    stream = spark.readStream.schema(BEHAVIOR).option("maxFilesPerTrigger", 1).parquet(source_dir)
    run_to_end(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))

    published, now = tops.current(), watermark()
    if now is None:
        return spark.createDataFrame([], "window_end timestamp, item_id bigint, views bigint, rank int")
    late = panes.current().where(F.col("pane") + size > now)
    still_open = late.select("pane").distinct().select(ends(F.col("pane")).alias("window_end")).distinct().where(F.unix_seconds("window_end") > now)
    ranked = _ranked_items(late, still_open, size, slide, n)
    return ranked if published is None else published.unionByName(ranked)


def hot_items_stream(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """Hot items by :func:`follow_hot_items`, over the behaviour log replayed as a stream of files. Equal to the batch job's result."""
    work = scratch_dir(spark, "hot-items")
    source = replay_as_files(load_table(spark, data_dir, "behavior_log"), f"{work}/source", files, ["ts", "user_id"])
    return follow_hot_items(spark, source, f"{work}/store", f"{work}/checkpoint")


MEMBER_FIELDS = {"uid": "bigint", "dn": "string", "memberlevel": "string", "ad_id": "int", "appregurl": "string", "siteid": "int", "vip_id": "int",
                 "paymoney": "decimal(38,4)"}
MEMBER_TOPICS = ("member", "memberregtype", "memberpaymoney")
# Topic of each lookup, its key, and the value looked up.
LOOKUPS = {"baseadlog": ("adid", "adname"), "basewebsite": ("siteid", "sitename"), "baseviplevel": ("vip_id", "vip_level")}
SENT = ("topic", "kafka_partition", "kafka_offset", "kafka_ts")


def _joined_members(messages: DataFrame) -> DataFrame:
    """Join each member's newest message of a window with what the other topics hold for the same member and window."""
    of = lambda topic, value: F.when(F.col("topic") == topic, value)
    sent = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    joined = messages.groupBy("uid", "dn", F.window("kafka_ts", "10 minutes").alias("window")).agg(
        F.max(of("member", sent)).alias("sent"),
        F.max_by(F.struct("memberlevel", "ad_id"), of("member", sent)).alias("member"),
        F.max_by("appregurl", of("memberregtype", sent)).alias("appregurl"),
        F.max_by(F.struct("siteid", "vip_id"), of("memberpaymoney", sent)).alias("pay"),
        F.coalesce(F.sum(of("memberpaymoney", F.col("paymoney"))), F.lit(0)).cast("decimal(38,4)").alias("paymoney"))
    rows = joined.where("sent is not null").select("uid", "dn", "sent", "member.*", "appregurl", "pay.*", "paymoney")
    return rows.groupBy("uid", "dn").agg(F.max_by(F.struct(*rows.columns[2:]), "sent").alias("newest")).select("uid", "dn", "newest.*")


def follow_members(spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str, span: int = DAY) -> DataFrame:
    """One row per member and site group, joined from three message topics within ten-minute windows.

    Any side may come first or late: messages are kept in parts of ``span`` seconds, and a batch joins anew those windows that its messages fall in.
    A redelivered message has the same offset and takes the place of the first. Members are stored without names of
    ads, sites and levels; these are looked up when the table is read, so one that comes late reaches all its members.
    """
    kept = KeyedStore(spark, f"{store_dir}/messages", latest_wins(SENT[:3], "kafka_ts"), part=F.floor(F.unix_seconds("kafka_ts") / span))
    members = KeyedStore(spark, f"{store_dir}/members", latest_wins(["uid", "dn"], "sent"), part=F.floor(F.col("uid") / 1_000_000))
    names = KeyedStore(spark, f"{store_dir}/names", latest_wins(["topic", "key", "dn"], "sent"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        facts = (parse_json_lines(batch.where(F.col("topic").isin(*MEMBER_TOPICS)), MEMBER_FIELDS, "value", keep=SENT)
                 .where("uid is not null and dn is not null")).persist()
        kept.upsert(facts, batch_id)
        window = lambda df: df.withColumn("window", F.window("kafka_ts", "10 minutes"))
        near = kept.current(row[0] for row in facts.select(F.floor(F.unix_seconds("kafka_ts") / span)).distinct().collect())
        touched = window(facts).select("uid", "dn", "window").distinct()
        members.upsert(_joined_members(facts if near is None else window(near).join(touched, ["uid", "dn", "window"], "left_semi").drop("window")), batch_id)
        facts.unpersist()

        looked_up = [parse_json_lines(batch.where(F.col("topic") == topic), {key: "int", value: "string", "dn": "string"}, "value", keep=SENT)
                     .select("topic", F.col(key).alias("key"), "dn", F.col(value).alias("name"), F.struct("kafka_ts", "kafka_partition", "kafka_offset").alias("sent"))
                     for topic, (key, value) in LOOKUPS.items()]
        names.upsert(looked_up[0].unionByName(looked_up[1]).unionByName(looked_up[2]).where("key is not null and dn is not null"), batch_id)

    stream = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", 1).parquet(source_dir)
    run_to_end(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))

    table, known = members.current(), names.current()
    if table is None:
        return spark.createDataFrame([], "uid bigint, dn string, memberlevel string, ad_id int, adname string, appregurl string, siteid int, "
                                         "sitename string, vip_id int, vip_level string, paymoney decimal(38,4)")
    for column, (topic, (_, value)) in zip(("ad_id", "siteid", "vip_id"), LOOKUPS.items()):
        table = table.join(known.where(F.col("topic") == topic).select(F.col("key").alias(column), "dn", F.col("name").alias(value)), [column, "dn"], "left")
    return table.select("uid", "dn", "memberlevel", "ad_id", "adname", "appregurl", "siteid", "sitename", "vip_id", "vip_level", "paymoney")


def member_wide_stream(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """Members by :func:`follow_members`, over the sign-up topics replayed as a stream of files."""
    work = scratch_dir(spark, "member-wide")
    source = replay_as_files(load_table(spark, data_dir, "signup_topic"), f"{work}/source", files, ["kafka_ts", "topic", "kafka_partition", "kafka_offset"])
    return follow_members(spark, source, f"{work}/store", f"{work}/checkpoint")


MEMBER_WIDE_STREAM_SQL = r"""
WITH sent AS (SELECT DISTINCT topic, kafka_partition AS p, kafka_offset AS o, kafka_ts AS t, trim(value) AS v FROM signup_topic
              WHERE json_valid(trim(value)) AND json_type(CASE WHEN json_valid(trim(value)) THEN trim(value) END) = 'OBJECT'),
     j AS (SELECT topic, p, o, t, time_bucket(INTERVAL 10 MINUTE, t) AS w, v ->> '$.dn' AS dn, TRY_CAST(trim(v ->> '$.uid') AS BIGINT) AS uid, v FROM sent),
     m AS (SELECT * FROM j WHERE topic = 'member' AND uid IS NOT NULL AND dn IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY uid, dn ORDER BY t DESC, p DESC, o DESC) = 1),
     r AS (SELECT * FROM j WHERE topic = 'memberregtype' QUALIFY row_number() OVER (PARTITION BY uid, dn, w ORDER BY t DESC, p DESC, o DESC) = 1),
     y AS (SELECT * FROM j WHERE topic = 'memberpaymoney' QUALIFY row_number() OVER (PARTITION BY uid, dn, w ORDER BY t DESC, p DESC, o DESC) = 1),
     s AS (SELECT uid, dn, w, sum(TRY_CAST(v ->> '$.paymoney' AS DECIMAL(38, 4))) AS paid FROM j WHERE topic = 'memberpaymoney' GROUP BY ALL),
     rows AS (SELECT m.uid, m.dn, m.v ->> '$.memberlevel' AS memberlevel, TRY_CAST(m.v ->> '$.ad_id' AS INT) AS ad_id, r.v ->> '$.appregurl' AS appregurl,
                     TRY_CAST(y.v ->> '$.siteid' AS INT) AS siteid, TRY_CAST(y.v ->> '$.vip_id' AS INT) AS vip_id, coalesce(paid, 0) AS paymoney
              FROM m LEFT JOIN r USING (uid, dn, w) LEFT JOIN y USING (uid, dn, w) LEFT JOIN s USING (uid, dn, w)),
     names AS (SELECT topic, dn, TRY_CAST(CASE topic WHEN 'baseadlog' THEN v ->> '$.adid' WHEN 'basewebsite' THEN v ->> '$.siteid' ELSE v ->> '$.vip_id' END AS INT) AS key,
                      CASE topic WHEN 'baseadlog' THEN v ->> '$.adname' WHEN 'basewebsite' THEN v ->> '$.sitename' ELSE v ->> '$.vip_level' END AS name
               FROM j WHERE topic LIKE 'base%' QUALIFY row_number() OVER (PARTITION BY topic, dn, key ORDER BY t DESC, p DESC, o DESC) = 1)
SELECT uid, rows.dn, memberlevel, ad_id, a.name, appregurl, siteid, b.name, vip_id, c.name, paymoney FROM rows
LEFT JOIN names a ON a.topic = 'baseadlog' AND a.dn = rows.dn AND a.key = ad_id
LEFT JOIN names b ON b.topic = 'basewebsite' AND b.dn = rows.dn AND b.key = siteid
LEFT JOIN names c ON c.topic = 'baseviplevel' AND c.dn = rows.dn AND c.key = vip_id
"""
