"""Streaming forms of jobs: order status upserts, registration running totals, the raw topic archive and
others. Each runs Structured Streaming with a checkpoint and returns the resulting table, which equals
the batch job over the same input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import load_table, scratch_dir
from strata.sources import logs
from strata.sources.edu import FEEDS, TOPIC_FEEDS, parse_json_lines
from strata.operators.topk import top_k_per_group
from strata.streaming.store import KeyedStore, latest_wins, replay_as_files, run_to_end


def _order_state_merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch if current is None else current.unionByName(batch)
    return rows.groupBy("order_id").agg(F.min("created").alias("created"), F.min("pay").alias("pay"))


def order_status_stream(spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str) -> KeyedStore:
    """Consume order events from files and upsert per-order state (first create, first payment)
    into a keyed store each micro-batch; replayed batches are no-ops."""
    schema = "order_id bigint, event_type string, tx_id string, ts bigint"
    store = KeyedStore(spark, store_dir, _order_state_merge)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source_dir)
    ev = stream.withColumn("kind", logs.norm("event_type")).where(F.col("kind").isin("create", "pay"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("order_id").agg(
            F.min(F.when(F.col("kind") == "create", F.col("ts"))).alias("created"),
            # As in the batch job: of payments at the same time, one with a transaction id comes first.
            F.min(F.when(F.col("kind") == "pay", F.struct("ts", F.col("tx_id").isNull().alias("no_id"), "tx_id"))).alias("pay"))
        store.upsert(part, batch_id)

    run_to_end(ev.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    return store


def classify_orders(state: DataFrame, limit: int = 900) -> DataFrame:
    st = (F.when(F.col("created").isNull(), "pay_no_create").when(F.col("pay").isNull(), "timeout")
          .when(F.col("pay.ts") < F.col("created") + limit, "paid").otherwise("paid_late"))
    return state.select("order_id", st.alias("status"), F.timestamp_seconds("created").alias("created_at"),
                        F.timestamp_seconds("pay.ts").alias("paid_at"), F.col("pay.tx_id").alias("tx_id"))


def order_status_upsert(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """Order payment status maintained by a stream of micro-batch upserts keyed by order id; the
    returned rows are the store's final contents (equal to the batch classification)."""
    work = scratch_dir(spark, "order-status")
    src = replay_as_files(load_table(spark, data_dir, "order_events"), f"{work}/source", files, ["ts", "order_id"])
    store = order_status_stream(spark, src, f"{work}/store", f"{work}/checkpoint")
    return classify_orders(store.current())


def registration_counts_stream(spark: SparkSession, source_dir: str, store_dir: str,
                               checkpoint: str) -> KeyedStore:
    """Running registration totals per platform from the registration topic. A redelivered message
    is known by its offset, so none is lost however late it comes; the state holds one key
    per message. Totals live in streaming state and each batch upserts the changed totals; a restart resumes from the checkpoint without double counting."""
    schema = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source_dir)
              .where(F.col("topic") == "register_topic")
              .dropDuplicates(["topic", "kafka_partition", "kafka_offset"]))
    fields = F.split(F.regexp_replace("value", "\t+$", ""), "\t")
    valid = stream.where(F.col("value").isNotNull() & (F.size(fields) == 3))
    platform = F.when(fields[1] == "1", "PC").when(fields[1] == "2", "APP").otherwise("Other")
    totals = valid.groupBy(platform.alias("platform")).agg(F.count(F.lit(1)).alias("registrations"))
    store = KeyedStore(spark, store_dir, latest_wins(["platform"], "registrations"))
    run_to_end(totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
               .foreachBatch(lambda b, i: store.upsert(b, i)))
    return store


def archive_stream(spark: SparkSession, source_dir: str, archive_dir: str, checkpoint: str) -> None:
    """Append raw school messages, gzip-compressed, under ``topic=`` and ``dt=`` folders. Repeats are
    known by topic, partition and offset, so a partition that lags loses nothing. The
    file sink commits each batch once, so a replay after a restart adds no files."""
    schema = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source_dir)
              .where(F.col("value").isNotNull())
              .dropDuplicates(["topic", "kafka_partition", "kafka_offset"]))
    out = stream.select("topic", F.date_format("kafka_ts", "yyyyMMdd").alias("dt"), "value")
    run_to_end(out.writeStream.format("text").option("compression", "gzip").partitionBy("topic", "dt")
               .option("path", archive_dir).option("checkpointLocation", checkpoint))


def _first_record_merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch if current is None else current.unionByName(batch)
    order = F.struct("ts", F.col("uid").isNull(), "uid", "area", "os", "channel", "version")
    best = rows.groupBy("mid", "day").agg(F.min(F.struct(order.alias("o"), F.struct(*[
        c for c in rows.columns if c not in ("mid", "day")]).alias("r"))).alias("w"))
    return best.select("mid", "day", "w.r.*")


def daily_active_devices_stream(spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str) -> KeyedStore:
    """Daily active devices kept in a keyed store (device, day): each micro-batch's earliest
    startup per device and day is merged, so repeated lines and replays after a restart add
    no rows and the stored record is always the day's earliest."""
    from strata.sources import app_log
    stream = spark.readStream.schema("line string").option("maxFilesPerTrigger", 1).parquet(source_dir)
    store = KeyedStore(spark, store_dir, _first_record_merge)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        s = app_log.startups(batch).select("mid", "day", "uid", "ts", "area", "os", "channel", "version")
        store.upsert(_first_record_merge(None, s), batch_id)

    run_to_end(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    return store


def registration_window_stream(spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str,
                               size: str = "60 seconds", slide: str = "6 seconds") -> KeyedStore:
    """Registrations per platform over sliding windows from the registration topic, as a
    streaming aggregation in update mode; each batch upserts the revised counts. Without a watermark a
    late registration still counts in its windows."""
    schema = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source_dir)
              .where((F.col("topic") == "register_topic") & F.col("value").isNotNull()))
    fields = F.split(F.regexp_replace("value", "\t+$", ""), "\t")
    platform = F.when(fields[1] == "1", "PC").when(fields[1] == "2", "APP").otherwise("Other")
    regs = (stream.where(F.size(fields) == 3)
            .select("topic", "kafka_partition", "kafka_offset", platform.alias("platform"),
                    F.try_to_timestamp(fields[2], F.lit("yyyy-MM-dd HH:mm:ss")).alias("createtime"))
            .where(F.col("createtime").isNotNull())
            .dropDuplicates(["topic", "kafka_partition", "kafka_offset"]))
    counts = (regs.groupBy(F.window("createtime", size, slide).alias("w"), "platform")
              .agg(F.count(F.lit(1)).alias("registrations"))
              .select(F.col("w.end").alias("window_end"), "platform", "registrations"))
    store = KeyedStore(spark, store_dir, latest_wins(["window_end", "platform"], "registrations"))
    run_to_end(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
               .foreachBatch(lambda b, i: store.upsert(b, i)))
    return store


BINLOG_SCHEMA = "seq bigint, tbl string, op string, commit_ts timestamp, data map<string,string>"


def sale_detail_stream(spark: SparkSession, source_dir: str, user_table: str, store_dir: str, checkpoint: str,
                       buffer: str = "30 minutes", as_of: str = "2024-05-26") -> KeyedStore:
    """Order lines joined to their orders as both arrive from the change stream: either side
    waits up to ``buffer`` of commit time for the other (a watermarked stream-stream join), then
    each batch looks up the buyer in ``user_table`` (a Parquet change log re-read per batch) and
    upserts rows by line id."""
    from strata.sources import binlog
    src = spark.readStream.schema(BINLOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source_dir)
    inserts = src.where(F.col("op") == "insert").withWatermark("commit_ts", buffer)
    o = inserts.where(F.col("tbl") == "order_info").select(
        F.col("data")["id"].try_cast("bigint").alias("order_id"), F.col("seq").alias("o_seq"),
        F.col("commit_ts").alias("o_ts"), F.col("data")["user_id"].try_cast("bigint").alias("user_id"),
        F.col("data")["order_status"].alias("order_status"),
        F.col("data")["province_id"].try_cast("int").alias("province_id"),
        F.substring(F.col("data")["create_time"], 1, 10).alias("create_date"))
    d = inserts.where(F.col("tbl") == "order_detail").select(
        F.col("data")["id"].try_cast("bigint").alias("detail_id"), F.col("seq").alias("d_seq"),
        F.col("data")["order_id"].try_cast("bigint").alias("d_order_id"), F.col("commit_ts").alias("d_ts"),
        F.col("data")["sku_id"].try_cast("bigint").alias("sku_id"), F.col("data")["sku_name"].alias("sku_name"),
        F.col("data")["order_price"].try_cast("decimal(16,2)").alias("order_price"),
        F.col("data")["sku_num"].try_cast("int").alias("sku_num"))
    cond = ((o.order_id == d.d_order_id) & (d.d_ts >= o.o_ts - F.expr(f"INTERVAL {buffer}"))
            & (d.d_ts <= o.o_ts + F.expr(f"INTERVAL {buffer}")))
    joined = o.join(d, cond, "inner")
    store = KeyedStore(spark, store_dir, latest_wins(["detail_id"], "_version"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        users = binlog.latest(spark.read.parquet(user_table), "user_info", fields=("gender", "birthday", "user_level")).select(
            F.col("id").alias("user_id"), F.col("data")["gender"].alias("user_gender"),
            F.col("data")["birthday"].alias("birthday"), F.col("data")["user_level"].alias("user_level"))
        # One row per line: the lowest-seq insert image of the line and of its order.
        first = (batch.groupBy("detail_id").agg(F.min_by(F.struct(*[c for c in batch.columns if c != "detail_id"]),
                                                         F.struct("d_seq", "o_seq")).alias("r"))
                 .select("detail_id", "r.*"))
        age = F.floor(F.datediff(F.lit(as_of).cast("date"), F.col("birthday").try_cast("date")) / 365).cast("int")
        rows = first.join(users, "user_id", "left").select(
            "detail_id", "order_id", "user_id", "sku_id", "sku_name", "order_price", "sku_num", "order_status",
            "province_id", "create_date", "user_gender", age.alias("user_age"), "user_level",
            (-F.col("d_seq")).alias("_version"))
        store.upsert(rows, batch_id)

    run_to_end(joined.writeStream.outputMode("append").foreachBatch(per_batch)
               .option("checkpointLocation", checkpoint))
    return store


def _mastery_merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch if current is None else current.unionByName(batch)
    return rows.groupBy("uid", "courseid", "pointid").agg(
        F.sum("attempts").alias("attempts"), F.sum("correct").alias("correct"),
        F.min("first_time").alias("first_time"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("question_set")))).alias("question_set"))


def knowledge_mastery_stream(spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str,
                             questions: int = 30) -> KeyedStore:
    """Quiz answers from the topic stream merged per user, course and point each micro-batch:
    attempts and correct answers add up, the first time is the least, and the set of distinct
    questions is kept so the count stays exact across batches and restarts."""
    schema = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source_dir)
              .where((F.col("topic") == "qz_log") & F.col("value").isNotNull())
              .dropDuplicates(["topic", "kafka_partition", "kafka_offset"]))
    store = KeyedStore(spark, store_dir, _mastery_merge)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        f = F.split("value", "\t")
        rows = (batch.withColumn("f", f).where(F.size("f") == 6)
                .select(f[0].try_cast("bigint").alias("uid"), f[1].try_cast("int").alias("courseid"),
                        f[2].try_cast("int").alias("pointid"), f[3].try_cast("bigint").alias("questionid"),
                        (f[4] == "1").alias("ok"),
                        F.try_to_timestamp(f[5], F.lit("yyyy-MM-dd HH:mm:ss")).alias("createtime"))
                .where(F.col("uid").isNotNull() & F.col("courseid").isNotNull() & F.col("pointid").isNotNull()
                       & F.col("questionid").isNotNull()))
        part = rows.groupBy("uid", "courseid", "pointid").agg(
            F.count(F.lit(1)).alias("attempts"), F.count_if("ok").alias("correct"),
            F.min("createtime").alias("first_time"),
            F.array_sort(F.collect_set("questionid")).alias("question_set"))
        store.upsert(part, batch_id)

    run_to_end(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    return store


def mastery_from_store(state: DataFrame, questions: int = 30) -> DataFrame:
    n = F.size("question_set").cast("bigint")
    return state.select("uid", "courseid", "pointid", "attempts", n.alias("questions"), "correct", "first_time",
                        (F.col("correct") / F.col("attempts")).alias("correct_rate"),
                        (n / F.lit(float(questions)) * F.col("correct") / F.col("attempts")).alias("mastery"))


def topic_route_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str) -> KeyedStore:
    """Route school messages as they arrive: fact messages are appended to a folder per target
    topic (``dwd<topic>``), broken ones to ``bad``, and dimension messages are upserted into a
    keyed store by row key (newest message wins). Offsets live in the checkpoint, so a restart
    resumes where it stopped and a replayed batch is not applied twice."""
    from strata.plans.learning import DIM_TOPICS, FACT_TOPICS
    schema = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source_dir)
              .where(F.col("topic").isin(*DIM_TOPICS, *FACT_TOPICS)))
    base = out_dir.rstrip("/")
    dims = KeyedStore(spark, f"{base}/dim", latest_wins(["row_key"], "_version"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        v = F.trim("value")
        ok = F.coalesce(F.json_object_keys(v).isNotNull(), F.lit(False))
        id_field = F.coalesce(*[F.when(F.col("topic") == t, F.get_json_object(v, f"$.{k}"))
                                for t, k in DIM_TOPICS.items()])
        is_dim = F.col("topic").isin(*DIM_TOPICS)
        routed = batch.dropDuplicates(["topic", "kafka_partition", "kafka_offset"]).select(
            "*", F.when(~ok, "bad").when(is_dim, "dim").otherwise(F.concat(F.lit("dwd"), F.col("topic"))).alias("target"),
            F.when(is_dim & ok, F.concat_ws(":", F.get_json_object(v, "$.dn"), id_field)).alias("row_key"))
        facts = routed.where(F.col("target") != "dim").withColumn("batch_id", F.lit(batch_id))
        # Each batch writes its own folder, so a replay of the batch overwrites instead of appending.
        facts.write.mode("overwrite").partitionBy("target").parquet(f"{base}/facts/batch={batch_id}")
        dims.upsert(routed.where(F.col("target") == "dim").select(
            "row_key", "topic", "kafka_partition", "kafka_offset", "value",
            F.struct("kafka_ts", "kafka_partition", "kafka_offset").alias("_version")), batch_id)

    run_to_end(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    return dims


def order_feed_stream(spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str) -> KeyedStore:
    """New orders from the change stream, masked, stored keyed by order id; the first insert
    image of an id wins, so redelivered changes and replays leave the store unchanged."""
    from strata.functions.text import mask_name, mask_phone
    src = spark.readStream.schema(BINLOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source_dir)
    ins = src.where((F.col("tbl") == "order_info") & (F.col("op") == "insert"))
    store = KeyedStore(spark, store_dir, latest_wins(["id"], "_version"))
    data = F.col("data")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            data["id"].try_cast("bigint").alias("id"), data["user_id"].try_cast("bigint").alias("user_id"),
            data["province_id"].try_cast("int").alias("province_id"),
            mask_name(data["consignee"], "**").alias("consignee"),
            mask_phone(data["consignee_tel"], 3, 4, tail_from=8).alias("consignee_tel"),
            data["order_status"].alias("order_status"),
            data["total_amount"].try_cast("decimal(16,2)").alias("total_amount"),
            F.try_to_timestamp(data["create_time"], F.lit("yyyy-MM-dd HH:mm:ss")).alias("create_time"),
            F.substring(data["create_time"], 1, 10).alias("create_date"),
            F.substring(data["create_time"], 12, 2).alias("create_hour"),
            (-F.col("seq")).alias("_version"))
        store.upsert(rows, batch_id)

    run_to_end(ins.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    return store


def daily_top_ads_stream(spark: SparkSession, source_dir: str, geo_path: str, store_dir: str, checkpoint: str,
                         n: int = 3) -> KeyedStore:
    """Running clicks per day, area and ad kept by a streaming aggregation; each batch upserts the
    changed counts and rebuilds the top-``n`` document of the (day, area) pairs it touched."""
    from strata.plans.advertising import province_areas
    from strata.sources import logs as shop_logs
    schema = "user_id bigint, ad_id bigint, province string, city string, ts bigint"
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source_dir)
    clicks = shop_logs.ad_clicks(src).where(F.col("province_norm").isNotNull())
    geo = province_areas(spark, geo_path)
    counts = (clicks.join(F.broadcast(geo), clicks.province_norm == geo.province_key)
              .groupBy("day", "area", "ad_id").agg(F.count(F.lit(1)).alias("clicks")))
    count_store = KeyedStore(spark, f"{store_dir.rstrip('/')}/counts", latest_wins(["day", "area", "ad_id"], "clicks"))
    docs = KeyedStore(spark, f"{store_dir.rstrip('/')}/docs", latest_wins(["day", "area"], "_version"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        count_store.upsert(batch, batch_id)
        current = count_store.current()
        touched = batch.select("day", "area").distinct()
        best = top_k_per_group(current.join(touched, ["day", "area"], "left_semi"), ["day", "area"],
                               [F.col("clicks").desc(), F.col("ad_id")], n)
        doc = F.concat(F.lit("{"), F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "ad_id", "clicks"))),
            lambda x: F.concat(F.lit('"'), x["ad_id"].cast("string"), F.lit('":'), x["clicks"].cast("string"))),
            ","), F.lit("}"))
        docs.upsert(best.groupBy("day", "area").agg(doc.alias("ads"))
                    .withColumn("_version", F.lit(batch_id)), batch_id)

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(per_batch)
               .option("checkpointLocation", checkpoint))
    return docs


def video_watch_stream(spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str) -> KeyedStore:
    """Watch time per user, courseware and video from the learning stream. Effective time depends
    on the order of all of a video's plays, so the plays themselves are the state: each batch
    adds its plays to a play store (keyed by partition and offset, so replays do not double
    count) and recomputes the three measures of the videos it touched into a result store."""
    from strata.plans.learning import PLAY_SCHEMA
    from strata.operators.intervals import merge_intervals
    schema = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
    src = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source_dir)
           .where((F.col("topic") == "course_learn") & F.col("value").isNotNull()))
    keys = ["uid", "cwareid", "videoid"]
    base = store_dir.rstrip("/")
    plays_store = KeyedStore(spark, f"{base}/plays", latest_wins(["kafka_partition", "kafka_offset"], "kafka_ts"))
    results = KeyedStore(spark, f"{base}/watch", latest_wins(keys, "_version"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        v = F.trim("value")
        j = batch.where(F.json_object_keys(v).isNotNull()).select(
            "kafka_partition", "kafka_offset", "kafka_ts", F.from_json(v, PLAY_SCHEMA).alias("j"))
        cols = {c: F.col(f"j.{c}").try_cast("bigint") for c in ("uid", "cwareid", "videoid", "ts", "te", "ps", "pe")}
        p = j.select("kafka_partition", "kafka_offset", "kafka_ts", *[c.alias(n) for n, c in cols.items()])
        for n in cols:
            p = p.where(F.col(n).isNotNull())
        p = p.where(F.col("ps") <= F.col("pe"))
        plays_store.upsert(p, batch_id)
        touched = p.select(*keys).distinct()
        mine = plays_store.current().join(touched, keys, "left_semi").withColumn(
            "seconds", ((F.col("te") - F.col("ts")) / 1000).cast("bigint"))
        m = merge_intervals(mine, keys, "ps", "pe", order=["ps", "pe", "ts", "kafka_partition", "kafka_offset"])
        eff = F.when(F.col("pe") == F.col("ps"), F.lit(0)).otherwise(
            (F.col("seconds") * F.col("_new") / (F.col("pe") - F.col("ps"))).cast("bigint"))
        out = m.groupBy(*keys).agg(F.sum("seconds").cast("bigint").alias("total_time"),
                                   F.sum("_new").cast("bigint").alias("complete_time"),
                                   F.sum(eff).cast("bigint").alias("effective_time"))
        results.upsert(out.withColumn("_version", F.lit(batch_id)), batch_id)

    run_to_end(src.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    return results


BLACKLIST_OUT = ("kind string, user_id bigint, ad_id bigint, day date, ts bigint, province string, city string")
BLACKLIST_STATE = "clicks long"


def _blacklist_step(limit: int):
    import numpy as np
    import pandas as pd

    def step(key, batches, state):
        clicks = state.get[0] if state.exists else 0
        out = []
        for pdf in batches:
            place = clicks + 1 + np.arange(len(pdf))
            clicks += len(pdf)
            if len(pdf) and place[0] <= limit + 1:
                pdf = pdf.sort_values(["ts", "province", "city"], na_position="last")
                pdf = pdf.assign(kind=np.where(place <= limit, "pass", "warning"))
                out.append(pdf[place <= limit + 1][["kind", "user_id", "ad_id", "day", "ts", "province", "city"]])
        state.update((clicks,))
        if out:
            yield pd.concat(out)
    return step


def click_blacklist_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                           limit: int = 100) -> DataFrame:
    """Per user, ad and UTC day, pass the first ``limit`` clicks to arrive, emit one warning on the next and
    drop the rest. The state is one number per user, ad and day and does not expire, so a click counts however
    late it comes. Writes passed clicks and warnings (``kind``) to Parquet and returns them."""
    from pyspark.sql.streaming.state import GroupStateTimeout
    schema = "user_id bigint, ad_id bigint, province string, city string, ts bigint"
    src = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source_dir)
           .withColumn("day", F.to_date(F.timestamp_seconds("ts"))))
    out = src.groupBy("user_id", "ad_id", "day").applyInPandasWithState(
        _blacklist_step(limit), BLACKLIST_OUT, BLACKLIST_STATE, "append", GroupStateTimeout.NoTimeout)
    run_to_end(out.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
               .outputMode("append"))
    return spark.read.parquet(out_dir)


BURST_OUT = "user_id bigint, first_fail bigint, last_fail bigint, fails bigint"
BURST_STATE = "pending string, open boolean, exp long, first long, last long, cnt long, done long"


def _burst_step(span: int, n: int):
    import json as _json

    import pandas as pd

    def step(key, batches, state):
        wm = state.getCurrentWatermarkMs() // 1000
        if state.exists:
            pending_text, is_open, exp, first, last, cnt, done = state.get
            pending = [tuple(p) for p in _json.loads(pending_text)]
        else:
            pending, is_open, exp, first, last, cnt, done = [], False, 0, 0, 0, 0, -(1 << 62)
        if not state.hasTimedOut:
            for pdf in batches:
                pending += [(int(t), int(r)) for t, r in zip(pdf["ts"], pdf["r"]) if int(t) >= done]
        pending.sort()
        ready = [p for p in pending if p[0] < wm]
        pending = [p for p in pending if p[0] >= wm]
        out = []
        for t, r in ready:
            if is_open and t >= exp:
                if cnt >= n:
                    out.append((key[0], first, last, cnt))
                is_open = False
            if r == 0:
                if is_open:
                    last, cnt = t, cnt + 1
                else:
                    is_open, exp, first, last, cnt = True, t + span, t, t, 1
            else:
                is_open = False
            done = t
        if is_open and exp <= wm:
            if cnt >= n:
                out.append((key[0], first, last, cnt))
            is_open = False
        if not pending and not is_open:
            state.remove()
        else:
            state.update((_json.dumps(pending), is_open, exp, first, last, cnt, done))
            # Wake when the watermark passes the open timer or the earliest buffered row.
            wake = min(([exp] if is_open else []) + ([pending[0][0] + 1] if pending else []))
            state.setTimeoutTimestamp(max(wake, wm + 1) * 1000)
        if out:
            yield pd.DataFrame(out, columns=["user_id", "first_fail", "last_fail", "fails"])
    return step


def login_burst_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, span: int = 2,
                       n: int = 2, delay: str = "10 seconds") -> DataFrame:
    """Failure bursts from an out-of-order login stream with real timers: each user's rows are
    buffered in keyed state until the watermark passes them, then replayed in (time, failures
    first) order through the burst timer; expired timers fire through event-time timeouts. The
    input must end with a row far enough in the future to move the watermark past every timer."""
    from pyspark.sql.streaming.state import GroupStateTimeout
    schema = "user_id bigint, ip string, event_type string, ts bigint"
    src = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source_dir)
           .withColumn("kind", logs.norm("event_type")).where(F.col("kind").isin("fail", "success"))
           .select("user_id", "ts", F.when(F.col("kind") == "fail", 0).otherwise(1).alias("r"),
                   F.timestamp_seconds("ts").alias("event_time"))
           .withWatermark("event_time", delay))
    out = src.groupBy("user_id").applyInPandasWithState(
        _burst_step(span, n), BURST_OUT, BURST_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    run_to_end(out.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
               .outputMode("append"))
    return spark.read.parquet(out_dir).select(
        "user_id", F.timestamp_seconds("first_fail").alias("first_fail"),
        F.timestamp_seconds("last_fail").alias("last_fail"), "fails")
