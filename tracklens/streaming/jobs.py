"""Structured Streaming jobs over the app log and the message log.

Every query keeps its progress in its own checkpoint folder and writes to an
exactly-once sink: the file sink (which commits files per micro-batch in its metadata
log), or ``foreachBatch`` appending to a folder named by the batch id.  Nothing is ever
overwritten: a batch replayed after a failure appends the same content again, and the
readers of those folders are idempotent (minima, sketch unions and de-duplicated rows),
so a replay changes no result.
The jobs here run the stream until all available input is processed
(``availableNow``) and return the final result read back from the sink; pointed at a
folder or topic that keeps growing, the same queries run continuously.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tracklens.functions.columns import has_text, utc_day, zero_pad
from tracklens.functions.geo import geohash6
from tracklens.operators import geo
from tracklens.operators.funnel import PURCHASE_FUNNEL, StepRule, funnel_depth
from tracklens.session import work_path
from tracklens.sources.tables import SCHEMAS, read_table
from tracklens.streaming.sources import table_stream

MESSAGE_COLUMNS = ("topic", "msg_key", "value", "kafka_partition", "msg_offset")


def run_available(writer, checkpoint: str, batches: int | None = None) -> StreamingQuery:
    """Run a query on all currently available input and wait for it to finish.

    With ``batches`` the query instead runs as an ordinary micro-batch stream (honouring
    rate limits such as ``maxFilesPerTrigger``) and is stopped once that many batches
    have committed -- the way an operator stops a running subscriber.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if batches is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.start()
        while query.isActive:
            progress = query.lastProgress
            if progress is not None and progress.get("batchId", -1) >= batches - 1 and progress.get("numInputRows", 0) > 0:
                break
            if query.status["message"] == "Waiting for data to arrive" and not query.status["isDataAvailable"]:
                break                                # nothing (more) to read
            query.awaitTermination(0.2)
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def _messages(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, base, "stream_messages", max_files).select(*MESSAGE_COLUMNS)


# ------------------------------------------------------------------ publishing

def publish_records(log: DataFrame, topic: str = "app-events") -> DataFrame:
    """App log rows as keyed messages: key is log_id zero-padded to 20 digits, value a JSON
    object of the event (null fields omitted)."""
    value = F.to_json(F.struct(F.col("device_id").alias("deviceId"), F.col("event_id").alias("eventId"),
                               F.col("ts").alias("timeStamp"), "latitude", "longitude", "properties"))
    return log.select(F.lit(topic).alias("topic"), zero_pad("log_id", 20).alias("key"), value.alias("value"))


PUBLISHED_VALUE = T.StructType([T.StructField("deviceId", T.StringType()), T.StructField("eventId", T.StringType()),
                                T.StructField("timeStamp", T.LongType())])


def stream_publish_log(spark: SparkSession, base: str, kafka_servers: str | None = None, folder: str | None = None) -> DataFrame:
    """Publish every app log row as a keyed message on the app-events topic.

    With ``kafka_servers`` the records go to Kafka; otherwise to a file sink that stands
    in for the topic.  Returns the published records read back: ``topic, msg_key,
    device_id, event_id, ts``.
    """
    records = publish_records(table_stream(spark, base, "app_log"))
    folder = folder or work_path(spark, "publish")
    checkpoint = f"{folder}/checkpoint"
    if kafka_servers:
        writer = records.writeStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
        run_available(writer, checkpoint)
        back = spark.read.format("kafka").option("kafka.bootstrap.servers", kafka_servers) \
            .option("subscribe", "app-events").load() \
            .select("topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    else:
        out = f"{folder}/records"
        run_available(records.writeStream.format("parquet").option("path", out), checkpoint)
        back = spark.read.schema(records.schema).parquet(out)
    parsed = F.from_json("value", PUBLISHED_VALUE)
    return back.select("topic", F.col("key").alias("msg_key"), parsed["deviceId"].alias("device_id"),
                       parsed["eventId"].alias("event_id"), parsed["timeStamp"].alias("ts"))


# ------------------------------------------------------------------ consuming

def consume(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str, start: str = "earliest",
            batches: int | None = None) -> None:
    """Deliver every record of ``stream`` to a Parquet sink, resuming from ``checkpoint``.

    ``start='latest'`` on a new checkpoint first records the input that already exists as
    consumed (through a query that keeps nothing) so only later input is delivered.
    ``batches`` stops the stream after that many committed micro-batches.
    """
    if start == "latest" and not _has_commits(spark, checkpoint):
        run_available(stream.where(F.lit(False)).writeStream.format("parquet").option("path", sink), checkpoint)
    elif start != "earliest" and start != "latest":
        raise ValueError("start must be 'earliest' or 'latest'")
    run_available(stream.writeStream.format("parquet").option("path", sink), checkpoint, batches)


def _has_commits(spark: SparkSession, checkpoint: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(checkpoint + "/commits")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stream_consume_messages(spark: SparkSession, base: str, start: str = "earliest", folder: str | None = None) -> DataFrame:
    """Consume the message log: ``topic, msg_key, value, kafka_partition, msg_offset`` of every record.

    ``folder`` holds the sink and the position; a second run with it goes on where the first stopped.
    """
    folder = folder or work_path(spark, "consume")
    messages = _messages(spark, base)
    consume(spark, messages, f"{folder}/records", f"{folder}/checkpoint", start)
    return spark.read.schema(messages.schema).parquet(f"{folder}/records").select(*MESSAGE_COLUMNS)


def stream_fanout_restart(spark: SparkSession, base: str, topic: str = "app-events", folder: str | None = None) -> DataFrame:
    """Two independent subscribers of one topic, each with its own checkpoint and sink.

    Subscriber ``a`` stops after its first micro-batch and is restarted from its own
    checkpoint; both end with every record exactly once.  ``folder`` holds the sinks and the
    positions; a second run with it goes on from there.  Returns ``subscriber,
    kafka_partition, msg_offset, msg_key``.
    """
    folder = folder or work_path(spark, "subscribers")
    outputs = []
    for name, stops_early in (("a", True), ("b", False)):
        sink, checkpoint = f"{folder}/{name}/records", f"{folder}/{name}/checkpoint"
        stream = _messages(spark, base, max_files=1).where(F.col("topic") == topic) \
            .select("kafka_partition", "msg_offset", "msg_key")
        if stops_early:
            consume(spark, stream, sink, checkpoint, batches=1)
        consume(spark, stream, sink, checkpoint)
        outputs.append(spark.read.schema(stream.schema).parquet(sink)
                       .select(F.lit(name).alias("subscriber"), "kafka_partition", "msg_offset", "msg_key"))
    return outputs[0].unionByName(outputs[1])


def stream_channel_subscribe(spark: SparkSession, base: str, channels: Sequence[str] = ("orders", "alerts"),
                             folder: str | None = None) -> DataFrame:
    """Deliver only the records of the chosen channels (exact topic names): ``topic, msg_key, value``.

    ``folder`` holds the sink and the position; a second run with it goes on where the first stopped.
    """
    folder = folder or work_path(spark, "channels")
    sink, checkpoint = f"{folder}/records", f"{folder}/checkpoint"
    stream = _messages(spark, base).where(F.col("topic").isin(list(channels))).select("topic", "msg_key", "value")
    consume(spark, stream, sink, checkpoint)
    return spark.read.schema(stream.schema).parquet(sink)


# ------------------------------------------------------------------ parsing

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _json_kind(path: str):
    """Type name of the JSON value at ``path`` of the message value (VOID when absent)."""
    return F.expr(f"schema_of_variant(variant_get(try_parse_json(value), '{path}'))")


def _json_field(path: str, type_name: str):
    """The JSON value at ``path`` cast to ``type_name``, null when absent or not castable."""
    return F.expr(f"try_variant_get(try_parse_json(value), '{path}', '{type_name}')")


def parse_event_values(messages: DataFrame) -> DataFrame:
    """Parse message values as JSON events; ``status`` is 'valid' or 'invalid'.

    A value is valid when it is a complete JSON object whose ``deviceId`` and ``eventId``
    are strings and whose ``timeStamp`` is an integer that fits 64 bits.
    """
    v = F.expr("try_parse_json(value)")
    valid = (v.isNotNull() & F.expr("schema_of_variant(try_parse_json(value))").startswith("OBJECT")
             & (_json_kind("$.deviceId") == "STRING") & (_json_kind("$.eventId") == "STRING")
             & _json_kind("$.timeStamp").isin(*_INTEGER_TYPES))
    get = _json_field
    return messages.select(
        "kafka_partition", "msg_offset",
        F.when(valid, F.lit("valid")).otherwise(F.lit("invalid")).alias("status"),
        get("$.deviceId", "string").alias("device_id"), get("$.eventId", "string").alias("event_id"),
        get("$.timeStamp", "bigint").alias("event_ts"), get("$.properties.keywords", "string").alias("keywords"),
        get("$.properties.productId", "string").alias("product_id"))


def stream_value_json_extract(spark: SparkSession, base: str, topic: str = "app-events",
                              sink: str | None = None) -> DataFrame:
    """Typed event fields of the topic's valid JSON values; invalid records are quarantined
    with their partition and offset in the sink's ``status=invalid`` folder.

    The position is kept beside the sink, in ``<sink>-checkpoint``: a second run with the
    same sink adds only new records."""
    sink = (sink or work_path(spark, "parsed-events")).rstrip("/")
    checkpoint = f"{sink}-checkpoint"
    parsed = parse_event_values(_messages(spark, base).where(F.col("topic") == topic))
    run_available(parsed.writeStream.format("parquet").option("path", sink).partitionBy("status"), checkpoint)
    return (spark.read.schema(parsed.schema).parquet(sink).where(F.col("status") == "valid")
            .select("kafka_partition", "msg_offset", "device_id", "event_id", "event_ts", "keywords", "product_id"))


# ------------------------------------------------------------------ enrichment

def stream_geo_enrich(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Enrich the streaming app log by geohash cell (highest place_id per cell) and write
    JSON lines; the dictionary is a static table joined to every micro-batch."""
    dictionary = geo.pick_per_cell(geo.geo_dictionary(read_table(spark, base, "places")), "last")
    tagged = table_stream(spark, base, "app_log").withColumn("geo", geohash6("latitude", "longitude"))
    enriched = tagged.join(dictionary, "geo", "left")
    for c in geo.NAME_COLS:
        enriched = enriched.withColumn(c, F.coalesce(F.col(c), F.lit("")))
    folder = folder or work_path(spark, "enrich")    # sink and position; a second run goes on from there
    sink, checkpoint = f"{folder}/records", f"{folder}/checkpoint"
    run_available(enriched.writeStream.format("json").option("path", sink), checkpoint)
    schema = T.StructType(list(SCHEMAS["app_log"].fields) + [T.StructField("geo", T.StringType()),
                                                             T.StructField("place_id", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in ("area", "city", "province")])
    return spark.read.schema(schema).json(sink).select("log_id", "device_id", "event_id", "ts", "geo", "place_id",
                                                       "area", "city", "province")


# ------------------------------------------------------------------ stateful counts

def stream_hll_daily_active(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Approximate distinct devices per UTC day, kept as sketches in the streaming state.

    Late rows update their own day (no watermark: the state holds one sketch per day).
    After each micro-batch the full table is written to a folder named by the batch id.
    """
    rows = table_stream(spark, base, "app_log").where(has_text("device_id") & F.col("ts").isNotNull())
    sketches = rows.groupBy(utc_day("ts").alias("day")).agg(F.hll_sketch_agg("device_id", 14).alias("sketch"))
    folder = folder or work_path(spark, "daily-active")  # sketches and position; a second run goes on from there
    out, checkpoint = f"{folder}/sketches", f"{folder}/checkpoint"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out}/batch={batch_id}")

    run_available(sketches.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    latest = _latest_batch(spark, out, "day date, sketch binary")
    merged = latest.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("day", F.hll_sketch_estimate("sketch").cast("long").alias("devices_est"))


def _latest_batch(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The output of the latest completely written batch (empty when no batch ran)."""
    ids = batch_ids(spark, out)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/batch={ids[-1]}")


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the ``batch=N`` sub-folders of ``folder`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name[len("batch="):]))
    return sorted(ids)


def _depth_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """One row per device from a depth folder (a replayed batch may have appended twice)."""
    return spark.read.schema("device_id string, depth int").parquet(path).groupBy("device_id").agg(F.max("depth").alias("depth"))


def stream_funnel_counts(spark: SparkSession, base: str, steps: Sequence[StepRule] = PURCHASE_FUNNEL,
                         state_dir: str | None = None, buckets: int = 16) -> DataFrame:
    """Funnel step counts kept up to date while the log arrives; late rows count where their
    ts places them.

    State lives in tables under ``state_dir``, appended per micro-batch into folders named
    by the batch id.  A replayed batch appends the same rows again, which changes no
    minimum and is removed by the readers, so a restart neither loses nor double-counts:

    * ``matches``: the step-matching rows, narrowed to device, order and step flags and
      partitioned by a hash bucket of the device, so a batch reads back only the buckets
      of the devices it touched;
    * ``depths``: one row per device with its funnel depth, rewritten each batch from the
      previous snapshot: devices untouched by the batch keep their depth, and only the
      devices seen in the batch are re-evaluated from their stored matching rows;
    * ``counts``: the step counts derived from the depth snapshot -- the emitted result.

    The final counts equal the batch report.
    """
    state_dir = state_dir or work_path(spark, "funnel-stream")
    n = len(steps)
    flags = [F.coalesce(s.condition(), F.lit(False)).alias(f"step_{i}") for i, s in enumerate(steps, 1)]
    any_step = F.lit(False)
    for s in steps:
        any_step = any_step | F.coalesce(s.condition(), F.lit(False))
    matching = (table_stream(spark, base, "app_log")
                .where(has_text("device_id") & F.col("ts").isNotNull() & any_step)
                .select("device_id", "ts", "log_id", *flags,
                        F.pmod(F.xxhash64("device_id"), F.lit(buckets)).cast("int").alias("bucket")))
    conditions = [F.col(f"step_{i}") for i in range(1, n + 1)]

    def update(batch: DataFrame, batch_id: int) -> None:
        path = f"{state_dir}/matches/batch={batch_id}"
        batch.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(path)
        schema = batch.schema                        # declared: a batch without matching rows writes no file
        batch = spark.read.schema(schema).parquet(path)
        # at most `buckets` values, so this list is small by construction
        touched_buckets = [r[0] for r in batch.select("bucket").distinct().collect()]
        stored = (spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.IntegerType())])).parquet(f"{state_dir}/matches")
                  .where((F.col("batch") <= batch_id) & F.col("bucket").isin(touched_buckets))
                  .drop("batch", "bucket"))
        touched = batch.select("device_id").distinct()
        rows = stored.join(touched, "device_id", "left_semi")
        fresh = funnel_depth(rows, ["device_id"], ("ts", "log_id"), conditions, materialize=False)
        earlier = [b for b in batch_ids(spark, f"{state_dir}/depths") if b < batch_id]
        if earlier:
            previous = _depth_snapshot(spark, f"{state_dir}/depths/batch={earlier[-1]}")
            depths = previous.join(touched, "device_id", "left_anti").unionByName(fresh)
        else:
            depths = fresh
        depths.write.mode("append").parquet(f"{state_dir}/depths/batch={batch_id}")
        stored_depths = _depth_snapshot(spark, f"{state_dir}/depths/batch={batch_id}")
        counts = (stored_depths.select(F.explode(F.sequence(F.lit(1), F.col("depth"))).alias("step"))
                  .groupBy("step").agg(F.count(F.lit(1)).cast("long").alias("devices")))
        counts.write.mode("append").parquet(f"{state_dir}/counts/batch={batch_id}")

    run_available(matching.writeStream.foreachBatch(update), f"{state_dir}/checkpoint")
    latest = _latest_batch(spark, f"{state_dir}/counts", "step int, devices bigint")
    return latest.select(F.col("step").cast("int"), F.col("devices").cast("long")).distinct()


# ---------------------------------------------------------------- DuckDB reference SQL

STREAM_PUBLISH_LOG_SQL = """
SELECT 'app-events' AS topic, lpad(CAST(log_id AS VARCHAR), 20, '0') AS msg_key, device_id, event_id, ts FROM app_log
"""

STREAM_CONSUME_MESSAGES_SQL = "SELECT topic, msg_key, value, kafka_partition, msg_offset FROM stream_messages"

STREAM_FANOUT_RESTART_SQL = """
SELECT s.subscriber, m.kafka_partition, m.msg_offset, m.msg_key
FROM stream_messages m, (VALUES ('a'), ('b')) s(subscriber) WHERE m.topic = 'app-events'
"""

STREAM_CHANNEL_SUBSCRIBE_SQL = "SELECT topic, msg_key, value FROM stream_messages WHERE topic IN ('orders', 'alerts')"

STREAM_VALUE_JSON_EXTRACT_SQL = """
SELECT kafka_partition, msg_offset, json_extract_string(value, '$.deviceId') AS device_id,
       json_extract_string(value, '$.eventId') AS event_id, CAST(json_extract(value, '$.timeStamp') AS BIGINT) AS event_ts,
       json_extract_string(value, '$.properties.keywords') AS keywords,
       json_extract_string(value, '$.properties.productId') AS product_id
FROM stream_messages
WHERE topic = 'app-events' AND value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.deviceId') = 'VARCHAR' AND json_type(value, '$.eventId') = 'VARCHAR'
  AND json_type(value, '$.timeStamp') IN ('BIGINT', 'UBIGINT')
"""
