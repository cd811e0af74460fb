"""Jobs over the stored message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklens.functions.columns import MILLIS_PER_DAY
from tracklens.functions.geo import geohash6, valid_position
from tracklens.operators import geo
from tracklens.operators.carry import carry, ordered_chunks
from tracklens.plans.common import app_log
from tracklens.session import work_path
from tracklens.sources import files
from tracklens.sources.tables import read_table

MESSAGE_KEY = ("topic", "kafka_partition", "msg_offset")


def with_members(value: str, members: dict[str, str]) -> F.Column:
    """The JSON object in column ``value`` with ``members`` (name to string column) set.

    All other members keep their values and types, nested and unknown ones included.
    """
    kept = F.map_filter(F.expr(f"CAST(try_parse_json({value}) AS MAP<STRING, VARIANT>)"), lambda k, v: ~k.isin(list(members)))
    new = F.create_map(*[part for name, column in members.items() for part in (F.lit(name), F.col(column).cast("variant"))])
    return F.to_json(F.map_concat(kept, new), {"ignoreNullFields": "false"})


def last_positions(asked: DataFrame, log: DataFrame) -> DataFrame:
    """``asked`` (device_id, at in microseconds, seq) with ``seen``: the latitude and longitude of the
    device's latest log row not after ``at``, null if there is none."""
    order = ("at", "asks", "seq")
    positions = (log.where(valid_position("latitude", "longitude") & F.col("device_id").isNotNull() & F.col("ts").isNotNull())
                 .select("device_id", (F.col("ts") * 1000).alias("at"), F.lit(0).alias("asks"), F.col("log_id").alias("seq"),
                         F.struct("latitude", "longitude").alias("position")))
    rows = positions.unionByName(asked.withColumn("asks", F.lit(1)), allowMissingColumns=True)
    # A position that another one (or its own copy) follows before anything is asked answers nothing, so it isn't
    # carried along.  Looking ahead within one day only, a busy device is still spread over several tasks.
    ahead = Window.partitionBy("device_id", F.floor(F.col("at") / (1000 * MILLIS_PER_DAY))).orderBy(*order)
    rows = rows.withColumn("next", F.lead("asks", 1, 1).over(ahead)).where("asks = 1 OR next = 1").drop("next")
    rows = ordered_chunks(rows, "device_id", order)
    return carry(rows, "device_id", order, F.col("position"), "seen").where("asks = 1").select(*asked.columns, "seen")


def message_place_enrich(spark: SparkSession, base: str, topics: tuple[str, ...] = ("app-events", "orders")) -> DataFrame:
    """JSON messages with the place at which their device was last seen, all other members kept:
    ``topic, kafka_partition, msg_offset, area, city, province, value``.

    The messages are written as JSON lines, values that are no JSON object go to a quarantine
    table beside them, and the enriched messages are read back.
    """
    folder = work_path(spark, "message-places")
    parsed = F.expr("try_parse_json(value)")
    messages = (read_table(spark, base, "stream_messages").where(F.col("topic").isin(list(topics))).dropDuplicates(MESSAGE_KEY)
                .withColumn("ok", F.coalesce(F.expr("schema_of_variant(try_parse_json(value))").startswith("OBJECT"), F.lit(False)))
                .withColumn("device_id", F.when(F.expr("schema_of_variant(variant_get(try_parse_json(value), '$.deviceId'))") == "STRING",
                                                F.try_variant_get(parsed, "$.deviceId", "string"))))
    files.write_parquet(messages.where("NOT ok").select(*MESSAGE_KEY, "value"), f"{folder}/quarantine")

    rows = messages.where("ok").select(*MESSAGE_KEY, "value", "device_id", F.unix_micros("produced_at").alias("at"),
                                       F.xxhash64(*MESSAGE_KEY).alias("seq"))
    located = last_positions(rows, app_log(spark, base)).withColumn("geo", geohash6("seen.latitude", "seen.longitude"))
    placed = geo.enrich_by_cell(located, geo.geo_dictionary(read_table(spark, base, "places")), "last")
    columns = placed.select(*MESSAGE_KEY, *geo.NAME_COLS, with_members("value", {c: c for c in geo.NAME_COLS}).alias("value"))
    files.write_json_lines(columns, f"{folder}/messages")
    return files.read_json_lines(spark, f"{folder}/messages", T.StructType([T.StructField(f.name, f.dataType) for f in columns.schema]))
