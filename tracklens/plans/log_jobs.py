"""Jobs that clean, store, sample and partition the raw app log."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklens.functions.columns import has_text, utc_day
from tracklens.functions.geo import geohash6
from tracklens.operators import geo
from tracklens.plans.common import app_log
from tracklens.plans.duck import GOOD_DEVICE, geohash_sql
from tracklens.session import unique_name, work_path
from tracklens.sources import catalog, files
from tracklens.sources.tables import SCHEMAS, read_table

LOG_COLUMNS = [f.name for f in SCHEMAS["app_log"].fields]


def app_log_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """Drop resent copies (one row per log_id, all columns kept) and store the result as a table."""
    deduped = app_log(spark, base).dropDuplicates(["log_id"])
    path = work_path(spark, "app-log-deduped")
    files.write_parquet(deduped, path)
    return files.read_parquet(spark, path, SCHEMAS["app_log"])


def validation_status() -> F.Column:
    """The first failing check of a raw log row, or 'ok'."""
    lat, lng = F.col("latitude"), F.col("longitude")
    one_missing = lat.isNull() != lng.isNull()
    out_of_range = (lat.isNotNull() & ~lat.between(-90.0, 90.0)) | (lng.isNotNull() & ~lng.between(-180.0, 180.0))
    return (F.when(~has_text("device_id"), F.lit("blank_device"))
            .when(F.col("ts").isNull(), F.lit("missing_ts"))
            .when(one_missing | out_of_range, F.lit("bad_position"))
            .otherwise(F.lit("ok")))


def app_log_validation(spark: SparkSession, base: str) -> DataFrame:
    """Check every raw row; good rows go to a clean table, others to a quarantine table with
    their reason.  Returns ``log_id, status`` for every input row, read back from both.

    One pass writes the rows partitioned by status: the ``status=ok`` folder is the clean
    table (all original columns) and the other folders form the quarantine table.
    """
    path = work_path(spark, "app-log-checked")
    checked = app_log(spark, base).withColumn("status", validation_status())
    files.write_parquet(checked, path, partition_by=["status"])
    return files.read_parquet(spark, path, checked.schema).select("log_id", "status")


def parquet_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the app log to a new Parquet folder and read it back with the written schema."""
    return files.parquet_roundtrip(spark, app_log(spark, base), work_path(spark, "app-log-parquet"))


def sample_log_rows(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample keeping each distinct event with probability ``fraction``.

    The decision is a hash of (log_id, seed), so copies of an event agree, reruns with the
    same seed give the same rows, and no shuffle is needed before filtering.
    """
    scale = 1 << 30
    keep = F.pmod(F.xxhash64(F.col("log_id"), F.lit(seed)), F.lit(scale)) < F.lit(int(fraction * scale))
    return app_log(spark, base).where(keep).select("log_id", "device_id", "event_id", "ts").distinct()


def latest_events_limit(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The ``n`` most recent events by client time: ``position, log_id, device_id, event_id, ts``.

    Resent copies must count once, but de-duplicating the whole log for a top-100 would
    shuffle every row.  Instead the top ``m`` rows are taken with a per-partition top-n
    (starting at ``m = n``, doubling while fewer than ``n`` distinct events come back);
    copies of an event sort next to each other, so the distinct top ``n`` of those
    ``m`` rows is exact.
    """
    rows = app_log(spark, base).where(F.col("ts").isNotNull()).select("log_id", "device_id", "event_id", "ts")
    order = [F.col("ts").desc(), F.col("log_id").desc()]
    m = n
    while True:
        head = rows.orderBy(*order).limit(m)
        got = head.agg(F.count(F.lit(1)), F.count_distinct("log_id")).first()
        if got[1] >= n or got[0] < m:
            break
        m *= 2
    top = rows.orderBy(*order).limit(m).distinct().orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("position"), "log_id", "device_id", "event_id", "ts")


# The funnel steps as a literal dimension table.
FUNNEL_STEPS = [(1, "search"), (2, "addCart"), (3, "submitOrder")]


def literal_dimension_join(spark: SparkSession, base: str) -> DataFrame:
    """Events per funnel step name from a literal step table: ``step, event_id, events``."""
    steps = spark.createDataFrame(FUNNEL_STEPS, "step INT, event_id STRING")
    counts = (app_log(spark, base).join(F.broadcast(steps.select("event_id")), "event_id", "left_semi")
              .groupBy("event_id").agg(F.countDistinct("log_id").alias("events")))
    return (F.broadcast(steps).join(counts, "event_id", "left")
            .select("step", "event_id", F.coalesce("events", F.lit(0)).cast("long").alias("events")))


def partition_index_tag(spark: SparkSession, base: str) -> DataFrame:
    """Every log row tagged with the index of the partition that processed it."""
    return app_log(spark, base).withColumn("partition_index", F.spark_partition_id())


def event_partition_dynamic(spark: SparkSession, base: str) -> DataFrame:
    """Store the log in a new catalog table partitioned by UTC event day ``dt``; each row picks
    its own partition.  Returns ``dt, rows`` read back from the table."""
    name = unique_name("app_log_by_day")
    path = work_path(spark, "app-log-by-day")
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["app_log"].fields)
    catalog.create_partitioned_table(spark, name, ddl, "dt", "STRING", path)
    rows = app_log(spark, base).withColumn("dt", F.date_format(utc_day("ts"), "yyyy-MM-dd"))
    catalog.insert_dynamic_partitions(spark, rows, name, LOG_COLUMNS, "dt")
    return spark.table(name).groupBy("dt").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def event_partition_static(spark: SparkSession, base: str, day: str = "2024-03-05") -> DataFrame:
    """Insert one UTC day of events into the named partition ``dt = day`` of a new table.
    Returns ``dt, rows, devices`` read back from the table."""
    from tracklens.functions.columns import MILLIS_PER_DAY, day_start_millis

    name = unique_name("app_log_day")
    path = work_path(spark, "app-log-day")
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["app_log"].fields)
    catalog.create_partitioned_table(spark, name, ddl, "dt", "STRING", path)
    start = day_start_millis(day)
    rows = app_log(spark, base).where((F.col("ts") >= start) & (F.col("ts") < start + MILLIS_PER_DAY))
    catalog.insert_static_partition(spark, rows, name, LOG_COLUMNS, "dt", day)
    return spark.table(name).groupBy("dt").agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                               F.countDistinct("device_id").cast("long").alias("devices"))


#: Log columns and fields of its nested properties, with their types, as read from lines without a schema.
INFERRED_COLUMNS = {"log_id": "bigint", "device_id": "string", "event_id": "string", "ts": "bigint", "latitude": "double", "longitude": "double",
                    "properties.keywords": "string", "properties.product_id": "string", "properties.page_id": "string", "properties.account": "string"}


def log_with_inferred_schema(spark: SparkSession, json_path: str) -> DataFrame:
    """The log from JSON lines whose names, nesting and types come from the data alone.

    The inferred schema is logged.  JSON lines leave null fields out, so a field that no line
    has is null in every row.
    """
    log = files.read_json_lines(spark, json_path)
    logging.getLogger(__name__).info("schema inferred from %s: %s", json_path, log.schema.simpleString())
    nested = {f.name: f.dataType for f in log.schema.fields}
    found = {*nested, *(f"{name}.{f.name}" for name, kind in nested.items() if isinstance(kind, T.StructType) for f in kind.fields)}
    return log.select(*[(F.col(c) if c in found else F.lit(None)).cast(kind).alias(c.split(".")[-1]) for c, kind in INFERRED_COLUMNS.items()])


def load_log(log: DataFrame, places: DataFrame, table: str, quarantine: str) -> None:
    """Add the log's new events to two catalog tables: good ones, with the names of their place, to
    ``table`` (partitioned by day ``dt``), the others with their reason to ``quarantine``.

    Events that a table already holds are left out, so a log can be loaded again, and late
    events join the others of their own day.  Only the days that occur in the log are read
    back, however many the table holds; rejected events are sought by their time of receipt.
    """
    spark = log.sparkSession
    checked = log.withColumn("status", validation_status())
    # one narrow pass: a row per calendar day of the good events, and one without a day for the rejected
    spans = (checked.groupBy(F.when(F.col("status") == "ok", utc_day("ts")).alias("dt"))
             .agg(F.min("recv_time").cast("string").alias("first"), F.max("recv_time").cast("string").alias("last")).collect())
    first, last = next(((r["first"], r["last"]) for r in spans if r["dt"] is None), (None, None))

    # copies are equal, so the few rejected rows can be picked before copies are dropped
    bad = checked.where("status != 'ok'").dropDuplicates(["log_id"])
    held = spark.table(quarantine).where(F.col("recv_time").between(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp"))).select("log_id")
    bad = bad.join(held, "log_id", "left_anti")
    bad.select(*LOG_COLUMNS, F.col("status").alias("reason")).write.insertInto(quarantine)

    good = (log.dropDuplicates(["log_id"]).where(validation_status() == "ok")
            .withColumn("dt", utc_day("ts")).withColumn("geo", geohash6("latitude", "longitude")))
    days = [r["dt"] for r in spans if r["dt"] is not None]
    new = good.join(loaded_events(spark, table, days), ["dt", "log_id"], "left_anti")
    named = geo.enrich_by_cell(new, geo.geo_dictionary(places), "last")
    catalog.insert_dynamic_partitions(spark, named, table, [*LOG_COLUMNS, "province", "city", "area"], "dt")


def loaded_events(spark: SparkSession, table: str, days: Sequence[dt.date]) -> DataFrame:
    """``dt, log_id`` of the events that ``table`` holds for some days; other days' files are not opened."""
    return spark.table(table).where(F.col("dt").isin(list(days))).select("dt", "log_id")


def log_warehouse_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the raw log into a new warehouse table, one partition per UTC day:
    ``log_id, device_id, user_id, event_id, ts, dt, province, city, area`` read back."""
    table, quarantine = unique_name("events"), unique_name("rejected_events")
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["app_log"].fields)
    folder = work_path(spark, "warehouse")
    catalog.create_partitioned_table(spark, table, f"{ddl}, province STRING, city STRING, area STRING", "dt", "DATE", f"{folder}/events")
    spark.sql(f"CREATE TABLE {quarantine} ({ddl}, reason STRING) USING parquet LOCATION '{folder}/rejected'")
    load_log(app_log(spark, base), read_table(spark, base, "places"), table, quarantine)
    return spark.table(table).select("log_id", "device_id", "user_id", "event_id", "ts", "dt", "province", "city", "area")


# ---------------------------------------------------------------- DuckDB reference SQL

APP_LOG_DEDUPE_SQL = "SELECT DISTINCT * FROM app_log"

APP_LOG_VALIDATION_SQL = f"""
SELECT log_id, CASE
  WHEN NOT ({GOOD_DEVICE}) OR device_id IS NULL THEN 'blank_device'
  WHEN ts IS NULL THEN 'missing_ts'
  WHEN (latitude IS NULL) <> (longitude IS NULL)
       OR latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180 THEN 'bad_position'
  ELSE 'ok' END AS status
FROM app_log
"""

PARQUET_ROUNDTRIP_SQL = "SELECT * FROM app_log"

LATEST_EVENTS_LIMIT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC, log_id DESC) AS INTEGER) AS position, log_id, device_id, event_id, ts
FROM (SELECT DISTINCT log_id, device_id, event_id, ts FROM app_log WHERE ts IS NOT NULL)
ORDER BY ts DESC, log_id DESC LIMIT 100
"""

LITERAL_DIMENSION_JOIN_SQL = """
WITH steps(step, event_id) AS (VALUES (1, 'search'), (2, 'addCart'), (3, 'submitOrder'))
SELECT CAST(s.step AS INTEGER) AS step, s.event_id, COUNT(DISTINCT l.log_id) AS events
FROM steps s LEFT JOIN app_log l ON l.event_id = s.event_id GROUP BY 1, 2
"""

EVENT_PARTITION_DYNAMIC_SQL = """
SELECT strftime(CAST(epoch_ms(ts) AS DATE), '%Y-%m-%d') AS dt, COUNT(*) AS rows FROM app_log GROUP BY 1
"""

EVENT_PARTITION_STATIC_SQL = """
SELECT '2024-03-05' AS dt, COUNT(*) AS rows, COUNT(DISTINCT device_id) AS devices FROM app_log
WHERE CAST(epoch_ms(ts) AS DATE) = DATE '2024-03-05'
"""

LOG_WAREHOUSE_LOAD_SQL = f"""
WITH ok AS (SELECT DISTINCT l.* FROM app_log l JOIN (SELECT DISTINCT log_id FROM ({APP_LOG_VALIDATION_SQL}) WHERE status = 'ok') v ON l.log_id = v.log_id),
cells AS (SELECT {geohash_sql('bd09_lat', 'bd09_lng')} AS geo, max_by((province, city, area), place_id) AS p
          FROM places WHERE bd09_lat IS NOT NULL AND bd09_lng IS NOT NULL GROUP BY 1)
SELECT log_id, device_id, user_id, event_id, ts, CAST(epoch_ms(ts) AS DATE) AS dt,
       coalesce(p[1], '') AS province, coalesce(p[2], '') AS city, coalesce(p[3], '') AS area
FROM ok LEFT JOIN cells ON cells.geo = {geohash_sql('latitude', 'longitude')}
"""
