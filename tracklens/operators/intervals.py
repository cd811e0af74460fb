"""Activity-interval ("zipper", SCD type 2) histories.

A history row ``(device_id, start_date, end_date)`` says the device was active on every
day of ``[start_date, end_date)``; ``end_date`` is the first inactive day and
``9999-12-31`` marks the open interval.  Merging day ``d`` (days applied in order):

* closed rows pass through;
* an open row of a device active on ``d`` stays open;
* an open row of a device inactive on ``d`` closes at ``d``;
* a device active on ``d`` without an open row opens ``(d, 9999-12-31)``.

Each device has at most one open row and at most one activity flag per day, so the
merge is a full outer join with one row per key on each side -- no key can be hot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklens.sources import files

OPEN_END = dt.date(9999, 12, 31)
HISTORY_COLUMNS = ("device_id", "start_date", "end_date")
HISTORY_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])


def read_history_text(spark: SparkSession, path: str) -> DataFrame:
    """A history stored as ``device,start,end`` text lines."""
    return files.read_delimited(spark, path, HISTORY_SCHEMA)


def write_history_text(history: DataFrame, path: str) -> None:
    """Store a history as ``device,start,end`` text lines in a new folder."""
    files.write_delimited(history.select(*HISTORY_COLUMNS), path, list(HISTORY_COLUMNS))


def merge_day(history: DataFrame, active_devices: DataFrame, day: dt.date) -> DataFrame:
    """The history after merging the devices active on ``day``."""
    d = F.lit(day)
    is_open = F.col("end_date") == F.lit(OPEN_END)
    closed = history.where(~is_open).select(*HISTORY_COLUMNS)
    open_rows = history.where(is_open).select("device_id", "start_date")
    active = active_devices.select("device_id").distinct().withColumn("_active", F.lit(True))
    merged = open_rows.join(active, "device_id", "full").select(
        "device_id",
        F.coalesce(F.col("start_date"), d).alias("start_date"),
        F.when(F.col("_active"), F.lit(OPEN_END)).otherwise(d).alias("end_date"))
    return closed.unionByName(merged)


def islands(active_days: DataFrame, last_day: dt.date) -> DataFrame:
    """Runs of consecutive active days per device as history rows; a run that includes
    ``last_day`` stays open.  ``active_days`` holds distinct ``(device_id, day)`` rows,
    at most one per device and calendar day, so each device's rows are bounded by the
    length of the period."""
    w = Window.partitionBy("device_id").orderBy("day")
    grouped = active_days.withColumn("_g", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    runs = grouped.groupBy("device_id", "_g").agg(F.min("day").alias("start_date"), F.max("day").alias("_last"))
    end = F.when(F.col("_last") >= F.lit(last_day), F.lit(OPEN_END)).otherwise(F.date_add(F.col("_last"), 1))
    return runs.select("device_id", "start_date", end.alias("end_date"))


def joined_runs(runs: DataFrame) -> DataFrame:
    """``runs`` of active days (device_id, start_date, end_date; the end is exclusive) with those that
    overlap or touch joined into one.

    Joining is a union of days: neither the order of the rows nor repeated rows matter.  A device
    has at most one run per calendar day, so no device is large.
    """
    before = Window.partitionBy("device_id").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("device_id").orderBy("start_date").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("start_date") > F.max("end_date").over(before), F.lit(True))
    return (runs.groupBy("device_id", "start_date").agg(F.max("end_date").alias("end_date"))
            .withColumn("_new", apart.cast("int")).withColumn("_run", F.sum("_new").over(upto))
            .groupBy("device_id", "_run").agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
            .select(*HISTORY_COLUMNS))
