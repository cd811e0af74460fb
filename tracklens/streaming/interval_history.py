"""The activity-interval history, kept up to date while the app log arrives.

A day is merged into the history once the watermark (the latest receipt time seen, less an
allowed delay) passes its end.  Rows that arrive after their day was merged correct it.

The state is a set of active days per device, held as runs of consecutive days.  A run that
reaches the last merged day is the device's open interval; merging the next day leaves it
open if the device was active and closes it otherwise, without touching the stored run.
Merging a day and correcting one are thus the same step: adding runs.  Each micro-batch
appends, in folders named by the batch id below the state folder:

* ``activity``: its distinct devices and days, partitioned by day;
* ``runs``: the days that it merged or corrected, as runs;
* ``progress``: the watermark and the last merged day, written last.

Adding a run twice changes nothing, so a batch that is replayed after a failure does no harm.
When the appended runs outnumber half of the compacted ones they are joined into a new
``compacted`` table; so every run is rewritten a few times only, however long the
stream runs, and the batches in between read no history at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.columns import has_text, utc_day
from tracklens.operators.intervals import HISTORY_COLUMNS, HISTORY_SCHEMA, OPEN_END, joined_runs
from tracklens.plans.duck import GOOD_DEVICE
from tracklens.session import work_path
from tracklens.sources.tables import read_table
from tracklens.streaming.jobs import batch_ids, run_available
from tracklens.streaming.sources import table_stream

ACTIVITY = "device_id string, received bigint"
PROGRESS = "received bigint, merged_through date, compacted int, compacted_runs bigint, added_runs bigint"
#: The compacted table that holds the open intervals of the history before the stream.
INITIAL = -1


def _progress(spark: SparkSession, state: str, before: int | None = None) -> Row | None:
    """Progress after the latest complete batch (before batch ``before``)."""
    done = [b for b in batch_ids(spark, f"{state}/progress") if before is None or b < before]
    return spark.read.schema(PROGRESS).parquet(f"{state}/progress/batch={done[-1]}").first() if done else None


def _runs(spark: SparkSession, state: str, compacted: int, last: int) -> DataFrame:
    """All runs as of batch ``last``, given the latest compacted table."""
    runs = spark.read.schema(HISTORY_SCHEMA).parquet(f"{state}/compacted/batch={compacted}")
    if batch_ids(spark, f"{state}/runs"):
        added = spark.read.schema(f"{HISTORY_SCHEMA.toDDL()}, batch int").parquet(f"{state}/runs")
        runs = runs.unionByName(added.where((F.col("batch") > compacted) & (F.col("batch") <= last)).drop("batch"))
    return joined_runs(runs)


def start_history(history: DataFrame, first_day: dt.date, state: str) -> None:
    """Store the history as it was before ``first_day``; a state folder that has one is left as it is."""
    spark, is_open = history.sparkSession, F.col("end_date") == F.lit(OPEN_END)
    if not batch_ids(spark, f"{state}/closed"):
        history.where(~is_open).select(*HISTORY_COLUMNS).write.mode("append").parquet(f"{state}/closed/batch={INITIAL}")
    if not batch_ids(spark, f"{state}/compacted"):
        (history.where(is_open).select("device_id", "start_date", F.lit(first_day).alias("end_date"))
         .write.mode("append").parquet(f"{state}/compacted/batch={INITIAL}"))


def merge_arrivals(log: DataFrame, first_day: dt.date, state: str, allowed_delay: dt.timedelta, batches: int | None = None) -> None:
    """Merge the days from ``first_day`` on while ``log`` (a stream) arrives; ``batches`` stops it after so many."""
    spark = log.sparkSession
    # one row per device and day; other rows only carry the time of receipt
    day = F.when(has_text("device_id"), utc_day("ts"))
    arrivals = log.select("device_id", F.when(day >= F.lit(first_day), day).alias("day"), F.unix_millis("recv_time").alias("received"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        known = F.col("day").isNotNull()
        activity = f"{state}/activity/batch={batch_id}"
        (batch.groupBy(F.when(known, F.col("device_id")).alias("device_id"), "day").agg(F.max("received").alias("received"))
         .write.mode("append").partitionBy("day").parquet(activity))
        seen = spark.read.schema(f"{ACTIVITY}, day date").parquet(activity)
        before = _progress(spark, state, batch_id) or Row(received=None, merged_through=first_day - dt.timedelta(days=1), compacted=INITIAL,
                                                          compacted_runs=0, added_runs=0)
        received = max((r for r in (before["received"], seen.agg(F.max("received")).first()[0]) if r is not None), default=None)
        merged = before["merged_through"]
        if received is not None:
            watermark = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=received) - allowed_delay
            merged = max(merged, watermark.date() - dt.timedelta(days=1))
        # this batch's rows of days merged before, and all rows of the days whose end the watermark now passed
        days = seen.where(F.col("day") <= F.lit(merged)).select("device_id", "day")
        if merged > before["merged_through"]:
            waiting = spark.read.schema(f"{ACTIVITY}, batch int, day date").parquet(f"{state}/activity")
            days = days.unionAll(waiting.where((F.col("batch") < batch_id) & (F.col("day") > F.lit(before["merged_through"])) & (F.col("day") <= F.lit(merged)))
                                 .select("device_id", "day"))
        runs = joined_runs(days.select("device_id", F.col("day").alias("start_date"), F.date_add("day", 1).alias("end_date")))
        runs.write.mode("append").parquet(f"{state}/runs/batch={batch_id}")
        added = before["added_runs"] + spark.read.schema(HISTORY_SCHEMA).parquet(f"{state}/runs/batch={batch_id}").count()
        compacted, size = before["compacted"], before["compacted_runs"]
        if 2 * added > size:
            _runs(spark, state, compacted, batch_id).write.mode("append").parquet(f"{state}/compacted/batch={batch_id}")
            compacted, added = batch_id, 0
            size = spark.read.schema(HISTORY_SCHEMA).parquet(f"{state}/compacted/batch={batch_id}").count()
        (spark.createDataFrame([(received, merged, compacted, size, added)], PROGRESS).coalesce(1)
         .write.mode("append").parquet(f"{state}/progress/batch={batch_id}"))

    run_available(arrivals.writeStream.foreachBatch(merge), f"{state}/checkpoint", batches)


def current_history(spark: SparkSession, state: str, first_day: dt.date) -> DataFrame:
    """The history after the last merged day, with all corrections so far: device_id, start_date, end_date."""
    closed = spark.read.schema(HISTORY_SCHEMA).parquet(f"{state}/closed/batch={INITIAL}")
    now = _progress(spark, state)
    if now is None:
        runs, open_until = _runs(spark, state, INITIAL, INITIAL), first_day
    else:
        runs, open_until = _runs(spark, state, now["compacted"], batch_ids(spark, f"{state}/progress")[-1]), now["merged_through"] + dt.timedelta(days=1)
    return closed.unionByName(runs.withColumn("end_date", F.when(F.col("end_date") == F.lit(open_until), F.lit(OPEN_END)).otherwise(F.col("end_date"))))


def stream_zipper_daily(spark: SparkSession, base: str, first: str = "2024-03-01", delay_days: int = 5, state: str | None = None,
                        max_files: int | None = None, batches: int | None = None) -> DataFrame:
    """The activity-interval history after streaming the app log, each day merged once the watermark passed its end.

    ``state`` holds the history and the position in the log; a second run with it goes on
    where the first stopped.
    """
    state, first_day = state or work_path(spark, "streamed-history"), dt.date.fromisoformat(first)
    start_history(read_table(spark, base, "device_history"), first_day, state)
    merge_arrivals(table_stream(spark, base, "app_log", max_files), first_day, state, dt.timedelta(days=delay_days), batches)
    return current_history(spark, state, first_day)


# ---------------------------------------------------------------- DuckDB reference SQL

# Runs of activity up to the last merged day, where a run from the first day on continues the open interval.
STREAM_ZIPPER_DAILY_SQL = f"""
WITH wm AS (SELECT greatest(DATE '2024-02-29', CAST(max(recv_time) - INTERVAL 5 DAY AS DATE) - 1) AS last FROM app_log),
act AS (SELECT DISTINCT device_id, CAST(epoch_ms(ts) AS DATE) AS d FROM app_log, wm
        WHERE {GOOD_DEVICE} AND ts IS NOT NULL AND CAST(epoch_ms(ts) AS DATE) BETWEEN DATE '2024-03-01' AND last),
isl AS (SELECT device_id, d, d - CAST(row_number() OVER (PARTITION BY device_id ORDER BY d) AS INTEGER) AS g FROM act),
runs AS (SELECT device_id, min(d) AS rs, CASE WHEN max(d) = (SELECT last FROM wm) THEN DATE '9999-12-31' ELSE max(d) + 1 END AS rend
         FROM isl GROUP BY device_id, g),
op AS (SELECT device_id, start_date FROM device_history WHERE end_date = DATE '9999-12-31')
SELECT device_id, start_date, end_date FROM device_history WHERE end_date <> DATE '9999-12-31'
UNION ALL SELECT r.device_id, CASE WHEN r.rs = DATE '2024-03-01' AND o.start_date IS NOT NULL THEN o.start_date ELSE r.rs END, r.rend
FROM runs r LEFT JOIN op o ON r.device_id = o.device_id
UNION ALL SELECT o.device_id, o.start_date, CASE WHEN (SELECT last FROM wm) < DATE '2024-03-01' THEN DATE '9999-12-31' ELSE DATE '2024-03-01' END FROM op o
WHERE NOT EXISTS (SELECT 1 FROM act WHERE act.device_id = o.device_id AND act.d = DATE '2024-03-01')
"""
