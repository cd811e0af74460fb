"""Activity-interval jobs: merge one day, replay a period day by day with one snapshot per
day (resumable), seed a history from the log, and query a history by date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklens.functions.columns import day_start_millis, utc_day
from tracklens.operators import intervals
from tracklens.plans.common import app_log, device_rows
from tracklens.plans.duck import GOOD_DEVICE
from tracklens.session import work_path
from tracklens.sources import files
from tracklens.sources.tables import read_table


ACTIVE_DAYS = T.StructType([T.StructField("device_id", T.StringType()), T.StructField("day", T.DateType())])


def active_days(spark: SparkSession, base: str, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct ``(device_id, day)`` with log activity in ``[first, last]`` (UTC days of ts)."""
    lo = day_start_millis(first.isoformat())
    hi = day_start_millis(last.isoformat()) + 86_400_000
    rows = device_rows(app_log(spark, base)).where((F.col("ts") >= lo) & (F.col("ts") < hi))
    return rows.select("device_id", utc_day("ts").alias("day")).distinct()


def import_history(spark: SparkSession, base: str, path: str) -> None:
    """Store the history table as text lines, the zipper's snapshot format."""
    intervals.write_history_text(read_table(spark, base, "device_history"), path)


def zipper_daily_merge(spark: SparkSession, base: str, day: str = "2024-03-01") -> DataFrame:
    """Merge one day of log activity into the history and return the new snapshot.

    The history is read from text lines; the result is written as a new text snapshot
    beside it (never over the snapshot being read) and read back.
    """
    d = dt.date.fromisoformat(day)
    root = work_path(spark, "zipper-merge")
    import_history(spark, base, f"{root}/history")
    history = intervals.read_history_text(spark, f"{root}/history")
    merged = intervals.merge_day(history, active_days(spark, base, d, d), d)
    intervals.write_history_text(merged, f"{root}/day={day}")
    return intervals.read_history_text(spark, f"{root}/day={day}")


def _has_snapshot(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _day_folder(root: str, day: dt.date) -> str:
    return f"{root}/day={day.isoformat()}"


def history_as_of(spark: SparkSession, root: str, initial: str, first: dt.date, day: dt.date) -> DataFrame:
    """The history after merging days ``first..day``: the initial closed rows, the rows
    closed on each merged day, and the rows still open after ``day``."""
    is_open = F.col("end_date") == F.lit(intervals.OPEN_END)
    parts = [intervals.read_history_text(spark, initial).where(~is_open)]
    d = first
    while d <= day:
        parts.append(intervals.read_history_text(spark, f"{_day_folder(root, d)}/state=closed"))
        d += dt.timedelta(days=1)
    parts.append(intervals.read_history_text(spark, f"{_day_folder(root, day)}/state=open"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def replay_days(spark: SparkSession, initial: str, active: DataFrame, first: dt.date, last: dt.date,
                root: str) -> DataFrame:
    """Merge days ``first..last`` in order onto the text history at ``initial`` and return
    the history after the last day.

    Closed intervals never change again, so each day only merges the intervals still
    open with that day's active devices.  Day ``d`` writes one text snapshot folder
    ``root/day=d`` holding the rows closed on ``d`` (``state=closed``) and the rows open
    after it (``state=open``); the full history as of ``d`` is the initial closed rows
    plus all closed parts up to ``d`` plus ``d``'s open part.  A rerun with the same
    ``root`` skips the days already written (those with a success marker) and continues
    from the last complete one; a day whose write was cut off left only uncommitted
    temporary files, so it is simply written again.
    Every day reads the previous day's written open rows, so the plan never grows with
    the number of days and a lost executor costs at most one day's work.
    """
    is_open = F.col("end_date") == F.lit(intervals.OPEN_END)
    open_rows = intervals.read_history_text(spark, initial).where(is_open)
    day = first
    while day <= last:
        folder = _day_folder(root, day)
        for part in ("open", "closed"):
            # a state with no rows writes no folder; made beforehand, so a stop after the write does no harm
            _ensure_folder(spark, f"{folder}/state={part}")
        if not _has_snapshot(spark, folder):
            merged = intervals.merge_day(open_rows, active.where(F.col("day") == F.lit(day)), day)
            state = F.when(F.col("end_date") == F.lit(intervals.OPEN_END), F.lit("open")).otherwise(F.lit("closed"))
            line = F.concat_ws(",", *[F.col(c).cast("string") for c in intervals.HISTORY_COLUMNS])
            (merged.select(line.alias("value"), state.alias("state"))
             .write.mode("append").partitionBy("state").text(folder))
        open_rows = intervals.read_history_text(spark, f"{folder}/state=open")
        day += dt.timedelta(days=1)
    return history_as_of(spark, root, initial, first, last)


def _ensure_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def zipper_replay_days(spark: SparkSession, base: str, first: str = "2024-03-01", last: str = "2024-03-14",
                       root: str | None = None) -> DataFrame:
    """Bring the history up to date by merging every day of the period in order.

    The activity of the whole period is computed once and stored partitioned by day, so
    each day's merge reads only its own partition.
    """
    d0, d1 = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    root = root or work_path(spark, "zipper-replay")
    if not _has_snapshot(spark, f"{root}/history"):
        import_history(spark, base, f"{root}/history")
    if not _has_snapshot(spark, f"{root}/active"):
        files.write_parquet(active_days(spark, base, d0, d1), f"{root}/active", partition_by=["day"])
    active = files.read_parquet(spark, f"{root}/active", ACTIVE_DAYS)
    return replay_days(spark, f"{root}/history", active, d0, d1, root)


def zipper_seed_from_log(spark: SparkSession, base: str, first: str = "2024-03-01",
                         last: str = "2024-03-14") -> DataFrame:
    """A history built from scratch: one row per run of consecutive active days per device."""
    d0, d1 = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return intervals.islands(active_days(spark, base, d0, d1), d1)


# ---------------------------------------------------------------- DuckDB reference SQL



def _act(a: str, b: str) -> str:
    """CTE ``act``: distinct (device_id, d) of log activity between two days."""
    return (f"act AS (SELECT DISTINCT device_id, CAST(epoch_ms(ts) AS DATE) AS d FROM app_log "
            f"WHERE {GOOD_DEVICE} AND ts IS NOT NULL AND CAST(epoch_ms(ts) AS DATE) BETWEEN DATE '{a}' AND DATE '{b}')")



ZIPPER_DAILY_MERGE_SQL = f"""
WITH {_act('2024-03-01', '2024-03-01')},
op AS (SELECT device_id, start_date FROM device_history WHERE end_date = DATE '9999-12-31')
SELECT device_id, start_date, end_date FROM device_history WHERE end_date <> DATE '9999-12-31'
UNION ALL SELECT o.device_id, o.start_date,
       CASE WHEN EXISTS (SELECT 1 FROM act WHERE act.device_id = o.device_id) THEN DATE '9999-12-31'
            ELSE DATE '2024-03-01' END FROM op o
UNION ALL SELECT a.device_id, DATE '2024-03-01', DATE '9999-12-31' FROM act a
WHERE NOT EXISTS (SELECT 1 FROM op WHERE op.device_id = a.device_id)
"""

_RUNS = """
isl AS (SELECT device_id, d, d - CAST(row_number() OVER (PARTITION BY device_id ORDER BY d) AS INTEGER) AS g FROM act),
runs AS (SELECT device_id, min(d) AS rs, CASE WHEN max(d) = DATE '2024-03-14' THEN DATE '9999-12-31'
                ELSE max(d) + 1 END AS rend FROM isl GROUP BY device_id, g)
"""

ZIPPER_SEED_FROM_LOG_SQL = (f"WITH {_act('2024-03-01', '2024-03-14')}, {_RUNS} "
                            "SELECT device_id, rs AS start_date, rend AS end_date FROM runs")

# The replayed history without iterating: runs of activity, where a run starting on the
# first day continues the device's open interval, and an open interval of a device idle
# on the first day closes then.
ZIPPER_REPLAY_DAYS_SQL = f"""
WITH {_act('2024-03-01', '2024-03-14')}, {_RUNS},
op AS (SELECT device_id, start_date FROM device_history WHERE end_date = DATE '9999-12-31')
SELECT device_id, start_date, end_date FROM device_history WHERE end_date <> DATE '9999-12-31'
UNION ALL SELECT r.device_id, CASE WHEN r.rs = DATE '2024-03-01' AND o.start_date IS NOT NULL THEN o.start_date
                                   ELSE r.rs END, r.rend
FROM runs r LEFT JOIN op o ON r.device_id = o.device_id
UNION ALL SELECT o.device_id, o.start_date, DATE '2024-03-01' FROM op o
WHERE NOT EXISTS (SELECT 1 FROM act WHERE act.device_id = o.device_id AND act.d = DATE '2024-03-01')
"""
