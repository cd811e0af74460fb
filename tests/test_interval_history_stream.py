"""The streamed interval history: days merged in time, late rows, restarts, any order of arrival."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck_rows, duckdb_connection, spark_rows
from tracklens.operators.intervals import joined_runs
from tracklens.sources.tables import SCHEMAS, read_table
from tracklens.streaming import interval_history as ih


def _log(spark, folder, rows):
    """Append log rows (device, time of the event, time of receipt) as one more file."""
    ms = lambda t: int(dt.datetime.fromisoformat(t + "+00:00").timestamp() * 1000)
    full = [(i, d, None, "launch", ms(t), None, None, None, None, "1", dt.datetime.fromisoformat(r + "+00:00")) for i, (d, t, r) in enumerate(rows)]
    spark.createDataFrame(full, SCHEMAS["app_log"]).coalesce(1).write.mode("append").parquet(os.path.join(folder, "app_log.parquet"))


def _text(rows):
    return sorted((d, str(s), str(e)) for d, s, e in rows)


def test_days_merge_when_the_watermark_passes_and_late_rows_correct_them(spark, tmp_path):
    base, state = str(tmp_path / "tables"), str(tmp_path / "state")
    day = dt.date.fromisoformat
    history = [("a", day("2024-02-20"), day("9999-12-31")), ("b", day("2024-02-28"), day("9999-12-31")), ("c", day("2024-01-01"), day("2024-01-05"))]
    spark.createDataFrame(history, SCHEMAS["device_history"]).write.parquet(os.path.join(base, "device_history.parquet"))
    run = lambda: _text(tuple(r) for r in ih.stream_zipper_daily(spark, base, state=state).collect())

    # the watermark is a moment before the end of the first day: nothing changes
    _log(spark, base, [("a", "2024-03-01T10:00", "2024-03-06T23:59:59"), ("c", "2024-03-02T01:00", "2024-03-02T02:00"), ("  ", "2024-03-01T10:00", "2024-03-01T10:00")])
    assert run() == _text(history)
    # it reaches that end: the first day is merged, the second is not
    _log(spark, base, [(None, "2024-03-07T00:00", "2024-03-07T00:00")])
    first = [("a", "2024-02-20", "9999-12-31"), ("b", "2024-02-28", "2024-03-01"), ("c", "2024-01-01", "2024-01-05")]
    assert run() == _text(first)
    # b was active on the first day after all, and the second day is over
    _log(spark, base, [("b", "2024-03-01T23:59:59", "2024-03-08T00:00"), ("d", "2037-01-01T00:00", "2024-03-08T00:00")])
    second = [("a", "2024-02-20", "2024-03-02"), ("b", "2024-02-28", "2024-03-02"), ("c", "2024-01-01", "2024-01-05"), ("c", "2024-03-02", "9999-12-31")]
    assert run() == _text(second)
    # a late row joins what were two intervals, an older receipt does not turn the watermark back
    _log(spark, base, [("b", "2024-03-02T00:00", "2024-03-03T00:00"), ("a", "2024-03-02T00:00", "2024-03-03T00:00")])
    third = [("a", "2024-02-20", "9999-12-31"), ("b", "2024-02-28", "9999-12-31"), ("c", "2024-01-01", "2024-01-05"), ("c", "2024-03-02", "9999-12-31")]
    assert run() == _text(third)
    assert run() == _text(third)  # nothing new


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_a_restart_give_the_same_history(spark, small, tmp_path, seed):
    base, state = str(tmp_path / "tables"), str(tmp_path / "state")
    read_table(spark, small, "device_history").write.parquet(os.path.join(base, "device_history.parquet"))
    log = read_table(spark, small, "app_log")
    log.withColumn("r", F.rand(seed)).repartitionByRange(5, "r").drop("r").write.parquet(os.path.join(base, "app_log.parquet"))
    part = ih.stream_zipper_daily(spark, base, state=state, max_files=1, batches=2)
    assert part.count() > 0
    got = spark_rows(ih.stream_zipper_daily(spark, base, state=state, max_files=1))
    assert got == duck_rows(ih.STREAM_ZIPPER_DAILY_SQL, small)
    assert len(os.listdir(os.path.join(state, "progress"))) >= 5


def test_replayed_batches_change_nothing(spark, small, tmp_path):
    state = str(tmp_path / "state")
    got = spark_rows(ih.stream_zipper_daily(spark, small, state=state))
    for part in ("runs", "activity", "compacted"):
        folder = f"{state}/{part}/batch=0"
        rows = spark.read.parquet(folder).collect()
        if part == "activity":
            spark.createDataFrame(rows, f"{ih.ACTIVITY}, day date").write.mode("append").partitionBy("day").parquet(folder)
        else:
            spark.createDataFrame(rows, ih.HISTORY_SCHEMA).write.mode("append").parquet(folder)
    assert spark_rows(ih.current_history(spark, state, dt.date(2024, 3, 1))) == got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streamed_history_matches_reference(spark, data_dir, same_as_sql, folder):
    base = os.path.join(data_dir, folder)
    same_as_sql(ih.stream_zipper_daily(spark, base), ih.STREAM_ZIPPER_DAILY_SQL, base)


def test_runs_join_where_they_touch(spark):
    con = duckdb_connection("")
    days = con.execute("SELECT 'd' || (i % 7), DATE '2024-01-01' + CAST(hash(i) % 40 AS INTEGER), 1 + CAST(hash(i + 99) % 4 AS INTEGER) FROM range(60) t(i)").fetchall()
    runs = spark.createDataFrame([(d, s, s + dt.timedelta(days=n)) for d, s, n in days], ih.HISTORY_SCHEMA)
    active = {(d, s + dt.timedelta(days=k)) for d, s, n in days for k in range(n)}
    got = {(d, s + dt.timedelta(days=k)) for d, s, e in (tuple(r) for r in joined_runs(runs).collect()) for k in range((e - s).days)}
    assert got == active
    starts = {(d, s) for d, s in active if (d, s - dt.timedelta(days=1)) not in active}
    assert {(r.device_id, r.start_date) for r in joined_runs(runs).collect()} == starts
