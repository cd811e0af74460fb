"""Activity-interval merges: the four cases, idempotence, replay with resume, islands."""

import datetime as dt

from pyspark.sql import functions as F

from tracklens.operators import intervals

D = dt.date.fromisoformat
OPEN = intervals.OPEN_END


def _history(spark, rows):
    return spark.createDataFrame([(a, D(b), D(c) if c != "open" else OPEN) for a, b, c in rows],
                                 intervals.HISTORY_SCHEMA)


def _active(spark, devices):
    return spark.createDataFrame([(d,) for d in devices], "device_id string")


def _rows(df):
    return sorted((r.device_id, r.start_date.isoformat(), r.end_date.isoformat()) for r in df.collect())


def test_four_cases(spark):
    hist = _history(spark, [("kept", "2024-02-01", "open"), ("closing", "2024-02-10", "open"),
                            ("old", "2024-01-01", "2024-01-05"), ("reopen", "2024-01-01", "2024-02-01")])
    merged = intervals.merge_day(hist, _active(spark, ["kept", "new", "reopen", "new"]), D("2024-03-01"))
    assert _rows(merged) == sorted([
        ("kept", "2024-02-01", "9999-12-31"), ("closing", "2024-02-10", "2024-03-01"),
        ("old", "2024-01-01", "2024-01-05"), ("reopen", "2024-01-01", "2024-02-01"),
        ("new", "2024-03-01", "9999-12-31"), ("reopen", "2024-03-01", "9999-12-31")])
    again = intervals.merge_day(merged, _active(spark, ["kept", "new", "reopen"]), D("2024-03-01"))
    assert _rows(again) == _rows(merged)


def test_text_snapshot_round_trip(spark, tmp_path):
    hist = _history(spark, [("a", "2024-01-01", "open"), ("b", "2024-01-01", "2024-01-02")])
    intervals.write_history_text(hist, str(tmp_path / "h"))
    assert _rows(intervals.read_history_text(spark, str(tmp_path / "h"))) == _rows(hist)


def _replay_reference(days_active, first, last):
    """Day-by-day merge in plain Python onto an empty history."""
    rows, open_rows = [], {}
    d = first
    while d <= last:
        active = {dev for dev, day in days_active if day == d}
        for dev in list(open_rows):
            if dev not in active:
                rows.append((dev, open_rows.pop(dev).isoformat(), d.isoformat()))
        for dev in active:
            open_rows.setdefault(dev, d)
        d += dt.timedelta(days=1)
    rows += [(dev, s.isoformat(), OPEN.isoformat()) for dev, s in open_rows.items()]
    return sorted(rows)


def test_islands_equal_day_by_day_merge(spark):
    first, last = D("2024-03-01"), D("2024-03-06")
    pattern = {"a": "110111", "b": "000001", "c": "100000", "d": "111111", "e": "010100"}
    days = [(dev, first + dt.timedelta(days=i)) for dev, p in pattern.items() for i, ch in enumerate(p) if ch == "1"]
    df = spark.createDataFrame(days, "device_id string, day date")
    assert _rows(intervals.islands(df, last)) == _replay_reference(days, first, last)


def test_replay_resumes_from_last_snapshot(spark, tmp_path):
    from tracklens.plans.interval_jobs import replay_days

    first, last = D("2024-03-01"), D("2024-03-04")
    pattern = {"a": "1101", "b": "0011", "c": "1000"}
    days = [(dev, first + dt.timedelta(days=i)) for dev, p in pattern.items() for i, ch in enumerate(p) if ch == "1"]
    active = spark.createDataFrame(days, "device_id string, day date")
    intervals.write_history_text(_history(spark, [("z", "2024-01-01", "2024-01-02")]).limit(0), str(tmp_path / "h0"))
    root = str(tmp_path / "run")
    # a run stopped after two days, then resumed with the same root
    partial = replay_days(spark, str(tmp_path / "h0"), active, first, D("2024-03-02"), root)
    assert _rows(partial) == _replay_reference(days, first, D("2024-03-02"))
    stamp = (tmp_path / "run" / "day=2024-03-01" / "_SUCCESS").stat().st_mtime_ns
    final = replay_days(spark, str(tmp_path / "h0"), active, first, last, root)
    assert (tmp_path / "run" / "day=2024-03-01" / "_SUCCESS").stat().st_mtime_ns == stamp
    assert _rows(final) == _replay_reference(days, first, last)


def test_interval_jobs_match_reference(spark, small, same_as_sql):
    from tracklens.plans import interval_jobs as j

    same_as_sql(j.zipper_daily_merge(spark, small), j.ZIPPER_DAILY_MERGE_SQL, small)
    same_as_sql(j.zipper_seed_from_log(spark, small), j.ZIPPER_SEED_FROM_LOG_SQL, small)


def test_one_open_interval_per_device(spark, small):
    from tracklens.plans import interval_jobs as j

    hist = j.zipper_replay_days(spark, small)
    opens = hist.where(F.col("end_date") == F.lit(OPEN)).groupBy("device_id").count()
    assert opens.where("count > 1").count() == 0
