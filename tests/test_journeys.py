"""Carried values, message enrichment, repeated warehouse loads and restarted or empty inputs."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tests.oracle import duck_rows, spark_rows
from tracklens.operators.carry import carry, ordered_chunks
from tracklens.plans import interval_jobs, log_jobs, message_jobs
from tracklens.sources.tables import SCHEMAS, read_table
from tracklens.streaming import jobs as streams


def test_values_are_carried_across_chunks(spark):
    rows = [("busy", i, i if i % 37 == 5 else None) for i in range(200)] + [("rare", 1, None), ("rare", 2, 7), ("rare", 3, None)]
    chunks = ordered_chunks(spark.createDataFrame(rows, "k string, at int, v int"), "k", ["at"], partitions=8)
    assert chunks.where("k = 'busy'").select("_chunk").distinct().count() > 3
    both = carry(carry(chunks, "k", ["at"], F.col("v"), "last"), "k", ["at"], F.col("v"), "next", backwards=True)
    got = {(r.k, r.at): (r.last, r.next) for r in both.collect()}
    for k, at, _ in rows:
        known = [(a, v) for key, a, v in rows if key == k and v is not None]
        assert got[k, at] == (next((v for a, v in reversed(known) if a < at), None), next((v for a, v in known if a > at), None))


def test_added_members_leave_the_rest_of_an_object_alone(spark):
    # made-up messages for the test
    value = '{"a": 1, "city": 5, "deep": {"b": [1, "2", null, true]}, "none": null, "text": "1"}'
    df = spark.createDataFrame([(value, "X"), ("{}", "Y")], "value string, town string")
    got = [json.loads(r[0]) for r in df.select(message_jobs.with_members("value", {"city": "town"})).collect()]
    assert got == [json.loads(value) | {"city": "X"}, {"city": "Y"}]


def test_messages_get_the_last_known_place(spark, small):
    want = duck_rows("""SELECT DISTINCT topic, kafka_partition, msg_offset FROM stream_messages
                        WHERE topic IN ('app-events', 'orders') AND json_valid(value) AND json_type(value) = 'OBJECT'""", small)
    out = message_jobs.message_place_enrich(spark, small)
    assert spark_rows(out.select(*message_jobs.MESSAGE_KEY)) == want
    assert all(json.loads(r.value)["city"] == r.city for r in out.collect())
    log = spark.createDataFrame([(1, "d", 10, 1.0, 2.0), (2, "d", 20, 3.0, 4.0), (3, "d", 30, None, 4.0)],
                                "log_id long, device_id string, ts long, latitude double, longitude double")
    asked = spark.createDataFrame([("d", 9_999, 1), ("d", 10_000, 2), ("d", 99_000, 3), ("x", 99_000, 4), (None, 1, 5)],
                                  "device_id string, at long, seq long")
    seen = {r.seq: r.seen and tuple(r.seen) for r in message_jobs.last_positions(asked, log).collect()}
    assert seen == {1: None, 2: (1.0, 2.0), 3: (3.0, 4.0), 4: None, 5: None}


def test_only_positions_that_answer_a_message_are_carried(spark, monkeypatch):
    # made-up rows for the test: days of positions, some sent twice, at the same time, or without a device or a coordinate
    hour = 3_600_000
    log = [(i, ("a", "b", None)[i % 7 // 3], i // 2 * hour, float(i % 90), None if i % 11 == 0 else 1.0) for i in range(200)]
    log += log[::5]
    asked = [(("a", "b", "c", None)[i % 4], i * 5 * hour * 1000 + i % 2, i) for i in range(-2, 24)]
    chunks = []
    monkeypatch.setattr(message_jobs, "ordered_chunks", lambda *args: chunks.append(ordered_chunks(*args)) or chunks[-1])
    seen = message_jobs.last_positions(spark.createDataFrame(asked, "device_id string, at long, seq long"),
                                       spark.createDataFrame(log, "log_id long, device_id string, ts long, latitude double, longitude double"))
    want = {}
    for device, at, seq in asked:
        known = [(ts, i, lat, lng) for i, d, ts, lat, lng in log if device is not None and d == device and lng is not None and ts * 1000 <= at]
        want[seq] = max(known)[2:] if known else None
    rows = seen.collect()
    assert len(rows) == len(asked) and {r.seq: r.seen and tuple(r.seen) for r in rows} == want
    assert len({*want.values()}) > 10
    days, devices = 5, 2
    assert chunks[0].where("asks = 0").count() <= len(asked) + days * devices


def test_loading_a_log_again_adds_only_new_events(spark, small, same_as_sql):
    loaded = log_jobs.log_warehouse_load(spark, small)
    same_as_sql(loaded, log_jobs.LOG_WAREHOUSE_LOAD_SQL, small)
    log, places = read_table(spark, small, "app_log"), read_table(spark, small, "places")
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["app_log"].fields)
    spark.sql(f"CREATE TABLE again ({ddl}, province STRING, city STRING, area STRING, dt DATE) USING parquet PARTITIONED BY (dt)")
    spark.sql(f"CREATE TABLE again_rejected ({ddl}, reason STRING) USING parquet")
    try:
        for part in (log.where("log_id % 3 = 0"), log, log):
            log_jobs.load_log(part, places, "again", "again_rejected")
        assert spark_rows(spark.table("again").select(*loaded.columns)) == spark_rows(loaded)
        assert spark.table("again").count() + spark.table("again_rejected").count() == log.select("log_id").distinct().count()
    finally:
        spark.sql("DROP TABLE again")
        spark.sql("DROP TABLE again_rejected")


def test_a_load_reads_the_log_three_times_and_keeps_odd_events_apart(spark):
    # made-up events for the test: copies, blank and missing fields, half a position
    rows = [(1, "d", 10, 1.0, 2.0), (1, "d", 10, 1.0, 2.0), (2, None, 10, 1.0, 2.0), (2, None, 10, 1.0, 2.0), (3, " ", 10, None, None),
            (4, "d", None, None, None), (5, "d", 20, 1.0, None), (6, "d", 86_400_000, None, None), (7, "d", -1, None, None)]
    rows = [(i, device, ts, lat, lng, dt.datetime(2024, 3, i)) for i, device, ts, lat, lng in rows]
    log = spark.createDataFrame(rows, "log_id long, device_id string, ts long, latitude double, longitude double, recv_time timestamp")
    read = spark.sparkContext.accumulator(0)

    def counted(ts):
        read.add(1)
        return ts

    missing = {f.name: F.lit(None).cast(f.dataType) for f in SCHEMAS["app_log"].fields if f.name not in log.columns}
    log = log.withColumns(missing).withColumn("ts", F.udf(counted, "long").asNondeterministic()("ts")).select(*log_jobs.LOG_COLUMNS)
    places = spark.createDataFrame([], SCHEMAS["places"])
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["app_log"].fields)
    spark.sql(f"CREATE TABLE odd ({ddl}, province STRING, city STRING, area STRING, dt DATE) USING parquet PARTITIONED BY (dt)")
    spark.sql(f"CREATE TABLE odd_rejected ({ddl}, reason STRING) USING parquet")
    try:
        for loads in (1, 2):
            log_jobs.load_log(log, places, "odd", "odd_rejected")
            assert read.value == loads * 3 * len(rows)
            assert sorted((r.log_id, str(r.dt)) for r in spark.table("odd").collect()) == [(1, "1970-01-01"), (6, "1970-01-02"), (7, "1969-12-31")]
            assert sorted((r.log_id, r.reason) for r in spark.table("odd_rejected").collect()) == [
                (2, "blank_device"), (3, "blank_device"), (4, "missing_ts"), (5, "bad_position")]
    finally:
        spark.sql("DROP TABLE odd")
        spark.sql("DROP TABLE odd_rejected")


def test_empty_tables_give_empty_results(spark, small, tmp_path):
    for name in ("app_log", "stream_messages"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    for name in ("places", "device_history"):
        os.symlink(os.path.join(small, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    base = str(tmp_path)
    for job in (streams.stream_fanout_restart, streams.stream_channel_subscribe, streams.stream_value_json_extract,
                streams.stream_funnel_counts, streams.stream_hll_daily_active, message_jobs.message_place_enrich, log_jobs.log_warehouse_load):
        assert job(spark, base).count() == 0, job.__name__
    opened = read_table(spark, base, "device_history").count()
    assert interval_jobs.zipper_replay_days(spark, base, last="2024-03-02").count() == opened


def test_streams_go_on_where_they_stopped(spark, small, tmp_path):
    rows = read_table(spark, small, "stream_messages")
    table, folder = str(tmp_path / "stream_messages.parquet"), str(tmp_path / "state")
    for part in (0, 1):
        rows.where(f"msg_offset % 2 = {part}").write.mode("append").parquet(table)
        fanned = streams.stream_fanout_restart(spark, str(tmp_path), folder=f"{folder}/fan")
        chosen = streams.stream_channel_subscribe(spark, str(tmp_path), folder=f"{folder}/channels")
    assert spark_rows(fanned) == duck_rows(streams.STREAM_FANOUT_RESTART_SQL, small)
    assert spark_rows(chosen) == duck_rows(streams.STREAM_CHANNEL_SUBSCRIBE_SQL, small)
