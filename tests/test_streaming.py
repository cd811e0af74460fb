"""Streaming jobs: restart without loss or repeats, start positions, fan-out, stateful counts."""

import os

from tests.oracle import duck_rows, spark_rows
from tracklens.sources.tables import read_table
from tracklens.streaming import jobs
from tracklens.streaming.sources import table_stream


def _split_table(spark, src_base, name, dst_base, parts):
    """Stage a table as a folder of several Parquet files so a stream sees several batches."""
    df = read_table(spark, src_base, name)
    df.repartition(parts).write.parquet(os.path.join(dst_base, f"{name}.parquet"))


def test_consume_restart_has_no_loss_or_repeats(spark, small, tmp_path):
    base = str(tmp_path / "tables")
    _split_table(spark, small, "stream_messages", base, 4)
    stream = table_stream(spark, base, "stream_messages", max_files_per_trigger=1).select(*jobs.MESSAGE_COLUMNS)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    jobs.consume(spark, stream, sink, ck, batches=1)
    first = spark.read.parquet(sink).count()
    jobs.consume(spark, stream, sink, ck)
    got = spark_rows(spark.read.parquet(sink).select(*jobs.MESSAGE_COLUMNS))
    assert 0 < first < len(got)
    assert got == duck_rows("SELECT topic, msg_key, value, kafka_partition, msg_offset FROM stream_messages", small)


def test_latest_start_delivers_only_new_files(spark, small, tmp_path):
    base = str(tmp_path / "tables")
    folder = os.path.join(base, "stream_messages.parquet")
    table = read_table(spark, small, "stream_messages")
    table.limit(10).write.parquet(folder)
    stream = table_stream(spark, base, "stream_messages").select(*jobs.MESSAGE_COLUMNS)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    jobs.consume(spark, stream, sink, ck, start="latest")
    assert spark.read.parquet(sink).count() == 0
    table.limit(7).write.mode("append").parquet(folder)
    jobs.consume(spark, stream, sink, ck, start="latest")
    assert spark.read.parquet(sink).count() == 7


def test_fanout_subscribers_agree(spark, small):
    rows = jobs.stream_fanout_restart(spark, small)
    a = spark_rows(rows.where("subscriber = 'a'").drop("subscriber"))
    b = spark_rows(rows.where("subscriber = 'b'").drop("subscriber"))
    assert a == b == duck_rows(
        "SELECT kafka_partition, msg_offset, msg_key FROM stream_messages WHERE topic = 'app-events'", small)


def test_funnel_stream_equals_batch_across_batches_and_restart(spark, small, tmp_path):
    from tracklens.plans import funnels

    base = str(tmp_path / "tables")
    _split_table(spark, small, "app_log", base, 3)
    state = str(tmp_path / "state")
    got = spark_rows(jobs.stream_funnel_counts(spark, base, state_dir=state))
    again = spark_rows(jobs.stream_funnel_counts(spark, base, state_dir=state))  # restart: nothing new
    assert got == again == duck_rows(funnels.FUNNEL_STEP_COUNTS_SQL, small)


def test_sketch_stream_within_tolerance(spark, small):
    from tracklens.plans.audience_jobs import EXACT_DAILY_DEVICES_SQL

    exact = dict(duck_rows(EXACT_DAILY_DEVICES_SQL, small))
    est = {r[0].isoformat(): r[1] for r in jobs.stream_hll_daily_active(spark, small).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.03 * exact[d] + 2 for d in exact)


def test_json_values_are_checked_strictly(spark):
    # made-up message values for the test, including broken and mistyped ones
    values = ['{"deviceId":"d","eventId":"e","timeStamp":5,"properties":{"productId":912345}}',
              '{"deviceId":"d","eventId":"e","timeStamp":5.5}', '{"deviceId":1,"eventId":"e","timeStamp":5}',
              '{"deviceId":"d","eventId":"e","timeSt', None, '["d"]', '{"deviceId":"d","eventId":"e"}']
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "kafka_partition int, msg_offset long, value string")
    got = {r.msg_offset: (r.status, r.product_id) for r in jobs.parse_event_values(df).collect()}
    assert got[0] == ("valid", "912345")
    assert all(got[i][0] == "invalid" for i in range(1, len(values)))


def test_parsed_plus_quarantined_equal_the_topic(spark, small, tmp_path):
    sink = str(tmp_path / "parsed")
    valid = jobs.stream_value_json_extract(spark, small, sink=sink).count()
    quarantined = spark.read.parquet(sink).where("status = 'invalid'").select("kafka_partition", "msg_offset")
    topic_rows = read_table(spark, small, "stream_messages").where("topic = 'app-events'").count()
    assert valid + quarantined.count() == topic_rows
    assert quarantined.where("kafka_partition IS NULL OR msg_offset IS NULL").count() == 0
