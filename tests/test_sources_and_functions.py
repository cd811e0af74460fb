"""Sources and sinks round trips, JDBC range slices, SQL-callable functions, scalar jobs."""

import datetime as dt
import math
import os

from pyspark.sql import types as T

from tests.oracle import spark_rows
from tracklens.functions.columns import has_text, utc_day, zero_pad
from tracklens.sources import files


def test_delimited_round_trip_keeps_spaces_and_nulls(spark, tmp_path):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    df = spark.createDataFrame([(" x ", "y　"), ("z", None)], schema)
    files.write_delimited(df, str(tmp_path / "t"))
    back = files.read_delimited(spark, str(tmp_path / "t"), schema)
    assert sorted(tuple(r) for r in back.collect()) == [(" x ", "y　"), ("z", None)]


def test_scalar_helpers(spark):
    df = spark.createDataFrame([(None, None, 1), ("", 0, 123456789), ("  　", 86_399_999, 5), ("a b", -1, 12)],
                               "d string, ts long, n long")
    got = df.select(has_text("d"), utc_day("ts"), zero_pad("n", 8)).collect()
    assert [r[0] for r in got] == [False, False, False, True]
    assert [r[1] for r in got] == [None, dt.date(1970, 1, 1), dt.date(1970, 1, 1), dt.date(1969, 12, 31)]
    assert [r[2] for r in got] == ["00000001", "123456789", "00000005", "00000012"]


def test_parquet_round_trip_is_exact(spark, small, tmp_path):
    from tests.oracle import spark_rows
    from tracklens.sources.tables import read_table

    log = read_table(spark, small, "app_log")
    back = files.parquet_roundtrip(spark, log, str(tmp_path / "p"))
    assert back.schema == log.schema
    assert spark_rows(back) == spark_rows(log)


def test_scale_settings_grow_with_the_shuffle():
    from tracklens.session import scale_settings

    small, large = scale_settings(10 * 1024**3), scale_settings(2 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == 8_193
    assert large["spark.sql.adaptive.enabled"] == "true"


def test_log_with_inferred_schema_keeps_its_columns(spark, small, data_dir, tmp_path):
    from tracklens.plans.log_jobs import INFERRED_COLUMNS, log_with_inferred_schema
    from tracklens.sources.tables import read_table

    names = [c.split(".")[-1] for c in INFERRED_COLUMNS]
    for k, log in enumerate((read_table(spark, small, "app_log"), read_table(spark, os.path.join(data_dir, "odd"), "app_log"),
                             read_table(spark, small, "app_log").limit(0), read_table(spark, small, "app_log").where("properties IS NULL"))):
        log.write.json(str(tmp_path / str(k)))
        got = log_with_inferred_schema(spark, str(tmp_path / str(k)))
        assert got.columns == names
        assert spark_rows(got) == spark_rows(log.select(*INFERRED_COLUMNS))


def test_repeated_loads_read_only_their_days(spark, small):
    import datetime as dt

    from tracklens.plans import log_jobs
    from tracklens.sources import catalog
    from tracklens.sources.tables import SCHEMAS, read_table
    from tracklens.session import unique_name, work_path

    table, rejected, folder = unique_name("events"), unique_name("rejected"), work_path(spark, "loads")
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["app_log"].fields)
    catalog.create_partitioned_table(spark, table, f"{ddl}, province STRING, city STRING, area STRING", "dt", "DATE", f"{folder}/events")
    spark.sql(f"CREATE TABLE {rejected} ({ddl}, reason STRING) USING parquet LOCATION '{folder}/rejected'")
    log, places = read_table(spark, small, "app_log"), read_table(spark, small, "places")
    # the second load brings late events of days that are there, and repeats others
    for part in (log.where("log_id % 3 != 0"), log.where("log_id % 3 != 1"), log):
        log_jobs.load_log(part, places, table, rejected)
    assert spark.table(table).count() + spark.table(rejected).count() == log.select("log_id").distinct().count()
    assert spark.table(table).select("log_id").distinct().count() == spark.table(table).count()
    plan = log_jobs.loaded_events(spark, table, [dt.date(2024, 3, 5)])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan or "PartitionFilters: [dt" in plan
    assert spark.table(table).where("dt = DATE '2024-03-05'").count() == log_jobs.loaded_events(spark, table, [dt.date(2024, 3, 5)]).count()
