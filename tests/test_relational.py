"""Join helpers, partitioned catalog tables, range exports and reproducible samples."""

import math

from pyspark.sql import functions as F

from tracklens.operators.joins import cogroup, full_join_flags, left_lookup
from tracklens.session import unique_name, work_path
from tracklens.sources import catalog


def test_left_lookup_fills_misses(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k long, v string")
    dim = spark.createDataFrame([(1, "x")], "k long, name string")
    got = sorted(tuple(r) for r in left_lookup(left, dim, ["k"], {"name": ""}).collect())
    assert got == [(1, "a", "x"), (2, "b", ""), (3, None, "")]


def test_full_join_flags_tell_sides_apart(spark):
    a = spark.createDataFrame([(1,), (2,)], "k long")
    b = spark.createDataFrame([(2,), (3,)], "k long")
    got = sorted(tuple(r) for r in full_join_flags(a, b, ["k"]).collect())
    assert got == [(1, "left"), (2, "both"), (3, "right")]


def test_cogroup_and_its_expansion_equal_the_join(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, None)], "k long, v string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (4, "z"), (2, None)], "k long, w string")
    groups = {r.k: (list(r.vs), list(r.ws)) for r in cogroup(left, right, "k", "v", "w", "vs", "ws").collect()}
    assert groups == {1: (["a", "b"], ["x", "y"]), 2: (["c"], []), 3: ([], []), 4: ([], ["z"])}
    expanded = sorted((k, v, w) for k, (vs, ws) in groups.items() for v in vs for w in ws)
    joined = sorted(tuple(r) for r in left.join(right, "k").where("v IS NOT NULL AND w IS NOT NULL").collect())
    assert expanded == joined


def test_partition_filter_reads_only_matching_partitions(spark):
    name = unique_name("events_by_day")
    path = work_path(spark, "events-by-day")
    catalog.create_partitioned_table(spark, name, "id BIGINT, v STRING", "dt", "STRING", path)
    rows = spark.createDataFrame([(1, "a", "2024-03-01"), (2, "b", "2024-03-02"), (3, "c", None)],
                                 "id long, v string, dt string")
    catalog.insert_dynamic_partitions(spark, rows, name, ["id", "v"], "dt")
    one_day = spark.table(name).where(F.col("dt") == "2024-03-02")
    assert [r.id for r in one_day.collect()] == [2]
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan
    assert spark.table(name).where(F.col("dt").isNull()).count() == 1


def test_static_partition_insert(spark):
    name = unique_name("events_one_day")
    catalog.create_partitioned_table(spark, name, "id BIGINT", "dt", "STRING", work_path(spark, "one-day"))
    catalog.insert_static_partition(spark, spark.createDataFrame([(1,), (2,)], "id long"), name, ["id"], "dt",
                                    "2024-03-05")
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "2024-03-05"), (2, "2024-03-05")]


def test_sample_is_reproducible_and_within_bounds(spark, medium):
    from tracklens.plans.log_jobs import sample_log_rows

    a = sorted(tuple(r) for r in sample_log_rows(spark, medium, 0.01, 7).collect())
    b = sorted(tuple(r) for r in sample_log_rows(spark, medium, 0.01, 7).collect())
    c = sorted(tuple(r) for r in sample_log_rows(spark, medium, 0.01, 8).collect())
    n = spark.read.parquet(f"{medium}/app_log.parquet").select("log_id").distinct().count()
    assert a == b and a != c
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    assert len({r[0] for r in a}) == len(a)
