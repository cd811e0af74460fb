"""Distributed positions and ranks equal a single sorted pass."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tracklens.operators.ranking import global_positions, group_ranks, top_n_per_group


def test_global_positions_follow_the_order(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.choice("abc"), rnd.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, g string, v int")
    got = global_positions(df, [F.col("v").desc(), F.col("id")], partitions=7).collect()
    by_pos = [r.id for r in sorted(got, key=lambda r: r.position)]
    assert [r.position for r in sorted(got, key=lambda r: r.position)] == list(range(1, 501))
    assert by_pos == [r[0] for r in sorted(rows, key=lambda r: (-r[2], r[0]))]


def test_more_partitions_than_rows(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    got = sorted((r.id, r.position) for r in global_positions(df, [F.col("id")], partitions=16).collect())
    assert got == [(1, 1), (2, 2), (3, 3)]


def test_group_ranks_equal_window_row_number(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.choice(["x", "y", "z"]), rnd.randint(0, 9)) for i in range(400)]
    rows += [(1000 + i, "big", rnd.randint(0, 3)) for i in range(600)]  # one board holds most rows
    df = spark.createDataFrame(rows, "id long, board string, score int")
    order = [F.col("score").desc(), F.col("id").desc()]
    got = {(r.board, r.id): r.rank for r in group_ranks(df, ["board"], order, partitions=5).collect()}
    w = Window.partitionBy("board").orderBy(*order)
    want = {(r.board, r.id): r.rn - 1 for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want


def test_top_n_per_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", 2), ("b", 5)], "g string, v int")
    got = sorted(tuple(r) for r in top_n_per_group(df, ["g"], [F.col("v").desc()], 2).collect())
    assert got == [("a", 2, 2), ("a", 3, 1), ("b", 5, 1)]
