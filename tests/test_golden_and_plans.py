"""Small golden cases and plan-shape checks for the core operators."""

from pyspark.sql import functions as F

from tracklens.operators.ranking import group_ranks


def test_leaderboard_golden(spark):
    scores = [("ash", 12.0), ("birch", 40.5), ("cedar", 7.25), ("elm", 40.5), ("fir", 31.0)]
    df = spark.createDataFrame([("board", m, s) for m, s in scores], "board string, member string, score double")
    asc = {r.member: r.rank for r in group_ranks(df, ["board"], [F.col("score").asc(), F.col("member").asc()]).collect()}
    assert sorted(asc, key=asc.get) == ["cedar", "ash", "fir", "birch", "elm"]
    desc = {r.member: r.rank for r in group_ranks(df, ["board"], [F.col("score").desc(), F.col("member").desc()]).collect()}
    assert desc["elm"] == 0 and desc["birch"] == 1 and desc["fir"] == 2


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
