"""Leaderboards that answer questions about ranks without sorting a whole board.

A board's histogram has one row per distinct score with the number of its members.  It
stays small however many members there are, tells at once which scores a range of ranks
falls on, and changes by addition: the members whose scores rise are taken from their old
scores and added to their new ones.  Only the members on the wanted scores are ever sorted.

Scores are tables of (board columns, member, score) with one row per member; board columns
and scores are not null.  Ranks are zero-based, higher scores first, ties by member descending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.operators.ranking import group_ranks


def score_histogram(scores: DataFrame, board: Sequence[str], score: str) -> DataFrame:
    """(board, score, members): how many members have each score."""
    return scores.groupBy(*board, score).agg(F.count(F.lit(1)).alias("members"))


def add_points(scores: DataFrame, points: DataFrame, board: Sequence[str], member: str, score: str) -> DataFrame:
    """The scores after adding ``points`` (same columns; members may be new or repeat)."""
    columns = [*board, member, score]
    return scores.select(columns).unionByName(points.select(columns)).groupBy(*board, member).agg(F.sum(score).alias(score))


def update_histogram(histogram: DataFrame, scores: DataFrame, points: DataFrame, board: Sequence[str], member: str,
                     score: str) -> DataFrame:
    """The histogram after adding ``points`` to ``scores``, the scores that ``histogram`` describes.

    Only members that gain points are looked up; the rest of the board is not counted again.
    """
    keys = [*board, member]
    gained = points.groupBy(*keys).agg(F.sum(score).alias("_gain"))
    moved = gained.join(scores.select(*keys, score), keys, "left")
    after = F.struct((F.coalesce(F.col(score), F.lit(0)) + F.col("_gain")).alias(score), F.lit(1).cast("long").alias("members"))
    before = F.when(F.col(score).isNotNull(), F.struct(F.col(score), F.lit(-1).cast("long").alias("members")))
    change = moved.select(*board, F.explode(F.array_compact(F.array(after, before))).alias("_step")).select(*board, "_step.*")
    return (histogram.select(*board, score, "members").unionByName(change)
            .groupBy(*board, score).agg(F.sum("members").alias("members")).where("members != 0"))


def _above(board: Sequence[str], score: str) -> Column:
    """Members with a higher score; the window sees one row per distinct score, never the members."""
    higher = Window.partitionBy(*board).orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("members").over(higher), F.lit(0))


def rank_range(scores: DataFrame, histogram: DataFrame, board: Sequence[str], member: str, score: str, start: int,
               stop: int) -> DataFrame:
    """The members at ranks ``start`` to ``stop`` (inclusive) of every board, with their ``rank``.

    Members on other scores are dropped by a join with the histogram before anything is sorted,
    so a page deep in a board costs no more than its first one.
    """
    bands = (histogram.withColumn("_higher", _above(board, score))
             .where((F.col("_higher") <= stop) & (F.col("_higher") + F.col("members") > start)).drop("members"))
    near = scores.select(*board, member, score).join(bands, [*board, score])
    ranked = group_ranks(near, [*board, score], [F.desc(member)], "_tie")
    return (ranked.withColumn("rank", F.col("_higher") + F.col("_tie")).where(F.col("rank").between(start, stop))
            .select(*board, "rank", member, score))


def tier_thresholds(histogram: DataFrame, board: Sequence[str], score: str, percents: Sequence[int]) -> DataFrame:
    """(board, percent, place, score): the score of the last member in the best ``percent`` of each board.

    ``place`` is that member's one-based place, rounded up.  The histogram alone gives the answer.
    """
    total = F.sum("members").over(Window.partitionBy(*board))
    tiers = (histogram.select(*board, score, "members", _above(board, score).alias("_higher"), total.alias("_all"))
             .withColumn("percent", F.explode(F.array(*[F.lit(p) for p in percents])))
             .withColumn("place", F.expr("(_all * percent + 99) div 100")))
    return (tiers.where("place > _higher AND place <= _higher + members").select(*board, "percent", "place", score))
