"""Leaderboards answered from a score histogram equal a full sort, also after several updates."""

import random

import pytest

from tracklens.operators import leaderboards as lb
from tracklens.plans import state_jobs

BOARD = ["board"]
SCHEMA = "board string, member string, score long"


def _sorted_board(totals, board):
    return sorted(((s, m) for (b, m), s in totals.items() if b == board), reverse=True)


def test_ranks_and_tiers_equal_a_full_sort_after_updates(spark):
    rng, totals = random.Random(4), {}
    scores = spark.createDataFrame([], SCHEMA)
    histogram = lb.score_histogram(scores, BOARD, "score")
    for _ in range(3):
        # made-up points: few distinct scores, so that many members tie; some gain twice in one update
        points = [(rng.choice("aab"), f"m{rng.randrange(60)}", rng.randrange(1, 4)) for _ in range(80)]
        gained = spark.createDataFrame(points, SCHEMA)
        histogram = spark.createDataFrame(lb.update_histogram(histogram, scores, gained, BOARD, "member", "score").collect(),
                                          "board string, score long, members long")
        for b, m, s in points:
            totals[b, m] = totals.get((b, m), 0) + s
        scores = spark.createDataFrame(lb.add_points(scores, gained, BOARD, "member", "score").collect(), SCHEMA)
    assert {(r["board"], r["member"]): r["score"] for r in scores.collect()} == totals
    assert sorted(histogram.collect()) == sorted(lb.score_histogram(scores, BOARD, "score").collect())

    for start, stop in [(0, 4), (17, 31), (500, 510)]:
        got = sorted(map(tuple, lb.rank_range(scores, histogram, BOARD, "member", "score", start, stop).collect()))
        assert got == [(b, k, m, s) for b in "ab" for k, (s, m) in enumerate(_sorted_board(totals, b)) if start <= k <= stop]

    tiers = {(r["board"], r["percent"]): (r["place"], r["score"]) for r in lb.tier_thresholds(histogram, BOARD, "score", [1, 50, 100]).collect()}
    for b in "ab":
        board = _sorted_board(totals, b)
        for percent in (1, 50, 100):
            place = -(-len(board) * percent // 100)
            assert tiers[b, percent] == (place, board[place - 1][0])


@pytest.mark.parametrize("name", ["leaderboard_page", "leaderboard_tiers"])
def test_reports_match_their_sql(spark, small, same_as_sql, name):
    same_as_sql(getattr(state_jobs, name)(spark, small), getattr(state_jobs, name.upper() + "_SQL"), small)
