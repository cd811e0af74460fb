"""Exact k nearest neighbours against brute force, with copies, nulls and ties."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tracklens.operators.neighbors import k_nearest


def _brute(rows, k):
    valid = [(i, v) for i, v in rows if all(x is not None for x in v)]
    out = set()
    for i, v in valid:
        scored = []
        for j, w in valid:
            if j == i:
                continue
            d = math.sqrt(sum((a - b) ** 2 for a, b in zip(v, w)))
            scored.append((-(math.inf if d == 0 else 1.0 / d), j))
        scored.sort()
        for rank, (neg, j) in enumerate(scored[:k], 1):
            out.add((i, rank, j))
    return out


def _run(spark, rows, k):
    df = spark.createDataFrame([(i, *v) for i, v in rows], "id long, a double, b double, c double")
    return {(r.id, r.rank, r.neighbor_id) for r in k_nearest(df, "id", ["a", "b", "c"], k).collect()}


def test_copies_nulls_and_ties(spark):
    rnd = random.Random(5)
    rows = [(i, (1.0, 2.0, 3.0)) for i in range(40)]  # a third of the rows are one repeated vector
    rows += [(100 + i, (rnd.uniform(0, 10), rnd.uniform(0, 10), rnd.uniform(0, 10))) for i in range(70)]
    rows += [(300, (0.0, 0.0, 0.0)), (301, (1.0, 0.0, 0.0)), (302, (-1.0, 0.0, 0.0)), (303, (0.0, 1.0, 0.0))]
    rows += [(400, (None, 1.0, 1.0)), (401, (5.0, None, 5.0))]
    rows += [(500, (1000.0, 1000.0, 1000.0))]  # far from everything
    assert _run(spark, rows, 3) == _brute(rows, 3)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 3)), min_size=2, max_size=25),
       st.integers(1, 4))
def test_matches_brute_force(spark, coords, k):
    rows = [(i, tuple(float(x) for x in c)) for i, c in enumerate(coords)]
    assert _run(spark, rows, k) == _brute(rows, k)


def test_many_parts_give_the_same_neighbours(spark, monkeypatch):
    from tracklens.operators import neighbors

    monkeypatch.setattr(neighbors, "PART_ROWS", 40)
    rnd = random.Random(9)
    rows = [(i, (rnd.gauss(0, 1), rnd.gauss(0, 5), float(rnd.randrange(3)))) for i in range(500)]
    rows += [(1000 + i, rows[i % 7][1]) for i in range(60)] + [(2000, (50.0, 50.0, 50.0))]
    assert _run(spark, rows, 4) == _brute(rows, 4)


def test_comparisons_per_vector_hardly_grow():
    import numpy as np

    from tracklens.operators.neighbors import reach, within

    compared = []
    for rows in (10_000, 100_000):
        x = np.random.default_rng(2).normal(size=(rows, 5))
        some = np.arange(0, rows, rows // 500)
        compared.append(within(x[some], reach(x, np.ones(rows), 4)[some], x)[3] / len(some))
    assert compared[1] < 1.5 * compared[0] and compared[1] < 20_000
