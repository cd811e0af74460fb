"""Ordered funnels: golden sequences, a brute-force property and the salted path."""

import itertools
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.oracle import duck_rows, spark_rows
from tracklens.operators.funnel import PURCHASE_FUNNEL, StepRule, funnel_counts, funnel_depth
from tracklens.plans import funnels


def _events(spark, rows):
    return spark.createDataFrame(rows, "device_id string, ts long, log_id long, step int")


def _steps(n=3):
    return [F.col("step") == i for i in range(1, n + 1)]


def _golden_rows():
    rows, log_id = [], 0
    for device, seq in [("d1", "123"), ("d2", "132"), ("d3", "213"), ("d4", "23"), ("d5", "31213")]:
        for pos, ch in enumerate(seq):
            log_id += 1
            rows.append((device, 1000 + pos, log_id, int(ch)))
    return rows


def test_golden_depths_and_counts(spark):
    ev = _events(spark, _golden_rows())
    depth = dict(tuple(r) for r in funnel_depth(ev, ["device_id"], ["ts", "log_id"], _steps()).collect())
    assert depth == {"d1": 3, "d2": 2, "d3": 1, "d5": 3}
    counts = sorted(tuple(r) for r in funnel_counts(ev, ["device_id"], ["ts", "log_id"], _steps()).collect())
    assert counts == [(1, 4), (2, 3), (3, 2)]


def test_equal_times_are_ordered_by_log_id(spark):
    # step 2 shares step 1's millisecond; only the later log_id may follow it
    ev = _events(spark, [("a", 5, 2, 1), ("a", 5, 1, 2), ("b", 5, 1, 1), ("b", 5, 2, 2)])
    depth = dict(tuple(r) for r in funnel_depth(ev, ["device_id"], ["ts", "log_id"], _steps(2)).collect())
    assert depth == {"a": 1, "b": 2}


def _greedy(seq, n):
    depth = 0
    for step in seq:
        if step == depth + 1:
            depth += 1
            if depth == n:
                break
    return depth


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 6), st.integers(1, 4)), max_size=30),
       st.booleans())
def test_chain_equals_greedy_fold(spark, events, salted):
    rows = [(d, ts, i, step) for i, (d, ts, step) in enumerate(events)]
    rows += rows[:3]  # resent copies must not matter
    expected = {}
    for d, grp in itertools.groupby(sorted(rows, key=lambda r: (r[0], r[1], r[2])), key=lambda r: r[0]):
        depth = _greedy([r[3] for r in grp], 4)
        if depth:
            expected[d] = depth
    kwargs = {"parts": 40} if salted else {}
    ev = _events(spark, rows or [("x", 0, 0, 9)])
    got = dict(tuple(r) for r in funnel_depth(ev, ["device_id"], ["ts", "log_id"], _steps(4), **kwargs).collect())
    assert got == expected


def test_step_rules_treat_nulls_as_non_matches(spark):
    df = spark.createDataFrame(
        [("search", ("xYLoo", None, None, None)), ("search", None), ("search", (None, None, None, None)),
         ("addCart", (None, "95", None, None)), ("addCart", (None, "59", None, None)), ("submitOrder", None),
         ("addcart", (None, "9", None, None))],
        "event_id string, properties struct<keywords:string,product_id:string,page_id:string,account:string>")
    flags = df.select(*[r.condition().alias(f"s{i}") for i, r in enumerate(PURCHASE_FUNNEL)]).collect()
    assert [tuple(f) for f in flags] == [(True, False, False), (False, False, False), (False, False, False),
                                        (False, True, False), (False, False, False), (False, False, True),
                                        (False, False, False)]
    assert StepRule("x", field="keywords").condition() is not None


def test_funnel_reports_match_reference(spark, small, same_as_sql):
    same_as_sql(funnels.funnel_step_counts(spark, small), funnels.FUNNEL_STEP_COUNTS_SQL, small)
    same_as_sql(funnels.daily_funnel_counts(spark, small), funnels.DAILY_FUNNEL_COUNTS_SQL, small)
    same_as_sql(funnels.device_event_paths(spark, small), funnels.DEVICE_EVENT_PATHS_SQL, small)


def test_funnel_counts_never_rise(spark, medium):
    rows = sorted(spark_rows(funnels.funnel_step_counts(spark, medium)))
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    assert all(a[1] >= b[1] for a, b in zip(rows, rows[1:]))


def test_funnel_result_ignores_input_order(spark, small):
    from tracklens.operators.funnel import funnel_counts as counts
    from tracklens.plans.common import app_log, device_rows

    rows = device_rows(app_log(spark, small))
    shuffled = rows.repartition(7, F.rand(3))
    steps = [s.condition() for s in PURCHASE_FUNNEL]
    a = spark_rows(counts(rows, ["device_id"], ["ts", "log_id"], steps))
    b = spark_rows(counts(shuffled, ["device_id"], ["ts", "log_id"], steps))
    assert a == b == duck_rows(funnels.FUNNEL_STEP_COUNTS_SQL, small)


def test_step_timing_against_brute_force(spark, small):
    from tests.oracle import duckdb_connection

    got = {r.step: (r.devices, r.median_ms, r.p90_ms) for r in funnels.funnel_step_timing(spark, small).collect()}
    con = duckdb_connection(small)
    sql = funnels.FUNNEL_STEP_COUNTS_SQL.replace(
        "SELECT CAST(step AS INTEGER) AS step, COUNT(*) AS devices FROM reached GROUP BY step", """,
        t1 AS (SELECT device_id, arg_min(ts, (ts, log_id)) AS t FROM s1 GROUP BY 1),
        t2 AS (SELECT device_id, arg_min(ts, (ts, log_id)) AS t FROM s2ok GROUP BY 1),
        t3 AS (SELECT device_id, arg_min(ts, (ts, log_id)) AS t FROM s3ok GROUP BY 1)
        SELECT 2, t2.t - t1.t FROM t2 JOIN t1 USING (device_id)
        UNION ALL SELECT 3, t3.t - t2.t FROM t3 JOIN t2 USING (device_id)""")
    gaps = {}
    for step, gap in con.execute(sql).fetchall():
        gaps.setdefault(step, []).append(gap)
    con.close()
    assert set(got) == set(gaps)
    for step, values in gaps.items():
        values.sort()
        n = len(values)
        assert got[step][0] == n
        # the approximate quantiles are values of the data, ranked within one position of the exact ones
        for q, value in ((0.5, got[step][1]), (0.9, got[step][2])):
            rank = max(0, math.ceil(q * n) - 1)
            assert value in values
            assert abs(values.index(value) - rank) <= 1 or values[rank] == value


def test_salted_chain_on_the_log(spark, medium):
    # with so many parts, the busiest devices (the shared test handset among them) hold more than one and are salted
    rows = funnels.funnel_rows(spark.read.parquet(f"{medium}/app_log.parquet"), PURCHASE_FUNNEL)
    got = funnel_counts(rows, ["device_id"], ["ts", "log_id"], [s.condition() for s in PURCHASE_FUNNEL],
                        parts=2000)
    assert spark_rows(got) == duck_rows(funnels.FUNNEL_STEP_COUNTS_SQL, medium)
