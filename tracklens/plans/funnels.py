"""Funnel and event-path reports over the raw app log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.columns import utc_day
from tracklens.operators.funnel import PURCHASE_FUNNEL, StepRule, funnel_counts, funnel_depth, step_levels
from tracklens.plans.common import app_log, device_rows, distinct_events

ORDER = ("ts", "log_id")


def _conditions(steps: Sequence[StepRule]):
    return [s.condition() for s in steps]


def funnel_rows(log: DataFrame, steps: Sequence[StepRule]) -> DataFrame:
    """Usable-device rows whose event name is one of the steps' names.

    The plain ``IN`` list reaches the Parquet scan as a pushed filter (the full step
    rules, with their property tests, are applied afterwards).
    """
    return device_rows(log).where(F.col("event_id").isin(sorted({s.event for s in steps})))


def funnel_step_counts(spark: SparkSession, base: str, steps: Sequence[StepRule] = PURCHASE_FUNNEL) -> DataFrame:
    """Devices that reached at least each step of an ordered funnel: ``step, devices``."""
    rows = funnel_rows(app_log(spark, base), steps)
    return funnel_counts(rows, ["device_id"], ORDER, _conditions(steps))


def funnel_device_depth(spark: SparkSession, base: str, steps: Sequence[StepRule] = PURCHASE_FUNNEL) -> DataFrame:
    """Per device, the deepest funnel step reached in order: ``device_id, depth``."""
    rows = funnel_rows(app_log(spark, base), steps)
    return funnel_depth(rows, ["device_id"], ORDER, _conditions(steps))


def daily_funnel_counts(spark: SparkSession, base: str, steps: Sequence[StepRule] = PURCHASE_FUNNEL) -> DataFrame:
    """Funnel counts per UTC day, each device judged on that day's events: ``day, step, devices``."""
    rows = funnel_rows(app_log(spark, base), steps).withColumn("day", utc_day("ts"))
    return funnel_counts(rows, ["day", "device_id"], ORDER, _conditions(steps), group=["day"])


def funnel_step_timing(spark: SparkSession, base: str, steps: Sequence[StepRule] = PURCHASE_FUNNEL,
                       accuracy: int = 10_000) -> DataFrame:
    """How long devices take from one funnel step to the next: ``step, devices, median_ms, p90_ms``.

    For every device that reached step k (k >= 2) along the greedy chain, the time from
    its step k-1 event to its step k event is measured; the median and 90th percentile
    per step are approximate (``percentile_approx``, mergeable across partitions) with
    the given accuracy.
    """
    rows = funnel_rows(app_log(spark, base), steps)
    levels = step_levels(rows, ["device_id"], ORDER, _conditions(steps))
    times = (levels.groupBy("device_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("step", F.col("reached_at.ts")))).alias("_t")))
    gaps = times.select(F.explode(F.sequence(F.lit(2), F.lit(len(steps)))).alias("step"), "_t").select(
        F.col("step").cast("int").alias("step"),
        (F.element_at("_t", F.col("step")) - F.element_at("_t", F.col("step") - 1)).alias("gap"))
    return (gaps.where(F.col("gap").isNotNull()).groupBy("step")
            .agg(F.count(F.lit(1)).cast("long").alias("devices"),
                 F.percentile_approx("gap", [0.5, 0.9], accuracy).alias("_q"))
            .select("step", "devices", F.col("_q")[0].cast("long").alias("median_ms"),
                    F.col("_q")[1].cast("long").alias("p90_ms")))


def device_event_paths(spark: SparkSession, base: str, chunk_millis: int = 3_600_000) -> DataFrame:
    """Per device, its event names in (ts, log_id) order joined with ',': ``device_id, path, events``.

    The path is assembled in two levels: sorted pieces per (device, hour of ts) are built
    in parallel, then the pieces of a device are joined in time order.  A device with a
    very long history is therefore never sorted inside a single task.
    """
    rows = distinct_events(device_rows(app_log(spark, base)), "device_id", "ts", "event_id")
    pieces = (rows.withColumn("chunk", F.floor(F.col("ts") / F.lit(chunk_millis)))
              .groupBy("device_id", "chunk")
              .agg(F.sort_array(F.collect_list(F.struct("ts", "log_id", "event_id"))).alias("items"))
              .select("device_id", "chunk",
                      F.array_join(F.transform("items", lambda x: x["event_id"]), ",").alias("piece"),
                      F.size("items").alias("n")))
    return (pieces.groupBy("device_id")
            .agg(F.sort_array(F.collect_list(F.struct("chunk", "piece"))).alias("pieces"),
                 F.sum("n").cast("long").alias("events"))
            .select("device_id",
                    F.array_join(F.transform("pieces", lambda x: x["piece"]), ",").alias("path"),
                    "events"))


# Reference results in DuckDB SQL, written with a different algorithm (existence of an
# ordered chain of events) so that they check the Spark plans rather than repeat them.
_FUNNEL_EVENTS_SQL = """
ev AS (
  SELECT DISTINCT log_id, device_id, ts, event_id, properties, CAST(epoch_ms(ts) AS DATE) AS day FROM app_log
  WHERE device_id IS NOT NULL AND regexp_matches(device_id, '[^\\s\\p{{Z}}]') AND ts IS NOT NULL
),
s1 AS (SELECT {key}, ts, log_id FROM ev WHERE event_id = 'search' AND contains(properties.keywords, 'YLoo')),
s2 AS (SELECT {key}, ts, log_id FROM ev WHERE event_id = 'addCart' AND starts_with(properties.product_id, '9')),
s3 AS (SELECT {key}, ts, log_id FROM ev WHERE event_id = 'submitOrder'),
s2ok AS (SELECT * FROM s2 b WHERE EXISTS (SELECT 1 FROM s1 a WHERE {join_ab}
         AND (a.ts < b.ts OR (a.ts = b.ts AND a.log_id < b.log_id)))),
s3ok AS (SELECT * FROM s3 c WHERE EXISTS (SELECT 1 FROM s2ok b WHERE {join_bc}
         AND (b.ts < c.ts OR (b.ts = c.ts AND b.log_id < c.log_id)))),
reached AS (
  SELECT DISTINCT {key}, 1 AS step FROM s1
  UNION ALL SELECT DISTINCT {key}, 2 FROM s2ok
  UNION ALL SELECT DISTINCT {key}, 3 FROM s3ok
)
"""

_BY_DEVICE = dict(key="device_id", join_ab="a.device_id = b.device_id", join_bc="b.device_id = c.device_id")
_BY_DAY_DEVICE = dict(key="day, device_id", join_ab="a.device_id = b.device_id AND a.day = b.day",
                      join_bc="b.device_id = c.device_id AND b.day = c.day")

FUNNEL_STEP_COUNTS_SQL = ("WITH " + _FUNNEL_EVENTS_SQL.format(**_BY_DEVICE)
                          + "SELECT CAST(step AS INTEGER) AS step, COUNT(*) AS devices FROM reached GROUP BY step")

FUNNEL_DEVICE_DEPTH_SQL = ("WITH " + _FUNNEL_EVENTS_SQL.format(**_BY_DEVICE)
                           + "SELECT device_id, CAST(MAX(step) AS INTEGER) AS depth FROM reached GROUP BY device_id")

DAILY_FUNNEL_COUNTS_SQL = ("WITH " + _FUNNEL_EVENTS_SQL.format(**_BY_DAY_DEVICE)
                           + "SELECT day, CAST(step AS INTEGER) AS step, COUNT(*) AS devices FROM reached GROUP BY day, step")

DEVICE_EVENT_PATHS_SQL = """
WITH ev AS (
  SELECT DISTINCT log_id, device_id, ts, event_id FROM app_log
  WHERE device_id IS NOT NULL AND regexp_matches(device_id, '[^\\s\\p{Z}]') AND ts IS NOT NULL
)
SELECT device_id, string_agg(event_id, ',' ORDER BY ts, log_id) AS path, COUNT(*) AS events
FROM ev GROUP BY device_id
"""
