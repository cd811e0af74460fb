"""Per-device state tables derived from the ordered event log: first and latest values,
values with a lifetime, counters with resets, field maps, newest-first lists, sets,
activity per day and leaderboards.  Every "latest"/"first" is a partially aggregated
``max_by``/``min_by`` over the total order (ts, log_id), so busy devices need no special care."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens.functions.columns import MILLIS_PER_DAY, day_start_millis, utc_day
from tracklens.operators import leaderboards, skew
from tracklens.operators.joins import sorted_multiset
from tracklens.operators.ranking import group_ranks
from tracklens.plans.common import app_log, device_rows
from tracklens.plans.duck import GOOD_DEVICE
from tracklens.session import work_path
from tracklens.sources.tables import read_table



def _at():
    """The total event order (ts, then log_id) as one comparable struct."""
    return F.struct("ts", "log_id")

OPEN_END = dt.date(9999, 12, 31)


def daily_active_devices(spark: SparkSession, base: str) -> DataFrame:
    """Distinct devices per UTC day of ts: ``day, devices``."""
    rows = device_rows(app_log(spark, base))
    return rows.groupBy(utc_day("ts").alias("day")).agg(F.countDistinct("device_id").cast("long").alias("devices"))


def _active_on(log: DataFrame, day: str) -> DataFrame:
    start = day_start_millis(day)
    return (device_rows(log).where((F.col("ts") >= start) & (F.col("ts") < start + MILLIS_PER_DAY))
            .select("device_id"))


def devices_active_both_days(spark: SparkSession, base: str, a: str = "2024-03-01",
                             b: str = "2024-03-02") -> DataFrame:
    """Devices active on both days (set intersection, duplicates removed): ``device_id``."""
    log = app_log(spark, base)
    return _active_on(log, a).intersect(_active_on(log, b))


def devices_active_on_date_from_history(spark: SparkSession, base: str, q: str = "2024-02-15") -> DataFrame:
    """Devices whose activity-interval history covers day ``q``: ``device_id``."""
    day = F.lit(dt.date.fromisoformat(q))
    hist = read_table(spark, base, "device_history")
    return hist.where((F.col("start_date") <= day) & (day < F.col("end_date"))).select("device_id").distinct()


def event_type_sets(spark: SparkSession, base: str) -> DataFrame:
    """Per (device, UTC day), the sorted distinct event names: ``device_id, day, event_types``."""
    rows = device_rows(app_log(spark, base))
    return rows.groupBy("device_id", utc_day("ts").alias("day")).agg(
        F.sort_array(F.collect_set("event_id")).alias("event_types"))


def device_event_lists(spark: SparkSession, base: str) -> DataFrame:
    """Per device, all its event names sorted with repeats, and the count: ``device_id, event_list, n``.

    Events are counted per (device, name) -- a partial aggregation -- and the list is
    rebuilt from the few (name, count) pairs, so raw rows are never collected.
    """
    rows = device_rows(app_log(spark, base), require_ts=False).select("log_id", "device_id", "event_id").distinct()
    lists = sorted_multiset(rows, "device_id", "event_id", "event_list")
    return lists.withColumn("n", F.size("event_list").cast("long"))


PROFILE_FIELDS = ("keywords", "product_id", "page_id", "account")


def device_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Per device, the latest non-null value of each property: ``device_id, profile, n_fields``."""
    rows = device_rows(app_log(spark, base))
    latest = [F.max_by(F.col(f"properties.{f}"), F.when(F.col(f"properties.{f}").isNotNull(), _at())).alias(f)
              for f in PROFILE_FIELDS]
    per_device = rows.groupBy("device_id").agg(*latest)
    entries = F.array(*[F.struct(F.lit(f).alias("key"), F.col(f).alias("value")) for f in PROFILE_FIELDS])
    profile = F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))
    return (per_device.select("device_id", profile.alias("profile"))
            .withColumn("n_fields", F.size("profile")).where(F.col("n_fields") > 0))


def latest_value_per_device(spark: SparkSession, base: str) -> DataFrame:
    """Per device, the first (write-if-absent) and latest (overwrite) login account seen."""
    rows = device_rows(app_log(spark, base)).where(F.col("properties.account").isNotNull())
    return rows.groupBy("device_id").agg(F.min_by("properties.account", _at()).alias("first_account"),
                                         F.max_by("properties.account", _at()).alias("latest_account"))


def unexpired_values_as_of(spark: SparkSession, base: str, as_of_millis: int = 1_710_028_800_000,
                           lifetime_hours: int = 72) -> DataFrame:
    """Per device, its latest search keywords written at or before ``as_of`` and still within
    their lifetime: ``device_id, keywords, ts``."""
    rows = device_rows(app_log(spark, base)).where(
        (F.col("event_id") == "search") & F.col("properties.keywords").isNotNull() & (F.col("ts") <= as_of_millis))
    latest = rows.groupBy("device_id").agg(F.max_by(F.struct(F.col("properties.keywords").alias("keywords"), "ts"),
                                                    _at()).alias("_v"))
    return (latest.select("device_id", "_v.keywords", "_v.ts")
            .where(F.col("ts") + F.lit(lifetime_hours * 3_600_000) > F.lit(as_of_millis)))


def cart_counters(spark: SparkSession, base: str, add_event: str = "addCart",
                  reset_event: str = "submitOrder") -> DataFrame:
    """Per device, the add-to-cart events since its last order: ``device_id, cart_count``.

    The last reset per device is a partial ``max``; add events after it are counted with
    busy devices salted across tasks for the join back.
    """
    rows = (device_rows(app_log(spark, base)).where(F.col("event_id").isin(add_event, reset_event))
            .select("log_id", "device_id", "ts", "event_id").distinct())
    last_reset = rows.groupBy("device_id").agg(
        F.max(F.when(F.col("event_id") == reset_event, F.struct("ts", "log_id"))).alias("_reset"))
    adds = rows.where(F.col("event_id") == add_event).select("device_id", F.struct("ts", "log_id").alias("_at"))
    joined = skew.join_per_key(adds, last_reset, ["device_id"], F.col("_at"))
    counted = (joined.where(F.col("_reset").isNull() | (F.col("_at") > F.col("_reset")))
               .groupBy("device_id", "_salt").agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("device_id").agg(F.sum("_n").alias("_n")))
    return (last_reset.join(counted, "device_id", "left")
            .select("device_id", F.coalesce("_n", F.lit(0)).cast("long").alias("cart_count")))


def recent_searches_slice(spark: SparkSession, base: str, start: int = 0, stop: int = 4) -> DataFrame:
    """Per device, its search keywords newest first at positions ``start..stop``, plus the
    newest, the oldest and the number of searches.

    Only the first ``stop + 1`` items per device are ranked (a per-group limit applied
    inside each map partition); the oldest item and the count are partial aggregates.
    """
    rows = (device_rows(app_log(spark, base))
            .where((F.col("event_id") == "search") & F.col("properties.keywords").isNotNull())
            .select("log_id", "device_id", "ts", F.col("properties.keywords").alias("kw")).distinct())
    w = Window.partitionBy("device_id").orderBy(F.col("ts").desc(), F.col("log_id").desc())
    top = (rows.withColumn("_pos", F.row_number().over(w) - 1).where(F.col("_pos") <= stop)
           .groupBy("device_id").agg(F.sort_array(F.collect_list(F.struct("_pos", "kw"))).alias("_top")))
    summary = rows.groupBy("device_id").agg(F.min_by("kw", F.struct("ts", "log_id")).alias("oldest"),
                                            F.count(F.lit(1)).cast("long").alias("n_searches"))
    sliced = F.transform(F.filter("_top", lambda x: x["_pos"] >= start), lambda x: x["kw"])
    return (top.join(summary, "device_id")
            .select("device_id", sliced.alias("recent"), F.col("_top")[0]["kw"].alias("newest"), "oldest",
                    "n_searches"))


def _board_scores(spark: SparkSession, base: str) -> DataFrame:
    rows = device_rows(app_log(spark, base), require_ts=False).select("log_id", "device_id", "event_id").distinct()
    return (rows.where(F.col("event_id").isNotNull())
            .groupBy("event_id", "device_id").agg(F.count(F.lit(1)).cast("long").alias("events")))


def event_leaderboard_rank(spark: SparkSession, base: str) -> DataFrame:
    """Per event name, every device ranked by its number of such events (zero-based,
    descending, ties by device_id descending): ``event_id, device_id, events, rank``.

    Ranks are computed with range partitioning and per-partition offsets, so one large
    board is spread over many tasks instead of one window partition.
    """
    ranked = group_ranks(_board_scores(spark, base), ["event_id"],
                         [F.col("events").desc(), F.col("device_id").desc()], "rank")
    return ranked.select("event_id", "device_id", "events", "rank")


def leaderboard_rank_range(spark: SparkSession, base: str, board: str = "search", start: int = 0,
                           stop: int = 9) -> DataFrame:
    """Members at descending ranks ``start..stop`` (inclusive, zero-based) of one board:
    ``rank, device_id, events``.  Planned as a top-(stop+1) per map partition and one merge."""
    scores = _board_scores(spark, base).where(F.col("event_id") == board)
    order = [F.col("events").desc(), F.col("device_id").desc()]
    top = scores.orderBy(*order).limit(stop + 1)
    ranked = top.select((F.row_number().over(Window.orderBy(*order)) - 1).cast("long").alias("rank"),
                        "device_id", "events")
    return ranked.where(F.col("rank") >= start)


def leaderboard_page(spark: SparkSession, base: str, start: int = 100, stop: int = 199) -> DataFrame:
    """One page of every event board, by default its second hundred: ``event_id, rank, device_id, events``.

    Ranks are zero-based, by number of events descending, ties by device_id descending.  A
    histogram of the scores finds those on the page, and only their devices are sorted.
    """
    path = work_path(spark, "board-scores")
    _board_scores(spark, base).write.parquet(path)
    scores = spark.read.parquet(path)
    histogram = leaderboards.score_histogram(scores, ["event_id"], "events")
    return leaderboards.rank_range(scores, histogram, ["event_id"], "device_id", "events", start, stop)


def leaderboard_tiers(spark: SparkSession, base: str) -> DataFrame:
    """What it takes to be among the most active 1, 10, 25 and 50 percent of each event's devices:
    ``event_id, percent, place, events`` (the last place of the tier and its number of events)."""
    histogram = leaderboards.score_histogram(_board_scores(spark, base), ["event_id"], "events")
    return leaderboards.tier_thresholds(histogram, ["event_id"], "events", [1, 10, 25, 50])


# ---------------------------------------------------------------- DuckDB reference SQL

_DEV = f"{GOOD_DEVICE} AND ts IS NOT NULL"
_DAY = "CAST(epoch_ms(ts) AS DATE)"

DAILY_ACTIVE_DEVICES_SQL = f"SELECT {_DAY} AS day, COUNT(DISTINCT device_id) AS devices FROM app_log WHERE {_DEV} GROUP BY 1"

DEVICES_ACTIVE_BOTH_DAYS_SQL = f"""
SELECT device_id FROM app_log WHERE {_DEV} AND {_DAY} = DATE '2024-03-01'
INTERSECT SELECT device_id FROM app_log WHERE {_DEV} AND {_DAY} = DATE '2024-03-02'
"""

DEVICES_ACTIVE_ON_DATE_FROM_HISTORY_SQL = """
SELECT DISTINCT device_id FROM device_history WHERE start_date <= DATE '2024-02-15' AND DATE '2024-02-15' < end_date
"""

EVENT_TYPE_SETS_SQL = f"""
SELECT device_id, {_DAY} AS day, list_sort(list(DISTINCT event_id) FILTER (WHERE event_id IS NOT NULL)) AS event_types
FROM app_log WHERE {_DEV} GROUP BY 1, 2
"""

DEVICE_EVENT_LISTS_SQL = f"""
SELECT device_id, coalesce(list_sort(list(event_id) FILTER (WHERE event_id IS NOT NULL)), []) AS event_list,
       COUNT(event_id) AS n
FROM (SELECT DISTINCT log_id, device_id, event_id FROM app_log WHERE {GOOD_DEVICE}) GROUP BY device_id
"""

DEVICE_PROFILES_SQL = f"""
WITH r AS (SELECT DISTINCT log_id, device_id, ts, properties FROM app_log WHERE {_DEV}),
f AS (
  SELECT device_id, 'keywords' AS k, arg_max(properties.keywords, (ts, log_id)) AS v FROM r WHERE properties.keywords IS NOT NULL GROUP BY 1
  UNION ALL SELECT device_id, 'product_id', arg_max(properties.product_id, (ts, log_id)) FROM r WHERE properties.product_id IS NOT NULL GROUP BY 1
  UNION ALL SELECT device_id, 'page_id', arg_max(properties.page_id, (ts, log_id)) FROM r WHERE properties.page_id IS NOT NULL GROUP BY 1
  UNION ALL SELECT device_id, 'account', arg_max(properties.account, (ts, log_id)) FROM r WHERE properties.account IS NOT NULL GROUP BY 1)
SELECT device_id, map_from_entries(list((k, v))) AS profile, CAST(COUNT(*) AS INTEGER) AS n_fields FROM f GROUP BY device_id
"""

LATEST_VALUE_PER_DEVICE_SQL = f"""
SELECT device_id, arg_min(properties.account, (ts, log_id)) AS first_account,
       arg_max(properties.account, (ts, log_id)) AS latest_account
FROM app_log WHERE {_DEV} AND properties.account IS NOT NULL GROUP BY device_id
"""

UNEXPIRED_VALUES_AS_OF_SQL = f"""
SELECT device_id, kw AS keywords, ts FROM (
  SELECT device_id, arg_max(properties.keywords, (ts, log_id)) AS kw, max(ts) AS ts FROM app_log
  WHERE {_DEV} AND event_id = 'search' AND properties.keywords IS NOT NULL AND ts <= 1710028800000 GROUP BY device_id)
WHERE ts + 72 * 3600000 > 1710028800000
"""

CART_COUNTERS_SQL = f"""
WITH r AS (SELECT DISTINCT log_id, device_id, ts, event_id FROM app_log WHERE {_DEV} AND event_id IN ('addCart', 'submitOrder')),
o AS (SELECT device_id, max((ts, log_id)) AS last_o FROM r WHERE event_id = 'submitOrder' GROUP BY 1)
SELECT d.device_id, COUNT(*) FILTER (WHERE r.event_id = 'addCart' AND (o.last_o IS NULL OR (r.ts, r.log_id) > o.last_o)) AS cart_count
FROM (SELECT DISTINCT device_id FROM r) d JOIN r ON r.device_id = d.device_id LEFT JOIN o ON o.device_id = d.device_id
GROUP BY d.device_id
"""

RECENT_SEARCHES_SLICE_SQL = f"""
WITH r AS (SELECT DISTINCT log_id, device_id, ts, properties.keywords AS kw FROM app_log
           WHERE {_DEV} AND event_id = 'search' AND properties.keywords IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, log_id DESC) - 1 AS pos FROM r)
SELECT device_id, list(kw ORDER BY pos) FILTER (WHERE pos <= 4) AS recent,
       arg_min(kw, pos) AS newest, arg_max(kw, pos) AS oldest, COUNT(*) AS n_searches
FROM n GROUP BY device_id
"""

EVENT_LEADERBOARD_RANK_SQL = f"""
WITH s AS (SELECT event_id, device_id, COUNT(*) AS events FROM
           (SELECT DISTINCT log_id, device_id, event_id FROM app_log WHERE {GOOD_DEVICE} AND event_id IS NOT NULL)
           GROUP BY 1, 2)
SELECT event_id, device_id, events,
       row_number() OVER (PARTITION BY event_id ORDER BY events DESC, device_id DESC) - 1 AS rank FROM s
"""

LEADERBOARD_RANK_RANGE_SQL = f"""
WITH s AS (SELECT device_id, COUNT(*) AS events FROM
           (SELECT DISTINCT log_id, device_id FROM app_log WHERE {GOOD_DEVICE} AND event_id = 'search') GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY events DESC, device_id DESC) - 1 AS rank, device_id, events FROM s)
SELECT rank, device_id, events FROM r WHERE rank BETWEEN 0 AND 9
"""

LEADERBOARD_PAGE_SQL = f"""
WITH r AS ({EVENT_LEADERBOARD_RANK_SQL})
SELECT event_id, rank, device_id, events FROM r WHERE rank BETWEEN 100 AND 199
"""

LEADERBOARD_TIERS_SQL = f"""
WITH r AS ({EVENT_LEADERBOARD_RANK_SQL}),
t AS (SELECT event_id, percent, (COUNT(*) * percent + 99) // 100 AS place
      FROM r CROSS JOIN (VALUES (1), (10), (25), (50)) p(percent) GROUP BY 1, 2)
SELECT t.event_id, t.percent, t.place, r.events FROM t JOIN r ON r.event_id = t.event_id AND r.rank = t.place - 1
"""
