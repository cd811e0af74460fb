"""Jobs that follow each device through the app log: visits, owners, attributed orders, moves
between places, open intents and returning devices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens.functions.columns import has_text
from tracklens.functions.geo import geohash6, valid_position
from tracklens.operators import geo
from tracklens.operators.carry import carry, ordered_chunks
from tracklens.plans.common import app_log, device_rows, distinct_events
from tracklens.plans.duck import GEO_INDEX_SQL, GOOD_DEVICE, geohash_sql, haversine_sql
from tracklens.plans.interval_jobs import active_days
from tracklens.sources.tables import read_table

ORDER = ("ts", "log_id")


def _events(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    """One row per event of a usable device: ``log_id, device_id, ts`` and ``cols``."""
    return distinct_events(device_rows(app_log(spark, base)), "device_id", "ts", *cols)


def device_sessions(spark: SparkSession, base: str, gap_millis: int = 1_800_000) -> DataFrame:
    """Visits of each device, cut where it is silent for more than ``gap_millis``:
    ``device_id, start_ts, end_ts, events, entry_event, exit_event``."""
    rows = ordered_chunks(_events(spark, base, "event_id"), "device_id", ORDER)
    rows = carry(rows, "device_id", ORDER, F.col("ts"), "previous")
    opens = F.col("previous").isNull() | (F.col("ts") - F.col("previous") > gap_millis)
    rows = carry(rows, "device_id", ORDER, F.when(opens, F.struct(*ORDER)), "session", own=True)
    return (rows.groupBy("device_id", "session")
            .agg(F.max("ts").alias("end_ts"), F.count(F.lit(1)).cast("long").alias("events"),
                 F.min_by("event_id", F.struct(*ORDER)).alias("entry_event"), F.max_by("event_id", F.struct(*ORDER)).alias("exit_event"))
            .select("device_id", F.col("session.ts").alias("start_ts"), "end_ts", "events", "entry_event", "exit_event"))


def event_owner_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Every event with an owner: its own user, else the device's last login before it, else the
    first after it: ``log_id, device_id, user_id, owner_id``."""
    events = distinct_events(app_log(spark, base), "device_id", "ts", "user_id")
    usable = has_text("device_id") & F.col("ts").isNotNull()
    rows = ordered_chunks(events.where(usable), "device_id", ORDER)
    rows = carry(rows, "device_id", ORDER, F.col("user_id"), "earlier")
    rows = carry(rows, "device_id", ORDER, F.col("user_id"), "later", backwards=True)
    columns = ["log_id", "device_id", "user_id"]
    return (rows.select(*columns, F.coalesce("user_id", "earlier", "later").alias("owner_id"))
            .unionByName(events.where(~usable).select(*columns, F.col("user_id").alias("owner_id"))))


def search_order_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Per search keyword, its searches, the devices that searched it, and the orders whose latest
    earlier search it was: ``keyword, searches, devices, orders``."""
    typed = F.lower(F.trim("keywords"))
    rows = (_events(spark, base, "event_id", "properties.keywords")
            .withColumn("keyword", F.when((F.col("event_id") == "search") & (typed != ""), typed))
            .where("keyword IS NOT NULL OR event_id = 'submitOrder'").drop("keywords"))
    rows = ordered_chunks(rows, "device_id", ORDER)
    credited = (carry(rows, "device_id", ORDER, F.col("keyword"), "searched")
                .where("event_id = 'submitOrder' AND searched IS NOT NULL")
                .groupBy(F.col("searched").alias("keyword")).agg(F.count(F.lit(1)).alias("orders")))
    searches = (rows.where("keyword IS NOT NULL").groupBy("keyword", "device_id").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("keyword").agg(F.sum("n").cast("long").alias("searches"), F.count(F.lit(1)).cast("long").alias("devices")))
    return (searches.join(credited, "keyword", "left")
            .select("keyword", "searches", "devices", F.coalesce("orders", F.lit(0)).cast("long").alias("orders")))


def place_flow_matrix(spark: SparkSession, base: str) -> DataFrame:
    """How often devices move between named places ('' is anywhere else), and how far apart these
    are: ``from_place, to_place, trips, distance_km``."""
    places = read_table(spark, base, "places")
    located = (_events(spark, base, "latitude", "longitude").where(valid_position("latitude", "longitude"))
               .withColumn("geo", geohash6("latitude", "longitude")))
    named = geo.enrich_by_cell(located, geo.geo_dictionary(places), "last")
    name = F.when(F.col("place_id").isNull(), "").otherwise(F.concat_ws(",", "province", "city", "area"))
    rows = ordered_chunks(named.select("log_id", "device_id", "ts", name.alias("to_place")), "device_id", ORDER)
    trips = (carry(rows, "device_id", ORDER, F.col("to_place"), "from_place").where("from_place != to_place")
             .groupBy("from_place", "to_place").agg(F.count(F.lit(1)).cast("long").alias("trips")))
    return (geo.distance_between_names(trips, geo.geo_index(places), "from_place", "to_place")
            .select("from_place", "to_place", "trips", "distance_km"))


def device_pending_intent(spark: SparkSession, base: str) -> DataFrame:
    """Per device, the search and the product that still await an order: ``device_id, pending, fields``.

    Searches and cart additions write a field and an order deletes both.  A field therefore holds
    its last write if that is later than the last order, so no row has to be replayed.
    """
    def last_write(event: str, field: str):
        written = (F.col("event_id") == event) & F.col(f"properties.{field}").isNotNull()
        return F.max(F.when(written, F.struct(F.struct(*ORDER).alias("at"), F.col(f"properties.{field}").alias("value")))).alias(field)

    state = (device_rows(app_log(spark, base)).groupBy("device_id")
             .agg(last_write("search", "keywords"), last_write("addCart", "product_id"),
                  F.max(F.when(F.col("event_id") == "submitOrder", F.struct(*ORDER))).alias("ordered")))
    entries = F.array(*[F.when(F.col("ordered").isNull() | (F.col(f"{f}.at") > F.col("ordered")),
                               F.struct(F.lit(f).alias("key"), F.col(f"{f}.value").alias("value"))) for f in ("keywords", "product_id")])
    pending = F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))
    return (state.select("device_id", pending.alias("pending")).where(F.size("pending") > 0)
            .withColumn("fields", F.array_sort(F.map_keys("pending"))))


def new_device_retention(spark: SparkSession, base: str, first: str = "2024-03-01", last: str = "2024-03-14") -> DataFrame:
    """Of the devices without any history, by the day they are first seen, how many are active again
    after so many days: ``cohort_day, day_offset, devices, share``."""
    days = active_days(spark, base, dt.date.fromisoformat(first), dt.date.fromisoformat(last))
    fresh = days.join(read_table(spark, base, "device_history").select("device_id"), "device_id", "left_anti")
    # a device has at most one row per day of the period
    cohorts = fresh.groupBy("device_id").agg(F.min("day").alias("cohort_day"), F.collect_set("day").alias("days"))
    counts = (cohorts.select("cohort_day", F.explode("days").alias("day"))
              .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_offset")).agg(F.count(F.lit(1)).cast("long").alias("devices")))
    start = F.max(F.when(F.col("day_offset") == 0, F.col("devices"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("share", F.col("devices") / start)


# ---------------------------------------------------------------- DuckDB reference SQL

_EVENTS = f"ev AS (SELECT DISTINCT * FROM app_log WHERE {GOOD_DEVICE} AND ts IS NOT NULL)"
_ALONG = "(PARTITION BY device_id ORDER BY ts, log_id)"

DEVICE_SESSIONS_SQL = f"""
WITH {_EVENTS},
cut AS (SELECT *, CASE WHEN ts - lag(ts) OVER {_ALONG} <= 1800000 THEN 0 ELSE 1 END AS opens FROM ev),
numbered AS (SELECT *, sum(opens) OVER {_ALONG} AS session FROM cut)
SELECT device_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
       arg_min(event_id, (ts, log_id)) AS entry_event, arg_max(event_id, (ts, log_id)) AS exit_event
FROM numbered GROUP BY device_id, session
"""

EVENT_OWNER_BACKFILL_SQL = f"""
WITH {_EVENTS},
owned AS (SELECT log_id, coalesce(user_id,
    last_value(user_id IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY ts, log_id ROWS UNBOUNDED PRECEDING),
    first_value(user_id IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY ts, log_id
                                            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS owner_id FROM ev)
SELECT l.log_id, l.device_id, l.user_id, coalesce(l.user_id, o.owner_id) AS owner_id
FROM (SELECT DISTINCT log_id, device_id, user_id FROM app_log) l LEFT JOIN owned o ON l.log_id = o.log_id
"""

SEARCH_ORDER_ATTRIBUTION_SQL = f"""
WITH {_EVENTS},
typed AS (SELECT *, CASE WHEN event_id = 'search' THEN nullif(lower(trim(properties.keywords, ' ')), '') END AS keyword FROM ev),
seen AS (SELECT *, last_value(keyword IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY ts, log_id ROWS UNBOUNDED PRECEDING) AS latest FROM typed),
credited AS (SELECT latest AS keyword, count(*) AS n FROM seen WHERE event_id = 'submitOrder' GROUP BY 1)
SELECT t.keyword, count(*) AS searches, count(DISTINCT t.device_id) AS devices, coalesce(max(c.n), 0) AS orders
FROM typed t LEFT JOIN credited c ON t.keyword = c.keyword WHERE t.keyword IS NOT NULL GROUP BY t.keyword
"""

PLACE_FLOW_MATRIX_SQL = f"""
WITH {_EVENTS},
cells AS (SELECT {geohash_sql('bd09_lat', 'bd09_lng')} AS geo, arg_max(province || ',' || city || ',' || area, place_id) AS name
          FROM places WHERE bd09_lat IS NOT NULL AND bd09_lng IS NOT NULL GROUP BY 1),
located AS (SELECT device_id, ts, log_id, {geohash_sql('latitude', 'longitude')} AS geo FROM ev
            WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
named AS (SELECT device_id, ts, log_id, coalesce(name, '') AS name FROM located LEFT JOIN cells ON located.geo = cells.geo),
moves AS (SELECT lag(name) OVER {_ALONG} AS from_place, name AS to_place FROM named),
trips AS (SELECT from_place, to_place, count(*) AS trips FROM moves WHERE from_place <> to_place GROUP BY ALL),
pos AS ({GEO_INDEX_SQL})
SELECT from_place, to_place, trips,
       CASE WHEN a.lat IS NOT NULL AND b.lat IS NOT NULL THEN {haversine_sql('a.lat', 'a.lng', 'b.lat', 'b.lng')} END AS distance_km
FROM trips LEFT JOIN pos a ON from_place = a.member LEFT JOIN pos b ON to_place = b.member
"""

DEVICE_PENDING_INTENT_SQL = f"""
WITH {_EVENTS},
orders AS (SELECT device_id, max((ts, log_id)) AS at FROM ev WHERE event_id = 'submitOrder' GROUP BY 1),
writes AS (SELECT device_id, 'keywords' AS k, properties.keywords AS v, (ts, log_id) AS at FROM ev WHERE event_id = 'search'
           UNION ALL SELECT device_id, 'product_id', properties.product_id, (ts, log_id) FROM ev WHERE event_id = 'addCart'),
still AS (SELECT w.device_id, k, arg_max(v, w.at) AS v FROM writes w LEFT JOIN orders o ON w.device_id = o.device_id
          WHERE v IS NOT NULL AND (o.at IS NULL OR w.at > o.at) GROUP BY 1, 2)
SELECT device_id, map_from_entries(list((k, v))) AS pending, list(k ORDER BY k) AS fields FROM still GROUP BY 1
"""

NEW_DEVICE_RETENTION_SQL = f"""
WITH days AS (SELECT DISTINCT device_id, CAST(epoch_ms(ts) AS DATE) AS day FROM app_log WHERE {GOOD_DEVICE}
              AND CAST(epoch_ms(ts) AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-14'
              AND device_id NOT IN (SELECT device_id FROM device_history)),
cohorts AS (SELECT device_id, min(day) AS cohort_day FROM days GROUP BY 1),
sizes AS (SELECT cohort_day, count(*) AS n FROM cohorts GROUP BY 1)
SELECT c.cohort_day, CAST(day - c.cohort_day AS INTEGER) AS day_offset, count(*) AS devices, count(*) / max(n) AS share
FROM days JOIN cohorts c ON days.device_id = c.device_id JOIN sizes s ON c.cohort_day = s.cohort_day GROUP BY 1, 2
"""
