"""Audience reports over the app log: exact counts and set algebra on stored id bitmaps,
approximate daily active devices from mergeable sketches, and membership tests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.columns import has_text, utc_day
from tracklens.functions.geo import geohash6
from tracklens.operators import audiences as aud
from tracklens.operators import geo
from tracklens.plans.common import app_log
from tracklens.plans.duck import GOOD_DEVICE, geohash_sql
from tracklens.session import work_path
from tracklens.sources import files
from tracklens.sources.tables import read_table

FUNNEL_AUDIENCES = ("search", "addCart", "submitOrder")


def store_audience_bitmaps(spark: SparkSession, base: str, events: Sequence[str] | None = None) -> DataFrame:
    """Build ``event_id, bucket, bitmap`` from the log (event names compared exactly; a name
    seen only on anonymous rows keeps an empty bitmap), store
    them as a table and return the stored table, which later set algebra reads instead
    of the log."""
    log = app_log(spark, base).where(F.col("event_id").isNotNull())
    if events is not None:
        log = log.where(F.col("event_id").isin(list(events)))
    path = work_path(spark, "audience-bitmaps")
    files.write_parquet(aud.build_bitmaps(log, ["event_id"], "user_id", keep_empty=True), path)
    return files.read_parquet(spark, path)


def bitmap_audience_counts(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct users per event name from stored bitmaps: ``event_id, users``."""
    return aud.count_members(store_audience_bitmaps(spark, base), ["event_id"])


def bitmap_union_audiences(spark: SparkSession, base: str, events: Sequence[str] = FUNNEL_AUDIENCES) -> DataFrame:
    """Users in any of the audiences: ``users``."""
    stored = store_audience_bitmaps(spark, base, events)
    return aud.count_members(aud.union_bitmaps(stored))


def bitmap_intersect_audiences(spark: SparkSession, base: str, events: Sequence[str] = FUNNEL_AUDIENCES) -> DataFrame:
    """Users in every one of the audiences: ``users``."""
    stored = store_audience_bitmaps(spark, base, events)
    return aud.count_members(aud.intersect_bitmaps(stored, "event_id", len(events)))


def bitmap_xor_audiences(spark: SparkSession, base: str, a: str = "addCart", b: str = "submitOrder") -> DataFrame:
    """Users in exactly one of two audiences: ``user_id, only_in``.

    The differences are taken bucket by bucket on the stored bitmaps.
    """
    pairs = aud.audience_pairs(store_audience_bitmaps(spark, base, [a, b]), "event_id", a, b)

    def only(one: str, other: str, name: str) -> DataFrame:
        rest = pairs.select("bucket", aud.first_without_others(F.array(one, other)).alias("bitmap"))
        return aud.explode_members(rest).withColumn("only_in", F.lit(name))

    return only("a", "b", a).unionByName(only("b", "a", b))


def bitmap_complement_audience(spark: SparkSession, base: str, event: str = "submitOrder") -> DataFrame:
    """Registered users outside an audience: ``user_id``.

    The universe is the bitmap of all app_users ids; per bucket the audience's ids are
    removed from the universe's.
    """
    stored = store_audience_bitmaps(spark, base, [event])
    universe = aud.build_bitmaps(read_table(spark, base, "app_users"), [], "user_id")
    joined = universe.join(stored.select("bucket", F.col("bitmap").alias("members")), "bucket", "left")
    return aud.explode_members(joined.select("bucket", aud.first_without_others(F.array("bitmap", "members")).alias("bitmap")))


def bitmap_id_range_count(spark: SparkSession, base: str, event: str = "addCart", lo: int = 1,
                          hi: int = 30_000) -> DataFrame:
    """Members of an audience with ``lo <= user_id <= hi``: ``lo, hi, users``.

    Buckets wholly inside the range are counted from the bitmap; only the (at most two)
    edge buckets are decoded.
    """
    stored = store_audience_bitmaps(spark, base, [event])
    b_lo, b_hi = aud.bucket_of(F.lit(lo).cast("long")), aud.bucket_of(F.lit(hi).cast("long"))
    first_id = F.shiftleft("bucket", 16)
    inside = (first_id >= lo) & (first_id + (aud.BUCKET_IDS - 1) <= hi)
    edge_count = F.size(F.filter(aud.member_ids("bucket", "bitmap"), lambda x: (x >= lo) & (x <= hi)))
    touched = stored.where(F.col("bucket").between(b_lo, b_hi))
    # two branches: in a single expression the decoding function would run on every bucket
    counted = (touched.where(inside).select(aud.member_count("bitmap").alias("n"))
               .unionAll(touched.where(~inside).select(edge_count.cast("long").alias("n"))))
    return counted.agg(F.lit(lo).cast("long").alias("lo"), F.lit(hi).cast("long").alias("hi"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("users"))


def bitmap_membership_flags(spark: SparkSession, base: str, set_event: str = "addCart",
                            clear_event: str = "submitOrder") -> DataFrame:
    """Users whose last set/clear event (by ts, then log_id) is a set: ``user_id``.

    The latest event per user is a partially aggregated ``max_by``; members are stored as
    an id bitmap and read back from it.
    """
    log = app_log(spark, base)
    last = (log.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()
                      & F.col("event_id").isin(set_event, clear_event))
            .groupBy("user_id").agg(F.max_by("event_id", F.struct("ts", "log_id")).alias("last")))
    members = last.where(F.col("last") == set_event)
    path = work_path(spark, "membership-bitmap")
    files.write_parquet(aud.build_bitmaps(members, [], "user_id"), path)
    return aud.explode_members(files.read_parquet(spark, path))


def audience_membership_test(spark: SparkSession, base: str, event: str = "submitOrder") -> DataFrame:
    """For every registered user, whether it is in the audience: ``user_id, is_buyer``."""
    users = read_table(spark, base, "app_users").select("user_id")
    audience = (app_log(spark, base).where((F.col("event_id") == event) & F.col("user_id").isNotNull())
                .select("user_id").distinct().withColumn("_in", F.lit(True)))
    return users.join(audience, "user_id", "left").select(
        "user_id", F.coalesce("_in", F.lit(False)).alias("is_buyer"))


def bitmap_region_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct users at area, city, province and overall level: ``province, city, area, users``.

    Rows take the place of the highest place_id sharing their geohash cell (unmatched
    rows drop).  Areas' bitmaps are united by city, those by province, and those overall, so
    a step only ever meets the bitmaps of one level below, bucket by bucket.
    """
    log = app_log(spark, base).where(F.col("user_id").isNotNull())
    tagged = log.select("user_id", geohash6("latitude", "longitude").alias("geo"))
    placed = geo.enrich_by_cell(tagged, geo.geo_dictionary(read_table(spark, base, "places")), "last") \
        .where(F.col("place_id").isNotNull())
    names = ["province", "city", "area"]
    path = work_path(spark, "region-bitmaps")
    files.write_parquet(aud.build_bitmaps(placed, names, "user_id"), path)
    level = files.read_parquet(spark, path)
    counts = [aud.count_members(level, names)]
    for depth in (2, 1, 0):
        level = aud.union_bitmaps(level, names[:depth])
        counts.append(aud.count_members(level, names[:depth]).select(
            *[F.col(n) if n in names[:depth] else F.lit(None).cast("string").alias(n) for n in names], "users"))
    # without any placed row there is no overall level either
    return reduce(DataFrame.unionByName, counts).where("users > 0")


def user_tag_bitmaps(spark: SparkSession, base: str) -> DataFrame:
    """The users of every tag as a roaring bitmap: ``tag, value, users, bitmap``.

    Tags are the event names, operating systems and products seen with a known user.  The
    bitmaps are stored as a table, which is returned.
    """
    log = app_log(spark, base).where(F.col("user_id").isNotNull())
    tags = F.inline(F.array(*[F.struct(F.lit(tag).alias("tag"), F.col(column).alias("value"))
                              for tag, column in (("event", "event_id"), ("os", "os"), ("product", "properties.product_id"))]))
    users = log.select("user_id", tags).where(F.col("value").isNotNull())
    path = work_path(spark, "tag-bitmaps")
    files.write_parquet(aud.portable_bitmaps(aud.build_bitmaps(users, ["tag", "value"], "user_id"), ["tag", "value"]), path)
    return files.read_parquet(spark, path)


def hll_daily_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct devices per UTC day from stored daily sketches: ``day, devices_est``."""
    stored = store_daily_device_sketches(spark, base)
    return stored.select("day", F.hll_sketch_estimate("sketch").cast("long").alias("devices_est"))


def store_daily_device_sketches(spark: SparkSession, base: str) -> DataFrame:
    """Build and store one device sketch per UTC day; returns the stored table ``day, sketch``."""
    log = app_log(spark, base).where(has_text("device_id") & F.col("ts").isNotNull())
    sketches = aud.daily_sketches(log.withColumn("day", utc_day("ts")), ["day"], "device_id")
    path = work_path(spark, "daily-device-sketches")
    files.write_parquet(sketches, path)
    return files.read_parquet(spark, path)


def hll_merge_days(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct devices over all days by merging the stored daily sketches."""
    merged = aud.merge_sketches(store_daily_device_sketches(spark, base))
    return merged.select(F.hll_sketch_estimate("sketch").cast("long").alias("devices_est"))


# ---------------------------------------------------------------- DuckDB reference SQL

BITMAP_AUDIENCE_COUNTS_SQL = """
SELECT event_id, COUNT(DISTINCT user_id) AS users FROM app_log WHERE event_id IS NOT NULL GROUP BY event_id
"""

BITMAP_UNION_AUDIENCES_SQL = """
SELECT COUNT(DISTINCT user_id) AS users FROM app_log WHERE event_id IN ('search', 'addCart', 'submitOrder')
"""

BITMAP_INTERSECT_AUDIENCES_SQL = """
SELECT COUNT(*) AS users FROM (
  SELECT user_id FROM app_log WHERE user_id IS NOT NULL AND event_id IN ('search', 'addCart', 'submitOrder')
  GROUP BY user_id HAVING COUNT(DISTINCT event_id) = 3)
"""

BITMAP_XOR_AUDIENCES_SQL = """
SELECT user_id, min(event_id) AS only_in FROM (
  SELECT DISTINCT user_id, event_id FROM app_log WHERE user_id IS NOT NULL AND event_id IN ('addCart', 'submitOrder'))
GROUP BY user_id HAVING COUNT(*) = 1
"""

BITMAP_COMPLEMENT_AUDIENCE_SQL = """
SELECT user_id FROM app_users u WHERE NOT EXISTS (
  SELECT 1 FROM app_log l WHERE l.event_id = 'submitOrder' AND l.user_id = u.user_id)
"""

BITMAP_ID_RANGE_COUNT_SQL = """
SELECT CAST(1 AS BIGINT) AS lo, CAST(30000 AS BIGINT) AS hi, COUNT(DISTINCT user_id) AS users
FROM app_log WHERE event_id = 'addCart' AND user_id BETWEEN 1 AND 30000
"""

BITMAP_MEMBERSHIP_FLAGS_SQL = """
SELECT user_id FROM (
  SELECT user_id, arg_max(event_id, (ts, log_id)) AS last FROM app_log
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_id IN ('addCart', 'submitOrder') GROUP BY user_id)
WHERE last = 'addCart'
"""

AUDIENCE_MEMBERSHIP_TEST_SQL = """
SELECT u.user_id, EXISTS (SELECT 1 FROM app_log l WHERE l.event_id = 'submitOrder' AND l.user_id = u.user_id) AS is_buyer
FROM app_users u
"""

BITMAP_REGION_ROLLUP_SQL = f"""
WITH d AS (SELECT place_id, {geohash_sql('bd09_lat', 'bd09_lng')} AS geo, area, city, province FROM places
           WHERE bd09_lat IS NOT NULL AND bd09_lng IS NOT NULL),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY geo ORDER BY place_id DESC) AS rn FROM d
                     WHERE geo IS NOT NULL) WHERE rn = 1),
r AS (SELECT l.user_id, p.province, p.city, p.area FROM app_log l
      JOIN p ON {geohash_sql('l.latitude', 'l.longitude')} = p.geo WHERE l.user_id IS NOT NULL)
SELECT province, city, area, COUNT(DISTINCT user_id) AS users FROM r
GROUP BY GROUPING SETS ((province, city, area), (province, city), (province), ())
"""

# The members of every tag's bitmap, one row each.
TAG_USERS_SQL = """
SELECT DISTINCT tag, value, user_id FROM (
  SELECT 'event' AS tag, event_id AS value, user_id FROM app_log
  UNION ALL SELECT 'os', os, user_id FROM app_log
  UNION ALL SELECT 'product', properties.product_id, user_id FROM app_log)
WHERE value IS NOT NULL AND user_id IS NOT NULL
"""

EXACT_DAILY_DEVICES_SQL = f"""
SELECT CAST(epoch_ms(ts) AS DATE) AS day, COUNT(DISTINCT device_id) AS devices FROM app_log
WHERE {GOOD_DEVICE} AND ts IS NOT NULL GROUP BY 1
"""
