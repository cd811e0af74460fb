"""Pieces of DuckDB SQL shared by the reference queries of several reports."""

from __future__ import annotations

# A device id counts when it is non-null and holds a non-white-space character.
GOOD_DEVICE = "device_id IS NOT NULL AND regexp_matches(device_id, '[^\\s\\p{Z}]')"

# UTC date of an epoch-millisecond column.
UTC_DAY = "CAST(epoch_ms({col}) AS DATE)"


def geohash_sql(lat: str, lng: str) -> str:
    """Six-character geohash of two columns as a DuckDB expression (quantise, interleave, map)."""
    lonq = f"LEAST(32767, CAST(floor(({lng} + 180.0) / 360.0 * 32768) AS BIGINT))"
    latq = f"LEAST(32767, CAST(floor(({lat} + 90.0) / 180.0 * 32768) AS BIGINT))"
    code = (f"list_sum(list_transform(range(15), lambda k: ((({lonq} >> k) & 1) << (2 * k + 1)) "
            f"| ((({latq} >> k) & 1) << (2 * k))))")
    chars = (f"array_to_string(list_transform(range(6), lambda i: substr('0123456789bcdefghjkmnpqrstuvwxyz', "
             f"1 + CAST((({code}) >> (25 - 5 * i)) & 31 AS INTEGER), 1)), '')")
    return (f"(CASE WHEN {lat} BETWEEN -90 AND 90 AND {lng} BETWEEN -180 AND 180 "
            f"THEN {chars} END)")


def haversine_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    return (f"(2 * 6372.797560856 * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) "
            f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2)))))")


# Geo index: one position per member, latest updated_at then highest place_id.
GEO_INDEX_SQL = """
SELECT member, lat, lng, place_id FROM (
  SELECT province || ',' || city || ',' || area AS member, bd09_lat AS lat, bd09_lng AS lng, place_id,
         row_number() OVER (PARTITION BY province || ',' || city || ',' || area
                            ORDER BY updated_at DESC, place_id DESC) AS rn
  FROM places WHERE bd09_lat IS NOT NULL AND bd09_lng IS NOT NULL
) WHERE rn = 1
"""
