"""Join helpers: lookups, co-grouping and presence-flagged outer joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def left_lookup(left: DataFrame, lookup: DataFrame, on: Sequence[str], defaults: dict[str, object] | None = None) -> DataFrame:
    """Left join to a lookup table, filling missed columns with ``defaults``.

    Adaptive execution broadcasts the lookup side if its measured bytes allow that.
    """
    joined = left.join(lookup, list(on), "left")
    for col, value in (defaults or {}).items():
        joined = joined.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    return joined


def full_join_flags(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Full outer join that tells left-only, both and right-only rows apart (``side`` column)."""
    l = left.withColumn("_in_left", F.lit(True))
    r = right.withColumn("_in_right", F.lit(True))
    joined = l.join(r, list(on), "full")
    side = (F.when(F.col("_in_left") & F.col("_in_right"), F.lit("both"))
            .when(F.col("_in_left"), F.lit("left")).otherwise(F.lit("right")))
    return joined.withColumn("side", side).drop("_in_left", "_in_right")


def sorted_multiset(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``key, name``: each key's non-null values sorted ascending, repeats kept.

    Values are first counted per (key, value) -- a partial aggregation, so a busy key
    sends one row per distinct value rather than one per occurrence -- and the list is
    rebuilt from the (value, count) pairs with ``array_repeat``.  Keys whose values are
    all null get an empty list.
    """
    counts = (df.where(F.col(key).isNotNull())
              .groupBy(key, value).agg(F.count(F.col(value)).alias("_n")))
    pairs = F.sort_array(F.collect_list(F.when(F.col("_n") > 0, F.struct(F.col(value).alias("v"), "_n"))))
    return (counts.groupBy(key).agg(pairs.alias("_p"))
            .select(key, F.flatten(F.transform("_p", lambda p: F.array_repeat(p["v"], p["_n"].cast("int"))))
                    .alias(name)))


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_name: str, right_name: str) -> DataFrame:
    """For each key on either side, the sorted lists of both sides' non-null values; empty
    when absent.

    Each side is reduced to one row per key (see :func:`sorted_multiset`) before the full
    join, so the join itself moves one row per key and side.
    """
    lg = sorted_multiset(left, key, left_value, left_name)
    rg = sorted_multiset(right, key, right_value, right_name)
    empty = F.array().cast(lg.schema[left_name].dataType)
    empty_r = F.array().cast(rg.schema[right_name].dataType)
    return (lg.join(rg, key, "full")
            .select(key, F.coalesce(left_name, empty).alias(left_name),
                    F.coalesce(right_name, empty_r).alias(right_name)))
