"""Skew handling: find keys that hold a large share of the rows and salt work on them.

A single key (one shared test handset, one region, one audience) may hold a third of all
rows.  Aggregations absorb that through partial aggregation, but joins and per-key
ordered work would send the whole key to one task.  These helpers cut such keys into salted
sub-keys of about one task's share, while ordinary keys keep a single salt of 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hot_keys_from_counts(counts: DataFrame, keys: Sequence[str], count_col: str, parts: int | None = None) -> DataFrame:
    """``keys..., _salts`` for each key with more than 1 / ``parts`` of all rows.

    ``parts`` is the number of shuffle partitions unless given.  Fewer than ``parts`` keys can
    hold so much, so the table may be broadcast.  A key gets one salt per such share it holds.
    """
    parts = parts or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.col(count_col) * parts / counts.agg(F.sum(count_col)).scalar()
    return F.broadcast(counts.select(*keys, F.ceil(share).cast("int").alias("_salts")).where("_salts > 1"))


def hot_keys(df: DataFrame, keys: Sequence[str], parts: int | None = None) -> DataFrame:
    """Hot keys of ``df`` by row count (partially aggregated, so hot keys count cheaply)."""
    return hot_keys_from_counts(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")), keys, "_rows", parts)


def with_salt(df: DataFrame, keys: Sequence[str], hot: DataFrame, spread_by: Column) -> DataFrame:
    """Add ``_salt``: a hash of ``spread_by`` modulo the key's number of salts, 0 on ordinary keys."""
    salt = F.pmod(F.xxhash64(spread_by), F.coalesce("_salts", F.lit(1))).cast("int")
    return df.join(hot, list(keys), "left").withColumn("_salt", salt).drop("_salts")


def fan_out(df: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """Repeat each row of a hot key once per salt; other rows get salt 0.

    ``df`` must hold one row per key (a threshold or a lookup), so all copies together are at
    most twice the number of parts.
    """
    salts = F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)
    return df.join(hot, list(keys), "left").withColumn("_salt", F.explode(salts)).drop("_salts")


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: Sequence[str], spread_by: Column,
                 parts: int | None = None, how: str = "inner") -> DataFrame:
    """Join many ``rows`` per key to ``per_key`` (one row per key) with hot keys salted.

    No task receives all rows of a hot key: they are split by ``spread_by``, and the key's
    ``per_key`` row is repeated once per salt.  The result carries ``_salt``; aggregate by
    (keys, _salt) first, then keys.
    """
    hot = hot_keys(rows.select(*keys), keys, parts)
    return with_salt(rows, keys, hot, spread_by).join(fan_out(per_key, keys, hot), [*keys, "_salt"], how)
