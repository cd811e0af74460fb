"""Global positions and per-group ranks without funnelling all rows through one task.

A window with no ``partitionBy`` (or one whose groups are few and large, such as a
leaderboard per event name) makes Spark sort everything in a single task.  Instead we
range-partition on the order key, sort inside each partition, number rows locally, and
add the number of rows in all earlier partitions -- a small table with one row per
partition (or per partition and group), which has a proven size bound and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.session import work_path


def _partitions(df: DataFrame, n: int | None) -> int:
    return n or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _numbered(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, with ``_pid`` (partition) and
    ``_local`` (position inside it), written once to the shared work folder.

    Both the per-partition statistics and the rows themselves are then read from the
    same stored table, so they always agree -- even if a lost executor forces parts of
    the job to be recomputed.
    """
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_local", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_local", F.col("_local") - F.shiftleft(F.col("_pid").cast("long"), 33))
    spark = df.sparkSession
    path = work_path(spark, "ordered")
    ordered.write.parquet(path)
    return spark.read.parquet(path)


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` should be a total order; rows that tie on it must be identical, since
    their relative positions are then arbitrary.
    """
    ordered = _numbered(df, order, _partitions(df, partitions))
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
            .drop("_pid", "_local", "_offset"))


def group_ranks(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "rank",
                zero_based: bool = True, partitions: int | None = None) -> DataFrame:
    """Add ``name``: each row's rank within its (non-null) group by ``order`` (a total order).

    Rows are range-partitioned on ``(groups, order)`` and numbered inside each partition.
    A small statistics table with one row per (partition, group) -- at most
    partitions + groups rows -- holds each group's first local number and its rows in
    earlier partitions.  Joining it back on (partition, group) never concentrates a large
    group, and adaptive execution broadcasts it whenever it is small.
    """
    full_order = [*[F.col(g).asc_nulls_first() for g in groups], *order]
    ordered = _numbered(df, full_order, _partitions(df, partitions))
    stats = ordered.groupBy("_pid", *groups).agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    base = 0 if zero_based else 1
    return (ordered.join(stats, ["_pid", *groups])
            .withColumn(name, (F.col("_before") + F.col("_local") - F.col("_first") + F.lit(base)).cast("long"))
            .drop("_pid", "_local", "_first", "_before"))


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    name: str = "rn") -> DataFrame:
    """Rows ranked 1..n within each group (``row_number``); Spark limits each group inside
    every map partition before the shuffle, so only ``n`` rows per group and partition move."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
