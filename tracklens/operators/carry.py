"""Last and next known values along each key's rows, without one task per key.

A window over a key puts all its rows in one task, however many they are.  Here the rows are
range-partitioned by key and order instead, so a busy key is cut into many chunks.  Values are
carried inside each chunk, and from chunk to chunk by a table with one row per key and chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.session import work_path


def ordered_chunks(rows: DataFrame, key: str, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``rows`` with ``_chunk``: the number of the range of (``key``, ``order``) that holds the row.

    The numbers are stored with the rows, so they stay the same if a task is repeated.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = rows.repartitionByRange(n, key, *order).withColumn("_chunk", F.spark_partition_id())
    path = work_path(spark, "ordered-chunks")
    cut.write.parquet(path)
    return spark.read.schema(cut.schema).parquet(path)


def carry(chunks: DataFrame, key: str, order: Sequence[str], value: Column, name: str,
          backwards: bool = False, own: bool = False) -> DataFrame:
    """Add ``name``: the last non-null ``value`` of the key's earlier rows.

    ``backwards`` takes the next one of the later rows instead; ``own`` lets a row's own value
    count first.  ``order`` must be a total order of each key's rows.
    """
    rows = chunks.withColumn("_value", value)
    direction = [F.col(c).desc() if backwards else F.col(c).asc() for c in order]
    inside = Window.partitionBy(key, "_chunk").orderBy(*direction).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    rows = rows.withColumn("_inside", F.last("_value", ignorenulls=True).over(inside))

    pick = F.min_by if backwards else F.max_by
    edges = (chunks.withColumn("_value", value)
             .groupBy(key, "_chunk").agg(pick("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_edge")))
    along = F.col("_chunk").desc() if backwards else F.col("_chunk").asc()
    between = Window.partitionBy(key).orderBy(along).rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select(key, "_chunk", F.last("_edge", ignorenulls=True).over(between).alias("_before")).where("_before IS NOT NULL")
    return (rows.join(edges, [key, "_chunk"], "left")
            .withColumn(name, F.coalesce("_inside", "_before")).drop("_value", "_inside", "_before"))
