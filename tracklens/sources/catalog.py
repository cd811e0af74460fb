"""Catalog tables: create, append, partitioned inserts and reads by name.

Tables are created with an explicit location in the shared work folder, so they survive
the loss of any executor and work the same with the in-memory or a Hive catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def append_to_table(df: DataFrame, name: str, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to table ``name``, creating it (as Parquet at ``path``) on first use."""
    writer = df.write.mode("append").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def create_partitioned_table(spark: SparkSession, name: str, columns_ddl: str, partition_col: str,
                             partition_type: str, path: str) -> None:
    """Create an empty Parquet table partitioned by one column."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}, {partition_col} {partition_type}) "
        f"USING parquet PARTITIONED BY ({partition_col}) LOCATION '{path}'")


def insert_dynamic_partitions(spark: SparkSession, df: DataFrame, name: str, columns: Sequence[str],
                              partition_col: str) -> None:
    """Append ``df``; each row goes to the partition named by its own ``partition_col``."""
    view = f"{name}_dynamic_src"
    df.createOrReplaceTempView(view)
    cols = ", ".join(columns)
    # large partitions are split and small ones merged, so that tasks don't each write a file per partition
    spark.sql(f"INSERT INTO {name} PARTITION ({partition_col}) SELECT /*+ REBALANCE({partition_col}) */ {cols}, {partition_col} FROM {view}")
    spark.catalog.dropTempView(view)


def insert_static_partition(spark: SparkSession, df: DataFrame, name: str, columns: Sequence[str],
                            partition_col: str, value: str) -> None:
    """Append ``df`` (which has no partition column) into the partition ``partition_col = value``."""
    view = f"{name}_static_src"
    df.createOrReplaceTempView(view)
    cols = ", ".join(columns)
    literal = value.replace("'", "''")
    spark.sql(f"INSERT INTO {name} PARTITION ({partition_col} = '{literal}') SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)
