"""Streaming sources: table files landing in a folder, or a Kafka topic.

Both produce the same message columns (``topic, msg_key, value, kafka_partition,
msg_offset``) so that the streaming jobs do not depend on the transport.  The Kafka
source needs the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.sources.tables import SCHEMAS, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``base`` with its declared schema.

    A table stored as a folder is streamed as that folder (files added later are picked
    up); a table stored as one file is streamed from its parent folder filtered to it.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))


def kafka_stream(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "earliest") -> DataFrame:
    """Message columns from Kafka; ``starting_offsets`` is ``earliest`` or ``latest``."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select("topic", F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
                      F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"))
