"""Declared schemas of the analytics tables and a reader that applies them.

Reading with a declared schema (rather than trusting whatever a file carries) keeps every
job's input types stable and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PROPERTIES = T.StructType([
    T.StructField("keywords", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("page_id", T.StringType()),
    T.StructField("account", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    # one row per client event as received; resent events are exact copies
    "app_log": T.StructType([
        T.StructField("log_id", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("properties", PROPERTIES),
        T.StructField("os", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("recv_time", T.TimestampType()),
    ]),
    # administrative areas with a reference point
    "places": T.StructType([
        T.StructField("place_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("bd09_lat", T.DoubleType()),
        T.StructField("bd09_lng", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "app_users": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("register_date", T.DateType()),
    ]),
    "user_contacts": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("phone", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    # activity intervals [start_date, end_date); 9999-12-31 marks an open interval
    "device_history": T.StructType([
        T.StructField("device_id", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]),
    "feature_vectors": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("facevalue", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
    ]),
    "payroll": T.StructType([
        T.StructField("pay_id", T.LongType()),
        T.StructField("emp_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("dept", T.StringType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("pay_month", T.StringType()),
    ]),
    # a message log as delivered to a consumer
    "stream_messages": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("produced_at", T.TimestampType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base``, with its declared schema if it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))
