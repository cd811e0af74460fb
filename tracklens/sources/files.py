"""File sources and sinks: text lines, delimited text, CSV, JSON lines and Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder: column ``value``."""
    return spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Headerless delimited text split by position, with no quoting and white space kept."""
    return (spark.read.schema(schema)
            .option("sep", sep).option("quote", "").option("header", "false")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header line and declared column types."""
    return spark.read.schema(schema).option("header", "true").option("enforceSchema", "false").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line; an existing folder is an error (each run writes a new one)."""
    df.write.mode("errorifexists").option("header", "true").csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines with a declared schema, or with one inferred from the data when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line; null fields are omitted."""
    df.write.mode("errorifexists").json(path)


def write_delimited(df: DataFrame, path: str, cols: Sequence[str] | None = None, sep: str = ",") -> None:
    """Write ``cols`` as separator-joined text lines, one file per partition.

    Nulls are written as empty fields so that positions never shift; values are written
    as stored (no quoting, white space kept).
    """
    cols = list(cols or df.columns)
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def parquet_roundtrip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back with the written schema."""
    write_parquet(df, path)
    return read_parquet(spark, path, df.schema)
