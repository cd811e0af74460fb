"""Input preparation shared by the jobs over the app log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.columns import has_text
from tracklens.sources.tables import read_table


def app_log(spark: SparkSession, base: str) -> DataFrame:
    """The raw app log with its declared schema."""
    return read_table(spark, base, "app_log")


def device_rows(log: DataFrame, require_ts: bool = True) -> DataFrame:
    """Rows of devices with a usable id (non-null, not blank) and, by default, a client time."""
    rows = log.where(has_text("device_id"))
    if require_ts:
        rows = rows.where(F.col("ts").isNotNull())
    return rows


def distinct_events(log: DataFrame, *cols: str) -> DataFrame:
    """One row per log_id, projected to ``cols``.

    Resent events are exact copies, so any projection is a function of log_id and a
    plain ``distinct`` over the projection (which hashes on all its columns, log_id
    included) removes the copies without concentrating a busy device in one task.
    """
    wanted = ["log_id", *[c for c in cols if c != "log_id"]]
    return log.select(*wanted).distinct()
