"""Ordered conversion funnels.

A funnel is a list of step conditions.  A key (a device, or a device within a day or a
province) reaches depth k when steps 1..k occur in that order as a subsequence of its
events ordered by an explicit total order, with any gaps and no time limit.

The greedy rule "take the earliest step-1 event, then the earliest step-2 event after
it, and so on" finds the deepest subsequence.  We evaluate it as one aggregation per
step instead of collecting each key's events into one list:

* level 1 is ``min(order)`` over step-1 events per key (partial aggregation, so a key
  holding a third of all rows costs nothing special);
* level k joins the step-k events to level k-1's single threshold per key and takes the
  ``min(order)`` above it.  Keys that hold many events are salted for that join, so no
  task has to handle all events of one key.

Copies of an event do not change any minimum, so no de-duplication pass is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.operators import skew
from tracklens.session import work_path


@dataclass(frozen=True)
class StepRule:
    """One funnel step: an exact event name, optionally with a rule on a ``properties`` field.

    ``contains`` is a case-sensitive substring test and ``prefix`` a starts-with test; a
    null struct or field never matches.
    """

    event: str
    field: str | None = None
    contains: str | None = None
    prefix: str | None = None

    def condition(self, event_col: str = "event_id", props_col: str = "properties") -> Column:
        cond = F.col(event_col) == F.lit(self.event)
        if self.field is not None:
            value = F.col(f"{props_col}.{self.field}")
            if self.contains is not None:
                cond = cond & value.contains(self.contains)
            if self.prefix is not None:
                cond = cond & value.startswith(self.prefix)
            if self.contains is None and self.prefix is None:
                cond = cond & value.isNotNull()
        return F.coalesce(cond, F.lit(False))


# The standard purchase funnel: search for "YLoo", add a product whose id starts with 9
# to the cart, submit an order.
PURCHASE_FUNNEL: tuple[StepRule, ...] = (
    StepRule("search", field="keywords", contains="YLoo"),
    StepRule("addCart", field="product_id", prefix="9"),
    StepRule("submitOrder"),
)


def step_levels(events: DataFrame, keys: Sequence[str], order: Sequence[str], steps: Sequence[Column],
                parts: int | None = None, materialize: bool = True) -> DataFrame:
    """One row per (key, step reached): ``keys..., step INT, reached_at STRUCT(order...)``.

    ``steps`` are boolean columns over ``events``; one event may satisfy several steps.
    Rows whose order columns are null must be removed by the caller.  Keys with more than
    1 / ``parts`` of the rows are salted (by default, of the shuffle partitions).

    The step-matching rows (keys, order and flags only) are read by every level.  With
    ``materialize`` they are written once as a Parquet table in the shared checkpoint
    folder, so the raw events are scanned once and the lineage is cut; pass ``False``
    when ``events`` is already a stored, narrow table.
    """
    keys = list(keys)
    flags = [F.coalesce(c, F.lit(False)).alias(f"_s{i}") for i, c in enumerate(steps, 1)]
    matching = (events
                .select(*[F.col(k) for k in keys], F.struct(*order).alias("_at"), *flags)
                .where(reduce(lambda a, b: a | b, [F.col(f"_s{i}") for i in range(1, len(steps) + 1)])))
    if materialize:
        path = work_path(events.sparkSession, "funnel-matching")
        matching.write.mode("errorifexists").parquet(path)
        matching = events.sparkSession.read.parquet(path)

    # One aggregation gives level 1 (earliest step-1 event) and the row count used to
    # pick the keys worth salting.
    per_key = matching.groupBy(*keys).agg(F.min(F.when(F.col("_s1"), F.col("_at"))).alias("_at"),
                                          F.count(F.lit(1)).alias("_rows"))
    hot = skew.hot_keys_from_counts(per_key, keys, "_rows", parts)
    salted = skew.with_salt(matching, keys, hot, F.col("_at"))

    level = per_key.where(F.col("_at").isNotNull()).select(*keys, "_at")
    levels = [level.withColumn("step", F.lit(1))]
    for i in range(2, len(steps) + 1):
        thresholds = skew.fan_out(level, keys, hot).withColumnRenamed("_at", "_prev")
        candidates = (salted.where(F.col(f"_s{i}")).select(*keys, "_salt", "_at")
                      .join(thresholds, [*keys, "_salt"])
                      .where(F.col("_at") > F.col("_prev")))
        level = (candidates.groupBy(*keys, "_salt").agg(F.min("_at").alias("_at"))
                 .groupBy(*keys).agg(F.min("_at").alias("_at")))
        levels.append(level.withColumn("step", F.lit(i)))
    out = reduce(DataFrame.unionByName, levels)
    return out.select(*keys, F.col("step").cast("int").alias("step"), F.col("_at").alias("reached_at"))


def funnel_depth(events: DataFrame, keys: Sequence[str], order: Sequence[str], steps: Sequence[Column],
                 **kwargs) -> DataFrame:
    """Per key with depth >= 1: ``keys..., depth INT``."""
    levels = step_levels(events, keys, order, steps, **kwargs)
    return levels.groupBy(*keys).agg(F.max("step").cast("int").alias("depth"))


def funnel_counts(events: DataFrame, keys: Sequence[str], order: Sequence[str], steps: Sequence[Column],
                  group: Sequence[str] = (), **kwargs) -> DataFrame:
    """Keys that reached at least each step: ``group..., step INT, devices BIGINT``.

    ``group`` must be a subset of ``keys`` (for example the day of a (day, device) key).
    Steps nobody reached have no row.
    """
    levels = step_levels(events, keys, order, steps, **kwargs)
    return (levels.groupBy(*group, "step").agg(F.count(F.lit(1)).alias("devices"))
            .select(*group, F.col("step").cast("int"), F.col("devices").cast("long")))
