"""Connected components of a link table, without ever holding it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of ``links`` (two BIGINT columns); the component is its smallest id.

    Alternates two steps until nothing changes.  Each node first hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows.  Links turn into
    stars around the smallest ids in a logarithmic number of rounds.  Minima are
    aggregated before the shuffle, so a node with very many links is no bottleneck.
    """
    a, b = links.columns
    links = saved(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    while True:
        # done when every node has one link, to a node that has none
        ends = links.select("u", F.lit(1).alias("from"), F.lit(0).alias("to")).unionAll(links.select("v", F.lit(0), F.lit(1)))
        tangled = ends.groupBy("u").agg(F.sum("from").alias("from"), F.max("to").alias("to")).where("from + to > 1")
        if tangled.isEmpty():
            return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(links.select("v", "v").distinct())
        both = links.unionAll(links.select("v", "u").toDF("u", "v"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = saved(small.unionAll(least.toDF("u", "v")).distinct(), "links")
