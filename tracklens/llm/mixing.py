"""Mixing sources to target weights by Poisson replication.

Each document is repeated a random number of times with the mean that brings its source to
its target share: 0 copies drop it, 2 repeat it.  The number comes from inverting the
Poisson distribution at a uniform number hashed from the document's id, so a rerun, a lost
executor or another partitioning gives the same mixture.  The copies are then dealt out
and ordered by hash, which shuffles the whole corpus.

Defined results: a null source is a source of its own; empty and null texts count as one
character; rows repeated under one id get the same number of copies; an empty table gives
an empty result; other columns are carried along.  Sources without a target weight get none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.storage import saved
from tracklens.sources.tables import read_table


def uniform(*key: Column) -> Column:
    """A number in [0, 1) hashed from ``key``."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) * F.lit(2.0 ** -53)


def tempered_targets(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weights (source, weight) proportional to each source's size to the power ``exponent``.

    1 keeps the sources as they are, 0 gives all the same weight.
    """
    return source_sizes(docs).select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def source_sizes(docs: DataFrame) -> DataFrame:
    size = F.greatest(F.length(F.coalesce("text", F.lit(""))), F.lit(1)).cast("double")
    return docs.groupBy("source").agg(F.sum(size).alias("size"))


def repetition_rates(docs: DataFrame, targets: DataFrame, epochs: float = 1.0) -> DataFrame:
    """(source, rate, steps): the mean number of copies, and the Poisson distribution function at 0, 1, 2, ..."""
    sizes = source_sizes(docs).alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")), "left")
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    totals = sizes.agg(F.sum("size").alias("all_size"), F.sum(weight).alias("all_weight"))
    rates = sizes.join(F.broadcast(totals)).select(  # totals is one row
        F.col("s.source").alias("source"),
        F.coalesce(F.try_divide(epochs * F.col("all_size") * weight, F.col("all_weight") * F.col("size")), F.lit(0.0)).alias("rate"))
    # terms are built from their logarithms, so that high rates don't underflow
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 20).cast("int")
    first = F.struct((-F.col("rate")).alias("log"), F.exp(-F.col("rate")).alias("sum"), F.array(F.exp(-F.col("rate"))).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.ln("rate") - F.ln(k.cast("double"))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    steps = F.when(F.col("rate") > 0, F.aggregate(F.sequence(F.lit(1), last), first, add, lambda s: s["steps"]))
    return rates.withColumn("steps", F.coalesce(steps, F.array(F.lit(1.0))))


def replicate(docs: DataFrame, targets: DataFrame, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """``docs`` repeated to the target weights and shuffled, with ``copy`` numbering each document's copies from 0.

    ``epochs`` is the size of the result relative to ``docs``.  A column ``copy`` of ``docs`` is
    replaced; all others stay, whatever their names.
    """
    # written first: Spark then knows how few sources there are and sends them to the documents, not the reverse
    rates = saved(repetition_rates(docs, targets, epochs).select("source", "steps"), "repetition-rates")
    kept = docs.select(F.struct(*[c for c in docs.columns if c != "copy"]).alias("doc"))
    copies = F.size(F.filter("steps", lambda p: p <= uniform(F.col("doc.doc_id"), F.lit(seed))))
    repeated = (kept.join(rates, F.col("doc.source").eqNullSafe(F.col("source"))).select("doc", copies.alias("copies")).where("copies > 0")
                .select("doc", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")))
    placed = repeated.withColumn("place", F.xxhash64("doc.doc_id", "copy", F.lit(seed + 1)))
    return placed.repartition("place").sortWithinPartitions("place").select("doc.*", "copy")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents mixed to tempered source weights (square root of each source's size), at the corpus's own size."""
    docs = read_table(spark, base, "documents")
    return replicate(docs, tempered_targets(docs))
