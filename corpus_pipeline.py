"""Prepare a training corpus: quality filter, near-duplicate removal, decontamination, secret removal, source mixing.

Each stage takes the documents its predecessor kept and returns documents with the same
columns; the last one repeats documents to the sources' target weights and numbers the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm import decontamination, mixing, quality, secrets, shingle_join
from tracklens.llm.storage import saved, split_by_ids, without_ids
from tracklens.sources.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of 0.3 or more."""
    model = quality.train(docs, quality.quality_labels(spark, sf_dir), ["n_chars"])
    return quality.accepted(docs, model, ["n_chars"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of similar texts, that with the smallest id; rows without an id stay.

    Rows are told apart by id and text, so one that shares its id with a near copy is judged by its own text.
    """
    groups = saved(shingle_join.similar_groups(docs).where("doc_id IS NOT NULL")
                   .select(F.xxhash64("doc_id", "text_hash").alias("row"), "representative"), "similar-groups")
    dropped = groups.where("NOT representative").select("row").distinct()
    repeated = groups.groupBy("row").count().where("count > 1").select("row")
    row = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", F.xxhash64("text")))
    rest, some = split_by_ids(docs, dropped.union(repeated), row)
    kept = some.select(F.struct(*docs.columns).alias("doc"), row.alias("row")).join(dropped, "row", "left_anti")
    return rest.unionByName(kept.where("row IS NOT NULL").dropDuplicates(["row"]).unionByName(kept.where("row IS NULL")).select("doc.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other numbers, names or units."""
    leaks = saved(decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return without_ids(docs, leaks).select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; ``n_chars`` follows the new text."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents to tempered source weights and shuffle them."""
    return mixing.replicate(docs, mixing.tempered_targets(docs))


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", remove_secrets),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
