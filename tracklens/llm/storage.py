"""Intermediate tables in the folder that the whole cluster shares, and bounded broadcast filters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps neither recompute it nor depend on lost executors."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a row belongs to the fold that training never sees (by CRC-32 of the id's text)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


class HashFilter:
    """A bitmap of the hashes seen, of a fixed size whatever the data.

    ``maybe`` is true for every hash that was put in and for few others, as long as the
    bitmap is not crowded.  A crowded one lets more pass, which costs time, never results:
    callers still join exactly.
    """

    def __init__(self, hashes: DataFrame, bits: int = 23):
        """``hashes``: one BIGINT column."""
        self.shift = 64 - bits
        name = hashes.columns[0]
        slot = F.shiftrightunsigned(F.col(name), self.shift)
        rows = (hashes.where(F.col(name).isNotNull())
                .groupBy(F.shiftright(slot, 15).alias("bucket"))
                .agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32767))).alias("bitmap")).toLocalIterator())
        self.bitmap = np.zeros(1 << (bits - 3), np.uint8)
        for bucket, bitmap in rows:
            self.bitmap[bucket * 4096:(bucket + 1) * 4096] = np.frombuffer(bitmap, np.uint8)

    def maybe(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes.view(np.uint64) >> np.uint64(self.shift)
        return (self.bitmap[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def split_by_ids(docs: DataFrame, ids: DataFrame, key: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """``docs`` cut in two: rows whose ``key`` (doc_id) is surely not in ``ids`` (one BIGINT column), and the few that may be.

    Only the second part needs a join, so most texts are never shuffled.
    """
    key = F.col("doc_id") if key is None else key
    listed = HashFilter(ids.select(F.xxhash64(ids.columns[0])), bits=24)

    @F.pandas_udf("boolean")
    def maybe(key: pd.Series) -> pd.Series:
        return pd.Series(listed.maybe(key.to_numpy(np.int64)))

    mark = maybe(F.xxhash64(key))
    return docs.where(~mark), docs.where(mark)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids``."""
    ids = ids.toDF("doc_id")
    rest, some = split_by_ids(docs, ids)
    return rest.unionByName(some.join(ids, "doc_id", "left_anti"))
