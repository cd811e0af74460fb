"""Audiences as exact, compressed id bitmaps and approximate distinct-count sketches.

An audience (the users who did something) is stored as rows ``(audience..., bucket, bitmap)``,
one for each run of 65,536 ids that has members.  A bitmap holds the members' lower 16 bits:
up to 4,095 of them as sorted two-byte numbers, more as 8 KB with one bit per id.  A rare
audience thus takes two bytes per member, a common one an eighth of a byte per id.

Set operations work bucket by bucket on the stored form, so counts over any number of users
never need the raw rows again, and no step ever holds more than a bucket of each audience.
Counting is a built-in expression; combining runs in numpy on batches of buckets.
``portable_bitmaps`` joins an audience's buckets into the 64-bit roaring format that other
systems read.

Sketches are Spark's HyperLogLog (``hll_sketch_agg``), mergeable with ``hll_union_agg``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Ids of a bucket, and bytes of a bitmap with one bit for each of them.
BUCKET_IDS, DENSE_BYTES = 65_536, 8_192
HLL_LG_K = 14


def bucket_of(id_col: Column | str) -> Column:
    """Number of the bucket that holds an id."""
    return F.shiftright(F.col(id_col) if isinstance(id_col, str) else id_col, 16)


def _pack(members: np.ndarray) -> bytes:
    """Bitmap of distinct, sorted lower halves."""
    if 2 * len(members) < DENSE_BYTES:
        return members.astype("<u2").tobytes()
    bits = np.zeros(BUCKET_IDS, bool)
    bits[members] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _unpack(bitmap: bytes | None) -> np.ndarray:
    """Sorted lower halves of a bitmap's members (null: none)."""
    data = bitmap or b""
    if len(data) < DENSE_BYTES:
        return np.frombuffer(data, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")).astype("<u2")


@F.pandas_udf(T.BinaryType())
def _packed(members: pd.Series) -> pd.Series:
    return members.map(lambda m: _pack(np.sort(np.asarray(m, np.int64))))


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _members(bitmaps: pd.Series) -> pd.Series:
    return bitmaps.map(lambda b: _unpack(b).astype(np.int32))


def _folded(on_bits: Callable, on_members: Callable) -> Callable[[Column], Column]:
    """A column function that folds an array of bitmaps of one bucket (null: empty) into one."""

    def fold(parts: Sequence[bytes | None]) -> bytes:
        parts = [p or b"" for p in parts]
        if all(len(p) == DENSE_BYTES for p in parts):
            dense = reduce(on_bits, [np.frombuffer(p, np.uint8) for p in parts])
            return _pack(_unpack(dense.tobytes()))
        return _pack(reduce(on_members, [_unpack(p) for p in parts]))

    @F.pandas_udf(T.BinaryType())
    def apply(lists: pd.Series) -> pd.Series:
        return lists.map(fold)

    return apply


any_of = _folded(np.bitwise_or, np.union1d)
all_of = _folded(np.bitwise_and, np.intersect1d)
odd_of = _folded(np.bitwise_xor, np.setxor1d)
first_without_others = _folded(lambda a, b: a & ~b, np.setdiff1d)


def build_bitmaps(df: DataFrame, groups: Sequence[str], id_col: str, keep_empty: bool = False) -> DataFrame:
    """``groups..., bucket, bitmap`` over the non-null ids of each group.

    With ``keep_empty`` a group whose ids are all null still gets one row (bucket null,
    empty bitmap), so that it counts as an audience of size 0.
    """
    if not keep_empty:
        df = df.where(F.col(id_col).isNotNull())
    lower = F.col(id_col).cast("long").bitwiseAND(F.lit(BUCKET_IDS - 1)).cast("int")
    return (df.select(*groups, bucket_of(id_col).alias("bucket"), lower.alias("_id")).distinct()
            .groupBy(*groups, "bucket").agg(_packed(F.collect_list("_id")).alias("bitmap")))


def member_count(bitmap: Column | str) -> Column:
    """Ids in a bitmap."""
    b = F.col(bitmap) if isinstance(bitmap, str) else bitmap
    return F.when(F.octet_length(b) < DENSE_BYTES, F.octet_length(b) / 2).otherwise(F.bitmap_count(b)).cast("long")


def count_members(bitmaps: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``groups..., users``: exact distinct ids per group (0 without any bitmap)."""
    return bitmaps.groupBy(*groups).agg(F.coalesce(F.sum(member_count("bitmap")), F.lit(0)).cast("long").alias("users"))


def union_bitmaps(bitmaps: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Union of all bitmaps per (groups, bucket).

    A bucket's bitmaps meet in one task, 8 KB each at most: unite very many groups by way of
    groups in between.
    """
    return bitmaps.groupBy(*groups, "bucket").agg(any_of(F.collect_list("bitmap")).alias("bitmap"))


def intersect_bitmaps(bitmaps: DataFrame, audience_col: str, n_audiences: int) -> DataFrame:
    """Intersection of the audiences' bitmaps per bucket; a bucket that an audience lacks has no members."""
    return (bitmaps.groupBy("bucket")
            .agg(F.collect_list("bitmap").alias("_all"), F.countDistinct(audience_col).alias("_n"))
            .where(F.col("_n") == n_audiences).select("bucket", all_of("_all").alias("bitmap")))


def audience_pairs(bitmaps: DataFrame, audience_col: str, a: str, b: str) -> DataFrame:
    """``bucket, a, b``: the bitmaps of two audiences side by side, null where one has no members."""
    side = lambda name: F.max(F.when(F.col(audience_col) == name, F.col("bitmap")))
    return bitmaps.groupBy("bucket").agg(side(a).alias("a"), side(b).alias("b"))


def member_ids(bucket: Column | str, bitmap: Column | str) -> Column:
    """Array of the ids held by one bucket's bitmap (at most 65,536), ascending."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    return F.transform(_members(F.col(bitmap) if isinstance(bitmap, str) else bitmap), lambda m: F.shiftleft(b, 16) + m)


def explode_members(bitmaps: DataFrame, groups: Sequence[str] = (), id_name: str = "user_id") -> DataFrame:
    """One row per id held by the bitmaps: ``groups..., id_name``."""
    return bitmaps.select(*groups, F.explode(member_ids("bucket", "bitmap")).alias(id_name))


def _portable(buckets: np.ndarray, bitmaps: Sequence[bytes]) -> bytes:
    """64-bit roaring bytes of buckets in unsigned order, all with members."""
    upper = buckets >> np.uint64(16)
    starts = np.flatnonzero(np.concatenate([[True], upper[1:] != upper[:-1]])) if len(upper) else []
    out = [np.array([len(starts)], "<u8").tobytes()]
    for start, end in zip(starts, [*starts[1:], len(upper)]):
        members = [_unpack(b) for b in bitmaps[start:end]]
        # exactly 4,096 members are written as numbers in this format
        content = [m.tobytes() if len(m) <= 4096 else bytes(b) for m, b in zip(members, bitmaps[start:end])]
        sizes = np.array([len(m) for m in members])
        header = np.stack([buckets[start:end] & np.uint64(0xFFFF), (sizes - 1).astype(np.uint64)], 1).astype("<u2")
        offsets = 8 + 8 * len(members) + np.cumsum([0, *(len(c) for c in content[:-1])])
        out += [np.array([upper[start]], "<u4").tobytes(), np.array([12346, len(members)], "<u4").tobytes(), header.tobytes(),
                offsets.astype("<u4").tobytes(), *content]
    return b"".join(out)


@F.pandas_udf(T.BinaryType())
def _portable_column(rows: pd.Series) -> pd.Series:
    def joined(parts: Sequence[dict]) -> bytes:
        buckets = np.array([p["bucket"] for p in parts], np.int64).view(np.uint64) & np.uint64((1 << 48) - 1)
        order = np.argsort(buckets)
        return _portable(buckets[order], [parts[i]["bitmap"] for i in order])

    return rows.map(joined)


def portable_bitmaps(bitmaps: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``groups..., users, bitmap``: each audience as one 64-bit roaring bitmap (ids read as unsigned).

    One row then holds a whole audience, as the format demands: an eighth of a byte per id where it is dense.
    """
    rows = F.collect_list(F.when(F.octet_length("bitmap") > 0, F.struct("bucket", "bitmap")))
    return bitmaps.groupBy(*groups).agg(F.sum(member_count("bitmap")).alias("users"), _portable_column(rows).alias("bitmap"))


def daily_sketches(df: DataFrame, groups: Sequence[str], value_col: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """``groups..., sketch``: one HyperLogLog sketch of the distinct values per group."""
    return df.groupBy(*groups).agg(F.hll_sketch_agg(F.col(value_col), lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``groups..., sketch``: union of the sketches per group (order does not matter)."""
    return sketches.groupBy(*groups).agg(F.hll_union_agg("sketch").alias("sketch"))
