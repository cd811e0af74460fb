"""Removing byte strings of a given length that occur more than once, by a depth-limited radix sort.

Sorting all suffixes of a corpus only as deep as ``length`` bytes puts equal windows next to
each other, and groups of equal windows are exactly the repeated ones.  The sort goes from
the most significant digit to finer ones, and every pass drops the windows whose digit
occurs once, so later digits are only formed where a repeat is still possible:

1. the smallest hash among the ``GRAM``-byte strings inside a window.  Neighbouring windows
   mostly share it, so one digit stands for a run of windows;
2. the bytes that ``STRIDE`` neighbouring windows have in common;
3. all bytes of those neighbouring windows: if that longer string repeats, so do they all;
4. the window itself, where the neighbours differ, which is at the ends of a repeat.

Between passes, a bitmap of fixed size tells tasks which digits may be repeated.  It only
saves work: passes 3 and 4 compare full hashes with each other.  In pass 4, one example
stands for all equal groups of pass 3.

Defined results: a null text is empty; texts shorter than ``length`` keep everything; a
repeated row repeats all its windows; matches never cross documents; an empty table gives
an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.storage import HashFilter, saved
from tracklens.llm.textops import ByteHashes, Block, blocks, mix
from tracklens.sources.tables import read_table

LENGTH = 400
GRAM = 32
STRIDE = 16
#: Positions handled at a time when looking for the smallest hash of each window.
SEGMENT = 1 << 22
_PLACE = np.uint64((1 << 24) - 1)


def _leaders(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, the position of the smallest (the first of equal ones)."""
    out = []
    for at in range(0, len(hashes) - width + 1, SEGMENT):
        part = hashes[at:at + SEGMENT + width - 1]
        key = (part & ~_PLACE) | np.arange(len(part), dtype=np.uint64)
        pad = -len(key) % width
        rows = np.concatenate([key, np.full(pad, ~np.uint64(0))]).reshape(-1, width)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(part) - width + 1
        out.append(at + (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & _PLACE).astype(np.int64))
    return np.concatenate(out)


class Windows:
    """The windows of a block of documents, in runs that share their first digit."""

    def __init__(self, block: Block, length: int):
        self.block, self.length, self.hashes = block, length, ByteHashes(block.data)
        n = len(block.data)
        self.leader = self.low = self.high = self.doc = np.zeros(0, np.int64)
        if n < length:
            return
        leader = _leaders(self.hashes.of(np.arange(n - GRAM + 1), GRAM), length - GRAM + 1)
        doc = np.repeat(np.arange(block.rows), np.diff(block.bounds))[:len(leader)]
        inside = np.arange(len(leader)) + length <= block.bounds[doc + 1]
        change = np.flatnonzero(np.concatenate([[True], (leader[1:] != leader[:-1]) | (inside[1:] != inside[:-1]) | (doc[1:] != doc[:-1])]))
        change = np.concatenate([change, [len(leader)]])
        good = inside[change[:-1]]
        self.low, self.high = change[:-1][good], change[1:][good] - 1      # first and last window of each run
        self.leader, self.doc = leader[self.low], doc[self.low]

    def first_digits(self) -> np.ndarray:
        return mix(self.hashes.of(self.leader, GRAM))

    def neighbours(self, first: HashFilter) -> dict[str, np.ndarray]:
        """Groups of ``STRIDE`` windows, aligned to their leader, of the runs whose first digit may repeat."""
        run = np.flatnonzero(first.maybe(self.first_digits()))
        low, high = (self.leader[run] - self.high[run]) // STRIDE, (self.leader[run] - self.low[run]) // STRIDE
        count = high - low + 1
        run = np.repeat(run, count)
        step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        last = self.leader[run] - step * STRIDE                           # start of the last window of the group
        start, doc = last - STRIDE + 1, self.doc[run]
        whole = (start >= self.block.bounds[doc]) & (last + self.length <= self.block.bounds[doc + 1])
        return {"run": run, "start": start, "last": last, "doc": doc, "whole": whole, "step": step.astype(np.uint64),
                "common": mix(self.hashes.of(last, self.length - STRIDE + 1) + step.astype(np.uint64))}

    def spans(self, groups: dict[str, np.ndarray]) -> np.ndarray:
        """Hash of all bytes of each whole group."""
        return mix(self.hashes.of(groups["start"], self.length + STRIDE - 1) + groups["step"])


def _scan(docs: DataFrame, length: int, emit, schema: str) -> DataFrame:
    """Run ``emit`` on the windows of every block of ``docs`` (row, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                columns = emit(Windows(block, length), batch.column(0).slice(block.first, block.rows).to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in schema.split(", ")])

    return docs.select("row", "text").mapInArrow(run, schema)


def _repeated(hashes: DataFrame) -> DataFrame:
    name = hashes.columns[0]
    return hashes.groupBy(name).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(name)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(row, start, end): byte ranges of ``docs`` (row, text) covered by repeated windows; they may overlap."""
    signed = lambda x: x.view(np.int64)
    first = HashFilter(_repeated(_scan(docs, length, lambda w, _: [signed(w.first_digits())], "digit bigint")), bits=26)
    common = HashFilter(_repeated(_scan(docs, length, lambda w, _: [signed(w.neighbours(first)["common"])], "digit bigint")), bits=26)

    def place(w: Windows, g: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
        return mix(rows[g["doc"]].view(np.uint64) * np.uint64(31) + (g["last"] - w.block.bounds[g["doc"]]).astype(np.uint64))

    def chosen(w: Windows, keep) -> dict[str, np.ndarray]:
        g = w.neighbours(first)
        g = {k: v[common.maybe(g["common"])] for k, v in g.items()}
        kept = keep(g)
        return {k: v[kept] for k, v in g.items()}

    def groups(w: Windows, rows: np.ndarray) -> list[np.ndarray]:
        g = chosen(w, lambda g: slice(None))
        own = place(w, g, rows)
        digit = own.copy()                          # a group cut off by its document's ends equals no other
        digit[g["whole"]] = w.spans({k: v[g["whole"]] for k, v in g.items()})
        return [signed(digit), signed(g["common"]), signed(own), rows[g["doc"]], g["start"] - w.block.bounds[g["doc"]]]

    found = saved(_scan(docs, length, groups, "digit bigint, common bigint, place bigint, row bigint, start bigint"), "window-groups")
    # groups with the same common bytes fall into variants; between variants, single windows may still be equal
    variants = saved(found.groupBy("common", "digit").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("place")), "group-variants")
    several = variants.groupBy("common").count().where("count > 1").select("common")
    examples = HashFilter(variants.join(several, "common").select("place"), bits=26)

    def single_windows(w: Windows, rows: np.ndarray) -> list[np.ndarray]:
        g = chosen(w, lambda g: examples.maybe(place(w, g, rows)))
        low, high = np.maximum(g["start"], w.low[g["run"]]), np.minimum(g["last"], w.high[g["run"]])
        count = high - low + 1
        start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        doc = np.repeat(g["doc"], count)
        return [signed(mix(w.hashes.of(start, length))), rows[doc], start - w.block.bounds[doc]]

    singles = saved(_scan(docs, length, single_windows, "digit bigint, row bigint, start bigint"), "single-windows")
    ranges = [some.join(again, "digit").select("row", "start", (F.col("start") + size).alias("end"))
              for some, again, size in ((found, variants.where("n > 1").select("digit"), length + STRIDE - 1), (singles, _repeated(singles.select("digit")), length))]
    return ranges[0].unionByName(ranges[1])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the kept bytes' text.

    ``kept`` is null where nothing was removed.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    ranges = saved(repeated_spans(docs, length).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("ranges")), "repeated-ranges")
    listed = HashFilter(ranges.select(F.xxhash64("row")), bits=24)

    @F.pandas_udf("boolean")
    def maybe(key: pd.Series) -> pd.Series:
        return pd.Series(listed.maybe(key.to_numpy(np.int64)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int32)
                # groups of windows that a repeated row's ends cut off reach beyond them
                np.add.at(change, ranges.values.field("start").to_numpy().clip(0, len(data)), 1)
                np.add.at(change, ranges.values.field("end").to_numpy().clip(0, len(data)), -1)
                gone = np.cumsum(change)[:-1] > 0
                kept = data[~gone].tobytes()
                out.append((int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])).sum()), hashlib.sha256(kept).hexdigest(), kept))
            removed, spans, digest, kept = zip(*out) if out else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                                              pa.array(digest, pa.string()), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    sized = docs.withColumn("n_bytes", F.octet_length("text").cast("long"))
    mark = maybe(F.xxhash64("row"))
    untouched = lambda df: df.select("doc_id", "n_bytes", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
                                     F.sha2("text", 256).alias("kept_sha256"), F.lit(None).cast("binary").alias("kept"))
    some = sized.where(mark).join(ranges, "row", "left")
    cleaned = some.where("ranges IS NOT NULL").select("doc_id", "n_bytes", "text", "ranges").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
    return untouched(sized.where(~mark)).unionByName(untouched(some.where("ranges IS NULL"))).unionByName(cleaned)


def unrepeated_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents without their repeated 400-byte strings: sizes and a digest of what stays."""
    return remove_repeats(read_table(spark, base, "documents")).drop("kept").withColumn("n_kept", F.col("n_bytes") - F.col("n_removed"))
