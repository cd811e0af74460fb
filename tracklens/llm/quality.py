"""Document quality by a factorisation machine over words, text structure and metadata.

A factorisation machine scores all pairwise interactions of its features through a
low-rank vector per feature.  The sum-of-squares identity
``sum_{i<j} <v_i, v_j> x_i x_j = ((sum_i v_i x_i)^2 - sum_i (v_i x_i)^2) / 2``
makes that linear in the number of features.

Defined results: a null or empty text is scored from its structure features alone;
repeated rows are scored alike; an empty table gives an empty result; columns other than
the id, the text and the named metadata are ignored.  Training needs both labels; with
fewer, every document gets the share of label 1 seen (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.storage import held_out
from tracklens.llm.textops import Block, blocks, per_doc, words
from tracklens.sources.tables import read_table

#: Hashed features; the last ones hold structure statistics and metadata.
FEATURES = 1 << 17
STRUCTURE = 1 << 12
RANK = 8
#: Labelled documents used for training at most: the model is fitted on this bounded sample.
TRAINING_ROWS = 8_000

_BYTES = np.arange(256)
_KINDS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "space": np.isin(_BYTES, [9, 10, 11, 12, 13, 32]),
    "line": _BYTES == 10,
    "stop": np.isin(_BYTES, [33, 46, 63]),
    "comma": np.isin(_BYTES, [44, 58, 59]),
    "symbol": np.isin(_BYTES, [*b"#$%&*+/<=>@[\\]^_`{|}~"]),
    "wide": _BYTES >= 128,
}


def _structure(block: Block, found, metadata: list[np.ndarray]) -> np.ndarray:
    """Per document, one feature index for each binned statistic and each metadata value."""
    size = np.maximum(np.diff(block.bounds), 1)
    counts = np.diff(found.bounds)
    distinct = np.array([len(np.unique(found.hashes[a:b])) for a, b in zip(found.bounds[:-1], found.bounds[1:])])
    shares = [per_doc(kind[block.data], block.bounds) / size for kind in _KINDS.values()]
    shares.append(distinct / np.maximum(counts, 1))
    stats = [np.ceil(np.sqrt(np.clip(x, 0, 1)) * 24) for x in shares]
    stats.append(np.ceil(2 * np.log2(1 + counts)))
    stats.append(np.minimum(np.ceil(2 * size / np.maximum(counts, 1)), 63))
    bins = [s.astype(np.int64) % 64 + 64 * i for i, s in enumerate(stats)]
    for i, values in enumerate(metadata):
        bins.append(values % 64 + 64 * (len(stats) + i))
    return FEATURES - STRUCTURE + np.stack(bins, axis=1)


def _metadata(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Metadata columns (after id and text) as small codes: a number by its magnitude, else by its hash."""
    out = []
    for column in batch.columns[2:]:
        values = column.to_pylist()
        out.append(np.array([63 if v is None else int(2 * np.log2(1 + abs(v))) % 63 if isinstance(v, (int, float)) and np.isfinite(v)
                             else sum(str(v).encode()) % 63 for v in values], np.int64))
    return out


def features(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: first row, start of each document, feature indices and their values.

    Words weigh by the logarithm of their count, scaled to unit length per document, so
    long texts weigh as much as short ones.
    """
    metadata = _metadata(batch)
    for block in blocks(batch.column(1)):
        found = words(block)
        extra = _structure(block, found, [m[block.first:block.first + block.rows] for m in metadata])
        slots = (found.hashes % np.uint64(FEATURES - STRUCTURE)).astype(np.int64)
        keys, times = np.unique(found.doc * FEATURES + slots, return_counts=True)
        doc, slot, value = keys // FEATURES, keys % FEATURES, 1 + np.log(times)
        norm = np.sqrt(np.bincount(doc, value * value, block.rows))
        value = value / norm[doc]
        width = extra.shape[1]
        order = np.argsort(np.concatenate([doc, np.repeat(np.arange(block.rows), width)]), kind="stable")
        index = np.concatenate([slot, extra.ravel()])[order]
        weight = np.concatenate([value, np.full(extra.size, 1 / np.sqrt(width))])[order]
        starts = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=block.rows) + width)])
        yield block.first, starts, index, weight


class FactorisationMachine:
    """Weights of a binary factorisation machine; ``fit`` uses mini-batch AdaGrad on log loss."""

    def __init__(self, seed: int = 7):
        self.bias = 0.0
        self.linear = np.zeros(FEATURES, np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.02, (FEATURES, RANK)).astype(np.float32)

    def logits(self, starts: np.ndarray, index: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Scores of documents that all have at least one feature."""
        vx = self.factors[index] * value[:, None].astype(np.float32)
        sums = np.add.reduceat(vx, starts[:-1], axis=0)
        squares = np.add.reduceat(np.einsum("ij,ij->i", vx, vx), starts[:-1])
        linear = np.add.reduceat(self.linear[index] * value, starts[:-1])
        return self.bias + linear + 0.5 * (np.einsum("ij,ij->i", sums, sums) - squares)

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 12,
            batch: int = 128, rate: float = 0.6, decay: float = 1e-4, seed: int = 7) -> "FactorisationMachine":
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.bias = float(np.log(share / (1 - share)))
        if len(set(labels.tolist())) < 2:
            return self
        rng = np.random.default_rng(seed)
        seen_linear = np.full(FEATURES, 1e-3, np.float32)
        seen_factors = np.full((FEATURES, RANK), 1e-3, np.float32)
        for _ in range(passes):
            order = rng.permutation(len(rows))
            for at in range(0, len(order), batch):
                some = order[at:at + batch]
                index = np.concatenate([rows[i][0] for i in some])
                value = np.concatenate([rows[i][1] for i in some]).astype(np.float32)
                lengths = np.array([len(rows[i][0]) for i in some])
                starts = np.concatenate([[0], np.cumsum(lengths)])
                error = (1 / (1 + np.exp(-self.logits(starts, index, value))) - labels[some]).astype(np.float32)
                vx = self.factors[index] * value[:, None]
                sums = np.add.reduceat(vx, starts[:-1], axis=0)
                each = np.repeat(error, lengths) * value
                used, back = np.unique(index, return_inverse=True)
                slope = np.bincount(back, each) / len(some) + decay * self.linear[used]
                seen_linear[used] += slope ** 2
                self.linear[used] -= rate * slope / np.sqrt(seen_linear[used])
                pull = each[:, None] * (np.repeat(sums, lengths, axis=0) - vx)
                slope = np.stack([np.bincount(back, pull[:, k]) for k in range(RANK)], 1) / len(some) + decay * self.factors[used]
                seen_factors[used] += slope ** 2
                self.factors[used] -= 0.3 * rate * slope / np.sqrt(seen_factors[used])
                self.bias -= 0.1 * rate * float(error.mean())
        return self


def train(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), max_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on ``labels`` (doc_id, label), on a hash-ordered sample of at most ``max_rows`` of them."""
    sample = (labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
              .groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(0)
            inner = pa.RecordBatch.from_arrays(batch.columns[1:], batch.schema.names[1:])
            for first, starts, index, value in features(inner):
                yield pa.RecordBatch.from_arrays([
                    label.slice(first, len(starts) - 1),
                    pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(index, pa.int32())),
                    pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(value, pa.float32())),
                ], ["label", "index", "value"])

    # the sample's size is bounded by max_rows
    rows = (docs.select("doc_id", "text", *metadata).join(F.broadcast(sample), "doc_id")
            .select("label", "doc_id", "text", *metadata)
            .mapInArrow(encode, "label double, index array<int>, value array<float>")).toArrow()
    index = rows.column("index").to_pylist() if not rows.num_rows else [x.values.to_numpy() for x in rows.column("index")]
    value = [] if not rows.num_rows else [x.values.to_numpy() for x in rows.column("value")]
    return FactorisationMachine().fit(list(zip(index, value)), rows.column("label").to_numpy())


def score(docs: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = ()) -> DataFrame:
    """doc_id and the probability of label 1, for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, starts, index, value in features(batch):
                out = 1 / (1 + np.exp(-np.clip(shared.value.logits(starts, index, value), -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(out)), pa.array(out, pa.float64())],
                                                 ["doc_id", "score"])

    return docs.select("doc_id", "text", *metadata).mapInArrow(apply, "doc_id bigint, score double")


def quality_labels(spark: SparkSession, base: str, column: str = "quality", folds: int = 5) -> DataFrame:
    """Labels that training may see: those outside the held-out fold."""
    labels = read_table(spark, base, "labels")
    return labels.where(~held_out(F.col("doc_id"), folds)).select("doc_id", F.col(column).alias("label"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score (0 to 1) and predicted (score of 0.3 or more)."""
    docs = read_table(spark, base, "documents")
    model = train(docs, quality_labels(spark, base), ["n_chars"])
    return score(docs, model, ["n_chars"]).select(
        "doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def accepted(docs: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = (), least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights
    used = ["doc_id", "text", *metadata]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [shared.value.logits(starts, index, value) >= np.log(least / (1 - least))
                    for _, starts, index, value in features(batch.select(used))]
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))

    return docs.mapInArrow(keep, docs.schema)
