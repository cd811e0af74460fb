"""Hard negatives for contrastive training: rows of another label that are nearly as similar as a positive.

Similarity is the integer inner product of scaled vectors.  Both searches, for an anchor's best
rows of its own label and then for the best rows of other labels within a band below each of
those scores, run over the same index.  Rows are dealt into blocks by a hash, so every block
is a fair sample.  A block keeps its rows in buckets of similar length, each with the rows
sorted along every coordinate.  An anchor goes through the buckets from long to short:

- the worst score that it still needs, against the longest row of the bucket, gives the
  smallest cosine of interest; if no row can be long enough, the search ends there;
- that cosine bounds each coordinate of a wanted row.  The ranges of the anchor's largest
  coordinates are cut out of the sorted lists and intersected;
- what remains is compared exactly, which raises the score needed from then on.

Defined results: rows whose label or vector is null, or with a null or non-finite component,
take no part; vectors of different lengths aren't compared; of rows that share an id, the one
with the smallest label and vector counts; equal scores go by the smaller id; an anchor
without positives, and a positive without negatives in its band, give no rows; other columns
are ignored.  Inner products have to fit into 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.llm.storage import saved
from tracklens.operators.ranking import top_n_per_group

#: Rows of a block, anchors that meet it at a time, and coordinates whose ranges are intersected.
BLOCK_ROWS, BLOCK_ANCHORS, FOCUS = 10_000, 4_000, 3
#: Rows of a bucket are at least this share of its longest row, and at most so many.
LENGTH_SHARE, BUCKET_ROWS = 0.9, 2_500


class Bucket:
    """Rows of similar length with their sorted coordinates."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.vectors, self.ids, self.labels, self.longest = vectors, ids, labels, lengths[0]
        self.real = vectors.astype(np.float64)
        self.unit = self.real / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray | slice:
        """Rows that may reach ``cosine`` with the unit vector ``anchor``."""
        if cosine <= 0:
            return slice(None)
        angle, reach = np.arccos(np.clip(anchor[focus], -1, 1)), np.arccos(min(cosine, 1.0))
        low, high = np.cos(np.minimum(angle + reach, np.pi)) - 1e-9, np.cos(np.maximum(angle - reach, 0)) + 1e-9
        cuts = [(np.searchsorted(self.sorted[:, f], a), np.searchsorted(self.sorted[:, f], b, "right")) for f, a, b in zip(focus, low, high)]
        best = min(range(len(cuts)), key=lambda k: cuts[k][1] - cuts[k][0])
        if cuts[best][1] - cuts[best][0] == len(self.ids):
            return slice(None)
        rows = self.order[cuts[best][0]:cuts[best][1], focus[best]]
        part = self.unit[rows][:, focus]
        return rows[((part >= low) & (part <= high)).all(1)]

    def scores(self, anchor: np.ndarray, length: float, rows: np.ndarray | slice) -> np.ndarray:
        if length * self.longest < 2 ** 52:      # exact in double precision
            return (self.real[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return self.vectors[rows] @ anchor


def buckets(frame: pd.DataFrame) -> list[Bucket]:
    """The rows of a block (id, label, x), from long to short."""
    vectors, ids, labels = np.stack(frame["x"].to_numpy()).astype(np.int64), frame["id"].to_numpy(), frame["label"].to_numpy()
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    out, at = [], 0
    while at < len(order):
        end = int(np.searchsorted(-lengths[order], -LENGTH_SHARE * lengths[order[at]], "right"))
        some = order[at:min(end, at + BUCKET_ROWS)]
        out.append(Bucket(vectors[some], lengths[some], ids[some], labels[some]))
        at += len(some)
    return out


def best_rows(index: list[Bucket], anchor: np.ndarray, bands: np.ndarray, count: int,
              allowed: Callable[[Bucket], np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each band (lowest and highest score) the ``count`` best allowed rows: their ids and scores."""
    length = float(np.sqrt((anchor.astype(np.float64) ** 2).sum()))
    unit = anchor / max(length, 1e-300)
    focus = np.argsort(-np.abs(unit))[:FOCUS]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(bands)
    needed = bands[:, 0].astype(np.float64)
    for bucket in index:
        reach, least = length * bucket.longest, needed.min()
        if least > reach * (1 + 1e-9):
            break
        rows = bucket.candidates(unit, focus, least / reach * (1 - 1e-9) if least > 0 else 0.0) if len(focus) else slice(None)
        scores, ids = bucket.scores(anchor, length, rows), bucket.ids[rows]
        fits = allowed(bucket)[rows] & (scores >= least)
        scores, ids = scores[fits], ids[fits]
        for k, (low, high) in enumerate(bands):
            inside = (scores >= max(low, needed[k])) & (scores <= high)
            if inside.any():
                all_ids, all_scores = np.concatenate([found[k][0], ids[inside]]), np.concatenate([found[k][1], scores[inside]])
                top = np.lexsort((all_ids, -all_scores))[:count]
                found[k] = all_ids[top], all_scores[top]
                if len(top) == count:
                    needed[k] = all_scores[top[-1]]
    return found


def _meet(anchors: DataFrame, rows: DataFrame, keys: list[str], search: Callable, schema: str) -> DataFrame:
    """Apply ``search`` to every pair of a block of ``rows`` and a block of ``anchors`` with equal ``keys``."""
    def blocks(side: DataFrame, size: int, name: str) -> DataFrame:
        # only keys that fill more than a block are listed, so there are few
        return F.broadcast(side.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name)).where(F.col(name) > 1))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(row_blocks, keys, "left").join(anchor_blocks, keys, "left").na.fill(1, ["row_blocks", "anchor_blocks"])
                .withColumn(own, F.pmod(F.xxhash64("id"), f"{own}s").cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("row_blocks", "anchor_blocks"))

    row_blocks, anchor_blocks = blocks(rows, BLOCK_ROWS, "row_blocks"), blocks(anchors, BLOCK_ANCHORS, "anchor_blocks")
    every = [*keys, "row_block", "anchor_block"]
    asked, held = dealt(anchors, "anchor_block", "row_block"), dealt(rows, "row_block", "anchor_block")
    asked = asked.toDF(*asked.columns)  # new names for columns that both sides took from one table
    return asked.groupBy(*every).cogroup(held.groupBy(*every)).applyInPandas(search, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                   most_percent: int = 95, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score from ``vectors`` (vec_id, embedding, label).

    Every anchor is paired with its ``positives`` best rows of the same label.  Each pair gets the
    ``negatives`` best rows of other labels that score between the two percentages of the positive.
    """
    x = F.col("embedding").cast("array<double>")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull()
              & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    rows = (vectors.where(usable).select("vec_id", F.struct(F.col("label").cast("long").alias("label"), F.transform(x, lambda v: F.floor(v * scale)).alias("x"),
                                                            is_anchor.alias("anchor")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row"))
            .select(F.col("vec_id").alias("id"), "row.*", F.size("row.x").alias("width")))
    rows = saved(rows, "scaled-vectors")
    anchors = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")

    def own_label(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        index = buckets(held) if len(asked) and len(held) else []
        for anchor, vector in zip(asked["id"], asked["x"]) if index else ():
            ids, scores = best_rows(index, vector, np.array([[-np.inf, np.inf]]), positives, lambda b: b.ids != anchor)[0]
            out += [(anchor, i, s) for i, s in zip(ids, scores)]
        return pd.DataFrame(out, columns=["id", "positive", "score"])

    pairs = top_n_per_group(_meet(anchors, rows, ["width", "label"], own_label, "id bigint, positive bigint, score bigint"),
                            ["id"], [F.desc("score"), F.col("positive")], positives)
    # no score lies between the two percentages of a negative one
    asked = anchors.join(pairs.where("score >= 0").groupBy("id").agg(F.collect_list("positive").alias("positives"), F.collect_list("score").alias("scores")), "id")

    def other_labels(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        index = buckets(held) if len(asked) and len(held) else []
        for anchor, label, vector, ids, scores in zip(asked["id"], asked["label"], asked["x"], asked["positives"], asked["scores"]) if index else ():
            bands = np.stack([-(-least_percent * scores // 100), most_percent * scores // 100], 1)
            for positive, score, (rows, near) in zip(ids, scores, best_rows(index, vector, bands, negatives, lambda b: b.labels != label)):
                out += [(anchor, positive, score, r, n) for r, n in zip(rows, near)]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    asked = saved(asked, "positives")
    found = _meet(asked, rows, ["width"], other_labels,
                  "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return (top_n_per_group(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.col("negative_id")], negatives, "rank")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
