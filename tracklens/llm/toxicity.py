"""Toxic spans and document scores from a linear-chain conditional random field.

Each word is tagged toxic or not.  The field scores a tagging by weights of the word, its
first letters and its two neighbours plus weights of tag pairs; forward-backward gives every word's
marginal probability.  A document's score is a logistic function of its expected number
of toxic words, their share of the text and the most certain one.

Token labels come from labelled documents: inside a toxic document, the words and
word beginnings that occur in toxic documents far more often than in clean ones are the
toxic tokens.

Defined results: a null or empty text has no words, hence no spans and the lowest score;
repeated rows are scored alike; an empty table gives an empty result; other columns are
ignored.  Without toxic training documents every word is clean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.quality import quality_labels
from tracklens.llm.storage import held_out
from tracklens.llm.textops import BLOCK_BYTES, PUNCTUATION, blocks, prefixes, words
from tracklens.sources.tables import read_table

#: Hashed features of each kind: the word itself, its beginning, the word before, the word after.
FEATURES = 1 << 18
#: Labelled documents used for training at most: the model is fitted on this bounded sample.
TRAINING_ROWS = 6_000
#: Words in a lane of the forward-backward sweeps.
LANE = 128
#: Bytes of a word's beginning.
PREFIX = 4


def marginals(emission: np.ndarray, starts: np.ndarray, pairs: np.ndarray, with_pairs: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains laid end to end.

    ``emission`` is each word's log odds of tag 1, ``starts`` marks each chain's first
    word, ``pairs[i, j]`` is the log weight of tag j after tag i.  Returns each word's
    probability of tag 1, and (``with_pairs``) the summed probabilities of the four tag pairs.

    The stream is cut into equal lanes that advance together.  The first sweep multiplies
    up each lane's 2x2 transfer matrix, a short loop carries the state from lane to lane,
    and two more sweeps fill in the messages: the result is exact, wherever lanes are cut.
    """
    n = len(emission)
    lanes = max(1, -(-n // LANE))
    pad = lanes * LANE - n
    e = np.exp(np.clip(np.concatenate([emission, np.zeros(pad)]), -15, 15)).reshape(lanes, LANE).T.copy()
    s = np.concatenate([starts, np.ones(pad, bool)]).reshape(lanes, LANE).T.copy()
    step = np.where(s[:, None, None, :], 1.0, np.exp(pairs)[None, :, :, None])  # a chain's start ignores what came before
    step[:, :, 1, :] *= e[:, None, :]
    # lane products: product[i, j] leads from tag i before the lane to tag j at its end
    product = step[0].copy()
    for t in range(1, LANE):
        product = product[:, :1] * step[t, 0] + product[:, 1:] * step[t, 1]
        if t % 8 == 0:                               # often enough to stay within a double's range
            product /= product.sum((0, 1))
    product /= product.sum((0, 1))
    into, back = np.ones((2, lanes)), np.ones((2, lanes))
    for k in range(1, lanes):
        x = into[:, k - 1] @ product[:, :, k - 1]
        into[:, k] = x / x.sum()
        y = product[:, :, lanes - k] @ back[:, lanes - k]
        back[:, lanes - 1 - k] = y / y.sum()
    ahead, behind = np.empty((LANE, 2, lanes)), np.empty((LANE, 2, lanes))
    state = into
    for t in range(LANE):
        state = state[0] * step[t, 0] + state[1] * step[t, 1]
        if t % 8 == 0:
            state = state / state.sum(0)
        ahead[t] = state
    state = back
    for t in range(LANE - 1, -1, -1):
        behind[t] = state
        state = step[t, :, 0] * state[0] + step[t, :, 1] * state[1]
        if t % 8 == 0:
            state = state / state.sum(0)
    both = ahead * behind
    tagged = (both[:, 1] / both.sum(1)).T.ravel()[:n]
    if not with_pairs:
        return tagged, np.zeros((2, 2))
    before = np.concatenate([into[None], ahead[:-1]])
    joint = before[:, :, None] * step * behind[:, None]
    joint = joint / joint.sum((1, 2), keepdims=True)
    return tagged, (joint * ~s[:, None, None, :]).sum((0, 3))


class ToxicityModel:
    """Weights of the field and of the document score."""

    def __init__(self):
        self.weights = np.zeros((4, FEATURES), np.float32)
        self.bias = -4.0
        self.pairs = np.zeros((2, 2))
        self.document = np.array([-3.0, 0.0, 0.0, 0.0])

    @staticmethod
    def slots(hashes: np.ndarray, heads: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Feature index of each word, its beginning, the word before and the word after (0: none)."""
        own = 1 + (hashes % np.uint64(FEATURES - 1)).astype(np.int64)
        before, after = np.zeros_like(own), np.zeros_like(own)
        before[1:] = np.where(starts[1:], 0, own[:-1])
        after[:-1] = np.where(starts[1:], 0, own[1:])
        return np.stack([own, 1 + (heads % np.uint64(FEATURES - 1)).astype(np.int64), before, after])

    def tag(self, slots: np.ndarray, starts: np.ndarray, with_pairs: bool = False) -> tuple[np.ndarray, np.ndarray]:
        odds = self.bias + sum(self.weights[k][slots[k]] for k in range(4))
        return marginals(odds, starts, self.pairs, with_pairs)

    @staticmethod
    def evidence(tagged: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Per document: 1, expected toxic words (log), their share (square root), the most certain one."""
        count = np.diff(bounds)
        total = np.concatenate([[0.0], np.cumsum(tagged)])
        expected = np.maximum(total[bounds[1:]] - total[bounds[:-1]], 0)
        most = np.zeros(len(count))
        full = np.flatnonzero(count)
        if len(full):
            most[full] = np.maximum.reduceat(tagged, bounds[:-1][full])
        return np.stack([np.ones(len(count)), np.log1p(expected), np.sqrt(expected / np.maximum(count, 1)), most], 1)

    def scores(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.document, -30, 30)))

    def fit(self, texts: list[np.ndarray], beginnings: list[np.ndarray], labels: np.ndarray, passes: int = 4, batch: int = 256,
            rate: float = 0.5, decay: float = 1e-5, seed: int = 11) -> "ToxicityModel":
        """``texts``, ``beginnings``: hashes of each document's words and of their first letters; ``labels``: 1 for toxic."""
        if not len(texts) or not labels.any():
            return self
        tokens = [np.maximum(a, b) for a, b in zip(token_labels(texts, labels), token_labels(beginnings, labels))]
        rng = np.random.default_rng(seed)
        seen = np.full((4, FEATURES), 1e-6, np.float32)
        for _ in range(passes):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                some = [i for i in order[at:at + batch] if len(texts[i])]
                if not some:
                    continue
                hashes, truth = np.concatenate([texts[i] for i in some]), np.concatenate([tokens[i] for i in some])
                starts = np.zeros(len(hashes), bool)
                starts[np.concatenate([[0], np.cumsum([len(texts[i]) for i in some])[:-1]])] = True
                slots = self.slots(hashes, np.concatenate([beginnings[i] for i in some]), starts)
                tagged, joint = self.tag(slots, starts, with_pairs=True)
                error = tagged - truth
                for k in range(4):
                    slope = np.bincount(slots[k], error, FEATURES) / len(some) + decay * self.weights[k]
                    seen[k] += slope ** 2
                    self.weights[k] -= rate * slope / np.sqrt(seen[k])
                inner = ~starts[1:]
                pair = np.bincount(2 * truth[:-1][inner].astype(int) + truth[1:][inner].astype(int), minlength=4)
                self.pairs = np.clip(self.pairs + 0.5 * (pair.reshape(2, 2) - joint) / len(hashes), -4, 4)
                self.bias = float(np.clip(self.bias - 2.0 * error.mean(), -8, 0))
        self.fit_documents(texts, beginnings, labels)
        return self

    def fit_documents(self, texts: list[np.ndarray], beginnings: list[np.ndarray], labels: np.ndarray) -> None:
        """Logistic regression of the document's label on its evidence, by Newton steps."""
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
        hashes = np.concatenate(texts)
        starts = np.zeros(len(hashes) + 1, bool)
        starts[bounds[:-1]] = True
        tagged, _ = self.tag(self.slots(hashes, np.concatenate(beginnings), starts[:-1]), starts[:-1])
        x, w = self.evidence(tagged, bounds), np.zeros(4)
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4)
            w += np.linalg.solve(curve, x.T @ (labels - p) - 0.1 * w)
        self.document = w


def token_labels(texts: list[np.ndarray], labels: np.ndarray, lift: float = 8.0, least: int = 3) -> list[np.ndarray]:
    """Mark, in toxic documents, words whose share of toxic documents is ``lift`` times that of clean ones."""
    seen = [np.concatenate([np.unique(t) for t, y in zip(texts, labels) if y == side] or [np.zeros(0, np.uint64)]) for side in (1, 0)]
    toxic, count = np.unique(seen[0], return_counts=True)
    clean, other = np.unique(seen[1], return_counts=True)
    at = np.minimum(np.searchsorted(clean, toxic), max(len(clean) - 1, 0))
    there = np.where(clean[at] == toxic, other[at], 0) if len(clean) else np.zeros(len(toxic))
    share, clean_share = count / max(labels.sum(), 1), (there + 0.5) / max((labels == 0).sum(), 1)
    marked = toxic[(count >= max(least, 0.02 * labels.sum())) & (share >= lift * clean_share)]
    return [np.isin(t, marked).astype(float) if y else np.zeros(len(t)) for t, y in zip(texts, labels)]


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on ``labels`` (doc_id, label), on a hash-ordered sample of at most ``max_rows`` of them."""
    sample = (labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
              .groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = words(block, PUNCTUATION)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, block.rows),
                    *(pa.ListArray.from_arrays(pa.array(found.bounds, pa.int32()), pa.array(x.view(np.int64)))
                      for x in (found.hashes, prefixes(block, found, PREFIX))),
                ], ["label", "words", "heads"])

    # the sample's size is bounded by max_rows
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")
            .mapInArrow(encode, "label double, words array<bigint>, heads array<bigint>")).toArrow()
    texts, heads = ([x.values.to_numpy().view(np.uint64) for x in rows.column(name)] for name in ("words", "heads"))
    return ToxicityModel().fit(texts, heads, rows.column("label").to_numpy())


def toxic_spans(docs: DataFrame, model: ToxicityModel, certainty: float = 0.5) -> DataFrame:
    """doc_id, score, and the toxic spans as (start, end) in characters, end exclusive.

    Neighbouring toxic words form one span.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), 4 * BLOCK_BYTES):
                found = words(block, PUNCTUATION)
                starts = np.zeros(len(found.hashes) + 1, bool)
                starts[found.bounds] = True
                starts = starts[:-1]
                tagged = np.zeros(0)
                if len(starts):
                    tagged, _ = shared.value.tag(shared.value.slots(found.hashes, prefixes(block, found, PREFIX), starts), starts)
                score = shared.value.scores(shared.value.evidence(tagged, found.bounds))
                bad = tagged >= certainty
                opens = np.flatnonzero(bad & np.concatenate([[True], ~bad[:-1] | starts[1:]])) if len(bad) else np.zeros(0, int)
                closes = np.flatnonzero(bad & np.concatenate([~bad[1:] | starts[1:], [True]])) if len(bad) else np.zeros(0, int)
                chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                base = chars[block.bounds[np.searchsorted(found.bounds, opens, "right") - 1]]
                spans = pa.StructArray.from_arrays([pa.array(chars[found.starts[opens]] - base, pa.int64()),
                                                    pa.array(chars[found.ends[closes]] - base, pa.int64())], ["start", "end"])
                cuts = np.searchsorted(opens, found.bounds)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, block.rows), pa.array(score, pa.float64()),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans)], ["doc_id", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        apply, "doc_id bigint, score double, spans array<struct<start: bigint, end: bigint>>")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (score of 0.5 or more) and toxic spans."""
    docs = read_table(spark, base, "documents")
    model = train(docs, quality_labels(spark, base, "toxic"))
    return toxic_spans(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
