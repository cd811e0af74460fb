"""Log-likelihood of whole documents under a gated recurrent language model.

Tokens are white-space separated words, A-Z lower-cased, and one end token per document.
Every word belongs to one of a fixed number of leaves of a tree.  Each of the most frequent
words has a leaf of its own; the others share leaves by their first letters.  The network predicts
the leaf in context, one branch of the tree after the other; within a shared leaf, a word's
probability follows its count in the corpus.  So the network's size does not depend on the
vocabulary, yet it predicts every token, seen or not, and probabilities sum to 1.  All counts
are exact and cover all training documents.

The recurrent part is trained by truncated backpropagation through time.  Every task
improves a common starting model on its own documents, and the results are averaged by
the number of tokens.  For scoring, the state is carried from window to window, so that a
score covers the complete document.

Defined results: a null or empty text is a single end token; repeated rows are scored
alike; an empty table gives an empty result; other columns are ignored.  Without training
documents every word is unknown.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.storage import held_out, saved
from tracklens.llm.textops import Block, blocks, prefixes, words
from tracklens.sources.tables import read_table

#: The tree of leaves: branches of a node, levels, and leaves in all.
BRANCHES, LEVELS = 16, 3
LEAVES = BRANCHES ** LEVELS
#: Words with a leaf of their own; the other leaves are for words with equal first bytes.
HEAD, START_BYTES = 2048, 3
SLOTS = LEAVES - HEAD
HIDDEN = 12
#: Words whose counts are sent to all tasks; the counts of the others are joined.
KNOWN_WORDS = 200_000
WINDOW, LANES = 64, 512
#: Documents that the common starting model is trained on, in one place.
STARTING_DOCUMENTS = 400
#: The token at the end of every document; no word has this hash.
END = np.uint64(0x0E0D0F0D0C000001)


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and slot (by the first bytes) of each token, and the first token of each document."""
    found = words(block)
    slot = (prefixes(block, found, START_BYTES) % np.uint64(SLOTS)).astype(np.int64) if len(found.hashes) else np.zeros(0, np.int64)
    at = found.bounds[1:]
    return np.insert(found.hashes, at, END), np.insert(slot, at, 0), found.bounds + np.arange(block.rows + 1)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, slot, count) over all tokens of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [tokens(b)[:2] for b in blocks(batch.column(0))]
            if parts:
                found, first, times = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_counts=True)
                slot = np.concatenate([p[1] for p in parts])[first]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(slot, pa.int32()), pa.array(times)], ["word", "slot", "count"])

    return (docs.select("text").mapInArrow(count, "word bigint, slot int, count bigint")
            .groupBy("word").agg(F.first("slot").alias("slot"), F.sum("count").alias("count")))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(np.minimum(x, 80, out=x), out=x)      # scores stay far below 80
    x /= np.maximum(x.sum(1, keepdims=True), 1e-30)
    return x


class Recurrent:
    """Parameters of the network.  Inputs are leaves, then the start; ``branch<k>`` has the weights of each node of level k."""

    NAMES = ("inputs", "carry", *(f"{kind}{k}" for k in range(LEVELS) for kind in ("branch", "bias")))

    def __init__(self, leaf_counts: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        init = lambda *size: rng.normal(0, 0.1, size).astype(np.float32)
        self.inputs, self.carry = init(LEAVES + 1, 3 * HIDDEN), init(HIDDEN, 3 * HIDDEN)
        for k in range(LEVELS):
            below = leaf_counts.reshape(BRANCHES ** k, BRANCHES, -1).sum(2) + 0.1
            setattr(self, f"branch{k}", init(BRANCHES ** k, HIDDEN, BRANCHES))
            setattr(self, f"bias{k}", np.log(below / below.sum(1, keepdims=True)).astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([getattr(self, n).ravel() for n in self.NAMES])

    def load(self, flat: np.ndarray) -> None:
        at = 0
        for n in self.NAMES:
            old = getattr(self, n)
            setattr(self, n, flat[at:at + old.size].reshape(old.shape).astype(np.float32))
            at += old.size

    def forward(self, given: np.ndarray, fresh: np.ndarray, state: np.ndarray):
        """States after each step of a window (time, lanes), the last one, those before each step, and gates, candidates and their pulls.

        ``fresh`` marks a document's first token.
        """
        size = (len(given), given.shape[1])
        gates = self.inputs[given]                      # becomes keep, reset and the new state's candidate
        after, before, pulls = (np.empty((*size, HIDDEN), np.float32) for _ in range(3))
        going = ~fresh[:, :, None]
        for t in range(len(given)):
            state = np.multiply(state, going[t], out=before[t])
            pull, gate = state @ self.carry, gates[t]
            both, new = gate[:, :2 * HIDDEN], gate[:, 2 * HIDDEN:]
            both += pull[:, :2 * HIDDEN]
            np.exp(np.negative(both, out=both), out=both)
            both += np.float32(1)
            np.reciprocal(both, out=both)
            pulls[t] = pull[:, 2 * HIDDEN:]
            new += both[:, HIDDEN:] * pulls[t]
            np.tanh(new, out=new)
            step = np.subtract(state, new, out=after[t])
            step *= both[:, :HIDDEN]
            step += new
            state = step
        return after, after[-1].copy(), before, gates, pulls

    def losses(self, after: np.ndarray, wanted: np.ndarray, learn: bool = False):
        """Natural log-probability of each wanted leaf, and the gradients."""
        order = np.argsort(wanted, kind="stable")       # leaves below one node are neighbours on every level
        leaf, x, every = wanted[order], after[order], np.arange(len(wanted))
        out, pull, slopes = np.zeros(len(leaf), np.float32), np.zeros_like(x), {}
        for k in range(LEVELS):
            weights, bias = getattr(self, f"branch{k}"), getattr(self, f"bias{k}")
            node, way = leaf // BRANCHES ** (LEVELS - k), leaf // BRANCHES ** (LEVELS - 1 - k) % BRANCHES
            cuts = np.flatnonzero(np.diff(node, prepend=-1))
            met = node[cuts]
            parts = [(n, slice(a, b)) for n, a, b in zip(met, cuts, [*cuts[1:], len(leaf)])]
            p = bias[node]
            for n, part in parts:
                p[part] += x[part] @ weights[n]
            p = _softmax(p)
            out += np.log(p[every, way] + 1e-30)
            if learn and len(met):
                p[every, way] -= 1
                for n, part in parts:
                    pull[part] += p[part] @ weights[n].T
                slopes[f"branch{k}"] = met, np.stack([x[part].T @ p[part] for _, part in parts])
                slopes[f"bias{k}"] = met, np.add.reduceat(p, cuts)
        back = np.empty_like(pull)
        back[order] = pull
        result = np.empty_like(out)
        result[order] = out
        return result, back, slopes

    def learn(self, given: np.ndarray, wanted: np.ndarray, fresh: np.ndarray, used: np.ndarray, state: np.ndarray, seen: dict, rate: float = 0.1) -> np.ndarray:
        """One truncated backpropagation step over a window; returns the state to carry on with."""
        after, last, before, gates, pulls = self.forward(given, fresh, state)
        flat = np.flatnonzero(used.ravel())
        back = np.zeros((used.size, HIDDEN), np.float32)
        _, back[flat], slopes = self.losses(after.reshape(-1, HIDDEN)[flat], wanted.ravel()[flat], learn=True)
        back = back.reshape(after.shape)
        keep, reset, new = gates[..., :HIDDEN], gates[..., HIDDEN:2 * HIDDEN], gates[..., 2 * HIDDEN:]
        # what a change of the state after a step means for that step's inputs: these factors times the change
        into = np.empty_like(gates)
        by_new = np.multiply(1 - keep, 1 - new * new, out=into[..., 2 * HIDDEN:])
        np.multiply((before - new) * keep, 1 - keep, out=into[..., :HIDDEN])
        np.multiply(by_new * pulls, reset * (1 - reset), out=into[..., HIDDEN:2 * HIDDEN])
        going, carried = ~fresh[:, :, None], np.zeros_like(last)
        through = np.empty_like(into)
        for t in range(len(given) - 1, -1, -1):
            d = back[t]
            d += carried
            into[t].reshape(-1, 3, HIDDEN)[...] *= d[:, None]
            through[t, :, :2 * HIDDEN] = into[t, :, :2 * HIDDEN]
            np.multiply(into[t, :, 2 * HIDDEN:], reset[t], out=through[t, :, 2 * HIDDEN:])
            carried = through[t] @ self.carry.T
            carried += d * keep[t]
            carried *= going[t]
        slopes["carry"] = before.reshape(-1, HIDDEN).T @ through.reshape(-1, 3 * HIDDEN)
        order = np.argsort(given.ravel(), kind="stable")
        ids, first = np.unique(given.ravel()[order], return_index=True)
        slopes["inputs"] = ids, np.add.reduceat(into.reshape(-1, 3 * HIDDEN)[order], first, axis=0)
        for name, slope in slopes.items():
            at, slope = slope if isinstance(slope, tuple) else (slice(None), slope)     # only the rows of leaves and nodes met change
            weights = getattr(self, name)
            slope = slope / np.float32(max(len(flat), 1))
            total = seen.setdefault(name, np.full_like(weights, 1e-5))
            total[at] += slope * slope
            weights[at] -= np.float32(rate) * slope / np.sqrt(total[at])
        return last


def lanes(lengths: np.ndarray, width: int = LANES) -> tuple[np.ndarray, np.ndarray, int]:
    """Deal documents into lanes of about equal length: lane and first step of each, and the longest lane."""
    load = [(0, k) for k in range(min(width, max(len(lengths), 1)))]
    lane, first = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        at, k = heapq.heappop(load)
        lane[i], first[i] = k, at
        heapq.heappush(load, (at + int(lengths[i]), k))
    return lane, first, max(at for at, _ in load)


class Model:
    """Counts of the most frequent words and the trained network."""

    def __init__(self, known: np.ndarray, counts: np.ndarray, slots: np.ndarray, totals: dict[int, tuple[int, int]]):
        """``known``: words by falling count; ``totals``: tokens and distinct words of each slot over the whole vocabulary."""
        order = np.argsort(known)
        self.known, self.rank, self.counts = known[order], order, counts[order].astype(np.float64)
        size, distinct = np.zeros(SLOTS), np.zeros(SLOTS)
        for k, (a, b) in totals.items():
            size[k], distinct[k] = a, b
        self.train_tokens, self.distinct = int(size.sum()), int(distinct.sum())
        size -= np.bincount(slots[:HEAD], counts[:HEAD], SLOTS)
        distinct -= np.bincount(slots[:HEAD], minlength=SLOTS)
        self.shared_mass = size + 0.1 * (distinct + 1)
        head = np.zeros(HEAD)
        head[:min(HEAD, len(counts))] = counts[:HEAD]
        self.net = Recurrent(np.concatenate([head, size]))

    def look_up(self, hashes: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaf of each token, and its count (-1: not among the known words)."""
        if not len(self.known):
            return HEAD + slots, np.full(len(hashes), -1.0)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        there = self.known[at] == hashes
        return np.where(there & (self.rank[at] < HEAD), self.rank[at], HEAD + slots), np.where(there, self.counts[at], -1.0)

    def within_leaf(self, leaves: np.ndarray, counts: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """log10 share of each word in its leaf, less the count's part for words of unknown count (-1)."""
        smooth = np.where(counts >= 0, np.log10(np.maximum(counts, 0) + 0.1), 0)
        return np.where(leaves < HEAD, 0, smooth - np.log10(self.shared_mass[slots]))

    def windows(self, ids: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Inputs, wanted tokens, document starts, used cells and token positions of successive windows."""
        lengths = np.diff(bounds)
        lane, first, longest = lanes(lengths)
        load = np.bincount(lane, lengths)
        lane = np.argsort(np.argsort(-load, kind="stable"))[lane]           # longest first: lanes that end are cut off on the right
        where = np.full((-(-longest // WINDOW) * WINDOW, lane.max(initial=0) + 1), -1, np.int32)
        doc = np.repeat(np.arange(len(lengths)), lengths)
        where[first[doc] + np.arange(len(ids)) - bounds[doc], lane[doc]] = np.arange(len(ids))
        begins = np.zeros(len(ids) + 1, bool)
        begins[bounds] = True
        previous = np.concatenate([[0], ids[:-1]])
        previous[bounds[:-1]] = len(self.net.inputs) - 1
        for t in range(0, len(where), WINDOW):
            cell = where[t:t + WINDOW, :np.count_nonzero(where[t] >= 0)]
            used = cell >= 0
            yield np.where(used, previous[cell], 0), ids[cell], begins[cell] | ~used, used, cell

    def train(self, ids: np.ndarray, bounds: np.ndarray, seen: dict) -> None:
        state = None
        for given, wanted, fresh, used, _ in self.windows(ids, bounds):
            state = np.zeros((given.shape[1], HIDDEN), np.float32) if state is None else state[:given.shape[1]]
            state = self.net.learn(given, wanted, fresh, used, state, seen)

    def score(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 probability of each token's leaf."""
        out, state = np.zeros(len(ids)), None
        for given, wanted, fresh, used, cell in self.windows(ids, bounds):
            state = np.zeros((given.shape[1], HIDDEN), np.float32) if state is None else state[:given.shape[1]]
            after, state, *_ = self.net.forward(given, fresh, state)
            flat = np.flatnonzero(used.ravel())
            out[cell.ravel()[flat]] = self.net.losses(after.reshape(-1, HIDDEN)[flat], wanted.ravel()[flat])[0]
        return out / np.log(10)


def _batches(batch: pa.RecordBatch, column: int, model: Model) -> tuple[np.ndarray, ...]:
    """Leaf, count, hash and slot of all tokens of an Arrow batch, and the documents' bounds."""
    parts = [tokens(b) for b in blocks(batch.column(column))]
    hashes, slots = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    lengths = np.concatenate([np.diff(p[2]) for p in parts])
    return *model.look_up(hashes, slots), hashes, slots, np.concatenate([[0], np.cumsum(lengths)])


#: Documents handled together; more would only take more memory.
TOGETHER = 5_000


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TOGETHER):
            yield batch.slice(at, TOGETHER)


def train(docs: DataFrame, counts: DataFrame) -> Model:
    """Fit a model to all of ``docs`` (doc_id, text); ``counts`` are their ``word_counts``."""
    spark = docs.sparkSession
    top = counts.orderBy(F.desc("count"), "word").limit(KNOWN_WORDS).toArrow()
    # one row for each slot
    totals = {r["slot"]: (r["size"], r["words"]) for r in counts.groupBy("slot").agg(F.sum("count").alias("size"), F.count(F.lit(1)).alias("words")).collect()}
    model = Model(top.column("word").to_numpy().view(np.uint64), top.column("count").to_numpy(), top.column("slot").to_numpy(), totals)
    first = F.broadcast(docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(STARTING_DOCUMENTS))
    start = docs.select("doc_id", "text").join(first, "doc_id").orderBy("doc_id", "text").select("text").limit(STARTING_DOCUMENTS).toArrow().combine_chunks().to_batches()
    for _ in range(3):
        for batch in start:
            ids, _, _, _, bounds = _batches(batch, 0, model)
            model.train(ids, bounds, {})
    shared = spark.sparkContext.broadcast(model)  # counts of KNOWN_WORDS words and a network of fixed size

    def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen, size = shared.value, {}, 0
        own.net.load(start_weights)
        for batch in _slices(batches):
            ids, _, _, _, bounds = _batches(batch, 0, own)
            own.train(ids, bounds, seen)
            size += len(ids)
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([float(size)]), pa.array([(own.net.flat() * float(size)).astype(np.float64).tobytes()], pa.binary())], ["size", "weights"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, total = 0.0, 0.0
        for batch in batches:
            for k, w in zip(batch.column(0).to_pylist(), batch.column(1)):
                size, total = size + k, total + np.frombuffer(w.as_buffer())
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([total.tobytes()], pa.binary())], ["size", "weights"])

    start_weights = model.net.flat()
    schema = "size double, weights binary"
    parts = docs.select("text").mapInArrow(improve, schema)
    groups = max(1, int(docs.rdd.getNumPartitions() ** 0.5))  # summed in two levels, so that the driver adds few of them
    size, total = 0.0, 0.0
    for row in parts.repartition(groups).mapInArrow(add, schema).toLocalIterator():
        size, total = size + row["size"], total + np.frombuffer(row["weights"])
    if size:
        model.net.load(total / size)
    return model


def likelihoods(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in _slices(batches):
            ids, count, hashes, slots, bounds = _batches(batch, 1, own)
            known = count >= 0
            smooth = np.where(known, np.log10(np.maximum(count, 0) + 0.1), 0)
            part = own.score(ids, bounds) + own.within_leaf(ids, count, slots)
            sums = [np.add.reduceat(x.astype(np.float64), bounds[:-1]) for x in (known, smooth, part)]
            other = np.flatnonzero(~known)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(bounds)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(other, bounds), pa.int32()), pa.array(hashes[other].view(np.int64)))],
                ["doc_id", "n_tokens", "known", "base", "part", "others"])

    scored = saved(docs.select("doc_id", "text").mapInArrow(
        score, "doc_id bigint, n_tokens bigint, known bigint, base double, part double, others array<bigint>")
        .withColumn("row", F.monotonically_increasing_id()), "scored-documents")
    rest = (scored.select("row", F.explode("others").alias("word")).join(counts.select("word", "count"), "word", "left")
            .groupBy("row").agg(F.count("count").alias("more"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + F.lit(0.1))).alias("sum")))
    more, total = F.coalesce("more", F.lit(0)), F.coalesce("sum", F.lit(0.0))
    mass = float(np.log10(model.train_tokens + 0.1 * (model.distinct + 1)))
    return scored.drop("others").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + more).alias("n_known"), F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + total - F.col("n_tokens") * mass).alias("base_score"), (F.col("part") + total).alias("score"))


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Log-likelihoods of all documents; those of one fold in ten are held out from training."""
    docs = read_table(spark, base, "documents")
    seen = docs.where(~held_out(F.col("doc_id"), 10))
    counts = saved(word_counts(seen), "word-counts")
    scores = likelihoods(docs, train(seen, counts), counts)
    return scores.select("doc_id", held_out(F.col("doc_id"), 10).alias("held_out"), *scores.columns[1:])
