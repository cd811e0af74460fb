"""Language of documents: multinomial naive Bayes over hashed character n-grams.

Text is lower-cased and every run of characters that are not letters becomes one word
boundary.  All runs of one to four characters, boundaries included, are hashed into a fixed
number of slots.  Training counts slots per language in Spark, so only the counts reach the
driver; their smoothed logarithms form a matrix that every task receives.  A document's
score for a language is its log prior plus the sum of its n-grams' entries.

Defined results: a null text, and one without any letter, is ``und`` with score 0, as is
everything when no training row has both text and language; equally likely languages go by
name; repeated rows count as often as they occur; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.textops import mix
from tracklens.sources.tables import read_table

#: Slots that n-grams are hashed into, and the length of the longest n-gram.
SLOTS, LONGEST = 1 << 16, 4
#: Documents to learn each language from, about; a more frequent language is sampled by a hash of the id.
TRAINING_ROWS = 50_000
#: Characters handled at a time (a longer document is one block).
BLOCK_CHARS = 1 << 18
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: first row, start of each text, whether it has letters, slots of its n-grams.

    Slots have one row per n-gram length and one column per character; where no n-gram of that
    length begins, the slot is ``SLOTS``.
    """
    texts = ["\n" + (t or "").lower() for t in column.to_pylist()]
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[first] + BLOCK_CHARS, "right")))
        chars = np.frombuffer("".join(texts[first:last]).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.concatenate([[0], np.cumsum(sizes[first:last])])
        letter = _letters()[chars]
        kept = letter.copy()
        kept[1:] |= letter[:-1]                   # one boundary after each word
        kept[starts[:-1]] = True                  # and one before the first
        code = np.where(letter, chars, 0)[kept].astype(np.uint64)
        starts = np.concatenate([[0], np.cumsum(kept)])[starts]
        left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(code))
        padded, run = np.concatenate([code, np.zeros(LONGEST, np.uint64)]), np.zeros(len(code), np.uint64)
        slots = np.empty((LONGEST, len(code)), np.int32)
        for n in range(LONGEST):
            run = run * np.uint64(0x110001) + padded[n:n + len(code)] + np.uint64(1)
            slots[n] = np.where(left > n, mix(run) % np.uint64(SLOTS), SLOTS)
        yield first, starts[:-1], np.logical_or.reduceat(code > 0, starts[:-1]), slots
        first = last


@dataclass
class LanguageModel:
    """``weights`` has a row per language and a last column of zeros for absent n-grams."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_counts(cls, rows: dict[str, int], counts: dict[str, np.ndarray], smoothing: float = 0.5) -> "LanguageModel":
        languages = sorted(rows)
        weights = np.zeros((len(languages), SLOTS + 1), np.float32)
        for k, language in enumerate(languages):
            seen = counts[language] + smoothing
            weights[k, :SLOTS] = np.log(seen / seen.sum())
        total = np.array([rows[x] for x in languages], float)
        return cls(languages, np.log(total / total.sum()) if len(total) else total, weights)

    def log_scores(self, starts: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Log prior plus log-likelihood: (languages, documents)."""
        return np.stack([prior + np.add.reduceat(row[slots].sum(0, dtype=np.float64), starts) for prior, row in zip(self.priors, self.weights)])


def train(docs: DataFrame, rows_per_language: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without text or language are left out."""
    docs = docs.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}  # one row per language, as the model has
    frequent = {lang: rows_per_language / n for lang, n in sizes.items() if n > rows_per_language}
    draw = F.xxhash64("doc_id") / float(1 << 64) + 0.5
    for lang, share in frequent.items():
        docs = docs.where((F.col("lang") != lang) | (draw < share))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for first, starts, _, slots in ngrams(batch.column(0)):
                bounds = [*starts, slots.shape[1]]
                for k in range(len(starts)):
                    seen = total.setdefault(langs[first + k], np.zeros(SLOTS + 1, np.int64))
                    np.add.at(seen, slots[:, bounds[k]:bounds[k + 1]].ravel(), 1)
        for lang, seen in total.items():
            used = np.flatnonzero(seen[:SLOTS])
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(seen[used], pa.int64())],
                                             ["lang", "slot", "n"])

    # at most SLOTS rows per language
    found = docs.select("text", "lang").mapInArrow(count, "lang string, slot int, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    counts = {lang: np.zeros(SLOTS) for lang in sizes}
    for lang, part in found.groupby("lang"):
        counts[lang][part["slot"].to_numpy()] = part["n"].to_numpy()
    return LanguageModel.from_counts(sizes, counts)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (the language's posterior probability) for every row of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # SLOTS weights per language

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            for first, starts, lettered, slots in ngrams(batch.column(1)):
                best, score = np.full(len(starts), len(names) - 1), np.zeros(len(starts))
                if len(names) > 1:
                    logs = shared.value.log_scores(starts, slots)
                    top = logs.max(0)
                    best = np.where(lettered, logs.argmax(0), best)
                    score = np.where(lettered, 1 / np.exp(logs - top).sum(0), 0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(starts)), pa.array(names[best], pa.string()), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by the CRC-32 of the id, is held out of training."""
    docs = read_table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return predict(docs, train(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
