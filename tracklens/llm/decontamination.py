"""Benchmark questions in training documents, also with other numbers, names and units.

Texts are reduced to templates: numbers, names and units of measure become typed
placeholders, everything else its lower-case word.  Windows of a benchmark item's
template are hash-joined with those of all documents.  Where an item is re-parameterised, its
values must have been replaced consistently: one value of the item always by the same value.

A document is reported for an item when it, or one occurrence in it, holds enough of the item's
windows and its slots are consistent, or a long unbroken passage of the item word for word.  Defined results: null and empty texts match nothing; an item with fewer
words than a window is matched as a whole; one with fewer than ``LEAST_WORDS`` ordinary
words is only found where it stands whole and word for word, and one with fewer words than
that in all is not sought; repeated rows are reported once; empty tables give an empty result; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.storage import HashFilter, saved
from tracklens.llm.textops import PUNCTUATION, Block, Words, blocks, per_doc, stretches, words
from tracklens.sources.tables import read_table

WINDOW = 8
#: Ordinary words that a window needs: placeholders alone match anything.
LEAST_WORDS = 5
#: Successive windows that make a verbatim passage long enough to be reported whatever its share of the item: 20 words.
VERBATIM = 20 - WINDOW + 1
#: Words on either side that tell whether a passage is written in capitals.
NEAR = 8
#: Share of an item's windows that a document must hold.
COVERAGE = 0.5
#: Share of an item's values that must be replaced consistently.
CONSISTENT = 0.75

#: Units of measure that follow a number.
UNITS = ("mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg lb lbs oz ton tons ml cl l liter liters litre litres "
         "s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years "
         "percent usd eur dollar dollars euro euros cent cents hz khz mhz ghz w kw kwh v volt volts kb mb gb tb")
#: Keeps hashes of exact runs apart from those of templates.
EXACT = np.uint64(0x5BD1E995)
NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))
_UNITS = np.sort(next(iter([words(b, PUNCTUATION).hashes for b in blocks(pa.array([UNITS]))])))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_STOP = np.isin(np.arange(256), [10, *b'.!?:;"|'])


def _capital(block: Block, lower: Block, at: np.ndarray, at_lower: np.ndarray) -> np.ndarray:
    """Whether the letters at these bytes change when lower-cased."""
    changed, size = np.zeros(len(at), bool), 1 + sum((block.data[at] >= lead).astype(np.int64) for lead in (192, 224, 240))
    for k in range(4):
        changed |= (k < size) & (block.data[np.minimum(at + k, len(block.data) - 1)] != lower.data[np.minimum(at_lower + k, len(lower.data) - 1)])
    return changed


def _sums(x: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(x)])


def template(block: Block, lower: Block, names: bool = True) -> tuple[Words, np.ndarray, np.ndarray]:
    """The canonical tokens of a block, the hash of the text behind each placeholder (0: an ordinary word), and their case.

    ``lower`` is the same text in lower case.  The case is 1 for a word in capitals, -1 for
    another word of two or more letters, else 0.  Among words in capitals names cannot be
    told, so they count as ordinary words there, and everywhere if ``names`` is false.
    """
    found, low = words(block, PUNCTUATION), words(lower, PUNCTUATION)
    if not len(found.hashes):
        return found, found.hashes, np.zeros(0, np.int64)
    data, starts, doc = block.data, found.starts, found.doc
    stops = _sums(_STOP[data])
    first = np.zeros(len(starts) + 1, bool)
    first[found.bounds] = True
    first = first[:-1]
    before = np.concatenate([[0], found.ends[:-1]])
    number = _DIGIT[data[starts]]
    capital = _capital(block, lower, starts, low.starts)
    last = data[found.ends - 1] != lower.data[low.ends - 1]
    case = np.where(number | (found.ends - starts < 2), 0, np.where(capital & last, 1, -1))
    # most of the next or of the last words are in capitals
    at, total = np.arange(len(starts)), _sums(case)
    loud = ((total[np.minimum(at + NEAR, found.bounds[doc + 1])] > total[at])
            | (total[at + 1] > total[np.maximum(at + 1 - NEAR, found.bounds[doc])]))
    name = capital & ~loud & ~first & (stops[starts] == stops[before]) if names else np.zeros(len(starts), bool)
    unit = np.isin(low.hashes, _UNITS) & np.concatenate([[False], number[:-1]]) & ~first
    kind = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, np.uint64(0))))
    # "1,000.5" and "Mary Ann Smith" are one value each
    again = np.concatenate([[False], (kind[1:] == kind[:-1]) & (kind[1:] != 0) & (kind[1:] != UNIT)]) & ~first
    kept = np.flatnonzero(~again)
    values = np.add.reduceat(low.hashes, kept)
    kind = kind[kept]
    return (Words(starts[kept], found.ends[kept], np.where(kind == 0, low.hashes[kept], kind), np.searchsorted(kept, found.bounds)),
            np.where(kind == 0, np.uint64(0), values), case[kept])


def exact_windows(lower: Block, least: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a lower-case block, and the place and hash of every run of ``least`` (by text) of them; 0 takes none."""
    found = words(lower, PUNCTUATION)
    size, at = least[found.doc], np.arange(len(found.hashes))
    keep = np.flatnonzero((size > 0) & (at + size <= found.bounds[found.doc + 1]))
    return found, keep, stretches(found, keep, keep + size[keep]) ^ EXACT


def windows(texts: DataFrame, sizes: list[int] | None, wanted: HashFilter | None = None, exact_sizes: Sequence[int] = ()) -> DataFrame:
    """Template windows of ``texts`` (id, text): id, window hash, place, number of windows, slot values.

    ``sizes`` None takes ``WINDOW`` tokens, or the whole template of a shorter text; else
    windows of each size.  A window with too few ordinary words is extended until it has enough.

    Windows in capitals only match each other.  A text without ``sizes`` gives all its windows
    in both ways, as it may be copied in either.  ``wanted`` keeps the windows that may be among those of a benchmark.

    Texts without ``sizes`` that have too few ordinary words give runs of their very words
    instead (``exact``); ``exact_sizes`` takes such runs from all texts.
    """
    names = ["id", "window", "place", "windows", "size", "slots", "capitals", "exact"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, names_told in product(blocks(batch.column(1)), [True] if sizes else [True, False]):
                lower = next(blocks(pc.utf8_lower(batch.column(1).slice(block.first, block.rows)), 1 << 62))
                found, values, case = template(block, lower, names_told)
                case = _sums(case)
                count, doc, at = len(found.hashes), found.doc, np.arange(len(found.hashes))
                plain = np.flatnonzero(values == 0)
                # the end of the LEAST_WORDS-th ordinary word from each place on; past the block where there are fewer
                filled = np.append(plain + 1, np.full(LEAST_WORDS, count + 1))[np.searchsorted(plain, at) + LEAST_WORDS - 1]
                for size in sizes or [WINDOW]:
                    least = size if sizes else np.minimum(size, np.diff(found.bounds))[doc]
                    end = np.maximum(at + least, filled)
                    keep = np.flatnonzero(end <= found.bounds[doc + 1])
                    runs = np.bincount(doc[keep], minlength=block.rows)
                    capitals = case[end[keep]] > case[keep] if sizes else np.full(len(keep), not names_told)
                    hashes = stretches(found, keep, end[keep]) ^ capitals.astype(np.uint64)
                    if wanted is not None:
                        chosen = wanted.maybe(hashes)
                        keep, hashes, capitals = keep[chosen], hashes[chosen], capitals[chosen]
                    slots = [values[a:b][values[a:b] != 0].view(np.int64) for a, b in zip(keep, end[keep])]
                    rows = doc[keep]
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(block.first, block.rows).take(pa.array(rows)),
                        pa.array(hashes.view(np.int64)), pa.array(keep - found.bounds[rows], pa.int32()), pa.array(runs[rows], pa.int32()),
                        pa.array(np.broadcast_to(least, count)[keep], pa.int32()), pa.array(slots, pa.list_(pa.int64())), pa.array(capitals),
                        pa.array(np.zeros(len(keep), bool))], names)
                if names_told:
                    length = np.diff(words(lower, PUNCTUATION).bounds) if not sizes else None
                    few = None if sizes else (per_doc(values == 0, found.bounds) < LEAST_WORDS) & (length >= LEAST_WORDS)
                    for least in [np.full(block.rows, s) for s in exact_sizes] if sizes else [np.where(few, np.minimum(length, WINDOW), 0)]:
                        found, keep, hashes = exact_windows(lower, least)
                        rows = found.doc[keep]
                        runs = np.bincount(rows, minlength=block.rows)
                        if wanted is not None:
                            chosen = wanted.maybe(hashes)
                            keep, hashes, rows = keep[chosen], hashes[chosen], rows[chosen]
                        yield pa.RecordBatch.from_arrays([
                            batch.column(0).slice(block.first, block.rows).take(pa.array(rows)),
                            pa.array(hashes.view(np.int64)), pa.array(keep - found.bounds[rows], pa.int32()), pa.array(runs[rows], pa.int32()),
                            pa.array(least[rows], pa.int32()), pa.array([[]] * len(rows), pa.list_(pa.int64())),
                            pa.array(np.zeros(len(rows), bool)), pa.array(np.ones(len(rows), bool))], names)

    return texts.toDF("id", "text").mapInArrow(
        cut, "id bigint, window bigint, place int, windows int, size int, slots array<bigint>, capitals boolean, exact boolean")


#: Kind of the part that one exact offset makes.
OFFSET = 2


def _parts() -> Column:
    """The parts of a document that a match counts for; a pair is reported if any one of them holds the item.

    These are the whole document, its verbatim matches, and the occurrence by its offset:
    exact, and as two overlapping ranges narrower than the item, which keep an occurrence with
    inserted or missing words together and two occurrences apart.
    """
    offset, width = F.col("doc_place") - F.col("place"), F.col("windows")
    part = lambda kind, at: F.struct(F.lit(kind).alias("kind"), at.cast("bigint").alias("at"))
    return F.array_compact(F.array(
        part(0, F.lit(0)), F.when(F.col("slots") == F.col("doc_slots"), part(1, F.lit(0))), part(OFFSET, offset),
        part(3, F.floor(offset / width)), part(4, F.floor(offset / width + 0.5))))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: doc_id, item_id, coverage, consistency."""
    items = saved(windows(benchmark.select("item_id", "text"), None), "benchmark-windows")
    used = items.select("size", "exact").distinct().collect()  # at most WINDOW different sizes of each kind
    sizes = sorted({WINDOW, *(r["size"] for r in used if not r["exact"])})
    wanted = HashFilter(items.select("window"))
    found = saved(windows(docs.select("doc_id", "text"), sizes, wanted, [r["size"] for r in used if r["exact"]]), "document-windows")
    matches = (found.select(F.col("id").alias("doc_id"), "window", F.col("place").alias("doc_place"), F.col("slots").alias("doc_slots"))
               .join(items.select(F.col("id").alias("item_id"), "window", "place", "windows", "slots", "capitals", "exact"), "window"))
    groups = matches.withColumn("part", F.explode(_parts())).groupBy("doc_id", "item_id", "capitals", "exact", "part").agg(
        (F.count_distinct("place") / F.max("windows")).alias("coverage"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("slots", "doc_slots")))).alias("values"),
        F.array_sort(F.collect_set(F.when((F.col("part.kind") == OFFSET) & (F.col("slots") == F.col("doc_slots")), F.col("place")))).alias("verbatim"))
    replaced = F.size(F.array_distinct(F.transform("values", lambda v: v["slots"])))
    consistency = F.when(F.size("values") == 0, 1.0).otherwise(replaced / F.size("values"))
    passage = F.exists(F.transform("verbatim", lambda at, i: F.get("verbatim", i + VERBATIM - 1) == at + VERBATIM - 1), lambda same: F.coalesce(same, F.lit(False)))
    whole = ~F.col("exact") | (F.col("coverage") == 1) & (F.col("part.kind") == OFFSET)
    return (groups.withColumn("consistency", consistency).where(whole).where((F.col("coverage") >= COVERAGE) & (F.col("consistency") >= CONSISTENT) | passage)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "consistency")).alias("best")).select("doc_id", "item_id", "best.*"))


def leaked_benchmarks(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a benchmark item, one row per pair."""
    return contaminated(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
