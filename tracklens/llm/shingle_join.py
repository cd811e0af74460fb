"""Exact Jaccard join of documents on five-word shingles, by an R-tree over count vectors.

The shingles of a text are hashed into groups; the numbers per group make the text a point.
Two texts share at most the sum of the smaller coordinates, so boxes of points, and then
single points, are discarded whenever that sum is below the overlap the threshold needs.
What survives is verified on the shingles themselves.

The tree is distributed.  Put in one fixed order (very common shingles last), the first
quarter of a text's shingles must contain one of any similar text's first quarter.  So each
text is routed by these leading shingles, and the texts that share one meet under the
smallest of them, the pivot.  Every text is first compared with one pivot, that of most of its
leading shingles, and linked groups are formed; large groups of copies thus cost one
comparison per copy.  Where texts under a pivot then belong to different groups, the R-tree
searches for links between them, first to find the few texts whose shingles are needed, then
to verify them.  A task joins groups as it finds links, skips what is joined already, and
returns only the links that joined two groups.

Defined results: equal sets are one node, however many documents have them; a text with
fewer words than a shingle is one shingle; one without words has an empty set and links
with nothing; rows are judged by their own text even if they share an id; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.components import components
from tracklens.llm.storage import HashFilter, saved
from tracklens.llm.textops import blocks, mix, shingles, words
from tracklens.sources.tables import read_table

SHINGLE = 5
#: Similarity as a fraction of integers: 75 / 100.
PERCENT = 75
#: A Jaccard similarity t needs an overlap of at least t / (1 + t) of both sizes together.
OVERLAP = PERCENT / (100 + PERCENT) - 1e-9
#: Coordinates of a point.
GROUPS = 128
#: Points in a leaf box; texts, and texts of other groups than their pivot's, that are compared at a time.
LEAF, BLOCK_ROWS = 32, 4_000
#: Common shingles to put last in the order; any set gives right results.
COMMON = 100_000


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of every text."""
    for block in blocks(column):
        hashes, bounds = shingles(words(block), SHINGLE)
        for i in range(block.rows):
            yield block.first + i, np.unique(hashes[bounds[i]:bounds[i + 1]])


def node(shingle_set: np.ndarray) -> int:
    """An id for a set of shingles; 0 for the empty set."""
    if not len(shingle_set):
        return 0
    return int(mix(np.array([mix(shingle_set).sum(), len(shingle_set)], np.uint64)).sum().view(np.int64)) or 1


def point(shingle_set: np.ndarray) -> bytes:
    """The numbers of shingles per group, 16 bits each.

    Longer texts get a finer point, with a power of two times ``GROUPS`` coordinates; summing
    them up gives the coarser ones.
    """
    fine = GROUPS << max(0, int(len(shingle_set) / (4 * GROUPS)).bit_length())
    return np.bincount((shingle_set % np.uint64(fine)).astype(int), minlength=fine).clip(0, 65535).astype(np.uint16).tobytes()


def coarser(counts: np.ndarray, groups: int) -> np.ndarray:
    return counts.reshape(-1, groups).sum(0, dtype=np.int64)


def overlap_bound(a: bytes, b: bytes) -> int:
    """The most shingles that two texts with these points can share."""
    x, y = np.frombuffer(a, np.uint16), np.frombuffer(b, np.uint16)
    groups = min(len(x), len(y))
    return int(np.minimum(coarser(x, groups), coarser(y, groups)).sum())


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles of many texts: those seen in at least 1 of 500 texts of some batch, at most ``COMMON``, sorted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = np.unique(np.concatenate([s for _, s in shingle_sets(batch.column(0))] or [np.zeros(0, np.uint64)]), return_counts=True)
            often = times >= max(4, batch.num_rows / 500)
            yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often])], ["shingle", "times"])

    # a tenth of the texts shows well enough which shingles are common
    top = (docs.select("text").sample(0.1, seed=1).mapInArrow(count, "shingle bigint, times bigint").groupBy("shingle").agg(F.sum("times").alias("times"))
           .orderBy(F.desc("times"), "shingle").limit(COMMON).select("shingle").toArrow())
    return np.sort(top.column(0).to_numpy().view(np.uint64))


def _described(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, node, size, counts and leading shingles of every text, in one pass over the texts."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))  # at most COMMON numbers

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, counts, leading = [], [], [], []
            for _, s in shingle_sets(batch.column(2)):
                keep = len(s) - -(-PERCENT * len(s) // 100) + 1 if len(s) else 0
                nodes.append(node(s))
                sizes.append(len(s))
                counts.append(point(s) if keep else None)
                if len(common.value) and keep:
                    at = np.minimum(np.searchsorted(common.value, s), len(common.value) - 1)
                    often = common.value[at] == s
                    s = np.concatenate([s[~often], s[often]])
                leading.append(s[:keep].view(np.int64))
            ends = np.cumsum([0, *map(len, leading)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *leading])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                                              pa.array(counts, pa.binary()), lists], ["doc_id", "text_hash", "node", "size", "counts", "leading"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        describe, "doc_id bigint, text_hash bigint, node bigint, size bigint, counts binary, leading array<bigint>")


def _pivots(leading: DataFrame) -> DataFrame:
    """(pivot, node, shared): texts that share leading shingles with a smaller node, the smallest for those shingles."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, pivot = None, 0                       # a run may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                key, who = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                new = np.concatenate([[key[0] != last], key[1:] != key[:-1]])
                first = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
                pivots = np.where(first < 0, pivot, who[first])
                last, pivot = key[-1], pivots[-1]
                pairs, shared = np.unique(np.stack([pivots, who], 1)[pivots != who], axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(shared)], ["pivot", "node", "shared"])

    return (leading.repartition("shingle").sortWithinPartitions("shingle", "node")
            .mapInArrow(runs, "pivot bigint, node bigint, shared bigint").groupBy("pivot", "node").agg(F.sum("shared").alias("shared")))


def _shingles_of(docs: DataFrame, texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles) of the given ``nodes`` (one column, may repeat); other texts are neither split nor shuffled."""
    one_text = texts.select("node", "text_hash").join(nodes.distinct(), "node", "left_semi").groupBy("node").agg(F.min("text_hash").alias("text_hash"))
    wanted = HashFilter(one_text.select("text_hash"), bits=24)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = batch.filter(pa.array(wanted.maybe(batch.column(0).to_numpy())))
            sets = {node(s): s.view(np.int64) for _, s in shingle_sets(some.column(1))}
            yield pa.RecordBatch.from_arrays([pa.array(list(sets), pa.int64()), pa.array(list(sets.values()), pa.list_(pa.int64()))], ["node", "shingles"])

    found = docs.select(F.xxhash64("text"), "text").mapInArrow(gather, "node bigint, shingles array<bigint>")
    return saved(found.join(nodes.distinct(), "node", "left_semi").dropDuplicates(["node"]), "shingle-sets")


def _verified(docs: DataFrame, texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of nodes whose shingle sets are similar enough; only their sets are gathered."""
    sets = _shingles_of(docs, texts, pairs.select(F.explode(F.array("a", "b")).alias("node")))
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    both = pairs.join(right, "b").join(left, "a").withColumn("shared", F.size(F.array_intersect("sa", "sb")))
    return both.where(100 * F.col("shared") >= PERCENT * (F.size("sa") + F.size("sb") - F.col("shared"))).select("a", "b")


def _possible(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose sizes, and then count vectors, allow enough overlap."""
    sizes = points.select("node", "size")
    near = (pairs.join(sizes.toDF("a", "na"), "a").join(sizes.toDF("b", "nb"), "b")
            .where(100 * F.least("na", "nb") >= PERCENT * F.greatest("na", "nb")))
    counts = points.select("node", "counts")
    rows = near.join(counts.toDF("a", "ca"), "a").join(counts.toDF("b", "cb"), "b").select("a", "b", (F.col("na") + F.col("nb")).alias("both"), "ca", "cb")

    def bound(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                most = np.array([overlap_bound(x, y) for x, y in zip(frame["ca"], frame["cb"])])
                yield frame.loc[most >= OVERLAP * frame["both"].to_numpy(), ["a", "b"]]

    return rows.mapInPandas(bound, "a bigint, b bigint")


def box_search(texts: pd.DataFrame, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs in different groups whose count vectors allow enough overlap, leaf by leaf.

    ``texts`` has cells (pivot, block, ask) of texts to compare with the ``asked`` ones among them
    or, without any, with those ``outside`` the pivot's group.  Both sides are packed into leaves
    of similar size; a leaf's box has the largest count of each coordinate and the smallest
    size.  The caller may join groups in ``group`` between two steps.
    """
    counts, size, node_id = (texts[c].to_numpy() for c in ("counts", "size", "node"))
    asked, outside = texts["asked"].to_numpy(bool), texts["outside"].to_numpy(bool)
    points = np.stack([coarser(np.frombuffer(c, np.uint16), GROUPS) for c in counts]).astype(np.int32)
    fine = np.array([len(c) for c in counts]) > 2 * GROUPS
    for cell in texts.groupby(["pivot", "block", "ask"], sort=False).indices.values():
        cell = cell[np.argsort(size[cell], kind="stable")]
        among = asked[cell]
        sides = (cell[~among], cell[among]) if among.any() else (cell, cell[outside[cell]])
        if not len(sides[0]) or not len(sides[1]):
            continue
        cuts = [np.arange(0, len(side), LEAF) for side in sides]
        held, others = (np.split(side, cut[1:]) for side, cut in zip(sides, cuts))
        box, other_box = (np.maximum.reduceat(points[side], cut) for side, cut in zip(sides, cuts))
        least, other_least = (size[side[cut]] for side, cut in zip(sides, cuts))
        for k, x in enumerate(held):
            for other in np.flatnonzero(np.minimum(box[k], other_box).sum(1) >= OVERLAP * (least[k] + other_least)):
                y = others[other]
                # two texts outside the pivot's group meet twice; once is enough
                apart = (group[x][:, None] != group[y]) & (~outside[x][:, None] | (node_id[x][:, None] < node_id[y]))
                if apart.any():
                    i, j = np.nonzero(apart & (np.minimum(points[x][:, None], points[y]).sum(2) >= OVERLAP * (size[x][:, None] + size[y])))
                    i, j = x[i], y[j]
                    # long texts are compared once more, at their full resolution
                    good = [not (fine[a] and fine[b]) or overlap_bound(counts[a], counts[b]) >= OVERLAP * (size[a] + size[b]) for a, b in zip(i, j)]
                    yield i[good], j[good]


def joining_links(texts: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join the groups of ``texts``, whose ``shingles`` are given, as far as links allow."""
    group, size, node_id = texts["component"].to_numpy(copy=True), texts["size"].to_numpy(), texts["node"].to_numpy()
    bounds = np.concatenate([[0], np.cumsum(size)])
    number = np.unique(np.concatenate(texts["shingles"].to_list()), return_inverse=True)[1]
    own = [number[a:b] for a, b in zip(bounds, bounds[1:])]
    marked, links = np.zeros(len(number), bool), []
    for held, asked in box_search(texts, group):
        for y in np.unique(asked):
            x = held[asked == y]
            x = x[group[x] != group[y]]
            marked[own[y]] = True
            shared = np.array([np.count_nonzero(marked[own[k]]) for k in x], np.int64)
            marked[own[y]] = False
            for k in x[100 * shared >= PERCENT * (size[x] + size[y] - shared)]:
                if group[k] != group[y]:
                    links.append((node_id[k], node_id[y]))
                    group[group == group[k]] = group[y]
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def _between_groups(docs: DataFrame, described: DataFrame, under: DataFrame, points: DataFrame) -> DataFrame:
    """Links (a, b) that join different groups under one pivot; ``under``: pivot, node, component."""
    own = under.where("node = pivot").select("pivot", F.col("component").alias("main"))
    texts = under.join(own, "pivot").withColumn("outside", F.col("component") != F.col("main"))
    counts = (texts.groupBy("pivot").agg(F.count_if("outside").alias("outsiders"), F.count(F.lit(1)).alias("texts")).where("outsiders > 0")
              .select("pivot", F.ceil(F.col("texts") / BLOCK_ROWS).cast("int").alias("blocks"), F.ceil(F.col("outsiders") / BLOCK_ROWS).cast("int").alias("asks")))
    texts = saved(texts.join(counts, "pivot").drop("main"), "divided-pivots")
    part = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    held = texts.withColumn("block", part("blocks")).withColumn("ask", F.explode(F.sequence(F.lit(0), F.col("asks") - 1)))
    # a small pivot is one cell, which has every text once
    asked = (texts.where("outside AND blocks > 1").withColumn("ask", part("asks"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    rows = held.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
    tasks = texts.count() // BLOCK_ROWS + 1
    cells = (rows.withColumn("task", F.pmod(F.xxhash64("pivot", "block", "ask"), F.lit(tasks)))
             .select("task", "pivot", "block", "ask", "asked", "outside", "node", "component").join(points, "node"))

    def near(texts: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros(len(texts), bool)
        for x, y in box_search(texts, texts["component"].to_numpy()):
            found[x] = found[y] = True
        return texts[found]

    possible = saved(cells.groupBy("task").applyInPandas(near, cells.schema), "near-texts")
    return possible.join(_shingles_of(docs, described, possible.select("node")), "node").groupBy("task").applyInPandas(joining_links, "a bigint, b bigint")


def similar_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, text_hash and representative.

    One row of each group is its representative (with every row that repeats it).
    """
    texts = saved(_described(docs), "described-texts")
    points = texts.where("size > 0").select("node", "size", "counts").dropDuplicates(["node"])
    pivots = saved(_pivots(texts.select(F.explode("leading").alias("shingle"), "node")), "pivots")

    first = pivots.groupBy("node").agg(F.max_by("pivot", F.struct("shared", "pivot")).alias("pivot"))
    pairs = saved(_possible(first.select(F.col("pivot").alias("a"), F.col("node").alias("b")), points), "pivot-pairs")
    groups = saved(components(_verified(docs, texts, pairs)), "first-groups")

    members = pivots.select("pivot", "node").unionByName(pivots.select("pivot", F.col("pivot").alias("node")).distinct())
    under = (members.join(groups.withColumnRenamed("id", "node"), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    more = _between_groups(docs, texts, under, points)
    final = components(groups.toDF("a", "b").unionByName(more))  # groups found before are stars already

    ids = texts.join(final.withColumnRenamed("id", "node"), "node", "left").select("doc_id", "text_hash", "size", F.coalesce("component", "node").alias("group"))
    least = ids.where("size > 0 AND doc_id IS NOT NULL").groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("least"))
    grouped = F.col("size") > 0
    return ids.join(least, "group", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(grouped, F.col("least.doc_id")).otherwise(F.col("doc_id")).alias("component_id"), "text_hash",
        F.coalesce(~grouped | (F.struct("doc_id", "text_hash") == F.col("least")) | F.col("doc_id").isNull(), F.lit(True)).alias("representative"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more."""
    return similar_groups(read_table(spark, base, "documents")).select("doc_id", "n_shingles", "component_id")
