"""Exact k nearest neighbours by Euclidean distance without pairing every row.

1. Identical vectors are grouped first: a group of copies (however large) becomes one
   distinct vector with its size and its ``k + 1`` smallest ids, so copies never turn
   into pairs.
2. Medians over all coordinates cut the distinct vectors into parts of about equal size, and
   each task cuts its part on into boxes of ``BOX_ROWS`` vectors.
3. A vector's own box holds ``k + 1`` ids within some distance.  Its nearest ids are at most
   that far away, so it only visits parts, and in them boxes, that begin within that
   distance.  Ties are included.

The number of vectors compared with one vector thus hardly depends on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.session import work_path

#: Distinct vectors of a part, parts at most, and vectors that the cuts between parts are chosen on.
PART_ROWS, MOST_PARTS, SAMPLE_ROWS = 20_000, 4_096, 100_000
#: Vectors of a box.
BOX_ROWS = 64


def _similarity(d: F.Column) -> F.Column:
    """1 / distance, +Infinity for equal vectors."""
    return F.when(d == 0, F.lit(float("inf"))).otherwise(F.lit(1.0) / d)


def halves(x: np.ndarray, rows: np.ndarray) -> tuple[int, float, np.ndarray]:
    """The widest coordinate of some rows of ``x``, a value that halves them, and which rows are above it."""
    some = x[rows]
    column = int(np.argmax(some.max(0) - some.min(0)))
    cut = float(np.median(some[:, column]))
    above = some[:, column] > cut
    if not above.any():                                # more than half of the rows have the largest value
        cut = float(some[:, column][some[:, column] < cut].max(initial=-np.inf))
        above = some[:, column] > cut
    return column, cut, above


def boxes(x: np.ndarray, size: int = BOX_ROWS) -> list[np.ndarray]:
    """Rows of distinct vectors in boxes of at most ``size``."""
    out, left = [], [np.arange(len(x))] if len(x) else []
    while left:
        rows = left.pop()
        if len(rows) <= size:
            out.append(rows)
        else:
            above = halves(x, rows)[2]
            left += [rows[above], rows[~above]]
    return out


class Cuts:
    """A tree of cuts that deals vectors to parts."""

    def __init__(self, x: np.ndarray, parts: int):
        self.nodes: list[tuple[int, float, int, int]] = []      # column, cut, next node above and below; a part is -1 - part
        self.parts = 0
        self.root = self._grow(x, np.arange(len(x)), parts)

    def _grow(self, x: np.ndarray, rows: np.ndarray, parts: int) -> int:
        if parts <= 1 or len(rows) < 2:
            self.parts += 1
            return -self.parts
        column, cut, above = halves(x, rows)
        at = len(self.nodes)
        self.nodes.append((column, cut, 0, 0))
        self.nodes[at] = (column, cut, self._grow(x, rows[above], parts // 2), self._grow(x, rows[~above], parts - parts // 2))
        return at

    def part_of(self, x: np.ndarray) -> np.ndarray:
        out, left = np.zeros(len(x), np.int64), [(self.root, np.arange(len(x)))]
        while left:
            node, rows = left.pop()
            if node < 0:
                out[rows] = -1 - node
            elif len(rows):
                column, cut, up, down = self.nodes[node]
                above = x[rows, column] > cut
                left += [(up, rows[above]), (down, rows[~above])]
        return out


def _apart(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distance of each vector from a box."""
    return np.sqrt((np.maximum(np.maximum(low - x, x - high), 0) ** 2).sum(-1))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(2))


def reach(x: np.ndarray, sizes: np.ndarray, ids: int) -> np.ndarray:
    """For each vector, a distance within which its own box holds ``ids`` ids (infinite if it holds fewer)."""
    out = np.full(len(x), np.inf)
    for rows in boxes(x, max(BOX_ROWS, 2 * ids)):
        d = _distances(x[rows], x[rows])
        order = np.argsort(d, axis=1)
        enough = np.cumsum(sizes[rows][order], axis=1) >= ids
        found = enough.any(1)
        out[rows[found]] = np.take_along_axis(d, order, 1)[found, enough.argmax(1)[found]]
    return out


def within(queries: np.ndarray, radius: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Query, member and distance of all pairs within each query's radius, and how many pairs were compared."""
    found, compared = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0
    for rows in boxes(members):
        box = members[rows]
        asked = np.flatnonzero(_apart(queries, box.min(0), box.max(0)) <= radius)
        if len(asked):
            d = _distances(queries[asked], box)
            i, j = np.nonzero(d <= radius[asked][:, None])
            found.append((asked[i], rows[j], d[i, j]))
            compared += d.size
    return *(np.concatenate(c) for c in zip(*found)), compared


def k_nearest(points: DataFrame, id_col: str, cols: Sequence[str], k: int) -> DataFrame:
    """For each id with a complete vector, its ``k`` most similar other ids:
    ``id, rank, neighbor_id, similarity`` (similarity descending, ties by neighbor id)."""
    spark, cols = points.sparkSession, list(cols)
    valid = points.where(F.expr(" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in cols))) \
        .select(F.col(id_col).alias("id"), *[F.col(c).cast("double").alias(c) for c in cols])
    root = work_path(spark, "neighbours")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    groups = stored(valid.groupBy(*cols).agg(F.min("id").alias("vid"), F.count(F.lit(1)).alias("size")), "groups")
    members = valid.join(groups.select(*cols, "vid"), cols).select("id", "vid")
    first_ids = (members.withColumn("_r", F.row_number().over(Window.partitionBy("vid").orderBy("id")))
                 .where(F.col("_r") <= k + 1).drop("_r"))

    sample = groups.select("vid", *cols).orderBy(F.xxhash64("vid"), "vid").limit(SAMPLE_ROWS).toPandas()[cols].to_numpy(float)
    cuts = Cuts(sample, min(MOST_PARTS, -(-groups.count() // PART_ROWS)))     # at most MOST_PARTS nodes
    vectors = ", ".join(f"{c} double" for c in cols)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(part=cuts.part_of(frame[cols].to_numpy()))

    def own_reach(frame: pd.DataFrame) -> pd.DataFrame:
        # a little more, so that distances of equal similarity are all within
        return frame.assign(radius=reach(frame[cols].to_numpy(), frame["size"].to_numpy(), k + 1) * (1 + 1e-12))

    schema = f"{vectors}, vid bigint, size bigint, part bigint"
    placed = stored(groups.select(*cols, "vid", "size").mapInPandas(deal, schema).groupBy("part").applyInPandas(own_reach, f"{schema}, radius double"), "placed")
    limits = placed.groupBy("part").agg(*[F.min(c).alias(f"low_{c}") for c in cols], *[F.max(c).alias(f"high_{c}") for c in cols]).toPandas()  # one row for each part
    low, high = (limits[[f"{side}_{c}" for c in cols]].to_numpy(float) for side in ("low", "high"))
    numbers = limits["part"].to_numpy()

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x, radius = frame[cols].to_numpy(), frame["radius"].to_numpy()
            for part, a, b in zip(numbers, low, high):
                yield frame[_apart(x, a, b) <= radius].assign(part=part)

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        i, j, d, _ = within(asked[cols].to_numpy(), asked["radius"].to_numpy(), held[cols].to_numpy())
        return pd.DataFrame({"vid": asked["vid"].to_numpy()[i], "uid": held["vid"].to_numpy()[j], "d": d})

    queries = placed.select("vid", "radius", *cols).mapInPandas(visit, f"vid bigint, radius double, {vectors}, part bigint")
    found = (queries.groupBy("part").cogroup(placed.select("part", "vid", *cols).groupBy("part"))
             .applyInPandas(search, "vid bigint, uid bigint, d double"))

    # top k + 1 ids per query vector (its own group included), then drop the query id itself
    expanded = (found.join(first_ids.withColumnRenamed("vid", "uid").withColumnRenamed("id", "neighbor_id"), "uid")
                .select("vid", "neighbor_id", _similarity(F.col("d")).alias("similarity")))
    order = [F.col("similarity").desc(), F.col("neighbor_id").asc()]
    best = (expanded.withColumn("_r", F.row_number().over(Window.partitionBy("vid").orderBy(*order)))
            .where(F.col("_r") <= k + 1).drop("_r"))
    per_id = members.join(best, "vid").where(F.col("id") != F.col("neighbor_id"))
    ranked = per_id.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("id", F.col("rank").cast("int"), "neighbor_id", "similarity")
