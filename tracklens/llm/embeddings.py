"""Near-duplicate embeddings through a product-quantised index with inverted lists.

Every vector, scaled to unit length, belongs to the inverted list of its nearest coarse
centre and is stored there as codes: one per subspace of its difference from the centre.
Each vector then queries the index:

- a list is probed if the plane between its centre and the query's own is near enough.  A
  neighbour within the search radius r lies off the query by about r / sqrt(dimensions) along
  any one direction; planes up to ``PROBE_SPREAD`` times that are crossed;
- a table of distances from the query to all codes gives the distance to each member's
  approximation.  The limit is widened by that member's own stored quantisation error;
- what passes is ranked again by exact cosine in double precision, so no link is false.

Defined results: vectors that are null, zero, or with null or non-finite components link
with nothing; vectors of each length have an index of their own; equal vectors link with each other; a row
without an id links with nothing; rows repeated under one id are one vector; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.components import components
from tracklens.llm.storage import saved
from tracklens.sources.tables import read_table

#: Vectors that the index is fitted on at most (every vector is indexed).
TRAINING_ROWS = 20_000
#: Vectors per inverted list aimed at, and lists at most.
LIST_ROWS, MOST_LISTS = 100, 4096
SUBSPACES, CODES = 8, 32
#: Members of a list, and queries to it, that one task compares at a time.
BLOCK_ROWS = 2_000
#: Standard deviations allowed for when probing lists and when comparing codes.
PROBE_SPREAD, CODE_SPREAD = 2.0, 4.0


def _kmeans(x: np.ndarray, k: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    centres = x[np.random.default_rng(seed).choice(len(x), k, replace=False)].copy()
    for _ in range(rounds):
        near = np.argmin((centres ** 2).sum(1) - 2 * x @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        count = np.bincount(near, minlength=k)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


@dataclass
class Index:
    centres: np.ndarray    # (lists, dimensions)
    codebook: np.ndarray   # (subspaces, codes, dimensions of a subspace), zero-padded

    @classmethod
    def fit(cls, x: np.ndarray, lists: int) -> "Index":
        centres = _kmeans(x, min(lists, len(x)))
        rest = cls.cut(x - centres[np.argmin((centres ** 2).sum(1) - 2 * x @ centres.T, axis=1)])
        return cls(centres, np.stack([_kmeans(rest[:, m], min(CODES, len(x))) for m in range(SUBSPACES)]))

    @staticmethod
    def cut(x: np.ndarray) -> np.ndarray:
        """(rows, subspaces, dimensions of a subspace)"""
        return np.pad(x, ((0, 0), (0, -x.shape[1] % SUBSPACES))).reshape(len(x), SUBSPACES, -1)

    def tables(self, rest: np.ndarray) -> np.ndarray:
        """Squared distance of each part of ``rest`` (cut) to each code: (rows, subspaces, codes)."""
        return ((rest ** 2).sum(2)[:, :, None] + (self.codebook ** 2).sum(2)[None]
                - 2 * np.einsum("nmd,mkd->nmk", rest, self.codebook, optimize=True))

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and quantisation error of each vector."""
        own = np.argmin((self.centres ** 2).sum(1) - 2 * x @ self.centres.T, axis=1)
        rest = self.cut(x - self.centres[own])
        codes = np.argmin(self.tables(rest), axis=2)
        near = self.codebook[np.arange(SUBSPACES)[None], codes]
        return own, codes.astype(np.uint8), np.sqrt(((rest - near) ** 2).sum((1, 2)))

    def probes(self, x: np.ndarray, radius: float) -> list[np.ndarray]:
        """The lists to search for vectors within ``radius`` of each row."""
        far = (self.centres ** 2).sum(1) - 2 * x @ self.centres.T
        own = np.argmin(far, axis=1)
        apart = np.sqrt(np.maximum(((self.centres ** 2).sum(1)[:, None] + (self.centres ** 2).sum(1) - 2 * self.centres @ self.centres.T), 1e-12))
        plane = (far - far[np.arange(len(x)), own][:, None]) / (2 * apart[own])
        return [np.flatnonzero(row <= PROBE_SPREAD * radius / np.sqrt(x.shape[1]) + 1e-9) for row in plane]


def _groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node connected to each of n nodes through the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept."""
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    good = (F.col("vec_id").isNotNull() & F.col("x").isNotNull() & F.exists("x", lambda v: v != 0)
            & F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    rows = rows.withColumn("x", F.when(F.coalesce(good, F.lit(False)), F.col("x")))
    # equal vectors are searched once; the smallest id stands for them
    distinct = saved(rows.where("x IS NOT NULL").groupBy("x").agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies")), "distinct-vectors")
    widths = distinct.groupBy(F.size("x").alias("width")).count().where("count > 1").collect()
    if not widths:
        found = spark.createDataFrame([], "id bigint, root bigint, links bigint")
    else:
        found = reduce(DataFrame.unionByName, [_linked(distinct.where(F.size("x") == w["width"]), w["count"], least_cosine) for w in widths])
    joined = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(components(found.select("id", "root")), "id", "left")
              .select("x", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return (rows.join(joined, "x", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _linked(usable: DataFrame, rows: int, least_cosine: float) -> DataFrame:
    """Links between distinct vectors of one length (id, copies, x): id, root and links; roots connect what is linked."""
    spark, radius = usable.sparkSession, float(np.sqrt(2 - 2 * least_cosine))
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS).select("x").toPandas()
    x = np.stack(sample["x"].to_numpy())
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    index = spark.sparkContext.broadcast(Index.fit(x, int(np.clip(rows // LIST_ROWS, 1, MOST_LISTS))))  # bounded by the sample

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = np.stack(frame["x"].to_numpy())
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                own, codes, error = index.value.encode(x)
                yield pd.DataFrame({"id": frame["id"], "copies": frame["copies"], "x": list(x), "list": own, "error": error,
                                    "codes": [c.tobytes() for c in codes], "probes": index.value.probes(x, radius)})

    placed = saved(usable.select("id", "copies", "x").mapInPandas(
        place, "id bigint, copies bigint, x array<double>, list int, error double, codes binary, probes array<int>"), "vector-codes")
    # a long list is dealt into blocks; every query to it meets every block
    sizes = placed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    asked = placed.select(F.explode("probes").alias("list")).groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("asks"))
    blocks = F.broadcast(saved(sizes.join(asked, "list"), "list-sizes"))  # at most MOST_LISTS rows
    turn = F.xxhash64("id")
    members = (placed.drop("probes").join(blocks, "list").withColumn("block", F.pmod(turn, "blocks").cast("int"))
               .withColumn("ask", F.explode(F.sequence(F.lit(0), F.col("asks") - 1))))
    queries = (placed.select("id", "x", F.explode("probes").alias("list")).join(blocks, "list").withColumn("ask", F.pmod(turn, "asks").cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))

    def search(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"id": [], "root": [], "links": []})
        ix, q, m = index.value, np.stack(asked["x"].to_numpy()), np.stack(held["x"].to_numpy())
        codes = np.stack([np.frombuffer(c, np.uint8) for c in held["codes"]])
        error = held["error"].to_numpy()
        reach = radius ** 2 + error ** 2 + CODE_SPREAD * 2 * radius * error / np.sqrt(q.shape[1]) + 1e-9
        a, b = [], []
        for at in range(0, len(q), 256):
            tables = ix.tables(ix.cut(q[at:at + 256] - ix.centres[key[0]]))
            far = sum(tables[:, k, codes[:, k]] for k in range(SUBSPACES))
            i, j = np.nonzero(far <= reach)
            close = np.einsum("nd,nd->n", q[at + i], m[j]) >= least_cosine
            a.append(at + i[close])
            b.append(j[close])
        a, b = np.concatenate(a), np.concatenate(b)
        asked_id, held_id = asked["id"].to_numpy(), held["id"].to_numpy()
        other = asked_id[a] != held_id[b]
        a, b = a[other], b[other]
        links = np.bincount(a, held["copies"].to_numpy()[b], len(q)).astype(int)
        ids, spot = np.unique(np.concatenate([asked_id, held_id]), return_inverse=True)
        root = ids[_groups(len(ids), spot[a], spot[len(q) + b])]
        out = pd.DataFrame({"id": np.concatenate([asked_id, ids]), "root": np.concatenate([asked_id, root]),
                            "links": np.concatenate([links, np.zeros(len(ids), int)])})
        return out[(out["links"] > 0) | (out["id"] != out["root"])]

    keys = ["list", "block", "ask"]
    queries = queries.toDF(*queries.columns)  # new names for columns that both sides took from one table
    return saved(queries.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInPandas(search, "id bigint, root bigint, links bigint"), "vector-links")


def duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return near_duplicates(read_table(spark, base, "embeddings"))
