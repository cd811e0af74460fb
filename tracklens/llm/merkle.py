"""Merkle manifest of a dataset: one digest per row, per group and for everything, with proofs.

Rows of a group are ordered and numbered.  Every three consecutive nodes of a level, or what
is left at its end, hash to one parent until one node remains: the group's root.  The groups'
roots form a tree of the same kind.

Levels are kept as text.  An aligned block of ``BLOCK`` consecutive nodes holds each of its
levels as one string of joined hex digests, so parents are hashes of fixed-width substrings
and the siblings of a node are the substrings beside it.  A block's last digest is a node of
the next, ``BLOCK`` times smaller table, which is treated alike.  No task ever holds more than
a block, however large the group, and all of it is built-in SQL functions.

Defined results: an empty table gives an empty result; rows that are equal in all columns
are nodes of their own, side by side; rows without an id come first in their group, rows
without a group form a group of their own that precedes the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.llm.storage import saved
from tracklens.operators.ranking import global_positions, group_ranks

#: Children of a node, levels that a block holds, and nodes of its lowest level.
CHILDREN, LEVELS = 3, 6
BLOCK = CHILDREN ** LEVELS
HEX = 64


def digest(*values: Column) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and itself; nulls as ``-``."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _slice(level: Column, start: Column, width: Column) -> Column:
    """``width`` digests of a level from digest number ``start``."""
    return F.substring(level, (start * HEX + 1).cast("int"), (width * HEX).cast("int"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (tree, place, digest, item): tree, block, single, items, level0 to level<LEVELS>, top.

    A tree's only block (``single``) stops at one node; others go through all levels, since
    their last nodes have neighbours in other blocks.
    """
    own = F.floor(F.col("place") / BLOCK)
    # the first node of the second block is also shown to the first one, which so knows that it isn't alone
    seen = F.when(F.col("place") == BLOCK, F.array(own - 1, own)).otherwise(F.array(own))
    blocks = (nodes.withColumn("block", F.explode(seen)).groupBy("tree", "block")
              .agg(F.array_sort(F.collect_list(F.struct("place", "digest", "item"))).alias("nodes"), F.max("place").alias("last"))
              .withColumn("single", F.col("last") < BLOCK)
              .withColumn("nodes", F.filter("nodes", lambda n: n["place"] < (F.col("block") + 1) * BLOCK))
              .select("tree", "block", "single", F.transform("nodes", lambda n: n["item"]).alias("items"),
                      F.array_join(F.transform("nodes", lambda n: n["digest"]), "").cast("binary").alias("level0")))
    for k in range(LEVELS):
        level = F.col(f"level{k}")
        parents = F.ceil(F.octet_length(level) / (CHILDREN * HEX))
        joined = F.array_join(F.transform(F.sequence(F.lit(0).cast("long"), parents - 1),
                                          lambda i: F.sha2(_slice(level, i * CHILDREN, F.lit(CHILDREN)), 256)), "")
        blocks = blocks.withColumn(f"level{k + 1}", F.when(~F.col("single") | (F.octet_length(level) > HEX), joined.cast("binary")))
    return blocks.withColumn("top", F.coalesce(*[F.col(f"level{k}") for k in range(LEVELS, -1, -1)]).cast("string"))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """The tables of blocks above ``nodes``, up to one block for each tree."""
    tables = [saved(_blocks(nodes), "tree-blocks")]
    while not tables[-1].where(~F.col("single")).isEmpty():
        tables.append(saved(_blocks(tables[-1].select("tree", F.col("block").alias("place"), F.col("top").alias("digest"), F.lit(0).alias("item"))), "tree-blocks"))
    return tables


def _descend(tables: Sequence[DataFrame], above: DataFrame, kept: Sequence[str]) -> DataFrame:
    """item, digest, path and the columns ``kept`` of every lowest node.

    ``above`` has a row for each tree: tree, path and ``kept``.  A path lists the digests left
    and right of a node and of its ancestors, from the bottom up.
    """
    above = above.withColumn("place", F.lit(0).cast("long"))
    for table in reversed(tables):
        def beside(i: Column) -> Column:
            sides = []
            for k in range(LEVELS):
                at = F.floor(i / CHILDREN ** k)
                turn = at % CHILDREN
                level = F.col(f"level{k}")
                sides.append(F.when(F.col(f"level{k + 1}").isNotNull(), F.struct(
                    _slice(level, at - turn, turn).cast("string").alias("left"),
                    _slice(level, at + 1, CHILDREN - 1 - turn).cast("string").alias("right"))))
            return F.filter(F.array(*sides), lambda s: s.isNotNull())

        nodes = F.transform("items", lambda item, i: F.struct(
            (F.col("block") * BLOCK + i).alias("place"), _slice(F.col("level0"), i, F.lit(1)).cast("string").alias("digest"), item.alias("item"), beside(i).alias("path")))
        above = (table.join(above.select("tree", F.col("place").alias("block"), F.col("path").alias("rest"), *kept), ["tree", "block"])
                 .select("tree", "rest", *kept, F.explode(nodes).alias("node"))
                 .select("tree", "node.place", "node.digest", "node.item", F.concat("node.path", "rest").alias("path"), *kept))
    return above.select("item", "digest", "path", *kept)


def manifest(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """``rows`` with path, subroot and root added (columns of these names are replaced).

    ``leaf`` is the column with each row's digest; rows are ordered by ``order`` within ``group``.
    """
    columns = [c for c in rows.columns if c not in ("path", "subroot", "root")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"), F.struct(*columns).alias("item"))
    places = group_ranks(leaves, ["tree"], [F.col("key").asc_nulls_first(), F.col("digest"), F.xxhash64("item")], "place")
    groups = _grow(places)
    roots = groups[-1].select("tree", F.col("top").alias("digest"))
    ranked = global_positions(roots, [F.col("tree")], "place").select(
        F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), "digest", F.col("tree").alias("item"))
    whole = _grow(ranked)
    top = whole[-1].select("tree", F.array().cast("array<struct<left:string,right:string>>").alias("path"), F.col("top").alias("root"))
    above = _descend(whole, top, ["root"]).select(F.col("item").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    return _descend(groups, saved(above, "group-paths"), ["subroot", "root"]).select("item.*", "path", "subroot", "root")


def proof(path: Column) -> Column:
    """All siblings on a path, joined from left to right and from the bottom up."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
