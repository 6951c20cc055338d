"""Merkle manifest of a document table, with proofs by checkpoint and recompute.

Every document is a leaf of its group's hash tree, and the groups' roots are
the leaves of one more tree.  Only every third level is stored.  A proof
needs the siblings on all levels: each aligned subtree between two stored
levels is hashed again from its stored nodes, hands out the siblings and is
forgotten.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.indexing import ordered_index
from reviewlens.session import staged

FANOUT = 8
STORED_EVERY = 3
SUBTREE = FANOUT**STORED_EVERY
PATH = "left array<string>, right array<string>"


def digest_of(*values: str) -> Column:
    """Digest of a row: every value as its length in bytes, a colon and the value; ``-`` for null."""

    def marked(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(marked, values)), 256)


def _levels(nodes: list[str], tree_nodes: int) -> list[list[str]]:
    """The nodes of a subtree level by level, up to the next stored level or the tree's root."""
    levels = [nodes]
    while len(levels) <= STORED_EVERY and tree_nodes > 1:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
        tree_nodes = -(-tree_nodes // FANOUT)
    return levels


def _next_stored(nodes: DataFrame) -> DataFrame:
    """One node for every aligned subtree of ``nodes`` (tree, nodes, at, node)."""

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows, first = rows.sort_values("at"), rows.iloc[0]
        node = _levels(rows["node"].tolist(), first["nodes"])[-1][0]
        return pd.DataFrame({"tree": [first["tree"]], "nodes": [-(-first["nodes"] // SUBTREE)], "at": [first["at"] // SUBTREE], "node": [node]})

    grouped = nodes.select("tree", "nodes", "at", "node").groupBy("tree", F.floor(F.col("at") / SUBTREE))
    return grouped.applyInPandas(top, "tree bigint, nodes bigint, at bigint, node string")


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees, leaves first; the last one holds a root for every tree."""
    levels = [leaves]
    while levels[-1].where("nodes > 1").head(1):
        levels.append(staged(_next_stored(levels[-1])))
    return levels


def paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf with the digests beside its path to the root.

    ``above`` (tree, at, left, right, ...) continues the path over the
    trees' roots.  ``left`` and ``right`` hold, level by level, what stands
    before and after the leaf's own node in the text that is hashed.
    """

    def extend(rows: pd.DataFrame, parents: pd.DataFrame) -> pd.DataFrame:
        rows, parent = rows.sort_values("at"), parents.iloc[0]
        levels = _levels(rows["node"].tolist(), rows["nodes"].iloc[0])[:-1]
        left, right = [], []
        for i in range(len(rows)):
            before, after = [], []
            for nodes in levels:
                start = i - i % FANOUT
                before.append("".join(nodes[start:i]))
                after.append("".join(nodes[i + 1 : start + FANOUT]))
                i //= FANOUT
            left.append([*before, *parent["left"]])
            right.append([*after, *parent["right"]])
        inherited = {c: parent[c] for c in parents.columns if c not in ("tree", "at", "left", "right")}
        return rows.assign(left=left, right=right, **inherited)

    inherited = [f"{f.name} {f.dataType.simpleString()}" for f in above.schema if f.name not in ("tree", "at", "left", "right")]
    for nodes in reversed(levels):
        if nodes is levels[-1] and len(levels) > 1:
            continue  # the roots, whose path is given
        own = [f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema]
        grouped = nodes.groupBy("tree", F.floor(F.col("at") / SUBTREE))
        above = grouped.cogroup(above.groupBy("tree", "at")).applyInPandas(extend, ", ".join([*own, PATH, *inherited]))
        if nodes is not levels[0]:
            above = above.drop("nodes", "node")
    return above


@dataclass
class Manifest:
    """Stored levels of the groups' trees and of the tree over their roots."""

    levels: list[DataFrame]
    top: list[DataFrame]

    @property
    def root(self) -> str | None:
        """Digest of the whole table; None for an empty one."""
        last = self.top[-1].head(1)
        return last[0]["node"] if last else None

    def proofs(self) -> DataFrame:
        """(key, leaf, subroot, left, right, carried columns) of every row."""
        whole = self.top[-1].select("tree", "at", F.array().cast("array<string>").alias("left"), F.array().cast("array<string>").alias("right"))
        subroots = paths(self.top, whole).select(F.col("at").alias("tree"), F.lit(0).cast("bigint").alias("at"), "left", "right", F.col("node").alias("subroot"))
        return paths(self.levels, subroots).drop("tree", "nodes", "at").withColumnRenamed("node", "leaf")


def build_manifest(rows: DataFrame, key: str, group: str, leaf: Column, **carried: Column) -> Manifest:
    """Hash trees over ``rows``, one for each value of ``group`` in order of ``key``.

    ``leaf`` is a row's digest; ``carried`` columns stay beside it for
    :meth:`Manifest.proofs`.  Runs of eight nodes, or fewer at the end, are
    hashed together until one is left.  A null group comes first and null
    keys come first in their group.  Rows that repeat a key are ordered by
    their digests, so reruns agree.  An empty table has no root.
    """
    leaves = staged(rows.select(F.col(group).alias("_group"), F.col(key).alias("key"), leaf.alias("node"), *[c.alias(n) for n, c in carried.items()]))
    placed = ordered_index(leaves, ["_group", "key", "node"], "_place", base=0)
    sizes = placed.groupBy("_group").agg(F.min("_place").alias("_first"), F.count("*").alias("nodes"))
    trees = staged(ordered_index(staged(sizes), ["_group"], "tree", base=0).withColumnRenamed("_group", "_tree_group"))
    joined = placed.join(trees, F.col("_group").eqNullSafe(F.col("_tree_group")))
    columns = ["tree", "nodes", (F.col("_place") - F.col("_first")).alias("at"), "node", "key", *carried]
    levels = grow(staged(joined.select(*columns)))
    count = trees.count()
    roots = levels[-1].select(F.lit(0).cast("bigint").alias("tree"), F.lit(count).cast("bigint").alias("nodes"), F.col("tree").alias("at"), "node")
    return Manifest(levels, grow(staged(roots)))


def folded(leaf: Column, left: Column, right: Column) -> Column:
    """The root that a leaf digest and the digests beside its path lead to."""
    return F.aggregate(F.arrays_zip(left.alias("left"), right.alias("right")), leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def siblings(left: Column, right: Column) -> Column:
    """All digests of a proof as one text, level by level."""
    return F.array_join(F.zip_with(left, right, lambda before, after: F.concat(before, after)), "")
