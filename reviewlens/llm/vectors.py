"""Blocks of vectors and queries for searches of a query set against all rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.indexing import ordered_index
from reviewlens.session import materialize

# Numbers in a block of vectors and in a block of queries; both fit a task at any dimension.
BLOCK_CELLS = 1 << 21
QUERY_CELLS = 1 << 17


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """(vec_id, v) with one row per id and only finite, non-empty vectors.

    Of an id with several vectors the smallest one counts.
    """
    rows = table.select(F.col(key).alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where("vec_id IS NOT NULL AND size(v) > 0").where(finite).groupBy("vec_id").agg(F.min("v").alias("v"))


def without_spare_copies(vectors: DataFrame, copies: int) -> DataFrame:
    """Keep the ``copies`` smallest ids of every distinct vector.

    Copies tie in every search and smaller ids win, so the others can't
    be among the best.
    """
    rank = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    return vectors.withColumn("_rank", rank).where(F.col("_rank") <= copies).drop("_rank")


def in_blocks(vectors: DataFrame, *order: Column) -> DataFrame:
    """Add ``block``: equal parts of the vectors, from 0 in the given order."""
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 1
    return materialize(
        ordered_index(vectors, [*order, "vec_id"], "block", base=0).withColumn(
            "block", F.floor(F.col("block") / max(1, BLOCK_CELLS // width)).cast("int")
        )
    )


def stacked(part: pd.DataFrame, width: int) -> tuple[pd.DataFrame, np.ndarray]:
    """The rows whose vectors have ``width`` numbers, and those as a matrix."""
    part = part[part["v"].map(len) == width]
    return part, np.stack(part["v"].to_numpy()) if len(part) else np.empty((0, width))


def search_blocks(vectors: DataFrame, queries: DataFrame, search: Callable, score_type: str) -> DataFrame:
    """(query_id, vec_id, score) from ``search`` on every pair of a vector and a query block.

    ``search(vector_rows, vectors, query_rows, queries)`` gets pandas rows
    and matrices of one width and returns the best of the pair.
    """
    blocks = vectors.select("block").distinct()
    size = queries.agg(F.count("*"), F.max(F.size("v"))).first()
    parts = max(1, -(-size[0] * (size[1] or 1) // QUERY_CELLS))
    dealt = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    # Every query goes once to each block, and every vector once to each query part.
    left = vectors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    numbers = [r[0] for r in blocks.collect()]  # one per block
    right = dealt.withColumn("block", F.explode(F.array(*map(F.lit, numbers)).cast("array<int>")))

    def run(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(rows) and len(asked):
            for width in sorted(set(asked["v"].map(len))):
                a, b = stacked(rows, width), stacked(asked, width)
                if len(a[0]):
                    found.append(search(*a, *b))
        return pd.concat(found[1:] or found)

    schema = f"query_id bigint, vec_id bigint, score {score_type}"
    # Fresh names keep both sides apart where they come from one table.
    left, right = (df.select(*[F.col(c).alias(c) for c in df.columns]) for df in (left, right))
    return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(run, schema)


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their rank, ties to smaller ids."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
