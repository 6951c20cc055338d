"""Approximate nearest neighbours by cross-polytope hashing.

Random signs and Hadamard transforms rotate every unit vector quickly; the
signed axis it then lies nearest to is one hash, and two of them make its
bucket in a hash table.  Each query looks up the buckets nearest to it in
every table, and the rows found there are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.vectors import best, in_blocks, search_blocks, stacked, usable_vectors, without_spare_copies
from reviewlens.session import staged

TABLES = 16
# Buckets that a query looks up in every table; a table of 64 numbers has 16,384.
PROBES = 256
# Numbers in the queries and in the vectors that one task compares.
QUERY_CELLS = 1 << 17
VECTOR_CELLS = 1 << 19
# Pairs multiplied at a time.
PAIRS = 1 << 16


def rotated(unit: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation: three times random signs and a Hadamard transform."""
    size = 1 << max(1, (unit.shape[1] - 1).bit_length())
    x = np.zeros((len(unit), size), dtype=np.float32)
    x[:, : unit.shape[1]] = unit
    signs = np.random.default_rng([table, size]).choice(np.float32([-1, 1]), (3, size))
    for turn in signs:
        x = x * turn
        step = 1
        while step < size:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(x), size)
            step *= 2
        x /= np.float32(np.sqrt(size))
    return x


def nearness(unit: np.ndarray, turn: int) -> np.ndarray:
    """How near each vector lies to every signed axis after a rotation."""
    x = rotated(unit, turn)
    return np.stack((x, -x), axis=2).reshape(len(x), -1)


def _buckets(table: int, width: int, first: np.ndarray, second: np.ndarray, axes: int) -> np.ndarray:
    """Numbers of buckets, different for every table and width of vectors."""
    return ((width * TABLES + table) * axes + first.astype(np.int64)) * axes + second


def own_buckets(unit: np.ndarray) -> np.ndarray:
    """(vectors, tables): the bucket of each vector."""
    columns = []
    for table in range(TABLES):
        a, b = (nearness(unit, 2 * table + i) for i in (0, 1))
        columns.append(_buckets(table, unit.shape[1], a.argmax(axis=1), b.argmax(axis=1), a.shape[1]))
    return np.stack(columns, axis=1)


def near_buckets(unit: np.ndarray) -> np.ndarray:
    """(vectors, probes): the buckets whose two axes together lie nearest to each vector."""
    columns = []
    for table in range(TABLES):
        a, b = (nearness(unit, 2 * table + i) for i in (0, 1))
        together = (a[:, :, None] + b[:, None, :]).reshape(len(unit), -1)
        probes = min(PROBES, together.shape[1])
        near = np.argpartition(-together, probes - 1, axis=1)[:, :probes]
        columns.append(_buckets(table, unit.shape[1], near // a.shape[1], near % a.shape[1], a.shape[1]))
    return np.concatenate(columns, axis=1)


def with_buckets(vectors: DataFrame, buckets) -> DataFrame:
    """Add ``buckets``, found by the given function from unit vectors."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.iloc[at : at + 256]
                for width in sorted(set(rows["v"].map(len))):
                    part, x = stacked(rows, width)
                    x = x / np.abs(x).max(axis=1, keepdims=True)
                    yield part.assign(buckets=list(buckets(x / np.linalg.norm(x, axis=1, keepdims=True))))

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInPandas(build, f"{columns}, buckets array<bigint>")


def _cosines(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Row by row, so that equal vectors tie exactly."""
    return (vectors * queries).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((queries * queries).sum(axis=1)))


def _nearest(ids: np.ndarray, vectors: np.ndarray, asked: np.ndarray, queries: np.ndarray, row: np.ndarray, column: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of each query among the given pairs of a row and a query."""
    other = ids[row] != asked[column]
    row, column = row[other], column[other]
    parts = [_cosines(vectors[row[i : i + PAIRS]], queries[column[i : i + PAIRS]]) for i in range(0, len(row), PAIRS)]
    found = pd.DataFrame({"query_id": asked[column], "vec_id": ids[row], "score": np.concatenate(parts) if parts else np.empty(0)})
    if len(found):
        scores = np.full((len(asked), len(ids)), -np.inf)
        scores[column, row] = found["score"]
        least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        found = found[found["score"].to_numpy() >= least[column]]
    return found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)


def every_pair(k: int):
    """Exact search of one block, for ``search_blocks``."""

    def search(rows: pd.DataFrame, vectors: np.ndarray, asked: pd.DataFrame, queries: np.ndarray) -> pd.DataFrame:
        ids, found = rows["vec_id"].to_numpy(), []
        for i, query_id in enumerate(asked["vec_id"].to_numpy()):
            row = np.arange(len(ids))
            found.append(_nearest(ids, vectors, np.array([query_id]), queries[i : i + 1], row, np.zeros(len(ids), dtype=int), k))
        return pd.concat(found)

    return search


def found_pairs(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """(block, vec_id, asking): for each block and table, the queries in whose buckets a vector lies.

    A bucket lists the queries that look it up, so the join makes one row
    for a vector and table, however many queries there are in the block.
    """
    looked_up = with_buckets(queries, near_buckets).select("block", F.col("vec_id").alias("query_id"), F.explode("buckets").alias("bucket"))
    looked_up = looked_up.groupBy("bucket", "block").agg(F.collect_list("query_id").alias("asking"))
    index = with_buckets(vectors, own_buckets).select("vec_id", F.explode("buckets").alias("bucket"))
    # The planner doesn't see that a query looks up thousands of buckets, and would gather them all on the driver.
    return index.join(looked_up.hint("merge"), "bucket").select("block", "vec_id", "asking")


def _unit(vectors: np.ndarray) -> np.ndarray:
    x = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def nearest_met(ids: np.ndarray, vectors: np.ndarray, asked: np.ndarray, queries: np.ndarray, met: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of each query among those it has ``met``, a matrix of queries and rows.

    A quick product finds which rows can be among them; those are compared exactly.
    """
    found, unit, directions = [], _unit(vectors), _unit(queries)
    for at in range(0, len(asked), 256):
        some = slice(at, at + 256)
        allowed = met[some] & (asked[some, None] != ids)
        near = np.where(allowed, directions[some] @ unit.T, -np.inf)
        least = np.partition(near, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        column, row = np.nonzero(allowed & (near >= least[:, None] - 1e-9))
        found.append(_nearest(ids, vectors, asked[some], queries[some], row, column, k))
    return pd.concat(found)


def nearest_neighbours(table: DataFrame, k: int = 5, every: int = 50, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each query by cosine.

    Queries are the rows whose id is divisible by ``every``; all other
    rows are candidates.  A query whose buckets hold fewer than ``k`` rows
    is compared with every row.  Ties go to smaller ids.  Null ids and null,
    empty, zero or non-finite vectors take no part, vectors meet only those
    of their own dimension, and repeated rows count once.  An empty table
    gives no rows.
    """
    vectors = staged(usable_vectors(table, key, vector).where(F.exists("v", lambda x: x != 0)))
    rows = staged(without_spare_copies(vectors, k + 1))
    queries = vectors.where(F.col("vec_id") % every == 0)
    width, count, asked = rows.agg(F.max(F.size("v")), F.count("*"), F.count_if(F.col("vec_id") % every == 0)).first()
    cells = lambda n, size: max(1, -(-n * (width or 1) // size))
    own = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    queries = staged(queries.withColumn("block", own(cells(asked, QUERY_CELLS))))
    parts = cells(count, VECTOR_CELLS)

    def compare(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        results = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        pairs, found = found[found["v"].isna()], found[found["v"].notna()]
        if len(pairs):
            askers, times = np.concatenate(pairs["asking"].to_numpy()), pairs["asking"].map(len)
            for size in sorted(set(found["v"].map(len)) & set(asked["v"].map(len))):
                (part, x), (others, q) = stacked(found, size), stacked(asked, size)
                column = pd.Index(others["vec_id"]).get_indexer(askers)
                row = np.repeat(pd.Index(part["vec_id"]).get_indexer(pairs["vec_id"]), times)
                met, own_width = np.zeros((len(others), len(part)), dtype=bool), (row >= 0) & (column >= 0)
                met[column[own_width], row[own_width]] = True
                results.append(nearest_met(part["vec_id"].to_numpy(), x, others["vec_id"].to_numpy(), q, met, k))
        return pd.concat(results[1:] or results)

    # Vectors go once to each block of queries, beside the pairs found.
    offered = rows.select("vec_id", "v", F.explode(F.sequence(F.lit(0), F.lit(cells(asked, QUERY_CELLS) - 1))).alias("block"))
    found = found_pairs(rows, queries).unionByName(offered, allowMissingColumns=True).withColumn("part", own(parts))
    asking = queries.select("vec_id", "v", "block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    schema = "query_id bigint, vec_id bigint, score double"
    near = staged(best(found.groupBy("block", "part").cogroup(asking.groupBy("block", "part")).applyInPandas(compare, schema), k))
    full = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = staged(queries.join(full, "vec_id", "left_anti").select("vec_id", "v"))
    if short.head(1):
        missing = best(search_blocks(in_blocks(rows, F.xxhash64("vec_id")), short, every_pair(k), "double"), k)
        near = near.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(missing)
    return near
