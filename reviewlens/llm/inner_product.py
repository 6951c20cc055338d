"""Exact top-k inner products by norm-bucketed retrieval.

Vectors are grouped by length.  A query's k-th best product so far,
divided by its own length and a bucket's greatest, is the least cosine
that still matters in the bucket.  Over 1 the bucket is passed over; a
high one limits single coordinates, a low one lengths.  What is left is
multiplied out exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.vectors import best, in_blocks, search_blocks, usable_vectors, without_spare_copies
from reviewlens.session import materialize

BUCKET_ROWS = 1024
# From this local cosine on, coordinates prune better than lengths.
COORDINATE_COSINE = 0.7
_EXACT = 2.0**53


def _rounding(queries: np.ndarray, vectors: np.ndarray) -> float:
    """How far a product in doubles can be off; they hold whole numbers exactly below 2^53."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    return 0.0 if largest < _EXACT else largest * queries.shape[1] / _EXACT


def _in_reach(query: np.ndarray, unit: np.ndarray, cosine: float) -> np.ndarray:
    """Rows whose largest query coordinate allows at least this cosine."""
    f = int(np.abs(query).argmax())
    q = query[f] / np.linalg.norm(query)
    slack = np.sqrt(max(0.0, 1 - cosine**2) * max(0.0, 1 - q**2)) + 1e-9
    return np.flatnonzero(np.abs(unit[:, f] - q * cosine) <= slack + np.maximum(0, np.sign(q) * (unit[:, f] - q * cosine)))


def bucket_search(k: int):
    """Search of one block, for ``search_blocks``; a query's ``floor`` is a score it needs at least."""

    def search(rows: pd.DataFrame, vectors: np.ndarray, asked: pd.DataFrame, queries: np.ndarray) -> pd.DataFrame:
        length = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-length, kind="stable")
        vectors, length, ids = vectors[order], length[order], rows["vec_id"].to_numpy()[order]
        own = pd.Index(ids).get_indexer(asked["vec_id"])
        reach = np.linalg.norm(queries, axis=1)
        top = np.full((len(queries), k), -np.inf)
        least = asked["floor"].to_numpy(dtype=np.float64, na_value=-np.inf)
        # Pairs that rounding alone may have put below the threshold stay in.
        slack = 2 * _rounding(queries, vectors)
        found = []
        for start in range(0, len(vectors), BUCKET_ROWS):
            bucket, longest = vectors[start : start + BUCKET_ROWS], length[start]
            # A little slack keeps rounding of lengths from pruning an exact tie.
            active = np.flatnonzero(least - slack <= reach * longest * (1 + 1e-9) + 1e-6)
            if not len(active):
                break  # later buckets are shorter
            with np.errstate(divide="ignore", invalid="ignore"):
                cosine = np.nan_to_num((least[active] - slack) / (reach[active] * longest), nan=-1.0, neginf=-1.0)
                shortest = np.where(reach[active] > 0, (least[active] - slack) / reach[active], -np.inf) * (1 - 1e-9) - 1e-6
            scores = np.full((len(active), len(bucket)), -np.inf)
            narrow = cosine >= COORDINATE_COSINE
            if narrow.any():
                unit = bucket / np.maximum(length[start : start + BUCKET_ROWS], 1e-300)[:, None]
                for i in np.flatnonzero(narrow):
                    near = _in_reach(queries[active[i]], unit, min(1.0, cosine[i] * (1 - 1e-9)))
                    scores[i, near] = bucket[near] @ queries[active[i]]
            wide = np.flatnonzero(~narrow)
            if len(wide):
                long_enough = np.searchsorted(-length[start : start + BUCKET_ROWS], -shortest[wide].min(), side="right")
                scores[wide, :long_enough] = queries[active[wide]] @ bucket[:long_enough].T
            at = own[active] - start
            inside = (own[active] >= 0) & (at >= 0) & (at < len(bucket))
            scores[np.flatnonzero(inside), at[inside]] = -np.inf
            i, j = np.nonzero((scores >= least[active][:, None] - slack) & (scores > -np.inf))
            found.append((active[i], start + j, scores[i, j]))
            top[active] = -np.partition(-np.concatenate((top[active], scores), axis=1), k - 1, axis=1)[:, :k]
            least = np.maximum(least, top.min(axis=1))
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        i, j, score = map(np.concatenate, zip(*found))
        kept = score >= least[i] - slack
        i, j = i[kept], j[kept]
        exact = (queries[i].astype(np.int64) * vectors[j].astype(np.int64)).sum(axis=1)
        result = pd.DataFrame({"query_id": asked["vec_id"].to_numpy()[i], "vec_id": ids[j], "score": exact})
        return result.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    return search


def top_products(table: DataFrame, k: int = 10, every: int = 100, scale: int = 1024, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest integer products of each query.

    Numbers become floor(scale * x).  Queries are the rows whose id is
    divisible by ``every``; all other rows are candidates.  Ties go to
    smaller ids.  Null ids and null, empty or non-finite vectors take no
    part, vectors meet only those of their own dimension, and repeated
    rows count once.  An empty table gives no rows.
    """
    # ``double`` keeps whole numbers of any size, unlike a bigint.
    whole = F.transform("v", lambda x: F.rint(x * scale) - (F.rint(x * scale) > x * scale).cast("double"))
    vectors = materialize(usable_vectors(table, key, vector).select("vec_id", whole.alias("v")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    blocks = in_blocks(without_spare_copies(vectors, k + 1), length.desc())
    queries = vectors.where(F.col("vec_id") % every == 0)
    # The longest vectors give every query a first threshold for the others.
    search = bucket_search(k)
    first = materialize(search_blocks(blocks.where("block = 0"), queries.withColumn("floor", F.lit(None).cast("bigint")), search, "bigint"))
    floor = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    informed = queries.join(floor, queries["vec_id"] == floor["query_id"], "left").select("vec_id", "v", "floor")
    return best(first.union(search_blocks(blocks.where("block > 0"), informed, search, "bigint")), k)
