"""Recommender: popularity, negative sampling, labelled pairs, a latent
factor model, pair scores and top-n recommendations both ways.

Interactions are review rows (``review_interactions``): who reviewed
which business.  Top-n searches score users and businesses in blocks; every
other step is a join, aggregate or window over pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators import dense_ids, ordered_index, top_n_per_group
from reviewlens.session import checkpoint_root, materialize, staged

# Candidate ranks are generated and counted in blocks of this many ranks,
# so a user with many reviews is spread over many small window partitions.
RANK_BLOCK = 4096
# Labelled pairs in one block of the factor model.
PAIRS_PER_BLOCK = 200_000
# Users or businesses in one block of a top-n search.
FACTOR_BLOCK = 4096
# Rows of a block whose products are held at a time; few enough for the processor's cache.
SEARCH_ROWS = 16


def item_popularity(interactions: DataFrame) -> DataFrame:
    """Interaction rows per business, repeats included."""
    return interactions.groupBy("business_id").agg(F.count(F.lit(1)).alias("num"))


def reviewed_pairs(interactions: DataFrame) -> DataFrame:
    """Distinct (user_id, business_id) pairs."""
    return interactions.select("user_id", "business_id").distinct()


def popularity_ranks(interactions: DataFrame) -> DataFrame:
    """Businesses with their 1-based popularity rank (num desc, id asc).

    The rank comes from a distributed sort, not a single-task window.
    """
    return ordered_index(
        item_popularity(interactions), [F.desc("num"), F.asc("business_id")], "prank"
    ).select("business_id", "num", "prank")


def negative_samples(interactions: DataFrame, block: int = RANK_BLOCK) -> DataFrame:
    """For each user with k distinct businesses, the first k businesses in
    popularity order that the user never reviewed (fewer if fewer exist)."""
    return popular_unseen(interactions, None, block).select("user_id", "business_id")


def popular_unseen(interactions: DataFrame, want: int | None = None, block: int = RANK_BLOCK) -> DataFrame:
    """For each user, the first ``want`` businesses in popularity order that
    the user never reviewed (``want=None``: as many as the user reviewed).

    With k reviewed businesses those lie within the k + want most popular,
    so each user gets at most k + want candidate ranks.  A candidate is kept
    when its rank minus the user's reviewed businesses ranked before it is
    at most ``want``; that running count is a prefix sum over rank blocks,
    then within a block.
    """
    pairs = reviewed_pairs(interactions)
    want_col = F.col("k") if want is None else F.lit(want)
    per_user = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("k")).withColumn("want", want_col)
    max_lim = per_user.agg(F.max(F.col("k") + F.col("want"))).first()[0]
    if not max_lim:
        return pairs.select("user_id", "business_id").limit(0)
    ranks = popularity_ranks(interactions).where(F.col("prank") <= max_lim).select("prank", "business_id")
    n_ranked = ranks.count()

    lim = F.least(F.col("k") + F.col("want"), F.lit(n_ranked))
    blocks = per_user.select(
        "user_id", "want", lim.alias("lim"),
    ).select("user_id", "want", "lim", F.explode(F.sequence(F.lit(0), F.floor((F.col("lim") - 1) / block))).alias("blk"))
    candidates = blocks.select(
        "user_id", "want", "blk",
        F.explode(
            F.sequence(F.col("blk") * block + 1, F.least((F.col("blk") + 1) * block, F.col("lim")))
        ).alias("prank"),
    )
    seen = pairs.withColumn("seen", F.lit(1))
    flagged = (
        candidates.join(ranks, "prank", "inner")
        .join(seen, ["user_id", "business_id"], "left")
        .withColumn("seen", F.coalesce("seen", F.lit(0)))
    )
    per_block = flagged.groupBy("user_id", "blk").agg(F.sum("seen").alias("blk_seen"))
    before_block = per_block.select(
        "user_id", "blk",
        F.coalesce(
            F.sum("blk_seen").over(
                Window.partitionBy("user_id").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("before_block"),
    )
    in_block = Window.partitionBy("user_id", "blk").orderBy("prank").rowsBetween(Window.unboundedPreceding, -1)
    counted = flagged.withColumn("before_in_block", F.coalesce(F.sum("seen").over(in_block), F.lit(0))).join(
        before_block, ["user_id", "blk"], "inner"
    )
    unseen_position = F.col("prank") - F.col("before_block") - F.col("before_in_block")
    return counted.where((F.col("seen") == 0) & (unseen_position <= F.col("want"))).select(
        "user_id", "business_id", unseen_position.cast("int").alias("rank")
    )


def training_pairs(interactions: DataFrame) -> DataFrame:
    """Reviewed pairs labelled 1 and negative samples labelled 0."""
    positives = reviewed_pairs(interactions).withColumn("label", F.lit(1))
    negatives = negative_samples(interactions).withColumn("label", F.lit(0))
    return positives.unionByName(negatives)


@dataclass
class FactorModel:
    """A fitted factor model with the id tables mapping text ids to ALS ids."""

    als: ALSModel
    users: DataFrame  # user_id, uidx
    items: DataFrame  # business_id, iidx
    reg: float = 0.01
    alpha: float = 1.0  # how much more a reviewed pair counts than any other

    def user_factors(self) -> DataFrame:
        f = self.als.userFactors.withColumnRenamed("id", "uidx")
        return self.users.join(f, "uidx", "inner").select("user_id", "features")

    def item_factors(self) -> DataFrame:
        f = self.als.itemFactors.withColumnRenamed("id", "iidx")
        return self.items.join(f, "iidx", "inner").select("business_id", "features")

    def save(self, path: str) -> None:
        """Save the model and both id tables under ``path``."""
        self.als.write().overwrite().save(f"{path}/als")
        self.users.write.mode("overwrite").parquet(f"{path}/users")
        self.items.write.mode("overwrite").parquet(f"{path}/items")

    @classmethod
    def load(cls, spark, path: str) -> "FactorModel":
        return cls(ALSModel.load(f"{path}/als"), spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/items"))


def _with_ids(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    return pairs.join(users, "user_id", "inner").join(items, "business_id", "inner")


def fit_factors(pairs: DataFrame, rank: int = 5, max_iter: int = 10, reg: float = 0.01, seed: int = 0) -> FactorModel:
    """Learn ``rank`` latent factors per user and business from 0/1 labels.

    Labels count as implicit feedback: an explicit fit would learn that
    popular businesses are disliked, since they are the negative samples.
    Text ids become consecutive integer ids through checkpointed id tables
    (no hashing, so no collisions).  The iterative fit checkpoints its
    lineage in the shared checkpoint folder.
    """
    checkpoint_root(pairs.sparkSession)
    pairs = materialize(pairs)
    blocks = max(2, ceil(pairs.count() / PAIRS_PER_BLOCK))
    users = dense_ids(pairs, "user_id", "uidx")
    items = dense_ids(pairs, "business_id", "iidx")
    data = _with_ids(pairs, users, items)
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="uidx", itemCol="iidx",
        ratingCol="label", implicitPrefs=True, alpha=1.0, nonnegative=False, numUserBlocks=blocks, numItemBlocks=blocks, coldStartStrategy="drop", checkpointInterval=5,
    )
    return FactorModel(als.fit(data.select("uidx", "iidx", F.col("label").cast("float").alias("label"))), users, items, reg)


def sigmoid(c):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def score_pairs(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Sigmoid of the factor dot product for each given pair; pairs with an
    unknown user or business get no row."""
    scored = model.als.transform(_with_ids(pairs, model.users, model.items))
    keep = [c for c in pairs.columns]
    return scored.select(*keep, sigmoid(F.col("prediction").cast("double")).alias("score"))


def factor_length(features: str) -> Column:
    return F.sqrt(F.aggregate(features, F.lit(0.0), lambda total, x: total + x * x))


def within_reach(asked: DataFrame, longest: list[float]) -> DataFrame:
    """Each id once for every block ``j`` after the first that may hold a better partner.

    ``longest`` is the greatest factor length of each block, in falling
    order.  A product never exceeds the two lengths' product, so an id whose
    n-th best so far (``floor``) is above that is done with a block and all
    later ones.  A little slack keeps exact ties.
    """
    reach = F.size(F.filter(F.array(*map(F.lit, longest)), lambda m: m * F.col("length") >= F.col("floor") - 1e-9))
    blocks = F.when(F.col("floor").isNull(), len(longest)).otherwise(reach)
    return asked.withColumn("j", F.explode(F.sequence(F.lit(0), F.greatest(blocks - 1, F.lit(0))))).where("j > 0")


def highest(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``n`` highest finite scores of every row, ties to earlier columns.

    Only what reaches a row's n-th highest score is sorted.
    """
    n = min(n, scores.shape[1])
    least = np.partition(scores, -n, axis=1)[:, -n]
    i, j = np.divmod(np.flatnonzero(scores >= least[:, None]), scores.shape[1])
    finite = scores[i, j] > -np.inf
    i, j = i[finite], j[finite]
    order = np.lexsort((j, -scores[i, j], i))
    i, j = i[order], j[order]
    first = np.arange(len(i)) - np.searchsorted(i, i) < n
    return i[first], j[first]


def products(a: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Products of every row of ``a`` with every column, each summed in the order of the factors."""
    total, term = (np.empty((len(a), columns.shape[1])) for _ in range(2))
    np.multiply(a[:, :1], columns[0], out=total)
    for f in range(1, len(columns)):
        total += np.multiply(a[:, f : f + 1], columns[f], out=term)
    return total


def _search(asked: DataFrame, offered: DataFrame, seen: DataFrame, key: str, partner: str, n: int) -> DataFrame:
    """The ``n`` highest products of every id in each block ``j`` it asks, without pairs seen.

    A block goes to as many tasks as its askers need.  A partner brings
    along which ids of the task it was seen with, so no row grows with how
    often an id was seen.
    """
    parts = staged(asked.groupBy("j").agg(F.ceil(F.count("*") / FACTOR_BLOCK).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64(key), F.col("parts")).cast("int").alias("i")
    blocks = offered.join(parts, "j")
    met = seen.join(blocks.select(partner, "parts"), partner).groupBy(partner, part).agg(F.collect_set(key).alias("seen"))
    ids = asked.join(parts, "j").select(key, "features", part, "j")
    blocks = blocks.select(partner, "features", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("i"), "j")
    blocks = blocks.join(met, [partner, "i"], "left")

    def best(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame(columns=[key, partner, "product"]).astype({"product": "float64"})]
        if len(asked) and len(offered):
            offered = offered.sort_values(partner)  # ties go to smaller ids
            a, b = (np.stack(side["features"].to_numpy()).astype(np.float64) for side in (asked, offered))
            names, partners = asked[key].to_numpy(), offered[partner].to_numpy()
            known = [[] if s is None else s for s in offered["seen"]]
            row = pd.Index(names).get_indexer(np.concatenate(known))
            column = np.repeat(np.arange(len(known)), [len(s) for s in known])
            excluded = np.zeros((len(a), len(b)), dtype=bool)
            excluded[row[row >= 0], column[row >= 0]] = True
            columns = np.ascontiguousarray(b.T)
            for at in range(0, len(a), SEARCH_ROWS):
                product = products(a[at : at + SEARCH_ROWS], columns)
                product[excluded[at : at + SEARCH_ROWS]] = -np.inf
                i, j = highest(product, n)
                found.append(pd.DataFrame({key: names[at + i], partner: partners[j], "product": product[i, j]}))
        return pd.concat(found[1:] or found)

    return ids.groupBy("i", "j").cogroup(blocks.groupBy("i", "j")).applyInPandas(
        best, f"{key} string, {partner} string, product double"
    )


def best_unseen(ids: DataFrame, partners: DataFrame, seen: DataFrame, n: int) -> DataFrame:
    """Top ``n`` unseen partners of every id, from (id, features) and (partner, features).

    Partners are put in blocks by falling length of their factors.  The
    first block gives every id an n-th best product, and only blocks that
    can still beat it are searched for that id.
    """
    key, partner = ids.columns[0], partners.columns[0]
    ids = staged(ids.withColumn("length", factor_length("features")))
    ranked = ordered_index(partners.withColumn("length", factor_length("features")), [F.desc("length"), partner], "at", base=0)
    offered = staged(ranked.withColumn("j", F.floor(F.col("at") / FACTOR_BLOCK).cast("int")))
    # One number per block reaches the driver.
    longest = [r.longest for r in offered.groupBy("j").agg(F.max("length").alias("longest")).orderBy("j").collect()]
    found = staged(_search(ids.withColumn("j", F.lit(0)), offered.where("j = 0"), seen, key, partner, n))
    if len(longest) > 1:
        tops = top_n_per_group(found, [key], [F.desc("product"), F.asc(partner)], n)
        floor = tops.groupBy(key).agg(F.when(F.count("*") >= n, F.min("product")).alias("floor"))
        rest = staged(within_reach(ids.join(floor, key, "left"), longest))
        found = found.union(_search(rest, offered.where("j > 0"), seen, key, partner, n))
    scored = found.select(key, partner, sigmoid(F.col("product")).alias("score"))
    return top_n_per_group(scored, [key], [F.desc("score"), F.asc(partner)], n)


def recommend_for_users(model: FactorModel, interactions: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` businesses each user has not reviewed, best first."""
    return best_unseen(model.user_factors(), model.item_factors(), reviewed_pairs(interactions), n)


def likely_customers(model: FactorModel, interactions: DataFrame, n: int = 10, business_id: str | None = None) -> DataFrame:
    """For each business (or one given business), the ``n`` users who have
    not reviewed it but are most likely to."""
    seen, items = reviewed_pairs(interactions), model.item_factors()
    if business_id is not None:
        seen, items = (df.where(F.col("business_id") == business_id) for df in (seen, items))
    return best_unseen(items, model.user_factors(), seen, n).select("user_id", "business_id", "score", "rank")


def newcomer_factors(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """(user_id, features) of users whom the model doesn't know, from their reviewed pairs.

    With the business factors fixed, a user's factors are the solution of
    one small linear system, the same that the fit solves in its last step.
    Only sums over a user's businesses enter it.  Pairs with businesses
    unknown to the model don't count, and users without others get no row.
    """
    items = staged(model.item_factors())
    rank = model.als.rank
    cells = [(i, j) for i in range(rank) for j in range(i, rank)]
    products = [F.sum(F.col("features")[i].cast("double") * F.col("features")[j]).alias(f"p{i}_{j}") for i, j in cells]

    def matrix(sums) -> np.ndarray:
        full = np.empty((len(sums), rank, rank))
        for at, (i, j) in enumerate(cells):
            full[:, i, j] = full[:, j, i] = sums[:, at]
        return full

    everything = matrix(np.array([items.agg(*products).first()], dtype=float))
    singles = [F.sum(F.col("features")[i].cast("double")).alias(f"s{i}") for i in range(rank)]
    sums = pairs.select("user_id", "business_id").distinct().join(items, "business_id").groupBy("user_id").agg(F.count("*").alias("n"), *singles, *products)
    reg, alpha = model.reg, model.alpha

    def solve(batches):
        for batch in batches:
            values = batch.drop(columns=["user_id", "n"]).to_numpy(dtype=float)
            left = everything + alpha * matrix(values[:, rank:]) + reg * batch["n"].to_numpy()[:, None, None] * np.eye(rank)
            x = np.linalg.solve(left, (1 + alpha) * values[:, :rank, None])[:, :, 0]
            yield pd.DataFrame({"user_id": batch["user_id"], "features": list(x.astype(np.float32))})

    return sums.mapInPandas(solve, "user_id string, features array<float>")


def recommend_for_newcomers(past: DataFrame, interactions: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` businesses for users without ``past`` interactions, by a model fitted on those alone.

    ``interactions`` holds all reviews.  Only businesses with past reviews
    are suggested, to users who reviewed at least one of them.
    """
    model = fit_factors(training_pairs(past))
    pairs = reviewed_pairs(interactions)
    new = pairs.join(past.select("user_id").distinct(), "user_id", "left_anti")
    return best_unseen(newcomer_factors(model, new), model.item_factors(), new, n).select("user_id", "business_id", "score", "rank")


def hit_rate(interactions: DataFrame, n: int = 10, holdout: float = 0.1, seed: int = 7) -> DataFrame:
    """Share of held-out reviewed pairs whose business reaches the user's
    top ``n``, for the factor model and for a most-popular baseline.

    A seeded hash of each distinct (user, business) pair holds out about
    ``holdout`` of them; both recommenders learn from the other reviews
    only.  Held-out pairs of users with no remaining reviews count as
    misses.
    """
    from reviewlens.functions import seeded_unit

    pairs = reviewed_pairs(interactions)
    key = F.concat_ws("|", "user_id", "business_id")
    held = pairs.where(seeded_unit(seed, key) < holdout)
    kept = interactions.where(seeded_unit(seed, key) >= holdout)
    model = fit_factors(training_pairs(kept))
    candidates = {
        "factor_model": recommend_for_users(model, kept, n).select("user_id", "business_id"),
        "most_popular": popular_unseen(kept, n).select("user_id", "business_id"),
    }
    spark = interactions.sparkSession
    held_out = held.count()
    rows = []
    for name, recs in candidates.items():
        hits = held.join(recs, ["user_id", "business_id"], "left_semi").count()
        rows.append((name, held_out, hits, hits / held_out if held_out else None))
    return spark.createDataFrame(rows, "recommender string, held_out bigint, hits bigint, hit_rate double")


# Reference SQL (DuckDB dialect).  The negative samples are stated by brute
# force over all users x businesses, which is fine for checking small data.

ITEM_POPULARITY_SQL = """
SELECT business_id, count(*) AS num FROM reviews GROUP BY business_id
"""

NEGATIVE_SAMPLES_SQL = """
WITH pop AS (SELECT business_id, count(*) AS num FROM reviews GROUP BY 1),
     pr AS (SELECT business_id, row_number() OVER (ORDER BY num DESC, business_id) AS prank FROM pop),
     pairs AS (SELECT DISTINCT user_id, business_id FROM reviews),
     k AS (SELECT user_id, count(*) AS k FROM pairs GROUP BY 1),
     cand AS (SELECT k.user_id, k.k, pr.business_id, pr.prank FROM k CROSS JOIN pr
              WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = k.user_id AND p.business_id = pr.business_id)),
     r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prank) AS rn FROM cand)
SELECT user_id, business_id FROM r WHERE rn <= k
"""

TRAINING_PAIRS_SQL = """
SELECT DISTINCT user_id, business_id, 1 AS label FROM reviews
UNION ALL
SELECT user_id, business_id, 0 AS label FROM (""" + NEGATIVE_SAMPLES_SQL + """)
"""
