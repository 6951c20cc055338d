"""Linear text classifier whose coefficients are a table.

A vocabulary of all words and word pairs outgrows one machine, so each
term's weight and coefficients are a row.  Training joins them to the terms
of every text, and sums the texts' errors back per term.  It starts from
MLlib's solution for the frequent terms of a bounded sample of texts and
goes on, over all texts and terms, until the loss is close to its minimum.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, ElementwiseProduct, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import seeded_unit
from reviewlens.session import staged

# Texts that the starting point is fitted on; they bound what the driver holds.
SAMPLE_TEXTS = 20_000
# Terms that the starting point has coefficients for; they pass through the driver in each of its iterations.
DRIVER_TERMS = 50_000
# Terms of texts in one block, and blocks in one task's share.
TERMS_PER_BLOCK = 100_000
BLOCKS_PER_TASK = 3
# Training stops when the loss is about this share above its minimum.
LOSS_GAP = 1e-4
SAMPLE_SEED = 71


@dataclass
class TermClassifier:
    """Labels with their intercepts, and a table (term, idf, coef) with one coefficient per label."""

    labels: list[str]
    intercepts: list[float]
    terms: DataFrame
    history: list[float] = field(default_factory=list)

    def transform(self, texts: DataFrame) -> DataFrame:
        """Add ``probability`` (by label) and ``predicted_label`` to texts with ``text_id`` and ``terms``.

        Terms unknown to the model don't count; a text without known ones is
        judged by the intercepts.  ``text_id`` must be unique.
        """
        ks = range(len(self.labels))
        found = texts.select(F.col("text_id").alias("_id"), F.explode("terms").alias("term")).join(self.terms, "term")
        length = F.sqrt(F.sum(F.col("idf") * F.col("idf")))
        sums = found.groupBy("_id").agg(*[(F.sum(F.col("idf") * F.col("coef")[k]) / length).alias(f"_m{k}") for k in ks])
        rows = texts.join(sums, texts["text_id"] == sums["_id"], "left")
        margins = F.array(*[F.coalesce(f"_m{k}", F.lit(0.0)) + self.intercepts[k] for k in ks])
        rows = rows.withColumn("_margins", margins).withColumn("_best", F.array_max("_margins"))
        powers = F.transform("_margins", lambda m: F.exp(m - F.col("_best")))
        total = F.aggregate(powers, F.lit(0.0), lambda a, b: a + b)
        label = F.array(*map(F.lit, self.labels))[F.array_position("_margins", F.col("_best")).cast("int") - 1]
        return rows.select(*texts.columns, array_to_vector(F.transform(powers, lambda p: p / total)).alias("probability"), label.alias("predicted_label"))

    def save(self, path: str) -> None:
        """Save the model under ``path``, replacing an earlier one."""
        spark = self.terms.sparkSession
        self.terms.write.mode("overwrite").parquet(f"{path}/terms")
        classes = [(i, n, float(b)) for i, (n, b) in enumerate(zip(self.labels, self.intercepts))]
        spark.createDataFrame(classes, "number int, label string, intercept double").write.mode("overwrite").parquet(f"{path}/labels")
        spark.createDataFrame(list(enumerate(self.history)), "iteration int, loss double").write.mode("overwrite").parquet(f"{path}/history")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TermClassifier":
        classes = spark.read.parquet(f"{path}/labels").orderBy("number").collect()
        history = spark.read.parquet(f"{path}/history").orderBy("iteration").collect()
        return cls([r.label for r in classes], [r.intercept for r in classes], spark.read.parquet(f"{path}/terms"), [r.loss for r in history])


def fit_term_classifier(train: DataFrame, c: float = 3.75, max_iter: int = 100) -> TermClassifier:
    """Multinomial logistic regression on the TF-IDF weights of ``train`` (text_id, label, terms).

    Weights are presence times ln((1 + N) / (1 + df)) + 1, scaled to length
    1 per text; classes weigh alike, and the penalty is 1 / (2 c N) times the
    squared coefficients.
    """
    sizes = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    labels, total = sorted(sizes), sum(sizes.values())
    number = F.array_position(F.array(*map(F.lit, labels)), F.col("label")).cast("int") - 1
    weight = F.array(*[F.lit(total / (len(labels) * sizes[n])) for n in labels])[number]
    present = train.select("text_id", F.explode("terms").alias("term"))
    idf = staged(present.groupBy("term").agg((F.log((1.0 + total) / (1.0 + F.count("*"))) + 1).alias("idf")))
    texts = train.select("text_id", number.alias("y"), weight.alias("weight"))
    if len(labels) < 2:
        flat = F.array(*[F.lit(0.0) for _ in labels])
        return TermClassifier(labels, [0.0] * len(labels), idf.withColumn("coef", flat), [0.0])

    penalty = 1 / (c * total)
    start, intercepts, history = _sample_solution(train.join(texts, "text_id"), idf, total, penalty, max_iter)
    found = _Descent(texts, present.join(idf, "term"), len(labels), penalty)
    try:
        coefficients, intercepts, refined = found.run(idf.join(start, "term", "left"), np.array(intercepts), max_iter)
        columns = [F.coalesce(w, F.lit(0.0)) for w in found.w]
        terms = staged(coefficients.select("term", "idf", F.array(*columns).alias("coef")))
    finally:
        found.features.unpersist()
    return TermClassifier(labels, intercepts.tolist(), terms, history + refined)


def _sample_solution(train: DataFrame, idf: DataFrame, total: int, penalty: float, max_iter: int):
    """MLlib's coefficients for the most frequent terms of at most ``SAMPLE_TEXTS`` texts, one row a term."""
    sample = train.orderBy(seeded_unit(SAMPLE_SEED, "text_id"), "text_id").limit(SAMPLE_TEXTS) if total > SAMPLE_TEXTS else train
    sample = staged(sample.select("terms", "y", "weight"))
    counter = CountVectorizer(inputCol="terms", outputCol="tf", binary=True, vocabSize=DRIVER_TERMS).fit(sample)
    words = sample.sparkSession.createDataFrame(pa.table({"term": pa.array(counter.vocabulary, pa.string())}))
    known = dict(map(tuple, idf.join(words, "term", "left_semi").collect()))
    scale = ElementwiseProduct(inputCol="tf", outputCol="weighted", scalingVec=DenseVector([known[t] for t in counter.vocabulary]))
    rows = Normalizer(inputCol="weighted", outputCol="features").transform(scale.transform(counter.transform(sample)))
    model = LogisticRegression(
        labelCol="y", weightCol="weight", family="multinomial", regParam=penalty, standardization=False, maxIter=max_iter, tol=1e-8
    ).fit(rows)
    matrix = model.coefficientMatrix.toArray()
    columns = {"term": pa.array(counter.vocabulary, pa.string())} | {f"w{k}": pa.array(row) for k, row in enumerate(matrix)}
    start = staged(sample.sparkSession.createDataFrame(pa.table(columns)))
    return start, model.interceptVector.toArray(), [float(v) for v in model.summary.objectiveHistory]


class _Descent:
    """Conjugate gradients over a coefficient table.

    The driver keeps a few sums and the intercepts.  Along a direction every
    text's margins change in proportion, so its best length is found without
    touching the terms again.

    The texts' terms stay where they are, in blocks of texts.  A block gets
    the coefficients of its own terms and the errors of its own texts.  Both
    move between tasks only; sent whole to every task, they would pass
    through the driver in each iteration.
    """

    def __init__(self, texts: DataFrame, found: DataFrame, classes: int, penalty: float):
        self.ks, self.penalty = range(classes), penalty
        self.w, self.d, self.g, self.z, self.s = ([f"{n}{k}" for k in self.ks] for n in "wdgzs")
        found = staged(found)
        blocks = max(1, ceil(found.count() / TERMS_PER_BLOCK))
        self.block = F.pmod(F.xxhash64("text_id"), F.lit(blocks)).cast("int").alias("block")
        self.terms = staged(found.select("term").distinct().withColumn("id", F.monotonically_increasing_id()))
        length = found.groupBy("text_id").agg(F.sqrt(F.sum(F.col("idf") * F.col("idf"))).alias("length"))
        features = found.join(length.hint("shuffle_hash"), "text_id").join(self.terms, "term")
        features = staged(features.select(self.block, "text_id", "term", "id", (F.col("idf") / F.col("length")).alias("x")))
        self.wanted = staged(features.select("block", "term", "id").distinct())
        features = features.drop("term").repartition(ceil(blocks / BLOCKS_PER_TASK), "block").sortWithinPartitions("block")
        self.features = features.persist(StorageLevel.MEMORY_AND_DISK)
        self.texts = staged(texts)
        self.total = self.texts.agg(F.sum("weight")).first()[0]

    def _sums(self, values: DataFrame, key: str, by: str, names: list[str], out: list[str]) -> DataFrame:
        """Per block and ``by``, the sums of the weights of terms times what ``values`` (block, key, names) holds for their ``key``."""

        def add(features: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
            values = values.groupby(key)[names].sum()  # a text's row may repeat
            at = values.index.get_indexer(features[key])
            features, at = features[at >= 0], at[at >= 0]
            group, found = pd.factorize(features[by])
            x = features["x"].to_numpy()
            sums = {o: np.bincount(group, x * values[n].to_numpy()[at], len(found)) for n, o in zip(names, out)}
            return pd.DataFrame({by: found} | sums)

        types = dict(self.features.dtypes)
        schema = ", ".join([f"{by} {types[by]}", *[f"{o} double" for o in out]])
        return self.features.groupBy("block").cogroup(values.groupBy("block")).applyInPandas(add, schema)

    def _margins(self, texts: DataFrame, table: DataFrame, names: list[str], out: list[str], constants: np.ndarray) -> DataFrame:
        """Add per class the sum of a text's weights times the coefficients ``names``."""
        wanted = self.wanted.join(table.select("term", *names).hint("shuffle_hash"), "term").drop("term")
        sums = self._sums(wanted, "id", "text_id", names, out).withColumnRenamed("text_id", "_id")
        values = [(F.coalesce(o, F.lit(0.0)) + float(b)).alias(o) for o, b in zip(out, constants)]
        return staged(texts.join(sums.hint("shuffle_hash"), F.col("text_id") == F.col("_id"), "left").select(*texts.columns, *values))

    def _loss(self, margins: list[Column]) -> Column:
        best = F.greatest(*margins)
        own = F.array(*margins)[F.col("y")]
        return F.col("weight") * (F.log(sum(F.exp(m - best) for m in margins)) + best - own) / self.total

    def _gradient(self, texts: DataFrame, table: DataFrame) -> tuple[DataFrame, np.ndarray]:
        """The table with the gradient ``g``, and that of the intercepts."""
        best = F.greatest(*self.z)
        powers = sum(F.exp(F.col(z) - best) for z in self.z)
        errors = [(F.col("weight") / self.total * (F.exp(F.col(z) - best) / powers - (F.col("y") == k).cast("double"))).alias(f"e{k}") for k, z in enumerate(self.z)]
        errors = texts.select("text_id", *errors)
        names = [f"e{k}" for k in self.ks]
        sums = self._sums(errors.where("text_id IS NOT NULL").select(self.block, "*"), "text_id", "id", names, names).groupBy("id").agg(*[F.sum(e).alias(e) for e in names])
        sums = self.terms.join(sums.hint("shuffle_hash"), "id")
        new = [(F.col(f"e{k}") + self.penalty * F.col(w)).alias(g) for k, w, g in zip(self.ks, self.w, self.g)]
        old = [F.col(g).alias(f"old_{g}") for g in self.g]
        constants = errors.agg(*[F.sum(f"e{k}") for k in self.ks]).first()
        return staged(table.join(sums.hint("shuffle_hash"), "term").select("term", "idf", *self.w, *self.d, *old, *new)), np.array(constants)

    def run(self, table: DataFrame, b: np.ndarray, max_iter: int) -> tuple[DataFrame, np.ndarray, list[float]]:
        """Refine the coefficients ``w`` and intercepts; also the loss after every step."""
        zero = F.lit(0.0)
        table = table.select("term", "idf", *[F.coalesce(w, zero).alias(w) for w in self.w], *[zero.alias(n) for n in self.d + self.g])
        texts = self._margins(self.texts, table, self.w, self.z, b)
        dot = lambda x, y: F.coalesce(F.sum(sum(F.col(i) * F.col(j) for i, j in zip(x, y))), zero)
        history, db, old_gb, old_gg = [], np.zeros(len(b)), np.zeros(len(b)), 0.0
        for _ in range(max_iter):
            table, gb = self._gradient(texts, table)
            old_g = [f"old_{g}" for g in self.g]
            gg, gold, ww = table.agg(dot(self.g, self.g), dot(self.g, old_g), dot(self.w, self.w)).first()
            gg, gold = gg + gb @ gb, gold + gb @ old_gb
            loss = (texts.agg(F.sum(self._loss([F.col(z) for z in self.z]))).first()[0] or 0.0) + self.penalty / 2 * ww
            history.append(loss)
            if gg / (2 * self.penalty) <= LOSS_GAP * loss:
                break
            keep = max(0.0, (gg - gold) / old_gg) if old_gg else 0.0
            db = keep * db - gb
            table = table.select("term", "idf", *self.w, *self.g, *[(keep * F.col(d) - F.col(g)).alias(d) for d, g in zip(self.d, self.g)])
            texts = self._margins(texts, table, self.d, self.s, db)
            wd, dd = table.agg(dot(self.w, self.d), dot(self.d, self.d)).first()
            step = self._step(texts, wd, dd)
            b = b + step * db
            table = table.select("term", "idf", *[(F.col(w) + step * F.col(d)).alias(w) for w, d in zip(self.w, self.d)], *self.d, *self.g)
            texts = texts.select("text_id", "y", "weight", *[(F.col(z) + step * F.col(s)).alias(z) for z, s in zip(self.z, self.s)])
            old_gb, old_gg = gb, gg
        return table, b, history

    def _step(self, texts: DataFrame, wd: float, dd: float) -> float:
        """The length along the direction at which the loss is least: two grids, then a parabola."""
        lengths = np.concatenate(([0.0], np.geomspace(1e-3, 4 / self.penalty, 40)))
        for _ in range(2):
            tried = texts.select("*", F.posexplode(F.array(*[F.lit(float(t)) for t in lengths])).alias("at", "t"))
            loss = F.sum(self._loss([F.col(z) + F.col("t") * F.col(s) for z, s in zip(self.z, self.s)]))
            losses = np.array([r.loss for r in tried.groupBy("at").agg(loss.alias("loss")).orderBy("at").collect()])
            losses += self.penalty * (lengths * wd + lengths**2 * dd / 2)
            at = min(max(int(losses.argmin()), 1), len(lengths) - 2)
            near, values = lengths[at - 1 : at + 2], losses[at - 1 : at + 2]
            lengths = np.linspace(near[0], near[2], 21)
        bend, slope, _ = np.polyfit(near - near[1], values, 2)
        return float(near[1] - slope / (2 * bend)) if bend > 0 else float(near[values.argmin()])
