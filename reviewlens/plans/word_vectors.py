"""Word vectors that stay a table: factors of how often words stand near each other."""

from __future__ import annotations

from math import ceil

from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators import dense_ids
from reviewlens.plans.text import CONTEXT_WIDTH, context_windows
from reviewlens.session import staged

# Counted word pairs in one block of the factorisation.
PAIRS_PER_BLOCK = 200_000


def neighbour_counts(corpus: DataFrame, width: int = CONTEXT_WIDTH) -> DataFrame:
    """(word, near, n): how often ``near`` stands within ``width`` places of ``word``."""
    pairs = context_windows(corpus, width).select(F.col("target").alias("word"), F.explode("context").alias("near"))
    return pairs.groupBy("word", "near").agg(F.count("*").alias("n"))


def fit_word_vectors(corpus: DataFrame, size: int = 100, max_iter: int = 5, seed: int = 42) -> DataFrame:
    """(word, vector) for every word of ``corpus`` (text_id, tokens) that has neighbours on both sides.

    Words in like company get like vectors.  Counts weigh by their
    logarithm, so that frequent words don't decide everything.  The
    vocabulary and its vectors are never gathered in one place.
    """
    counts = staged(neighbour_counts(corpus))
    words = staged(dense_ids(counts.select("word").union(counts.select("near")), "word", "id"))
    pairs = counts.join(words, "word").withColumnRenamed("id", "i").drop("word")
    pairs = pairs.join(words, F.col("near") == F.col("word")).select("i", F.col("id").alias("j"), F.log1p("n").cast("float").alias("weight"))
    blocks = max(2, ceil(counts.count() / PAIRS_PER_BLOCK))
    model = ALS(
        rank=size, maxIter=max_iter, regParam=0.1, alpha=10.0, implicitPrefs=True, seed=seed, userCol="i", itemCol="j", ratingCol="weight",
        numUserBlocks=blocks, numItemBlocks=blocks, checkpointInterval=5,
    ).fit(pairs)
    return model.userFactors.join(words, "id").select("word", array_to_vector("features").alias("vector"))
