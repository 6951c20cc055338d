"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than the space and the ASCII control
# white space; Python's ``bytes.split()`` splits at exactly these bytes.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the key as text falls into ``fold``; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(doc_id, text, y) of at most ``limit`` labelled documents outside fold 0 of 5.

    The rows are those with the smallest key hashes, so reruns agree.  The
    chosen labels are bounded by ``limit`` and therefore broadcast; the
    texts are never shuffled.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id"), 5, 0))
        .select("doc_id", F.col(label).cast("double").alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "y")
        .limit(limit)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")
