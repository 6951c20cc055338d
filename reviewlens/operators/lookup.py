"""Lookups of tokens in dictionaries: stop words, stems and vocabularies.

These tables are fixed dictionaries or bounded by a requested size, so
they travel inside the plan.  Stems and ids are spread over many small
maps by the token's hash, and a lookup reads one of them; its time does
not grow with the dictionary.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_list(words: DataFrame, word_col: str = "word") -> list[str]:
    """The distinct words of a dictionary table, sorted."""
    return sorted({r[0] for r in words.select(word_col).where(F.col(word_col).isNotNull()).collect()})


def drop_listed_tokens(
    df: DataFrame, tokens_col: str, words: DataFrame, word_col: str = "word", out_col: str | None = None
) -> DataFrame:
    """Remove every token found in ``words``; order and repeats of the rest stay."""
    out_col = out_col or tokens_col
    # The remover never sees a null array, whatever order the optimizer
    # gives inferred filters; a null input stays null.
    safe = df.withColumn("_in", F.coalesce(F.col(tokens_col), F.array().cast("array<string>")))
    remover = StopWordsRemover(inputCol="_in", outputCol="_kept", stopWords=word_list(words, word_col), caseSensitive=True)
    kept = F.when(F.col(tokens_col).isNull(), F.lit(None).cast("array<string>")).otherwise(F.col("_kept"))
    return remover.transform(safe).withColumn(out_col, kept).drop("_in", "_kept")


def _lookup(table: DataFrame, key: str, value: str):
    """Function from a token column to its value, null where the table lacks it.

    Of a repeated key the smallest value counts.
    """
    entries = table.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("k")).agg(F.min(value).cast("string").alias("v"))
    slots = entries.count() // 8 + 1
    slot = lambda token: F.pmod(F.xxhash64(token), F.lit(slots)).cast("int")
    maps: list[dict[str, str]] = [{} for _ in range(slots)]
    for s, k, v in entries.select(slot(F.col("k")), "k", "v").collect():
        maps[s][k] = v
    # Texts of the maps, which the optimizer turns into one constant.  The two
    # control characters stand between entries, and keys and values.
    texts = ["\x01".join(f"{k}\x02{v}" for k, v in m.items()) for m in maps]
    known = F.array(*[F.str_to_map(F.lit(t), F.lit("\x01"), F.lit("\x02")) for t in texts])
    return lambda token: F.try_element_at(known[slot(token)], token)


def replace_listed_tokens(
    df: DataFrame, tokens_col: str, terms: DataFrame, key: str = "token", value: str = "stem", out_col: str | None = None
) -> DataFrame:
    """Replace every token found in ``terms.key`` by its ``value``; others stay."""
    found = _lookup(terms, key, value)
    return df.withColumn(out_col or tokens_col, F.transform(tokens_col, lambda t: F.coalesce(found(t), t)))


def encode_listed_tokens(
    df: DataFrame, tokens_col: str, vocab: DataFrame, key: str = "token", value: str = "id", unknown: int = 1, out_col: str = "ids"
) -> DataFrame:
    """Map each token to its vocabulary id, or ``unknown`` when absent."""
    found = _lookup(vocab, key, value)
    return df.withColumn(out_col, F.transform(tokens_col, lambda t: F.coalesce(found(t).cast("int"), F.lit(unknown))))
