"""From raw documents to packed training sequences, in five stages.

Each stage is written as Parquet to the session's shared checkpoint folder
and read back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import language, line_dedup, mixing, near_dedup, packing
from reviewlens.llm.common import in_fold
from reviewlens.llm.queries import tokenizer_file
from reviewlens.session import materialize, staged, work_folder
from reviewlens.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without letters.

    Repeated rows are judged each by itself, extra columns stay, and an
    empty table stays empty.
    """
    model = language.fit_languages(docs.where(~in_fold(F.col("doc_id"), 4, 2)))
    if model is None:  # no labels to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("doc"), language.language_of(F.col("text"), model)["lang"].alias("lang"))
    return found.where(F.col("lang") != language.UNDETERMINED).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove repeated passages, and documents of which nothing else is left.

    Rows that repeat id and text count as one document and all stay.
    """
    cleaned = line_dedup.drop_repeated_passages(docs).where("removed_lines = 0 OR trim(text) != ''")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cleaned.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates, that with the smallest id.

    Rows are grouped by their texts alone: copies under one id or without
    an id leave one row, and different texts under one id all stay.
    """
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    groups = near_dedup.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    ids = rows.select("row", "doc.doc_id")
    members = materialize(groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row"))
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias("first"))
    dropped = staged(members.select("row").join(first.select("first.row"), "row", "left_anti"))
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until every source is near its target."""
    return mixing.repeat_to_targets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_identified),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of ``<table>.parquet`` files."""
    docs, work = read_table(spark, folder, "documents"), work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
