"""The corpus operators over a folder of ``<table>.parquet`` files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import (
    inner_product, language, licences, line_dedup, manifest, mixing, near_dedup, neighbours, packing, quality, simhash, toxicity,
)
from reviewlens.llm.common import in_fold
from reviewlens.sources.tables import read_table


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside fold 2 of 4."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = language.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.span_langs", "found.span_starts")


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines of repeated passages removed."""
    cleaned = line_dedup.drop_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc.doc_id", "text", "removed_lines")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the marks outside fold 0 of 5."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), toxicity.toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by rules learned from the marks outside fold 0 of 5."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    stats = quality.with_ratios(docs, "doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"))
    scored = stats.select("doc_id", "held_out", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth vector."""
    return inner_product.top_products(read_table(spark, folder, "embeddings"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors found by cosine for every fiftieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"))


def find_licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents with its licence family."""
    return licences.licence_notices(read_table(spark, folder, "documents"))


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the longest run, and digests of all runs and of the collapsed text."""
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"])))
    rows = found.select("doc_id", "runs", "collapsed", longest.alias("longest"))
    length = -F.col("longest.shorter")
    return rows.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def group_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def verified_documents(docs: DataFrame, found_text: str = "text") -> DataFrame:
    """Check every document's text as found today against a manifest of the documents.

    A document is verified when its digest and the siblings of its proof
    lead to the manifest's root.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    built = manifest.build_manifest(docs, "doc_id", "lang", manifest.digest_of(*fields, "text"), found=manifest.digest_of(*fields, found_text))
    root = F.lit(built.root)
    rows = built.proofs().select(
        F.col("key").alias("doc_id"), "leaf", "subroot", root.alias("root"),
        F.sha2(manifest.siblings(F.col("left"), F.col("right")), 256).alias("proof_sha256"),
        manifest.folded(F.col("found"), F.col("left"), F.col("right")).alias("folded_root"),
    )
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
