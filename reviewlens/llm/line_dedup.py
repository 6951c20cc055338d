"""Remove repeated passages by overlapping three-line windows.

Every three consecutive non-blank lines are hashed.  Of a window found
more than once in the corpus, the first occurrence (by document id, then
position) stays; the lines of all later ones are removed.  Overlapping
windows of a long repeated passage merge into one removed stretch.  Each
removed line equals one that stays at an earlier place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3


def _full_lines(text: Column) -> Column:
    """Position and two hashes of every non-blank line; 96 bits keep different lines apart in any corpus."""
    line = lambda x: F.btrim(x, F.lit(" \t\r"))
    lines = F.transform(F.split(text, "\n"), lambda x, i: F.struct(i.alias("at"), F.xxhash64(line(x)).alias("h"), F.hash(line(x)).alias("g")))
    return F.filter(lines, lambda x: x["h"] != F.xxhash64(F.lit("")))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_key, removed): per document the positions of lines to remove."""
    rows = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_key"), _full_lines(F.col(text)).alias("l0"))
    following = [F.slice("l0", 1 + i, F.size("l0")).alias(f"l{i}") for i in range(1, WINDOW_LINES)]
    # Each window is a row of the line array beside itself, shifted by one and two.
    rows = rows.select("doc_id", "text_key", "l0", *following)
    rows = rows.select("doc_id", "text_key", F.explode(F.arrays_zip(*[f"l{i}" for i in range(WINDOW_LINES)])).alias("w"))
    last = F.col(f"w.l{WINDOW_LINES - 1}")
    windows = rows.where(last.isNotNull()).select(
        F.struct(*[hashed(*[f"w.l{i}.{name}" for i in range(WINDOW_LINES)]).alias(name) for name, hashed in (("h", F.xxhash64), ("g", F.hash))]).alias("window"),
        F.struct("doc_id", "text_key", F.col("w.l0.at").alias("at")).alias("place"),
        last["at"].alias("last"),
    )
    first = windows.groupBy("window").agg(F.min("place").alias("first"), F.max("place").alias("latest"))
    repeated = first.where(F.col("first") < F.col("latest")).select("window", "first")
    later = windows.join(repeated, "window").where(F.col("place") > F.col("first"))
    return later.groupBy("place.doc_id", "place.text_key").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("place.at", "last")))).alias("removed")
    )


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, text, removed_lines): each input row as a struct, its cleaned text, the lines removed.

    Lines compare without surrounding white space; blank lines are
    skipped, and removed when they lie inside a removed window.  Null
    texts stay null, and texts of fewer than three non-blank lines stay as
    they are.  Rows that repeat both id and text count as one document and
    get the same result.  Extra columns stay inside ``doc``.
    """
    removed = repeated_lines(docs, key, text).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("removed").alias("_removed")
    )
    rows = docs.select(F.struct("*").alias("doc"), F.col(key).alias("_doc"), F.col(text).alias("_text"))
    joined = rows.join(
        removed, F.col("_doc").eqNullSafe(F.col("_id")) & (F.xxhash64("_text") == F.col("_key")), "left"
    )
    lines = F.split("_text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_removed")
    # The outer one-element array has the text split once, not once a line.
    once = F.array(F.struct(lines.alias("lines"), left.alias("left")))
    kept = F.transform(once, lambda d: F.transform(d["left"], lambda i: d["lines"][i]))[0]
    return joined.select(
        "doc",
        F.when(F.col("_removed").isNull(), F.col("_text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size("_removed"), F.lit(0)).alias("removed_lines"),
    )
