"""Mix sources to target weights with hash-threshold histograms.

Every document gets a hash of its id.  A source contributes all its
documents a whole number of times, and once more those whose hash lies
below the source's threshold.  The threshold comes from a histogram of
words by source and hash bucket; only the bucket on the boundary is then
split further, so nothing is sorted and the choice depends on ids alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.common import word_count
from reviewlens.session import materialize, staged

_HASH_BITS = 60
_LEVEL_BITS = 12


def _hash(key: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 64 - _HASH_BITS)


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """Target words of every source, from one (source, source_size) row each.

    Sources in code-point order (null last) take the weights in turn and
    share ``share`` times all words by weight.  A target stops at
    ``max_repeats`` times its source's size and the excess goes to the
    others by weight.  Uncapped targets are a common level times the
    weight; going through the sources by size over weight, a source is
    capped while the level of what remains still exceeds its cap.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(order) - 1) % len(weights) + 1))
    ranked = ranked.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    levels = ranked.withColumn(
        "level", (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    ).withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
    # The level of the first uncapped source holds for all uncapped ones.
    level = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.least("cap", level["level"] * F.col("weight")))
    return levels.select("source", "source_size", target.alias("target"))


def mixing_plan(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                seed: int = 0, **targets) -> tuple[DataFrame, int]:
    """One row per source with its target and threshold, and the hash bits compared.

    A source's ``whole`` counts full repeats; documents whose leading hash
    bits are below ``prefix`` are taken once more, those equal to it when
    ``edge`` is true.
    """
    sized = materialize(
        docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"), _hash(key, seed).alias("h"))
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    state = source_targets(sizes, **targets).withColumn("whole", whole.cast("int"))
    plan = materialize(
        state.withColumn("need", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("prefix", F.lit(0).cast("bigint"))
        .withColumn("edge_size", F.col("source_size"))
    )
    bits = 0
    while bits < _HASH_BITS:
        bits += _LEVEL_BITS
        state = plan.select(F.col("source").alias("_s"), F.col("prefix").alias("_p"), F.col("need").alias("_n"))
        lead = F.shiftright("h", _HASH_BITS - bits)
        histogram = (
            sized.join(state, F.col("source").eqNullSafe(F.col("_s")))
            .where((F.col("_n") > 0) & (F.shiftright(lead, _LEVEL_BITS) == F.col("_p")))
            .groupBy("source", "_n", lead.alias("bucket"))
            .agg(F.sum("size").alias("size"), F.min("h").alias("lo"), F.max("h").alias("hi"))
        )
        upto = Window.partitionBy("source").orderBy("bucket")
        edge = (
            histogram.withColumn("below", F.sum("size").over(upto) - F.col("size"))
            .where((F.col("below") <= F.col("_n")) & (F.col("_n") < F.col("below") + F.col("size")))
            .select(F.col("source").alias("_s"), "bucket", "below", F.col("size").alias("_size"),
                    (F.col("lo") < F.col("hi")).alias("_mixed"))
        )
        # A source that needs nothing more has no edge; its prefix stays at its start.
        found = F.col("_s").isNotNull() | F.col("bucket").isNotNull()
        plan = materialize(
            plan.join(edge, F.col("source").eqNullSafe(F.col("_s")), "left").select(
                "source", "source_size", "target", "whole",
                F.when(found, F.col("need") - F.col("below")).otherwise(F.lit(0.0)).alias("need"),
                F.when(found, F.col("bucket")).otherwise(F.shiftleft("prefix", _LEVEL_BITS)).alias("prefix"),
                F.when(found, F.col("_size")).otherwise(F.lit(0)).alias("edge_size"),
                F.coalesce("_mixed", F.lit(False)).alias("mixed"),
            )
        )
        if not plan.where("mixed").head(1):
            break
    edge = (F.col("need") > 0) & (F.col("edge_size") <= 2 * F.col("need"))
    # The planner then knows that the plan fits every task, so no text moves to its source.
    return staged(plan.select("source", "source_size", "target", "whole", "prefix", edge.alias("edge"))), bits


def with_repeats(docs: DataFrame, plan: DataFrame, bits: int, key: str = "doc_id", source: str = "source",
                 seed: int = 0) -> DataFrame:
    """(doc, source_size, target, times): each input row as a struct, and how often the mix takes it."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("_source"), _hash(key, seed).alias("_h"))
    lead = F.shiftright("_h", _HASH_BITS - bits)
    extra = (lead < F.col("prefix")) | ((lead == F.col("prefix")) & F.col("edge"))
    return rows.join(plan, F.col("_source").eqNullSafe(F.col("source"))).select(
        "doc", "source_size", "target", (F.col("whole") + extra.cast("int")).alias("times")
    )


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Per document its words, its source's words and target, and the words the mix takes.

    ``taken`` is a whole multiple of ``size``, at most twice.  Null texts
    have size 0; null sources form one source of their own; rows that
    repeat an id are taken together.  Only document ids, sources and word
    counts decide, so reruns agree.  An empty table gives no rows.
    """
    plan, bits = mixing_plan(docs, seed=seed)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return with_repeats(sized, plan, bits, seed=seed).select(
        "doc.doc_id", "doc.size", "source_size", "target", (F.col("doc.size") * F.col("times")).alias("taken")
    )


def repeat_to_targets(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus itself: every row as often as the mix takes it, all columns kept."""
    plan, bits = mixing_plan(docs, seed=seed)
    taken = with_repeats(docs, plan, bits, seed=seed).where("times > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")
