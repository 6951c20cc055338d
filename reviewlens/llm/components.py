"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): every linked node with the smallest node it reaches.

    ``links`` has columns ``a`` and ``b``.  Each pass hangs the larger
    neighbours of every node, then its smaller ones, under the smallest
    neighbour; the passes end when only stars are left, after a number of
    them logarithmic in the longest chain.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    )
    while not _only_stars(edges):
        ends = edges.select(F.explode(F.array(F.struct("hi", "lo"), F.struct(F.col("lo").alias("hi"), F.col("hi").alias("lo")))).alias("e"))
        least = ends.groupBy(F.col("e.hi").alias("n")).agg(F.least(F.min("e.lo"), F.min("e.hi")).alias("least"))
        large = edges.join(least, edges["lo"] == least["n"]).select("hi", F.col("least").alias("lo"))
        least = large.groupBy(F.col("hi").alias("n")).agg(F.min("lo").alias("least"))
        small = large.join(least, large["hi"] == least["n"])
        small = small.select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("least").alias("lo"))
        edges = materialize(small.where("hi != lo").distinct())
    roots = edges.select("lo", "lo").distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or hangs under exactly one."""
    sides = F.explode(F.array(F.struct(F.col("hi").alias("n"), F.lit(1).alias("up")), F.struct(F.col("lo").alias("n"), F.lit(0).alias("up"))))
    roles = edges.select(sides.alias("s")).groupBy("s.n").agg(F.sum("s.up").alias("up"), F.min("s.up").alias("least"))
    return not roles.where("up > 1 OR (up = 1 AND least = 0)").head(1)
