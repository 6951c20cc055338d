"""Top-n rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, with their rank.

    A ``row_number() <= n`` filter lets Spark plan a partial per-group limit
    before the shuffle (``WindowGroupLimit``), so a hot group sends at most
    ``n`` rows per map task.  ``order`` must end with a unique key for ties.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def group_size(df: DataFrame, keys: Sequence[str], out: str = "group_size") -> DataFrame:
    """Attach to every row the number of rows sharing its ``keys``.

    Counted with a map-side-combined aggregate and joined back, instead of
    a window partitioned by the keys, so a hot key is never one task.  Rows
    with a null key get no count (the join drops them).
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
    return df.join(counts, list(keys), "inner")
