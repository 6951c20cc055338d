"""Consecutive row numbers without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task.  These operators instead sort (or just distribute) the rows across
all partitions, checkpoint the result so that every later action sees the
same partitions, count rows per partition, and add each partition's
offset to the row's position inside its partition.  Only the list of
per-partition counts reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.session import materialize

# monotonically_increasing_id() keeps the row's position inside its
# partition in the lower 33 bits.
_LOCAL_BITS = (1 << 33) - 1


def _with_offsets(df: DataFrame, index_col: str, base: int) -> DataFrame:
    tagged = materialize(
        df.withColumn("_pid", F.spark_partition_id()).withColumn(
            "_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS))
        )
    )
    # One (partition, rows) pair per partition reaches the driver.
    counts = dict(tagged.groupBy("_pid").count().collect())
    n_parts = tagged.rdd.getNumPartitions()
    sizes = [counts.get(p, 0) for p in range(n_parts)]
    starts = [0] + list(accumulate(sizes))[:-1]
    offsets = df.sparkSession.createDataFrame(
        [(p, s) for p, s in enumerate(starts)], "_pid int, _start bigint"
    )
    # The offset table has exactly one row per partition: a known bound.
    return (
        tagged.join(F.broadcast(offsets), "_pid", "inner")
        .withColumn(index_col, (F.col("_start") + F.col("_local") + F.lit(base)).cast("bigint"))
        .drop("_pid", "_local", "_start")
    )


def ordered_index(df: DataFrame, order: Sequence[Column | str], index_col: str = "position", base: int = 1) -> DataFrame:
    """Add the row's position (from ``base``) in the total order ``order``.

    The order must be total (end it with a unique key) for the positions to
    be reproducible.  The sort is a range-partitioned, distributed sort.
    """
    return _with_offsets(df.orderBy(*order), index_col, base)


def dense_ids(keys: DataFrame, key_col: str, id_col: str = "idx", base: int = 0) -> DataFrame:
    """Give each distinct value of ``key_col`` a consecutive integer id.

    Used for MLlib models that need 32-bit integer ids.  Ids follow no
    particular order; they are fixed once computed because the id table is
    checkpointed.
    """
    distinct = keys.select(key_col).where(F.col(key_col).isNotNull()).distinct()
    indexed = _with_offsets(distinct, id_col, base)
    return indexed.withColumn(id_col, F.col(id_col).cast("int"))


def rank_within_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str = "rank",
) -> DataFrame:
    """1-based rank of each row inside its group, in a total order.

    Unlike a window partitioned by the group, a hot group holding a large
    share of the rows is spread over many sort partitions.  Each group's
    first global position comes from a small aggregate joined back.
    """
    indexed = ordered_index(df, [*group_cols, *order], "_pos")
    keys = [f"_g{i}" for i in range(len(group_cols))]
    starts = indexed.groupBy(*[F.col(c).alias(k) for c, k in zip(group_cols, keys)]).agg(
        F.min("_pos").alias("_start")
    )
    cond = None
    for c, k in zip(group_cols, keys):
        test = F.col(c).eqNullSafe(F.col(k))
        cond = test if cond is None else cond & test
    joined = indexed.join(starts, cond, "inner")
    return joined.select(
        *df.columns, (F.col("_pos") - F.col("_start") + 1).cast("bigint").alias(rank_col)
    )
