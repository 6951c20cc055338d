"""Session helpers: shared working folders and lineage cuts.

Jobs that save models, checkpoint iterative plans or stage files need a
folder every executor can reach.  That folder is the cluster's
``spark.checkpoint.dir``; it is read from the session and never invented
on a cluster.  Only a local-mode session with no setting gets a private
temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up for ``checkpoint()``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="reviewlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused sub-folder of the shared checkpoint folder.

    The name is unique per call, so concurrent or repeated runs never
    write into each other's files.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/reviewlens-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used before any step whose later stages must see exactly the same
    rows and partitions as an earlier action (for example offsets computed
    from per-partition counts), and to keep iterative plans short.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Like :func:`materialize` this cuts the lineage, but the planner then
    knows how many bytes the rows take, and sends a small table whole to
    every task instead of shuffling what it is joined with.
    """
    path = work_folder(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
