"""Loading the raw tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table.  Nothing is cached: every
job reads only the columns and row groups its plan needs, so Parquet
column pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))
