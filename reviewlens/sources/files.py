"""File readers and writers at the edges of the jobs.

Raw data arrives as JSON Lines, the labelled corpus as CSV with a header,
and the live stream as text lines.  Results leave as JSON Lines, CSV or
catalog tables.  Every writer replaces its target by default, so a rerun
never duplicates rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_json(spark: SparkSession, path: str | Sequence[str], schema: StructType | None = None) -> DataFrame:
    """JSON Lines scan; a fixed schema when given, otherwise inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path if isinstance(path, str) else list(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines, one row per line, in column ``value``."""
    return spark.read.text(path)


def read_labelled_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The labelled corpus: CSV with a header row and quoted multi-line fields."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_json(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: str | Sequence[str] | None = None,
) -> None:
    """Write JSON Lines; ``overwrite`` replaces earlier output of the job."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with one header row; values with commas, quotes or line breaks are quoted.

    Spaces around values are kept, a null is written as nothing and an
    empty text as ``""``, so :func:`read_csv_table` tells them apart.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with a fixed schema.

    With no null token, an unquoted empty field reads as null and a quoted
    ``""`` as empty text, mirroring how the writer stored them.
    """
    return (
        spark.read.option("header", True)
        .option("nullValue", None)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .schema(schema)
        .csv(path)
    )


def nested_as_json(df: DataFrame) -> DataFrame:
    """Replace struct, array and map columns by JSON text; null records stay null."""
    out = []
    for field in df.schema.fields:
        if field.dataType.typeName() in ("struct", "array", "map"):
            out.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(out)


def json_to_csv(
    spark: SparkSession,
    src: str,
    dst: str,
    schema: StructType | None = None,
) -> None:
    """Convert a JSON Lines folder to CSV with a header.

    Columns are aligned by name, never by position, so a record missing a
    field gets an empty value in that column only.  Nested records become
    JSON object text.
    """
    write_csv(nested_as_json(read_json(spark, src, schema)), dst)


# Size of a compacted file, before compression.
COMPACT_FILE_BYTES = 128 << 20


def compact_json(spark: SparkSession, src: str, dst: str, num_files: int | None = None) -> None:
    """Merge the JSON Lines part files of ``src`` into ``num_files`` files in ``dst``,
    by default as many as hold ``COMPACT_FILE_BYTES`` each.

    Lines are copied byte for byte (no re-serialisation), so non-ASCII text
    stays as it is; Spark's readers skip marker files such as ``_SUCCESS``.
    Line order across files is not promised.
    """
    lines = spark.read.option("wholetext", False).text(src)
    if num_files is None:
        size = lines.agg(F.sum(F.octet_length("value") + 1)).first()[0] or 0
        num_files = max(1, -(-size // COMPACT_FILE_BYTES))
    lines.repartition(num_files).write.mode("overwrite").text(dst)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types; a column the
    input lacks becomes null.  Extra input columns are dropped."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def publish_table(
    df: DataFrame,
    name: str,
    schema: StructType | None = None,
    id_col: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Conform ``df`` to ``schema`` by column name, optionally add a unique
    surrogate ``id_col`` (bigint), and replace catalog table ``name``."""
    out = conform(df, schema) if schema is not None else df
    if id_col:
        out = out.select(F.monotonically_increasing_id().alias(id_col), *out.columns)
    return save_table(out, name, path)


def save_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Replace catalog table ``name`` with ``df`` and return the published table.

    With ``path`` the table's files live in a new sub-folder of it, see
    :func:`save_tables`; otherwise Spark manages them, and a failed write
    leaves no table.
    """
    if path is not None:
        save_tables(df.sparkSession, {name: df}, {name: path})
    else:
        df.write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.read.table(name)


def save_tables(spark: SparkSession, tables: dict[str, DataFrame], paths: dict[str, str]) -> None:
    """Replace catalog tables, all after every one of them is written.

    Each table gets a new version in a sub-folder of its path, and then the
    catalog points to it.  Until then readers find the old rows, also when a
    write fails.  Earlier versions stay in the folder.
    """
    versions = {name: f"{paths[name].rstrip('/')}/{uuid.uuid4().hex}" for name in tables}
    for name, df in tables.items():
        df.write.parquet(versions[name])
    for name, df in tables.items():
        if spark.catalog.tableExists(name) and spark.table(name).dtypes == df.dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{versions[name]}'")
        else:  # new, or with other columns
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.catalog.createTable(name, path=versions[name], source="parquet")
        spark.catalog.refreshTable(name)


def preview(df: DataFrame, n: int = 20, schema: bool = False) -> None:
    """Print the first rows, or the schema."""
    if schema:
        df.printSchema()
    else:
        df.show(n, truncate=False)
