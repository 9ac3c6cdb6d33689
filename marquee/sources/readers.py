"""Scans of the raw exports.

Two kinds of input are read: tables with a fixed typed schema (users,
tickets) and text exports whose every column is a string (movies, credits,
searches).  Both may come as Parquet or as headed CSV; CSV text exports may
hold quoted newlines and doubled quotes, so they are read in multi-line mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def infer_format(path: str, fmt: str | None = None) -> str:
    """``fmt`` when given, else the file extension, else Parquet."""
    if fmt:
        return fmt
    lowered = path.rstrip("/").lower()
    if lowered.endswith(".csv"):
        return "csv"
    return "parquet"


def read_typed(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None
) -> DataFrame:
    """Read a table with a fixed schema.

    Parquet columns are matched by name.  CSV columns are matched by position
    after a header row, and fields that do not parse become NULL (Spark's
    permissive mode), so a stray value never fails the job.
    """
    kind = infer_format(path, fmt)
    reader = spark.read.schema(schema)
    if kind == "csv":
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(path)
    return reader.format(kind).load(path)


def read_text(
    spark: SparkSession,
    path: str,
    columns: list[str],
    fmt: str | None = None,
    parse_partitions: int | None = None,
) -> DataFrame:
    """Read a text export whose columns are all strings, aligned by name.

    For CSV the header names the columns; quoted newlines and doubled quotes
    are honoured.  A multi-line CSV file cannot be split, so a large one is
    read by a single task: pass ``parse_partitions`` to spread the decoding
    that follows over that many tasks.
    """
    kind = infer_format(path, fmt)
    if kind == "csv":
        df = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    else:
        df = spark.read.format(kind).load(path)
    df = df.select(*[df[c].cast("string").alias(c) for c in columns])
    if parse_partitions:
        df = df.repartition(parse_partitions)
    return df
