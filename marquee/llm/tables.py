"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.storage import ensure_checkpoint_dir, fresh_name


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ids_and_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text)`` only, so that no other column can clash or be shuffled."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs the tasks that read the table,
    never the steps that made it, and those steps run once however often the
    table is read.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{fresh_name(name)}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_col: str | Column, folds: int) -> Column:
    """Fold number of a row: the CRC-32 of its id as text, modulo ``folds``."""
    key = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Rows with the ``most`` smallest hashes of ``key``, the same on every run.

    Only keys and hashes travel to find the cut-off; rows that tie with it stay.
    """
    spread = F.xxhash64(F.lit("sample"), F.col(key))
    cut = rows.select(spread.alias("h")).orderBy("h").limit(most).agg(F.max("h")).first()[0]
    return rows.limit(0) if cut is None else rows.where(spread <= F.lit(cut))
