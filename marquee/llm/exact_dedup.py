"""Exact deduplication: equal texts grouped by a 128-bit digest and by their bytes.

Two texts are equal when they are identical after deleting spaces, tabs, line
feeds, vertical tabs, form feeds and carriage returns.  Of equal texts the one
with the most characters stays, then the one with the smallest id.

Texts are grouped by digest *and* normalised bytes, so a digest collision can
never merge two texts.  Copies are combined before the shuffle: a text that a
third of all rows share crosses the network once per task, not once per row.

Defined results for odd rows: a null text counts as empty; all empty texts are
equal; rows without an id never stay while a row with one has the same text;
rows repeated under one id share one verdict, and ``without_copies`` leaves one
of them.  An empty table gives an empty result, and further columns are kept by
``without_copies`` and ignored by ``mark_copies``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import ids_and_texts, read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def _rank(text: Column, key: Column) -> Column:
    """Orders copies: longest original text, then smallest id, rows without an id last."""
    return F.struct(
        key.isNotNull().alias("known"),
        F.length(F.coalesce(text, F.lit(""))).alias("n"),
        F.bitwise_not(key).alias("back"),
    )


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per input row."""
    rows = ids_and_texts(docs, id_col, text_col).withColumn("content", normalised(F.col("text")))
    contents = (
        rows.groupBy(F.unhex(F.md5("content")).alias("digest"), "content")
        .agg(F.count("*").alias("group_size"), F.max(_rank(F.col("text"), F.col("doc_id"))).alias("best"))
        .select(
            "digest",
            F.sha2("content", 256).alias("text_sha256"),
            "group_size",
            F.bitwise_not("best.back").alias("keep_id"),
        )
    )
    keyed = rows.select(
        "doc_id", F.unhex(F.md5("content")).alias("digest"), F.sha2("content", 256).alias("text_sha256")
    )
    return keyed.join(contents, ["digest", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, whole and with all their columns, one of each group of equal texts."""
    content = normalised(F.col(text_col))
    return (
        docs.groupBy(F.md5(content).alias("_digest"), content.alias("_content"))
        .agg(F.max_by(F.struct(*docs.columns), _rank(F.col(text_col), F.col(id_col))).alias("_row"))
        .select("_row.*")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return mark_copies(read_table(spark, folder, "documents"))
