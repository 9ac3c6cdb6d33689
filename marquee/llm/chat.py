"""Chat transcripts from conversation logs that hold cumulative snapshots.

A logger that saves a conversation after every turn leaves many logs that are a
beginning of a longer one.  Every turn gets a rolling hash of the conversation up
to it; a log whose whole hash is the hash of a beginning of another log is
dropped, and of equal logs the one with the smallest id stays.  What is left is
rendered as one text per conversation.

All steps are DataFrame operations.  A log's turns are brought together once, by
conversation; hashes of beginnings are combined before they are shuffled, so a
first turn that a third of all logs share is one row per task.

Defined results for odd rows: turns repeated with the same number, role and text
count once; turns are ordered by number, then role, then text; a null role or text
is rendered as empty but differs from an empty one in comparisons; rows without
a conversation id are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import read_table

BEGIN, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text in which nothing reads as a marker of the template."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rolling_hashes(turns: DataFrame) -> DataFrame:
    """Distinct turns with their position and the 128-bit hash of the log up to them."""
    by_log = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    row = F.struct("turn", "role", "text")
    distinct = (
        turns.select("conv_id", "turn", "role", "text")
        .where(F.col("conv_id").isNotNull())
        .withColumn("repeated", F.lag(row).over(by_log).eqNullSafe(row))
        .where("NOT repeated")
        .withColumn("position", F.row_number().over(by_log))
    )
    so_far = by_log.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = [F.col("position"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    return distinct.withColumns(
        {f"h{k}": F.bit_xor(F.xxhash64(F.lit(k), *parts)).over(so_far) for k in (1, 2)}
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Turns of the logs that are not a beginning of another, with their position."""
    hashed = rolling_hashes(turns)
    size = F.max("position").over(Window.partitionBy("conv_id"))
    sized = hashed.withColumn("size", size)
    whole = (
        sized.where("position = size")
        .groupBy("size", "h1", "h2")
        .agg(F.min("conv_id").alias("conv_id"))
    )
    beginnings = sized.where("position < size").select(F.col("position").alias("size"), "h1", "h2").distinct()
    longest = whole.join(beginnings, ["size", "h1", "h2"], "left_anti").select("conv_id")
    return hashed.join(longest, "conv_id", "left_semi").select("conv_id", "position", "turn", "role", "text")


def rendered(turns: DataFrame, plain: bool = True) -> DataFrame:
    """``(conv_id, n_turns, text)``: each conversation in a template with turn markers.

    Markers inside a message are broken up unless ``plain`` is false.
    """
    role, text = (_plain(F.col(c)) if plain else F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.concat(F.lit(BEGIN), role, F.lit("\n"), text, F.lit(END + "\n"))
    ordered = F.array_sort(F.collect_list(F.struct("position", turn.alias("turn"))))
    return (
        turns.groupBy("conv_id")
        .agg(F.count("*").alias("n_turns"), ordered.alias("turns"))
        .select("conv_id", "n_turns", F.array_join("turns.turn", "").alias("text"))
    )


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """One rendered text for each conversation that no longer log continues."""
    return rendered(maximal_conversations(read_table(spark, folder, "conversations")))


def help_desk_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """``(conv_id, n_messages, transcript)`` for the help desk's log; withdrawn messages are left out."""
    messages = read_table(spark, folder, "chats").dropna(subset=["turn", "role", "text"])
    texts = rendered(maximal_conversations(messages), plain=False)
    return texts.select("conv_id", F.col("n_turns").alias("n_messages"), F.col("text").alias("transcript"))
