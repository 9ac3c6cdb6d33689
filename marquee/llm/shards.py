"""Shards along a Hilbert curve, so that readers can skip files by several columns at once.

Each chosen column is cut into levels that hold about the same number of rows.  The
levels of a row are a cell of a grid, and a Hilbert curve visits all cells so that
neighbours on the curve are neighbours in the grid.  Rows are sorted by their place on
the curve, and the sorted rows are cut into shards of equal counts.  Every file then
covers a small box of the grid, and its minima and maxima let a reader skip it whichever
of the columns a filter names.

Rows are counted per written run, not in one task: the place of a row is the number of
rows in the runs before its own plus its place in that run.  A value that a third of
all rows share spreads over many runs, because ties are broken by id and content.

Defined results for odd rows: null values lie on the lowest level; rows without an id
and repeated rows are placed like all others; an empty table gives an empty result;
columns named ``shard`` and ``slot`` are replaced, all others are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.tables import read_table, saved

_RUN = 1 << 33  # monotonically increasing ids hold the task number above, the row number below


def curve_steps(dimensions: int) -> tuple[list[int], list[int]]:
    """``(digit, next state)`` of the curve for each ``state * 2**dimensions + corner``.

    On each level of the grid a cell splits into ``2**dimensions`` corners, visited in
    the order of a Gray code that is turned and mirrored.  A state numbers the turn and
    the mirroring; both follow from the corner that was entered.
    """
    n, corners = dimensions, 1 << dimensions

    def turned(x: int, by: int) -> int:
        by %= n
        return ((x << by) | (x >> (n - by))) & (corners - 1)

    def gray(i: int) -> int:
        return i ^ (i >> 1)

    place = {gray(i): i for i in range(corners)}
    digits, following = [], []
    for state in range(n * corners):
        mirror, turn = state % corners, state // corners
        for corner in range(corners):
            digit = place[turned(corner ^ mirror, n - turn - 1)]
            entry = gray((digit - 1) // 2 * 2) if digit else 0
            ones = digit if digit % 2 else digit - 1
            axis = (~ones & (ones + 1)).bit_length() - 1 if digit else 0
            digits.append(digit)
            following.append((mirror ^ turned(entry, turn + 1)) + (turn + axis + 1) % n * corners)
    return digits, following


def hilbert_index(levels: Sequence[Column], bits: int) -> Column:
    """Place on the Hilbert curve of the cell with these coordinates, each below ``2**bits``."""
    n = len(levels)
    digits, following = (F.array(*[F.lit(v) for v in values]) for values in curve_steps(n))

    def corner(bit: int) -> Column:
        own = [F.shiftleft(F.shiftright(level, bit).bitwiseAND(F.lit(1)), k) for k, level in enumerate(levels)]
        return reduce(Column.bitwiseOR, own).cast("int")

    def step(at: Column, own: Column) -> Column:
        k = at["state"] * F.lit(1 << n) + own
        return F.struct((at["place"] * F.lit(1 << n) + F.get(digits, k)).alias("place"), F.get(following, k).alias("state"))

    start = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).alias("state"))
    return F.aggregate(F.array(*[corner(b) for b in reversed(range(bits))]), start, step)["place"]


def _as_number(name: str, kind: T.DataType) -> Column:
    """The column as a number in the same order; texts count by their first six bytes."""
    if isinstance(kind, T.NumericType):
        return F.col(name).cast("double")
    head = F.hex(F.substring(F.encode(F.col(name).cast("string"), "UTF-8"), 1, 6))
    return F.conv(F.rpad(head, 12, "0"), 16, 10).cast("double")


def curve_place(rows: DataFrame, columns: Sequence[str], bits: int) -> Column:
    """Each row's place on the curve; the levels are taken from the quantiles of ``rows``."""
    numbers = {c: _as_number(c, rows.schema[c].dataType) for c in columns}
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = rows.agg(*[F.percentile_approx(v, shares, 10_000).alias(f"q{k}") for k, v in enumerate(numbers.values())]).first()
    levels = []
    for own, value in zip(cuts, numbers.values(), strict=True):
        above = [F.coalesce((value > F.lit(cut)).cast("int"), F.lit(0)) for cut in sorted(set(own or []))]
        levels.append(reduce(Column.__add__, above, F.lit(0)))
    return hilbert_index(levels, bits)


def with_shards(docs: DataFrame, columns: Sequence[str], shards: int, id_col: str = "doc_id", bits: int = 4) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the place in the shard from 0 on.

    The counts of any two shards differ by one at most.  ``columns`` are numbers or texts.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    content = F.xxhash64(*[F.col(c) for c in kept])
    placed = docs.select(
        curve_place(docs, columns, bits).alias("place"), F.col(id_col).alias("id"), content.alias("content"), F.struct(*kept).alias("row")
    )
    order = ["place", "id", "content"]
    runs = saved(
        placed.repartitionByRange(*order).sortWithinPartitions(*order).select("row", F.monotonically_increasing_id().alias("at")), "curve-runs"
    )
    run = F.floor(F.col("at") / F.lit(_RUN))
    # One row per run: these windows are over the list of runs, not over documents.
    before = F.sum("rows").over(Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.groupBy(run.alias("run")).agg(F.count("*").alias("rows")).select(
        "run", F.coalesce(before, F.lit(0)).alias("start"), F.sum("rows").over(Window.partitionBy()).alias("total")
    )
    rank = F.col("start") + F.col("at") % F.lit(_RUN)
    ranked = runs.withColumn("run", run).join(F.broadcast(starts), "run").select("row", "total", rank.alias("rank"))
    shard = F.expr(f"rank * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """One Parquet folder per shard; row groups keep the order of the curve."""
    sharded.write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards, ordered by language, source and size together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").withColumn("size", F.octet_length(text).cast("long") + 1)
    return with_shards(docs, ["lang", "source", "size"], 8).select(
        "doc_id", "size", F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
