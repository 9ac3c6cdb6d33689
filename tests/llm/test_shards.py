"""Shards along the Hilbert curve: the curve itself, equal counts, gapless slots."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F
from rows import odd_table, prose, table

from marquee.llm import shards


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 3), (3, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_the_grid(spark, dimensions, bits):
    names = [f"x{k}" for k in range(dimensions)]
    cells = list(itertools.product(range(1 << bits), repeat=dimensions))
    grid = spark.createDataFrame(cells, ", ".join(f"{n} int" for n in names))
    order = grid.select(shards.hilbert_index([F.col(n) for n in names], bits).alias("at"), *names).orderBy("at").collect()
    assert [r.at for r in order] == list(range(len(cells)))
    for a, b in itertools.pairwise(order):
        assert sum(abs(a[n] - b[n]) for n in names) == 1


def check(rows, got, count):
    assert sorted(map(repr, got.select(*rows.columns).collect())) == sorted(map(repr, rows.collect()))
    slots = {}
    for r in got.select("shard", "slot").collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    sizes = [len(slots.get(k, [])) for k in range(count)]
    assert max(sizes) - min(sizes) <= 1 and set(slots) <= set(range(count))


@pytest.mark.parametrize("count", [1, 8, 40])
def test_counts_are_equal_and_slots_have_no_gaps(spark, count):
    # A third of the rows share one text, language and source.
    rows = table(spark, ["same"] * 60 + [prose(k, 1 + k % 50) for k in range(117)]).repartition(5)
    check(rows, shards.with_shards(rows, ["lang", "n", "text"], count), count)


def test_odd_and_empty_tables(spark):
    odd = odd_table(spark)
    check(odd, shards.with_shards(odd, ["lang", "size", "text"], 8), 8)
    empty = shards.with_shards(odd.limit(0), ["lang", "size"], 8)
    assert empty.count() == 0 and empty.columns == [*odd.columns, "shard", "slot"]
    again = shards.with_shards(shards.with_shards(odd, ["lang"], 2), ["lang"], 3)
    assert again.columns == [*odd.columns, "shard", "slot"]


def test_very_long_text(spark):
    # 3 million characters made up for the test.
    rows = table(spark, ["a", "long " * 600_000, "b"])
    check(rows, shards.with_shards(rows, ["text", "n"], 2), 2)


def test_a_filter_on_any_column_needs_few_shards(spark, scratch):
    rows = spark.range(4096).select(F.col("id").alias("doc_id"), *[F.expr(f"id div {16 ** k} % 16").alias(f"x{k}") for k in range(3)])
    folder = f"{scratch}/curve-shards"
    shards.write_shards(shards.with_shards(rows, ["x0", "x1", "x2"], 64), folder)
    back = spark.read.parquet(folder)
    assert back.count() == 4096
    for k in range(3):
        assert back.where(f"x{k} = 3").select("shard").distinct().count() == 16
