"""Itemsets against all subsets, running totals against a plain loop, resolved users by hand."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from marquee.operators.locations import dealt_by_purchase
from marquee.plans import demand, users
from marquee.sources.catalog import CinemaData


@pytest.mark.parametrize(("drop", "least"), [("sf0.01", None), ("odd", 7)])
def test_itemsets_match_all_subsets(spark, drop, least):
    searches = CinemaData(spark, data_dir(drop)).searches().select("genres").collect()
    counts = Counter()
    for r in searches:
        names = sorted({g for g in r.genres or [] if g is not None})
        counts.update(c for k in range(1, len(names) + 1) for c in itertools.combinations(names, k))
    needed = least or -(-len(searches) // 100)
    got = demand.frequent_genre_itemsets(spark, data_dir(drop), least).collect()
    assert {tuple(r.itemset): r.n for r in got} == {c: n for c, n in counts.items() if n >= needed}
    assert all(r["size"] == len(r.itemset) for r in got)


def test_no_itemsets(spark):
    rows = spark.createDataFrame([(None,), ([],), ([None],)], "genres array<string>")
    for few in (rows, rows.limit(0)):
        assert demand.frequent_itemsets(few, "genres", 1, few.count()).count() == 0


def test_spelling_never_changes_a_users_location(spark):
    rows = [(1, "sea \t gate"), (1, " SEA GATE\n"), (1, None), (2, "Lakemoor"), (2, "lakemoor "), (2, "Sea Gate"), (3, "Nowhere"), (3, None), (4, "SeaGate")]
    got = {r.user_id: (r.location, r.status, r.n_records) for r in users.resolved(spark.createDataFrame(rows, "user_id long, user_location string")).collect()}
    assert got == {1: ("Sea Gate", "resolved", 3), 2: (None, "conflict", 3), 3: (None, "unknown", 2), 4: (None, "unknown", 1)}


def test_purchases_are_dealt_out_before_they_are_grouped(spark):
    """One file's lines go to many tasks, and all lines of a buyer and movie to the same one."""
    lines = spark.range(0, 4000, 1, 1).selectExpr("id % 1000 user_id", "id % 10 movie_id")
    dealt = dealt_by_purchase(lines).withColumn("task", F.spark_partition_id())
    assert dealt.select("task").distinct().count() == 8
    assert dealt.distinct().count() == 1000
