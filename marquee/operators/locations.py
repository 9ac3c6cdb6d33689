"""Attach the user's location to per-user facts.

Searches and purchases are keyed by ``user_id``; the profiles are per user
location.  The user dimension is dirty: an id may be listed several times,
even with different locations, and a location may be NULL.  Joining keeps bag
semantics: a fact of a user listed ``k`` times counts ``k`` times, and users
with a NULL location drop out.

The facts table is large and skewed (one kiosk account makes a tenth of all
searches), so the per-location jobs aggregate per user first and join the
small per-user result: the hot account shrinks to one row per group before
any shuffle, and the join input no longer grows with the number of searches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def known_locations(users: DataFrame) -> DataFrame:
    """``(user_id, location)`` rows of users whose location is known."""
    return users.where(F.col("user_location").isNotNull()).select(
        "user_id", F.col("user_location").alias("location")
    )


def with_location(facts: DataFrame, users: DataFrame, key: str = "user_id") -> DataFrame:
    """Inner join of facts to known user locations on ``key``."""
    return facts.join(known_locations(users).withColumnRenamed("user_id", key), key, "inner")


def dealt_by_purchase(tickets: DataFrame) -> DataFrame:
    """Ticket lines dealt out by buyer and movie, to be grouped by both.

    There are nearly as many such groups as lines, so grouping lines where they are read
    would save nothing and hold the groups of a whole file section in one task's memory.
    The number of parts is given, so that small ones are not put together again.
    """
    return tickets.repartition(int(tickets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "user_id", "movie_id")


def per_location(
    facts: DataFrame,
    users: DataFrame,
    keys: Sequence[str | Column],
    aggs: Sequence[tuple[Column, Column]],
) -> DataFrame:
    """Aggregate facts per ``(location, *keys)`` through a per-user pre-aggregate.

    ``aggs`` pairs a per-user aggregate with the aggregate that combines the
    per-user values, e.g. ``(F.count("*").alias("n"), F.sum("n").alias("n"))``.
    The combination must be decomposable (sum of counts, min of mins, ...).
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    per_user = facts.groupBy("user_id", *key_cols).agg(*[a for a, _ in aggs])
    key_names = [c for c in per_user.columns if c != "user_id"][: len(key_cols)]
    located = with_location(per_user, users)
    return located.groupBy("location", *key_names).agg(*[b for _, b in aggs])
