"""Shared building blocks of the per-location search profiles.

``S`` is the search log joined to the user dimension: one row per (search,
user row) pair whose location is known, location as stored.  The profiles
never materialise ``S``; they aggregate the searches per user first and join
that small result to the users, which gives the same bag-semantics counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.locations import per_location
from marquee.sources.catalog import CinemaData


def data(spark: SparkSession, root: str | CinemaData) -> CinemaData:
    """The tables of a data folder; tables that are already at hand are passed on."""
    return root if isinstance(root, CinemaData) else CinemaData(spark, root)


def count_by_location(
    searches: DataFrame, users: DataFrame, keys: Sequence[str | Column] = ()
) -> DataFrame:
    """``(location, *keys, n)``: rows of ``S`` per location and keys."""
    return per_location(
        searches, users, keys, [(F.count("*").alias("n"), F.sum("n").alias("n"))]
    )


def location_search_counts(searches: DataFrame, users: DataFrame) -> DataFrame:
    return count_by_location(searches, users).withColumnRenamed("n", "n_searches")


def facet_counts(searches: DataFrame, users: DataFrame, facet: str) -> DataFrame:
    """``(location, term, n)``: mentions of each term of a facet per location.

    Every element is a mention; an empty or NULL list is one mention of the
    NULL term ("no preference").
    """
    exploded = searches.select("user_id", F.explode_outer(facet).alias("term"))
    return count_by_location(exploded, users, ["term"])
