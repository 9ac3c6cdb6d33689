"""Demand against supply: what users search for against what the catalog holds.

Searched names and genres are compared exactly (case, spaces and Unicode
matter) with the names credited in the catalog and the genres of movies
playing in each city.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.graph import components, star_edges
from marquee.plans.common import data
from marquee.plans.domain import CINEMA_CITIES
from marquee.plans.profiles import genre_shares


def actor_demand_vs_supply(spark: SparkSession, root: str) -> DataFrame:
    """Per actor: searches naming them, and catalog movies crediting them."""
    d = data(spark, root)
    demand = (
        d.searches()
        .select(F.explode(F.array_distinct("actors")).alias("actor"))
        .where(F.col("actor").isNotNull())
        .groupBy("actor")
        .agg(F.count("*").alias("n_searches"))
    )
    supply = (
        d.credits()
        .select("movie_id", F.explode("actors").alias("actor"))
        .where(F.col("actor").isNotNull())
        .groupBy("actor")
        .agg(F.count_distinct("movie_id").alias("n_movies"))
    )
    return demand.join(supply, "actor", "full").select(
        "actor",
        F.coalesce("n_searches", F.lit(0)).cast("bigint").alias("n_searches"),
        F.coalesce("n_movies", F.lit(0)).cast("bigint").alias("n_movies"),
    )


def unmatched_terms(searches: DataFrame, credits: DataFrame, facets: Sequence[str]) -> DataFrame:
    """``(facet, term, n)``: searched names that no credit carries, with mentions.

    Mentions are counted per term first; the anti-join then meets one row per
    distinct term on each side.
    """
    parts = []
    for facet in facets:
        asked = (
            searches.select(F.explode(facet).alias("term"))
            .where(F.col("term").isNotNull())
            .groupBy("term")
            .agg(F.count("*").alias("n"))
        )
        known = credits.select(F.explode(facet).alias("term")).where(F.col("term").isNotNull()).distinct()
        parts.append(asked.join(known, "term", "left_anti").select(F.lit(facet).alias("facet"), "term", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched_search_terms(spark: SparkSession, root: str) -> DataFrame:
    """Searched actor and director names that no credit in the catalog carries."""
    d = data(spark, root)
    return unmatched_terms(d.searches(), d.credits(), ["actors", "director"])


def demand_vs_supply(
    searches: DataFrame, users: DataFrame, movies: DataFrame, cities: Sequence[str] = CINEMA_CITIES
) -> DataFrame:
    """``(city, genre, demand_share, supply_share, gap)`` per cinema city."""
    demand = (
        genre_shares(searches, users)
        .where(F.col("location").isin(*cities) & F.col("term").isNotNull())
        .select(F.col("location").alias("city"), F.col("term").alias("genre"), F.col("share").alias("demand_share"))
    )
    playing = movies.select(
        F.explode(F.array_distinct(F.filter("cities", lambda c: c.isin(*cities)))).alias("city"),
        "genres",
    )
    held = (
        playing.select("city", F.explode(F.array_distinct("genres")).alias("genre"))
        .where(F.col("genre").isNotNull())
        .groupBy("city", "genre")
        .agg(F.count("*").alias("n_rows"))
    )
    mentions = playing.groupBy("city").agg(
        F.sum(F.coalesce(F.size(F.filter("genres", lambda g: g.isNotNull())), F.lit(0))).alias("n_mentions")
    )
    supply = held.join(mentions, "city").select(
        "city", "genre", F.try_divide(F.col("n_rows").cast("double"), F.col("n_mentions")).alias("supply_share")
    )
    both = demand.join(supply, ["city", "genre"], "full").select(
        "city",
        "genre",
        F.coalesce("demand_share", F.lit(0.0)).alias("demand_share"),
        F.coalesce("supply_share", F.lit(0.0)).alias("supply_share"),
    )
    return both.where((F.col("demand_share") > 0) | (F.col("supply_share") > 0)).withColumn(
        "gap", F.col("demand_share") - F.col("supply_share")
    )


def demand_vs_supply_genres(spark: SparkSession, root: str) -> DataFrame:
    """Each cinema city's searched genre shares against the genres playing there."""
    d = data(spark, root)
    return demand_vs_supply(d.searches(), d.users(), d.movies())


def location_similarity(searches: DataFrame, users: DataFrame) -> DataFrame:
    """Cosine similarity of every two locations' searched-genre count vectors.

    Dot products come from joining the sparse vectors on the genre, so only
    locations sharing a genre meet there.  The output itself has one row per
    pair of locations, so the pair list is built from the location list,
    which is a small dimension (one row per distinct user location).
    """
    counts = genre_shares(searches, users).select("location", "term", "n")
    named = counts.where(F.col("term").isNotNull())
    norms = named.groupBy("location").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("norm"))
    a = named.select(F.col("location").alias("location_a"), "term", F.col("n").alias("na"))
    b = named.select(F.col("location").alias("location_b"), "term", F.col("n").alias("nb"))
    dots = (
        a.join(b, "term")
        .where(F.col("location_a") < F.col("location_b"))
        .groupBy("location_a", "location_b")
        .agg(F.sum(F.col("na") * F.col("nb")).alias("dot"))
    )
    locs = counts.select("location").distinct()
    la = locs.select(F.col("location").alias("location_a"))
    lb = locs.select(F.col("location").alias("location_b"))
    pairs = la.join(lb, F.col("location_a") < F.col("location_b"))
    na = norms.select(F.col("location").alias("location_a"), F.col("norm").alias("norm_a"))
    nb = norms.select(F.col("location").alias("location_b"), F.col("norm").alias("norm_b"))
    out = (
        pairs.join(dots, ["location_a", "location_b"], "left")
        .join(na, "location_a", "left")
        .join(nb, "location_b", "left")
    )
    sim = F.when(
        (F.coalesce("norm_a", F.lit(0.0)) > 0) & (F.coalesce("norm_b", F.lit(0.0)) > 0),
        F.coalesce("dot", F.lit(0)).cast("double") / (F.col("norm_a") * F.col("norm_b")),
    )
    return out.select("location_a", "location_b", sim.alias("similarity"))


def similar_locations(spark: SparkSession, root: str) -> DataFrame:
    """Cosine similarity between every two locations' searched-genre profiles."""
    d = data(spark, root)
    return location_similarity(d.searches(), d.users())


def actor_costar_components(spark: SparkSession, root: str) -> DataFrame:
    """Actors grouped into connected groups linked by shared casts."""
    labels = components(star_edges(data(spark, root).credits(), "actors"))
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("member").alias("actor"), "component", "component_size"
    )
