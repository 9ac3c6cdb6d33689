"""Estimates that stay cheap at any scale: distinct counts, heavy hitters, quantiles.

Distinct actors are counted with HyperLogLog sketches built per user and
merged per location, so no location ever holds its full set of names.
Quantiles use Spark's mergeable percentile sketch.  Heavy hitters are
counted exactly: a partially aggregated count per (location, actor) is
already distributed and cheaper than it is worth to approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.locations import per_location, with_location
from marquee.plans.common import data

HLL_LG_K = 14


def approx_distinct_actors_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of different actors each location searches for."""
    d = data(spark, root)
    names = d.searches().select("user_id", F.explode_outer("actors").alias("actor"))
    named = F.when(F.col("actor") != "", F.col("actor"))
    per_user = names.groupBy("user_id").agg(F.hll_sketch_agg(named, HLL_LG_K).alias("sketch"))
    merged = (
        with_location(per_user, d.users())
        .groupBy("location")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    return merged.select("location", F.hll_sketch_estimate("sketch").alias("n_actors_est"))


def approx_top_actors(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Actors taking at least ``min_share`` of a location's actor mentions."""
    d = data(spark, root)
    names = d.searches().select("user_id", F.explode("actors").alias("actor")).where(
        F.col("actor").isNotNull()
    )
    counts = per_location(names, d.users(), ["actor"], [(F.count("*").alias("n"), F.sum("n").alias("n"))])
    totals = counts.groupBy("location").agg(F.sum("n").alias("m"))
    return (
        counts.join(totals, "location")
        .where(F.col("n") >= F.lit(min_share) * F.col("m"))
        .select("location", "actor", F.col("n").alias("n_est"))
    )


def approx_ticket_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Estimated quartiles and 99th percentile of tickets per buyer, per buyer location."""
    d = data(spark, root)
    per_buyer = d.tickets().groupBy("user_id").agg(
        F.coalesce(F.sum("number_of_tickets"), F.lit(0)).alias("tickets")
    )
    pairs = d.users().where(F.col("user_location").isNotNull()).select("user_id", "user_location").distinct()
    buyers = per_buyer.join(pairs, "user_id").withColumnRenamed("user_location", "location")
    q = F.percentile_approx("tickets", [0.25, 0.5, 0.75, 0.99], accuracy)
    return buyers.groupBy("location").agg(F.count("*").alias("n_buyers"), q.alias("q")).select(
        "location",
        "n_buyers",
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )
