"""What searches say about demand: what is bought, which facets the catalog answers,
which genres go together and how much a location shapes each choice."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.locations import dealt_by_purchase, known_locations, with_location
from marquee.operators.matching import FACET_PAIRS
from marquee.operators.predicates import list_size
from marquee.plans.catalog import catalog_of, facet_terms
from marquee.plans.common import count_by_location, data, facet_counts
from marquee.sources.tables import SEARCH_FACETS


def searched_and_bought(searches: DataFrame, tickets: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """``(location, genre, n_users, n_searched, n_bought, n_both)``, counted in different users.

    Searches and purchases are reduced to one row per user and genre before they meet,
    so hot accounts and best-sellers weigh no more than others.
    """
    wanted = searches.select("user_id", F.explode("genres").alias("genre")).distinct()
    genres = movies.select("movie_id", F.explode("genres").alias("genre")).distinct()
    purchases = dealt_by_purchase(tickets.where("number_of_tickets > 0").select("user_id", "movie_id")).distinct()
    bought = purchases.join(genres, "movie_id").select("user_id", "genre").distinct()
    sides = wanted.withColumns({"searched": F.lit(1), "bought": F.lit(0)}).unionByName(bought.withColumns({"searched": F.lit(0), "bought": F.lit(1)}))
    per_user = sides.where("genre IS NOT NULL").groupBy("user_id", "genre").agg(F.max("searched").alias("searched"), F.max("bought").alias("bought"))
    residents = known_locations(users).distinct()
    sizes = residents.groupBy("location").agg(F.count("*").alias("n_users"))
    counts = per_user.join(residents, "user_id").groupBy("location", "genre").agg(
        F.sum("searched").alias("n_searched"), F.sum("bought").alias("n_bought"), F.sum(F.col("searched") * F.col("bought")).alias("n_both")
    )
    return counts.join(sizes, "location").select("location", "genre", "n_users", "n_searched", "n_bought", "n_both")


def search_to_purchase_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Per location and genre: users who searched it, who bought it, and who did both."""
    d = data(spark, root)
    return searched_and_bought(d.searches(), d.tickets(), d.movies(), d.users())


def frequent_itemsets(lists: DataFrame, col: str, least: int, rows: int) -> DataFrame:
    """``(itemset, size, n)``: every set of terms that at least ``least`` of the ``rows`` lists hold together."""
    baskets = lists.select(F.array_compact(F.array_distinct(col)).alias("items")).where(F.size("items") > 0)
    # The miner rounds its share of the rows it gets up to a count; half a row less makes that exact.
    share = (max(1, least) - 0.5) / max(1, baskets.count())
    if share > 1 or not rows:
        return baskets.limit(0).select(F.col("items").alias("itemset"), F.lit(0).alias("size"), F.lit(0).cast("long").alias("n"))
    found = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets
    return found.select(F.array_sort("items").alias("itemset"), F.size("items").alias("size"), F.col("freq").alias("n"))


def frequent_genre_itemsets(spark: SparkSession, root: str, min_support: int | None = None) -> DataFrame:
    """Genres searched together by at least ``min_support`` searches, one in a hundred by default."""
    searches = data(spark, root).searches()
    rows = searches.count()
    return frequent_itemsets(searches, "genres", min_support or ceil(rows / 100), rows)


def _tally(passes: Column) -> list[Column]:
    asking = F.coalesce(F.col("asking"), F.lit(False))
    return [
        F.sum("w").alias("n_searches"),
        F.sum(F.when(asking, F.col("w")).otherwise(0)).alias("n_asking"),
        F.sum(F.when(passes, F.col("w")).otherwise(0)).alias("n_answered"),
    ]


def facet_answers(searches: DataFrame, users: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(location, facet, n_searches, n_asking, n_answered)``, each facet judged alone.

    Lists repeat, so each distinct list is looked up once in the catalog's vocabulary.
    """
    lists = F.array(*[F.struct(F.lit(s).alias("facet"), F.col(s).alias("wanted")) for s, _ in FACET_PAIRS])
    per_user = searches.select("user_id", F.inline(lists)).groupBy("user_id", "facet", "wanted").agg(F.count("*").alias("w"))
    located = with_location(per_user, users).groupBy("location", "facet", "wanted").agg(F.sum("w").alias("w"))
    named = catalog.select(*[F.col(r).alias(s) for s, r in FACET_PAIRS])
    vocabulary = facet_terms(named, "catalog", [s for s, _ in FACET_PAIRS]).select("facet", "term").distinct()
    distinct = located.where(list_size("wanted") > 0).select("facet", "wanted").distinct()
    answered = distinct.select("facet", "wanted", F.explode("wanted").alias("term")).join(vocabulary, ["facet", "term"], "left_semi").select("facet", "wanted").distinct()
    # One row: whether the catalog has any movie, an undated one, and its latest year.
    extent = catalog.agg((F.count("*") > 0).alias("any"), F.coalesce(F.bool_or(F.col("release_year").isNull()), F.lit(False)).alias("undated"), F.max("release_year").alias("latest"))
    judged = (
        located.join(answered.withColumn("hit", F.lit(True)), ["facet", "wanted"], "left")
        .crossJoin(F.broadcast(extent)).withColumn("asking", list_size("wanted") > 0)
    )
    by_list = judged.groupBy("location", "facet").agg(*_tally(F.when(F.col("asking"), F.col("hit")).otherwise(F.col("any"))))
    years = count_by_location(searches, users, ["from_year"]).withColumnRenamed("n", "w").crossJoin(F.broadcast(extent))
    late_enough = F.when(F.col("asking"), F.col("undated") | (F.col("latest") >= F.col("from_year"))).otherwise(F.col("any"))
    by_year = years.withColumn("asking", F.col("from_year").isNotNull()).groupBy("location", F.lit("from_year").alias("facet")).agg(*_tally(late_enough))
    return by_list.unionByName(by_year)


def search_match_counts_by_facet(spark: SparkSession, root: str) -> DataFrame:
    """Per location and facet, searches that the catalog could answer if only that facet mattered."""
    d = data(spark, root)
    return facet_answers(d.searches(), d.users(), catalog_of(spark, root))


def association(mentions: DataFrame) -> DataFrame:
    """``(choice, n, n_locations, n_values, strength)`` from ``(choice, location, value, n)``.

    ``strength`` is Cramér's V with the usual correction for small tables: 0 where the
    value does not depend on the location, 1 where the location decides it.
    """
    of_value = F.sum("n").over(Window.partitionBy("choice", "value"))  # one row per location
    places = mentions.groupBy("choice", "location").agg(F.sum("n").alias("of_location"))
    cells = mentions.withColumn("of_value", of_value).join(places, ["choice", "location"])
    table = cells.groupBy("choice").agg(
        F.sum("n").alias("n"), F.count_distinct("location").alias("n_locations"),
        F.count_distinct(F.coalesce(F.concat(F.lit("="), "value"), F.lit(""))).alias("n_values"),
        F.sum(F.col("n").cast("double") * F.col("n") / (F.col("of_location").cast("double") * F.col("of_value"))).alias("fit"),
    )
    rest, r, c = F.col("n") - 1, F.col("n_locations"), F.col("n_values")
    excess = F.greatest(F.lit(0.0), F.col("fit") - 1 - F.try_divide((r - 1) * (c - 1), rest))
    narrow = F.least(r - F.try_divide((r - 1) * (r - 1), rest), c - F.try_divide((c - 1) * (c - 1), rest)) - 1
    strength = F.when((F.col("n") >= 2) & (narrow > 0), F.sqrt(F.try_divide(excess, narrow)))
    return table.select("choice", "n", "n_locations", "n_values", strength.alias("strength"))


def location_influence(spark: SparkSession, root: str) -> DataFrame:
    """How strongly a user's location shapes each choice in searches and purchases."""
    d = data(spark, root)
    searches, users = d.searches(), d.users()
    counts = [(f, facet_counts(searches, users, f).withColumnRenamed("term", "value")) for f in SEARCH_FACETS]
    counts.append(("from_year", count_by_location(searches, users, ["from_year"]).withColumn("value", F.col("from_year").cast("string"))))
    per_user = d.tickets().where("number_of_tickets > 0 AND city IS NOT NULL").groupBy("user_id", "city").agg(F.sum("number_of_tickets").alias("n"))
    counts.append(("ticket_city", with_location(per_user, users).groupBy("location", F.col("city").alias("value")).agg(F.sum("n").alias("n"))))
    mentions = None
    for choice, rows in counts:
        part = rows.select(F.lit(choice).alias("choice"), "location", "value", "n")
        mentions = part if mentions is None else mentions.unionByName(part)
    choices = F.explode(F.array(*[F.lit(c) for c, _ in counts])).alias("choice")
    return users.sparkSession.range(1).select(choices).join(association(mentions), "choice", "left").fillna(0, ["n", "n_locations", "n_values"])
