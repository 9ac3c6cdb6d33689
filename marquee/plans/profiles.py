"""Search-log profiles per user location.

Which cities, start years, genres, actors, directors and languages each
location asks for; these findings drive the site layout.  Every job reads the
cleaned ``searches`` and ``users`` of a data folder and returns a lazy
DataFrame.  Jobs aggregate per user before joining to the users, so the hot
kiosk account and the size of the log never reach a join or a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.aggregates import share_within_group, sizes_grid, terms_by_size
from marquee.operators.locations import per_location, with_location
from marquee.operators.predicates import equals_list, holds, home_match, list_size
from marquee.operators.ranking import count_order, rank_terms, top_k
from marquee.plans.common import count_by_location, data, facet_counts
from marquee.plans.common import location_search_counts as _searches_per_location
from marquee.plans.domain import CINEMA_CITIES, LOCATION_ALIASES, TRACKED_GENRES
from marquee.sources.tables import SEARCH_FACETS


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    d = data(spark, root)
    return d.searches(), d.users()


def searches_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Searches per user location."""
    return _searches_per_location(*_inputs(spark, root))


def home_rate(searches: DataFrame, users: DataFrame) -> DataFrame:
    """``(location, n_match, n, share)``: searches naming the home city or its alias.

    Searches are first counted per (user, cities list): the lists repeat a
    lot, so the join to users sees few rows, and the home flag, which needs
    the location, is evaluated after the join.
    """
    per_list = searches.groupBy("user_id", "cities").agg(F.count("*").alias("w"))
    located = with_location(per_list, users)
    match = home_match("location", "cities", LOCATION_ALIASES)
    return (
        located.groupBy("location")
        .agg(
            F.sum(F.when(match, F.col("w")).otherwise(0)).alias("n_match"),
            F.sum("w").alias("n"),
        )
        .withColumn("share", F.try_divide(F.col("n_match").cast("double"), F.col("n")))
    )


def home_city_search_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each location's searches asking for its own city or alias."""
    return home_rate(*_inputs(spark, root))


def searched_cities(searches: DataFrame, users: DataFrame) -> DataFrame:
    """``(location, cities)``: sorted distinct cities a location ever searched."""
    per_user = searches.select("user_id", F.explode_outer("cities").alias("city")).distinct()
    located = with_location(per_user, users).select("location", "city").distinct()
    return located.groupBy("location").agg(
        F.array_sort(F.collect_set("city")).alias("cities")
    )


def searched_cities_per_location(spark: SparkSession, root: str) -> DataFrame:
    return searched_cities(*_inputs(spark, root))


def coverage_matrix(
    searches: DataFrame, users: DataFrame, domain: Sequence[str] = CINEMA_CITIES
) -> DataFrame:
    """``(location, city, seen)``: 1 when the location ever searched the city."""
    seen = count_by_location(
        searches.select("user_id", F.explode("cities").alias("city")).where(
            F.col("city").isin(*domain)
        ),
        users,
        ["city"],
    ).select("location", "city", F.lit(1).alias("seen"))
    locations = _searches_per_location(searches, users).select("location")
    grid = locations.select("location", F.explode(F.array(*[F.lit(c) for c in domain])).alias("city"))
    return grid.join(seen, ["location", "city"], "left").select(
        "location", "city", F.coalesce("seen", F.lit(0)).alias("seen")
    )


def city_coverage_matrix(spark: SparkSession, root: str) -> DataFrame:
    return coverage_matrix(*_inputs(spark, root))


def never_searched_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cinema cities a location never searches for."""
    m = coverage_matrix(*_inputs(spark, root))
    return m.where(F.col("seen") == 0).select("location", "city")


def earliest_years(searches: DataFrame, users: DataFrame) -> DataFrame:
    return per_location(
        searches,
        users,
        [],
        [(F.min("from_year").alias("min_year"), F.min("min_year").alias("min_year"))],
    )


def earliest_search_year(spark: SparkSession, root: str) -> DataFrame:
    """Earliest start year each location searches for."""
    return earliest_years(*_inputs(spark, root))


def genre_shares(searches: DataFrame, users: DataFrame) -> DataFrame:
    counts = facet_counts(searches, users, "genres")
    return share_within_group(counts, "n", ["location"])


def genre_share_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Each genre's share of a location's genre mentions, no-preference bucket included."""
    return genre_shares(*_inputs(spark, root)).select("location", "term", "n", "share")


def facet_term_counts(spark: SparkSession, root: str, facet: str = "genres") -> DataFrame:
    """Mentions of each searched value of one facet per location."""
    if facet not in SEARCH_FACETS:
        raise ValueError(f"unknown search facet {facet!r}")
    return facet_counts(*_inputs(spark, root), facet)


def frequent_by_location(
    searches: DataFrame, users: DataFrame, facet: str, more_than: int = 10
) -> DataFrame:
    """Terms with more than ``more_than`` mentions, beside the location's search count."""
    counts = facet_counts(searches, users, facet).where(F.col("n") > more_than)
    totals = _searches_per_location(searches, users).withColumnRenamed("n_searches", "n_rows")
    return counts.join(totals, "location").select("location", "term", "n", "n_rows")


def frequent_actors_by_location(spark: SparkSession, root: str) -> DataFrame:
    return frequent_by_location(*_inputs(spark, root), "actors")


def frequent_directors_by_location(spark: SparkSession, root: str) -> DataFrame:
    return frequent_by_location(*_inputs(spark, root), "director")


def top_directors_by_location(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most searched named directors per location among the frequent ones."""
    freq = frequent_by_location(*_inputs(spark, root), "director").where(F.col("term").isNotNull())
    return top_k(freq, ["location"], count_order(), k).select("location", "rank", "term", "n")


def dominant_director_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of a location's searches taken by its most frequent director choice."""
    freq = frequent_by_location(*_inputs(spark, root), "director")
    top = top_k(freq, ["location"], count_order(), 1)
    share = F.col("n").cast("double") / F.col("n_rows")
    return top.select(
        "location", "term", "n", "n_rows", share.alias("share"), (F.lit(1.0) - share).alias("other_share")
    )


def ranked_genres_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Every searched genre of a location in rank order, no preference last among ties."""
    counts = facet_counts(*_inputs(spark, root), "genres")
    return rank_terms(counts, ["location"]).select("location", "rank", "term", "n")


def english_rates(searches: DataFrame, users: DataFrame, language: str = "English") -> DataFrame:
    """Per location and overall: searches asking only for ``language``, or for it
    among others."""
    per_loc = per_location(
        searches,
        users,
        [],
        [
            (F.count("*").alias("n"), F.sum("n").alias("n")),
            (F.count_if(equals_list("lang", [language])).alias("n_only"), F.sum("n_only").alias("n_only")),
            (F.count_if(holds("lang", language)).alias("n_contains"), F.sum("n_contains").alias("n_contains")),
        ],
    )
    overall = per_loc.agg(
        F.sum("n").alias("n"), F.sum("n_only").alias("n_only"), F.sum("n_contains").alias("n_contains")
    ).select(F.lit(None).cast("string").alias("location"), "n", "n_only", "n_contains")
    both = per_loc.unionByName(overall)
    return both.select(
        "location",
        "n",
        "n_only",
        "n_contains",
        F.try_divide(F.col("n_only").cast("double"), F.col("n")).alias("share_only"),
        F.try_divide(F.col("n_contains").cast("double"), F.col("n")).alias("share_contains"),
    )


def english_search_rates(spark: SparkSession, root: str) -> DataFrame:
    return english_rates(*_inputs(spark, root))


def size_histogram(
    searches: DataFrame, users: DataFrame, facet: str = "lang", sizes: Sequence[int] = (0, 1, 2, 3)
) -> DataFrame:
    """``(location, list_size, n, share)`` for the requested list lengths, 0 included."""
    counts = count_by_location(searches, users, [list_size(facet).alias("list_size")])
    totals = counts.groupBy("location").agg(F.sum("n").alias("n_rows"))
    grid = sizes_grid(totals, sizes)
    return grid.join(counts, ["location", "list_size"], "left").select(
        "location",
        "list_size",
        F.coalesce("n", F.lit(0)).alias("n"),
        (F.coalesce("n", F.lit(0)).cast("double") / F.col("n_rows")).alias("share"),
    )


def list_size_histogram(
    spark: SparkSession, root: str, facet: str = "lang", sizes: Sequence[int] = (0, 1, 2, 3)
) -> DataFrame:
    """Searches per number of values asked in one facet, per location."""
    if facet not in SEARCH_FACETS:
        raise ValueError(f"unknown search facet {facet!r}")
    return size_histogram(*_inputs(spark, root), facet, sizes)


def genre_by_list_size(
    spark: SparkSession, root: str, terms: Sequence[str] = TRACKED_GENRES
) -> DataFrame:
    """Per location and number of searched genres, how often each genre is chosen."""
    searches, users = _inputs(spark, root)
    per_user = terms_by_size(searches, "genres", terms, ["user_id"])
    located = with_location(per_user, users)
    summed = located.groupBy("location", "list_size", "term").agg(
        F.sum("n").alias("n"), F.sum("n_rows").alias("n_rows")
    )
    return summed.select(
        "location", "list_size", "term", "n", (F.col("n").cast("double") / F.col("n_rows")).alias("share")
    )


def frequent_genre_pairs(
    spark: SparkSession,
    root: str,
    size: int = 2,
    more_than: int = 800,
    anchor: str | None = None,
) -> DataFrame:
    """Whole genre lists of one length (order kept) shared by many searches of a location."""
    searches, users = _inputs(spark, root)
    chosen = searches.where(list_size("genres") == size)
    if anchor is not None:
        chosen = chosen.where(holds("genres", anchor))
    counts = count_by_location(chosen, users, [F.col("genres").alias("combination")])
    return counts.where(F.col("n") > more_than).select("location", "combination", "n")


def drama_cooccurring_genres(
    spark: SparkSession, root: str, anchor: str = "Drama", size: int = 3
) -> DataFrame:
    """Distinct genres appearing with the anchor in lists of one length, per location."""
    searches, users = _inputs(spark, root)
    chosen = searches.where((list_size("genres") == size) & holds("genres", anchor))
    n = count_by_location(chosen, users).withColumnRenamed("n", "n_searches")
    terms = (
        chosen.select("user_id", F.explode("genres").alias("term"))
        .where(F.col("term").isNotNull())
        .distinct()
    )
    per_loc = (
        with_location(terms, users)
        .select("location", "term")
        .distinct()
        .groupBy("location")
        .agg(F.count("*").alias("n_terms"))
    )
    return n.join(per_loc, "location", "left").select(
        "location", "n_searches", F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms")
    )


def location_profile(searches: DataFrame, users: DataFrame) -> DataFrame:
    """One row per location: volume, home-city rate, start year, English-only rate
    and leading genre."""
    base = per_location(
        searches,
        users,
        [],
        [
            (F.count("*").alias("n"), F.sum("n").alias("n")),
            (F.min("from_year").alias("min_year"), F.min("min_year").alias("min_year")),
            (F.count_if(equals_list("lang", ["English"])).alias("n_only"), F.sum("n_only").alias("n_only")),
        ],
    )
    home = home_rate(searches, users).select("location", F.col("share").alias("home_share"))
    genres = genre_shares(searches, users)
    top = top_k(genres, ["location"], count_order(), 1).select(
        "location", F.col("term").alias("top_genre"), F.col("share").alias("top_genre_share")
    )
    return (
        base.join(home, "location", "left")
        .join(top, "location", "left")
        .select(
            "location",
            F.col("n").alias("n_searches"),
            "home_share",
            "min_year",
            F.try_divide(F.col("n_only").cast("double"), F.col("n")).alias("english_only_share"),
            "top_genre",
            "top_genre_share",
        )
    )


def location_profile_summary(spark: SparkSession, root: str) -> DataFrame:
    return location_profile(*_inputs(spark, root))
