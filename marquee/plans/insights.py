"""Findings that guide the site design and the product: clusters of tastes,
recommendations, inferred locations and the full per-location report."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.locations import known_locations, per_location, with_location
from marquee.operators.ranking import count_order, top_k
from marquee.plans import catalog, matching, profiles, sales
from marquee.plans.common import data, facet_counts
from marquee.plans.domain import CINEMA_CITIES, LOCATION_ALIASES
from marquee.plans.profiles import frequent_by_location, location_profile
from marquee.sources.catalog import CinemaData
from marquee.sources.storage import stored


def genre_vectors(searches: DataFrame, users: DataFrame) -> DataFrame:
    """``(location, features)``: each location's share of every named genre.

    Genres are numbered by name, and each location's shares are laid out in
    that order as a dense vector; the genre list is a small, fixed vocabulary.
    """
    counts = facet_counts(searches, users, "genres").where(F.col("term").isNotNull())
    vocabulary = Window.orderBy("term").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    index = (
        counts.select("term")
        .distinct()
        .select(
            "term",
            (F.row_number().over(Window.orderBy("term")) - 1).alias("i"),
            F.count("*").over(vocabulary).alias("width"),
        )
    )
    shares = counts.join(index, "term").withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("location"))
    )
    per_loc = shares.groupBy("location").agg(
        F.map_from_entries(F.collect_list(F.struct("i", "share"))).alias("m"),
        F.max("width").alias("width"),
    )
    dense = per_loc.select(
        "location",
        F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0))).alias("v"),
    )
    return dense.select("location", array_to_vector("v").alias("features"))


def taste_clusters(searches: DataFrame, users: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """``(location, cluster)``: k-means over the locations' genre-share vectors."""
    vectors = genre_vectors(searches, users).cache()
    n = vectors.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features").fit(vectors)
    out = model.transform(vectors).select("location", F.col("prediction").alias("cluster"))
    vectors.unpersist()
    return out


def location_taste_clusters(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Group locations whose searched-genre profiles are alike, to share sites."""
    d = data(spark, root)
    return taste_clusters(d.searches(), d.users(), k)


def unseen_best_sellers(tickets: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """``(user_id, rank, movie_id, tickets)``: the ``k`` best-selling movies of
    the user's location that the user has not bought yet.

    A user who bought ``s`` movies finds the answer within the top ``k + s`` of
    the location's ranking, so each user is joined to exactly that many
    ranks: exact, and the work grows with users times ``k`` plus purchases,
    not with users times movies.
    """
    located = with_location(tickets.select("user_id", "movie_id", "number_of_tickets"), users)
    sales = located.groupBy("location", "movie_id").agg(
        F.coalesce(F.sum("number_of_tickets"), F.lit(0)).alias("tickets")
    )
    ranking = sales.withColumn(
        "pos", F.row_number().over(Window.partitionBy("location").orderBy(F.col("tickets").desc(), "movie_id"))
    )
    seen = located.select("user_id", "location", "movie_id").distinct()
    budget = seen.groupBy("user_id", "location").agg(F.count("*").alias("s"))
    wanted = budget.select("user_id", "location", F.explode(F.sequence(F.lit(1), F.col("s") + k)).alias("pos"))
    candidates = wanted.join(ranking, ["location", "pos"]).join(seen, ["user_id", "location", "movie_id"], "left_anti")
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("user_id", "location").orderBy("pos"))
    )
    return ranked.where(F.col("rank") <= k).select("user_id", "location", "rank", "movie_id", "tickets")


def movie_recommendations_from_tickets(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Recommend to each buyer the local best-sellers they have not bought."""
    d = data(spark, root)
    return unseen_best_sellers(d.tickets(), d.users(), k)


def city_evidence(searches: DataFrame, tickets: DataFrame) -> DataFrame:
    """``(user_id, city, n)``: searches naming a cinema city plus purchase lines there."""
    asked = (
        searches.select("user_id", F.explode(F.array_distinct("cities")).alias("city"))
        .where(F.col("city").isin(*CINEMA_CITIES))
        .groupBy("user_id", "city")
        .agg(F.count("*").alias("n"))
    )
    bought = (
        tickets.where(F.col("city").isin(*CINEMA_CITIES))
        .groupBy("user_id", "city")
        .agg(F.count("*").alias("n"))
    )
    return asked.unionByName(bought).groupBy("user_id", "city").agg(F.sum("n").alias("n"))


def predict_locations(searches: DataFrame, tickets: DataFrame) -> DataFrame:
    """``(user_id, predicted_location, evidence, confidence)``: the cinema city a
    user searches and buys in most, ties broken by name."""
    ev = city_evidence(searches, tickets).where(F.col("user_id").isNotNull())
    total = F.sum("n").over(Window.partitionBy("user_id"))
    best = top_k(ev.withColumn("total", total), ["user_id"], [F.col("n").desc(), F.col("city")], 1)
    return best.select(
        "user_id",
        F.col("city").alias("predicted_location"),
        F.col("n").alias("evidence"),
        (F.col("n") / F.col("total")).alias("confidence"),
    )


def infer_missing_locations(spark: SparkSession, root: str) -> DataFrame:
    """Predict a cinema city for users whose location is missing."""
    d = data(spark, root)
    users = d.users()
    known = known_locations(users).select("user_id").distinct()
    missing = users.where(F.col("user_location").isNull()).select("user_id").distinct().join(known, "user_id", "left_anti")
    return predict_locations(d.searches(), d.tickets()).join(missing, "user_id")


def prediction_accuracy(searches: DataFrame, tickets: DataFrame, users: DataFrame) -> DataFrame:
    """Share of users with a known cinema-city location (aliases resolved) whose
    predicted location is right: the held-out check of ``predict_locations``."""
    aliases = F.create_map(*[F.lit(x) for kv in LOCATION_ALIASES.items() for x in kv])
    truth = known_locations(users).select(
        "user_id", F.coalesce(F.try_element_at(aliases, F.col("location")), F.col("location")).alias("truth")
    ).where(F.col("truth").isin(*CINEMA_CITIES))
    scored = truth.join(predict_locations(searches, tickets), "user_id")
    return scored.agg(
        F.count("*").alias("n_users"),
        F.count_if(F.col("truth") == F.col("predicted_location")).alias("n_right"),
    ).withColumn("accuracy", F.col("n_right") / F.col("n_users"))


# Jobs with one or more rows per location, and the columns that say what a row is about.
LOCATION_FINDINGS = (
    (profiles.home_city_search_rate, ()),
    (profiles.searched_cities_per_location, ()),
    (profiles.never_searched_cities, ()),
    (profiles.city_coverage_matrix, ("city",)),
    (profiles.genre_share_by_location, ("term",)),
    (profiles.ranked_genres_by_location, ("term",)),
    (profiles.frequent_actors_by_location, ("term",)),
    (profiles.frequent_directors_by_location, ("term",)),
    (profiles.top_directors_by_location, ("term",)),
    (profiles.dominant_director_share, ("term",)),
    (profiles.english_search_rates, ()),
    (profiles.list_size_histogram, ("list_size",)),
    (profiles.genre_by_list_size, ("list_size", "term")),
    (profiles.frequent_genre_pairs, ("combination",)),
    (profiles.drama_cooccurring_genres, ()),
    (sales.ticket_city_crosstab, ("city",)),
    (sales.ticket_city_shares, ("city",)),
    (sales.genre_ticket_share_by_location, ("genre",)),
    (catalog.catalog_age_coverage, ()),
    (matching.search_match_counts, ()),
    (matching.site_search_coverage, ("site",)),
)


def as_findings(rows: DataFrame, about: Sequence[str] = (), prefix: str = "") -> DataFrame:
    """``(location, finding, about, value)``: one row per value column of ``rows``."""
    subject = F.lit(None)
    if about:
        subject = F.col(about[0]) if len(about) == 1 else F.concat_ws(", ", *[F.col(c).cast("string") for c in about])
    values = [c for c in rows.columns if c not in ("location", *about)]
    pairs = F.array(*[F.struct(F.lit(prefix + c).alias("finding"), F.col(c).cast("string").alias("value")) for c in values])
    return (
        rows.where(F.col("location").isNotNull())
        .select("location", subject.cast("string").alias("about"), F.inline(pairs))
        .select("location", "finding", "about", "value")
    )


def overview(d: CinemaData) -> DataFrame:
    """One row per location: its profile, tickets bought and most searched director."""
    searches, users = d.searches(), d.users()
    profile = location_profile(searches, users)
    directors = top_k(
        frequent_by_location(searches, users, "director").where(F.col("term").isNotNull()),
        ["location"],
        count_order(),
        1,
    ).select("location", F.col("term").alias("top_director"))
    tickets = per_location(d.tickets(), users, [], [(F.sum("number_of_tickets").alias("tickets"), F.sum("tickets").alias("tickets"))])
    return profile.join(tickets, "location", "full").join(directors, "location", "left").fillna(0, ["n_searches", "tickets"])


def search_insights_report(spark: SparkSession, root: str, parallel_jobs: int = 4) -> DataFrame:
    """Every per-location finding on searches, tickets and the catalog as one long table.

    ``(location, finding, about, value)``: ``about`` names the city, term, list
    size or site that a finding is on, and is null where the finding is on the
    location as a whole or on searches without a preference.

    The exports are decoded once for all jobs.  Each job's findings are written by
    themselves, ``parallel_jobs`` at a time, so no plan holds more than one job.
    """
    d = data(spark, root).cleaned()

    def found(job: Callable[[SparkSession, CinemaData], DataFrame], about: Sequence[str]) -> DataFrame:
        return stored(as_findings(job(spark, d), about, f"{job.__name__}."), job.__name__)

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        parts = [pool.submit(found, *job) for job in LOCATION_FINDINGS]
        report = stored(as_findings(overview(d)), "overview")
        for part in parts:
            report = report.unionByName(part.result())
    return report
