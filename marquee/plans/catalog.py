"""The catalog: cleaned movies joined to their credits, and facts about it.

The catalog is what every site is cut from.  Joins keep bag semantics: a movie
row repeated ``m`` times whose id has ``c`` credits rows gives ``m * c`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.literals import encode_list
from marquee.operators.aggregates import list_size_counts, share_within_group
from marquee.operators.predicates import holds, list_size
from marquee.operators.ranking import preview
from marquee.plans.common import data
from marquee.plans.profiles import earliest_years
from marquee.sources.sinks import write_csv
from marquee.sources.storage import fresh_name, output_path
from marquee.sources.tables import (
    CREDIT_LIST_COLUMNS,
    MOVIE_LIST_COLUMNS,
    SEARCH_FACETS,
)

CATALOG_COLUMNS = [
    "movie_id",
    "genres",
    "overview",
    "production_companies",
    "production_countries",
    "release_year",
    "revenue",
    "spoken_languages",
    "tagline",
    "title",
    "cities",
    "actors",
    "director",
]


def join_catalog(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Inner equi-join on ``movie_id``; NULL ids and unmatched rows drop out."""
    return movies.join(credits, "movie_id", "inner").select(*CATALOG_COLUMNS)


def catalog_of(spark: SparkSession, root: str) -> DataFrame:
    d = data(spark, root)
    return join_catalog(d.movies(), d.credits())


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned movies joined to cleaned credits."""
    return catalog_of(spark, root)


def catalog_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """First ``n`` catalog rows by id, title and year."""
    cat = catalog_of(spark, root).select("movie_id", "title", "release_year")
    order = [F.col("movie_id").asc(), F.col("title").asc_nulls_last(), F.col("release_year").asc_nulls_last()]
    return preview(cat, n, order)


def earliest_release_titles(spark: SparkSession, root: str) -> DataFrame:
    """Every movie row released in the catalog's earliest year, ties included.

    The minimum is a one-row aggregate, so broadcasting it is safe whatever
    the catalog size.
    """
    movies = data(spark, root).movies()
    first = movies.agg(F.min("release_year").alias("release_year"))
    return movies.join(F.broadcast(first), "release_year", "inner").select(
        "movie_id", "title", "release_year"
    )


def age_coverage(movies: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per threshold row ``(location, min_year)``: movies released before it,
    the rest (undated movies included) and the total.

    Movies are counted per release year (at most one row per calendar year),
    the thresholds are merged into that year list, and a running sum over the
    sorted years gives "released before" for every threshold in one pass;
    no threshold is compared with every movie.
    """
    per_year = movies.groupBy("release_year").agg(F.count("*").alias("n"))
    marks = thresholds.select(F.col("min_year").alias("release_year"), F.lit(0).cast("bigint").alias("n"))
    years = per_year.unionByName(marks).groupBy("release_year").agg(F.sum("n").alias("n"))
    dated = F.when(F.col("release_year").isNotNull(), F.col("n")).otherwise(F.lit(0))
    earlier = Window.orderBy(F.col("release_year").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = years.select(
        F.col("release_year").alias("min_year"),
        F.coalesce(F.sum(dated).over(earlier), F.lit(0)).cast("bigint").alias("n_older"),
        F.sum("n").over(Window.partitionBy()).cast("bigint").alias("n_total"),
    )
    return thresholds.join(before, "min_year", "inner").select(
        "location",
        "min_year",
        "n_older",
        (F.col("n_total") - F.col("n_older")).alias("n_rest"),
        "n_total",
    )


def catalog_age_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per location, catalog movies older than its earliest searched year, and the rest."""
    d = data(spark, root)
    thresholds = earliest_years(d.searches(), d.users()).where(F.col("min_year").isNotNull())
    return age_coverage(d.movies(), thresholds)


def top_genres_single_genre_movies(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most common genres among movies that have exactly one genre."""
    movies = data(spark, root).movies().where(list_size("genres") == 1)
    counts = movies.groupBy(F.col("genres")[0].alias("genre")).agg(F.count("*").alias("n"))
    top = preview(counts, k, [F.col("n").desc(), F.col("genre").asc_nulls_last()])
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("genre").asc_nulls_last()))
    return top.select(rank.alias("rank"), "genre", "n")


def movies_without_english(spark: SparkSession, root: str, language: str = "English") -> DataFrame:
    """Share of catalog movies not available in ``language``."""
    movies = data(spark, root).movies()
    return movies.agg(
        F.count_if(~holds("spoken_languages", language)).alias("n_missing"), F.count("*").alias("n")
    ).select("n_missing", "n", F.try_divide(F.col("n_missing").cast("double"), F.col("n")).alias("share"))


def movie_genre_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Catalog movies per number of genres."""
    counts = list_size_counts(data(spark, root).movies(), "genres")
    return share_within_group(counts, "n", []).select("list_size", "n", "share")


def _tagged(facet: str):
    return lambda t: F.struct(F.lit(facet).alias("facet"), t.alias("term"))


def facet_terms(df: DataFrame, source: str, facets: list[str]) -> DataFrame:
    """``(source, facet, term)`` for every element of every listed column, one scan."""
    pairs = F.flatten(
        F.array(
            *[
                F.transform(F.coalesce(F.col(f), F.array().cast("array<string>")), _tagged(f))
                for f in facets
            ]
        )
    )
    return df.select(F.inline(pairs)).select(F.lit(source).alias("source"), "facet", "term")


def term_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct values per list column of searches, movies and credits."""
    d = data(spark, root)
    terms = (
        facet_terms(d.searches(), "searches", SEARCH_FACETS)
        .unionByName(facet_terms(d.movies(), "movies", MOVIE_LIST_COLUMNS))
        .unionByName(facet_terms(d.credits(), "credits", CREDIT_LIST_COLUMNS))
    )
    distinct = terms.where(F.col("term").isNotNull() & (F.col("term") != "")).distinct()
    counted = distinct.groupBy("source", "facet").agg(F.count("*").alias("n_terms"))
    every = spark.createDataFrame(
        [("searches", f) for f in SEARCH_FACETS]
        + [("movies", f) for f in MOVIE_LIST_COLUMNS]
        + [("credits", f) for f in CREDIT_LIST_COLUMNS],
        "source string, facet string",
    )
    return every.join(counted, ["source", "facet"], "left").select(
        "source", "facet", F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms")
    )


def duplicate_credit_movies(spark: SparkSession, root: str) -> DataFrame:
    """Movies with more than one credits row across the shards, and how many differ."""
    credits = data(spark, root).credits().where(F.col("movie_id").isNotNull())
    return (
        credits.groupBy("movie_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct("actors", "director")).alias("n_versions"),
        )
        .where(F.col("n_rows") > 1)
    )


EXPORT_COLUMNS = ["movie_id", "release_year", *MOVIE_LIST_COLUMNS, *CREDIT_LIST_COLUMNS]


def render_lists(catalog: DataFrame) -> DataFrame:
    """The catalog with its array columns written back as list-literal text."""
    return catalog.select(
        "movie_id",
        "release_year",
        *[encode_list(c).alias(c) for c in MOVIE_LIST_COLUMNS + CREDIT_LIST_COLUMNS],
    )


def export_catalog(catalog: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the rendered catalog as headed CSV and return what reads back."""
    rendered = render_lists(catalog)
    write_csv(rendered, path, mode)
    return (
        catalog.sparkSession.read.schema(rendered.schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )


def export_catalog_csv(spark: SparkSession, root: str) -> DataFrame:
    """Render the catalog's arrays as list literals and export them as CSV."""
    path = output_path(spark, fresh_name("catalog_csv"))
    return export_catalog(catalog_of(spark, root), path)
