"""The five cleaned tables of the cinema data: schemas and loaders.

``users`` and ``tickets`` arrive typed and are copied as they are.  The
catalog (``movies``), its cast-and-crew ``credits`` (exported in shards) and
the ``searches`` log arrive as text, with list cells written as Python list
literals; their loaders decode every cell in one projection of built-in
expressions.  No row is ever dropped: a cell that does not decode becomes
NULL, an empty list stays an empty array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.literals import (
    decode_list,
    decode_record_field,
    decode_records_where,
    extract_year,
    first_as_int,
    parse_bigint,
)
from marquee.sources.readers import read_text, read_typed

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("user_location", T.StringType()),
    ]
)

TICKETS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("number_of_tickets", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("cinema_id", T.LongType()),
    ]
)

CREDITS_COLUMNS = ["cast", "crew", "id"]

SEARCH_FACETS = [
    "genres",
    "lang",
    "actors",
    "director",
    "cities",
    "country",
    "production_company",
]
SEARCHES_COLUMNS = [
    "user_id",
    "genres",
    "lang",
    "actors",
    "director",
    "cities",
    "country",
    "from_realese_date",
    "production_company",
]

MOVIES_COLUMNS = [
    "movie_id",
    "genres",
    "overview",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "spoken_languages",
    "tagline",
    "title",
    "cities",
]
# Catalog columns holding lists of records, reduced to each record's name.
MOVIE_RECORD_COLUMNS = [
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
]
MOVIE_LIST_COLUMNS = MOVIE_RECORD_COLUMNS + ["cities"]
CREDIT_LIST_COLUMNS = ["actors", "director"]


def load_users(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The user dimension, every exported row as stored (repeats kept)."""
    return read_typed(spark, path, USERS_SCHEMA, fmt)


def load_tickets(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Ticket purchase lines, every row as stored (lines logged twice kept)."""
    return read_typed(spark, path, TICKETS_SCHEMA, fmt)


def merge_shards(shards: Sequence[DataFrame]) -> DataFrame:
    """Bag union of export shards, columns aligned by name, never by position."""
    merged = shards[0]
    for shard in shards[1:]:
        merged = merged.unionByName(shard, allowMissingColumns=True)
    return merged


def read_credit_shards(
    spark: SparkSession, paths: Sequence[str], fmt: str | None = None
) -> DataFrame:
    """The raw credits export: all shards appended, cells left as text."""
    return merge_shards([read_text(spark, p, CREDITS_COLUMNS, fmt) for p in paths])


def clean_credits(raw: DataFrame) -> DataFrame:
    """Actor names and director names per credits row.

    ``actors`` holds the name of every cast record in order; ``director`` the
    names of crew records whose job is exactly ``Director``.
    """
    return raw.select(
        parse_bigint("id").alias("movie_id"),
        decode_record_field("cast", "name").alias("actors"),
        decode_records_where("crew", "name", "job", "Director").alias("director"),
    )


def load_credits(
    spark: SparkSession, paths: Sequence[str], fmt: str | None = None
) -> DataFrame:
    """Cleaned credits from all export shards."""
    return clean_credits(read_credit_shards(spark, paths, fmt))


def clean_searches(raw: DataFrame) -> DataFrame:
    """Typed searches: seven facet arrays, kept exactly as written, and the
    first listed start year."""
    return raw.select(
        parse_bigint("user_id").alias("user_id"),
        *[decode_list(c).alias(c) for c in SEARCH_FACETS[:-1]],
        first_as_int("from_realese_date").alias("from_year"),
        decode_list("production_company").alias("production_company"),
    )


def load_searches(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Cleaned search log."""
    return clean_searches(read_text(spark, path, SEARCHES_COLUMNS, fmt))


def clean_movies(raw: DataFrame) -> DataFrame:
    """Typed catalog rows: name arrays, cities, a release year, 64-bit ids."""
    return raw.select(
        parse_bigint("movie_id").alias("movie_id"),
        decode_record_field("genres").alias("genres"),
        F.col("overview"),
        decode_record_field("production_companies").alias("production_companies"),
        decode_record_field("production_countries").alias("production_countries"),
        extract_year("release_date").alias("release_year"),
        parse_bigint("revenue").alias("revenue"),
        decode_record_field("spoken_languages").alias("spoken_languages"),
        F.col("tagline"),
        F.col("title"),
        decode_list("cities").alias("cities"),
    )


def load_movies(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Cleaned catalog."""
    return clean_movies(read_text(spark, path, MOVIES_COLUMNS, fmt))
