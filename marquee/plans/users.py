"""One record per user from an export that repeats users and spells locations in several ways."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.common import data
from marquee.plans.domain import CINEMA_CITIES, LOCATION_ALIASES
from marquee.sources.sinks import write_table
from marquee.sources.storage import fresh_name, output_path

KNOWN_LOCATIONS = (*CINEMA_CITIES, *LOCATION_ALIASES)


def known_location(text: Column, known: Sequence[str] = KNOWN_LOCATIONS) -> Column:
    """The known location that a text means, whatever its case and white space; else NULL."""
    plain = F.lower(F.trim(F.regexp_replace(text, "[ \\t\\r\\n]+", " ")))
    names = F.create_map(*[F.lit(x) for name in known for x in (name.lower(), name)])
    return F.try_element_at(names, plain)


def resolved(users: DataFrame, known: Sequence[str] = KNOWN_LOCATIONS) -> DataFrame:
    """``(user_id, location, status, n_records)``, one row per user.

    A user whose records mean one known location is ``resolved``, one whose records mean
    several is a ``conflict`` and has none; records without a known location don't matter
    where others have one.
    """
    meant = users.select("user_id", known_location(F.col("user_location"), known).alias("means"))
    found = meant.groupBy("user_id").agg(F.count("*").alias("n_records"), F.min("means").alias("low"), F.max("means").alias("high"))
    status = F.when(F.col("low").isNull(), "unknown").when(F.col("low") == F.col("high"), "resolved").otherwise("conflict")
    return found.select("user_id", F.when(F.col("low") == F.col("high"), F.col("low")).alias("location"), status.alias("status"), "n_records")


def resolve_users(spark: SparkSession, root: str) -> DataFrame:
    """Write the table of resolved users and return it."""
    path = output_path(spark, "clean", fresh_name("users_resolved"))
    write_table(resolved(data(spark, root).users()), path)
    return spark.read.parquet(path)
