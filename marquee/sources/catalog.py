"""Access to one drop of the cinema exports.

A drop is a folder holding one dataset per raw table: ``users``, ``tickets``,
``movies``, ``credits_1``/``credits_2`` (the credits shards) and
``searches``, each ``<name>.parquet`` or ``<name>.csv``.  ``CinemaData`` hands
out the cleaned tables as lazy DataFrames; nothing is read until an action.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.readers import read_text
from marquee.sources.storage import stored
from marquee.sources.tables import (
    MOVIES_COLUMNS,
    SEARCHES_COLUMNS,
    clean_credits,
    clean_movies,
    clean_searches,
    load_tickets,
    load_users,
    read_credit_shards,
)

CREDIT_SHARDS = ("credits_1", "credits_2")
CLEAN_TABLES = ("users", "tickets", "credits", "searches", "movies")


@dataclass(frozen=True)
class CinemaData:
    spark: SparkSession
    root: str
    fmt: str = "parquet"
    credit_shards: tuple[str, ...] = field(default=CREDIT_SHARDS)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.{self.fmt}"

    # Typed tables, copied as stored.
    def users(self) -> DataFrame:
        return load_users(self.spark, self.path("users"), self.fmt)

    def tickets(self) -> DataFrame:
        return load_tickets(self.spark, self.path("tickets"), self.fmt)

    # Raw text exports.
    def raw_movies(self) -> DataFrame:
        return read_text(self.spark, self.path("movies"), MOVIES_COLUMNS, self.fmt)

    def raw_searches(self) -> DataFrame:
        return read_text(self.spark, self.path("searches"), SEARCHES_COLUMNS, self.fmt)

    def raw_credits(self) -> DataFrame:
        paths = [self.path(s) for s in self.credit_shards]
        return read_credit_shards(self.spark, paths, self.fmt)

    # Cleaned text exports.
    def movies(self) -> DataFrame:
        return clean_movies(self.raw_movies())

    def searches(self) -> DataFrame:
        return clean_searches(self.raw_searches())

    def credits(self) -> DataFrame:
        return clean_credits(self.raw_credits())

    def cleaned(self) -> CleanedData:
        """The same tables, each decoded and written once, for jobs that read them many times."""
        return CleanedData(self.spark, self.root, tables={name: stored(getattr(self, name)(), name) for name in CLEAN_TABLES})


@dataclass(frozen=True)
class CleanedData(CinemaData):
    """A drop whose cleaned tables are at hand."""

    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def users(self) -> DataFrame:
        return self.tables["users"]

    def tickets(self) -> DataFrame:
        return self.tables["tickets"]

    def movies(self) -> DataFrame:
        return self.tables["movies"]

    def searches(self) -> DataFrame:
        return self.tables["searches"]

    def credits(self) -> DataFrame:
        return self.tables["credits"]
