"""Sources and sinks: raw exports in, cleaned tables and fragments out."""

from marquee.sources.catalog import CinemaData
from marquee.sources.readers import read_text, read_typed
from marquee.sources.sinks import write_csv, write_table
from marquee.sources.tables import (
    clean_credits,
    clean_movies,
    clean_searches,
    load_credits,
    load_movies,
    load_searches,
    load_tickets,
    load_users,
    merge_shards,
)

__all__ = [
    "CinemaData",
    "clean_credits",
    "clean_movies",
    "clean_searches",
    "load_credits",
    "load_movies",
    "load_searches",
    "load_tickets",
    "load_users",
    "merge_shards",
    "read_text",
    "read_typed",
    "write_csv",
    "write_table",
]
