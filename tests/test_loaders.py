"""The loaders decode every raw cell as an independent regex reading does."""

from __future__ import annotations

import pytest
from oracle import assert_same_bag, duck_rows
from conftest import data_dir

from marquee.sources.catalog import CinemaData

PREFIX_QUERIES = {
    "users": "SELECT * FROM c_users",
    "tickets": "SELECT * FROM c_tickets",
    "searches": "SELECT * FROM c_searches",
    "movies": "SELECT * FROM c_movies",
    "credits": "SELECT * FROM c_credits",
}


@pytest.mark.parametrize("drop", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", list(PREFIX_QUERIES))
def test_cleaned_table_matches_reference(spark, drop, table):
    from oracle import PLANS

    folder = data_dir(drop)
    df = getattr(CinemaData(spark, folder), table)()
    prefix = (PLANS / "cleaned_tables.sql").read_text()
    expected = duck_rows(folder, prefix + "\n" + PREFIX_QUERIES[table])
    assert_same_bag(df.collect(), expected)
