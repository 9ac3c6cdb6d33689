"""Shared fixtures: one local Spark session, the data folders, DuckDB checks.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` data
drops is read from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marquee.sources import catalog, tables

sys.path.insert(0, str(Path(__file__).resolve().parent))


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="marquee-tests-")


@pytest.fixture(scope="session")
def spark(scratch: str) -> SparkSession:
    session = (
        SparkSession.builder.master("local[8]")
        .appName("marquee-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.marquee.output.dir", os.path.join(scratch, "out"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture(scope="session")
def one_user(spark: SparkSession, scratch: str) -> str:
    """Made up for the tests: one user, who asks for the only movie and buys tickets for it."""
    folder = f"{scratch}/one_user"
    record = "[{'name': '%s', 'job': 'Director'}]"
    searches = ("1", "['Drama']", "['English']", "[]", "['Ada Moss']", "['Sea Gate']", "[]", "[2001]", "[]")
    movie = ("7", record % "Drama", "", "[]", "[]", "2005-01-01", "0", record % "English", "", "Tide", "['Sea Gate']")
    credit = spark.createDataFrame([("[]", record % "Ada Moss", "7")], tables.CREDITS_COLUMNS)
    for name, rows in {
        "users": spark.createDataFrame([(1, "Sea Gate")], tables.USERS_SCHEMA),
        "tickets": spark.createDataFrame([(1, 7, 3, "Sea Gate", 5)], tables.TICKETS_SCHEMA),
        "searches": spark.createDataFrame([searches], tables.SEARCHES_COLUMNS),
        "movies": spark.createDataFrame([movie], tables.MOVIES_COLUMNS),
        "credits_1": credit,
        "credits_2": credit.limit(0),
    }.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def decoded(monkeypatch: pytest.MonkeyPatch) -> Counter:
    """How often each text export is decoded."""
    counts = Counter()
    for name in ("clean_searches", "clean_movies", "clean_credits"):

        def counting(raw, name=name, clean=getattr(catalog, name)):
            counts[name] += 1
            return clean(raw)

        monkeypatch.setattr(catalog, name, counting)
    return counts
