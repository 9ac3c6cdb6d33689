"""Compare a Spark result with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from pathlib import Path

import duckdb

RAW_TABLES = ("users", "tickets", "movies", "credits_1", "credits_2", "searches")
PLANS = Path(__file__).resolve().parent.parent / "marquee" / "plans"


def reference_sql(name: str) -> str:
    prefix = (PLANS / "cleaned_tables.sql").read_text()
    body = (PLANS / f"{name}.sql").read_text()
    return prefix + "\n" + body


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_bag(spark_rows, duck_rows_) -> None:
    a, b = bag(spark_rows), bag(duck_rows_)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(
            f"results differ: spark {sum(a.values())} rows, duckdb {sum(b.values())} rows;"
            f" only in spark {only_a}; only in duckdb {only_b}"
        )
