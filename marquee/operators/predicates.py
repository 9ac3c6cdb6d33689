"""Projections, filters and array predicates that never lose a row to NULL.

``array_contains`` and ``arrays_overlap`` answer NULL for a NULL array or for a
miss in an array that holds NULL, and ``size(NULL)`` is NULL or -1 depending on
settings.  Every predicate here turns those cases into a plain boolean or 0 so
that a split on it keeps every row on exactly one side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, drop and rename columns."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def filter_equals(df: DataFrame, col: str, value: object) -> DataFrame:
    return df.where(F.col(col) == F.lit(value))


def in_range(
    c: str | Column, lo: int | None = None, hi: int | None = None, keep_null: bool = False
) -> Column:
    """``lo <= c < hi`` with either bound optional; NULL passes when ``keep_null``."""
    col = _col(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (col >= F.lit(lo))
    if hi is not None:
        cond = cond & (col < F.lit(hi))
    if keep_null:
        return col.isNull() | cond
    return F.coalesce(cond, F.lit(False))


def filter_range(
    df: DataFrame, col: str, lo: int | None = None, hi: int | None = None, keep_null: bool = False
) -> DataFrame:
    return df.where(in_range(col, lo, hi, keep_null))


def holds(c: str | Column, term: str) -> Column:
    """Does the list hold ``term`` exactly?  NULL lists answer False."""
    return F.coalesce(F.array_contains(_col(c), F.lit(term)), F.lit(False))


def holds_any(c: str | Column, terms: Sequence[str]) -> Column:
    """Does the list hold any of ``terms`` exactly?  NULL lists answer False."""
    wanted = F.array(*[F.lit(t) for t in terms])
    return F.coalesce(F.arrays_overlap(_col(c), wanted), F.lit(False))


def flag_terms(df: DataFrame, col: str, terms: Sequence[str], prefix: str = "has_") -> DataFrame:
    """One boolean column per term telling whether the list holds it."""
    return df.withColumns({f"{prefix}{t}": holds(col, t) for t in terms})


def filter_any_term(df: DataFrame, col: str, terms: Sequence[str]) -> DataFrame:
    return df.where(holds_any(col, terms))


def list_size(c: str | Column) -> Column:
    """Number of elements, duplicates counted; NULL counts as 0."""
    col = _col(c)
    return F.when(col.isNull(), F.lit(0)).otherwise(F.size(col))


def filter_list_size(df: DataFrame, col: str, n: int) -> DataFrame:
    return df.where(list_size(col) == F.lit(n))


def equals_list(c: str | Column, terms: Sequence[str]) -> Column:
    """Is the list exactly ``terms`` (same elements, same order)?"""
    wanted = F.array(*[F.lit(t) for t in terms])
    return F.coalesce(_col(c) == wanted, F.lit(False))


def home_match(
    location: str | Column, cities: str | Column, aliases: Mapping[str, str] | None = None
) -> Column:
    """Does the list of cities hold the row's own location, or its alias?"""
    loc = _col(location)
    arr = _col(cities)
    own = F.array_contains(arr, loc)
    if aliases:
        table = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
        own = own | F.array_contains(arr, F.try_element_at(table, loc))
    return F.coalesce(own, F.lit(False))
