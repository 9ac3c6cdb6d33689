"""Optional term clean-ups for decoded arrays.

The loaders keep every term exactly as exported.  These helpers reproduce the
older conventions when a consumer asks for them: terms stripped of spaces and
apostrophes with known names repaired, and placeholders for missing values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def canonicalize_terms(
    c: str | Column, strip: str = " '", aliases: Mapping[str, str] | None = None
) -> Column:
    """Remove the characters of ``strip`` from every term, then map known
    stripped forms back to their proper names (``TelAviv`` to ``Tel Aviv``)."""
    col = F.col(c) if isinstance(c, str) else c

    def stripped_term(term: Column) -> Column:
        for character in strip:
            term = F.replace(term, F.lit(character), F.lit(""))
        return term

    stripped = F.transform(col, stripped_term)
    if not aliases:
        return stripped
    table = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.transform(stripped, lambda t: F.coalesce(F.try_element_at(table, t), t))


def fill_empty_lists(df: DataFrame, cols: list[str], placeholder: str = "-") -> DataFrame:
    """Give empty, missing or malformed lists a one-element placeholder list."""
    return df.withColumns(
        {
            c: F.when(F.size(c) > 0, F.col(c)).otherwise(F.array(F.lit(placeholder)))
            for c in cols
        }
    )


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill NULL scalars per column, e.g. ``{'tagline': 'Empty'}``."""
    return df.fillna(dict(defaults))


def split_delimited(c: str | Column, sep: str = ",") -> Column:
    """Split delimited text into an array; empty text gives ``[]``, not ``['']``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == "", F.array().cast("array<string>")).otherwise(
        F.split(col, sep, -1)
    )
