"""Writers for cleaned tables, CSV exports and fragment datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as Parquet; ``overwrite`` replaces an earlier output whole."""
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headed CSV with doubled quotes, quoted newlines and no trimming.

    Values holding a quote, a comma or a newline are quoted, quotes inside
    them are doubled, and leading or trailing spaces are kept.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
