"""Cleaning jobs: load each raw export, write the cleaned table, report.

Each run writes its own folder ``<table>/run=<time>-<id>`` under the session's
output folder and returns what it wrote, read back.  ``latest_clean`` finds the
newest finished run, so a rerun replaces the table whole, jobs that run at the
same time do not disturb each other, and earlier results stay readable.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.literals import (
    decode_list,
    decode_record_field,
    extract_year,
    first_as_int,
    parse_bigint,
)
from marquee.plans.common import data
from marquee.sources.catalog import CLEAN_TABLES, CinemaData, CleanedData
from marquee.sources.readers import read_text
from marquee.sources.sinks import write_csv, write_table
from marquee.sources.storage import folders_in, fresh_name, is_committed, output_path
from marquee.sources.tables import (
    CREDITS_COLUMNS,
    MOVIE_RECORD_COLUMNS,
    MOVIES_COLUMNS,
    SEARCHES_COLUMNS,
    clean_movies,
)


def _cleaned(d: CinemaData, table: str) -> DataFrame:
    return getattr(d, table)()


def write_cleaned(spark: SparkSession, root: str, table: str, target: str) -> DataFrame:
    """Clean one table, write it as a new run under ``target``, and read it back."""
    run = f"{target.rstrip('/')}/{fresh_name(f'run={time.time_ns():020d}')}"
    write_table(_cleaned(data(spark, root), table), run)
    return spark.read.parquet(run)


def latest_clean(spark: SparkSession, target: str) -> DataFrame:
    """The table of the newest run under ``target`` that was written to its end."""
    finished = [r for r in folders_in(spark, target) if is_committed(spark, r)]
    if not finished:
        raise FileNotFoundError(f"no finished run under {target}")
    return spark.read.parquet(max(finished))


def _clean_job(table: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return write_cleaned(spark, root, table, output_path(spark, "clean", table))

    job.__name__ = f"load_{table}"
    job.__doc__ = f"Clean the raw {table} export and write the cleaned {table} table."
    return job


load_users = _clean_job("users")
load_tickets = _clean_job("tickets")
load_credits = _clean_job("credits")
load_searches = _clean_job("searches")
load_movies = _clean_job("movies")


def merge_credit_shards(spark: SparkSession, root: str) -> DataFrame:
    """Append the credits shards by column name and write them as one headed CSV."""
    path = output_path(spark, "clean", fresh_name("credits_merged"))
    write_csv(data(spark, root).raw_credits(), path)
    return read_text(spark, path, CREDITS_COLUMNS, "csv")


def clean_all(spark: SparkSession, root: str, target: str) -> CleanedData:
    """Write all five cleaned tables under ``target`` and read them back."""
    target = target.rstrip("/")
    return CleanedData(spark, root, tables={t: write_cleaned(spark, root, t, f"{target}/{t}") for t in CLEAN_TABLES})


def clean_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run all five loaders, write the cleaned tables, report their row counts."""
    out = None
    for table, written in clean_all(spark, root, output_path(spark, "clean")).tables.items():
        count = written.agg(F.count("*").alias("n_rows")).select(F.lit(table).alias("table_name"), "n_rows")
        out = count if out is None else out.unionByName(count)
    return out


def quarantine_reason(raw: DataFrame) -> F.Column:
    """The first problem of a raw catalog row, or NULL when it is clean."""
    bad_list = F.lit(False)
    for c in MOVIE_RECORD_COLUMNS:
        bad_list = bad_list | (F.col(c).isNotNull() & decode_record_field(c).isNull())
    bad_list = bad_list | (F.col("cities").isNotNull() & decode_list("cities").isNull())
    return (
        F.when(parse_bigint("movie_id").isNull(), F.lit("bad_id"))
        .when(bad_list, F.lit("bad_list"))
        .when(F.col("release_date").isNotNull() & extract_year("release_date").isNull(), F.lit("bad_date"))
        .when(F.col("revenue").isNotNull() & parse_bigint("revenue").isNull(), F.lit("bad_revenue"))
    )


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(bad, good)``: raw rows with a reason, and the clean rows decoded."""
    labelled = raw.withColumn("reason", quarantine_reason(raw))
    bad = labelled.where(F.col("reason").isNotNull())
    good = clean_movies(labelled.where(F.col("reason").isNull()).select(*MOVIES_COLUMNS))
    return bad, good


def quarantine_bad_movies(spark: SparkSession, root: str) -> DataFrame:
    """Set aside raw catalog rows with a problem; write them and the clean rest."""
    bad, good = split_quarantine(data(spark, root).raw_movies())
    run = output_path(spark, "quarantine", fresh_name("movies"))
    write_table(bad, f"{run}/rejected")
    write_table(good, f"{run}/clean")
    return spark.read.parquet(f"{run}/rejected").select(F.col("movie_id").alias("raw_movie_id"), "reason")


def _quality(raw: DataFrame, table: str, malformed: dict[str, F.Column]) -> DataFrame:
    """One row per column: rows, NULL cells, ``[]`` cells, cells the loader voids."""
    aggs = [F.count("*").alias("n_rows")]
    for i, c in enumerate(raw.columns):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"z{i}"),
            F.count_if(F.trim(F.col(c)) == "[]").alias(f"e{i}"),
            F.count_if(F.col(c).isNotNull() & malformed[c]).alias(f"m{i}")
            if c in malformed
            else F.lit(0).cast("bigint").alias(f"m{i}"),
        ]
    counted = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"z{i}").alias("n_null"),
                F.col(f"e{i}").alias("n_empty_list"),
                F.col(f"m{i}").alias("n_malformed"),
            )
            for i, c in enumerate(raw.columns)
        ]
    )
    return counted.select(F.inline(rows))


def cleaning_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table and column: NULL cells, empty lists and cells that do not decode."""
    d = data(spark, root)
    movies_bad = {c: decode_record_field(c).isNull() for c in MOVIE_RECORD_COLUMNS}
    movies_bad |= {
        "cities": decode_list("cities").isNull(),
        "movie_id": parse_bigint("movie_id").isNull(),
        "revenue": parse_bigint("revenue").isNull(),
        "release_date": extract_year("release_date").isNull(),
    }
    searches_bad = {c: decode_list(c).isNull() for c in SEARCHES_COLUMNS if c not in ("user_id", "from_realese_date")}
    searches_bad |= {
        "user_id": parse_bigint("user_id").isNull(),
        "from_realese_date": first_as_int("from_realese_date").isNull(),
    }
    credits_bad = {
        "cast": decode_record_field("cast").isNull(),
        "crew": decode_record_field("crew").isNull(),
        "id": parse_bigint("id").isNull(),
    }
    return (
        _quality(d.raw_movies(), "movies", movies_bad)
        .unionByName(_quality(d.raw_searches(), "searches", searches_bad))
        .unionByName(_quality(d.raw_credits().select(*CREDITS_COLUMNS), "credits", credits_bad))
    )


__all__ = [
    "clean_all_tables",
    "cleaning_quality_report",
    "load_credits",
    "load_movies",
    "load_searches",
    "load_tickets",
    "load_users",
    "merge_credit_shards",
    "quarantine_bad_movies",
]
