"""Sites as CSV files with placeholders for gaps, and the way back to typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.literals import decode_list, encode_list
from marquee.functions.terms import fill_empty_lists, fill_nulls
from marquee.operators.fragments import BASE_COLUMNS, DEFAULT_LAYOUT, Site, fragment, fragment_numbers, fragment_path
from marquee.plans.catalog import catalog_of
from marquee.sources.readers import read_text
from marquee.sources.sinks import write_csv
from marquee.sources.storage import fresh_name, output_path
from marquee.sources.tables import CREDIT_LIST_COLUMNS

PLACEHOLDER, NO_YEAR = "-", 2030
COLUMNS = (*BASE_COLUMNS, *CREDIT_LIST_COLUMNS)


def publish_fragment(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``rows`` as headed CSV: gaps filled, lists as list literals."""
    lists = [f.name for f in rows.schema if isinstance(f.dataType, T.ArrayType)]
    filled = fill_nulls(fill_empty_lists(rows, lists, PLACEHOLDER), {"release_year": NO_YEAR} if "release_year" in rows.columns else {})
    write_csv(filled.withColumns({c: encode_list(c) for c in lists}), path, mode)


def load_fragment(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The published file's columns with their types; columns that it doesn't have are NULL."""
    kinds = {"movie_id": "long", "release_year": "int"}
    text = read_text(spark, path, list(columns), "csv")
    typed = {c: F.col(c).cast(kinds[c]) if c in kinds else decode_list(c) for c in columns}
    return text.select(*[typed.get(c, F.lit(None).cast(kinds.get(c, "array<string>"))).alias(c) for c in COLUMNS])


def publish_sites(catalog: DataFrame, root: str, layout: Sequence[Site] = DEFAULT_LAYOUT) -> DataFrame:
    """Write every fragment of ``layout`` as CSV under ``root`` and load all of them back."""
    loaded = None
    cached = catalog.persist()
    for site in layout:
        for number in fragment_numbers(site):
            rows, path = fragment(cached, site, number), fragment_path(root, site, number)
            publish_fragment(rows, path)
            part = load_fragment(catalog.sparkSession, path, rows.columns)
            part = part.select(F.lit(site.name).alias("site"), F.lit(number).alias("fragment"), *COLUMNS)
            loaded = part if loaded is None else loaded.unionByName(part)
    cached.unpersist()
    return loaded


def publish_sites_as_csv(spark: SparkSession, root: str) -> DataFrame:
    """Deploy all sites as CSV and return what the files give back."""
    return publish_sites(catalog_of(spark, root), output_path(spark, fresh_name("sites_csv")))
