"""Give terms that lost some of their characters their full spelling again.

An older clean-up removed spaces and apostrophes from search terms, so that ``Tel Aviv``
became ``TelAviv`` and matched nothing in the catalog.  The catalog's own names, stripped in
the same way, lead back from each stripped term to a name.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.terms import canonicalize_terms
from marquee.sources.storage import stored

STRIPPED = " '"
# Rows that are restored together; a task holds one such block at a time.
BLOCK_ROWS = 20_000


def spelling_index(names: DataFrame, strip: str = STRIPPED) -> DataFrame:
    """``(facet, term, restored)`` from ``(facet, name)``: the first name by code point for each stripped term."""
    return names.groupBy("facet", F.translate("name", strip, "").alias("term")).agg(F.min("name").alias("restored")).where("term <> ''")


def names_by_facet(tables: Sequence[tuple[DataFrame, Mapping[str, str]]]) -> DataFrame:
    """``(facet, name)``: distinct names of list columns; each table comes with its columns and their facets."""
    found = None
    for table, columns in tables:
        lists = F.array(*[F.struct(F.lit(facet).alias("facet"), F.col(c).alias("names")) for c, facet in columns.items()])
        part = table.select(F.inline(lists)).select("facet", F.explode("names").alias("name")).where("name IS NOT NULL").distinct()
        found = part if found is None else found.unionByName(part)
    return found.distinct()


def strip_terms(rows: DataFrame, columns: Sequence[str], strip: str = STRIPPED) -> DataFrame:
    """``rows`` as the older clean-up left them."""
    return rows.withColumns({c: canonicalize_terms(c, strip) for c in columns})


def restore_terms(rows: DataFrame, facets: Sequence[str], index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` with every term of the ``facets`` lists restored, and what became of each term.

    Terms without a fitting name stay.  The second table is ``(facet, term, restored, n)``:
    each stripped term, its name if one fits, and how often it occurs.

    The rows are written once, numbered in blocks.  Only a block's distinct terms are looked
    up in the index, and each block then meets its own names, so rows are moved once and
    never taken apart into single terms.
    """
    blocks = stored(rows.withColumn("_block", F.expr(f"monotonically_increasing_id() div {BLOCK_ROWS}")), "blocks")
    lists = F.array(*[F.struct(F.lit(c).alias("facet"), F.col(c).alias("terms")) for c in facets])
    terms = blocks.select("_block", F.inline(lists)).select("_block", "facet", F.explode("terms").alias("term")).where("term <> ''")
    counts = stored(terms.groupBy("_block", "facet", "term").agg(F.count("*").alias("n")), "block_terms")
    names = counts.join(index, ["facet", "term"]).where("restored <> term").select("_block", "facet", "term", "restored")
    restored = blocks.groupBy("_block").cogroup(names.groupBy("_block")).applyInArrow(_restorer(facets), rows.schema)
    found = counts.groupBy("facet", "term").agg(F.sum("n").alias("n")).join(index, ["facet", "term"], "left")
    return restored, found.select("facet", "term", "restored", "n")


def _restorer(facets: Sequence[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def restore(rows: pa.Table, names: pa.Table) -> pa.Table:
        rows = rows.drop_columns(["_block"])
        for facet in facets:
            own = names.filter(pc.equal(names["facet"], facet))
            lists = rows[facet].combine_chunks()
            terms = lists.flatten()
            full = pc.coalesce(own["restored"].combine_chunks().take(pc.index_in(terms, own["term"])), terms)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            rows = rows.set_column(rows.column_names.index(facet), facet, pa.ListArray.from_arrays(offsets, full, mask=lists.is_null()))
        return rows

    return restore


def restored_rows(rows: DataFrame, facets: Sequence[str], index: DataFrame) -> DataFrame:
    """The first table of ``restore_terms``."""
    return restore_terms(rows, facets, index)[0]


def term_restorations(rows: DataFrame, facets: Sequence[str], index: DataFrame) -> DataFrame:
    """The second table of ``restore_terms``."""
    return restore_terms(rows, facets, index)[1]
