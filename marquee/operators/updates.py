"""Bring deployed site fragments to the state of a newer catalog.

Each stored fragment is compared with the fragment that the new catalog gives, row by
row as bags: how often each distinct row is stored and how often it should be.  Only
fragments that differ are written again, so an update of a few movies leaves the other
sites' files alone, and a second update with the same catalog writes nothing.

A fragment whose last write did not finish, or that is missing, counts as empty and is
written whole.  So an update also finishes a deployment or an update that stopped part
way, whatever catalog the finished fragments came from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.fragments import DEFAULT_LAYOUT, Site, fragment, fragment_numbers, fragment_path
from marquee.sources.storage import is_committed, stored


def row_changes(before: DataFrame, after: DataFrame, key: str = "movie_id") -> DataFrame:
    """``(key, change)`` for every key whose rows differ: ``added``, ``removed`` or ``changed``.

    Rows are equal when all columns are: the order of a list counts, and a NULL list is
    not an empty one.  Repeated rows count as often as they occur.
    """
    counted = before.select("*", F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        after.select("*", F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    rows = counted.groupBy(*before.columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    keys = rows.groupBy(key).agg(F.sum("_old").alias("old"), F.sum("_new").alias("new"), F.bool_or(F.col("_old") != F.col("_new")).alias("differs"))
    change = F.when(F.col("old") == 0, "added").when(F.col("new") == 0, "removed").otherwise("changed")
    return keys.where("differs").select(key, change.alias("change"))


def update_sites(catalog: DataFrame, root: str, layout: Sequence[Site] = DEFAULT_LAYOUT) -> DataFrame:
    """Make the fragments under ``root`` those of ``catalog``; returns ``(site, fragment, movie_id, change)``.

    The changes are stored before a fragment is touched, and so are its new rows.
    """
    spark = catalog.sparkSession
    cached = catalog.persist(StorageLevel.MEMORY_AND_DISK)
    report = spark.createDataFrame([], "site string, fragment int, movie_id long, change string")
    try:
        for site in layout:
            for number in fragment_numbers(site):
                path, wanted = fragment_path(root, site, number), fragment(cached, site, number)
                finished = is_committed(spark, path)
                old = spark.read.schema(wanted.schema).parquet(path) if finished else wanted.limit(0)
                changes = stored(row_changes(old, wanted), "site-changes")
                if finished and changes.isEmpty():
                    continue
                stored(wanted, "site-rows").write.mode("overwrite").parquet(path)
                report = report.unionByName(changes.select(F.lit(site.name).alias("site"), F.lit(number).alias("fragment"), "movie_id", "change"))
    finally:
        cached.unpersist()
    return report
