"""Connected components of a membership graph, as iterated DataFrame joins.

Members (e.g. actors) are linked when they share a group (e.g. a movie's
cast).  Linking every pair of a group would grow with the square of the group
size, so each group is turned into a star instead: every member is linked to
the group's smallest member, which gives the same components with one edge
per membership.

Labels then propagate along the edges: each member takes the smallest label
among itself and its neighbours, until no label changes, however many rounds
that takes.  A member's final label is the smallest member of its component.
Each round's labels are written to the session's checkpoint folder, so a lost
executor costs one round at most, and the round before is then removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.storage import delete_own_path, ensure_checkpoint_dir, fresh_name


def star_edges(groups: DataFrame, members: str) -> DataFrame:
    """``(src, dst)`` edges, both directions plus self-loops, from an array column
    of group members."""
    clean = groups.select(
        F.array_distinct(
            F.filter(F.col(members), lambda m: m.isNotNull() & (m != F.lit("")))
        ).alias("g")
    ).where(F.size("g") > 0)
    pairs = clean.select(F.explode("g").alias("m"), F.array_min("g").alias("hub")).distinct()
    return (
        pairs.select(F.col("m").alias("src"), F.col("hub").alias("dst"))
        .unionByName(pairs.select(F.col("hub").alias("src"), F.col("m").alias("dst")))
        .unionByName(pairs.select(F.col("m").alias("src"), F.col("m").alias("dst")))
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """``(member, component)``: the smallest member reachable from each member.

    ``edges`` holds ``(src, dst)`` in both directions and a self-loop per member.
    Each round takes the smallest label among a member's neighbours and then the
    label of that label, which is also in the component and no larger; so labels
    cross a long chain in a logarithmic number of rounds.  Late in the run nearly
    all members share a few labels, therefore labels are looked up once per
    distinct label and not once per member.
    """
    spark = edges.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/{fresh_name('components')}"

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges = keep(edges.select("src", "dst"), "edges")
    labels = keep(edges.groupBy(F.col("src").alias("member")).agg(F.min("dst").alias("label")), "labels-0")
    number = 0
    while True:
        number += 1
        hop = keep(
            edges.join(labels.withColumnRenamed("member", "src"), "src")
            .groupBy(F.col("dst").alias("member"))
            .agg(F.min("label").alias("label")),
            f"hop-{number}",
        )
        jump = (
            hop.select("label")
            .distinct()
            .join(hop.select(F.col("member").alias("label"), F.col("label").alias("via")), "label")
        )
        updated = keep(hop.join(jump, "label").select("member", F.col("via").alias("label")), f"labels-{number}")
        settled = updated.join(labels, ["member", "label"], "left_anti").isEmpty()
        delete_own_path(spark, f"{folder}/hop-{number}")
        if settled:
            return updated.select("member", F.col("label").alias("component"))
        delete_own_path(spark, f"{folder}/labels-{number - 1}")
        labels = updated
