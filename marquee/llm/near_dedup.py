"""Near-duplicate detection with circulant MinHash and exact verification.

A document is the set of its word shingles.  Two documents are linked when the
Jaccard similarity of their sets reaches a threshold, and linked documents form
components, of which the smallest id stays.

Two permutations make the whole signature: the first scatters the shingles, the
second is shifted by one for each further coordinate.  Bands of the signature put
documents into buckets, and only documents that share a bucket are compared, on
their full sets.  With the default bands a pair at 0.85 misses all buckets with a
probability of 4 in a million.

No bucket is expanded into all its pairs.  Documents with equal sets are one
member.  Each member is compared with the smallest of its bucket; then only
members that are still in different components of a bucket are open.  These are
compared with the member that has most of the shingles frequent among them: a text
with few changes of its own, to which most others are closest.  What remains open are
mostly near misses.  Two of them can only be similar if they share a rare shingle, or
if both have enough frequent ones to reach the similarity without any.  The first kind
is found by the rare shingles, each of which few members have; the second kind would
mostly have been linked before, so next to nothing is compared twice over.
Joins on a bucket have a plain exchange
on both sides, so Spark splits the large ones.

Defined results for odd rows: null texts and texts without words have an empty set
and are linked with nothing; rows without an id are left out; rows that share an id
are one document, whose links are those of all its texts; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import ids_and_texts, read_table, saved
from marquee.llm.words import NOT_SPACE, Slice, grams, mixed, slices, words_of
from marquee.operators.graph import components

#: Open members that may share a shingle which still counts as rare.
RARE = 16

_SHIFTED = 1 << 13  # shingles hashed at once, which bounds the memory for very long texts


def shingle_sets(part: Slice, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each document; fewer words than ``size`` are one shingle."""
    words = words_of(part, NOT_SPACE, lower=True)
    runs = grams(words.hash, size)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        else:
            out.append(grams(words.hash[a:b], b - a) if b > a else runs[:0])
    return out


def _permuted(x: np.ndarray) -> np.ndarray:
    """The second permutation: a bijection of the 32-bit integers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def signature(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Circulant MinHash: coordinate k is the minimum under the second permutation shifted by k.

    The first permutation scatters the shingles over the 32-bit integers, which
    breaks up any order in them before the shifts.
    """
    shifts = np.arange(bands * rows, dtype=np.uint32)[:, None]
    scattered = (mixed(shingles) >> np.uint64(32)).astype(np.uint32)
    low = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(scattered), _SHIFTED):
        np.minimum(low, _permuted(scattered[None, at : at + _SHIFTED] - shifts).min(1), out=low)
    return low


def band_keys(low: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band, different for equal values in different bands."""
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in low.reshape(bands, rows).T.astype(np.uint64):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def sketches(docs: DataFrame, shingle: int, bands: int, rows: int) -> DataFrame:
    """``(doc_id, n_shingles, s1, s2, bands)``; s1 and s2 are a digest of the whole set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part, shingle)
            keys = [band_keys(signature(s, bands, rows), bands, rows) if len(s) else s.view(np.int64) for s in sets]
            digest = [[int(mixed(s + np.uint64(k)).sum().view(np.int64)) for s in sets] for k in (1, 2)]
            yield pa.record_batch(
                [part.ids, pa.array([len(s) for s in sets], pa.int64()), *(pa.array(d, pa.int64()) for d in digest),
                 pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32), np.concatenate(keys))],
                ["doc_id", "n_shingles", "s1", "s2", "bands"],
            )

    return ids_and_texts(docs).mapInArrow(sketch, "doc_id long, n_shingles long, s1 long, s2 long, bands array<long>")


def _full_sets(docs: DataFrame, members: DataFrame, shingle: int) -> DataFrame:
    """``(s1, s2, shingles)`` for the sets named in ``members``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            own = shingle_sets(part, shingle)
            ends = np.concatenate([[0], np.cumsum([len(s) for s in own])]).astype(np.int32)
            yield pa.record_batch([part.ids, pa.ListArray.from_arrays(ends, np.concatenate(own).view(np.int64))], ["member", "shingles"])

    texts = ids_and_texts(docs).join(members.withColumnRenamed("member", "doc_id"), "doc_id", "left_semi")
    return texts.mapInArrow(sets, "member long, shingles array<long>")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach the similarity."""
    sides = [sets.select(F.col("member").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab"]
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return pairs.join(sides[0], "a").join(sides[1], "b").where(100 * common >= percent * union).select("a", "b")


def _components(pairs: DataFrame) -> DataFrame:
    """``(member, component)`` of every member of a pair."""
    one_way = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    loops = pairs.select(F.explode(F.array("a", "b")).alias("src")).distinct()
    return components(one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).unionByName(loops.select("src", F.col("src").alias("dst"))))


def _open_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of buckets with several components and more than the pairs compared already."""
    placed = members.join(_components(links), "member", "left").withColumn("component", F.coalesce("component", "member"))
    leading = (
        placed.groupBy("bucket", "component").agg(F.count("*").alias("size"), F.min("n").alias("smallest"))
        .groupBy("bucket").agg(
            F.max(F.struct("size", "component")).alias("lead"), F.count("*").alias("parts"), F.sum("size").alias("size"), F.min("smallest").alias("smallest")
        )
        .where("parts > 1 AND size > 2").select("bucket", F.col("lead.component").alias("lead"), "smallest")
    )
    return saved(placed.join(leading, "bucket"), "open-members")


def _spread(members: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(member, frequent)``, the frequent shingles of each member, and ``(shingle, member)`` of the rare ones.

    A shingle is rare if few members have it; those that only one has are in neither.
    """
    shingles = sets.join(members.select("member").distinct(), "member").select("member", F.explode("shingles").alias("shingle"))
    times = shingles.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    shared = saved(shingles.join(times, "shingle"), "shared-shingles")
    frequent = shared.where(F.col("times") > RARE).groupBy("member").agg(F.collect_list("shingle").alias("frequent"))
    return saved(frequent, "frequent-shingles"), shared.where(F.col("times") <= RARE).select("shingle", "member")


def _within_reach(common: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets of these sizes in sum are similar enough if they share ``common`` shingles."""
    return (100 + percent) * common >= percent * sizes


def _beside_hub(rows: DataFrame, frequent: DataFrame) -> DataFrame:
    """``rows`` with how many frequent shingles each member shares with its ``hub`` and how many it has besides."""
    own, other = frequent.withColumnRenamed("frequent", "own"), frequent.select(F.col("member").alias("hub"), F.col("frequent").alias("other"))
    pairs = rows.select("hub", "member").distinct().join(own, "member").join(other, "hub", "left")
    common = F.coalesce(F.size(F.array_intersect("own", "other")), F.lit(0))
    known = pairs.select("hub", "member", common.alias("inside"), (F.size("own") - common).alias("outside"))
    return rows.join(known, ["hub", "member"], "left").fillna(0, ["inside", "outside"])


def _untested(near: DataFrame, rare: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different components that may be similar enough.

    They share a rare shingle, or can share enough frequent ones without any.
    """
    each = near.groupBy("member").agg(F.first("n").alias("n"), F.first("component").alias("component"), F.first(F.col("inside") + F.col("outside")).alias("frequent"))
    a, b = (rare.join(each, "member").select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in each.columns)) for side in "ab")
    rarely = (
        a.join(b, "shingle").where((F.col("member_a") < F.col("member_b")) & (F.col("component_a") != F.col("component_b")))
        .groupBy(F.col("member_a").alias("a"), F.col("member_b").alias("b"))
        .agg(F.count("*").alias("rare"), F.first(F.least("frequent_a", "frequent_b")).alias("frequent"), F.first(F.col("n_a") + F.col("n_b")).alias("n"))
        .where(_within_reach(F.col("rare") + F.col("frequent"), F.col("n"), percent))
    )
    full_enough = near.where(_within_reach(F.col("inside") + F.col("outside"), F.col("n") + F.col("smallest"), percent))
    a, b = (full_enough.select("bucket", "lead", *(F.col(c).alias(f"{c}_{side}") for c in ("member", "n", "component", "inside", "outside"))) for side in "ab")
    common = F.least("inside_a", "inside_b") + F.least("outside_a", "outside_b")
    often = (
        a.where("component_a <> lead").join(b.drop("lead"), "bucket")
        .where((F.col("component_a") != F.col("component_b")) & ((F.col("component_b") == F.col("lead")) | (F.col("member_a") < F.col("member_b"))))
        .where(_within_reach(common, F.col("n_a") + F.col("n_b"), percent))
        .select(F.least("member_a", "member_b").alias("a"), F.greatest("member_a", "member_b").alias("b"))
    )
    return rarely.select("a", "b").unionByName(often).distinct()


def link_similar(
    docs: DataFrame, shingle: int = 5, percent: int = 80, bands: int = 32, rows: int = 7
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per document id."""
    known = ids_and_texts(docs).where(F.col("doc_id").isNotNull())
    sketched = saved(sketches(known, shingle, bands, rows), "sketches")
    filled = sketched.where("n_shingles > 0")
    sets_of = saved(
        filled.groupBy("s1", "s2").agg(
            F.min("doc_id").alias("member"), F.any_value("n_shingles").alias("n"), F.any_value("bands").alias("bands")
        ),
        "distinct-sets",
    )
    all_members = sets_of.select("member", "n", F.explode("bands").alias("bucket"))
    shared = all_members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("member").alias("first")).where("size > 1")
    members = saved(all_members.join(shared, "bucket").select("bucket", "member", "n", "first"), "buckets")
    full = saved(_full_sets(known, members.select("member").distinct(), shingle), "sets")

    stars = members.where("member <> first").select(F.col("first").alias("a"), F.col("member").alias("b")).distinct()
    links = saved(_similar(stars, full, percent), "links")
    still_open = _open_members(members, links)
    frequent, rare = _spread(still_open, full)

    number = frequent.select("member", F.size("frequent").alias("frequent"))
    counted = still_open.join(number, "member", "left").withColumn("frequent", F.coalesce("frequent", F.lit(0)))
    hubs = saved(
        counted.groupBy("bucket").agg(F.max(F.struct(2 * F.col("frequent") - F.col("n"), "component", "member")).alias("hub"))
        .select("bucket", F.col("hub.member").alias("hub"), F.col("hub.component").alias("of_hub")),
        "hubs",
    )
    to_hub = still_open.join(hubs, "bucket").where((F.col("component") != F.col("of_hub")) & (F.col("member") != F.col("first")) & (F.col("hub") != F.col("first")))
    links = saved(links.unionByName(_similar(to_hub.select(F.col("hub").alias("a"), F.col("member").alias("b")).distinct(), full, percent)), "links")

    near = saved(_beside_hub(_open_members(members, links).join(hubs, "bucket"), frequent), "near-members")
    late = saved(_similar(_untested(near, rare, percent), full, percent), "late-links")
    return _labelled(sketched, filled, sets_of.select("s1", "s2", "member"), links.unionByName(late))


def _labelled(sketched: DataFrame, filled: DataFrame, sets_of: DataFrame, links: DataFrame) -> DataFrame:
    """Every document with the component of its set; texts under one id are tied together."""
    versions = filled.join(sets_of, ["s1", "s2"]).select("doc_id", "member")
    ties = versions.groupBy("doc_id").agg(F.min("member").alias("a"), F.max("member").alias("b")).where("a <> b")
    found = _components(links.unionByName(ties.select("a", "b")))
    sizes = sketched.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    component = versions.groupBy("doc_id").agg(F.min("member").alias("member")).join(found, "member", "left").select(
        "doc_id", F.coalesce("component", "member").alias("component_id")
    )
    own = sizes.join(component, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return own.withColumn("kept", F.col("component_id") == F.col("doc_id"))


def without_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents that stay, one per component, and those without an id."""
    dropped = link_similar(docs, shingle, percent).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component, for three-word shingles and a similarity of 0.85."""
    return link_similar(read_table(spark, folder, "documents"), shingle=3, percent=85)
