"""Removal of passages that an earlier document has, found by recompression.

A window is ``size`` consecutive words.  Every word covered by a window that also
starts in a document with a smaller id is removed; windows are judged on the input,
not on what is left.

*Names.*  Recompression renames a text in rounds.  A word's first name also tells
whether it repeats its neighbours.  Then two rounds name pairs: names fall into two
halves, and a name of the first half followed by one of the second becomes one symbol.
Names are made from what they stand for, so equal passages get equal symbols in every
task; only at the edges can the surroundings show through.  A symbol of the last round
stands for one to four words, and every window has one whose name and neighbours lie
inside it.  The smallest of these names is the window's landmark.

*Rounds on the cluster.*  Documents exchange the names of their landmarks, each with a
hash of the stretch of words that its windows cover.  Where an earlier document has the
same name over the same stretch, all of the stretch goes.  Stretches that differ under
one name lie at the edge of a passage; for these alone the windows are compared one by
one, again under their landmark's name.  So two independent 64-bit values must agree
before a word is removed, and a name that many documents share is spread over its
stretches and windows.

Everything is combined per landmark, stretch or window before it is shuffled.
Defined results for odd rows: null and empty texts have no words; rows that share an
id count as one document, which never repeats itself; rows without an id come before
all others; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import ids_and_texts, read_table, saved
from marquee.llm.words import NOT_SPACE, RangeHashes, Slice, Words, chosen_places, mixed, slices, words_of

#: Words before the start of a last-round symbol, and in all, that decide its name and its neighbours' names.
_BEFORE, _AROUND = 3, 8
#: A last-round symbol starts at least every four words, so windows of this size have one inside.
LEAST_WORDS = _AROUND + 3
_FIRST = -(1 << 63)
_NEXT = np.uint64(0x9E3779B97F4A7C15)


def run_names(words: Words) -> np.ndarray:
    """A name for every word that differs inside, at the ends of and outside a run of equal words."""
    count = len(words.hash)
    repeats = np.zeros(count + 1, np.uint64)
    repeats[1:count] = (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])
    return mixed(words.hash + repeats[:-1] + np.uint64(2) * repeats[1:])


def pair_names(names: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and names of the symbols after a round of pairs; a name without a partner is a symbol alone."""
    second = (names & np.uint64(1)).astype(bool)
    pair = np.zeros(len(names) + 1, bool)  # whether a name is the second of a pair
    pair[1:-1] = ~second[:-1] & second[1:] & (doc[1:] == doc[:-1])
    partner = np.where(pair[1:], np.append(names[1:], np.uint64(0)), np.uint64(0))
    at = np.flatnonzero(~pair[:-1])
    return at, mixed(names * _NEXT + partner)[at]


def symbols(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and name of every last-round symbol; the name includes the symbols beside it."""
    first, names = pair_names(run_names(words), words.doc)
    at, last = pair_names(names, words.doc[first])
    beside = np.concatenate([[np.uint64(0)], names, [np.uint64(0)]])
    return first[at], mixed((beside[at] * _NEXT + last) * _NEXT + beside[at + 2])


def stretches(words: Words, size: int) -> pd.DataFrame:
    """``doc, landmark, digest, start, end`` of the words covered by each landmark's windows."""
    inside = np.flatnonzero(words.doc[: max(0, len(words.doc) - size + 1)] == words.doc[size - 1 :])
    if not len(inside):
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("doc", "landmark", "digest", "start", "end")})
    names = np.full(len(words.hash), np.iinfo(np.uint64).max)
    at, name = symbols(words)
    names[at] = name
    names = names[_BEFORE : len(names) - _AROUND + _BEFORE + 1]
    chosen = chosen_places(names, size - _AROUND + 1)[inside]
    doc = words.doc[inside]
    first = np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(doc) != 0)])
    begin, end = inside[first], inside[np.append(first[1:], True)] + size
    digest = RangeHashes(words.hash).of(begin, end)
    return pd.DataFrame(
        {"doc": doc[first], "landmark": names[chosen[first]].view(np.int64), "digest": digest.view(np.int64), "start": begin, "end": end}
    )


def _landmarks(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, landmark, digest)`` for each stretch of each document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = stretches(words_of(part, NOT_SPACE), size)
            yield pa.record_batch(
                [part.ids.take(pa.array(found["doc"])), pa.array(found["landmark"]), pa.array(found["digest"])], ["doc_id", "landmark", "digest"]
            )

    return docs.mapInArrow(find, "doc_id long, landmark long, digest long")


def _edge_windows(docs: DataFrame, edges: DataFrame, size: int) -> DataFrame:
    """``(doc_id, landmark, window)``: hashes of all windows in the given stretches of each document."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, wanted in _with_lists(batches):
            words = words_of(part, NOT_SPACE)
            found = stretches(words, size)
            own = found[_listed(found, "digest", wanted)]
            count = (own["end"] - own["start"] - size + 1).to_numpy()
            at = np.repeat(own["start"].to_numpy() - (np.cumsum(count) - count), count) + np.arange(count.sum())
            window = RangeHashes(words.hash).of(at, at + size).view(np.int64)
            landmark = np.repeat(own["landmark"].to_numpy(), count)
            yield pa.record_batch([part.ids.take(pa.array(words.doc[at])), pa.array(landmark), pa.array(window)], ["doc_id", "landmark", "window"])

    lists = edges.groupBy("doc_id").agg(F.collect_set("digest").alias("wanted"))
    return docs.join(lists, "doc_id").select("doc_id", "text", "wanted").mapInArrow(expand, "doc_id long, landmark long, window long")


def _with_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Slice, pa.RecordBatch]]:
    """Slices of documents with the rows of the batch they come from."""
    for batch in batches:
        at = 0
        for part in slices(iter([batch])):
            yield part, batch.slice(at, len(part.ids))
            at += len(part.ids)


def _listed(found: pd.DataFrame, column: str, rows: pa.RecordBatch, lists: int = 2) -> np.ndarray:
    """Which rows of ``found`` have their value in their document's list."""
    own = rows.column(lists)
    doc = np.repeat(np.arange(len(own)), own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    known = pd.MultiIndex.from_arrays([doc, own.flatten().to_numpy(zero_copy_only=False)])
    return pd.MultiIndex.from_arrays([found["doc"], found[column]]).isin(known)


def remove_earlier_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``; ``kept`` joins the remaining words by one space."""
    if size < LEAST_WORDS:
        raise ValueError(f"passages need at least {LEAST_WORDS} words, not {size}")
    docs = ids_and_texts(docs)
    keyed = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(_FIRST)))
    marks = _landmarks(keyed, size)
    spread = marks.groupBy("landmark").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    # Written before the join, so that Spark can split a name that very many documents have.
    shared = saved(spread.where("low < high").select("landmark"), "shared_names")
    alive = saved(marks.join(shared, "landmark"), "landmarks")
    again = (F.min("doc_id") < F.max("doc_id")).alias("again")
    by_stretch = saved(alive.groupBy("landmark", "digest").agg(F.min("doc_id").alias("first"), again), "stretches")
    repeated = by_stretch.where("again").select("landmark", "digest", "first")
    whole = alive.join(repeated, ["landmark", "digest"]).where("doc_id > first").select("doc_id", "digest")

    varied = by_stretch.groupBy("landmark").agg(F.count("*").alias("n")).where("n > 1").select("landmark")
    edges = by_stretch.join(varied, "landmark").select(F.col("first").alias("doc_id"), "digest")
    windows = saved(_edge_windows(keyed, edges, size), "windows")
    earliest = windows.groupBy("landmark", "window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    single = windows.join(earliest, ["landmark", "window"]).where("doc_id > first").select("doc_id", "window")

    found = (
        whole.select("doc_id", "digest", F.lit(None).cast("long").alias("window"))
        .unionByName(single.select("doc_id", F.lit(None).cast("long").alias("digest"), "window"))
        .groupBy("doc_id")
        .agg(F.collect_set("digest").alias("stretches"), F.collect_set("window").alias("windows"))
        .withColumnRenamed("doc_id", "key")
    )
    hit = docs.join(found, F.coalesce("doc_id", F.lit(_FIRST)) == F.col("key"), "left")
    return _removed(hit.select("doc_id", "text", "stretches", "windows"), size)


def _removed(docs: DataFrame, size: int) -> DataFrame:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _with_lists(batches):
            words = words_of(part, NOT_SPACE)
            count = len(words.hash)
            gone = np.zeros(count + 1, np.int64)
            if rows.column(2).null_count < len(rows):
                found = stretches(words, size)
                whole = found[_listed(found, "digest", rows)]
                np.add.at(gone, whole["start"], 1)
                np.add.at(gone, whole["end"], -1)
                if count >= size:
                    window = pd.DataFrame({"doc": words.doc[: count - size + 1], "hash": RangeHashes(words.hash).of_every(size).view(np.int64)})
                    at = np.flatnonzero(_listed(window, "hash", rows, 3) & (words.doc[: count - size + 1] == words.doc[size - 1 :]))
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + size, -1)
            covered = np.cumsum(gone)[:-1] > 0
            kept = [
                b" ".join([t for t, out in zip(part.data[a:b].tobytes().split(), covered[i:j].tolist(), strict=True) if not out]).decode()
                for a, b, i, j in zip(part.offsets[:-1], part.offsets[1:], words.first[:-1], words.first[1:], strict=True)
            ]
            removed = np.concatenate([[0], np.cumsum(covered)])
            yield pa.record_batch(
                [part.ids, pa.array(np.diff(words.first)), pa.array(np.diff(removed[words.first])), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return docs.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 13-word windows of earlier ones."""
    return remove_earlier_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
