"""Removal of long repeated byte strings, found with a Burrows-Wheeler transform.

Every byte covered by a string of ``size`` bytes that also starts anywhere else, in
the same or another document, is removed.  Matches never cross documents, and
strings are judged on the input, not on what is left.

1. *Anchors.*  The smallest hash among the short grams of a window names the
   window's anchor.  Equal windows have equal anchors, wherever they lie, and
   neighbouring windows mostly share one; so a text has few anchors.  An anchor's
   context is the text that its windows cover.
2. *Blocks.*  Contexts whose anchor occurs once in the whole table cannot hold a
   repeat.  Where all contexts of an anchor are equal, they repeat as a whole.  Of
   the others each distinct one is fetched once, with the number of times it occurs,
   and dealt into blocks by anchor: all equal windows meet in one block.
3. *Transform.*  A block's contexts are sorted by their first ``size`` bytes, which
   gives their Burrows-Wheeler transform.  Backward extension, breadth first,
   starts from all suffixes and reveals common prefixes by increasing length; it
   stops at ``size``.  Neighbours not told apart by then share a window.
4. *Removal.*  Each document gets back the repeated ranges of its contexts, which
   are found in it by content.

Anchors and contexts are counted before they are shuffled, so a passage that a
third of all documents share is one row per task.  Texts cross the network twice.

Defined results for odd rows: null is empty; rows repeated in the table repeat each
other's text; rows that share an id are judged each on its own text; texts shorter
than ``size`` keep everything; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import ids_and_texts, read_table, saved
from marquee.llm.words import RangeHashes, Slice, chosen_places, slices

GRAM = 128
BLOCK_BYTES = 2 << 20


def contexts(part: Slice, size: int) -> pd.DataFrame:
    """``doc, anchor, digest, start, end`` of each context in the slice's documents."""
    if len(part.data) < size:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("doc", "anchor", "digest", "start", "end")})
    hashes = RangeHashes.of_bytes(part.data)
    grams = hashes.of_every(GRAM)
    chosen = chosen_places(grams, size - GRAM + 1)
    doc = np.repeat(np.arange(len(part.ids)), np.diff(part.offsets))[: len(chosen)]
    inside = np.arange(len(chosen)) + size <= part.offsets[doc + 1]
    starts = np.flatnonzero(inside)
    if not len(starts):
        return contexts(Slice(part.ids, part.data[:0], part.offsets * 0), size)
    first = np.concatenate([[True], (np.diff(chosen[starts]) != 0) | (np.diff(doc[starts]) != 0)])
    last = np.concatenate([first[1:], [True]])
    begin, end = starts[first], starts[last] + size
    return pd.DataFrame(
        {"doc": doc[begin], "anchor": grams[chosen[begin]].view(np.int64), "digest": hashes.of(begin, end).view(np.int64), "start": begin, "end": end}
    )


def _all_contexts(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, anchor, digest, n)``: the distinct contexts of each document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = contexts(part, size).groupby(["doc", "anchor", "digest"], as_index=False).size()
            yield pa.record_batch(
                [part.ids.take(pa.array(found["doc"])), *(pa.array(found[c].to_numpy(np.int64)) for c in ("anchor", "digest", "size"))],
                ["doc_id", "anchor", "digest", "n"],
            )

    return docs.mapInArrow(find, "doc_id long, anchor long, digest long, n long")


def _sorted_suffixes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Positions ordered by the ``size`` symbols (or more) from there on, by prefix doubling.

    A position's rank is the first place of its group of equals; each round sorts
    only positions that are still in a group.
    """
    count, known = len(symbols), 7
    key = np.zeros(count, np.int64)
    for k in range(known):
        key <<= 9
        key[: count - k] |= symbols[k:]
    order, places = np.arange(count), np.arange(count)
    rank = np.zeros(count + size * 2, np.int64)
    while True:
        by_key = np.argsort(key)
        key, own = key[by_key], order[places][by_key]
        order[places] = own
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[own] = places[np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))] + 1
        tied = ~(new & np.append(new[1:], True))
        if known >= size or not tied.any():
            return order
        places, own = places[tied], own[tied]
        key = rank[own] * (count + 1) + rank[own + known]
        known *= 2


def _ascending(values: np.ndarray, most: int) -> np.ndarray:
    """Order of distinct numbers below ``most``; by counting where there are many of them."""
    if len(values) < most // 16:
        return np.argsort(values)
    at = np.full(most, -1, np.int32)
    at[values] = np.arange(len(values), dtype=np.int32)
    return at[at >= 0]


def shared_prefixes(symbols: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and for each whether it begins with the same ``size`` symbols as the one before.

    The last symbol must be smaller than all others, so that no suffix runs past the end.

    Each step extends all strings of one length by a symbol to the left.  An interval
    of suffixes that ends where no border was known yet sets one: the common prefix
    there has exactly the length of the string before the step.  Only such intervals
    go on, so each border costs one step.
    """
    order, count = _sorted_suffixes(symbols, size), len(symbols)
    transform = symbols[order - 1]
    back = np.empty(count, np.int64)
    back[np.argsort(transform.astype(np.uint16), kind="stable")] = np.arange(count)
    border = np.zeros(count + 1, bool)
    border[[0, count]] = True
    low, high = np.array([0]), np.array([count])
    for _ in range(size):
        if not len(low):
            break
        width = high - low
        interval = np.repeat(np.arange(len(low)), width)
        rows = np.arange(len(interval)) + np.repeat(low - (np.cumsum(width) - width), width)
        target = back[rows]
        by_target = _ascending(target, count)
        target, interval, symbol = target[by_target], interval[by_target], transform[rows[by_target]]
        new = np.concatenate([[True], (np.diff(interval) != 0) | (np.diff(symbol) != 0)])
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(target)) - 1
        low, high = target[begin], target[end] + 1
        fresh = ~border[high]
        low, high = low[fresh], high[fresh]
        border[high] = True
    return order, ~border[:count]


def repeated_ranges(texts: list[bytes], times: np.ndarray, size: int) -> list[list[int]]:
    """Ranges ``[start, end, ...]`` of each text covered by strings that occur twice in all."""
    lengths = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + 2
    symbols[starts[1:] - 1] = 1
    symbols[-1] = 0
    order, same = shared_prefixes(symbols, size)
    text = np.repeat(np.arange(len(texts)), lengths + 1)
    group = np.cumsum(~same) - 1
    often = np.bincount(group, weights=times[text[order]])[group] > 1
    hit = np.zeros(len(symbols), bool)
    hit[order[often]] = True
    hit &= np.arange(len(symbols)) + size < starts[text + 1]
    change = np.zeros(len(symbols) + 1, np.int64)
    change[:-1] += hit
    change[size:][hit[: len(change) - size]] -= 1
    covered = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered[:-1], [False]]).astype(np.int8)))
    out: list[list[int]] = [[] for _ in texts]
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        own = out[text[a]]
        own += [a - int(starts[text[a]]), b - int(starts[text[a]])]
    return out


def _fetched(docs: DataFrame, wanted: DataFrame, size: int, blocks: int) -> DataFrame:
    """The bytes of each wanted context, taken from one document that has it."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(iter([batch])):
                own = batch.slice(at, len(part.ids)).column(2)
                at += len(part.ids)
                rows = pd.DataFrame(own.flatten().to_pandas().tolist(), columns=["anchor", "digest", "n"])
                rows["doc"] = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy(zero_copy_only=False))
                found = rows.merge(contexts(part, size).drop_duplicates(["doc", "anchor", "digest"]), on=["doc", "anchor", "digest"])
                texts = [part.data[a:b].tobytes() for a, b in zip(found["start"], found["end"], strict=True)]
                yield pa.record_batch(
                    [pa.array(found["anchor"] % blocks), *(pa.array(found[c]) for c in ("anchor", "digest", "n")), pa.array(texts, pa.binary())],
                    ["block", "anchor", "digest", "n", "context"],
                )

    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "digest", "n")).alias("wanted"))
    return docs.join(lists, "doc_id").select("doc_id", "text", "wanted").mapInArrow(
        fetch, "block long, anchor long, digest long, n long, context binary"
    )


def remove_repeats(docs: DataFrame, size: int = 400) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``; ``kept`` holds the remaining bytes."""
    docs = ids_and_texts(docs)
    marks = saved(_all_contexts(docs, size), "contexts")
    distinct = marks.groupBy("anchor", "digest").agg(F.sum("n").alias("n"), F.min("doc_id").alias("doc_id"))
    several = (F.min("digest") < F.max("digest")).alias("several")
    often = marks.groupBy("anchor").agg(F.sum("n").alias("all"), several).where("all > 1").select("anchor", "several")
    known = saved(distinct.join(often, "anchor"), "wanted")
    wanted = known.where("several").drop("several")
    whole = known.where("NOT several").select("anchor", "digest", F.array().cast("array<int>").alias("ranges"))
    blocks = ceil((wanted.count() + 1) * 1.5 * size / BLOCK_BYTES)

    def search(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates(["anchor", "digest"])
        block["ranges"] = repeated_ranges(list(block["context"]), block["n"].to_numpy(), size)
        return block.loc[block["ranges"].str.len() > 0, ["anchor", "digest", "ranges"]]

    fetched = _fetched(docs, wanted, size, blocks)
    repeats = saved(fetched.groupBy("block").applyInPandas(search, "anchor long, digest long, ranges array<int>"), "repeats")
    hits = (
        marks.join(repeats.unionByName(whole), ["anchor", "digest"])
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("anchor", "digest", "ranges")).alias("hits"))
    )
    return _removed(docs.join(hits, "doc_id", "left").select("doc_id", "text", "hits"), size)


def _removed(docs: DataFrame, size: int) -> DataFrame:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(iter([batch])):
                hits = batch.slice(at, len(part.ids)).column(2).to_pylist()
                at += len(part.ids)
                gone = np.zeros(len(part.data) + 1, np.int64)
                if any(hits):
                    known = {(d, h["anchor"], h["digest"]): h["ranges"] for d, own in enumerate(hits) for h in own or ()}
                    found = contexts(part, size)
                    keys = zip(found["doc"], found["anchor"], found["digest"], strict=True)
                    for key, start, end in zip(keys, found["start"], found["end"], strict=True):
                        if key not in known:
                            continue
                        ranges = known[key] or (0, end - start)  # no ranges: all of it
                        for a, b in zip(ranges[::2], ranges[1::2], strict=True):
                            gone[start + a] += 1
                            gone[start + b] -= 1
                covered = np.cumsum(gone)[:-1] > 0
                rows = []
                for a, b in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist(), strict=True):
                    own = covered[a:b]
                    spans = int(own[:1].sum()) + int((np.diff(own.astype(np.int8)) > 0).sum())
                    rows.append((b - a, int(own.sum()), spans, part.data[a:b][~own].tobytes()))
                columns = zip(*rows, strict=True)
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.record_batch([part.ids, *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What 400-byte repeats leave of every document."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
