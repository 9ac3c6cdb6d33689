"""Benchmark decontamination with a suffix automaton of the test items.

Texts and items are reduced to words: runs of digits, letters and characters
beyond ASCII, with A-Z folded into a-z.  A window is ``window`` consecutive words
of an item; a shorter item is one window as a whole.  A document's words that lie
in an occurrence of a window are hit.

The items form one generalised suffix automaton, which tells after each document
word how many of the last words occur in an item in this order.  Word pairs that no
item has cannot lie inside a match, so whole stretches of a document are skipped
with vectorised look-ups and only the rest is fed through the automaton.

The automaton travels with each task and therefore has a size limit: a benchmark
of more than ``most_words`` words is cut into parts by item, and the documents pass
each part's automaton in turn.  No step shuffles the documents.

Defined results for odd rows: null and empty texts have no words and are never
hit; items without words match nothing; repeated items count once; an item without
an id is listed under an empty id; an empty benchmark leaves all documents clean.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.tables import read_table, saved
from marquee.llm.words import ALPHANUMERIC, Slice, Words, slices, words_of


class ItemAutomaton:
    """Generalised suffix automaton over the word hashes of items.

    ``occurring[s]`` lists the items with the window that state ``s`` stands for
    once the match is cut to the window length; ``whole[s]`` lists the items
    shorter than a window that state ``s`` spells out.
    """

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
        self.occurring: dict[int, set[str]] = {}
        self.whole: dict[int, set[str]] = {}
        for item, words in items:
            state = 0
            for at, w in enumerate(words, 1):
                state = self.next[state][w]
                if at >= window:
                    self.occurring.setdefault(self._cut(state), set()).add(item)
            if 0 < len(words) < window:
                self.whole.setdefault(state, set()).add(item)
        sizes = [min(len(words), window) for _, words in items if words]
        self.shortest = min(sizes, default=0)
        self.words = np.unique(np.array([w for _, words in items for w in words], np.uint64))
        self.pairs = np.unique(np.concatenate([np.zeros(0, np.uint64), *(pair_codes(np.array(words, np.uint64)) for _, words in items)]))

    def _extend(self, last: int, w: int) -> int:
        """Add word ``w`` after the string of state ``last``; returns the new string's state."""
        known = self.next[last].get(w)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, w, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and w not in self.next[last]:
            self.next[last][w] = new
            last = self.link[last]
        if last != -1:
            old = self.next[last][w]
            self.link[new] = old if self.length[old] == self.length[last] + 1 else self._split(last, w, old)
        return new

    def _state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, w: int, old: int) -> int:
        """Give the shorter strings of state ``old`` that end a step from ``last`` their own state."""
        clone = self._state(self.length[last] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = clone
        while last != -1 and self.next[last].get(w) == old:
            self.next[last][w] = clone
            last = self.link[last]
        return clone

    def _cut(self, state: int) -> int:
        """State of the last ``window`` words of a match that is at least so long."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def scan(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """``(start, end, items)`` of each window that occurs in ``words``."""
        state = matched = 0
        for at, w in enumerate(words, 1):
            while state and w not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            state = self.next[state].get(w, 0)
            matched = matched + 1 if state else 0
            if matched >= self.window:
                yield at - self.window, at, self.occurring[self._cut(state)]
            if self.whole:
                shorter = state if matched == self.length[state] else self.link[state]
                while shorter > 0:
                    if shorter in self.whole:
                        yield at - self.length[shorter], at, self.whole[shorter]
                    shorter = self.link[shorter]


def pair_codes(hashes: np.ndarray) -> np.ndarray:
    """One number for each pair of neighbouring words."""
    return hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def find_hits(words: Words, automaton: ItemAutomaton) -> dict[int, tuple[np.ndarray, set[str]]]:
    """For each document with a match: which of its words are hit, and by which items."""
    found: dict[int, tuple[np.ndarray, set[str]]] = {}
    if not automaton.shortest or not len(words.hash):
        return found
    joined = _among(pair_codes(words.hash), automaton.pairs) & (words.doc[:-1] == words.doc[1:])
    bounds = np.concatenate([[0], np.flatnonzero(~joined) + 1, [len(words.hash)]])
    long = np.flatnonzero(np.diff(bounds) >= automaton.shortest)
    if automaton.shortest == 1:
        long = long[(np.diff(bounds)[long] > 1) | _among(words.hash[bounds[long]], automaton.words)]
    for first, last in zip(bounds[long].tolist(), bounds[long + 1].tolist(), strict=True):
        doc = int(words.doc[first])
        for start, end, items in automaton.scan(words.hash[first:last].tolist()):
            if doc not in found:
                found[doc] = np.zeros(int(words.first[doc + 1] - words.first[doc]), bool), set()
            base = first - int(words.first[doc])
            found[doc][0][base + start : base + end] = True
            found[doc][1].update(items)
    return found


def _item_words(texts: list[str | None]) -> list[list[int]]:
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts, pa.string())], ["id", "text"])
    out = []
    for part in slices(iter([batch])):
        words = words_of(part, ALPHANUMERIC, lower=True)
        out += [words.hash[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    return out


def _items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text IS NOT NULL").distinct()


def part_count(benchmark: DataFrame, most_words: int) -> int:
    """Parts into which the items are cut; a word and its separator take two bytes at least."""
    size = _items(benchmark).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, ceil(size / 2 / most_words))


def automata(benchmark: DataFrame, window: int, parts: int) -> Iterator[ItemAutomaton]:
    """Automata that together hold all items."""
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    for k in range(parts):
        own = _items(benchmark).where(part == k).orderBy("item", "text").toPandas()
        yield ItemAutomaton(list(zip(own["item"], _item_words(list(own["text"])), strict=True)), window)


_FOUND = "_words long, _hits array<int>, _items array<string>"


def _searched(
    docs: DataFrame, benchmark: DataFrame, window: int, most_words: int, finish: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None
) -> DataFrame:
    """``docs`` with the number of words, the places of hit words and the matching items at the end.

    ``finish`` turns the batches of the last automaton into rows like those of ``docs``.
    """
    width, at, plain = len(docs.columns), docs.columns.index("text"), docs.schema
    schema = T.StructType([*docs.schema.fields, *T._parse_datatype_string(_FOUND).fields])
    parts = part_count(benchmark, most_words)
    for k, automaton in enumerate(automata(benchmark, window, parts)):
        shared = docs.sparkSession.sparkContext.broadcast(automaton)
        last = finish if k == parts - 1 else None

        def search(batches: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text = batch.column(at)
                earlier = [batch.column(c) for c in range(width + 1, batch.num_columns)]
                sizes, hits, items = [], [], []
                for part in slices(iter([pa.record_batch([text, text], ["id", "text"])])):
                    words = words_of(part, ALPHANUMERIC, lower=True)
                    found = find_hits(words, shared.value)
                    sizes += np.diff(words.first).tolist()
                    for d in range(len(part.ids)):
                        hit, names = found.get(d, (np.zeros(0, bool), set()))
                        before = [c[len(hits)].as_py() for c in earlier] or [[], []]
                        hits.append(sorted({*np.flatnonzero(hit).tolist(), *before[0]}))
                        items.append(sorted(names | set(before[1])))
                new = [pa.array(sizes, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
                found = pa.record_batch([*batch.columns[:width], *new], schema.names)
                yield last(found) if last else found

        docs = (saved(docs, "hits") if k else docs).mapInArrow(search, plain if last else schema)
    return docs


def mark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, most_words: int = 2_000_000) -> DataFrame:
    """``(doc_id, n_words, hits, items)``: places of hit words and ids of matching items."""
    found = _searched(docs.select("doc_id", "text"), benchmark, window, most_words)
    return found.select("doc_id", F.col("_words").alias("n_words"), F.col("_hits").alias("hits"), F.col("_items").alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)`` per document."""
    return mark_hits(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def without_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, most_share: float = 0.5, most_words: int = 2_000_000) -> DataFrame:
    """Documents without their hit words; those with more than ``most_share`` of words hit are left out.

    A removed span takes the characters between its words with it and leaves a
    line break.  All other columns and all clean documents stay as they are.
    """
    width, at = len(docs.columns), docs.columns.index("text")

    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, places = batch.column(at), batch.column(width + 1)
        batch = batch.select(list(range(width)))
        rows = np.flatnonzero(places.value_lengths().to_numpy(zero_copy_only=False))
        keep, texts = np.ones(len(text), bool), text.to_pylist() if len(rows) else []
        for row in rows.tolist():
            own = text.slice(row, 1)
            part = next(slices(iter([pa.record_batch([own, own], ["id", "text"])])))
            words = words_of(part, ALPHANUMERIC, lower=True)
            hit = np.zeros(len(words.hash), bool)
            hit[places[row].as_py()] = True
            keep[row] = hit.mean() <= most_share
            texts[row] = _cut(part, words, hit)
        if len(rows):
            batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, text.type))
        return batch.filter(pa.array(keep))

    return _searched(docs, benchmark, window, most_words, clean)


def _cut(part: Slice, words: Words, hit: np.ndarray) -> str:
    """The text of a slice of one document without its hit words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    kept, at = [], 0
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        kept.append(part.data[at : words.start[a]].tobytes())
        at = int(words.end[b - 1])
    kept.append(part.data[at:].tobytes())
    return b"\n".join(kept).decode("utf-8")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items it repeats."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
