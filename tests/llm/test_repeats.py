"""Removal of repeats and of benchmark passages against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from rows import ODD_TEXTS, odd_table, prose, table

from marquee.llm import decontaminate, repeated_bytes, repeated_words, words


def texts():
    passage = prose(1, 120)
    return [
        prose(2, 40) + " " + passage + " " + prose(3, 40), passage, prose(4, 30) + "\n" + passage[:430], passage[200:650] + passage[200:650],
        "é" * 900, "ab" * 700, "same " * 200, "same " * 100, prose(2, 12), prose(2, 13), *ODD_TEXTS,
    ]


def covered(size, starts, length):
    out = np.zeros(size, bool)
    for s in starts:
        out[s : s + length] = True
    return out


def test_byte_repeats(spark):
    size, data = 400, [(t or "").encode() for t in texts()]
    count = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    got = {r.doc_id: r for r in repeated_bytes.remove_repeats(table(spark, texts()), size).collect()}
    for key, d in enumerate(data, 1):
        gone = covered(len(d), [i for i in range(len(d) - size + 1) if count[d[i : i + size]] > 1], size)
        spans = int((np.diff(np.concatenate([[False], gone]).astype(int)) > 0).sum())
        rest = np.frombuffer(d, np.uint8)[~gone].tobytes()
        assert (got[key].n_bytes, got[key].n_removed, got[key].n_spans, bytes(got[key].kept)) == (len(d), gone.sum(), spans, rest)


def test_common_prefixes_stop_at_the_length():
    symbols = np.array([*b"banana$bandana", 0], np.int64)
    order, same = repeated_bytes.shared_prefixes(symbols, 3)
    prefixes = [bytes(symbols[i : i + 3].astype(np.uint8)) for i in order]
    assert prefixes == sorted(prefixes)
    whole = [k for k in range(1, len(order)) if len(prefixes[k]) == 3]
    assert [bool(same[k]) for k in whole] == [prefixes[k] == prefixes[k - 1] for k in whole]


@pytest.mark.parametrize("size", [repeated_words.LEAST_WORDS, 13, 20])
def test_earlier_passages(spark, size):
    first = {}
    got = {r.doc_id: r for r in repeated_words.remove_earlier_passages(table(spark, texts()), size).collect()}
    for key, text in enumerate(texts(), 1):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        starts = [i for i in range(len(words) - size + 1) if first.setdefault(tuple(words[i : i + size]), key) < key]
        gone = covered(len(words), starts, size)
        kept = " ".join(w for w, out in zip(words, gone, strict=True) if not out)
        assert (got[key].n_words, got[key].n_removed, got[key].kept) == (len(words), gone.sum(), kept)


def test_equal_passages_get_equal_symbols():
    """Names inside a shared passage don't depend on what surrounds it, and no stretch is without one."""
    passage = prose(1, 60) + " so so so so so so " + prose(5, 60)
    parts = []
    for before, after in ((2, 3), (4, 6)):
        text = pa.array([f"{prose(before, 31)} {passage} {prose(after, 20)}"])
        part = next(words.slices(iter([pa.record_batch([pa.array([1]), text], ["id", "text"])])))
        parts.append(words.words_of(part, words.NOT_SPACE))
    for own in parts:
        at, _ = repeated_words.symbols(own)
        assert np.diff(at).max() <= 4 and len(at) < 0.7 * len(own.hash)
    one, two = ({(i, n) for i, n in zip(*map(np.ndarray.tolist, repeated_words.symbols(own)), strict=True) if 34 <= i < 31 + 126 - 5} for own in parts)
    assert one == two
    marks = [set(repeated_words.stretches(own, 13)["landmark"]) for own in parts]
    assert len(marks[0] & marks[1]) > 10 and -1 not in marks[0] | marks[1]


@pytest.mark.parametrize("most_words", [2_000_000, 30])
def test_benchmark_hits(spark, most_words):
    items = {1: prose(7, 25), 2: "Only Three words", 10: prose(7, 25)[30:] + " tail", 4: "", 5: None}
    docs = [prose(8, 20) + " " + prose(7, 25) + ".", "x only, THREE: words y", "only three", prose(7, 25)[:60], None, "", prose(9, 50)]
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    marked = decontaminate.mark_hits(table(spark, docs), benchmark, 10, most_words).collect()
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    for row, text in zip(sorted(marked, key=lambda r: r.doc_id), docs, strict=True):
        words, hits, found = word.findall((text or "").lower()), set(), set()
        for item, body in items.items():
            own = word.findall((body or "").lower())
            size = min(10, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hits.update(range(i, i + size))
                    found.add(str(item))
        assert (row.n_words, row.hits, set(row["items"])) == (len(words), sorted(hits), found)
    result = {r.doc_id: r for r in decontaminate.contamination(table(spark, docs), benchmark).collect()}
    assert result[1].items_sha256 == hashlib.sha256(b"1,10").hexdigest()
    cleaned = {r.doc_id: r.text for r in decontaminate.without_hits(table(spark, docs), benchmark, most_share=0.6, most_words=most_words).collect()}
    assert cleaned[1] == prose(8, 20) + " \n." and 2 in cleaned and cleaned[7] == docs[6] and cleaned[5] is None


def test_odd_and_empty_tables(spark):
    odd, benchmark = odd_table(spark), spark.createDataFrame([(None, "a b"), (2, None)], "item_id long, text string")
    for result in (
        repeated_bytes.remove_repeats,
        repeated_words.remove_earlier_passages,
        lambda d: decontaminate.contamination(d, benchmark),
        lambda d: decontaminate.without_hits(d, benchmark.limit(0)),
    ):
        assert result(odd).count() == odd.count()
        assert result(odd.limit(0)).count() == 0


def test_copies_without_a_variant_are_not_searched(spark, monkeypatch):
    # Made up for the test: two equal texts, and one that shares nothing with them.
    copy, other = (bytes(np.random.default_rng(k).integers(97, 123, 1500, np.uint8)).decode() for k in (1, 2))
    searched = []

    def fetched(docs, wanted, *sizes, fetch=repeated_bytes._fetched):
        searched.append(wanted.count())
        return fetch(docs, wanted, *sizes)

    monkeypatch.setattr(repeated_bytes, "_fetched", fetched)
    docs = spark.createDataFrame([(1, copy), (2, copy), (3, other)], "doc_id long, text string")
    removed = {r["doc_id"]: (r["n_removed"], r["n_spans"]) for r in repeated_bytes.remove_repeats(docs).collect()}
    assert removed == {1: (1500, 1), 2: (1500, 1), 3: (0, 0)} and searched == [0]
