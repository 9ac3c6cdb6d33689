"""Exact and near deduplication against brute force."""

from __future__ import annotations

import hashlib
import itertools
import re

import pytest
from rows import odd_table, prose, table

from marquee.llm import exact_dedup, near_dedup


def edited(text: str, every: int) -> str:
    return " ".join(w + "x" if k % every == every // 2 else w for k, w in enumerate(text.split(" ")))


def texts():
    base = prose(1, 300)
    return [base, edited(base, 90), edited(base, 40), edited(edited(base, 90), 77), base.upper(), prose(2, 50), "a b c", "A b  c", "a b", "", None]


def test_longest_copy_stays_then_smallest_id(spark):
    rows = table(spark, ["a b", "ab", "a  b", "ab\n ", "AB", "", None, " "])
    got = {r.doc_id: r for r in exact_dedup.mark_copies(rows).collect()}
    assert {k: (r.keep_id, r.group_size, r.kept) for k, r in got.items()} == {
        1: (3, 4, False), 2: (3, 4, False), 3: (3, 4, True), 4: (3, 4, False),
        5: (5, 1, True), 6: (6, 2, True), 7: (6, 2, False), 8: (8, 1, True),
    }
    assert got[3].text_sha256 == hashlib.sha256(b"ab").hexdigest()
    left = exact_dedup.without_copies(rows)
    assert left.columns == rows.columns
    assert sorted(r.doc_id for r in left.collect()) == [3, 5, 6, 8]


def test_colliding_digests_do_not_merge_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "md5", lambda c: exact_dedup.F.lit("00"))
    got = exact_dedup.mark_copies(table(spark, ["a", "b", "a"])).collect()
    assert {r.doc_id: r.keep_id for r in got} == {1: 1, 2: 2, 3: 1}


def expected_components(rows, shingle, percent):
    sets = {}
    for key, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i : i + shingle]) for i in range(len(words) - shingle + 1)} or ({tuple(words)} if words else set())
    parent = {k: k for k in sets}

    def top(k):
        return k if parent[k] == k else top(parent[k])

    for a, b in itertools.combinations(sets, 2):
        both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if both and 100 * both >= percent * either:
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    return {k: (len(s), top(k)) for k, s in sets.items()}


@pytest.mark.parametrize(("shingle", "percent"), [(3, 85), (5, 80)])
def test_near_copies_match_all_pairs(spark, shingle, percent):
    rows = list(enumerate(texts(), 1))
    got = near_dedup.link_similar(table(spark, texts()), shingle, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected_components(rows, shingle, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_chain_of_near_copies_is_one_component(spark):
    words = prose(5, 400).split(" ")
    chain = [" ".join(words[12 * k : 12 * k + 250]) for k in range(10)]
    got = near_dedup.link_similar(table(spark, chain), 3, 85).collect()
    assert {r.component_id for r in got} == {1}


def test_odd_and_empty_tables(spark):
    odd = odd_table(spark)
    assert exact_dedup.mark_copies(odd).count() == odd.count()
    assert exact_dedup.without_copies(odd).where("doc_id = 6").count() == 1
    linked = near_dedup.link_similar(odd).collect()
    assert len(linked) == len({r.doc_id for r in linked}) == 12
    assert near_dedup.without_near_copies(odd).columns == odd.columns
    none = odd.limit(0)
    assert exact_dedup.mark_copies(none).count() == exact_dedup.without_copies(none).count() == 0
    assert near_dedup.link_similar(none).count() == 0
