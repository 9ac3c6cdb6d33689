"""Near words and their forms against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from rows import odd_table, table

from marquee.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


def expected(counts):
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: sorted((-m, v) for v, m in counts.items() if one_edit_apart(v, w)) for w in counts}
    form = {w: own[0][1] if own and -own[0][0] >= 10 * counts[w] else None for w, own in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def edited(word: str, source: random.Random) -> str:
    k, letter = source.randrange(len(word) + 1), source.choice("aetné×Ä")
    return word[:k] + source.choice([letter, "", letter + word[k : k + 1]]) + word[k + 1 :]


def test_forms_match_all_pairs(spark):
    # Made-up words of few different letters, so that many have the same ones in another order.
    source = random.Random(3)
    words = ["".join(source.choices("aetnosrzé", k=source.randint(6, 12))) for _ in range(60)]
    counts = Counter()
    for w in words:
        counts[w] += source.choice([1, 2, 30, 3000])
        for _ in range(12):
            w = edited(w, source)
            counts[w] += source.choice([1, 2, 3, 30, 200])
    rows = spark.createDataFrame(list(counts.items()), "word string, n int").selectExpr("word", "explode(sequence(1, n)) AS k")
    got = spelling.spelling_variants(rows.select("word")).collect()
    assert len(got) == len({r.word for r in got})
    assert {tuple(r) for r in got} == expected(counts)


def test_forms_are_followed_to_the_last(spark):
    chain = {"abcdefgh": 5000, "abcdefgx": 400, "abcdefyx": 30, "abcdezyx": 2, "abcdezyxq": 2}
    rows = spark.createDataFrame([(w,) for w, n in chain.items() for _ in range(n)], "word string")
    got = {r.word: (r.form, r.root) for r in spelling.spelling_variants(rows).collect()}
    assert got["abcdezyx"] == ("abcdefyx", "abcdefgh") and got["abcdefgh"] == (None, "abcdefgh")
    assert got["abcdezyxq"] == (None, "abcdezyxq")


def test_words_of_texts(spark):
    texts = ["Ångström's ÜBERMUT übermut1abcdefgHIJ", None, "", "x" * 9, "shorter a" * 3, "word long÷er " * 200_000]
    got = Counter((r.doc_id, r.word) for r in spelling.word_occurrences(table(spark, texts)).collect())
    want = Counter()
    for key, text in enumerate(texts, 1):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            if len(run) >= 7:
                want[key, re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    assert got == want


def test_odd_and_empty_tables(spark):
    odd = odd_table(spark)
    got = spelling.spelling_variants(spelling.word_occurrences(odd.union(odd)))
    assert {r.word: r.n for r in got.collect()} == {"x" * 3000: 2, "another": 2}
    empty = spelling.spelling_variants(spelling.word_occurrences(odd.limit(0)))
    assert empty.count() == 0 and empty.columns == ["word", "form", "root", "n", "n_near", "form_n"]
