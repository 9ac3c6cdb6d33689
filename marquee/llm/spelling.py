"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

A word is the multiset of its letters, seen as a vector of zeros and ones with one
place for the first "e", one for the second "e" and so on.  One edit changes at most
two places.  The letters are dealt into a few parts; two changed places lie in at most
two of them, so near words agree on all letters of the remaining parts, whichever two
are left out.  A word gets one signature for each choice of two parts to leave out, and
words that share a signature are compared letter by letter.  This finds every near pair.

Many words are made of the same letters in another order.  So a signature also holds
half of the word as it is written: an edit leaves the first half or the second half
unchanged.  Near words differ in length by one at most, and the half is taken from the
shorter length, so a word signs once for its own length and once for one letter less.

A word's form is its most frequent near word, if that is much more frequent; its root is
the form of its form, and so on to the last.  Each step multiplies the frequency, which
bounds the steps by the logarithm of the highest count.

Defined results for odd rows: null texts and null words have no words; rows without an
id are read like all others; a repeated row counts again; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import ids_and_texts, saved

LETTERS = r"A-Za-zÀ-ÿ"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The letters of the first parts, each with some frequent and some rare ones; all other
# letters are the last part.
PARTS = ("ethmy", "aiugp", "nosbz")


def word_occurrences(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``(doc_id, word)``: every run of at least ``min_length`` letters, with A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    found = ids_and_texts(docs).select("doc_id", F.explode(runs).alias("word"))
    return found.select("doc_id", F.translate("word", _CAPITALS, _SMALL).alias("word"))


def count_words(occurrences: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)`` of the words that are long and frequent enough."""
    long_enough = occurrences.where(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _letters_by_part(word: Column) -> list[Column]:
    ordered = F.array_join(F.array_sort(F.regexp_extract_all(word, F.lit("(?s)."), F.lit(0))), "")
    own = [F.regexp_replace(ordered, f"[^{part}]", "") for part in PARTS]
    return [*own, F.regexp_replace(ordered, f"[{''.join(PARTS)}]", "")]


def signed(words: DataFrame) -> DataFrame:
    """``(signature, word, n, shorter)``: all signatures of each word.

    ``shorter`` is true where the signature is for the word's own length, that is, where
    the word can be the shorter one of a pair.
    """
    parts = [F.col(f"part{k}") for k in range(len(PARTS) + 1)]
    split = words.withColumns({f"part{k}": c for k, c in enumerate(_letters_by_part(F.col("word")))})
    signatures = []
    for less in (0, 1):
        length = F.length("word") - less
        half = F.floor(length / 2).cast("int")
        for left_out in combinations(range(len(parts)), 2):
            kept = [p for k, p in enumerate(parts) if k not in left_out]
            for side, written in (("first", F.left("word", half)), ("second", F.right("word", half))):
                key = F.xxhash64(F.lit(f"{left_out}{side}"), length, written, *kept)
                signatures.append(F.struct(key.alias("signature"), F.lit(less == 0).alias("shorter")))
    return split.select("word", "n", F.inline(F.array(*signatures)))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: every two words of ``(word, n)`` that are one edit apart, both ways."""
    keyed = signed(words)
    a = keyed.where("shorter").select("signature", F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = keyed.select("signature", F.col("word").alias("b"), F.col("n").alias("b_n"), "shorter")
    # Words of equal length meet twice, once from each side; one of the two is enough.
    once = ~F.col("shorter") | (F.col("a") < F.col("b"))
    pairs = a.join(b, (a["signature"] == b["signature"]) & once & (F.levenshtein("a", "b", 1) == 1))
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return pairs.select(F.inline(both)).distinct()


def _last_forms(forms: DataFrame, factor: int) -> DataFrame:
    """``(word, root)`` from ``(word, form, form_n)``: each form is followed to the last."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "word-roots")
    highest = forms.agg(F.max("form_n")).first()[0] or 1
    steps = log(highest) / log(factor) + 1
    for _ in range(ceil(log2(max(2, steps)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return roots


def spelling_variants(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, factor: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``occurrences(word)``.

    ``form`` is the most frequent near word, the first by code point of equals, if it is
    at least ``factor`` times as frequent as the word.
    """
    words = saved(count_words(occurrences, min_length, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.less")
    formed = F.when(form_n >= factor * F.col("n"), F.struct(F.col("best.near").alias("form"), form_n.alias("form_n")))
    judged = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), formed.alias("f"))
    known = saved(judged.select("word", "n", "n_near", "f.form", "f.form_n"), "word-forms")
    roots = _last_forms(known.where("form IS NOT NULL"), factor)
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
