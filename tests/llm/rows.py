"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, n long, size long"
ODD_TEXTS = [None, "", " ", "\n\t", "one", "one", "a b", "ÀÉ ñ 数据 x", "x" * 3000, "word " * 3000, "…", "a\x00b c\x00d"]


def prose(seed: int, words: int) -> str:
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefghij", k=source.randint(2, 8))) for _ in range(words))


def table(spark, texts, first: int = 1):
    """Documents with ids from ``first`` on, and columns named like ones the operators use inside."""
    rows = [(first + k, t, "en" if k % 2 else None, k, None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_table(spark):
    """Odd texts, a repeated row, an id with two texts and rows without an id."""
    rows = [(k, t, None, None, k) for k, t in enumerate(ODD_TEXTS)]
    rows += [rows[6], (3, "another text for three", "en", 1, 1), (None, "nobody's text", "en", 1, 1), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
