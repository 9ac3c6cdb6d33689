"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  The vectors of three letters in a
row, shifted by their place and multiplied, give the vector of that trigram; the
sum over a text is its profile.  A language's prototype bundles the normalised
profiles of its training documents, and a document takes the language whose
prototype has the largest cosine with its own profile.

Prototypes are learned from at most ``most`` documents, picked by a hash of their
id, and are a few kilobytes.  Prediction reads every whole text once, without a
shuffle.  Defined results for odd rows: a text that is null or has no letter is
``und`` with score 0; documents without a language are never learned from; ties
go to the language that sorts first; with no training document at all every
text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import bounded_sample, fold, ids_and_texts, read_table
from marquee.llm.words import mixed

DIMENSIONS = 1024
_KEPT_TRIGRAMS = 30_000
_LETTER_VECTORS = 4096


@cache
def _letters() -> np.ndarray:
    """Number of each character's letter vector, 0 for what is not a letter."""
    number = (mixed(np.arange(0x110000, dtype=np.uint64)) % np.uint64(_LETTER_VECTORS - 1)).astype(np.int64) + 1
    number[[not chr(c).isalpha() for c in range(0x110000)]] = 0
    return number


@cache
def _letter_vectors() -> np.ndarray:
    """Random signs per letter; word gaps have number 0 and a vector as well."""
    return np.random.Generator(np.random.PCG64(11)).choice(np.array([-1, 1], np.int8), (_LETTER_VECTORS, DIMENSIONS))


def _bound(codes: np.ndarray) -> np.ndarray:
    """Vectors of trigrams, from the three letter numbers packed in each code."""
    table = _letter_vectors()
    first, second, third = codes // _LETTER_VECTORS**2, codes // _LETTER_VECTORS % _LETTER_VECTORS, codes % _LETTER_VECTORS
    return np.roll(table[first], 2, 1) * np.roll(table[second], 1, 1) * table[third]


class Profiler:
    """Turns texts into profiles, keeping the vectors of the trigrams met first."""

    def __init__(self) -> None:
        self._codes = np.zeros(0, np.int64)
        self._vectors = np.zeros((0, DIMENSIONS), np.float32)

    def _learn(self, codes: np.ndarray) -> None:
        new = np.setdiff1d(codes, self._codes)[: _KEPT_TRIGRAMS - len(self._codes)]
        if len(new):
            both = np.concatenate([self._codes, new])
            order = np.argsort(both)
            self._codes = both[order]
            self._vectors = np.concatenate([self._vectors, _bound(new).astype(np.float32)])[order]

    def profiles(self, texts: Iterable[str | None]) -> np.ndarray:
        """A row for each text; all zero where it has no letter."""
        counted = []
        for text in texts:
            letters = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
            letters = np.concatenate([[0], letters[(letters > 0) | np.concatenate([[False], letters[:-1] > 0])], [0]])
            codes = (letters[:-2] * _LETTER_VECTORS + letters[1:-1]) * _LETTER_VECTORS + letters[2:]
            counted.append(np.unique(codes, return_counts=True) if letters.any() else (codes[:0], codes[:0]))
        if counted:
            self._learn(np.unique(np.concatenate([c for c, _ in counted])))
        out = np.zeros((len(counted), DIMENSIONS), np.float32)
        for row, (codes, counts) in zip(out, counted, strict=True):
            at = np.minimum(np.searchsorted(self._codes, codes), max(0, len(self._codes) - 1))
            known = self._codes[at] == codes if len(self._codes) else np.zeros(len(codes), bool)
            row += counts[known].astype(np.float32) @ self._vectors[at[known]]
            rest, times = codes[~known], counts[~known].astype(np.float32)
            for k in range(0, len(rest), 1000):
                row += times[k : k + 1000] @ _bound(rest[k : k + 1000]).astype(np.float32)
        return out


def _normalised(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def prototypes(texts: Iterable[str | None], languages: Iterable[str]) -> dict[str, np.ndarray]:
    """The bundled profile of each language."""
    rows, of = _normalised(Profiler().profiles(texts)), np.array(list(languages), object)
    return {name: _normalised(rows[of == name].sum(0, keepdims=True))[0] for name in sorted(set(of))}


def learn(docs: DataFrame, most: int = 6000) -> dict[str, np.ndarray]:
    """Prototypes from at most ``most`` documents with a language."""
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    sample = bounded_sample(known.select("doc_id", "text", "lang"), "doc_id", most).toPandas()
    return prototypes(sample["text"], sample["lang"])


def with_language(docs: DataFrame, known: dict[str, np.ndarray]) -> DataFrame:
    """``(doc_id, lang_pred, score)``; the score is the cosine, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiler, names = Profiler(), np.array([*shared.value, "und"], object)
        columns = np.array(list(shared.value.values())).reshape(-1, DIMENSIONS).T
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                rows = profiler.profiles(part["text"])
                cosines = np.column_stack([_normalised(rows) @ columns, np.full(len(rows), -2.0)])
                best = np.where(rows.any(1), cosines.argmax(1), len(names) - 1)
                score = np.clip(cosines[np.arange(len(rows)), best], 0, 1)
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": names[best], "score": score})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return ids_and_texts(docs).mapInPandas(predict, f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned without a held-out quarter of them."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    return with_language(docs, learn(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
