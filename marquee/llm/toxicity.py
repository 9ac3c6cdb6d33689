"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained on labelled text, one on toxic and one
on ordinary documents.  A text is read word by word and in windows of a few words; each
is compressed with both, and the bytes the toxic dictionary saves are its margin.
A document's largest and mean margins become a probability through a logistic curve
calibrated on labelled documents that took no part in training.

The toxic dictionary holds the segments (a word or the beginning of one) that toxic
documents use far more often than ordinary ones.  A segment needs a few toxic
documents, not a share of them, so the wording of a small language or theme counts
like that of a large one.  The ordinary dictionary holds frequent words of ordinary
documents in their place.  Both end in the same ordinary words, so ordinary text
compresses alike with either.

The model is fitted on at most ``most`` labelled documents, picked by a hash of
their id; every document is scored whole.  Scoring is one pass without a
shuffle.  Defined results for odd rows: null and empty texts are scored like a
text without any window; documents without a label or with a null label are
never trained on; without any toxic training document every score is 0.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import bounded_sample, fold, ids_and_texts, read_table

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SHORTEST, _LONGEST = 5, 12  # bytes of a segment, its leading space included
_FEWEST = 3  # toxic documents that use a segment
_COPIED = 8  # words that two texts share only where one copies the other
_COUNTED = 4  # uses of a segment in one document, so that no single text decides
_CONTRAST = 8  # times as many uses in a toxic document as in an ordinary one
_SHARED_WORDS = 2000
_WINDOW = 100  # bytes, rounded up to whole words
_FEATURES = 6
_REMEMBERED = 1 << 17  # words whose margin a task keeps
# Both dictionaries end in it and every window begins with it: a window that shrinks
# by a byte or two would otherwise be stored as it is, with a margin of 0.
_LEAD = bytes([1, 2, 3, 4, 5, 6, 7, 11]) * 4


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and calibration, small enough to travel with each task."""

    ordinary: bytes
    toxic: bytes
    centre: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]  # the last one is the intercept


def _plain(text: str | None) -> bytes:
    return b" " + b" ".join(_WORD.findall((text or "").encode("utf-8", "replace").lower())) + b" "


def _segments(plain: bytes) -> Counter[bytes]:
    """How often a text uses each segment, up to the counted number."""
    found: Counter[bytes] = Counter()
    for word, n in Counter(plain.split()).items():
        spaced = b" " + word + b" "
        for k in range(_SHORTEST, min(len(spaced), _LONGEST) + 1):
            found[spaced[:k]] += n
    return Counter({s: min(n, _COUNTED) for s, n in found.items()})


def _without_copies(texts: list[bytes]) -> Iterator[bytes]:
    """Texts without the runs of words that an earlier one has, so that copies are no evidence."""
    seen: set[int] = set()
    for text in texts:
        words = text.split()
        runs = [hash(tuple(words[k : k + _COPIED])) for k in range(len(words) - _COPIED + 1)]
        copied = {k + i for k, run in enumerate(runs) if run in seen for i in range(_COPIED)}
        seen.update(runs)
        yield b" ".join(w for k, w in enumerate(words) if k not in copied)


def telling_segments(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Segments typical of toxic texts, the strongest first; none is part of another."""
    uses: Counter[bytes] = Counter()
    texts: Counter[bytes] = Counter()
    for text in _without_copies(toxic):
        own = _segments(text)
        uses.update(own)
        texts.update(own.keys())
    elsewhere = dict.fromkeys((s for s, n in texts.items() if n >= _FEWEST), 0)
    for text in ordinary:
        for s, n in _segments(text).items():
            if s in elsewhere:
                elsewhere[s] += n
    # Among many candidates some are rare strings that met in toxic texts by chance.
    enough, evidence = 2 * log(max(2, len(elsewhere))), {}
    for s, n in elsewhere.items():
        contrast = uses[s] / len(toxic) * max(1, len(ordinary)) / (n + 0.5)
        if contrast >= _CONTRAST and texts[s] * log(contrast) >= enough:
            evidence[s] = uses[s] * log(contrast)
    chosen: list[bytes] = []
    for s in sorted(evidence, key=lambda s: (-evidence[s], -len(s), s)):
        if not any(s in c or c in s for c in chosen):
            chosen.append(s)
    return chosen


def train_dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    """Dictionary contents ``(ordinary, toxic)`` from the plain texts of each class."""
    telling = telling_segments(toxic, ordinary)
    words = Counter(w for text in ordinary for w in set(text.split()))
    stems = [s.strip() for s in telling]
    usual = (w for w in sorted(words, key=lambda w: (-words[w], w)) if not any(s in w for s in stems))
    shared = b" ".join(reversed(list(islice(usual, _SHARED_WORDS))))
    own = b"\0".join(reversed(telling))
    instead = shared[max(0, len(shared) - len(own)) :].rjust(len(own), b"\0")
    end = b" " + shared + b" " + _LEAD
    return instead + end, own + end


def _compressors(model_ordinary: bytes, model_toxic: bytes) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in (model_ordinary, model_toxic):
        settings = zstandard.ZstdCompressionParameters.from_level(
            3,
            source_size=_WINDOW,
            dict_size=len(content),
            min_match=3,
            strategy=zstandard.STRATEGY_BTOPT,
            search_log=6,
            chain_log=17,
            hash_log=17,
            write_content_size=0,
        )
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        made.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary))
    return made


def _reader(model_ordinary: bytes, model_toxic: bytes) -> Callable[[str | None], list[float]]:
    """A function from a text to its features.

    They are the largest margin, the sum of the three largest and the mean margin,
    first of single words and then of windows.
    """
    ordinary, toxic = (c.compress for c in _compressors(model_ordinary, model_toxic))

    def margin(part: bytes) -> int:
        part = _LEAD + part
        return len(ordinary(part)) - len(toxic(part))

    # A word without four bytes in common with the toxic wording gains nothing from it.
    wording = model_toxic[: len(model_toxic) - len(os.path.commonprefix([model_ordinary[::-1], model_toxic[::-1]]))].split(b"\0")
    akin = re.compile(b"|".join(sorted({re.escape(s[k : k + 4]) for s in wording for k in range(len(s) - 3)})) or b"(?!)").search

    @lru_cache(_REMEMBERED)
    def of_word(word: bytes) -> int:
        spaced = b" " + word + b" "
        return margin(spaced) if akin(spaced) else 0

    def features(text: str | None) -> list[float]:
        plain = _plain(text)
        windows, at, last = [], 0, len(plain) - 1
        while at < last:
            end = plain.find(b" ", at + _WINDOW)
            end = last if end < 0 else end
            windows.append(margin(plain[at : end + 1]))
            at = end
        out = []
        for margins in ([of_word(word) for word in plain.split()], windows):
            top = sorted(margins)[-3:] or [0]
            out += [float(top[-1]), float(sum(top)), sum(margins) / max(1, len(margins))]
        return out

    return features


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a lightly penalised logistic regression, by Newton steps that never raise the loss."""
    loss = lambda w: np.logaddexp(0, x @ w).sum() - y @ (x @ w) + 0.05 * w @ w
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        while np.abs(step).max() >= 1e-6 and loss(w + step) > loss(w):
            step /= 2
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(texts: Iterable[str | None], labels: Iterable[int]) -> ToxicityModel:
    """Train dictionaries on two thirds of the documents and calibrate on the rest."""
    texts, y = list(texts), np.array(list(labels), float)
    learn = np.arange(len(y)) % 3 != 0
    pick = lambda k: [_plain(t) for t, own, label in zip(texts, learn, y, strict=True) if own and label == k]
    ordinary, toxic = train_dictionaries(pick(1), pick(0))
    if not y.any():
        return ToxicityModel(ordinary, toxic, (0.0,) * _FEATURES, (1.0,) * _FEATURES, (0.0,) * _FEATURES + (-30.0,))
    features = _reader(ordinary, toxic)
    x = np.array([features(t) for t, own in zip(texts, learn, strict=True) if not own]).reshape(-1, _FEATURES)
    centre, scale = (x.mean(0), x.std(0) + 1e-9) if len(x) else (np.zeros(_FEATURES), np.ones(_FEATURES))
    w = _logistic(np.column_stack([(x - centre) / scale, np.ones(len(x))]), y[~learn])
    return ToxicityModel(ordinary, toxic, tuple(centre), tuple(scale), tuple(w))


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = 6000) -> ToxicityModel:
    """Fit on at most ``most`` of the documents that have a ``toxic`` label."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = ids_and_texts(docs).join(bounded_sample(known, "doc_id", most), "doc_id").orderBy("doc_id").toPandas()
    return fit(sample["text"], sample["toxic"])


def _scorer(model: ToxicityModel) -> Callable[[Iterable[str | None]], np.ndarray]:
    features = _reader(model.ordinary, model.toxic)

    def score(texts: Iterable[str | None]) -> np.ndarray:
        x = np.array([features(t) for t in texts]).reshape(-1, _FEATURES)
        z = ((x - model.centre) / model.scale) @ np.array(model.weights[:-1]) + model.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    return score


def with_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` of every document; a higher score is more likely toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = _scorer(shared.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score(batch["text"])})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return ids_and_texts(docs).mapInPandas(scored, f"doc_id {id_type}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, most: float = 0.5) -> DataFrame:
    """The documents with a score under ``most``, whole and with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(shared.value)
        for batch in batches:
            yield batch.filter(pa.array(score(batch.column("text").to_pylist()) < most))

    return docs.mapInArrow(clean, docs.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that never saw the held-out fifth of the labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    return with_score(docs, fit_on_labels(docs, labels)).select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
