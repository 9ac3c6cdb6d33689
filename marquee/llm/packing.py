"""Best-fit packing of tokenised documents into fixed-length sequences.

A document longer than a sequence is cut into pieces of full length, of which only
the first may be shorter.  Full pieces are sequences of their own; what remains
is one short piece per document at most, to be packed into as few sequences as
possible.

Short pieces are dealt into groups of bounded size, and each group is packed by
best-fit decreasing.  Dual-feasible functions give a lower bound on the sequences
that a group needs, and that all open pieces need together.  A group that meets its own
bound and takes no more than its share of the common one is certified: all its
sequences but the emptiest are done.  The other groups keep their full sequences only.
What is open is dealt into new and larger groups and packed again, until one group
holds it all or a round of the largest groups gains nothing.

Only piece lengths, ids and check sums travel; texts and tokens never do.
Defined results for odd rows: null and empty texts are just the end token; rows
repeated under one id are packed as separate documents; an empty table gives no
sequences; other columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from math import ceil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.encoder import worker_encoder
from marquee.llm.tables import ids_and_texts, read_table, saved

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_DOUBLINGS = 4  # rounds after which groups grow no more
_PLACED = f"{PIECE}, sequence_id long, offset long, settled boolean, spare long"


def cut_pieces(ids: bytes, capacity: int) -> list[tuple[int, int, int, int]]:
    """``(piece, start, length, crc32)`` of a document's 32-bit ids; only the first may be short."""
    size = len(ids) // 4
    first = size % capacity or min(size, capacity)
    starts = [0, *range(first, size, capacity)]
    ends = [*starts[1:], size]
    return [(k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(starts, ends, strict=True))]


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of every document, its end token included."""
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = np.array([end_id], "<u4").tobytes()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts = encoder.encode(part.column(1).to_pylist())
                rows = [(doc, *piece) for doc, ids in enumerate(texts) for piece in cut_pieces(ids + end, capacity)]
                doc, piece, start, length, check = zip(*rows, strict=True)
                columns = [part.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, check))]
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return ids_and_texts(docs).mapInArrow(tokenise, PIECE)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that pieces of these lengths need at least, by dual-feasible functions."""
    return bound_of_counts(np.bincount(lengths, minlength=capacity + 1))


def bound_of_counts(count: np.ndarray) -> int:
    """The same for ``count[length]`` pieces of each length up to the capacity."""
    capacity = len(count) - 1
    size = np.arange(capacity + 1)
    total, number = np.cumsum(count * size), np.cumsum(count)
    best = ceil(int(total[-1]) / capacity)
    for small in range(1, capacity // 2 + 1):
        # Pieces over capacity - small fill a sequence, those below small count nothing.
        middle = int(total[capacity - small] - total[small - 1])
        best = max(best, int(number[-1] - number[capacity - small]) + ceil(middle / capacity))
    for k in range(1, 40):
        steps = (k + 1) * size
        value = np.where(steps % capacity == 0, size * k, steps // capacity * capacity)
        best = max(best, ceil(int((count * value).sum()) / (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(sequence, offset)`` of each piece and the length used of each sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when a sequence has exactly r tokens left
    used: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            left = need + (fitting & -fitting).bit_length() - 1
            k = room[left].pop()
            if not room[left]:
                rooms ^= 1 << left
        else:
            left, k = capacity, len(used)
            used.append(0)
        sequence[i], offset[i] = k, used[k]
        used[k] += need
        if left > need:
            room[left - need].append(k)
            rooms |= 1 << (left - need)
    return sequence, offset, np.array(used, np.int64)


def pack(pieces: DataFrame, capacity: int, group_rows: int = 20_000) -> DataFrame:
    """``pieces`` with the sequence and the offset in it at which each lies."""
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    done, open_, number, gap = [full], pieces.where(F.col("length") < capacity), 0, 0
    while rows := open_.groupBy("length").count().collect():  # one row per length
        counts = np.zeros(capacity + 1, np.int64)
        counts[[r[0] for r in rows]] = [r[1] for r in rows]
        groups = ceil(int(counts.sum()) / (group_rows << min(number, _DOUBLINGS)))
        needed = bound_of_counts(counts) / int((counts * np.arange(capacity + 1)).sum())

        def place(key: tuple[int, int], part: pd.DataFrame) -> pd.DataFrame:
            lengths = part["length"].to_numpy()
            sequence, offset, used = best_fit_decreasing(lengths, capacity)
            spare = len(used) - lower_bound(lengths, capacity)
            done = spare == 0 and len(used) <= ceil(needed * int(lengths.sum()))
            part["sequence_id"] = (((int(key[0]) << 24) + int(key[1])) << 32) + sequence
            part["offset"] = offset
            part["settled"] = (used[sequence] == capacity) | (done & (sequence != used.argmin()))
            part["spare"] = np.where(np.arange(len(part)) == 0, spare, 0)
            return part.drop(columns=["round", "group"]).astype({"doc_id": "Int64"})

        group = F.pmod(F.xxhash64("doc_id", "ids_crc32", F.lit(number)), F.lit(groups))
        dealt = open_.withColumns({"round": F.lit(number), "group": group})
        placed = saved(dealt.groupBy("round", "group").applyInPandas(place, _PLACED), "packed")
        spare = placed.agg(F.sum("spare")).first()[0]
        result = placed.drop("settled", "spare")
        if spare == 0 and placed.where("NOT settled").isEmpty() or groups == 1 or number > _DOUBLINGS and spare >= gap:
            return _all([*done, result])
        done.append(placed.where("settled").drop("settled", "spare"))
        open_ = placed.where("NOT settled").select(*pieces.columns)
        number, gap = number + 1, spare
    return _all(done)


def _all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def packed(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``capacity`` tokens."""
    return pack(saved(tokenised_pieces(docs, tokenizer_file, end_id, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place; the vocabulary lies in ``TOKENIZER_DIR``."""
    return packed(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
