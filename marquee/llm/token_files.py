"""Token ids in seekable zstandard files.

A file holds the documents of one range of ids, in ascending order.  Every
document is an independent zstandard frame (a very long one is several), so a
reader decompresses only what it asks for.  After the frames follow

* a skippable frame with the documents' ids and their numbers of frames, and
* a skippable frame with the seek table in the public seekable format: compressed
  size, size and XXH64 check sum (its low 32 bits) of each frame.

Ids are little-endian unsigned integers of two bytes, or four for vocabularies
over 65,536.  Tasks write each file under a name of their own attempt; the returned
table of files names the finished ones, so a file left by a lost executor is
never read.

Defined results for odd rows: a null or empty text is just the end token; rows that
share an id are written next to each other, ordered by text; rows without an id
come first; an empty table makes no files.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.encoder import worker_encoder
from marquee.llm.tables import ids_and_texts, read_table, saved
from marquee.sources.storage import ensure_checkpoint_dir, fresh_name

_INDEX_MAGIC, _TABLE_MAGIC, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
FRAME_IDS = 1 << 20
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])
_DOCUMENT = np.dtype([("known", "u1"), ("doc_id", "<i8"), ("frames", "<u4")])


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/*(?=/)", "file://", uri))


def _check(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes one file; use ``add`` for each document in order, then ``close``."""

    def __init__(self, stream, width: int):
        self._stream, self._width = stream, width
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._frames: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        narrow = ids.astype(f"<u{self._width}")
        starts = range(0, max(1, len(narrow)), FRAME_IDS)
        for at in starts:
            data = narrow[at : at + FRAME_IDS].tobytes()
            packed = self._compressor.compress(data)
            self._stream.write(packed)
            self._frames.append((len(packed), len(data), _check(data)))
        self._documents.append((doc_id is not None, doc_id or 0, len(starts)))

    def close(self) -> None:
        index = struct.pack("<B", self._width) + self._compressor.compress(np.array(self._documents, _DOCUMENT).tobytes())
        self._stream.write(struct.pack("<II", _INDEX_MAGIC, len(index)) + index)
        self._frames.append((len(index) + 8, 0, _check(b"")))
        table = np.array(self._frames, _ENTRY).tobytes() + struct.pack("<IBI", len(self._frames), 0x80, _SEEKABLE)
        self._stream.write(struct.pack("<II", _TABLE_MAGIC, len(table)) + table)
        self._stream.close()


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, uri: str):
        system, path = _open(uri)
        self._file = system.open_input_file(path)
        end = self._file.size()
        count, _, magic = struct.unpack("<IBI", self._file.read_at(9, end - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        self._frames = np.frombuffer(self._file.read_at(12 * count, end - 9 - 12 * count), _ENTRY)
        self._starts = np.concatenate([[0], np.cumsum(self._frames["packed"], dtype=np.int64)])
        index = self._file.read_at(int(self._frames["packed"][-1]) - 8, int(self._starts[-2]) + 8)
        self._width = index[0]
        self._decompressor = zstandard.ZstdDecompressor()
        self._documents = np.frombuffer(self._decompressor.decompress(index[1:]), _DOCUMENT)
        self._first = np.concatenate([[0], np.cumsum(self._documents["frames"], dtype=np.int64)])
        self.doc_ids = [int(d["doc_id"]) if d["known"] else None for d in self._documents]

    def read(self, position: int) -> np.ndarray:
        """The ids of the document at ``position``; only its frames are read and decompressed."""
        parts = []
        for k in range(int(self._first[position]), int(self._first[position + 1])):
            frame = self._frames[k]
            data = self._decompressor.decompress(self._file.read_at(int(frame["packed"]), int(self._starts[k])))
            if len(data) != frame["size"] or _check(data) != frame["check"]:
                raise ValueError(f"frame {k} is damaged")
            parts.append(np.frombuffer(data, f"<u{self._width}"))
        return np.concatenate(parts).astype("<u4")

    def close(self) -> None:
        self._file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Write ``docs`` to ``folder``; returns ``(file, place, n_docs, n_tokens)`` per file, in order of ``place``."""
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer, n_docs, n_tokens = None, None, 0, 0
        place = TaskContext.get().partitionId()
        uri = f"{folder}/tokens-{place:06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                if writer is None:
                    system, path = _open(uri)
                    system.create_dir(os.path.dirname(path), recursive=True)
                    encoder = worker_encoder(shared.value)
                    writer = TokenFileWriter(system.open_output_stream(path, compression=None), 2 if encoder.size <= 1 << 16 else 4)
                for doc, ids in zip(part["doc_id"], encoder.encode(list(part["text"])), strict=True):
                    tokens = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))
                    writer.add(None if pd.isna(doc) else int(doc), tokens)
                    n_docs, n_tokens = n_docs + 1, n_tokens + len(tokens)
        if writer is not None:
            writer.close()
            yield pd.DataFrame({"file": [uri], "place": [place], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    ordered = ids_and_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return saved(ordered.mapInPandas(write, "file string, place long, n_docs long, n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, read back from the files."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, start in zip(batch["file"], batch["start"], strict=True):
                tokens, rows = TokenFile(uri), []
                for position, doc in enumerate(tokens.doc_ids):
                    ids = tokens.read(position)
                    rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
                tokens.close()
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})

    # One row per file: the running total is over the list of files, not over documents.
    before = F.sum("n_tokens").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("start"))
    # With its number given, Spark does not merge the tasks, small as the list of files is.
    spread = placed.repartitionByRange(max(1, files.count()), "file")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and describe each from what the files hold."""
    target = f"{ensure_checkpoint_dir(spark)}/{fresh_name('tokens')}"
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(read_table(spark, folder, "documents"), target, vocabulary))
