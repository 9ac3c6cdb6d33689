"""Token ids, token files and packing: exact round trips."""

from __future__ import annotations

import os
import resource
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from rows import ODD_TEXTS, odd_table, prose, table
from tokenizers import Tokenizer

from marquee.llm import encoder, packing, token_files
from marquee.llm.tables import saved

TEXTS = [*ODD_TEXTS, prose(1, 3000), "a  b", " x", "x ", "a   b\n", "a \n b", "It's <|endoftext|> 's  ", "éa ́b", prose(2, 500)]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_of(name, text):
    return Tokenizer.from_file(vocabulary(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("cached", [500_000, 5])
def test_ids_equal_those_of_whole_texts(name, cached, monkeypatch):
    monkeypatch.setattr(encoder, "CACHED_WORDS", cached)
    own = encoder.TextEncoder.from_file(vocabulary(name))
    for texts in (TEXTS[:9], TEXTS[9:]):
        assert [np.frombuffer(b, "<u4").tolist() for b in own.encode(texts)] == [ids_of(name, t) for t in texts]


def test_tasks_of_a_worker_share_one_encoder(spark):
    text = open(vocabulary("byte_bpe_50k.json"), encoding="utf-8").read()
    assert encoder.worker_encoder(text) is encoder.worker_encoder("".join([text[:9], text[9:]]))
    shared = spark.sparkContext.broadcast(text)

    def peak(batches):
        for batch in batches:
            encoder.worker_encoder(shared.value).encode(list(batch["text"]))
            yield batch[["doc_id"]].assign(worker=os.getpid(), mb=resource.getrusage(resource.RUSAGE_SELF).ru_maxrss / 1024)

    texts = table(spark, [prose(k, 200) for k in range(600)]).select("doc_id", "text").repartition(200)
    rows = texts.mapInPandas(peak, "doc_id long, worker long, mb double").collect()
    for worker in {r.worker for r in rows}:
        own = [r.mb for r in rows if r.worker == worker]
        assert max(own) - min(own) < 100


def test_files_are_read_back_by_many_tasks(spark, scratch):
    name, files = vocabulary("word_bpe_49k.json"), None
    for k in range(5):
        more = token_files.write_token_files(table(spark, [prose(k, 5)] * 3, 10 * k), f"{scratch}/many-files", name)
        more = more.withColumn("place", F.col("place") + k)
        files = files.union(more) if files else more
    back = token_files.read_token_files(files).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in back}) == 5
    starts = {r.doc_id: r.start for r in back}
    assert sorted(starts, key=starts.get) == sorted(starts) and len(starts) == 15


def test_files_give_back_every_id(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_IDS", 1000)
    name = "word_bpe_49k.json"
    files = token_files.write_token_files(table(spark, TEXTS), f"{scratch}/token-files", vocabulary(name))
    start = 0
    for row, text in zip(sorted(token_files.read_token_files(files).collect(), key=lambda r: r.doc_id), TEXTS, strict=True):
        ids = np.array([*ids_of(name, text), 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_one_document_is_read_alone_and_damage_is_found(tmp_path):
    path = tmp_path / "one.bin"
    with path.open("wb") as stream:
        writer = token_files.TokenFileWriter(stream, 2)
        for key in (3, 8, None):
            writer.add(key, np.full(50, key or 1, np.uint32))
        writer.close()
    own = token_files.TokenFile(f"file:{path}")
    assert own.doc_ids == [3, 8, None] and own.read(1).tolist() == [8] * 50
    # Deliberately corrupted: the first frame only.
    data = bytearray(path.read_bytes())
    data[8] ^= 0xFF
    path.write_bytes(data)
    own = token_files.TokenFile(f"file:{path}")
    assert own.read(1).tolist() == [8] * 50
    with pytest.raises((ValueError, zstandard.ZstdError)):
        own.read(0)


def test_packing_keeps_every_token(spark):
    name, capacity = "byte_bpe_50k.json", 64
    pieces = packing.packed(table(spark, TEXTS), vocabulary(name), 2, capacity).collect()
    for key, text in enumerate(TEXTS, 1):
        own, at = sorted((p for p in pieces if p.doc_id == key), key=lambda p: p.piece), 0
        ids = np.array([*ids_of(name, text), 2], "<u4")
        for k, p in enumerate(own):
            assert (p.piece, p.start) == (k, at) and (k == 0 or p.length == capacity)
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= capacity


def test_bounds_and_groups(spark):
    assert packing.lower_bound(np.array([6, 6, 6]), 10) == 3
    assert packing.lower_bound(np.array([5, 5, 4, 3, 3]), 10) == 2
    assert packing.lower_bound(np.array([4] * 6), 10) == 3
    lengths = np.random.Generator(np.random.PCG64(1)).integers(1, 100, 3000)
    rows = [(int(k), 0, 0, int(n), 0) for k, n in enumerate(lengths)]
    placed = packing.pack(spark.createDataFrame(rows, packing.PIECE), 100, group_rows=200)
    assert placed.count() == len(rows)
    best = packing.lower_bound(lengths, 100)
    assert best <= placed.select("sequence_id").distinct().count() <= best * 1.02


def test_groups_that_meet_their_bound_are_done(spark, monkeypatch):
    # No two pieces fit together, so the sequences stay 40 % empty and yet are as few as can be.
    rounds = []

    def recorded(df, name):
        rounds.append(saved(df, name))
        return rounds[-1]

    monkeypatch.setattr(packing, "saved", recorded)
    pieces = spark.createDataFrame([(k, 0, 0, 60, 0) for k in range(2000)], packing.PIECE)
    assert packing.pack(pieces, 100, group_rows=200).select("sequence_id").distinct().count() == 2000
    assert [r.count() for r in rounds] == [2000, 10]


def test_odd_and_empty_tables(spark, scratch):
    odd = odd_table(spark)
    for rows, count in ((odd, odd.count()), (odd.limit(0), 0)):
        files = token_files.write_token_files(rows, f"{scratch}/odd-{count}", vocabulary("word_bpe_49k.json"))
        assert token_files.read_token_files(files).count() == count
        assert packing.packed(rows, vocabulary("byte_bpe_50k.json")).where("piece = 0").count() == count
