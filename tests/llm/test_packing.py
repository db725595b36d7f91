"""Packing is a round trip: the pieces of a document hold its tokens, each once."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirelens.llm import packing

SCHEMA = "doc_id long, text string, source string, share string, start long"


def texts():
    r = random.Random(3)
    odd = ["", None, " ", "a  b \n\n c", "\x1c x\x85\xa0 y   z ", "don't  we'll", "<|endoftext|> x", "é" * 50, "　 word", "a" * 3000]
    words = ["the", "of", "Überraschung", "naïve", "42", "it's", "...", "\n", "\n\n ", "\t", " ", "word,word"]
    return odd + [" ".join(r.choices(words, k=r.choice([5, 300, 4000]))) for _ in range(60)]


def reference():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return lambda text: t.encode(text or "", add_special_tokens=False).ids + [1]


def test_pieces_rebuild_every_document(spark):
    docs = [(i, t, f"s{i % 3}" if i % 7 else None, "x", 0) for i, t in enumerate(texts())]
    rows = packing.pack(spark.createDataFrame(docs, SCHEMA).repartition(3)).collect()
    ids, pieces, sequences = reference(), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text, source, *_ in docs:
        want, at = ids(text), 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            part = np.array(want[at : at + p.length], dtype="<u4").tobytes()
            assert (p.start, p.ids_crc32, p.doc_tokens, p.source) == (at, zlib.crc32(part), len(want), source)
            at += p.length
        assert at == len(want)
    for s in sequences.values():
        at = 0
        for p in sorted(s, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048 and at & (at - 1) == 0


SHARES = {"a": 0.6, "b": 0.3, "c": 0.1}


def queued(n, owed=0.0, size=50):
    queues = packing.SourceQueues()
    for k in range(n):
        source = "abc"[0 if k % 10 < 6 else 1 if k % 10 < 9 else 2]
        queues.put(packing.Document(k, source, b"\0" * 4 * size), SHARES[source], owed if source == "c" else 0.0)
    return queues


def mix(queues, size=2048):
    got = Counter()
    for d, _, length in queues.window(size):
        got[d.source] += length
    assert got.total() == size
    return got


def test_every_window_has_the_shares():
    for size in (50, 20_000):  # also where a document is longer than its source's part of many windows
        queues = queued(3000 if size == 50 else 40, size=size)
        for _ in range(40):
            got = mix(queues)
            assert all(abs(got[s] - share * 2048) <= 3 for s, share in SHARES.items())


def test_deficits_are_made_up():
    queues = queued(30_000, owed=5000.0)
    got = [mix(queues)["c"] for _ in range(200)]
    assert got[0] > 1.5 * 204.8 and max(got) <= 2.2 * 204.8 and abs(got[-1] - 204.8) < 5
    assert sum(got) - 200 * 204.8 == pytest.approx(5000, rel=0.15)


def test_documents_table_is_mixed(spark):
    """The tokens that would have to change source for every window to meet the target."""
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    rows = packing.pack(docs).groupBy("sequence_id", "source").agg(packing.F.sum("length").alias("n")).toPandas()
    table = rows.fillna({"source": ""}).pivot(index="sequence_id", columns="source", values="n").fillna(0).to_numpy()
    target = np.outer(table.sum(axis=1), table.sum(axis=0) / table.sum())
    moved = np.abs(table - target).sum() / 2 / table.sum()
    assert moved < 0.1, moved


def test_deficits_carry_over_partitions(spark):
    docs = [(i, "word " * 100, "a" if i < 50 else "b", "", 0) for i in range(100)]
    parts = packing.F.when(packing.F.col("doc_id") < 50, 0).otherwise(1)
    supply = packing._supply(spark.createDataFrame(docs, SCHEMA).withColumn("part", parts))
    owed = {(r.part, r.of): r.owed for r in supply.collect()}
    assert owed[0, "a"] == 0 and owed[1, "b"] == pytest.approx(50 * 126 / 2)


def test_sources_stored_apart_are_mixed(spark):
    docs = [(i, f"word {i} " * 40, "abcd"[i // 3000], "", 0) for i in range(12000)]
    stored = spark.createDataFrame(docs, SCHEMA).coalesce(1).repartitionByRange(4, "doc_id")
    full = defaultdict(Counter)
    for r in packing.pack(stored).collect():
        full[r.sequence_id][r.source] += r.length
    full = [s for s in full.values() if sum(s.values()) == 2048]
    mixed = [s for s in full if all(s[x] / 2048 == pytest.approx(0.25, abs=0.1) for x in "abcd")]
    assert len(mixed) / len(full) > 0.9


def test_repeated_rows_and_empty_table(spark):
    docs = [(1, "same text", "s", "", 0)] * 3 + [(None, "x", "s", "", 0)]
    assert Counter(r.doc_id for r in packing.pack(spark.createDataFrame(docs, SCHEMA).coalesce(1)).collect()).keys() == {1, None}
    assert packing.pack(spark.createDataFrame([], SCHEMA)).count() == 0
