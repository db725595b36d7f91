"""Packing documents into training sequences with a controlled mixture.

Documents are first dealt out by a hash, to tasks and to places within a task, so
that every task reads all sources in about their shares, however they are stored.
Each task tokenizes its documents into one queue per source. Deficit round-robin
gives every source its target share of each window, as one run of tokens that
goes on where the source's last run ended; documents are cut there. What a source
is owed or has had too much is made up over the next windows, and carries over
from one partition to the next: before the texts are read, the sources' sizes per
partition are summed, which gives each partition the deficits its predecessors
leave. Where a source runs out, the others fill its place in proportion.

The tokens that remain when a task ends fill windows of power-of-two length, so
no padding is needed.

Null texts are empty, and an empty text is one end token. A null source is a
source of its own. Rows that repeat are packed as often as they occur. An empty
table gives an empty result; columns other than doc_id, text and source are ignored.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.shared import read_table, running_total, written
from hirelens.shipping import ship_package

WINDOW = 2048
END_ID = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
QUEUED_TOKENS = 1_000_000  # tokens a task looks ahead, so that all sources are there to choose from
MADE_UP_OVER = 16  # windows over which a source's deficit is made up
LEVEL = 1 - 1 / MADE_UP_OVER  # with the share a window adds to what is owed: 1 for a source that is owed no more
LEAST_SHARE = 1e-12
ID_BYTES = 4

PIECE_SCHEMA = (
    "doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)

# Unicode white space, as the vocabulary's own splitting rule sees it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word before a single final stop or comma, else a run without white space, else white space.
_CHUNK = re.compile(
    rf" ?[^{_SPACE}.,]++(?=[.,](?:[{_SPACE}]|\Z))(?<=[^\W_])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ChunkIds(dict):
    """Token ids (little-endian 32-bit) by chunk of text.

    The vocabulary never merges across a chunk's borders, so a text's ids are its
    chunks' ids in a row, and frequent words are tokenized once per task. Control
    strings inside texts are plain text.
    """

    MOST = 300_000
    LONGEST = 64

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encode = tiktoken.Encoding("ranks", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self.encode(chunk), dtype="<u4").tobytes()
        if len(chunk) <= self.LONGEST:
            if len(self) >= self.MOST:
                self.clear()
            self[chunk] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _CHUNK.findall(text)))


@dataclass
class Document:
    """A tokenized document, of which ``used`` tokens are packed."""

    doc_id: int | None
    source: str | None
    ids: bytes
    used: int = 0

    def __post_init__(self):
        self.size = len(self.ids) // ID_BYTES


class SourceQueues:
    """Documents waiting per source, and what each source is owed in tokens."""

    def __init__(self):
        self.waiting: dict[str | None, deque[Document]] = {}
        self.left: Counter[str | None] = Counter()  # tokens waiting
        self.tokens = 0
        self.share: dict[str | None, float] = {}
        self.owed: dict[str | None, float] = {}

    def put(self, document: Document, share: float, owed: float) -> None:
        source = document.source
        if source not in self.share:
            self.share[source], self.owed[source], self.waiting[source] = max(share, LEAST_SHARE), owed, deque()
        self.waiting[source].append(document)
        self.left[source] += document.size
        self.tokens += document.size

    def _run(self, source: str | None, tokens: int) -> Iterator[tuple[Document, int, int]]:
        """The source's next ``tokens`` tokens as (document, start, length)."""
        self.left[source] -= tokens
        queue = self.waiting[source]
        while tokens:
            document = queue[0]
            length = min(tokens, document.size - document.used)
            yield document, document.used, length
            document.used += length
            tokens -= length
            if document.used == document.size:
                queue.popleft()

    def window(self, size: int) -> Iterator[tuple[Document, int, int]]:
        """Take ``size`` tokens, of each source its share and a part of what it is owed."""
        for source, share in self.share.items():
            self.owed[source] += share * size
        taken = dict.fromkeys(self.share, 0)
        room = size
        self.tokens -= size
        while room:
            open_ = [s for s, n in self.left.items() if n > taken[s]]
            parts = [self.share[s] * min(2.0, max(0.5, self.owed[s] / (self.share[s] * size * MADE_UP_OVER) + LEVEL)) for s in open_]
            ends = list(accumulate(parts))
            begin, free = 0, room
            for s, end in zip(open_, ends):
                end = round(free * (end / ends[-1]))
                tokens = min(end - begin, self.left[s] - taken[s])
                taken[s] += tokens
                room, begin = room - tokens, end
        for s, tokens in taken.items():
            self.owed[s] -= tokens
            yield from self._run(s, tokens)


class Pieces:
    """Rows of PIECE_SCHEMA, held by column: there are many, and each is small."""

    NUMBERS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

    def __init__(self):
        self.numbers, self.sources, self.no_id = array("q"), [], []

    def add(self, d: Document, start: int, length: int, sequence: int, offset: int) -> None:
        part = memoryview(d.ids)[start * ID_BYTES : (start + length) * ID_BYTES]
        if d.doc_id is None:
            self.no_id.append(len(self.sources))
        self.sources.append(d.source)
        self.numbers.extend((d.doc_id or 0, start, length, zlib.crc32(part), d.size, sequence, offset))

    def take(self) -> pd.DataFrame:
        table = np.array(self.numbers, dtype=np.int64).reshape(-1, len(self.NUMBERS))
        out = pd.DataFrame(table, columns=self.NUMBERS)
        if self.no_id:
            out["doc_id"] = out["doc_id"].astype("Int64")
            out.loc[self.no_id, "doc_id"] = pd.NA
        out.insert(1, "source", pd.Series(self.sources, dtype=object))
        self.__init__()
        return out


def _dealt(docs: DataFrame, parts: int) -> DataFrame:
    """``docs`` with the partition (``part``) each row is to go to, and its place there."""
    place = F.xxhash64("doc_id", "text", "source")
    return docs.withColumns({"place": place, "part": F.pmod(place, F.lit(parts)).cast("int")})


def _supply(docs: DataFrame) -> DataFrame:
    """Share of all tokens and deficit at the start, for each ``part`` and source in it.

    Sizes are estimated as a quarter of the bytes; they only steer the mixture.
    """
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) / 4 + 1)
    parts = written(docs.groupBy("part", F.coalesce("source", F.lit("")).alias("of")).agg(size.alias("size")), "pack_supply")
    whole = parts.agg(F.sum("size")).first()[0] or 1.0
    shares = parts.groupBy("of").agg((F.sum("size") / F.lit(whole)).alias("share"))
    totals = running_total(parts.groupBy("part").agg(F.sum("size").alias("part_size")), [], "part", "part_size", "all_before")
    own = running_total(parts, ["of"], "part", "size", "own_before")
    owed = F.col("share") * F.col("all_before") - F.col("own_before")
    return written(own.join(shares, "of").join(totals, "part").select("part", "of", "share", owed.alias("owed")), "pack_supply")


def pack(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: where it starts there, and its sequence and offset.

    ``tokenizer_file`` is read by every executor; by default it is
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names there.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = ChunkIds(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        queues, sequence, pieces = SourceQueues(), TaskContext.get().partitionId() << 32, Pieces()

        def pack_window(size: int) -> None:
            nonlocal sequence
            offset = 0
            for d, start, length in queues.window(size):
                pieces.add(d, start, length, sequence, offset)
                offset += length
            sequence += 1

        for batch in batches:
            none = batch["doc_id"].isna()
            for doc_id, missing, source, text, share, owed in zip(
                batch["doc_id"], none, batch["source"], batch["text"], batch["share"], batch["owed"]
            ):
                queues.put(Document(None if missing else int(doc_id), source, ids.of(text) + end), share, owed)
                while queues.tokens > QUEUED_TOKENS:
                    pack_window(window)
            if pieces.sources:
                yield pieces.take()
        while left := queues.tokens:
            pack_window(window if left >= window else 1 << (left.bit_length() - 1))
        yield pieces.take()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.coalesce("text", F.lit("")).alias("text"))
    parts = max(1, texts.rdd.getNumPartitions())
    texts = _dealt(texts, parts)
    placed = texts.withColumn("of", F.coalesce("source", F.lit(""))).join(_supply(texts), ["part", "of"], "left")
    placed = placed.repartitionById(parts, "part").sortWithinPartitions("place").select(
        "doc_id", "source", "text", F.coalesce("share", F.lit(0.0)).alias("share"), F.coalesce("owed", F.lit(0.0)).alias("owed")
    )
    return placed.mapInPandas(run, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document, packed into sequences of at most 2048 tokens."""
    return pack(read_table(spark, root, "documents"))
