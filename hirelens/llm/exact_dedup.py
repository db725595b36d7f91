"""Exact duplicates by a live index of text digests.

Two texts are equal when they are identical after deleting ASCII white space.
Their SHA-256 digests live in an index of buckets. Each bucket has a cuckoo
filter, which answers "surely new" for most digests, and the stored digests,
against which every hit is verified. Digests can be inserted and deleted; a
filter that overflows is rebuilt at twice the size from the stored digests.

Each task first folds its own rows, so a text that makes up a third of the
corpus reaches its bucket as one row per task rather than one per copy.

Null texts count as empty, empty texts are equal to each other, rows with equal
texts and ids count as copies of which one stays, an empty table gives an empty
result, and columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.shared import WHITE_SPACE, keep_rows, read_table, text_key, written
from hirelens.shipping import ship_package

DIGESTS_PER_BUCKET = 100_000
FOLD_AT = 200_000  # digests a task holds before it hands its partial groups on

INDEX_SCHEMA = "digest binary, copies long, n_chars long, doc_id long, row_id long"
HELD, REMOVED, INSERTED = 0, 1, 2  # the order in which a bucket applies rows


class CuckooFilter:
    """Set of 64-bit keys as 16-bit tags in places of four; may give false hits, never false misses."""

    MAX_KICKS = 200

    def __init__(self, capacity: int):
        self.n = 1 << max(4, int(capacity / 3.4)).bit_length()
        self.slots = array("H", bytes(8 * self.n))

    def _other(self, place: int, tag: int) -> int:
        return place ^ (tag * 0x5BD1E995 % self.n)

    def _places(self, key: int) -> tuple[int, int, int]:
        tag, first = (key >> 48) % 65535 + 1, key % self.n
        return tag, first, self._other(first, tag)

    def _swap(self, place: int, old: int, new: int) -> bool:
        """Put ``new`` where ``old`` is in ``place``, if it is there."""
        try:
            self.slots[self.slots.index(old, 4 * place, 4 * place + 4)] = new
        except ValueError:
            return False
        return True

    def __contains__(self, key: int) -> bool:
        tag, a, b = self._places(key)
        return tag in self.slots[4 * a : 4 * a + 4] or tag in self.slots[4 * b : 4 * b + 4]

    def insert(self, key: int) -> bool:
        """False when no place was found; the filter must then be rebuilt."""
        tag, place, other = self._places(key)
        if self._swap(other, 0, tag):
            return True
        for kick in range(self.MAX_KICKS):
            if self._swap(place, 0, tag):
                return True
            at = 4 * place + kick % 4
            self.slots[at], tag = tag, self.slots[at]
            place = self._other(place, tag)
        return False

    def delete(self, key: int) -> None:
        """Remove a key that was inserted."""
        tag, a, b = self._places(key)
        if not self._swap(a, tag, 0):
            self._swap(b, tag, 0)


class LiveDigests:
    """One bucket of the index: the filter, and the stored digest groups that confirm its hits."""

    def __init__(self, capacity: int = 64):
        self.filter = CuckooFilter(capacity)
        self.stored: dict[bytes, tuple] = {}

    @staticmethod
    def _key(digest: bytes) -> int:
        return int.from_bytes(digest[8:16], "little")

    def holds(self, digest: bytes) -> bool:
        return self._key(digest) in self.filter and digest in self.stored

    def insert(self, digest: bytes, copies: int, best: tuple) -> None:
        """Add ``copies`` texts; ``best`` = (-n_chars, doc_id is null, doc_id, row_id), the smallest stays."""
        if self.holds(digest):
            n, held = self.stored[digest]
            self.stored[digest] = (n + copies, min(held, best))
            return
        self.stored[digest] = (copies, best)
        if not self.filter.insert(self._key(digest)):
            self._resize()

    def delete(self, digest: bytes) -> None:
        if self.holds(digest):
            del self.stored[digest]
            self.filter.delete(self._key(digest))

    def _resize(self) -> None:
        size = int(3.5 * self.filter.n)
        while True:
            self.filter = CuckooFilter(size)
            if all(self.filter.insert(self._key(d)) for d in self.stored):
                return
            size *= 2

    def rows(self) -> pd.DataFrame:
        rows = [(d, n, -b[0], None if b[1] else b[2], b[3]) for d, (n, b) in self.stored.items()]
        out = pd.DataFrame(rows, columns=["digest", "copies", "n_chars", "doc_id", "row_id"])
        return out.astype({"copies": "int64", "n_chars": "int64", "doc_id": "Int64", "row_id": "int64"})


def _insert_all(index: LiveDigests, rows: pd.DataFrame) -> None:
    none = rows["doc_id"].isna()
    ids = rows["doc_id"].astype("Int64").fillna(0)
    for digest, copies, chars, missing, doc_id, row_id in zip(
        rows["digest"], rows["copies"], rows["n_chars"], none, ids, rows["row_id"]
    ):
        index.insert(bytes(digest), copies, (-chars, missing, doc_id, row_id))


def _fold_task(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    index = LiveDigests()
    for rows in batches:
        _insert_all(index, rows)
        if len(index.stored) >= FOLD_AT:
            yield index.rows()
            index = LiveDigests()
    yield index.rows()


def _fold_bucket(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    index = LiveDigests()
    for rows in batches:
        for step, part in rows.groupby("step", sort=True):
            if step == REMOVED:
                for digest in part["digest"]:
                    index.delete(bytes(digest))
            else:
                _insert_all(index, part)
    yield index.rows()


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, digest, n_chars, row_id) of every row, written once: row_id must not change."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_key().alias("text_key"),
        F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, "").cast("binary"), 256)).alias("digest"),
        F.char_length(text).cast("long").alias("n_chars"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    return written(rows, "text_digests")


def update_index(inserted: DataFrame, index: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """The index after deleting the digests of ``removed`` and inserting the rows of ``inserted``.

    ``inserted`` comes from ``digests``; ``index`` is an earlier result. A
    deleted digest leaves with all its copies. One row per live digest:
    digest, copies, and the n_chars, doc_id and row_id of the row that stays.
    """
    spark = inserted.sparkSession
    ship_package(spark)
    rows = inserted.withColumn("copies", F.lit(1).cast("long")).select("digest", "copies", "n_chars", "doc_id", "row_id")
    steps = rows.mapInPandas(_fold_task, INDEX_SCHEMA).withColumn("step", F.lit(INSERTED))
    if index is not None:
        steps = steps.unionByName(index.withColumn("step", F.lit(HELD)))
    if removed is not None:
        gone = removed.select("digest", *(F.lit(0).cast("long").alias(c) for c in ("copies", "n_chars", "doc_id", "row_id")))
        steps = steps.unionByName(gone.withColumn("step", F.lit(REMOVED)))
    known = inserted.count() + (index.count() if index is not None else 0)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), known // DIGESTS_PER_BUCKET)
    return steps.repartition(buckets, "digest").sortWithinPartitions("step").mapInPandas(_fold_bucket, INDEX_SCHEMA)


def group_rows(rows: DataFrame) -> DataFrame:
    """Each row of ``digests`` with keep_id, group_size and kept.

    Only digests with copies are joined back. Both sides are plain tables, so
    a digest shared by very many rows is split over tasks.
    """
    index = written(update_index(rows).where("copies > 1"), "digest_groups")
    groups = index.select("digest", "copies", F.col("doc_id").alias("best_id"), F.col("row_id").alias("best_row"))
    alone = F.col("copies").isNull()
    return rows.join(groups, "digest", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row_id") == F.col("best_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts: the longest, then the smallest doc_id."""
    return keep_rows(docs, group_rows(digests(docs)))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays for it, its group's size and its digest."""
    return group_rows(digests(read_table(spark, root, "documents"))).drop("text_key")
