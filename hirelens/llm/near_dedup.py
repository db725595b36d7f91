"""Near duplicates by SimHash fingerprints and multi-index hashing.

A text's 64-bit fingerprint has a bit set where over half of its shingles'
XXH64 hashes have it set. Fingerprints are linked when they differ in at most
``max_bits`` bits, and linked documents form a component.

Links are found by multi-index hashing. A fingerprint is cut into so many
segments that two within ``max_bits`` differ in at most one bit of some segment.
A table holds every fingerprint under each of its segments; each segment is
varied in up to one bit, the matches are fetched from the table, and their whole
distance is verified.

Near copies of a popular text all share segments, and comparing all pairs of
them would take quadratic time. Where more than ``CROWDED`` fingerprints share a
segment, those that look it up are linked by keys of all 64 bits instead: two
within the distance meet at a key half-way, and all that meet at one are within
the distance of each other, so linking them to the smallest is complete.

A text with fewer words than a shingle is one shingle; a text without words, or
null, has fingerprint zero and is linked like any other. Rows with equal ids are
one document of the component. An empty table gives an empty result; columns
other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.operators.components import components
from hirelens.llm.shared import keep_rows, read_table, text_key, written
from hirelens.shipping import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
CROWDED = 64
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16

def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of ``text``."""
    words = (text or "").encode().lower().split()  # of bytes, both touch ASCII only
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words))))
    hashes = (xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles)
    total, ones = 0, np.zeros(64, dtype=np.int64)
    while len(part := np.fromiter(islice(hashes, HASHES_AT_ONCE), dtype="<u8")):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, fp) of every row; fp is the fingerprint as a signed long. Written once."""
    ship_package(docs.sparkSession)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            fps = np.array([fingerprint(t, shingle_words) for t in rows["text"]], dtype=np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "text_key": rows["text_key"], "fp": fps})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    return written(texts.mapInPandas(run, "doc_id long, text_key long, fp long"), "fingerprints")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _ball(radius: int) -> list[int]:
    """Masks that vary up to ``radius`` bits of 64."""
    masks = {0}
    for _ in range(radius):
        masks |= {m ^ (1 << bit) for m in masks for bit in range(64)}
    return [_signed(m) for m in sorted(masks)]


def _segment_keys(fps: DataFrame, max_bits: int, vary: bool) -> DataFrame:
    """(fp, segment, bits): the bits of every segment of each fingerprint, and with ``vary`` those one bit away."""
    n = max_bits // 2 + 1
    keys = []
    for k in range(n):
        low, high = 64 * k // n, 64 * (k + 1) // n
        bits = F.col("fp").bitwiseAND(F.lit(_signed((1 << high) - (1 << low))))
        flips = [0] + [1 << b for b in range(low, high) if vary]
        keys += [F.struct(F.lit(k).alias("segment"), bits.bitwiseXOR(F.lit(_signed(f))).alias("bits")) for f in flips]
    return fps.select("fp", F.inline(F.array(*keys)))


def links(fps: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints ``fp`` within ``max_bits`` bits, and no others."""
    key = ["segment", "bits"]
    table, lookups = _segment_keys(fps, max_bits, vary=False), _segment_keys(fps, max_bits, vary=True)
    full = written(table.groupBy(key).count().where(F.col("count") > crowded).select(key), "crowded_segments")
    found = lookups.join(table.join(full, key, "left_anti").withColumnRenamed("fp", "match"), key)
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("match"))) <= max_bits
    found = found.where((F.col("match") < F.col("fp")) & near).select(F.col("fp").alias("a"), F.col("match").alias("b"))
    popular = written(lookups.join(full, key, "left_semi").select("fp").distinct(), "popular_fingerprints")
    return found.union(_links_half_way(popular, max_bits))


def _links_half_way(fps: DataFrame, max_bits: int) -> DataFrame:
    """The edges of ``links``, found by varying whole fingerprints in up to half of the bits.

    For an odd distance one side of a pair varies a bit more than the other;
    only the less varied side may be the one that others are linked to.
    """
    near, far = _ball(max_bits // 2), _ball(max_bits - max_bits // 2)
    inner = set(near)
    masks = F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), F.lit(m in inner).alias("near")) for m in far))
    keys = fps.select("fp", F.explode(masks).alias("m")).select("fp", F.col("fp").bitwiseXOR(F.col("m.mask")).alias("key"), "m.near")
    anchor = F.min(F.when(F.col("near"), F.col("fp"))).over(Window.partitionBy("key"))
    met = keys.select("fp", anchor.alias("anchor")).where("anchor <> fp")
    return met.where(F.bit_count(F.col("fp").bitwiseXOR(F.col("anchor"))) <= max_bits).select(
        F.col("fp").alias("a"), F.col("anchor").alias("b")
    )


def group_rows(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Each row of ``fingerprints`` with component_id, the smallest doc_id it reaches through links."""
    distinct = written(rows.groupBy("fp").agg(F.min("doc_id").alias("low_id"), F.count(F.lit(1)).alias("n")), "fingerprints")
    roots = components(links(distinct.select("fp"), max_bits))
    linked = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "low_id", "n", F.coalesce("root", "fp").alias("root")
    )
    linked = written(linked, "fingerprints")
    lowest = linked.groupBy("root").agg(F.min("low_id").alias("component_id"), F.sum("n").alias("size")).where("size > 1")
    lowest = written(lowest.select("root", "component_id"), "fingerprints")
    named = written(linked.select("fp", "root").join(lowest, "root").select("fp", "root", "component_id"), "fingerprints")
    return rows.join(named, "fp", "left").select(
        "doc_id", "text_key", "fp", F.coalesce("root", "fp").alias("root"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each component: that of its smallest doc_id."""
    rows = group_rows(fingerprints(docs, shingle_words), max_bits)
    first = F.row_number().over(Window.partitionBy("root", "doc_id").orderBy("text_key")) == 1
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")) & first
    return keep_rows(docs, rows.select("doc_id", "text_key", kept.alias("kept")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and component."""
    rows = group_rows(fingerprints(read_table(spark, root, "documents")))
    return rows.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
