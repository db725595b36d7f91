"""Ranked lexical search: the best documents for each item, exactly.

A document's score for an item is an inner product of two sparse vectors of
whole numbers: the item's term weights, which fall with the number of documents
that hold the term, and the document's term scores, which rise with the term's
count and fall with the document's length.

The documents of each task are put into ball trees of a few thousand. A node
keeps its documents' centroid and radius, as a whole and along each term; both
bound every score below it, and the lower bound counts. For each item the nodes
are visited best bound first; a subtree whose bound is below the worst of the
item's best documents so far is left out. Bounds are rounded up by more than
floating point can lose, and leaves are scored in whole numbers, so the ranking
is the one that scoring every document would give.

Terms that no item holds cannot add to a score and are left out of the vectors.
Items are taken in blocks of limited size, so neither the driver nor a task
holds more of them at a time, however many there are.

A null or empty text has no terms, and is never found. Rows that repeat are
ranked each; equal scores are ranked by doc_id, null ids last. The rows of one
item_id are one item, with the terms of all its texts. A null item_id is an item.
Empty tables give an empty result, and other columns are ignored.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.shared import read_table, written
from hirelens.shipping import ship_package

BEST = 50
LEAF_ROWS = 128
TREE_ROWS = 8192
TREE_ENTRIES = 4_000_000  # a tree is closed at so many term scores, if its documents are long
BLOCK_TERMS = 50_000  # terms, with repeats among items, of the items searched at once
SLACK = 1e-9  # relative; far above what sums of doubles lose

# Letters, digits and all beyond ASCII make up terms; A-Z are lower-cased.
_FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)

HIT_SCHEMA = "item long, doc_id long, no_id boolean, score long"


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


@dataclass
class Vectors:
    """Sparse rows, none empty: the entries of row k are ``start[k]`` to ``start[k + 1]``."""

    doc_id: np.ndarray
    no_id: np.ndarray
    start: np.ndarray
    term: np.ndarray
    value: np.ndarray  # whole numbers below 2**53, held as doubles

    def __len__(self) -> int:
        return len(self.doc_id)

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.start)[rows]
        start = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(start[-1]) + np.repeat(self.start[rows] - start[:-1], sizes)
        return Vectors(self.doc_id[rows], self.no_id[rows], start, self.term[at], self.value[at])

    def times(self, weights: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
        """Inner products of the rows with a dense vector."""
        last = len(self) if last is None else last
        begin, end = self.start[first], self.start[last]
        products = self.value[begin:end] * weights[self.term[begin:end]]
        return np.add.reduceat(products, self.start[first:last] - begin)


class BallTree:
    """Nodes over consecutive rows; the children of node k are ``children[k]``."""

    def __init__(self, rows: Vectors, n_terms: int, items: list[tuple[np.ndarray, np.ndarray]]):
        self.n_terms, self.items = n_terms, items
        self.item_terms = np.concatenate([t for t, _ in items])
        self.item_weights = np.concatenate([w for _, w in items])
        self.item_start = np.cumsum([0] + [len(t) for t, _ in items[:-1]])
        self.item_length = np.array([np.linalg.norm(w) for _, w in items])
        self.ranges: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        self.bounds: list[np.ndarray] = []  # of each node: the most that any of its rows scores for each item
        order = np.arange(len(rows))
        self._build(rows, order, 0)
        self.rows = rows.take(order)

    def _build(self, rows: Vectors, order: np.ndarray, first: int) -> int:
        """Add the node of ``order``'s rows, which it puts into the order of the leaves."""
        node, part = len(self.ranges), rows.take(order)
        self.ranges.append((first, first + len(order)))
        self.children.append(None)
        centroid = np.bincount(part.term, part.value, self.n_terms) / len(part)
        squares, middle = np.add.reduceat(part.value**2, part.start[:-1]), centroid @ centroid
        apart, lost = squares - 2 * part.times(centroid) + middle, SLACK * (squares.max() + middle)
        radius = math.sqrt(max(0.0, apart.max()) + lost)
        highest = np.zeros(self.n_terms)  # centroid and radius along each term
        np.maximum.at(highest, part.term, part.value)
        ball = self._for_items(centroid) + self.item_length * radius
        self.bounds.append(np.minimum(ball, self._for_items(highest)) * (1 + SLACK) + 1)
        if len(order) <= LEAF_ROWS or apart.max() <= lost:  # equal rows cannot be told apart
            return node
        one = self._dense(part, apart.argmax())  # the row farthest out, and the one farthest from it
        other = self._dense(part, (squares - 2 * part.times(one)).argmax())
        nearer = part.times(other - one) + (one @ one - other @ other) / 2  # below 0: nearer to the first
        order[:] = order[np.argsort(nearer, kind="stable")]
        cut = min(max((nearer < 0).sum(), len(order) // 8), len(order) * 7 // 8)
        self.children[node] = (self._build(rows, order[:cut], first), self._build(rows, order[cut:], first + cut))
        return node

    def _for_items(self, row: np.ndarray) -> np.ndarray:
        return np.add.reduceat(row[self.item_terms] * self.item_weights, self.item_start)

    def _dense(self, rows: Vectors, k: int) -> np.ndarray:
        row = slice(rows.start[k], rows.start[k + 1])
        return np.bincount(rows.term[row], rows.value[row], self.n_terms)


@dataclass
class Best:
    """An item's best documents so far."""

    score: np.ndarray
    no_id: np.ndarray
    doc_id: np.ndarray

    @classmethod
    def none(cls) -> Best:
        return cls(np.zeros(0), np.zeros(0, dtype=bool), np.zeros(0, dtype=np.int64))

    def least(self, most: int) -> float:
        """What a document must score to be among ``most``."""
        return max(1.0, self.score[-1]) if len(self.score) >= most else 1.0

    def add(self, rows: Vectors, first: int, scores: np.ndarray, most: int) -> None:
        good = np.flatnonzero(scores >= self.least(most))
        if not len(good):
            return
        score = np.concatenate([self.score, scores[good]])
        no_id = np.concatenate([self.no_id, rows.no_id[first + good]])
        doc_id = np.concatenate([self.doc_id, rows.doc_id[first + good]])
        keep = np.lexsort((doc_id, no_id, -score))[:most]
        self.score, self.no_id, self.doc_id = score[keep], no_id[keep], doc_id[keep]


def search(tree: BallTree, best: list[Best], most: int = BEST) -> int:
    """Update each item's best documents with those of ``tree``; returns the number of leaves scored."""
    bounds, dense, scored = np.array(tree.bounds), np.zeros(tree.n_terms), 0
    for k, ((term, weight), found) in enumerate(zip(tree.items, best)):
        bound = bounds[:, k].tolist()
        if bound[0] < found.least(most):
            continue
        dense[term] = weight
        open_ = [(-bound[0], 0)]
        while open_ and -open_[0][0] >= found.least(most):
            _, node = heapq.heappop(open_)
            if tree.children[node]:
                for child in tree.children[node]:
                    heapq.heappush(open_, (-bound[child], child))
            else:
                first, last = tree.ranges[node]
                found.add(tree.rows, first, tree.rows.times(dense, first, last), most)
                scored += 1
        dense[term] = 0
    return scored


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, set[bytes]]]]:
    """Items (id, terms) in blocks of limited size; items without terms are left out."""
    block, size, last = [], 0, object()
    for row in items.select(F.col("item_id").cast("long").alias("id"), "text").orderBy("id").toLocalIterator():
        found = set(terms(row["text"]))
        if row["id"] == last and block:
            size -= len(block[-1][1])
            block[-1][1].update(found)
        else:
            if size >= BLOCK_TERMS:
                yield [b for b in block if b[1]]
                block, size = [], 0
            block.append((row["id"], found))
        size, last = size + len(block[-1][1]), row["id"]
    yield [b for b in block if b[1]]


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, number of all terms, and the numbers and counts of the terms in ``vocabulary``; written once."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = known.value
        for rows in batches:
            lengths, found, counts = [], [], []
            for text in rows["text"]:
                all_terms = terms(text)
                held = Counter(filter(number.__contains__, all_terms))
                lengths.append(len(all_terms))
                found.append([number[t] for t in held])
                counts.append(list(held.values()))
            yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "n": lengths, "terms": found, "counts": counts})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text IS NOT NULL")
    return written(rows.mapInPandas(run, "doc_id long, n long, terms array<int>, counts array<int>"), "term_counts")


def _trees(batches: Iterable[pd.DataFrame], n_docs: int, n_all: int) -> Iterator[Vectors]:
    """The rows' term scores, in pieces small enough for a tree."""
    held, rows, entries = [], 0, 0
    for batch in batches:
        sizes = np.array([len(t) for t in batch["terms"]])
        size = 100 - 50 + 50 * batch["n"].to_numpy() * n_docs // n_all
        count = np.concatenate([*batch["counts"], np.zeros(0)]).astype(np.int64)
        value = 1_000_000_000 * count // (1000 * count + 20 * np.repeat(size, sizes))
        no_id = batch["doc_id"].isna().to_numpy()
        doc_id = batch["doc_id"].astype("Int64").fillna(0).to_numpy(dtype=np.int64)
        term = np.concatenate([*batch["terms"], np.zeros(0)]).astype(np.int64)
        part = Vectors(doc_id, no_id, np.concatenate([[0], np.cumsum(sizes)]), term, value.astype(float))
        for first in range(0, len(part), TREE_ROWS):
            held.append(part.take(np.arange(first, min(first + TREE_ROWS, len(part)))))
            rows, entries = rows + len(held[-1]), entries + len(held[-1].term)
            if rows >= TREE_ROWS or entries >= TREE_ENTRIES:
                yield _joined(held)
                held, rows, entries = [], 0, 0
    if rows:
        yield _joined(held)


def _joined(parts: list[Vectors]) -> Vectors:
    sizes = np.concatenate([np.diff(p.start) for p in parts])
    columns = (np.concatenate([getattr(p, c) for p in parts]) for c in ("doc_id", "no_id", "term", "value"))
    doc_id, no_id, term, value = columns
    return Vectors(doc_id, no_id, np.concatenate([[0], np.cumsum(sizes)]), term, value)


def _search_block(docs: DataFrame, block: list[tuple[int | None, set[bytes]]], most: int) -> DataFrame:
    """(item, doc_id, no_id, score) of every task's best documents; ``item`` is the place in ``block``."""
    spark = docs.sparkSession
    vocabulary = {t: k for k, t in enumerate(sorted(set().union(*(found for _, found in block))))}
    counts = term_counts(docs, vocabulary)
    n_docs, n_all = counts.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not n_docs:
        return spark.createDataFrame([], HIT_SCHEMA)
    weight = np.zeros(len(vocabulary))
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the vocabulary
        weight[row["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["count"] + 1)))
    numbers = [np.array(sorted(vocabulary[t] for t in found)) for _, found in block]
    items = spark.sparkContext.broadcast([(n, weight[n]) for n in numbers])

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best.none() for _ in items.value]
        for rows in _trees(batches, n_docs, n_all):
            search(BallTree(rows, len(weight), items.value), best, most)
        for k, b in enumerate(best):
            if len(b.score):
                yield pd.DataFrame({"item": k, "doc_id": b.doc_id, "no_id": b.no_id, "score": b.score.astype(np.int64)})

    return counts.where("size(terms) > 0").mapInPandas(run, HIT_SCHEMA)


def rank(docs: DataFrame, items: DataFrame, most: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of each item's ``most`` best documents with a score above 0."""
    spark = docs.sparkSession
    ship_package(spark)
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _item_blocks(items):
        if not block:
            continue
        hits = written(_search_block(docs, block, most), "search_hits")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "no_id", "doc_id")
        ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        names = spark.createDataFrame([(k, i) for k, (i, _) in enumerate(block)], "item long, item_id long")
        doc_id = F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id")
        out = out.unionByName(ranked.join(names, "item").select("item_id", "rank", doc_id, "score"))
    return out


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return rank(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
