"""Ranked search against scoring every document, on small texts that the tests make up."""

import math
import random
import re
from collections import Counter

import numpy as np

from hirelens.llm import lexical_search as search

SCHEMA = "doc_id long, text string, item_id string, score int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranked(docs, items, most=50):
    """{item: [(doc_id, score)]} by scoring every document for every item."""
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_all = len(counts), sum(sum(c.values()) for _, c in counts)
    df, out = Counter(t for _, c in counts for t in c), {}
    for item in {i for i, _ in items}:
        held = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for doc_id, c in counts:
            m = 100 - 50 + 50 * sum(c.values()) * n_docs // n_all
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in held & c.keys()}
            scores.append((sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items()), doc_id))
        best = sorted((-s, i is None, i or 0) for s, i in scores if s > 0)[:most]
        out[item] = [(None if none else i, -s) for s, none, i in best]
    return {i: b for i, b in out.items() if b}


def found(spark, docs, items, most=50):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], SCHEMA).repartition(4)
    out = {}
    for r in sorted(search.rank(docs, spark.createDataFrame(items, "item_id int, text string"), most).collect(), key=lambda r: r.rank):
        out.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(out[r.item_id])
    return out


def made_up(n, seed):
    r = random.Random(seed)
    words = [f"w{k}" for k in range(300)] + ["Ärger", "naïve", "Don't", "x-y", "AB_c"]
    weights = [1 / (k + 1) for k in range(len(words))]
    return [" ".join(r.choices(words, weights, k=r.choice([1, 5, 40, 300]))) for _ in range(n)]


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_TERMS", 60)
    texts = made_up(900, 1)
    docs = list(enumerate([*texts, *texts[:1] * 120, *made_up(3, 2), "w1 " * 40000, None, "", " \n.", "WÖRTER ÄRGER naïve"]))
    docs += [(None, texts[1]), (None, texts[1]), (5, texts[5])]
    items = [(k % 25, t[:200]) for k, t in enumerate(made_up(26, 3))] + [(70, "nowhere"), (71, ""), (72, None), (None, "w3 w9"), (3, "w3")]
    assert found(spark, docs, items) == ranked(docs, items)
    assert found(spark, docs, items, 3) == ranked(docs, items, 3)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == found(spark, [(1, "a")], []) == found(spark, [(1, None)], [(1, "a")]) == {}


def test_bounds_hold_and_prune():
    r = np.random.default_rng(4)
    kinds = r.random((8, 200)) < 0.1  # rows of eight kinds, each with terms of its own
    rows = [np.flatnonzero(kinds[k % 8] & (r.random(200) < 0.9)) for k in range(4000)]
    start = np.concatenate([[0], np.cumsum([len(t) for t in rows])])
    term = np.concatenate(rows)
    vectors = search.Vectors(np.arange(4000), np.zeros(4000, dtype=bool), start, term, r.integers(800_000, 1_000_000, len(term)).astype(float))
    items = [(np.flatnonzero(k), r.integers(1, 9000, k.sum()).astype(float)) for k in kinds]
    tree = search.BallTree(vectors, 200, items)
    for k, (t, w) in enumerate(items):
        dense = np.zeros(200)
        dense[t] = w
        scores = tree.rows.times(dense)
        assert all(scores[a:b].max() <= bound[k] for (a, b), bound in zip(tree.ranges, tree.bounds))
    leaves = sum(c is None for c in tree.children)
    assert search.search(tree, [search.Best.none() for _ in items], 10) < len(items) * leaves / 2
