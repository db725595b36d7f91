"""The mixture's weights, budgets and blocks on small invented sources."""

import math
from collections import Counter, defaultdict

import pytest

from hirelens.llm import mixing

SCHEMA = "doc_id long, text string, source string, pass string, block long"


def table(spark):
    sizes = {"big": 900, "mid": 200, "small": 60, None: 40}
    rows = [(s, k) for s, n in sizes.items() for k in range(n)]
    rows = [(i, "x" * (40 + 37 * i % 400), s, "p", 7) for i, (s, k) in enumerate(rows)]
    return spark.createDataFrame([*rows, (None, None, "small", None, None), rows[5], rows[5]], SCHEMA).repartition(4)


def tokens(text):
    return max(1, math.ceil(len((text or "").encode()) / 4))


def shares(docs):
    total = Counter()
    for r in docs:
        total[r.source] += tokens(r.text)
    return total


def test_every_document_is_used_within_the_pass_limit(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 5000)
    monkeypatch.setattr(mixing, "ROWS_PER_BIN", 20)
    docs = table(spark).collect()
    plan = mixing.plan_mix(table(spark)).collect()
    used, rows = Counter((r.doc_id, r.source) for r in plan), Counter((r.doc_id, r.source) for r in docs)
    assert set(used) == set(rows) and max(rows.values()) == 3
    assert max(used[k] / rows[k] for k in rows) == 2 and min(used[k] / rows[k] for k in rows) == 1
    have, got = shares(docs), Counter()
    for r in plan:
        got[r.source] += r.n_tokens
    passes = {s: got[s] / have[s] for s in have}
    assert passes["big"] == 1 and max(passes.values()) == pytest.approx(2, abs=0.06)
    assert passes["small"] > passes["mid"] > 1
    blocks, places = defaultdict(Counter), defaultdict(list)
    for r in plan:
        blocks[r.block][r.source] += r.n_tokens
        places[r.block].append(r.position)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    for b in blocks.values():
        assert b["big"] / sum(b.values()) == pytest.approx(got["big"] / sum(got.values()), abs=0.06)


def test_entropy_target_and_budget(spark):
    sources = spark.createDataFrame([("a", 9000), ("b", 900), ("c", 90)], "source string, tokens long")

    def entropy(x):
        w = [t**x for t in (9000, 900, 90)]
        return -sum(v / sum(w) * math.log(v / sum(w)) for v in w) / math.log(3)

    x = mixing.exponent_for_entropy(sources, 0.8)
    assert entropy(x) == pytest.approx(0.8, abs=1e-5)
    assert mixing.exponent_for_entropy(sources, 0.1) == 1.0
    x = mixing.exponent_for_passes(sources, 3)
    assert 100 ** (1 - x) == pytest.approx(3, abs=1e-4)
    assert mixing.exponent_for_passes(sources, 1000) == 0.0
    plan = mixing.plan_mix(table(spark), budget=10_000).collect()
    assert sum(r.n_tokens for r in plan) == pytest.approx(10_000, abs=500)


def test_equal_rows_each_get_a_place_in_every_pass(spark):
    rows = [(1, "same text", "small", "", 0)] * 3 + [(i, "x" * 400, "big", "", 0) for i in range(10, 30)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, SCHEMA)).where("doc_id = 1").collect()
    assert Counter(r["pass"] for r in plan) == {0: 3, 1: 3} and len({(r.block, r.position) for r in plan}) == 6


def test_mixed_rows_keep_their_columns(spark):
    docs = table(spark)
    plan, rows = mixing.plan_mix(docs).collect(), mixing.mix_rows(docs)
    assert rows.columns == docs.columns
    assert Counter(r.doc_id for r in rows.collect()) == Counter(r.doc_id for r in plan)
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_rows(none).count() == 0
