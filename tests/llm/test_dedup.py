"""Exact and near duplicates against brute-force versions on small invented texts."""

import hashlib
import itertools
import random
import re

import xxhash

from hirelens.llm import exact_dedup, near_dedup
from hirelens.operators.components import components

SCHEMA = "doc_id long, text string, source string, kept string, _id string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "s", "x", "y") for i, t in rows], SCHEMA).repartition(3)


def texts():
    r = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(40)]
    base = [" ".join(r.choices(words, k=r.choice([3, 8, 60, 200]))) for _ in range(12)]
    rows = [None, None, "", " \t\n", "one", "One", "two words", " ", "a b c d"]
    for b in base:
        rows += [b, b.replace(" ", "\n", 2), b + " ", b.lower()]
        for _ in range(6):
            w = b.split(" ")
            w[r.randrange(len(w))] = r.choice(words)
            rows.append(" ".join(w))
    rows.append("long " * 150_000)
    return list(enumerate(rows)) + [(3, " \t\n"), (4, "another text"), (4, "another text"), (None, "one"), (None, None)]


def test_exact_groups(spark):
    rows = texts()
    got = exact_dedup.group_rows(exact_dedup.digests(table(spark, rows))).collect()
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i or 0, i))
    want = []
    for norm, members in groups.items():
        sha = hashlib.sha256(norm.encode()).hexdigest()
        want += [(m[3], min(members)[3], len(members), sha) for m in members]
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in got)
    assert sum(r.kept for r in got) == len(groups)
    stay = exact_dedup.drop_exact_copies(table(spark, rows))
    assert stay.columns == table(spark, rows).columns
    assert sorted(re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in stay.collect()) == sorted(groups)


def test_index_inserts_and_deletes(spark):
    first = exact_dedup.digests(table(spark, [(i, f"text {i % 50}") for i in range(100)]))
    index = exact_dedup.written(exact_dedup.update_index(first), "test_index")
    gone = first.where("doc_id < 10").select("digest").distinct()
    more = exact_dedup.digests(table(spark, [(200, "text 3"), (201, "text 20"), (202, "new")]))
    rows = exact_dedup.update_index(more, index, gone).collect()
    copies = {r.doc_id: r.copies for r in rows}
    assert len(rows) == 42 and copies[200] == 1 and copies[20] == 3 and copies[202] == 1


def test_cuckoo_filter_overflows_and_forgets():
    index = exact_dedup.LiveDigests()
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    for i, d in enumerate(digests):
        index.insert(d, 1, (0, False, i, i))
    assert all(index.holds(d) for d in digests)
    for d in digests[:2500]:
        index.delete(d)
    assert not any(index.holds(d) for d in digests[:2500]) and all(index.holds(d) for d in digests[2500:])
    hits = sum(index._key(d) in index.filter for d in digests[:2500])
    assert hits < 25


def simhash(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not w:
        return 0
    h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def brute_components(fps, max_bits):
    parent = list(range(len(fps)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(range(len(fps)), 2):
        if (fps[a] ^ fps[b]).bit_count() <= max_bits:
            parent[find(a)] = find(b)
    return [find(i) for i in range(len(fps))]


def test_fingerprints_and_components(spark):
    rows = texts()
    got = near_dedup.group_rows(near_dedup.fingerprints(table(spark, rows))).collect()
    fps = [simhash(t) for _, t in rows]
    assert sorted((str(r.doc_id), r.fp % 2**64) for r in got) == sorted((str(i), f) for (i, _), f in zip(rows, fps))
    roots = brute_components(fps, 2)
    low = {}
    for (i, _), root in zip(rows, roots):
        low[root] = min(low.get(root, 10**9), 10**9 if i is None else i)
    want = sorted((f, low[root]) for f, root in zip(fps, roots))
    assert sorted((r.fp % 2**64, r.component_id) for r in got) == want
    stay = near_dedup.drop_near_copies(table(spark, rows))
    assert sorted(r.doc_id for r in stay.collect()) == sorted(low.values())


def test_links_for_every_distance(spark):
    r = random.Random(9)
    fps = set()
    for _ in range(12):
        f = r.getrandbits(64)
        for _ in range(25):
            fps.add(f)
            for _ in range(r.choice([1, 1, 2, 3])):
                f ^= 1 << r.randrange(64)
    fps = sorted(f - 2**64 if f >> 63 else f for f in fps)
    table_ = spark.createDataFrame([(f,) for f in fps], "fp long")
    for bits, crowded in ((1, 64), (2, 64), (2, 3), (4, 64)):
        edges = near_dedup.links(table_, bits, crowded)
        roots = {x.node: x.root for x in components(edges).collect()}
        want = brute_components([f % 2**64 for f in fps], bits)
        groups = {}
        for f, w in zip(fps, want):
            groups.setdefault(w, []).append(f)
        assert all(roots.get(f, f) == min(g) for g in groups.values() for f in g)


def test_components_of_a_long_path(spark):
    n = 300
    ids = list(range(n))
    random.Random(1).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    assert {r.root for r in components(edges).collect()} == {0}


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.drop_exact_copies(none).count() == 0
    assert near_dedup.drop_near_copies(none).count() == 0
