"""Upserts, multi-load folds and id assignment against a one-at-a-time reference."""

import datetime as dt
import random

from pyspark.sql import functions as F

from hirelens.operators.ids import assign_ids
from hirelens.operators.merge import LOAD, apply_loads, upsert
from hirelens.schemas import RAW_JOBS
from tests.sequential import apply_load, as_rows

T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2026, 7, 15)


def _state(spark, rows):
    return spark.createDataFrame(rows, RAW_JOBS)


def test_upsert_fixture(spark):
    state = _state(spark, [(1, "a", "Old A", None, "100", "Go", T0), (2, "b", "Old B", None, "200", "SQL", T0)])
    batch = spark.createDataFrame(
        [("a", "New A", None, None, "Rust", 0), ("c", "New C", None, "300", "Java", 1), ("c", "New C", None, "999", "PHP", 2)],
        "job_hash string, job_title string, company string, salary string, skills string, pos int",
    )
    got = sorted(tuple(r) for r in upsert(state, batch, T1, ["pos"]).collect())
    assert got == [
        (1, "a", "Old A", None, None, "Rust", T1),
        (2, "b", "Old B", None, "200", "SQL", T0),
        (3, "c", "New C", None, "300", "Java", T1),
    ]


def test_upsert_is_idempotent(spark):
    state = _state(spark, [(5, "a", "A", "X", "1", "Go", T0)])
    batch = spark.createDataFrame([("a", "A", "X", "2", "Go", 0), ("b", "B", "Y", None, None, 1)],
                                  "job_hash string, job_title string, company string, salary string, skills string, pos int")
    once = upsert(state, batch, T1, ["pos"])
    twice = upsert(once, batch, T1, ["pos"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_empty_batch_changes_nothing(spark):
    state = _state(spark, [(5, "a", "A", "X", "1", "Go", T0)])
    batch = spark.createDataFrame([], "job_hash string, job_title string, company string, salary string, skills string, pos int")
    assert [tuple(r) for r in upsert(state, batch, T1, ["pos"]).collect()] == [(5, "a", "A", "X", "1", "Go", T0)]


def test_fold_equals_sequential_loads(spark):
    # Made-up postings for the test: few keys so loads overlap heavily.
    rng = random.Random(7)
    keys = [f"{i:02x}{rng.randrange(16**6):06x}" for i in range(40)]
    state_rows = [(i * 3 + 10, k, f"T{k}", "C", "s0", None, T0) for i, k in enumerate(keys[:15])]
    loads = []
    for n in range(12):
        ts = T0 + dt.timedelta(days=n + 1)
        rows = []
        for pos in range(rng.randrange(0, 25)):
            k = rng.choice(keys)
            rows.append(dict(job_hash=k, job_title=f"T{k}{pos}", company=None, salary=rng.choice([None, "1", "2"]),
                             skills=rng.choice(["a", None, "b, c"]), row_pos=pos))
        loads.append((ts, rows))
    ref = {r[1]: dict(zip(["id", "job_hash", "job_title", "company", "salary", "skills", "scraped_at"], r)) for r in state_rows}
    for ts, rows in loads:
        ref = apply_load(ref, rows, ts)
    flat = [(r["job_hash"], r["job_title"], r["company"], r["salary"], r["skills"], r["row_pos"], n, ts)
            for n, (ts, rows) in enumerate(loads) for r in rows]
    batch = spark.createDataFrame(
        flat, f"job_hash string, job_title string, company string, salary string, skills string, row_pos int, {LOAD} int, run_ts timestamp_ntz"
    )
    got = apply_loads(_state(spark, state_rows), batch, ["row_pos"], multi_load=True)
    assert sorted(map(tuple, got.collect()), key=repr) == as_rows(ref)


def test_ids_equal_global_rank(spark):
    rng = random.Random(3)
    keys = sorted({"".join(rng.choice("0123456789abcdef") for _ in range(8)) for _ in range(500)} | {"x", "ab"})
    df = spark.createDataFrame([(k,) for k in keys], "job_hash string").repartition(7)
    got = {r.job_hash: r.id for r in assign_ids(df, 100, prefix_chars=2).collect()}
    assert got == {k: 100 + i for i, k in enumerate(keys, start=1)}


def test_ids_per_load(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("z", 1), ("c", 1)], "job_hash string, first_load int")
    got = {r.job_hash: r.id for r in assign_ids(df, 10, load="first_load").collect()}
    assert got == {"c": 11, "z": 12, "a": 13, "b": 14}
    assert df.select(F.lit(1)).count() == 4


def test_replay_ignores_partitioning(spark):
    from hirelens.plans.replay import replay_summary
    from hirelens.operators.merge import merge_summary
    from hirelens.sources import tables
    from tests.compare import data_dir

    root = data_dir("sf0.01")
    state = tables.raw_jobs(spark, root)
    sightings = tables.job_sightings(spark, root)
    results = []
    for n in (1, 13):
        got = merge_summary(state.repartition(n), replay_summary(sightings.repartition(n)))
        results.append(sorted(map(tuple, got.collect()), key=repr))
    assert results[0] == results[1]
