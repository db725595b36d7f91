"""Snapshot folds and the snapshot stream against loading files one at a time."""

import datetime as dt
import os

import duckdb

from hirelens.plans.replay import fold_files
from hirelens.schemas import STATE_COLUMNS
from hirelens.sources import tables
from hirelens.sources.warehouse import state_table
from tests.compare import data_dir
from tests.sequential import apply_load, as_rows, key

COLS = ["snapshot_file", "row_pos", "job_hash", "job_title", "company", "salary", "skills", "landed_at"]


def _reference(root: str, order: str, upto: str | None = None) -> list[tuple]:
    con = duckdb.connect()
    state_rows = con.execute(f"SELECT {', '.join(STATE_COLUMNS)} FROM '{root}/raw_jobs.parquet'").fetchall()
    state = {r[1]: dict(zip(STATE_COLUMNS, r)) for r in state_rows}
    rows = con.execute(f"SELECT DISTINCT {', '.join(COLS)} FROM '{root}/job_sightings.parquet'").fetchall()
    by_file: dict = {}
    for r in rows:
        d = dict(zip(COLS, r))
        d["job_hash"] = key(d["job_hash"], d["job_title"], d["company"])
        by_file.setdefault(d["snapshot_file"], []).append(d)
    if order == "name":
        files = sorted(f for f in by_file if upto is None or f <= upto)
    else:
        files = sorted(by_file, key=lambda f: (min(x["landed_at"] for x in by_file[f]), f))
    for f in files:
        stamp = f.split("jobs_")[1][:15]
        ts = dt.datetime.strptime(stamp, "%Y%m%d_%H%M%S")
        state = apply_load(state, sorted(by_file[f], key=lambda x: x["row_pos"]), ts)
    return as_rows(state)


def _stamp_arrivals(folder: str) -> None:
    """Files land in arrival order: give each arrival=N folder's files mtime BASE + N."""
    for d in os.listdir(folder):
        if d.startswith("arrival="):
            t = 1_700_000_000 + int(d.split("=")[1])
            for f in os.listdir(os.path.join(folder, d)):
                os.utime(os.path.join(folder, d, f), (t, t))


def _rows(df):
    return sorted((tuple(r) for r in df.select(*STATE_COLUMNS).collect()), key=repr)


def test_snapshot_fold_equals_file_by_file(spark, folder):
    root = data_dir("sf0.01")
    table = state_table(spark, os.path.join(folder, "raw_jobs"))
    got = fold_files(spark, table, tables.raw_jobs(spark, root), tables.job_sightings(spark, root))
    assert _rows(got) == _reference(root, "name")
    again = fold_files(spark, table, tables.raw_jobs(spark, root), tables.job_sightings(spark, root))
    assert _rows(again) == _rows(got)
    assert table.versions() == [1]


def test_state_as_of_a_file_equals_loading_up_to_it(spark):
    from hirelens.plans.replay import state_as_of

    root = data_dir("sf0.01")
    files = sorted(r[0] for r in tables.job_sightings(spark, root).select("snapshot_file").distinct().collect())
    for f in (files[0], files[len(files) // 2]):
        got = state_as_of(tables.raw_jobs(spark, root), tables.job_sightings(spark, root), f)
        assert _rows(got) == _reference(root, "name", upto=f)
