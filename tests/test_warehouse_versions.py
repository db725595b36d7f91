"""The warehouse keeps a version per load, continues across runs, and keeps what its checks set aside."""

import datetime as dt
import os

from pyspark.sql import functions as F

from hirelens.functions.rules import rule_sets
from hirelens.plans import replay, transform
from hirelens.plans.crawl import load_crawls
from hirelens.schemas import RAW_JOBS, STATE_COLUMNS
from hirelens.sources import tables, warehouse
from hirelens.sources.warehouse import VersionedTable, state_table
from tests.compare import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.select(*STATE_COLUMNS).collect()), key=repr)


def test_state_after_every_file_is_readable(spark, folder, monkeypatch):
    monkeypatch.setattr(warehouse, "MAX_CHANGE_SETS", 2)
    root = data_dir("odd")
    base, sightings = tables.raw_jobs(spark, root), tables.job_sightings(spark, root)
    files = sorted(r[0] for r in sightings.select("snapshot_file").distinct().collect())
    table = state_table(spark, folder)
    step = len(files) // 4 + 1
    for i in range(0, len(files), step):
        state = replay.fold_files(spark, table, base, sightings.where(F.col("snapshot_file") <= files[: i + step][-1]))
    assert len(table.versions()) == len(range(0, len(files), step)) > 3
    assert table.applied_names("files").count() == len(files)
    for f in (files[0], files[step + 1], files[-2], files[-1]):
        assert _rows(table.as_of("files", f)) == _rows(replay.state_as_of(base, sightings, f))
    assert _rows(state) == _rows(replay.state_as_of(base, sightings, files[-1]))


def test_a_load_writes_only_what_it_changes(spark, folder):
    root = data_dir("sf0.01")
    sightings = tables.job_sightings(spark, root)
    files = sorted(r[0] for r in sightings.select("snapshot_file").distinct().collect())
    table = state_table(spark, folder)
    for f in files[:2]:
        one = sightings.where(F.col("snapshot_file") == f)
        replay.fold_files(spark, table, tables.raw_jobs(spark, root), one)
    written = spark.read.parquet(f"{folder}/_changes/v=000002").count()
    assert written == one.select(replay.backfilled_key()).distinct().count()
    assert len(os.listdir(f"{folder}/_bases")) == 1


def test_daily_refresh_continues_its_warehouse(spark, folder):
    root = data_dir("sf0.001")
    pages = tables.listing_pages(spark, root)
    first = pages.agg(F.min("crawl_id")).first()[0]
    load_crawls(spark, pages.where(F.col("crawl_id") == first), tables.raw_jobs(spark, root), folder)
    once = transform.daily_refresh(spark, root, folder)
    again = transform.daily_refresh(spark, root, folder)
    state = state_table(spark, f"{folder}/raw_jobs")
    assert state.versions() == ([1, 2] if pages.select("crawl_id").distinct().count() > 1 else [1])
    assert VersionedTable(spark, f"{folder}/facts").versions() == [1, 2]
    want = sorted(map(tuple, transform.daily_refresh(spark, root).collect()))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect())) == want


def test_every_failed_transform_reports(spark, folder):
    # Made-up warehouse row for the test.
    bad = spark.createDataFrame([(1, "a", None, "C", "3 USD", "Go", dt.datetime(2026, 1, 1))], RAW_JOBS)
    sets = rule_sets(tables.title_rules(spark, data_dir("sf0.001")))
    for _ in range(2):
        assert not transform.nightly_transform(spark, bad, sets, folder).passed
    assert len(os.listdir(f"{folder}/failures/stg_jobs.title_not_null")) == 2


def test_quarantined_rows_are_kept_whole(spark):
    root = data_dir("odd")
    flagged = replay.quarantine_long_values(spark, root)
    out = flagged.inputFiles()[0].split("/quarantine/")[0]
    published, aside = (state_table(spark, f"{out}/{t}").read() for t in ("raw_jobs", "quarantined_jobs"))
    assert _rows(published.unionByName(aside)) == _rows(replay.replayed_state(spark, root))
