"""Publishing is gated by the checks; streaming counts survive restarts; hot keys pre-aggregate."""

import datetime as dt
import os

from pyspark.sql import functions as F

from hirelens.functions.rules import rule_sets
from hirelens.operators.archive import dedup_keep_first, skill_counts_daily
from hirelens.plans.transform import nightly_transform
from hirelens.schemas import JOB_SIGHTINGS, RAW_JOBS
from hirelens.sources import tables
from hirelens.sources.warehouse import TableSet
from tests.compare import data_dir

T0 = dt.datetime(2026, 1, 1)


def test_failed_check_publishes_nothing(spark, folder):
    root = data_dir("sf0.001")
    sets = rule_sets(tables.title_rules(spark, root))
    # Made-up warehouse rows for the test.
    good = spark.createDataFrame([(1, "a", "Data Engineer", "C", "1 - 2 USD", "Go", T0)], RAW_JOBS)
    first = nightly_transform(spark, good, sets, folder)
    assert first.passed
    bad = spark.createDataFrame(
        [(1, "a", "Data Engineer", "C", "1 - 2 USD", "Go", T0), (2, "a", None, "C", "3 USD", "Go", T0)], RAW_JOBS
    )
    second = nightly_transform(spark, bad, sets, folder)
    assert not second.passed
    assert second.failing["stg_jobs.job_hash unique"] == 1 and second.failing["stg_jobs.title not_null"] == 1
    published = TableSet(spark, f"{folder}/facts")
    assert published.versions() == [1]
    assert [tuple(r) for r in published.table("fct_salary_by_role_level").collect()] == [tuple(r) for r in first.fct_salary.collect()]
    assert os.path.isdir(f"{folder}/failures/stg_jobs.job_hash_unique")


def _stamp(folder):
    for d in os.listdir(folder):
        if d.startswith("arrival="):
            t = 1_700_000_000 + int(d.split("=")[1])
            for f in os.listdir(os.path.join(folder, d)):
                os.utime(os.path.join(folder, d, f), (t, t))


def test_hot_key_is_combined_before_the_shuffle(spark):
    # Made-up sightings for the test: one key holds a third of all rows.
    hot = [(f"raw/jobs_20260101_{i % 50:06d}.csv", i, "hot", "T", "C", str(i), "Go", T0) for i in range(600)]
    cold = [(f"raw/jobs_20260101_{i % 50:06d}.csv", 1000 + i, f"k{i}", "T", "C", "1", "Go", T0) for i in range(1200)]
    df = spark.createDataFrame(hot + cold, JOB_SIGHTINGS).repartition(8)
    out = dedup_keep_first(df)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan
    first = {r.job_hash: (r.snapshot_file, r.row_pos) for r in out.collect()}
    assert first["hot"] == ("raw/jobs_20260101_000000.csv", 0) and len(first) == 1201


def test_state_survives_other_shuffle_partitions(spark, folder):
    from hirelens.sources.warehouse import state_table

    rows = tables.raw_jobs(spark, data_dir("sf0.01"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        state_table(spark, folder).commit(rows)
        for partitions in ("4", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            state = state_table(spark, folder).read()
            assert state.join(rows.select("job_hash"), "job_hash").count() == rows.count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
