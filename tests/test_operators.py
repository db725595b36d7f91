"""Small operators: dedup variants, unions by name, report order, materialization."""

import pytest

from hirelens.operators.dedup import dedup, union_snapshots
from hirelens.operators.reports import ordered_report
from hirelens.sources.warehouse import VersionedTable, materialize


def test_dedup_first_and_last(spark):
    # Made-up batch rows for the test.
    rows = [("k1", "f1", 2, "a"), ("k1", "f1", 1, "b"), ("k1", "f2", 5, "c"), ("k1", "f2", 3, "d"), ("k2", "f1", 0, None)]
    df = spark.createDataFrame(rows, "job_hash string, snapshot_file string, row_pos int, salary string")
    first = {r.job_hash: r.salary for r in dedup(df, ["snapshot_file", "row_pos"]).collect()}
    assert first == {"k1": "b", "k2": None}
    last = {r.job_hash: r.salary for r in dedup(df, ["snapshot_file", "row_pos"], keep="last").collect()}
    assert last == {"k1": "d", "k2": None}
    with pytest.raises(ValueError):
        dedup(df, ["row_pos"], keep="any")


def test_union_snapshots_aligns_by_name(spark):
    a = spark.createDataFrame([("h", "T", "C", "S", "K")], "job_hash string, job_title string, company string, salary string, skills string")
    b = spark.createDataFrame([("K2", "T2", "x")], "skills string, job_title string, source_page string")
    got = [tuple(r) for r in union_snapshots(a, b).collect()]
    assert got == [("h", "T", "C", "S", "K"), (None, "T2", None, None, "K2")]


def test_ordered_report(spark):
    fct = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "skill_name string, job_count bigint")
    assert [r.skill_name for r in ordered_report(fct, "fct_skills").collect()] == ["c", "a", "b"]


def test_materialize_view_and_table(spark, folder):
    df = spark.createDataFrame([(1,)], "x int")
    assert materialize(df, "hirelens_test_view", "view").count() == 1
    out = materialize(df, "t", "table", folder)
    assert out.count() == 1 and VersionedTable(spark, f"{folder}/t").versions() == [1]


def test_command_line_lists_and_runs(spark, folder, capsys):
    from hirelens.__main__ import jobs, main
    from tests.compare import data_dir

    assert {"salary_by_role_level_report", "sightings_replay", "daily_refresh"} <= set(jobs())
    assert main(["top_skills_report", data_dir("sf0.001"), "--out", folder + "/top", "--format", "json"]) == 0
    assert spark.read.json(folder + "/top").count() == 20
    assert main(["skill_name_variants", data_dir("sf0.001"), "--out", folder + "/v", "--format", "csv"]) == 0
    assert spark.read.option("header", "true").csv(folder + "/v").columns[2] == "variants"


def test_state_versions_without_buckets(spark, folder):
    from hirelens.sources.warehouse import BUCKETED_STATE_KEY, state_table

    spark.conf.set(BUCKETED_STATE_KEY, "false")
    try:
        t = state_table(spark, folder)
        assert t.bucket_by is None
        t.commit(spark.createDataFrame([(1, "a")], "id long, job_hash string"))
        assert t.read().count() == 1
    finally:
        spark.conf.unset(BUCKETED_STATE_KEY)
    assert state_table(spark, folder + "/b").bucket_by == "job_hash"
