"""Steps over all rows leave no task with all it has read, and no large copies behind."""

import datetime as dt
import glob
import re

import pytest
from pyspark.sql import functions as F

from hirelens.operators import archive, merge
from hirelens.plans import replay
from hirelens.schemas import TABLES
from hirelens.sources.warehouse import state_table


def sightings(spark):
    """Two postings in two files, one of them twice in the first; made up for these tests."""
    seen = [(1, 0, "Tester", "A"), (1, 1, "Tester", "B"), (1, 2, "Cook", "C"), (2, 0, "Tester", None)]
    rows = [(f"jobs_2026010{day}_000000.csv", pos, None, title, "Acme", "1 USD", skills, dt.datetime(2026, 1, 5)) for day, pos, title, skills in seen]
    return spark.createDataFrame(rows, TABLES["job_sightings"])


def work_of_reading_tasks(df):
    """What the tasks that read the input do before their rows are dealt out, from the plan of a query without joins."""
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]


def test_loads_hold_no_task_input_in_memory(spark):
    rows = merge.first_rows(replay.file_loads(sightings(spark)), ["row_pos"])
    assert sorted((r[merge.LOAD][5:13], r.job_title, r.skills) for r in rows.collect()) == [
        ("20260101", "Cook", "C"), ("20260101", "Tester", "A"), ("20260102", "Tester", None)
    ]
    work = work_of_reading_tasks(rows)
    assert "Aggregate" not in work and "Sort" not in work


def test_loads_leave_no_uncompressed_copies(spark, folder):
    def copies():
        return set(glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/rdd-*"))

    earlier = copies()
    base = spark.createDataFrame([(7, "k", "Baker", "Acme", None, "D", dt.datetime(2026, 1, 1))], TABLES["raw_jobs"])
    state = replay.fold_files(spark, state_table(spark, f"{folder}/raw_jobs"), base, sightings(spark))
    assert sorted((r.job_title, r.skills) for r in state.collect()) == [("Baker", "D"), ("Cook", "C"), ("Tester", None)]
    assert copies() == earlier


@pytest.mark.parametrize("report", [archive.posting_versions, archive.key_collisions, archive.title_key_variants])
def test_reports_hold_no_task_input_in_memory(spark, report):
    work = work_of_reading_tasks(report(sightings(spark)))
    assert "Aggregate" not in work and "Sort" not in work


def test_more_sightings_make_more_tasks_not_larger_ones(spark):
    n = 250_000 * (spark.sparkContext.defaultParallelism + 8)
    made = {"snapshot_file": F.lit("jobs_20260101_000000.csv"), "row_pos": F.col("id").cast("int")}
    rows = spark.range(n).select(*(made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TABLES["job_sightings"].fields))
    plan = archive.title_key_variants(rows)._jdf.queryExecution().executedPlan().toString()
    tasks = int(re.findall(r"row_pos#\d+, (\d+)\), REPARTITION", plan)[0])
    assert n / tasks <= 250_000
