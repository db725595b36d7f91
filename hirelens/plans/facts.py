"""Facts that are kept in a lasting warehouse and brought up to date from what is new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.merge import LOAD
from hirelens.operators.pay_summaries import pay_by_period, pay_summaries
from hirelens.operators.reports import skill_demand
from hirelens.operators.skill_facts import apply_changes, count_changes, skill_deltas
from hirelens.operators.staging import stage_jobs
from hirelens.plans.models import rules
from hirelens.plans.replay import fold_files
from hirelens.functions.rules import ROLE
from hirelens.sources import tables
from hirelens.sources.warehouse import TableSet, VersionedTable, state_table
from hirelens.workspace import run_folder, written

SKILL_FACTS = "skill_facts"


def skill_facts_by_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load new snapshot files, bring the skills fact table up to date, and return the log of its changes.

    The table ``fct_skills`` of ``skill_facts`` in the lasting ``warehouse``
    folder is published with the log of the loads that led to it. Only jobs that
    a load changed are counted again. The facts name the state version they
    follow, so a run that stopped after loading is made up for by the next one.
    """
    folder = warehouse or run_folder(spark, "skill_facts_by_load")
    base, state = tables.raw_jobs(spark, root), state_table(spark, f"{folder}/raw_jobs")
    fold_files(spark, state, base, tables.job_sightings(spark, root))
    facts = TableSet(spark, f"{folder}/{SKILL_FACTS}")
    followed = facts.manifest().get("state_version", 0)
    earlier = [n for n in state.versions() if n <= followed]
    before = state.read(earlier[-1]) if earlier else base
    for n in state.versions():
        if n <= followed:
            continue
        counts = facts.table("fct_skills")
        counts = written(skill_demand(stage_jobs(before)), "skill_counts") if counts is None else counts
        log = written(count_changes(counts, skill_deltas(before, state.changes(n))), "skill_changes")
        facts.publish(facts.stage_all({"fct_skills": apply_changes(counts, log), "changes": log}), {"state_version": n})
        before = state.read(n)
    log = facts.every_version("changes", f"{LOAD} string, skill_name string, old_count long, new_count long")
    return log.withColumnRenamed(LOAD, "snapshot_file")


def salary_quantiles_by_period(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Median and 90th percentile of minimum USD pay per role, over every span of months.

    Answered from the summaries in the lasting ``warehouse`` folder; they are
    made first where there are none. ``store_pay_summaries`` makes them anew.
    """
    table = VersionedTable(spark, f"{warehouse or run_folder(spark, 'pay_summaries')}/pay_summaries")
    if table.latest_version() is None:
        _store(table, root)
    return pay_by_period(table.read())


def store_pay_summaries(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace the stored monthly pay summaries by those of the present archive; returns how much each covers."""
    table = VersionedTable(spark, f"{warehouse or run_folder(spark, 'pay_summaries')}/pay_summaries")
    return table.read(_store(table, root)).drop("summary")


def _store(table: VersionedTable, root: str) -> int:
    roles = rules(table.spark, root)[ROLE]
    return table.commit(pay_summaries(tables.job_sightings(table.spark, root), roles))
