"""The nightly transform and the whole daily run.

The transform stages and classifies the warehouse jobs, rebuilds both fact
tables, runs the four data checks and publishes the facts only when every
check passes. Facts are first written as unpublished versions, the checks run
against them, and publishing writes the one manifest that makes both visible; a
failed check leaves the previously published tables readable and writes the
failing rows to a report folder of that run instead.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.rules import RuleSet
from hirelens.functions.times import crawl_time
from hirelens.operators import quality as q
from hirelens.operators import reports as rep
from hirelens.operators.merge import LOAD
from hirelens.operators.runs import SPAN, in_each_run, spells, state_rows
from hirelens.operators.staging import categorize_jobs, stage_jobs, with_labels
from hirelens.plans.crawl import load_crawls
from hirelens.plans.models import rules, salary_by_role_level_report, skill_demand_report
from hirelens.schemas import RAW_JOBS
from hirelens.sources import fs, tables
from hirelens.sources.exports import export_reports as write_exports
from hirelens.sources.warehouse import TableSet, state_table
from hirelens.workspace import run_folder, written

log = logging.getLogger(__name__)

FACTS = "facts"
RUN_LOG = (
    "run_date date, n_crawls bigint, inserted bigint, updated bigint, n_jobs bigint, n_skills bigint, published boolean"
)


@dataclass
class TransformResult:
    passed: bool
    failing: dict[str, int]
    fct_skills: DataFrame
    fct_salary: DataFrame


def nightly_transform(spark: SparkSession, state: DataFrame, sets: dict[str, RuleSet], folder: str) -> TransformResult:
    stg = stage_jobs(state)
    cat = categorize_jobs(stg, sets)
    stg.createOrReplaceTempView("stg_jobs")
    cat.createOrReplaceTempView("int_jobs_categorized")
    facts = TableSet(spark, f"{folder}/{FACTS}")
    n = facts.stage_all({"fct_skills": rep.skill_demand(stg), "fct_salary_by_role_level": rep.salary_by_role_level(cat)})
    fct_skills = facts.table("fct_skills", n)
    checks = {
        "stg_jobs.job_hash unique": q.check_unique(stg, "job_hash"),
        "stg_jobs.job_hash not_null": q.check_not_null(stg, "job_hash", "stg_jobs.job_hash"),
        "stg_jobs.title not_null": q.check_not_null(stg, "title", "stg_jobs.title"),
        "fct_skills.skill_name not_null": q.check_not_null(fct_skills, "skill_name", "fct_skills.skill_name", None),
    }
    failing = {r.check: int(r.failing) for r in q.failing_counts(checks).collect()}
    passed = all(v == 0 for v in failing.values())
    if passed:
        facts.publish(n)
    else:
        for name, rows in checks.items():
            if failing[name]:
                report = f"{folder}/failures/{name.replace(' ', '_')}/run={uuid.uuid4().hex}"
                rows.write.mode("errorifexists").parquet(report)
        log.warning("data checks failed, nothing published: %s", failing)
    return TransformResult(passed, failing, fct_skills, facts.table("fct_salary_by_role_level", n))


def transform_and_check(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Salary fact rows when all checks pass on the warehouse jobs; no rows otherwise.

    Reads the state of the lasting ``warehouse`` folder and publishes there;
    without one, or before its first load, the jobs are those of ``raw_jobs``.
    """
    folder = warehouse or run_folder(spark, "transform_and_check")
    state = state_table(spark, f"{folder}/raw_jobs").read()
    state = tables.raw_jobs(spark, root) if state is None else state
    res = nightly_transform(spark, state, rules(spark, root), folder)
    return res.fct_salary if res.passed else res.fct_salary.limit(0)


def daily_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the stored crawls, then transform, check and publish; returns fct_skills.

    With a lasting ``warehouse`` folder a run continues from the last one: it
    loads only new crawls and replaces the published tables.
    """
    folder = warehouse or run_folder(spark, "daily_refresh")
    state = load_crawls(spark, tables.listing_pages(spark, root), tables.raw_jobs(spark, root), folder)
    res = nightly_transform(spark, state, rules(spark, root), folder)
    return res.fct_skills if res.passed else res.fct_skills.limit(0)


def lasting_warehouse_runs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """One daily run per date that has crawls, each continuing the warehouse; returns the log of all runs.

    Dates already logged in the ``warehouse`` folder are not run again. All
    dates that are due are loaded, reported, checked and published together, with
    the same result as one after the other. Runs that stopped between loading
    and logging are finished from what they loaded.
    """
    folder = warehouse or run_folder(spark, "lasting_warehouse_runs")
    pages = tables.listing_pages(spark, root).withColumn("run_date", F.to_date(crawl_time("crawl_id")))
    base, sets = tables.raw_jobs(spark, root), rules(spark, root)
    table = state_table(spark, f"{folder}/raw_jobs")
    loaded = table.manifest().get("run_dates", [])
    logged = _logged_dates(spark, folder)
    if not logged.issuperset(loaded):
        _finish_runs(spark, folder, base, sets, loaded)
        logged.update(loaded)
    due = pages.select("run_date").distinct().where("run_date IS NOT NULL").orderBy("run_date").collect()
    days = [str(day) for (day,) in due if str(day) not in logged]
    if days:
        pages = pages.where(F.array_contains(F.lit(days), F.col("run_date").cast("string"))).drop("run_date")
        load_crawls(spark, pages, base, folder, meta={"run_dates": tuple(days)})
        _finish_runs(spark, folder, base, sets, days)
    if not fs.exists(spark, f"{folder}/run_log"):
        return spark.createDataFrame([], RUN_LOG)
    return spark.read.schema(RUN_LOG).json(f"{folder}/run_log")


def _logged_dates(spark: SparkSession, folder: str) -> set[str]:
    if not fs.exists(spark, f"{folder}/run_log"):
        return set()
    return {str(r.run_date) for r in spark.read.schema(RUN_LOG).json(f"{folder}/run_log").select("run_date").collect()}


def _finish_runs(spark: SparkSession, folder: str, base: DataFrame, sets: dict[str, RuleSet], days: list[str]) -> None:
    """Build and check the reports of the runs of ``days``, publish those that pass, and log every run."""
    table = state_table(spark, f"{folder}/raw_jobs")
    versions = table.versions()
    new = bool(versions) and table.manifest(versions[-1]).get("run_dates") == days
    earlier = versions[:-1] if new else versions
    before = table.read(earlier[-1]) if earlier else base
    day = F.date_format(crawl_time(LOAD), "yyyy-MM-dd")
    changes = table.changes(versions[-1]) if new else spark.createDataFrame([], RAW_JOBS).withColumn(LOAD, F.lit(""))
    changes = changes.withColumn("since", F.array_position(F.lit(days), day).cast("int"))
    rows = stage_jobs(state_rows(before, changes, len(days)), *SPAN, LOAD, "first_run")
    stg = written(with_labels(rows, sets), "jobs_through_runs")
    now = stage_jobs(table.read() if versions else base)
    now.createOrReplaceTempView("stg_jobs")
    categorize_jobs(now, sets).createOrReplaceTempView("int_jobs_categorized")

    skills = written(spells(rep.job_skill_sets(stg, *SPAN), "skill_name"), "skills_through_runs")
    paid = spells(
        stg.where("min_salary_estimate IS NOT NULL"), "job_role", "job_level", "min_salary_estimate", "max_salary_estimate"
    )
    facts = TableSet(spark, f"{folder}/{FACTS}")
    series = facts.stage_series(
        {
            "fct_skills": in_each_run(skills).select("run", "skill_name", F.col("n").alias("job_count")),
            "fct_salary_by_role_level": rep.salary_by_role_level(in_each_run(paid), "run", times="n"),
        },
        "run",
    )
    checks = {
        "stg_jobs.job_hash unique": spells(stg.where("job_hash IS NOT NULL"), "job_hash").where("n > 1").withColumnRenamed("n", "n_records"),
        "stg_jobs.job_hash not_null": q.check_not_null(stg, "job_hash", "stg_jobs.job_hash", carry=SPAN),
        "stg_jobs.title not_null": q.check_not_null(stg, "title", "stg_jobs.title", carry=SPAN),
        "fct_skills.skill_name not_null": q.check_not_null(skills, "skill_name", "fct_skills.skill_name", None, SPAN),
    }
    counted = {"n_jobs": stg, "n_skills": skills, **checks}
    spans = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("what"), *SPAN) for name, df in counted.items()])
    totals = {(r.run, r.what): r.n for r in in_each_run(spells(spans, "what")).collect()}
    for name, failing in checks.items():
        if any((run, name) in totals for run in range(1, len(days) + 1)):
            dated = [F.get(F.lit(days), F.greatest("since", F.lit(1)) - 1).alias("since"), F.get(F.lit(days), F.col("until") - 1).alias("until")]
            report = f"{folder}/failures/{name.replace(' ', '_')}/run={uuid.uuid4().hex}"
            failing.select(*(c for c in failing.columns if c not in SPAN), *dated).write.parquet(report)
            log.warning("data check failed, nothing published for the runs it names: %s", name)

    keys = {"inserted": F.col("first_run") == F.col("since"), "updated": F.col("first_run") < F.col("since")}
    loads = stg.where("since > 0").groupBy("since").agg(
        F.countDistinct(LOAD).alias("n_crawls"), *(F.countDistinct(F.when(c, F.col("job_hash"))).alias(k) for k, c in keys.items())
    )
    loaded = {r.since: r.asDict() for r in loads.collect()}
    lines = []
    for run, run_date in enumerate(days, 1):
        passed = not any((run, name) in totals for name in checks)
        if passed:
            facts.publish_part(series, "run", run)
        counts = {c: loaded.get(run, {}).get(c, 0) for c in ("n_crawls", "inserted", "updated")}
        sizes = {c: totals.get((run, c), 0) for c in ("n_jobs", "n_skills")}
        lines.append(json.dumps({"run_date": run_date, **counts, **sizes, "published": passed}))
    fs.write_text(spark, f"{folder}/run_log/{days[0]}_{uuid.uuid4().hex}.json", "\n".join(lines))


def export_reports(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Export the skill and salary reports as CSV files in reading order.

    Exports what the lasting ``warehouse`` folder published last, into its
    ``exports``, where each export has a new number. Without one, or before it
    published anything, the reports are those of ``raw_jobs``.
    """
    folder = warehouse or run_folder(spark, "export_reports")
    published = TableSet(spark, f"{folder}/{FACTS}")
    n = published.latest_version()
    if n is None:
        facts = {
            "fct_skills": skill_demand_report(spark, root),
            "fct_salary_by_role_level": salary_by_role_level_report(spark, root),
        }
    else:
        facts = {name: published.table(name, n) for name in ("fct_skills", "fct_salary_by_role_level")}
    return write_exports(spark, facts, f"{folder}/exports")
