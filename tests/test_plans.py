"""Plan shape: reports stay in the JVM, prune columns, and never funnel job rows into one task."""

import re

import pytest

from hirelens.plans import models as m
from tests.compare import data_dir

REPORTS = [
    m.stage_jobs_report,
    m.categorize_jobs_report,
    m.explode_skills_report,
    m.skill_demand_report,
    m.salary_by_role_level_report,
    m.jobs_by_role_report,
    m.jobs_by_level_report,
    m.role_level_matrix_report,
    m.skill_demand_by_role_report,
    m.skill_demand_by_level_report,
    m.top_skills_per_role_report,
    m.salary_by_currency_report,
    m.salary_parse_coverage_report,
    m.skills_per_job_histogram_report,
    m.skill_pairs_report,
    m.salary_histogram_report,
    m.salary_quantiles_by_role_report,
    m.approx_salary_quantiles_report,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_reports_have_no_python_and_no_single_partition(spark, report):
    plan = _plan(report(spark, data_dir("sf0.001")))
    assert not any(n in plan for n in PYTHON_NODES), plan
    assert "SinglePartition" not in plan, plan


@pytest.mark.parametrize("report", [m.top_skills_report, m.top_hiring_companies_report])
def test_top_k_ranks_only_the_kept_rows(spark, report):
    plan = _plan(report(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_skill_demand_reads_only_the_skills_column(spark):
    plan = _plan(m.skill_demand_report(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<skills:string>"], schemas


def test_results_ignore_partitioning(spark):
    from hirelens.functions.rules import rule_sets
    from hirelens.operators import reports as rep
    from hirelens.operators.staging import categorize_jobs, stage_jobs
    from hirelens.sources import tables

    root = data_dir("sf0.01")
    sets = rule_sets(tables.title_rules(spark, root))
    raw = tables.raw_jobs(spark, root)
    for n in (1, 3, 17):
        stg = stage_jobs(raw.repartition(n))
        assert sorted(rep.skill_demand(stg).collect()) == sorted(rep.skill_demand(stage_jobs(raw)).collect())
        a = rep.salary_by_role_level(categorize_jobs(stg, sets)).collect()
        b = rep.salary_by_role_level(categorize_jobs(stage_jobs(raw), sets)).collect()
        assert sorted(a) == sorted(b)
