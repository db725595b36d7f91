"""Warehouses rebuilt from history, and exported reports, against one-at-a-time references."""

import csv
import glob

import pytest

from hirelens.functions.csv_records import NULL_TOKENS
from hirelens.operators.extract import crawl_batches
from hirelens.plans import history, transform
from hirelens.plans.models import salary_by_role_level_report, skill_demand_report
from hirelens.sources import tables
from hirelens.sources.lake import parse_files
from tests.compare import data_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_full_history_equals_loads_applied_in_turn(spark, sf):
    root = data_dir(sf)
    lake = parse_files(tables.lake_files(spark, root)).rows
    rows = history.history_loads(tables.job_sightings(spark, root), lake, crawl_batches(tables.listing_pages(spark, root)))
    loads = {}
    for r in rows.collect():
        loads.setdefault((r.run_ts, history.SOURCES.index(r.source), r.load_seq), []).append(r)
    state, source = {r.job_hash: list(r) for r in tables.raw_jobs(spark, root).collect()}, {}
    for (run_ts, rank, _), batch in sorted(loads.items()):
        first = {}
        for r in sorted(batch, key=lambda r: (r.page, r.pos)):
            first.setdefault(r.job_hash, r)
        top = max((r[0] for r in state.values()), default=0)
        for k, key in enumerate(sorted(first.keys() - state.keys()), 1):
            state[key] = [top + k, key, first[key].job_title, first[key].company, None, None, None]
        for key, r in first.items():
            state[key][4:] = [r.salary, r.skills, run_ts]
            source[key] = history.SOURCES[rank]
    got = history.full_history_load(spark, root).collect()
    assert {tuple(r) for r in got} == {(*r, source.get(key)) for key, r in state.items()}
    assert len(got) == len(state)


def test_recovery_lists_what_differs(spark):
    root = data_dir("sf0.01")
    lost, rebuilt = {}, {}
    for r in sorted(crawl_batches(tables.listing_pages(spark, root)).collect(), key=lambda r: (r.crawl_id, r.page_no, r.card_pos)):
        values = [r.job_title, r.company, r.salary, r.skills]
        rebuilt.setdefault(r.job_hash, values)
        crawl, held = lost.setdefault(r.job_hash, (r.crawl_id, values))
        if crawl != r.crawl_id:
            lost[r.job_hash] = (r.crawl_id, held[:2] + values[2:])
    want = set()
    for tokens in (True, False):
        for key, (_, values) in lost.items():
            for column, a, b in zip(history.COMPARED, values, rebuilt[key]):
                b = None if tokens and b in NULL_TOKENS else b
                if a != b:
                    want.add((tokens, key, column, a, b))
    got = [tuple(r) for r in history.warehouse_recovery(spark, root).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_exported_files_read_back(spark, folder):
    root = data_dir("odd")
    for number in (1, 2):
        lines = transform.export_reports(spark, root, folder).collect()
        assert len(glob.glob(f"{folder}/exports/{number:06d}/*.csv")) == 2
    skills = sorted(skill_demand_report(spark, root).collect(), key=lambda r: (-r.job_count, r.skill_name.encode()))
    pay = sorted(salary_by_role_level_report(spark, root).collect(), key=lambda r: (r.job_role, r.job_level))
    for name, rows in (("fct_skills", skills), ("fct_salary_by_role_level", pay)):
        path = f"{folder}/exports/000002/{name}.csv"
        with open(path, newline="", encoding="utf-8") as f:
            read = list(csv.reader(f))
        assert read == [list(rows[0].asDict())] + [["" if v is None else str(v) for v in r] for r in rows]
        mine = sorted((r.line_no, r.record) for r in lines if r.report == name)
        assert [n for n, _ in mine] == list(range(1, len(rows) + 1))
        with open(path, newline="", encoding="utf-8") as f:
            assert f.read() == "".join(r + "\n" for r in [",".join(read[0]), *(r for _, r in mine)])


def test_exports_follow_the_published_reports(spark, folder):
    root = data_dir("sf0.001")
    published = transform.daily_refresh(spark, root, folder)
    lines = transform.export_reports(spark, root, folder).where("report = 'fct_skills'")
    assert published.count() == lines.count() != skill_demand_report(spark, root).count()
