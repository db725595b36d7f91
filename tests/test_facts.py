"""Facts kept up to date against recounting everything."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hirelens.operators.reports import skill_demand
from hirelens.operators.staging import stage_jobs
from hirelens.plans import facts
from hirelens.plans import archive as ar
from hirelens.sources import tables
from hirelens.sources.warehouse import TableSet, state_table
from tests.compare import data_dir, duck
from tests.sequential import key


def pieces(skills):
    text = (skills or "N/A").strip(" ")
    return set() if text == "N/A" else {p.strip(" ") for p in text.split(",")} - {""}


def recounted(root):
    """Every change of a skill's count, by loading file after file."""
    con = duck(root)
    skills = {k: pieces(v) for k, v in con.execute("SELECT job_hash, skills FROM raw_jobs").fetchall()}
    counts, files, log = Counter(s for v in skills.values() for s in v), defaultdict(dict), {}
    for file, _, *row, text in con.execute(
        "SELECT DISTINCT snapshot_file, row_pos, job_hash, job_title, company, skills FROM job_sightings ORDER BY 1, 2"
    ).fetchall():
        files[file].setdefault(key(*row), text)
    for file in sorted(files):
        moved = Counter()
        for k, text in files[file].items():
            moved.update(pieces(text))
            moved.subtract(skills.get(k, set()))
            skills[k] = pieces(text)
        log |= {(file, s): (counts[s], counts[s] + d) for s, d in moved.items() if d}
        counts.update(moved)
    return log, {s: n for s, n in counts.items() if n}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_skill_facts_follow_every_load(spark, folder, sf):
    root = data_dir(sf)
    log, counts = recounted(root)
    half = sorted(f for f, _ in log)[len(log) // 2]
    sightings = tables.job_sightings(spark, root)
    sightings.where(F.col("snapshot_file") < half).write.parquet(f"{folder}/half/job_sightings.parquet")
    tables.raw_jobs(spark, root).write.parquet(f"{folder}/half/raw_jobs.parquet")
    for source in (f"{folder}/half", root, root):  # part of the archive, all of it, and nothing new
        got = facts.skill_facts_by_load(spark, source, f"{folder}/kept").collect()
    assert {(r.snapshot_file, r.skill_name): (r.old_count, r.new_count) for r in got} == log and len(got) == len(log)
    kept = TableSet(spark, f"{folder}/kept/{facts.SKILL_FACTS}")
    assert dict(map(tuple, kept.table("fct_skills").collect())) == counts and len(kept.versions()) == 2
    state = state_table(spark, f"{folder}/kept/raw_jobs").read()
    assert counts == dict(map(tuple, skill_demand(stage_jobs(state)).collect()))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_pay_of_every_period_is_near_the_exact_position(spark, sf):
    root = data_dir(sf)
    values = defaultdict(list)
    for month, role, pay in duck(root).execute(ar.MONTHLY_PAY_SQL).fetchall():
        values[month, role].append(pay)
    months = [r[0] for r in duck(root).execute(f"SELECT DISTINCT strftime(ts, '%Y-%m') FROM ({ar.ALL_ROWS_SQL}) ORDER BY 1").fetchall()]
    want = {}
    for i, first in enumerate(months):
        for j, last in enumerate(months[i:], i):
            for role in {r for _, r in values}:
                if span := sorted(v for m in months[i : j + 1] for v in values.get((m, role), [])):
                    want[first, last, role] = span
    got = facts.salary_quantiles_by_period(spark, root).collect()
    assert {(r.first_month, r.last_month, r.job_role) for r in got} == want.keys() and len(got) == len(want)
    for r in got:
        span = want[r.first_month, r.last_month, r.job_role]
        assert r.n_values == len(span)
        for value, share in ((r.p50, 5), (r.p90, 9)):
            target, off = -(-share * len(span) // 10), -(-len(span) // 100)
            assert value in span[max(0, target - 1 - off) : target + off]
