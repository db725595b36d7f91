"""Pay estimates ignore a job's own salary; daily runs add up to one load of all crawls."""

import math
from collections import Counter

from pyspark.sql import functions as F

from hirelens.functions.rules import rule_sets
from hirelens.operators import estimates as est
from hirelens.operators.staging import stage_jobs, with_labels
from hirelens.plans import crawl, transform
from hirelens.plans.models import salary_estimates_report
from hirelens.sources import tables
from hirelens.sources.warehouse import TableSet, state_table
from tests.compare import data_dir


def test_own_salary_has_no_part(spark):
    root = data_dir("sf0.001")
    jobs, sets = tables.raw_jobs(spark, root), rule_sets(tables.title_rules(spark, root))

    def estimates(rows):
        features = est.described(with_labels(stage_jobs(rows), sets))
        return {r.job_id: r.estimated_min for r in est.estimate(features, est.train(features)).collect()}

    before = estimates(jobs)
    assert len(before) == jobs.count() and None not in before.values()
    lowest = stage_jobs(jobs).where("is_usd").orderBy("min_salary_estimate").first().job_id
    for job in (min(before), lowest):
        for salary in ("1 - 2 USD", "99999 USD", None):
            changed = jobs.withColumn("salary", F.when(F.col("id") == job, F.lit(salary)).otherwise(F.col("salary")))
            assert estimates(changed)[job] == before[job]
    assert set(estimates(jobs.withColumn("salary", F.lit(None).cast("string"))).values()) == {None}


def test_estimates_are_close_enough(spark):
    rows = salary_estimates_report(spark, data_dir("sf0.1"))
    error = est.median_errors(rows).first()
    assert error.n_jobs >= 1000 and error.median_error <= 1.1 * error.median_error_of_median, error


def test_daily_runs_equal_one_load(spark, folder):
    root = data_dir("sf0.01")
    log = sorted(map(tuple, transform.lasting_warehouse_runs(spark, root, folder).collect()))
    facts = TableSet(spark, f"{folder}/facts").versions()
    assert sorted(map(tuple, transform.lasting_warehouse_runs(spark, root, folder).collect())) == log
    assert TableSet(spark, f"{folder}/facts").versions() == facts and len(facts) == sum(r[6] for r in log)
    state = sorted(map(tuple, state_table(spark, f"{folder}/raw_jobs").read().collect()))
    assert state == sorted(map(tuple, crawl.crawl_to_warehouse(spark, root).collect()))

    known = {r.job_hash for r in tables.raw_jobs(spark, root).collect()}
    days = {}
    for r in crawl.crawl_batches(spark, root).collect():
        days.setdefault(r.crawl_id[6:14], []).append(r)
    assert len(log) >= len(days)
    for day, n_crawls, inserted, updated, n_jobs, _, _ in log:
        rows = days.get(f"{day:%Y%m%d}", [])
        keys = {r.job_hash for r in rows}
        assert (n_crawls, inserted, updated) == (len({r.crawl_id for r in rows}), len(keys - known), len(keys & known))
        known |= keys
        assert n_jobs == len(known)


def test_runs_that_are_due_share_their_work(spark, folder):
    root = data_dir("sf0.01")
    sets = rule_sets(tables.title_rules(spark, root))

    def jobs_for(n_days, name):
        """The number of Spark jobs that runs over the first ``n_days`` days take."""
        path = f"{folder}/{name}"
        for table in ("raw_jobs", "title_rules"):
            getattr(tables, table)(spark, root).write.parquet(f"{path}/in/{table}.parquet")
        pages = tables.listing_pages(spark, root)
        days = [r[0] for r in pages.select("crawl_id").distinct().orderBy("crawl_id").limit(n_days).collect()]
        pages.where(F.col("crawl_id").isin(days)).write.parquet(f"{path}/in/listing_pages.parquet")
        spark.sparkContext.setJobGroup(path, name)
        log = transform.lasting_warehouse_runs(spark, f"{path}/in", path).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert len(log) == n_days
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(path))

    assert jobs_for(4, "four") - jobs_for(2, "two") < 10

    state, facts = state_table(spark, f"{folder}/four/raw_jobs"), TableSet(spark, f"{folder}/four/facts")
    crawls = [r[0] for r in tables.listing_pages(spark, root).select("crawl_id").distinct().orderBy("crawl_id").collect()]
    for n, crawl_id in zip(facts.versions(), crawls, strict=True):
        want = transform.nightly_transform(spark, state.as_of("crawls", crawl_id), sets, f"{folder}/alone_{n}")
        for name in ("fct_skills", "fct_salary_by_role_level"):
            assert sorted(map(str, facts.table(name, n).collect())) == sorted(map(str, getattr(want, name.replace("_by_role_level", "")).collect()))


def test_median_of_many_bands(spark):
    """Against a plain weighted median; no job is handed the list of all bands of its groups."""
    jobs = [(i, None if i % 5 == 0 else i * i * i, kind, value) for i in range(1, 600) for kind, value in (("any", ""), ("title", str(i % 7)))]
    rows = [(i, pay, None if pay is None else round(math.log1p(pay) * est.BANDS), kind, value) for i, pay, kind, value in jobs]
    features = spark.createDataFrame(rows, "job_id long, stated_min int, band int, kind string, value string")
    found = est.estimate(features, est.train(features))
    assert "collect_list" not in found._jdf.queryExecution().toString()
    got = {r.job_id: r.estimated_min for r in found.collect()}

    groups = {}
    for i, _, band, *group in rows:
        if band is not None:
            groups.setdefault(tuple(group), []).append((i, band))
    assert len({band for _, band in groups["any", ""]}) > 100
    for job in range(1, 600):
        weights = Counter()
        for group in ("any", ""), ("title", str(job % 7)):
            others = [band for i, band in groups[group] if i != job]
            for band, n in Counter(others).items():
                weights[band] += round(n * est.UNIT / (len(others) + est.HALF_WEIGHT))
        below, half = 0, sum(weights.values()) / 2
        for band in sorted(weights):
            below += weights[band]
            if below >= half:
                break
        assert math.isclose(got[job], math.expm1(band / est.BANDS)), job
