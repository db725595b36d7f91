"""Each report against its reference SQL, run by DuckDB over the same tables."""

import pytest

from hirelens.plans import archive as ar
from hirelens.plans import models as m
from hirelens.plans import replay as rp
from tests.compare import data_dir, diff, duck, rows_of_duck, rows_of_spark

CASES = [
    (m.stage_jobs_report, m.STG_JOBS_SQL),
    (m.categorize_jobs_report, m.CATEGORIZED_ONLY_SQL),
    (m.explode_skills_report, m.EXPLODE_SKILLS_SQL),
    (m.skill_demand_report, m.SKILL_DEMAND_SQL),
    (m.salary_by_role_level_report, m.SALARY_BY_ROLE_LEVEL_SQL),
    (m.jobs_by_role_report, m.JOBS_BY_ROLE_SQL),
    (m.jobs_by_level_report, m.JOBS_BY_LEVEL_SQL),
    (m.top_skills_report, m.TOP_SKILLS_SQL),
    (m.role_level_matrix_report, m.ROLE_LEVEL_MATRIX_SQL),
    (m.skill_demand_by_role_report, m.SKILL_DEMAND_BY_ROLE_SQL),
    (m.top_skills_per_role_report, m.TOP_SKILLS_PER_ROLE_SQL),
    (m.skill_demand_by_level_report, m.SKILL_DEMAND_BY_LEVEL_SQL),
    (m.salary_by_currency_report, m.SALARY_BY_CURRENCY_SQL),
    (m.salary_parse_coverage_report, m.SALARY_PARSE_COVERAGE_SQL),
    (m.top_hiring_companies_report, m.TOP_HIRING_COMPANIES_SQL),
    (m.skills_per_job_histogram_report, m.SKILLS_PER_JOB_HISTOGRAM_SQL),
    (m.skill_pairs_report, m.SKILL_PAIRS_SQL),
    (m.salary_histogram_report, m.SALARY_HISTOGRAM_SQL),
    (m.salary_quantiles_by_role_report, m.SALARY_QUANTILES_BY_ROLE_SQL),
    (ar.backfill_keys, ar.BACKFILL_KEYS_SQL),
    (ar.verify_stored_keys, ar.VERIFY_STORED_KEYS_SQL),
    (ar.key_collisions, ar.KEY_COLLISIONS_SQL),
    (ar.posting_lifespans, ar.POSTING_LIFESPANS_SQL),
    (ar.new_postings_per_day, ar.NEW_POSTINGS_PER_DAY_SQL),
    (ar.salary_change_log, ar.SALARY_CHANGE_LOG_SQL),
    (ar.posting_versions, ar.POSTING_VERSIONS_SQL),
    (ar.snapshot_duplicates, ar.SNAPSHOT_DUPLICATES_SQL),
    (ar.snapshot_arrival_lag, ar.SNAPSHOT_ARRIVAL_LAG_SQL),
    (ar.out_of_order_snapshots, ar.OUT_OF_ORDER_SNAPSHOTS_SQL),
    (ar.redelivered_files, ar.REDELIVERED_FILES_SQL),
    (ar.monthly_skill_trend, ar.MONTHLY_SKILL_TREND_SQL),
    (ar.company_activity, ar.COMPANY_ACTIVITY_SQL),
    (ar.dedup_keep_first, ar.DEDUP_KEEP_FIRST_SQL),
    (ar.dedup_keep_last, ar.DEDUP_KEEP_LAST_SQL),
    (ar.salary_bounds, ar.SALARY_BOUNDS_SQL),
    (ar.assign_new_ids, ar.ASSIGN_IDS_SQL),
    (ar.skill_counts_daily, ar.SKILL_COUNTS_DAILY_SQL),
    (ar.posting_reposts, ar.POSTING_REPOSTS_SQL),
    (ar.weekly_skill_trend, ar.WEEKLY_SKILL_TREND_SQL),
    (ar.skill_demand_growth, ar.SKILL_DEMAND_GROWTH_SQL),
    (ar.company_posting_churn, ar.COMPANY_POSTING_CHURN_SQL),
    (ar.salary_drift, ar.SALARY_DRIFT_SQL),
    (m.salary_by_company_report, m.SALARY_BY_COMPANY_SQL),
    (m.skill_pair_lift_report, m.SKILL_PAIR_LIFT_SQL),
    (ar.classify_titles, ar.CLASSIFY_TITLES_SQL),
    (ar.monthly_salary_trend, ar.MONTHLY_SALARY_TREND_SQL),
    (ar.skill_name_variants, ar.SKILL_NAME_VARIANTS_SQL),
    (ar.title_key_variants, ar.TITLE_KEY_VARIANTS_SQL),
    (ar.late_overwrites, ar.LATE_OVERWRITES_SQL),
    (ar.time_to_fill, ar.TIME_TO_FILL_SQL),
    (m.skill_pay_premium_report, m.SKILL_PAY_PREMIUM_SQL),
    (m.title_rule_audit_report, m.TITLE_RULE_AUDIT_SQL),
    (rp.sightings_replay, rp.REPLAYED_STATE_SQL),
    (rp.merge_audit, rp.MERGE_AUDIT_SQL),
    (rp.archive_skill_demand, rp.ARCHIVE_SKILL_DEMAND_SQL),
    (rp.archive_salary_report, rp.ARCHIVE_SALARY_REPORT_SQL),
    (rp.check_unique_hash, rp.CHECK_UNIQUE_HASH_SQL),
    (rp.check_not_null, rp.CHECK_NOT_NULL_SQL),
    (rp.quarantine_long_values, rp.QUARANTINE_LONG_VALUES_SQL),
    (rp.checks_summary, rp.CHECKS_SUMMARY_SQL),
    (rp.snapshot_fold, rp.SNAPSHOT_FOLD_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, query, sql):
    root = data_dir(sf)

    got = rows_of_spark(query(spark, root))
    want = rows_of_duck(duck(root), sql)
    assert got == want, diff(got, want)


def test_transform_publishes_only_when_checks_pass(spark):
    from hirelens.plans.transform import transform_and_check

    for sf in ["sf0.01", "odd"]:
        root = data_dir(sf)
        got = rows_of_spark(transform_and_check(spark, root))
        want = rows_of_duck(duck(root), rp.TRANSFORM_AND_CHECK_SQL)
        assert got == want, diff(got, want)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approximate_counts_within_bounds(spark, sf):
    root = data_dir(sf)
    con = duck(root)
    exact = {r[0]: r for r in con.execute(ar.APPROX_DISTINCT_POSTINGS_MONTHLY_EXACT_SQL).fetchall()}
    for r in ar.approx_distinct_postings_monthly(spark, root).collect():
        month, n_rows, approx = r
        assert exact[month][1] == n_rows
        assert abs(approx - exact[month][2]) <= 0.02 * exact[month][2]
    exact_sk = dict(con.execute(
        f"SELECT skill_name, count(DISTINCT k) FROM (SELECT k, unnest({ar._SKILL_PIECES.format(c='skills')}) AS skill_name "
        f"FROM ({ar.ALL_ROWS_SQL}) WHERE skills IS NOT NULL AND skills <> 'N/A') GROUP BY 1"
    ).fetchall())
    got = {r.skill_name: r.approx_keys for r in ar.approx_skill_demand(spark, root).collect()}
    assert set(got) == set(exact_sk)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact_sk.items())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approximate_quantiles_within_rank_error(spark, sf):
    root = data_dir(sf)
    con = duck(root)
    minima = con.execute(
        f"SELECT job_role, list_sort(list(min_salary_estimate)) FROM ({m.CATEGORIZED_SQL}) "
        "WHERE is_usd AND min_salary_estimate IS NOT NULL GROUP BY 1"
    ).fetchall()
    sorted_by_role = dict(minima)
    got = m.approx_salary_quantiles_report(spark, root).collect()
    assert {r.job_role for r in got} == set(sorted_by_role)
    for r in got:
        xs = sorted_by_role[r.job_role]
        n = len(xs)
        assert r.n_jobs == n
        tol = -(-n // 100)
        for value, p in ((r.p50, 0.5), (r.p90, 0.9)):
            target = -(-int(p * 10) * n // 10)
            positions = [i + 1 for i, x in enumerate(xs) if x == value]
            assert any(abs(pos - target) <= tol for pos in positions)
