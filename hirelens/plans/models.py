"""The warehouse models and reports, read from a folder of tables.

Each function takes ``(spark, root)`` where ``root`` holds ``raw_jobs`` and,
where titles are classified, ``title_rules``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.functions.rules import rule_rows, rule_sets
from hirelens.operators import estimates as est
from hirelens.operators import reports as rep
from hirelens.operators.named_skills import skills_named_in_titles
from hirelens.operators.staging import categorize_jobs, stage_jobs, with_labels
from hirelens.sources import tables
from hirelens.workspace import run_folder, written


def staged(spark: SparkSession, root: str) -> DataFrame:
    return stage_jobs(tables.raw_jobs(spark, root))


def rules(spark: SparkSession, root: str):
    return rule_sets(tables.title_rules(spark, root))


def categorized(spark: SparkSession, root: str, keep_usd: bool = False) -> DataFrame:
    return categorize_jobs(staged(spark, root), rules(spark, root), keep_usd=keep_usd)


def stage_jobs_report(spark: SparkSession, root: str) -> DataFrame:
    """stg_jobs: the staging view over the warehouse."""
    return staged(spark, root)


def categorize_jobs_report(spark: SparkSession, root: str) -> DataFrame:
    """int_jobs_categorized: staged jobs with level and role."""
    return categorized(spark, root)


def explode_skills_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per skill piece listed by each warehouse job."""
    return rep.explode_skills(staged(spark, root))


def skills_named_in_titles_report(spark: SparkSession, root: str) -> DataFrame:
    """Skills that a job's title names but its skill list lacks, so that the skills report misses them."""
    return skills_named_in_titles(staged(spark, root))


def skill_demand_report(spark: SparkSession, root: str) -> DataFrame:
    """fct_skills: distinct jobs per skill."""
    return rep.skill_demand(staged(spark, root))


def salary_by_role_level_report(spark: SparkSession, root: str) -> DataFrame:
    """fct_salary_by_role_level."""
    return rep.salary_by_role_level(categorized(spark, root))


def jobs_by_role_report(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse jobs per job role."""
    return rep.jobs_by_role(categorized(spark, root))


def jobs_by_level_report(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse jobs per job level."""
    return rep.jobs_by_level(categorized(spark, root))


def role_level_matrix_report(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse jobs per (job role, job level) that occurs."""
    return rep.role_level_matrix(categorized(spark, root))


def top_skills_report(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most requested skills, ties by name."""
    return rep.top_skills(rep.skill_demand(staged(spark, root)))


def _labeled(spark: SparkSession, root: str) -> DataFrame:
    return with_labels(staged(spark, root), rules(spark, root))


def skill_demand_by_role_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct jobs per (job role, skill)."""
    return rep.skill_demand_by(_labeled(spark, root), "job_role")


def skill_demand_by_level_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct jobs per (job level, skill)."""
    return rep.skill_demand_by(_labeled(spark, root), "job_level")


def top_skills_per_role_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten most requested skills within each job role."""
    return rep.top_skills_per_role(rep.skill_demand_by(_labeled(spark, root), "job_role"))


def salary_by_currency_report(spark: SparkSession, root: str) -> DataFrame:
    """The salary table split by whether the salary text is in USD."""
    return rep.salary_by_currency(categorized(spark, root, keep_usd=True))


def salary_parse_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per job role: jobs, jobs with a parsed minimum, a maximum, a USD amount."""
    return rep.salary_parse_coverage(categorized(spark, root, keep_usd=True))


def top_hiring_companies_report(spark: SparkSession, root: str) -> DataFrame:
    """The 20 companies with the most warehouse jobs."""
    return rep.top_hiring_companies(staged(spark, root))


def skills_per_job_histogram_report(spark: SparkSession, root: str) -> DataFrame:
    """How many skill pieces jobs list, as a histogram."""
    return rep.skills_per_job_histogram(staged(spark, root))


def skill_pairs_report(spark: SparkSession, root: str) -> DataFrame:
    """Jobs per unordered pair of skills listed together."""
    return rep.skill_pairs(staged(spark, root))


def salary_histogram_report(spark: SparkSession, root: str) -> DataFrame:
    """USD minimum salaries in 500-wide bands."""
    return rep.salary_histogram(staged(spark, root))


def salary_quantiles_by_role_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact p50 and p90 of the USD minimum per job role."""
    return rep.salary_quantiles_by_role(categorized(spark, root, keep_usd=True))


def skill_pair_lift_report(spark: SparkSession, root: str) -> DataFrame:
    """Skill pairs listed together more (lift above 1) or less often than chance."""
    return rep.skill_pair_lift(staged(spark, root))


def salary_by_company_report(spark: SparkSession, root: str) -> DataFrame:
    """USD pay bands per company, for comparing employers."""
    return rep.salary_by_company(staged(spark, root))


def salary_estimates_report(spark: SparkSession, root: str) -> DataFrame:
    """The minimum USD pay to expect of every job, from comparable jobs.

    The model and its error on jobs that state their pay are kept as tables
    in the run's folder, ``model`` and ``errors``.
    """
    folder = run_folder(spark, "salary_estimates")
    features = written(est.described(with_labels(staged(spark, root), rules(spark, root))), "salary_features")
    est.train(features).write.parquet(f"{folder}/model")
    est.estimate(features, spark.read.parquet(f"{folder}/model")).write.parquet(f"{folder}/estimates")
    estimates = spark.read.parquet(f"{folder}/estimates")
    est.median_errors(estimates).write.parquet(f"{folder}/errors")
    return estimates


def title_rule_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Jobs that each title pattern matches, decides and alone decides, to find dead or shadowed rules."""
    return rep.title_rule_audit(tables.raw_jobs(spark, root), rule_rows(tables.title_rules(spark, root)))


def skill_pay_premium_report(spark: SparkSession, root: str) -> DataFrame:
    """Per skill: jobs with USD pay, their median minimum, and how far it lies from what is usual for their role and level."""
    return rep.skill_pay_premium(with_labels(staged(spark, root), rules(spark, root)))


def approx_salary_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50 and p90 of the USD minimum per job role."""
    return rep.approx_salary_quantiles(categorized(spark, root, keep_usd=True))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables). Each states what
# its query returns independently of the Spark plan; tests compare the two.
# salary_number(text, part) is a function that the tests define: the number in one
# part of a salary text.
# ---------------------------------------------------------------------------

STAGED_TEXT_SQL = """
SELECT id AS job_id, job_hash, trim(job_title, ' ') AS title, trim(company, ' ') AS company_name, trim(skills, ' ') AS raw_skills
FROM raw_jobs
"""

STG_JOBS_SQL = """
SELECT id AS job_id, job_hash, trim(job_title, ' ') AS title, trim(company, ' ') AS company_name,
       salary AS raw_salary, coalesce(strpos(salary, 'USD') > 0, false) AS is_usd,
       salary_number(salary, 1) AS min_salary_estimate,
       salary_number(salary, 2) AS max_salary_estimate,
       trim(skills, ' ') AS raw_skills, scraped_at
FROM raw_jobs
"""


def title_labels_sql(titles: str) -> str:
    """SQL for (title, job_level, job_role) over a relation ``titles(title)`` of trimmed titles."""
    return f"""
    SELECT t.title,
           coalesce(lv.label, (SELECT label FROM title_rules WHERE rule_set = 'level' AND pattern IS NULL
                               ORDER BY rule_rank LIMIT 1)) AS job_level,
           coalesce(ro.label, (SELECT label FROM title_rules WHERE rule_set = 'role' AND pattern IS NULL
                               ORDER BY rule_rank LIMIT 1)) AS job_role
    FROM (SELECT DISTINCT title FROM {titles}) t
    LEFT JOIN (
        SELECT title, arg_min(label, rule_rank) AS label FROM (
            SELECT DISTINCT t.title, r.label, r.rule_rank
            FROM (SELECT DISTINCT title FROM {titles} WHERE title IS NOT NULL) t
            JOIN title_rules r ON r.rule_set = 'level' AND r.pattern IS NOT NULL
             AND lower(t.title) LIKE replace(replace(lower(r.pattern), '\\', '\\\\'), '_', '\\_') ESCAPE '\\'
        ) GROUP BY title
    ) lv ON lv.title = t.title
    LEFT JOIN (
        SELECT title, arg_min(label, rule_rank) AS label FROM (
            SELECT DISTINCT t.title, r.label, r.rule_rank
            FROM (SELECT DISTINCT title FROM {titles} WHERE title IS NOT NULL) t
            JOIN title_rules r ON r.rule_set = 'role' AND r.pattern IS NOT NULL
             AND lower(t.title) LIKE replace(replace(lower(r.pattern), '\\', '\\\\'), '_', '\\_') ESCAPE '\\'
        ) GROUP BY title
    ) ro ON ro.title = t.title
    """


LABELED_SQL = f"""
WITH stg AS ({STAGED_TEXT_SQL}), lab AS ({title_labels_sql('stg')})
SELECT s.*, l.job_level, l.job_role FROM stg s JOIN lab l ON l.title IS NOT DISTINCT FROM s.title
"""

CATEGORIZED_SQL = f"""
WITH stg AS ({STG_JOBS_SQL}), lab AS ({title_labels_sql('stg')})
SELECT s.job_id, s.job_hash, s.title, s.company_name, s.min_salary_estimate, s.max_salary_estimate,
       l.job_level, l.job_role, s.is_usd, s.raw_skills
FROM stg s JOIN lab l ON l.title IS NOT DISTINCT FROM s.title
"""

CATEGORIZED_ONLY_SQL = f"""
SELECT job_id, job_hash, title, company_name, min_salary_estimate, max_salary_estimate, job_level, job_role
FROM ({CATEGORIZED_SQL})
"""

EXPLODE_SKILLS_SQL = f"""
WITH stg AS ({STAGED_TEXT_SQL})
SELECT job_id, skill_name FROM (
    SELECT job_id, trim(unnest(string_split(raw_skills, ',')), ' ') AS skill_name
    FROM stg WHERE raw_skills IS NOT NULL AND raw_skills <> 'N/A'
) WHERE skill_name <> ''
"""

SKILL_DEMAND_SQL = f"""
SELECT skill_name, count(DISTINCT job_id)::BIGINT AS job_count FROM ({EXPLODE_SKILLS_SQL}) GROUP BY skill_name
"""


def rounded_mean_sql(x: str) -> str:
    return f"((2 * sum({x})::HUGEINT + count({x})) // nullif(2 * count({x}), 0))::BIGINT"


SALARY_BY_ROLE_LEVEL_SQL = f"""
SELECT job_role, job_level, count(*)::BIGINT AS total_jobs,
       {rounded_mean_sql('min_salary_estimate')} AS avg_min_salary_usd,
       {rounded_mean_sql('max_salary_estimate')} AS avg_max_salary_usd,
       max(max_salary_estimate) AS highest_salary_offered_usd
FROM ({CATEGORIZED_SQL}) WHERE min_salary_estimate IS NOT NULL GROUP BY job_role, job_level
"""

SALARY_BY_CURRENCY_SQL = f"""
SELECT job_role, job_level, is_usd, count(*)::BIGINT AS total_jobs,
       {rounded_mean_sql('min_salary_estimate')} AS avg_min_salary,
       {rounded_mean_sql('max_salary_estimate')} AS avg_max_salary,
       max(max_salary_estimate) AS highest_salary
FROM ({CATEGORIZED_SQL}) WHERE min_salary_estimate IS NOT NULL GROUP BY job_role, job_level, is_usd
"""

JOBS_BY_ROLE_SQL = f"SELECT job_role, count(*)::BIGINT AS job_count FROM ({LABELED_SQL}) GROUP BY job_role"
JOBS_BY_LEVEL_SQL = f"SELECT job_level, count(*)::BIGINT AS job_count FROM ({LABELED_SQL}) GROUP BY job_level"
ROLE_LEVEL_MATRIX_SQL = (
    f"SELECT job_role, job_level, count(*)::BIGINT AS job_count FROM ({LABELED_SQL}) GROUP BY job_role, job_level"
)

TOP_SKILLS_SQL = f"""
SELECT * FROM (
    SELECT (row_number() OVER (ORDER BY job_count DESC, skill_name))::INTEGER AS rank, skill_name, job_count
    FROM ({SKILL_DEMAND_SQL})
) WHERE rank <= 20
"""

_SKILLS_WITH_LABELS = f"""
SELECT c.job_id, c.job_role, c.job_level, e.skill_name
FROM ({LABELED_SQL}) c JOIN ({EXPLODE_SKILLS_SQL}) e ON e.job_id = c.job_id
"""

SKILL_DEMAND_BY_ROLE_SQL = f"""
SELECT job_role, skill_name, count(DISTINCT job_id)::BIGINT AS job_count FROM ({_SKILLS_WITH_LABELS})
GROUP BY job_role, skill_name
"""

SKILL_DEMAND_BY_LEVEL_SQL = f"""
SELECT job_level, skill_name, count(DISTINCT job_id)::BIGINT AS job_count FROM ({_SKILLS_WITH_LABELS})
GROUP BY job_level, skill_name
"""

TOP_SKILLS_PER_ROLE_SQL = f"""
SELECT job_role, rank, skill_name, job_count FROM (
    SELECT job_role, (row_number() OVER (PARTITION BY job_role ORDER BY job_count DESC, skill_name))::INTEGER AS rank,
           skill_name, job_count
    FROM ({SKILL_DEMAND_BY_ROLE_SQL})
) WHERE rank <= 10
"""

SALARY_PARSE_COVERAGE_SQL = f"""
SELECT job_role, count(*)::BIGINT AS n_jobs, count(min_salary_estimate)::BIGINT AS with_min,
       count(max_salary_estimate)::BIGINT AS with_max, count(*) FILTER (WHERE is_usd)::BIGINT AS usd_jobs
FROM ({CATEGORIZED_SQL}) GROUP BY job_role
"""

TOP_HIRING_COMPANIES_SQL = f"""
SELECT * FROM (
    SELECT (row_number() OVER (ORDER BY job_count DESC, company_name ASC NULLS LAST))::INTEGER AS rank,
           company_name, job_count
    FROM (SELECT company_name, count(*)::BIGINT AS job_count FROM ({STAGED_TEXT_SQL}) GROUP BY company_name)
) WHERE rank <= 20
"""

SKILLS_PER_JOB_HISTOGRAM_SQL = f"""
WITH stg AS ({STAGED_TEXT_SQL}), e AS ({EXPLODE_SKILLS_SQL}),
per AS (SELECT s.job_id, count(e.job_id)::INTEGER AS n_skills FROM stg s LEFT JOIN e ON e.job_id = s.job_id
        GROUP BY s.job_id)
SELECT n_skills, count(*)::BIGINT AS job_count FROM per GROUP BY n_skills
"""

SKILL_PAIRS_SQL = f"""
WITH e AS (SELECT DISTINCT job_id, skill_name FROM ({EXPLODE_SKILLS_SQL}))
SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*)::BIGINT AS job_count
FROM e a JOIN e b ON a.job_id = b.job_id AND a.skill_name < b.skill_name
GROUP BY a.skill_name, b.skill_name
"""

SALARY_HISTOGRAM_SQL = f"""
SELECT ((min_salary_estimate // 500) * 500)::INTEGER AS bucket_start, count(*)::BIGINT AS job_count
FROM ({STG_JOBS_SQL}) WHERE is_usd AND min_salary_estimate IS NOT NULL GROUP BY 1
"""

SALARY_QUANTILES_BY_ROLE_SQL = f"""
WITH v AS (
    SELECT job_role, min_salary_estimate AS x,
           row_number() OVER (PARTITION BY job_role ORDER BY min_salary_estimate) AS pos,
           count(*) OVER (PARTITION BY job_role) AS n
    FROM ({CATEGORIZED_SQL}) WHERE is_usd AND min_salary_estimate IS NOT NULL
)
SELECT job_role, any_value(n)::BIGINT AS n_jobs,
       max(x) FILTER (WHERE pos = (n + 1) // 2) AS p50,
       max(x) FILTER (WHERE pos = (9 * n + 9) // 10) AS p90
FROM v GROUP BY job_role
"""

SALARY_BY_COMPANY_SQL = f"""
SELECT company_name, count(*)::BIGINT AS n_jobs, {rounded_mean_sql('min_salary_estimate')} AS avg_min_salary,
       {rounded_mean_sql('max_salary_estimate')} AS avg_max_salary, max(max_salary_estimate) AS highest_salary
FROM ({STG_JOBS_SQL}) WHERE is_usd AND min_salary_estimate IS NOT NULL GROUP BY company_name
"""

SKILL_PAIR_LIFT_SQL = f"""
WITH p AS ({SKILL_PAIRS_SQL}), d AS ({SKILL_DEMAND_SQL}), n AS (SELECT count(*) AS n FROM raw_jobs)
SELECT p.skill_a, p.skill_b, p.job_count, a.job_count AS jobs_a, b.job_count AS jobs_b,
       p.job_count::DOUBLE * (SELECT n FROM n) / (a.job_count * b.job_count) AS lift
FROM p JOIN d a ON a.skill_name = p.skill_a JOIN d b ON b.skill_name = p.skill_b
"""

_LIKE = "lower(t.title) LIKE replace(replace(lower(r.pattern), '\\', '\\\\'), '_', '\\_') ESCAPE '\\'"
TITLE_RULE_AUDIT_SQL = f"""
WITH t AS (SELECT id, trim(job_title, ' ') AS title FROM raw_jobs),
rules AS (SELECT DISTINCT rule_set, rule_rank, label, pattern FROM title_rules),
hits AS (SELECT t.id, r.* FROM t JOIN rules r ON r.pattern IS NOT NULL AND {_LIKE}),
ranked AS (SELECT *, min(rule_rank) OVER (PARTITION BY id, rule_set) = rule_rank AS decided,
                  count(*) OVER (PARTITION BY id, rule_set, rule_rank) = 1 AS single FROM hits),
unmatched AS (SELECT s.rule_set, count(*) AS n FROM t, (SELECT DISTINCT rule_set FROM rules) s
              WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.id = t.id AND h.rule_set = s.rule_set) GROUP BY 1)
SELECT r.rule_set, r.rule_rank, r.label, r.pattern, count(h.id) AS n_matched,
       count(h.id) FILTER (h.decided) AS n_decided, count(h.id) FILTER (h.decided AND h.single) AS n_alone
FROM rules r LEFT JOIN ranked h USING (rule_set, rule_rank, label, pattern) WHERE r.pattern IS NOT NULL GROUP BY ALL
UNION ALL
SELECT r.rule_set, r.rule_rank, r.label, NULL, coalesce(n, 0), coalesce(n, 0), coalesce(n, 0)
FROM rules r LEFT JOIN unmatched USING (rule_set) WHERE r.pattern IS NULL
"""

SKILL_PAY_PREMIUM_SQL = f"""
WITH jobs AS (
    SELECT job_id, job_role, job_level, min_salary_estimate AS pay, raw_skills FROM ({CATEGORIZED_SQL})
    WHERE is_usd AND min_salary_estimate IS NOT NULL
),
beside AS (
    SELECT j.job_id, j.pay, list_sort(list(o.pay)) AS others
    FROM jobs j JOIN jobs o ON o.job_role = j.job_role AND o.job_level = j.job_level AND o.job_id <> j.job_id
    GROUP BY ALL
),
skilled AS (
    SELECT DISTINCT s.skill_name, b.job_id, b.pay, b.pay - others[(len(others) + 1) // 2] AS difference
    FROM beside b JOIN ({EXPLODE_SKILLS_SQL}) s ON s.job_id = b.job_id
)
SELECT skill_name, count(*)::BIGINT AS n_jobs, list_sort(list(pay))[(count(*) + 1) // 2] AS median_min,
       list_sort(list(difference))[(count(*) + 1) // 2]::BIGINT AS premium
FROM skilled GROUP BY skill_name
"""
